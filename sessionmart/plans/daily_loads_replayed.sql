-- Silver after one load per landing date, each re-reading all raw clicks landed so far.
-- DuckDB SQL over the lake tables, used to test the Spark job.
WITH shaped AS (
    SELECT *,
        coalesce(regexp_full_match(event_time,
            '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?'), false) AS iso_ok,
        coalesce(regexp_matches(event_time, '[+-][0-9]{2}:[0-9]{2}$'), false) AS has_offset
    FROM click_events
),
parts AS (
    SELECT *,
        CASE WHEN iso_ok THEN try_cast(replace(substr(event_time, 1, 19), 'T', ' ') AS TIMESTAMP) END AS local_ts,
        CASE WHEN iso_ok THEN CAST(substr(event_time, 12, 2) AS INTEGER) END AS hh,
        CASE WHEN iso_ok THEN CAST(substr(event_time, 15, 2) AS INTEGER) END AS mi,
        CASE WHEN iso_ok THEN CAST(substr(event_time, 18, 2) AS INTEGER) END AS ss,
        CASE WHEN iso_ok AND substr(event_time, 20, 1) = '.'
             THEN CAST(rpad(regexp_extract(event_time, '\.([0-9]{1,6})', 1), 6, '0') AS BIGINT) ELSE 0 END AS frac_us,
        CASE WHEN iso_ok AND has_offset THEN CAST(substr(right(event_time, 5), 1, 2) AS INTEGER) ELSE 0 END AS off_h,
        CASE WHEN iso_ok AND has_offset THEN CAST(right(event_time, 2) AS INTEGER) ELSE 0 END AS off_m,
        CASE WHEN iso_ok AND has_offset AND substr(right(event_time, 6), 1, 1) = '-' THEN -1 ELSE 1 END AS off_sign
    FROM shaped
),
parsed AS (
    SELECT source_file, landed_at, user_id, event_type, product_id, url,
        CASE WHEN local_ts IS NOT NULL AND hh <= 23 AND mi <= 59 AND ss <= 59
                  AND off_m <= 59 AND off_h * 60 + off_m <= 1080
             THEN timezone('UTC', make_timestamp(
                  epoch_us(local_ts) + frac_us - off_sign * (off_h * 60 + off_m) * 60000000::BIGINT))
        END AS event_time,
        referrer
    FROM parts
),
clean AS (
    SELECT * FROM parsed WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
catalog AS (
    SELECT product_id, category, try_cast(CAST(price AS VARCHAR) AS DECIMAL(10, 2)) AS price
    FROM product_catalog
),
global_runs AS (
    SELECT DISTINCT CAST(timezone('UTC', landed_at) AS DATE) AS run_date FROM click_events
),
landed AS (
    SELECT c.*, CAST(timezone('UTC', c.landed_at) AS DATE) AS landed_date FROM clean c
),
expanded AS (
    SELECT l.*, g.run_date FROM landed l JOIN global_runs g ON g.run_date >= l.landed_date
),
run_gaps AS (
    SELECT *, lag(event_time) OVER (PARTITION BY user_id, run_date ORDER BY event_time) AS prev_t FROM expanded
),
run_numbered AS (
    SELECT *, sum(CASE WHEN prev_t IS NULL OR epoch_us(event_time) // 1000000 - epoch_us(prev_t) // 1000000 > 1800
                       THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id, run_date ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
    FROM run_gaps
),
run_enriched AS (
    SELECT r.*, p.category, p.price FROM run_numbered r LEFT JOIN catalog p ON r.product_id = p.product_id
),
per_run AS (
    SELECT run_date, user_id || '-' || CAST(n AS VARCHAR) AS session_id, user_id,
        coalesce(first(category ORDER BY event_time, product_id NULLS FIRST) FILTER (WHERE category IS NOT NULL),
                 'unknown') AS category,
        CAST(count(*) AS BIGINT) AS event_count,
        CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(12, 2)) AS revenue,
        min(event_time) AS session_start, max(event_time) AS session_end
    FROM run_enriched GROUP BY run_date, user_id, n
),
latest_valid AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY run_date DESC) AS rn
        FROM per_run WHERE event_count > 0 AND revenue >= 0
    ) WHERE rn = 1
),
loaded AS (
    SELECT session_id, user_id, category, event_count, revenue, session_start, session_end FROM latest_valid
)
SELECT * FROM loaded;
