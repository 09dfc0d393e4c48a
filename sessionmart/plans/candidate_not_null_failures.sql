-- Candidate gold rows failing a not-null check.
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
ordered AS (
    SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, product_id NULLS FIRST, event_type NULLS FIRST, url NULLS FIRST, source_file NULLS FIRST, landed_at NULLS FIRST, referrer NULLS FIRST) AS prev_event_time
    FROM clean
),
flagged AS (
    SELECT *,
        CASE WHEN prev_event_time IS NULL
                  OR epoch_us(event_time) // 1000000 - epoch_us(prev_event_time) // 1000000 > 1800
             THEN 1 ELSE 0 END AS is_start
    FROM ordered
),
sessionized AS (
    SELECT source_file, landed_at, user_id, event_type, product_id, url, event_time, referrer,
        CAST(sum(is_start) OVER (PARTITION BY user_id ORDER BY event_time
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_num
    FROM flagged
),
sessionized_ids AS (
    SELECT *, user_id || '-' || CAST(session_num AS VARCHAR) AS session_id FROM sessionized
),
catalog AS (
    SELECT product_id, category, try_cast(CAST(price AS VARCHAR) AS DECIMAL(10, 2)) AS price
    FROM product_catalog
),
enriched AS (
    SELECT s.*, c.category, c.price
    FROM sessionized_ids s LEFT JOIN catalog c ON s.product_id = c.product_id
),
sessions AS (
    SELECT session_id, user_id,
        coalesce(first(category ORDER BY event_time, product_id NULLS FIRST) FILTER (WHERE category IS NOT NULL),
                 'unknown') AS category,
        CAST(count(*) AS BIGINT) AS event_count,
        CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(12, 2)) AS revenue,
        min(event_time) AS session_start,
        max(event_time) AS session_end
    FROM enriched
    GROUP BY session_id, user_id
),
valid AS (
    SELECT * FROM sessions
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_count > 0 AND revenue >= 0
),
candidate AS (
    SELECT CAST(timezone('UTC', session_start) AS DATE) AS activity_date, category,
        CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
        CAST(count(DISTINCT user_id) AS BIGINT) AS users,
        CAST(sum(revenue) AS DECIMAL(22, 2)) AS revenue,
        CAST(sum(CASE WHEN revenue > 0 THEN 1 ELSE 0 END) AS BIGINT) AS converting_sessions,
        CASE WHEN count(DISTINCT session_id) = 0 THEN NULL ELSE CAST((CAST(sum(CASE WHEN revenue > 0 THEN 1 ELSE 0 END) AS BIGINT) * 20000 + count(DISTINCT session_id)) // (2 * count(DISTINCT session_id)) AS DOUBLE) / 10000.0 END AS conversion_rate
    FROM sessions GROUP BY 1, 2
)
SELECT 'activity_date_not_null' AS check_name, activity_date, category, revenue FROM candidate WHERE activity_date IS NULL
UNION ALL
SELECT 'revenue_not_null', activity_date, category, revenue FROM candidate WHERE revenue IS NULL;
