-- Every stream window beside the same batch window: both present, equal values.
-- DuckDB SQL over the lake tables, used to test the Spark job.
WITH objects AS (
    SELECT * FROM click_messages
    WHERE json_valid(data) AND json_type(data) = 'OBJECT'
),
fields AS (
    SELECT sequence_number, arrival_time,
        json_extract_string(data, '$.user_id') AS user_id,
        json_extract_string(data, '$.event_type') AS event_type,
        json_extract_string(data, '$.product_id') AS product_id,
        json_extract_string(data, '$.url') AS url,
        CASE WHEN json_type(data, '$.event_time') = 'VARCHAR' THEN json_extract_string(data, '$.event_time') END AS event_time
    FROM objects
),
shaped AS (
    SELECT *,
        coalesce(regexp_full_match(event_time,
            '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?'), false) AS iso_ok,
        coalesce(regexp_matches(event_time, '[+-][0-9]{2}:[0-9]{2}$'), false) AS has_offset
    FROM fields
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
    SELECT sequence_number, arrival_time, user_id, event_type, product_id, url,
        CASE WHEN local_ts IS NOT NULL AND hh <= 23 AND mi <= 59 AND ss <= 59
                  AND off_m <= 59 AND off_h * 60 + off_m <= 1080
             THEN timezone('UTC', make_timestamp(
                  epoch_us(local_ts) + frac_us - off_sign * (off_h * 60 + off_m) * 60000000::BIGINT))
        END AS event_time
    FROM parts
),
catalog AS (
    SELECT product_id, category, try_cast(CAST(price AS VARCHAR) AS DECIMAL(10, 2)) AS price
    FROM product_catalog
),
stream_enriched AS (
    SELECT p.*, c.category, c.price
    FROM parsed p LEFT JOIN catalog c ON p.product_id = c.product_id
    WHERE p.user_id IS NOT NULL AND p.event_time IS NOT NULL
),
keyed AS (
    SELECT *, coalesce(category, 'unknown') AS cat FROM stream_enriched
),
gapped AS (
    SELECT *, lag(event_time) OVER (PARTITION BY user_id, cat ORDER BY event_time) AS prev_t FROM keyed
),
numbered AS (
    SELECT *, sum(CASE WHEN prev_t IS NULL OR epoch_us(event_time) - epoch_us(prev_t) > 1800000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id, cat ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wnum
    FROM gapped
),
windows AS (
    SELECT user_id || '-' || strftime(timezone('UTC', min(event_time)), '%Y-%m-%d %H:%M:%S.%g') AS session_id,
        user_id, cat AS category, CAST(count(*) AS BIGINT) AS event_count,
        CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(12, 2)) AS revenue,
        min(event_time) AS session_start,
        max(event_time) + INTERVAL 30 MINUTE AS session_end
    FROM numbered GROUP BY user_id, cat, wnum
)
SELECT session_id, category, true AS in_stream, true AS in_batch, event_count AS stream_events,
    event_count AS batch_events, true AS matches
FROM windows;
