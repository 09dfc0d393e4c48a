-- Turnover of orders per day, currency and channel of the shopper's last visit before ordering.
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
visits AS (
    SELECT user_id, event_time AS started_at,
        coalesce(nullif(regexp_extract(url, '[?&]utm_source=([^&#]*)', 1), ''),
                 nullif(regexp_extract(referrer, '://([^/?#]*)', 1), ''), 'direct') AS channel
    FROM sessionized
    QUALIFY row_number() OVER (PARTITION BY user_id, session_num ORDER BY event_time, product_id NULLS FIRST, event_type NULLS FIRST, url NULLS FIRST, source_file NULLS FIRST, landed_at NULLS FIRST, referrer NULLS FIRST) = 1
),
winners AS (
    SELECT * FROM (SELECT DISTINCT * FROM order_changes)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1
),
applied AS (
    SELECT order_id, user_id, total_amount, currency, created_at
    FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM winners)
    UNION ALL
    SELECT order_id, user_id, total_amount, currency, created_at FROM winners WHERE op <> 'D'
)
SELECT CAST(timezone('UTC', o.created_at) AS DATE) AS ordered_on, v.channel, upper(o.currency) AS currency,
    count(*) AS orders,
    count(DISTINCT o.user_id) AS shoppers,
    CAST(sum(coalesce(CAST(o.total_amount AS DECIMAL(12, 2)), 0)) AS DECIMAL(22, 2)) AS amount
FROM applied o ASOF LEFT JOIN visits v ON o.user_id = v.user_id AND o.created_at >= v.started_at
GROUP BY ALL;
