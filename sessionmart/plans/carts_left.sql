-- Products left in the cart: the latest carting per user and product that no purchase followed.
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
enriched AS (
    SELECT c.*, p.category, p.price FROM clean c LEFT JOIN catalog p ON c.product_id = p.product_id
),
carted AS (
    SELECT user_id, product_id, max(event_time) AS carted_at, any_value(category) AS category, any_value(price) AS price
    FROM enriched WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
    GROUP BY user_id, product_id
)
SELECT user_id, product_id, carted_at, category, price,
    (SELECT max(event_time) FROM clean c WHERE c.user_id = k.user_id) AS last_seen
FROM carted k
WHERE NOT EXISTS (
    SELECT * FROM clean c
    WHERE c.user_id = k.user_id AND c.product_id = k.product_id AND c.event_type = 'purchase' AND c.event_time >= k.carted_at
);
