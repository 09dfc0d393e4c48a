-- Orders after applying the whole change log.
-- DuckDB SQL over the lake tables, used to test the Spark job.
WITH changes AS (
    SELECT DISTINCT * FROM order_changes 
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) AS rn FROM changes
    ) WHERE rn = 1
),
applied AS (
    SELECT order_id, user_id, status, total_amount, currency, created_at, updated_at
    FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM winners)
    UNION ALL
    SELECT order_id, user_id, status, total_amount, currency, created_at, updated_at
    FROM winners WHERE op <> 'D'
)
SELECT * FROM applied;
