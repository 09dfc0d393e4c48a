-- Every version of every order and when it was in force.
-- DuckDB SQL over the lake tables, used to test the Spark job.
WITH entries AS (
    SELECT NULL::BIGINT AS change_seq, NULL AS op, order_id, user_id, status, total_amount, currency, created_at, updated_at,
        NULL::TIMESTAMPTZ AS committed_at
    FROM shop_orders
    UNION ALL
    SELECT DISTINCT ON (change_seq) change_seq, op, order_id, user_id, status, total_amount, currency, created_at, updated_at, committed_at
    FROM order_changes
),
ended AS (
    SELECT e.*, (SELECT min(c.committed_at) FROM order_changes c WHERE c.order_id = e.order_id AND c.change_seq > coalesce(e.change_seq, -1)) AS valid_to
    FROM entries e
)
SELECT order_id, committed_at AS valid_from, valid_to, user_id, status, total_amount, currency, created_at, updated_at
FROM ended
WHERE op IS DISTINCT FROM 'D' AND (committed_at IS NULL OR valid_to IS NULL OR valid_to > committed_at);
