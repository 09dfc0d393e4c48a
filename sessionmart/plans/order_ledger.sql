-- What each day's order changes put into and take out of turnover, per currency.
-- DuckDB SQL over the lake tables, used to test the Spark job.
WITH versions AS (
    SELECT order_id, NULL AS change_seq, 'I' AS op, NULL AS committed_at, currency, total_amount FROM shop_orders
    UNION ALL
    SELECT DISTINCT ON (change_seq) order_id, change_seq, op, committed_at, currency, total_amount FROM order_changes
),
history AS (
    SELECT *, lag(op) OVER w AS old_op, lag(currency) OVER w AS old_currency, lag(total_amount) OVER w AS old_amount
    FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY change_seq NULLS FIRST)
),
entries AS (
    SELECT committed_at, upper(currency) AS currency, 1 AS put_in, coalesce(total_amount, 0) AS amount
    FROM history WHERE change_seq IS NOT NULL AND op <> 'D'
    UNION ALL
    SELECT committed_at, upper(old_currency), 0, coalesce(old_amount, 0)
    FROM history WHERE change_seq IS NOT NULL AND old_op <> 'D'
)
SELECT CAST(timezone('UTC', committed_at) AS DATE) AS booked_on, currency,
    count(*) FILTER (WHERE put_in = 1) AS versions_in,
    count(*) FILTER (WHERE put_in = 0) AS versions_out,
    CAST(sum(CASE WHEN put_in = 1 THEN amount ELSE 0 END) AS DECIMAL(22, 2)) AS amount_in,
    CAST(sum(CASE WHEN put_in = 0 THEN amount ELSE 0 END) AS DECIMAL(22, 2)) AS amount_out,
    CAST(sum(CASE WHEN put_in = 1 THEN amount ELSE -amount END) AS DECIMAL(22, 2)) AS net_amount
FROM entries GROUP BY 1, 2;
