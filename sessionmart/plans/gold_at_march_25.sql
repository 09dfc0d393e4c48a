-- The gold mart recomputed from silver as of 2024-03-25.
-- DuckDB SQL over the lake tables, used to test the Spark job.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY committed_at DESC) AS rn
    FROM session_loads WHERE committed_at <= TIMESTAMPTZ '2024-03-25 00:00:00+00'
),
as_of AS (
    SELECT session_id, user_id, category, event_count, revenue, session_start, session_end
    FROM latest WHERE rn = 1 AND NOT deleted
)
SELECT CAST(timezone('UTC', session_start) AS DATE) AS activity_date, category,
    CAST(count(DISTINCT session_id) AS BIGINT) AS sessions, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
    CAST(sum(revenue) AS DECIMAL(22, 2)) AS revenue,
    CAST(sum(CASE WHEN revenue > 0 THEN 1 ELSE 0 END) AS BIGINT) AS converting_sessions,
    CASE WHEN count(DISTINCT session_id) = 0 THEN NULL ELSE CAST((CAST(sum(CASE WHEN revenue > 0 THEN 1 ELSE 0 END) AS BIGINT) * 20000 + count(DISTINCT session_id)) // (2 * count(DISTINCT session_id)) AS DOUBLE) / 10000.0 END AS conversion_rate
FROM as_of GROUP BY 1, 2;
