-- Silver as it stood at 2024-03-25 from its commit history.
-- DuckDB SQL over the lake tables, used to test the Spark job.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY committed_at DESC) AS rn
    FROM session_loads WHERE committed_at <= TIMESTAMPTZ '2024-03-25 00:00:00+00'
),
as_of AS (
    SELECT session_id, user_id, category, event_count, revenue, session_start, session_end
    FROM latest WHERE rn = 1 AND NOT deleted
)
SELECT * FROM as_of;
