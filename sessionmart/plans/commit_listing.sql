-- The silver table's commits in time order.
-- DuckDB SQL over the lake tables, used to test the Spark job.
SELECT min(committed_at) AS committed_at, snapshot_id, min(operation) AS operation,
    CAST(count(DISTINCT session_id) FILTER (WHERE NOT deleted) AS BIGINT) AS rows_written,
    CAST(count(DISTINCT session_id) FILTER (WHERE deleted) AS BIGINT) AS rows_deleted
FROM session_loads GROUP BY snapshot_id ORDER BY committed_at, snapshot_id;
