-- One row per raw event: the earliest landed copy.
-- DuckDB SQL over the lake tables, used to test the Spark job.
SELECT source_file, landed_at, user_id, event_type, product_id, url, event_time, referrer FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, event_type, product_id, url, event_time
        ORDER BY landed_at NULLS FIRST, source_file NULLS FIRST, referrer NULLS FIRST) AS rn
    FROM click_events
) WHERE rn = 1;
