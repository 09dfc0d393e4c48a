-- Raw clicks as landed in the raw zone, with their UTC landing date.
-- DuckDB SQL over the lake tables, used to test the Spark job.
SELECT source_file, landed_at, user_id, event_type, product_id, url, event_time, referrer, CAST(timezone('UTC', landed_at) AS DATE) AS ingest_date FROM click_events;
