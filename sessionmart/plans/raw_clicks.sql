-- Raw clicks exactly as stored.
-- DuckDB SQL over the lake tables, used to test the Spark job.
SELECT source_file, landed_at, user_id, event_type, product_id, url, event_time, referrer FROM click_events;
