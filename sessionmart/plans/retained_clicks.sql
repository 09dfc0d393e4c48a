-- Raw clicks landed within 30 days before 2024-04-20.
-- DuckDB SQL over the lake tables, used to test the Spark job.
SELECT source_file, landed_at, user_id, event_type, product_id, url, event_time, referrer FROM click_events WHERE landed_at >= TIMESTAMPTZ '2024-04-20 00:00:00+00' - INTERVAL 720 HOUR;
