-- Raw clicks with salted user hashes and urls without query strings.
-- DuckDB SQL over the lake tables, used to test the Spark job.
SELECT source_file, landed_at, sha256('lake-salt-2024' || user_id) AS user_id, event_type, product_id,
    CASE WHEN url IS NULL THEN NULL WHEN strpos(url, '?') > 0 THEN substr(url, 1, strpos(url, '?') - 1) ELSE url END AS url,
    event_time, referrer
FROM click_events;
