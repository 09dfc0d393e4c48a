-- Records and bytes landed per destination and arrival date; a record is its data and a line end.
-- DuckDB SQL over the lake tables, used to test the Spark job.
SELECT CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN 'bronze' ELSE 'error' END AS destination,
    CAST(timezone('UTC', arrival_time) AS DATE) AS ingest_date,
    count(*) AS records,
    CAST(sum(strlen(data) + 1) AS BIGINT) AS bytes
FROM click_messages
GROUP BY ALL;
