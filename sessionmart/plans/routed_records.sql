-- Stream records with the path the landing job sends them to.
-- DuckDB SQL over the lake tables, used to test the Spark job.
SELECT sequence_number, arrival_time, data,
    CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN 'bronze' ELSE 'error' END AS destination
FROM click_messages;
