-- One stream record per sequence number.
-- DuckDB SQL over the lake tables, used to test the Spark job.
SELECT sequence_number, shard_id, partition_key, arrival_time, data FROM (
    SELECT *, row_number() OVER (PARTITION BY sequence_number ORDER BY arrival_time) AS rn FROM click_messages
) WHERE rn = 1;
