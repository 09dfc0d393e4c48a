-- The catalog with prices as two-place decimals.
-- DuckDB SQL over the lake tables, used to test the Spark job.
WITH catalog AS (
    SELECT product_id, category, try_cast(CAST(price AS VARCHAR) AS DECIMAL(10, 2)) AS price
    FROM product_catalog
)
SELECT * FROM catalog;
