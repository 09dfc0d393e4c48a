"""The product catalog: a snapshot replaced whole, keyed by product_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.functions.numeric import price_to_decimal


def conform_catalog(products: DataFrame) -> DataFrame:
    """Catalog rows with price as decimal(10,2); ids and categories kept as stored."""
    return products.select("product_id", "category", price_to_decimal(F.col("price")).alias("price"))


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Scan the Parquet catalog, reading only the three catalog columns."""
    return conform_catalog(spark.read.parquet(path).select("product_id", "category", "price"))
