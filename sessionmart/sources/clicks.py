"""The raw click zone: landing, reading and retention of JSON-lines files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.functions.time import utc_date
from sessionmart.schemas import RAW_CLICK_SCHEMA

# Timestamp text in landed files: ISO-8601 with microseconds and offset ('Z' for UTC).
LANDED_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

LANDED_SCHEMA = T.StructType(RAW_CLICK_SCHEMA.fields + [T.StructField("ingest_date", T.DateType())])


def read_clicks(spark: SparkSession, path: str, schema: T.StructType = RAW_CLICK_SCHEMA) -> DataFrame:
    """Scan landed gzip JSON-lines click files with a declared schema (no inference pass)."""
    return spark.read.schema(schema).option("timestampFormat", LANDED_TIMESTAMP_FORMAT).json(path)


def read_lines(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """Landed lines as they are, whatever they hold, as ``raw_line``."""
    reader = spark.read if line_end is None else spark.read.option("lineSep", line_end)
    return reader.text(path).select(F.col("value").alias("raw_line"))


def land_bronze(raw: DataFrame, path: str, records_per_file: int = 1_000_000) -> None:
    """Append raw clicks as gzip JSON lines under ``ingest_date=YYYY-MM-DD`` folders.

    Append mode never touches files already landed.  Rows are rebalanced by
    landing date first, so each date gets few, full files (adaptive
    execution splits a date with unusual volume), and capping records per
    file keeps the files small enough to spread over tasks when read back,
    as gzip itself does not split.
    """
    (
        raw.withColumn("ingest_date", utc_date(F.col("landed_at")))
        .hint("rebalance", "ingest_date")
        .write.mode("append")
        .partitionBy("ingest_date")
        .option("compression", "gzip")
        .option("timestampFormat", LANDED_TIMESTAMP_FORMAT)
        .option("maxRecordsPerFile", records_per_file)
        .json(path)
    )


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed zone back with its ``ingest_date`` partition column."""
    return read_clicks(spark, path, LANDED_SCHEMA)


def retain_bronze(raw: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Raw clicks landed at or after ``as_of`` minus ``days`` x 24 hours; event time plays no part.

    On a landed zone the same bound on ``ingest_date`` prunes whole folders.
    """
    cutoff = as_of - F.expr(f"INTERVAL {days * 24} HOURS")
    kept = raw.filter(F.col("landed_at") >= cutoff)
    if "ingest_date" in raw.columns:
        kept = kept.filter(F.col("ingest_date") >= utc_date(cutoff))
    return kept


def evolve_schema(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of an older and a newer layout as one table; columns the old layout lacks are null."""
    return new.unionByName(old, allowMissingColumns=True).select(*new.columns)


def read_evolving_clicks(spark: SparkSession, *paths: str) -> DataFrame:
    """Read click tables written in older and newer layouts as one table.

    Reading with the newest declared schema makes columns that older files
    lack (such as ``referrer``) null for their rows, without merging footers.
    """
    return spark.read.schema(RAW_CLICK_SCHEMA).parquet(*paths)
