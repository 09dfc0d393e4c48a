"""Access to a lake folder holding one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.config import apply_settings, scratch_folder
from sessionmart.functions.time import parse_iso_instant
from sessionmart.sources import tables


def table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Scan ``<lake_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{lake_dir.rstrip('/')}/{name}.parquet")


def stream_files(spark: SparkSession, lake_dir: str, name: str) -> tuple[str, str]:
    """The folder to stream ``<lake_dir>/<name>.parquet`` from, and the pattern of its files.

    A table stored as part files is its own folder; a single file is streamed
    from the lake folder by its name.
    """
    file_name = f"{name}.parquet"
    fs, path = tables.filesystem(spark, f"{lake_dir.rstrip('/')}/{file_name}")
    return (path.toString(), "*.parquet") if fs.getFileStatus(path).isDirectory() else (lake_dir, file_name)


def instant(value: str) -> Column:
    """An ISO-8601 instant literal."""
    return parse_iso_instant(F.lit(value))


def prepare(spark: SparkSession) -> None:
    """Apply the session settings the jobs rely on."""
    apply_settings(spark)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables one job run writes."""
    return scratch_folder(spark, name)
