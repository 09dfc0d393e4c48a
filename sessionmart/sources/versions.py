"""Tables kept as versions of buckets: a write replaces only the buckets that its rows belong to.

A table is a folder of ``bucket=<b>/version=<v>``.  A bucket's rows are those of
its latest version.  A repeated write of a version replaces its own folders, so
jobs can be retried; older versions stay until retention clears them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.sources.tables import filesystem

BUCKETS = 32


def _latest(spark: SparkSession, path: str, before: int | None) -> dict[int, int]:
    """The latest version of each bucket, below ``before`` if given."""
    fs, pattern = filesystem(spark, f"{path}/bucket=*/version=*")
    found: dict[int, int] = {}
    for status in fs.globStatus(pattern) or []:
        version, bucket = (int(part.getName().split("=")[1]) for part in (status.getPath(), status.getPath().getParent()))
        if before is None or version < before:
            found[bucket] = max(version, found.get(bucket, version))
    return found


def read_versions(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
    """The table as its latest versions have it, or only some buckets of it."""
    latest = _latest(spark, path, before)
    wanted = latest if buckets is None else latest.keys() & set(buckets)
    folders = [f"{path}/bucket={b}/version={latest[b]}" for b in sorted(wanted)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def buckets_of(rows: DataFrame, key: str) -> list[int]:
    """The buckets that ``rows`` belong to: at most ``BUCKETS`` small numbers."""
    return [r[0] for r in rows.select(_bucket(key)).distinct().collect()]


def _bucket(key: str):
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket")


def write_version(rows: DataFrame, path: str, key: str, version: int) -> None:
    """Write ``rows`` as the new version of the buckets they belong to."""
    placed = rows.select("*", _bucket(key), F.lit(version).cast("long").alias("version")).hint("rebalance", "bucket")
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "version").parquet(path)


def next_version(spark: SparkSession, path: str) -> int:
    return max(_latest(spark, path, None).values(), default=-1) + 1
