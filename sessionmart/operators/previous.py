"""What came just before each row of a key, without gathering a hot key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], slice_of: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of ``value_cols`` of the row before, null for a key's first row.

    ``keys`` are non-null.  ``slice_of`` is a non-null number that never falls
    along ``order_cols`` (nulls first).  The window runs per key and slice; only
    the last row of each slice is carried over to the next one.
    """
    sliced = df.withColumn("_slice", slice_of).withColumn("_own", F.struct(*value_cols))
    by_slice = Window.partitionBy(*keys, "_slice").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    lasts = sliced.groupBy(*keys, "_slice").agg(F.max_by("_own", F.struct(*order_cols)).alias("_last"))
    carried = lasts.select(*keys, "_slice", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_carried"))
    return (
        sliced.withColumn("_before", F.lag("_own").over(by_slice))
        .join(carried, [*keys, "_slice"])
        .select(*df.columns, F.coalesce("_before", "_carried").alias("previous"))
    )


def with_latest(df: DataFrame, keys: Sequence[str], time_col: str, slice_of: Column, value_col: str) -> DataFrame:
    """Add ``latest``: the last non-null ``value_col`` of the key at or before each row's time.

    ``keys`` and ``time_col`` are non-null, and no two values of a key share a
    time.  ``slice_of`` is a non-null number that never falls with time; the
    window runs per key and slice, and one value per slice is carried on.
    """
    sliced = df.withColumn("_slice", slice_of)
    so_far = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    known_at = F.when(F.col(value_col).isNotNull(), F.col(time_col))
    lasts = sliced.groupBy(*keys, "_slice").agg(F.max_by(value_col, known_at).alias("_last"))
    carried = lasts.select(*keys, "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    return (
        sliced.withColumn("_within", F.last(value_col, ignorenulls=True).over(so_far))
        .join(carried, [*keys, "_slice"])
        .select(*df.columns, F.coalesce("_within", "_carried").alias("latest"))
    )
