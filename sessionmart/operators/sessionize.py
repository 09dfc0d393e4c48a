"""Gap-based sessionization that stays parallel for hot users.

A plain ``Window.partitionBy("user_id")`` sorts all of one user's clicks in a
single task; a crawler holding a third of the data would then own a third of
the job.  Here each user's timeline is cut into fixed time slices
(``split_seconds``).  The window runs per (user, slice), so a hot user's
clicks spread over as many tasks as it has slices.  A small per-slice table
(one row per user and slice, bounded by time span rather than by data
volume) then carries the last time of the previous slice and the running
session count across slice borders, and is joined back on the same keys the
clicks are already partitioned by.  The result is identical for every slice
size; the tests check that against a whole-user window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.functions.time import whole_seconds

DEFAULT_GAP_SECONDS = 1800
DEFAULT_SPLIT_SECONDS = 3600
TASK_ROWS = 200_000

# Order of a user's clean clicks: time first, then every other column, so
# that only exact repeats are interchangeable.
CLICK_ORDER = ["event_time", "product_id", "event_type", "url", "source_file", "landed_at", "referrer"]


def task_count(df: DataFrame, rows: int, task_rows: int = TASK_ROWS) -> int:
    """How many tasks to deal ``rows`` to, so that none grows with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, rows // task_rows + 1)


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_exceeded: Callable[[Column, Column], Column],
    order_cols: Sequence[str],
    split_seconds: int = DEFAULT_SPLIT_SECONDS,
) -> DataFrame:
    """Add ``_prev_time`` and ``_run_num`` to every row.

    Rows are ordered by ``order_cols`` within ``keys`` (non-null).
    ``_prev_time`` is the time of the row just before, null for the first.
    A row starts a new run when it is the first or when
    ``gap_exceeded(time, prev_time)`` holds; ``_run_num`` counts the run
    starts up to and including the row, so tied times share a number.
    """
    t = F.col(time_col)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    by_slice = Window.partitionBy(*keys, "_slice").orderBy(*order)
    # Keys and slice are never null here (the join below would drop such
    # rows anyway); saying so up front keeps both uses of ``local`` identical,
    # so Spark shuffles the rows once and reuses that exchange for both.
    local = (
        df.withColumn("_slice", F.floor(whole_seconds(t) / F.lit(split_seconds)))
        .filter(reduce(and_, [F.col(c).isNotNull() for c in [*keys, "_slice"]]))
        .withColumn("_prev_local", F.lag(t).over(by_slice))
        .withColumn(
            "_local_start",
            F.when(F.col("_prev_local").isNull(), F.lit(0)).otherwise(
                gap_exceeded(t, F.col("_prev_local")).cast("int")
            ),
        )
        .withColumn("_local_run", F.sum("_local_start").over(by_slice.rowsBetween(Window.unboundedPreceding, 0)))
    )

    by_key = Window.partitionBy(*keys).orderBy("_slice")
    slices = (
        local.groupBy(*keys, "_slice")
        .agg(F.min(t).alias("_first"), F.max(t).alias("_last"), F.sum("_local_start").alias("_inner_starts"))
        .withColumn("_prev_last", F.lag("_last").over(by_key))
        .withColumn(
            "_slice_start",
            F.when(F.col("_prev_last").isNull(), F.lit(1)).otherwise(
                gap_exceeded(F.col("_first"), F.col("_prev_last")).cast("int")
            ),
        )
        .withColumn(
            "_runs_before",
            F.coalesce(
                F.sum(F.col("_slice_start") + F.col("_inner_starts")).over(
                    by_key.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(*keys, "_slice", "_prev_last", "_slice_start", "_runs_before")
    )

    return (
        local.join(slices, [*keys, "_slice"], "inner")
        .withColumn("_prev_time", F.coalesce(F.col("_prev_local"), F.col("_prev_last")))
        .withColumn(
            "_run_num",
            (F.col("_runs_before") + F.col("_slice_start") + F.col("_local_run")).cast("long"),
        )
        .select(*df.columns, "_prev_time", "_run_num")
    )


def local_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_exceeded: Callable[[Column, Column], Column],
    order_cols: Sequence[str],
    split_seconds: int = DEFAULT_SPLIT_SECONDS,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``_slice`` and ``_local_run``: the run number within the row's (keys, time slice).

    ``_local_run`` starts at 0 for the slice's first time and grows at each
    gap found inside the slice.  Rows of one (keys, slice, _local_run) form a
    *piece*: a run, or the part of a run that falls in one slice.  ``tasks``
    sets how many tasks the slices are dealt to.
    """
    t = F.col(time_col)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    by_slice = Window.partitionBy(*keys, "_slice").orderBy(*order)
    prev = F.lag(t).over(by_slice)
    start = F.when(prev.isNull(), F.lit(0)).otherwise(gap_exceeded(t, prev).cast("int"))
    sliced = df.withColumn("_slice", F.floor(whole_seconds(t) / F.lit(split_seconds)))
    if tasks is not None:
        sliced = sliced.repartition(tasks, *keys, "_slice")
    return (
        sliced.withColumn("_local_start", start)
        .withColumn("_local_run", F.sum("_local_start").over(by_slice.rowsBetween(Window.unboundedPreceding, 0)))
        .drop("_local_start")
    )


def stitch_pieces(pieces: DataFrame, keys: Sequence[str], gap_exceeded: Callable[[Column, Column], Column]) -> DataFrame:
    """Number runs across pieces: add ``_run_num`` to rows of (keys, _slice, _local_run, _first, _last).

    Pieces of one key are ordered by slice and local run; a piece starts a
    new run when it is the key's first or when ``gap_exceeded`` holds between
    its first time and the previous piece's last time.  The window runs over
    pieces, whose number per key is bounded by its runs plus its slices.
    """
    by_key = Window.partitionBy(*keys).orderBy("_slice", "_local_run")
    prev_last = F.lag("_last").over(by_key)
    starts = F.when(prev_last.isNull(), F.lit(1)).otherwise(gap_exceeded(F.col("_first"), prev_last).cast("int"))
    return pieces.withColumn("_piece_start", starts).withColumn(
        "_run_num", F.sum("_piece_start").over(by_key.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
    ).drop("_piece_start")


def stitch_overlapping(pieces: DataFrame, keys: Sequence[str], gap_exceeded: Callable[[Column, Column], Column]) -> DataFrame:
    """``stitch_pieces`` for pieces that may overlap in time, since each holds only some of a key's rows.

    A piece starts a new run when ``gap_exceeded`` holds between its first
    time and the latest time of all pieces that begin before it.
    """
    by_key = Window.partitionBy(*keys).orderBy("_first", "_last")
    latest = F.max("_last").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(latest.isNull(), F.lit(1)).otherwise(gap_exceeded(F.col("_first"), latest).cast("int"))
    return pieces.withColumn("_piece_start", starts).withColumn(
        "_run_num", F.sum("_piece_start").over(by_key.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
    ).drop("_piece_start")


def _whole_second_gap(gap_seconds: int | Column) -> Callable[[Column, Column], Column]:
    def exceeded(t: Column, prev: Column) -> Column:
        return (whole_seconds(t) - whole_seconds(prev)) > F.lit(gap_seconds)

    return exceeded


def event_gaps(clean: DataFrame, split_seconds: int = DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Each clean click with the user's previous event time and the gap in whole seconds."""
    numbered = number_runs(
        clean, ["user_id"], "event_time", _whole_second_gap(DEFAULT_GAP_SECONDS), CLICK_ORDER, split_seconds
    )
    return (
        numbered.withColumnRenamed("_prev_time", "prev_event_time")
        .withColumn("gap_seconds", whole_seconds(F.col("event_time")) - whole_seconds(F.col("prev_event_time")))
        .drop("_run_num")
    )


def whole_second_gap(gap_seconds: int | Column = DEFAULT_GAP_SECONDS) -> Callable[[Column, Column], Column]:
    """New session when the whole-second difference exceeds ``gap_seconds``."""
    return _whole_second_gap(gap_seconds)


def session_starts(gaps: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Flag, on event_gaps rows, a user's first event and any event after more than ``gap_seconds``."""
    starts = F.col("prev_event_time").isNull() | (F.col("gap_seconds") > F.lit(gap_seconds))
    return gaps.withColumn("is_new_session", starts.cast("int"))


def sessionize(
    clean: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    split_seconds: int = DEFAULT_SPLIT_SECONDS,
) -> DataFrame:
    """Assign each clean click a session number and id.

    A session starts at a user's first event and after any gap of more than
    ``gap_seconds`` between whole seconds of consecutive distinct times, so
    exactly 1800 s (or 1800.9 s across a fractional pair) stays in one
    session.  Equal times share a session.  The id is ``<user_id>-<n>``.
    """
    numbered = number_runs(
        clean, ["user_id"], "event_time", _whole_second_gap(gap_seconds), CLICK_ORDER, split_seconds
    )
    return (
        numbered.drop("_prev_time")
        .withColumnRenamed("_run_num", "session_num")
        .withColumn("session_id", F.concat_ws("-", F.col("user_id"), F.col("session_num").cast("string")))
    )
