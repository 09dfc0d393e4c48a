"""Time travel over an append-only commit history of the silver session table.

The history holds one row per session written by a commit and one delete
marker per session removed by a commit.  The table as of any moment is the
latest row per session at or before that moment, minus delete markers; a
rollback is a new commit that restores that state, so history stays readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.time import parse_iso_instant
from sessionmart.schemas import SESSION_COLUMNS


def _latest_per_key(df: DataFrame, keys: list[str], order: Column, columns: list[str]) -> DataFrame:
    """For each key, the row with the greatest ``order``.

    ``max_by`` over a struct aggregates partially on the map side, so a key
    with many versions never gathers in one task the way a ``row_number``
    window would.
    """
    value = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.max_by(value, order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns if c not in keys])


def sessions_as_of(history: DataFrame, at: Column) -> DataFrame:
    """The silver table as it stood after the last commit at or before ``at``."""
    upto = history.filter(F.col("committed_at") <= at)
    latest = _latest_per_key(
        upto, ["session_id"], F.col("committed_at"), [c for c in SESSION_COLUMNS if c != "session_id"] + ["deleted"]
    )
    return latest.filter(~F.col("deleted")).select(*SESSION_COLUMNS)


def load_history(history: DataFrame) -> DataFrame:
    """One row per commit, in commit-time order, with rows written and delete markers.

    Copies of a (commit, session) row count once.
    """
    distinct_rows = history.select("snapshot_id", "committed_at", "operation", "session_id", "deleted").dropDuplicates(
        ["snapshot_id", "session_id"]
    )
    return (
        distinct_rows.groupBy("snapshot_id")
        .agg(
            F.min("committed_at").alias("committed_at"),
            F.min("operation").alias("operation"),
            F.count_if(~F.col("deleted")).cast("long").alias("rows_written"),
            F.count_if(F.col("deleted")).cast("long").alias("rows_deleted"),
        )
        .select("committed_at", "snapshot_id", "operation", "rows_written", "rows_deleted")
        .orderBy("committed_at", "snapshot_id")
    )


def rollback_commit(history: DataFrame, at: Column, snapshot_id: int, committed_at: Column) -> DataFrame:
    """A new commit that returns the table to its state at ``at``.

    It rewrites every session of the target state and writes a delete marker
    for every session that is current now but absent from the target state.
    """
    target = sessions_as_of(history, at)
    current = sessions_as_of(history, parse_iso_instant(F.lit("9999-12-31T00:00:00Z")))
    gone = current.select("session_id", "user_id").join(target.select("session_id"), "session_id", "left_anti")
    written = target.withColumn("deleted", F.lit(False))
    markers = gone.select(
        "session_id",
        "user_id",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("category", "string"), ("event_count", "bigint"), ("revenue", "decimal(12,2)"),
            ("session_start", "timestamp"), ("session_end", "timestamp"),
        ]],
        F.lit(True).alias("deleted"),
    )
    return written.unionByName(markers).select(
        F.lit(snapshot_id).cast("long").alias("snapshot_id"),
        committed_at.alias("committed_at"),
        F.lit("rollback").alias("operation"),
        *SESSION_COLUMNS,
        "deleted",
    )
