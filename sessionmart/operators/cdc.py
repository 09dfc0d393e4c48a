"""Change-data capture for orders: apply an insert/update/delete log to a full load.

Each order's fate is decided by its change with the highest sequence number;
redelivered copies (same sequence number) are identical and count once.
The winner per order is a ``max_by`` aggregate, which combines partially on
the map side, so an order with thousands of changes never sits whole in one
task.  Applying the winners is one anti-join plus one union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.schemas import ORDER_COLUMNS

_IMAGE = [c for c in ORDER_COLUMNS if c != "order_id"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """The highest-sequence change per order: order_id, change_seq, op and the after-image."""
    value = F.struct(F.col("change_seq"), F.col("op"), *[F.col(c) for c in _IMAGE])
    picked = changes.groupBy("order_id").agg(F.max_by(value, F.col("change_seq")).alias("_c"))
    return picked.select("order_id", *[F.col(f"_c.{c}").alias(c) for c in ["change_seq", "op", *_IMAGE]])


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders after applying the change log: deletes remove, inserts and updates set the after-image."""
    winners = latest_changes(changes)
    untouched = orders.select(*ORDER_COLUMNS).join(winners.select("order_id"), "order_id", "left_anti")
    upserts = winners.filter(F.col("op") != "D").select(*ORDER_COLUMNS)
    return untouched.unionByName(upserts)


def orders_as_of(orders: DataFrame, changes: DataFrame, at: Column) -> DataFrame:
    """Orders as they stood at ``at``: only changes committed at or before it apply."""
    return apply_changes(orders, changes.filter(F.col("committed_at") <= at))


def merge_change_batch(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one micro-batch of changes into a stateful orders table.

    ``state`` carries ``last_seq`` (sequence of the change applied last,
    null for rows of the full load) and ``deleted`` (a tombstone, kept so a
    later-arriving older update cannot resurrect a deleted order).  A change
    replaces the state of its order only when its sequence is higher, so
    batches may arrive out of order or twice without changing the result.
    """
    incoming = latest_changes(batch).select(
        "order_id",
        *_IMAGE,
        F.col("change_seq").alias("last_seq"),
        (F.col("op") == "D").alias("deleted"),
    )
    both = state.unionByName(incoming)
    value = F.struct(*[F.col(c) for c in [*_IMAGE, "last_seq", "deleted"]])
    # Rows of the full load carry no sequence: any change outranks them.
    rank = F.coalesce(F.col("last_seq"), F.lit(-(2**63)))
    merged = both.groupBy("order_id").agg(F.max_by(value, rank).alias("_s"))
    return merged.select("order_id", *[F.col(f"_s.{c}").alias(c) for c in [*_IMAGE, "last_seq", "deleted"]])


def initial_order_state(orders: DataFrame) -> DataFrame:
    """A full load as merge state: no applied sequence, not deleted."""
    return orders.select(*ORDER_COLUMNS).withColumn("last_seq", F.lit(None).cast("long")).withColumn(
        "deleted", F.lit(False)
    )


def visible_orders(state: DataFrame) -> DataFrame:
    """The orders table a reader sees: merge state without tombstones or bookkeeping."""
    return state.filter(~F.col("deleted")).select(*ORDER_COLUMNS)


def logged_orders(orders: DataFrame) -> DataFrame:
    """A full load as the first entries of an order log: no sequence, no time."""
    nothing = {"change_seq": "long", "op": "string", "committed_at": "timestamp"}
    return orders.select(*ORDER_COLUMNS, *[F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()])


def order_log(*parts: DataFrame) -> DataFrame:
    """Log entries of several deliveries, each once, with the time at which later changes ended them.

    Deliveries may overlap and come in any order.
    """
    entries = parts[0].select(*ORDER_COLUMNS, "change_seq", "op", "committed_at")
    for part in parts[1:]:
        entries = entries.unionByName(part.select(entries.columns))
    later = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("change_seq")).rowsBetween(1, Window.unboundedFollowing)
    return entries.dropDuplicates(["order_id", "change_seq"]).withColumn("valid_to", F.min("committed_at").over(later))


def order_versions(log: DataFrame) -> DataFrame:
    """Every version of every order that was ever in force, from a log with ends."""
    in_force = F.col("committed_at").isNull() | F.col("valid_to").isNull() | (F.col("valid_to") > F.col("committed_at"))
    shown = log.filter(in_force & F.coalesce(F.col("op") != "D", F.lit(True)))
    return shown.select("order_id", F.col("committed_at").alias("valid_from"), "valid_to", *_IMAGE)
