"""Order turnover per day, booked from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.time import utc_date
from sessionmart.operators.previous import with_previous

SLICE_CHANGES = 10_000


def daily_order_ledger(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """What each day's changes put into and take out of turnover, per currency.

    A change takes out the version in force before it and puts in its own; a
    deletion puts in nothing.  Orders of the full load are the versions before
    the first change.  Copies of a change (same ``change_seq``) are neighbours
    in their order's history, so they are dropped there, without a shuffle of
    their own.
    """
    columns = ["order_id", "change_seq", "op", "committed_at", "currency", "total_amount"]
    loaded = orders.select(
        "order_id",
        F.lit(None).cast("long").alias("change_seq"),
        F.lit("I").alias("op"),
        F.lit(None).cast("timestamp").alias("committed_at"),
        "currency",
        "total_amount",
    )
    versions = loaded.unionByName(changes.select(*columns))
    first_slice = F.lit(-(2**63)).cast("long")
    slice_of = F.coalesce(F.floor(F.col("change_seq") / SLICE_CHANGES), first_slice)
    history = with_previous(versions, ["order_id"], ["change_seq"], slice_of, ["change_seq", "op", "currency", "total_amount"])
    applied = history.where("change_seq IS NOT NULL AND NOT (change_seq <=> previous.change_seq)")

    def entry(version: str, put_in: int):
        amount = F.coalesce(F.col(f"{version}total_amount").cast("decimal(12,2)"), F.lit(0).cast("decimal(12,2)"))
        booked = F.struct(F.upper(f"{version}currency").alias("currency"), F.lit(put_in).alias("put_in"), amount.alias("amount"))
        return F.when(F.col(f"{version}op") != "D", booked)

    entries = applied.select(
        utc_date(F.col("committed_at")).alias("booked_on"),
        F.explode(F.array_compact(F.array(entry("", 1), entry("previous.", 0)))).alias("entry"),
    ).select("booked_on", "entry.*")
    zero = F.lit(0).cast("decimal(12,2)")
    put_in = F.col("put_in") == 1
    return (
        entries.groupBy("booked_on", "currency")
        .agg(
            F.count_if(put_in).alias("versions_in"),
            F.count_if(~put_in).alias("versions_out"),
            F.sum(F.when(put_in, F.col("amount")).otherwise(zero)).cast("decimal(22,2)").alias("amount_in"),
            F.sum(F.when(put_in, zero).otherwise(F.col("amount"))).cast("decimal(22,2)").alias("amount_out"),
        )
        .withColumn("net_amount", (F.col("amount_in") - F.col("amount_out")).cast("decimal(22,2)"))
    )
