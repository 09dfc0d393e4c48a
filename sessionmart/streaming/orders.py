"""Streaming change-data capture: merge each micro-batch of order changes into the orders table.

The table is kept as merge state (after-image, sequence of the change applied
last, delete tombstone) in buckets of orders.  A batch reads and writes only the
buckets of the orders it changes, as version ``batch id`` of each.  A retried
batch starts from the same earlier versions and replaces its own, so a restart
neither skips nor reapplies a batch; and because a change only wins over a lower
sequence, late, repeated or out-of-order deliveries cannot undo newer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sessionmart.operators import cdc
from sessionmart.schemas import ORDER_CHANGE_SCHEMA, ORDER_SCHEMA
from sessionmart.sources import versions

STATE_SCHEMA = T.StructType(
    ORDER_SCHEMA.fields + [T.StructField("last_seq", T.LongType()), T.StructField("deleted", T.BooleanType())]
)


def read_change_stream(spark: SparkSession, folder: str, file_glob: str = "*", files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ORDER_CHANGE_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def start_state(orders: DataFrame, state_root: str) -> None:
    """Seed the merge state with the full load."""
    versions.write_version(cdc.initial_order_state(orders), state_root, "order_id", -1)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str) -> None:
    previous = versions.read_versions(spark, state_root, STATE_SCHEMA, batch_id, versions.buckets_of(batch, "order_id"))
    versions.write_version(cdc.merge_change_batch(previous, batch), state_root, "order_id", batch_id)


def merge_change_stream(
    changes: DataFrame, state_root: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    spark = changes.sparkSession
    writer = changes.writeStream.foreachBatch(lambda df, bid: merge_batch(spark, df, bid, state_root))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def current_orders(spark: SparkSession, state_root: str) -> DataFrame:
    return cdc.visible_orders(versions.read_versions(spark, state_root, STATE_SCHEMA))
