"""Jobs over the silver commit history (``session_loads``) and the orders change log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.operators import cdc
from sessionmart.operators import history as hist
from sessionmart.operators.marts import daily_revenue
from sessionmart.plans.lake import instant, prepare, run_folder, table
from sessionmart.schemas import (
    ORDER_CHANGE_SCHEMA,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    SESSION_LOAD_SCHEMA,
    SESSION_SCHEMA,
)
from sessionmart.sources import tables, versions

ORDER_LOG_SCHEMA = T.StructType(
    ORDER_SCHEMA.fields
    + [
        T.StructField("change_seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)
DEFAULT_AT = "2024-03-25T00:00:00Z"
# Later than any commit: reads the current state of a history.
END_OF_TIME = "9999-12-31T00:00:00Z"


def session_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    prepare(spark)
    return table(spark, lake_dir, "session_loads").select(*SESSION_LOAD_SCHEMA.fieldNames())


def shop_orders(spark: SparkSession, lake_dir: str) -> DataFrame:
    prepare(spark)
    return table(spark, lake_dir, "shop_orders").select(*ORDER_COLUMNS)


def order_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    return table(spark, lake_dir, "order_changes").select(*ORDER_CHANGE_SCHEMA.fieldNames())


def current_silver(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The silver table after its last commit."""
    return hist.sessions_as_of(session_history(spark, lake_dir), instant(END_OF_TIME))


def sessions_as_of(spark: SparkSession, lake_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Silver as it stood after the last commit at or before ``at``."""
    return hist.sessions_as_of(session_history(spark, lake_dir), instant(at))


def daily_revenue_as_of(spark: SparkSession, lake_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """The gold mart recomputed from silver as it stood at ``at``."""
    return daily_revenue(sessions_as_of(spark, lake_dir, at))


def session_load_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Silver's commits in time order with rows written and deleted."""
    return hist.load_history(session_history(spark, lake_dir))


def rollback(spark: SparkSession, history_path: str, silver_path: str, at_text: str) -> DataFrame:
    """Roll silver back to ``at``: append a restoring commit to the history, then rewrite silver from it."""
    history = tables.read_table(spark, history_path, SESSION_LOAD_SCHEMA)
    snapshot = uuid.uuid4().int >> 65
    commit = hist.rollback_commit(history, instant(at_text), snapshot, F.current_timestamp())
    commit.write.mode("append").parquet(history_path)
    restored = hist.sessions_as_of(tables.read_table(spark, history_path, SESSION_LOAD_SCHEMA), instant(END_OF_TIME))
    tables.write_bucketed(restored, silver_path, SESSION_SCHEMA)
    return tables.read_table(spark, silver_path, SESSION_SCHEMA)


def rollback_sessions(spark: SparkSession, lake_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Copy the commit history into a fresh lake folder and roll its silver table back to ``at``."""
    folder = run_folder(spark, "history")
    history_path = f"{folder}/session_history"
    session_history(spark, lake_dir).write.mode("overwrite").parquet(history_path)
    return rollback(spark, history_path, f"{folder}/sessions", at)


def apply_order_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The orders table after applying the whole change log, written and read back."""
    path = f"{run_folder(spark, 'orders')}/orders"
    tables.materialize(cdc.apply_changes(shop_orders(spark, lake_dir), order_changes(spark, lake_dir)), path)
    return tables.read_table(spark, path, ORDER_SCHEMA)


def orders_as_of(spark: SparkSession, lake_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Orders as they stood at ``at``."""
    return cdc.orders_as_of(shop_orders(spark, lake_dir), order_changes(spark, lake_dir), instant(at))


def add_to_order_history(spark: SparkSession, delivered: DataFrame, path: str) -> None:
    """Take log entries into the stored order history, whenever they were committed.

    Only the buckets of the orders they belong to are read and rewritten.
    """
    known = versions.read_versions(spark, path, ORDER_LOG_SCHEMA, buckets=versions.buckets_of(delivered, "order_id"))
    versions.write_version(cdc.order_log(known, delivered), path, "order_id", versions.next_version(spark, path))


def stored_order_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every order and when it was in force."""
    return cdc.order_versions(versions.read_versions(spark, path, ORDER_LOG_SCHEMA))


def order_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The orders' whole past: the full load, then the change log taken into its stored history."""
    path = f"{run_folder(spark, 'order-history')}/orders"
    add_to_order_history(spark, cdc.logged_orders(shop_orders(spark, lake_dir)), path)
    add_to_order_history(spark, order_changes(spark, lake_dir), path)
    return stored_order_history(spark, path)
