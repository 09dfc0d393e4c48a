"""Repair and replay jobs: late events, incremental gold and the daily load history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.functions.time import utc_date
from sessionmart.operators import clicks as click_ops
from sessionmart.operators import replay as replay_ops
from sessionmart.operators.marts import daily_revenue
from sessionmart.operators.sessionize import task_count
from sessionmart.operators.sessions import enrich_clicks, valid_sessions
from sessionmart.plans import history as history_plans
from sessionmart.plans import silver as silver_plans
from sessionmart.plans.lake import instant, run_folder
from sessionmart.schemas import GOLD_SCHEMA, SESSION_SCHEMA
from sessionmart.sources import tables

DEFAULT_SINCE = "2024-04-01T00:00:00Z"


def repair_late_users(
    spark: SparkSession, silver_path: str, raw: DataFrame, products: DataFrame, since_text: str
) -> DataFrame:
    """Rewrite, in the silver table at ``silver_path``, the rows of users with clicks landed after ``since``.

    Their sessions are rebuilt from all their clean clicks, whenever those
    landed; every old row of theirs goes, so merged or renumbered sessions
    leave nothing stale.  Only the user buckets holding affected users are
    read and rewritten; other users' rows are not touched.
    """
    since = instant(since_text)
    return silver_plans.run_silver_increment(spark, raw, products, silver_path, None, since, since).silver


def _silver_copy(spark: SparkSession, lake_dir: str, folder: str) -> str:
    path = f"{folder}/sessions"
    tables.write_bucketed(history_plans.current_silver(spark, lake_dir), path, SESSION_SCHEMA)
    return path


def replay_late_events(spark: SparkSession, lake_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Current silver (from its commit history) repaired for users with clicks landed after ``since``."""
    folder = run_folder(spark, "replay")
    path = _silver_copy(spark, lake_dir, folder)
    return repair_late_users(
        spark, path, silver_plans.raw_clicks(spark, lake_dir), silver_plans.catalog(spark, lake_dir), since
    )


def replace_days(spark: SparkSession, rows: DataFrame, days: DataFrame, gold_path: str) -> None:
    """Replace the ``days`` of a gold table that has a folder per day; ``rows`` are all of theirs.

    A day without sessions left gets a file without rows.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("activity_date").parquet(gold_path)
    gone = days.where("activity_date IS NOT NULL").join(rows.select("activity_date"), "activity_date", "left_anti")
    columns = T.StructType([f for f in GOLD_SCHEMA.fields if f.name != "activity_date"])
    for day in gone.collect():  # as many as the calendar has at most
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{gold_path}/activity_date={day[0]}")


def incremental_gold_refresh(spark: SparkSession, lake_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Gold after a silver repair, rebuilding only the days whose sessions changed.

    Prior gold is built from silver before the repair, in a folder per day; after
    it, the days holding a session that was added, removed or changed are recomputed
    from the repaired silver (only those days' sessions are aggregated).  The files
    of other days stay as they are.
    """
    folder = run_folder(spark, "gold-refresh")
    silver_path = _silver_copy(spark, lake_dir, folder)
    gold_path = f"{folder}/daily_revenue"
    prior = tables.read_table(spark, silver_path, SESSION_SCHEMA)
    tables.materialize(daily_revenue(prior), gold_path, partition_by=["activity_date"])
    prior_snapshot = f"{folder}/sessions_before_repair"
    tables.materialize(prior, prior_snapshot)

    repaired = repair_late_users(
        spark, silver_path, silver_plans.raw_clicks(spark, lake_dir), silver_plans.catalog(spark, lake_dir), since
    )
    before = tables.read_table(spark, prior_snapshot, SESSION_SCHEMA)
    days = replay_ops.changed_days(before, repaired)
    changed_sessions = replay_ops.on_days(
        repaired.withColumn("activity_date", utc_date(F.col("session_start"))), days, "left_semi"
    ).drop("activity_date")
    replace_days(spark, daily_revenue(changed_sessions), days, gold_path)
    return tables.read_table(spark, gold_path, GOLD_SCHEMA)


def _replay(spark: SparkSession, lake_dir: str, retention_days: int | None = None) -> DataFrame:
    raw = silver_plans.raw_clicks(spark, lake_dir)
    enriched = enrich_clicks(click_ops.clean_clicks(raw), silver_plans.catalog(spark, lake_dir))
    return replay_ops.replay_daily_loads(enriched, replay_ops.landing_dates(raw), retention_days, clicks=raw.count())


def sequential_silver_loads(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Silver after the daily loads in landing order, each re-reading all raw clicks landed so far."""
    return _replay(spark, lake_dir)


def retained_sequential_loads(spark: SparkSession, lake_dir: str, days: int = 30) -> DataFrame:
    """The daily loads as run under ``days`` of raw retention."""
    return _replay(spark, lake_dir, days)


def stale_silver_sessions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows the sequential loads left that a full rebuild does not have."""
    raw = silver_plans.raw_clicks(spark, lake_dir)
    loaded, rebuilt = sequential_silver_loads(spark, lake_dir), silver_plans.silver_rows(spark, lake_dir)
    return replay_ops.stale_rows(loaded, rebuilt, task_count(raw, raw.count()))


def load_days_in_order(
    spark: SparkSession,
    raw: DataFrame,
    products: DataFrame,
    silver_path: str,
    retention_days: int | None = None,
) -> DataFrame:
    """The daily loads run literally: one silver upsert per landing date, in order.

    Each run re-reads the raw clicks landed by the end of its date (within
    the retention, if any) and upserts its valid sessions.  The set-based
    ``replay_daily_loads`` computes the same table in one job; this form is
    what an operator runs day by day, and the tests hold the two equal.
    """
    dates = [r["run_date"] for r in replay_ops.landing_dates(raw).orderBy("run_date").collect()]
    tables.ensure_bucketed_table(spark, silver_path, SESSION_SCHEMA)
    for day in dates:
        end = instant(f"{day.isoformat()}T00:00:00Z") + F.expr("INTERVAL 1 DAY")
        window = raw.filter(F.col("landed_at") < end)
        if retention_days is not None:
            window = window.filter(F.col("landed_at") >= end - F.expr(f"INTERVAL {retention_days * 24} HOURS"))
        staged = valid_sessions(silver_plans.sessions_from_raw(window, products))
        tables.upsert_sessions_by_bucket(spark, staged, silver_path, SESSION_SCHEMA)
    return tables.read_table(spark, silver_path, SESSION_SCHEMA)


def upsert_sessions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Merge a fresh run's valid sessions into current silver (from its commit history) by session_id."""
    folder = run_folder(spark, "upsert")
    path = _silver_copy(spark, lake_dir, folder)
    staged = silver_plans.silver_rows(spark, lake_dir)
    return tables.upsert_sessions_by_bucket(spark, staged, path, SESSION_SCHEMA)
