"""Analyses for marketing and finance over clicks, sessions and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.operators import clicks as click_ops
from sessionmart.operators import journeys, ledger, marts
from sessionmart.operators.sessionize import sessionize, task_count
from sessionmart.operators.sessions import enrich_clicks, sessions_by_gap, sessions_from_clicks, valid_sessions
from sessionmart.plans.history import apply_order_changes
from sessionmart.plans.lake import prepare, run_folder, table
from sessionmart.plans.silver import catalog, raw_clicks, silver_rows
from sessionmart.sources import tables


def compare_session_gaps(spark: SparkSession, lake_dir: str, gaps: tuple[int, ...] = (15, 30, 60)) -> DataFrame:
    """Sessions, revenue and conversion under each inactivity gap (minutes), to choose the setting."""
    enriched = enrich_clicks(click_ops.clean_clicks(raw_clicks(spark, lake_dir)), catalog(spark, lake_dir))
    return marts.gap_comparison(sessions_by_gap(enriched, gaps), gaps)


def daily_revenue_by_channel(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily revenue and conversion per product category and acquisition channel."""
    raw = raw_clicks(spark, lake_dir)
    enriched = enrich_clicks(click_ops.clean_clicks(raw), catalog(spark, lake_dir))
    sessions = valid_sessions(sessions_from_clicks(enriched, with_first_click=True, tasks=task_count(raw, raw.count())))
    channel = journeys.channel_of(F.col("first_click.url"), F.col("first_click.referrer"))
    return marts.daily_revenue(sessions.withColumn("channel", channel), ("category", "channel"))


def recommend_next_products(spark: SparkSession, lake_dir: str, k: int = 10) -> DataFrame:
    """For each product the ``k`` products most shoppers go to next within a session."""
    return journeys.next_products(sessionize(click_ops.clean_clicks(raw_clicks(spark, lake_dir))), k)


def daily_order_ledger(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What each day's order changes add to and take from turnover, per currency."""
    prepare(spark)
    return ledger.daily_order_ledger(table(spark, lake_dir, "shop_orders"), table(spark, lake_dir, "order_changes"))


def order_turnover_by_channel(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Turnover of real orders, refunds and deletions included, by the channel that brought the shopper."""
    clean = click_ops.clean_clicks(raw_clicks(spark, lake_dir))
    return journeys.turnover_by_channel(apply_order_changes(spark, lake_dir), journeys.visits(clean))


def abandoned_carts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Products that shoppers put in the cart and haven't bought since."""
    return journeys.abandoned_carts(enrich_clicks(click_ops.clean_clicks(raw_clicks(spark, lake_dir)), catalog(spark, lake_dir)))


def unique_users_by_period(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Unique shoppers per week, month and overall, from figures stored per day."""
    path = f"{run_folder(spark, 'gold')}/daily_audience"
    tables.materialize(marts.daily_audience(silver_rows(spark, lake_dir)), path)
    return marts.audience_by_period(spark.read.parquet(path))
