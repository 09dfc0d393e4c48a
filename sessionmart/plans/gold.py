"""Silver to gold: the daily revenue mart, its checks, the publication gate and reports.

Gold is small (one row per day and category) but is rebuilt from silver,
which grows with the clicks; every step here is one aggregate over silver or
gold.  The gate checks the candidate while writing it to a staging folder, and
only then puts that folder in the place of published gold.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sessionmart.operators import marts, quality
from sessionmart.plans import silver as silver_plans
from sessionmart.plans.lake import instant, run_folder
from sessionmart.schemas import GOLD_SCHEMA
from sessionmart.sources import tables

DEFAULT_FRESHNESS_AS_OF = "2024-04-16T00:00:00Z"
DEFAULT_REFRESH_AT = "2024-04-15T00:00:00Z"


def gold_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Gold built from the silver a run into an empty table holds."""
    return marts.daily_revenue(silver_plans.silver_rows(spark, lake_dir))


def candidate_gold(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Gold computed from every session, valid or not, so that it can hold bad values."""
    return marts.daily_revenue(silver_plans.build_sessions_job(spark, lake_dir))


def check_report(gold: DataFrame, silver: DataFrame, as_of: Column) -> DataFrame:
    """The declared gold checks and the silver freshness check, one row each."""
    fresh = quality.freshness(silver, as_of)
    return quality.quality_report(gold, quality.gold_checks(), quality.freshness_check_row(fresh))


@dataclass
class Publication:
    report: DataFrame
    published: bool


def publish_if_clean(
    spark: SparkSession, candidate: DataFrame, silver: DataFrame, gold_path: str, as_of: Column
) -> Publication:
    """Write ``candidate`` beside ``gold_path`` and put it in place only if all checks pass.

    Failures are counted while the rows are written, so the staged table is
    neither read again nor copied.  On any failure the published table keeps its
    previous rows (or stays absent), and the report is still returned.
    """
    staging, seen = f"{gold_path}.__candidate-{uuid.uuid4().hex[:12]}", Observation()
    checks = quality.gold_checks()
    candidate.select(*GOLD_SCHEMA.fieldNames()).observe(seen, *quality.failure_counts(checks)).write.parquet(staging)
    counts = spark.createDataFrame([[seen.get[name] for name in checks]], ", ".join(f"{name} long" for name in checks))
    fresh = quality.freshness_check_row(quality.freshness(silver, as_of))
    rows = quality.report_of_counts(counts, fresh).collect()
    ok = all(r["passed"] for r in rows)
    if ok:
        tables.put_in_place(spark, staging, gold_path)
    else:
        tables.remove_own_folder(spark, staging)
    return Publication(spark.createDataFrame(rows, "check_name string, failures bigint, passed boolean"), ok)


def refresh_lake(
    spark: SparkSession,
    raw: DataFrame,
    products: DataFrame,
    folder: str,
    run_at: Column,
    since: Column | None = None,
) -> DataFrame:
    """One scheduled refresh: bronze to silver, quarantine, then gated gold; returns published gold.

    ``run_at`` is the one clock of the run: it stamps quarantined sessions and is
    the moment at which silver must be fresh.  Holds a lock on ``folder`` so only
    one run proceeds at a time.  Every
    step is idempotent, so a rerun on unchanged input changes nothing; a run
    failing part way leaves the previous gold published.  With ``since``
    (the previous run's landing high-water mark) only users with clicks
    landed after it are rebuilt; without it every user is.
    """
    gold_path = f"{folder}/gold/daily_revenue"
    silver_path, quarantine_path = f"{folder}/silver/sessions", f"{folder}/silver/quarantine_sessions"
    with tables.run_lock(spark, folder):
        for path in (gold_path, silver_path, quarantine_path):
            tables.recover_table(spark, path)
        if since is None:
            run = silver_plans.run_bronze_to_silver(spark, raw, products, silver_path, quarantine_path, run_at)
        else:
            run = silver_plans.run_silver_increment(
                spark, raw, products, silver_path, quarantine_path, run_at, since
            )
        publish_if_clean(spark, marts.daily_revenue(run.silver), run.silver, gold_path, run_at)
    return tables.read_table(spark, gold_path, GOLD_SCHEMA) if tables.table_exists(spark, gold_path) else (
        spark.createDataFrame([], GOLD_SCHEMA)
    )


# ---------------------------------------------------------------- query jobs


def build_daily_revenue(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Gold rebuilt from silver and written in full; returns the table read back."""
    path = f"{run_folder(spark, 'gold')}/daily_revenue"
    tables.materialize(gold_rows(spark, lake_dir), path)
    return tables.read_table(spark, path, GOLD_SCHEMA)


def silver_freshness_check(
    spark: SparkSession, lake_dir: str, as_of: str = DEFAULT_FRESHNESS_AS_OF, warn_hours: int = 6, error_hours: int = 24
) -> DataFrame:
    """Age grade of the newest silver session."""
    silver = silver_plans.silver_rows(spark, lake_dir)
    return quality.freshness(silver, instant(as_of), warn_hours=warn_hours, error_hours=error_hours)


def gold_quality_report(spark: SparkSession, lake_dir: str, as_of: str = DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    """Failure counts of the gold checks and the silver freshness check."""
    silver = silver_plans.silver_table(spark, lake_dir)
    return check_report(marts.daily_revenue(silver), silver, instant(as_of))


def publish_gold_if_clean(spark: SparkSession, lake_dir: str, as_of: str = DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    """Gate a freshly built candidate into a new gold folder; returns the check report."""
    silver = silver_plans.silver_table(spark, lake_dir)
    path = f"{run_folder(spark, 'gold')}/daily_revenue"
    return publish_if_clean(spark, marts.daily_revenue(silver), silver, path, instant(as_of)).report


def hourly_lake_refresh(spark: SparkSession, lake_dir: str, run_at: str = DEFAULT_REFRESH_AT) -> DataFrame:
    """One scheduled refresh into a fresh lake folder; returns the published gold."""
    return refresh_lake(
        spark,
        silver_plans.raw_clicks(spark, lake_dir),
        silver_plans.catalog(spark, lake_dir),
        run_folder(spark, "lake"),
        instant(run_at),
    )


def dashboard_kpis(spark: SparkSession, lake_dir: str) -> DataFrame:
    return marts.kpi_totals(gold_rows(spark, lake_dir))


def weighted_kpi_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    silver = silver_plans.silver_table(spark, lake_dir)
    return marts.weighted_kpi_totals(marts.daily_revenue(silver), silver)


def dashboard_revenue_by_category(spark: SparkSession, lake_dir: str) -> DataFrame:
    return marts.revenue_by_category(gold_rows(spark, lake_dir))


def dashboard_conversion_by_category(spark: SparkSession, lake_dir: str) -> DataFrame:
    return marts.conversion_by_category(gold_rows(spark, lake_dir))


def dashboard_revenue_by_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    return marts.revenue_by_day(gold_rows(spark, lake_dir))


def category_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    return marts.category_summary(gold_rows(spark, lake_dir))


def gold_by_revenue(spark: SparkSession, lake_dir: str) -> DataFrame:
    return marts.gold_by_revenue(gold_rows(spark, lake_dir))


def approx_daily_users(spark: SparkSession, lake_dir: str) -> DataFrame:
    return marts.approx_daily_revenue(silver_plans.silver_rows(spark, lake_dir))


def reconcile_gold_to_silver(spark: SparkSession, lake_dir: str) -> DataFrame:
    silver = silver_plans.silver_table(spark, lake_dir)
    return marts.reconcile_gold_to_silver(silver, marts.daily_revenue(silver))


def customer_cohorts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return marts.customer_cohorts(silver_plans.silver_table(spark, lake_dir))


def gold_not_null_violations(spark: SparkSession, lake_dir: str) -> DataFrame:
    return quality.gold_violations(
        candidate_gold(spark, lake_dir), ["activity_date_not_null", "revenue_not_null"], ["revenue"]
    )


def gold_range_violations(spark: SparkSession, lake_dir: str) -> DataFrame:
    return quality.gold_violations(
        candidate_gold(spark, lake_dir),
        ["revenue_non_negative", "conversion_rate_in_range"],
        ["revenue", "conversion_rate"],
    )
