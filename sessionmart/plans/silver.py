"""Bronze to silver: raw clicks become validated user sessions.

Each public function of (spark, lake_dir) runs one job over the lake's
``click_events`` and ``product_catalog`` tables and returns its result.
Jobs whose purpose is a table write (silver, quarantine) write into a fresh
folder under the session's checkpoint folder and return the table read back.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.operators import clicks as click_ops
from sessionmart.operators import quality
from sessionmart.operators.sessionize import DEFAULT_GAP_SECONDS, DEFAULT_SPLIT_SECONDS, event_gaps, sessionize, task_count
from sessionmart.operators.sessions import (
    category_session_windows as category_windows_op,
    enrich_clicks,
    funnel_from_clicks,
    quarantined_sessions,
    run_counts,
    sessions_from_clicks,
    valid_sessions,
)
from sessionmart.plans.lake import instant, prepare, run_folder, table
from sessionmart.schemas import QUARANTINE_SCHEMA, RAW_CLICK_COLUMNS, SESSION_SCHEMA
from sessionmart.sources import clicks as clicks_zone
from sessionmart.sources import tables
from sessionmart.sources.catalog import conform_catalog

DEFAULT_RUN_AT = "2024-04-20T00:00:00Z"


def raw_clicks(spark: SparkSession, lake_dir: str) -> DataFrame:
    prepare(spark)
    return table(spark, lake_dir, "click_events").select(*RAW_CLICK_COLUMNS)


def catalog(spark: SparkSession, lake_dir: str) -> DataFrame:
    return conform_catalog(table(spark, lake_dir, "product_catalog").select("product_id", "category", "price"))


def sessions_from_raw(
    raw: DataFrame,
    products: DataFrame,
    split_seconds: int = DEFAULT_SPLIT_SECONDS,
    id_style: str = "ordinal",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    tasks: int | None = None,
) -> DataFrame:
    """Raw clicks and catalog to one row per session, before the contract.

    The lookup join comes first so that, when the catalog is broadcast, it
    runs in the scan stage; the clicks are then shuffled once, by (user,
    time slice), and reduced to session pieces before anything else moves.
    """
    return sessions_from_clean(click_ops.clean_clicks(raw), products, split_seconds, id_style, gap_seconds, tasks)


def sessions_from_clean(
    clean: DataFrame,
    products: DataFrame,
    split_seconds: int = DEFAULT_SPLIT_SECONDS,
    id_style: str = "ordinal",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    tasks: int | None = None,
) -> DataFrame:
    """Clean clicks and catalog to one row per session, before the contract."""
    return sessions_from_clicks(enrich_clicks(clean, products), gap_seconds, split_seconds, id_style=id_style, tasks=tasks)


def silver_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The valid sessions a run into an empty silver table holds."""
    return valid_sessions(build_sessions_job(spark, lake_dir))


def silver_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The valid sessions written once as a silver table in a fresh run folder, and read back.

    Jobs that read silver more than once use this, so the click-to-session
    pipeline runs once and later reads scan the compact table.
    """
    path = f"{run_folder(spark, 'silver')}/sessions"
    tables.materialize(silver_rows(spark, lake_dir), path)
    return tables.read_table(spark, path, SESSION_SCHEMA)


@dataclass
class SilverRun:
    """What one bronze-to-silver run produced."""

    silver: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def run_bronze_to_silver(
    spark: SparkSession,
    raw: DataFrame,
    products: DataFrame,
    silver_path: str,
    quarantine_path: str,
    run_at: Column,
    dedup: bool = False,
    id_style: str = "ordinal",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
) -> SilverRun:
    """The batch job: sessionize, enrich, aggregate, split by contract, upsert and quarantine.

    Sessions are computed once and written to a staging table next to
    silver, because the counts, the upsert and the quarantine all read
    them; the written copy cuts the lineage, so a lost executor never sends
    the job back to the raw clicks.  Silver is upserted by session_id and
    never loses rows; quarantine only gains sessions it does not hold yet,
    so a rerun on the same input changes neither table.  With ``dedup``,
    redelivered copies of an event (same five event fields) count once.
    ``id_style="start"`` names sessions by their start instant instead of
    an ordinal, so ids stay stable when raw retention expires older clicks.
    A session ends after more than ``gap_seconds`` without a click; runs into
    one silver table must all use the same gap.
    """
    tasks = task_count(raw, raw.count())
    if dedup:
        raw = click_ops.dedup_events(raw)
    staging = f"{silver_path}.__sessions-{uuid.uuid4().hex[:12]}"
    sessions_from_raw(raw, products, id_style=id_style, gap_seconds=gap_seconds, tasks=tasks).write.mode("overwrite").parquet(staging)
    sessions = tables.read_table(spark, staging, SESSION_SCHEMA)
    try:
        counts = run_counts(sessions).collect()[0]
        tables.ensure_bucketed_table(spark, silver_path, SESSION_SCHEMA)
        tables.ensure_table(spark, quarantine_path, QUARANTINE_SCHEMA)
        silver = tables.upsert_sessions_by_bucket(spark, valid_sessions(sessions), silver_path, SESSION_SCHEMA)
        quarantine = tables.append_quarantine(spark, quarantined_sessions(sessions), quarantine_path, run_at)
    finally:
        tables.remove_own_folder(spark, staging)
    counts_df = spark.createDataFrame(
        [(counts["valid_sessions"], counts["quarantined_sessions"])],
        "valid_sessions bigint, quarantined_sessions bigint",
    )
    return SilverRun(silver, quarantine, counts_df)


def run_silver_increment(
    spark: SparkSession,
    raw: DataFrame,
    products: DataFrame,
    silver_path: str,
    quarantine_path: str | None,
    run_at: Column,
    since: Column,
) -> SilverRun:
    """The incremental batch job: rebuild only users with clean clicks landed after ``since``.

    Session ids are ordinals over a user's whole history, so a changed user
    is rebuilt from all of their clicks and every silver row of theirs is
    replaced (only their user buckets are rewritten); failed sessions of
    those users go to quarantine as in the full job (skipped when
    ``quarantine_path`` is None).  The changed users are written once to a
    small staging table, so the raw clicks are scanned once to find them and
    once to gather their clicks.
    """
    clean = click_ops.clean_clicks(raw)
    users = clean.filter(F.col("landed_at") > since).select("user_id").distinct()
    staging = f"{silver_path}.__sessions-{uuid.uuid4().hex[:12]}"
    users_path = f"{staging}-users"
    users.write.mode("overwrite").parquet(users_path)
    changed_users = spark.read.schema("user_id string").parquet(users_path)
    theirs = clean.join(changed_users, "user_id", "left_semi")
    sessions_from_clean(theirs, products, tasks=task_count(raw, raw.count())).write.mode("overwrite").parquet(staging)
    sessions = tables.read_table(spark, staging, SESSION_SCHEMA)
    try:
        counts = run_counts(sessions).collect()[0]
        tables.ensure_bucketed_table(spark, silver_path, SESSION_SCHEMA)
        silver = tables.replace_user_rows(spark, valid_sessions(sessions), changed_users, silver_path, SESSION_SCHEMA)
        quarantine = None
        if quarantine_path is not None:
            tables.ensure_table(spark, quarantine_path, QUARANTINE_SCHEMA)
            quarantine = tables.append_quarantine(spark, quarantined_sessions(sessions), quarantine_path, run_at)
    finally:
        tables.remove_own_folder(spark, staging)
        tables.remove_own_folder(spark, users_path)
    counts_df = spark.createDataFrame(
        [(counts["valid_sessions"], counts["quarantined_sessions"])],
        "valid_sessions bigint, quarantined_sessions bigint",
    )
    return SilverRun(silver, quarantine, counts_df)


def _run(spark: SparkSession, lake_dir: str, run_at: str = DEFAULT_RUN_AT) -> SilverRun:
    folder = run_folder(spark, "silver")
    return run_bronze_to_silver(
        spark,
        raw_clicks(spark, lake_dir),
        catalog(spark, lake_dir),
        f"{folder}/sessions",
        f"{folder}/quarantine_sessions",
        instant(run_at),
    )


# ---------------------------------------------------------------- query jobs


def read_product_catalog(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The catalog with prices as two-place decimals."""
    prepare(spark)
    return catalog(spark, lake_dir)


def parse_event_times(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every raw click with event_time typed (null where it does not parse)."""
    return click_ops.parse_event_times(raw_clicks(spark, lake_dir))


def filter_clicks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Clean clicks: a user and a parsed event time."""
    return click_ops.clean_clicks(raw_clicks(spark, lake_dir))


def event_gaps_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Clean clicks with each user's previous event time and whole-second gap."""
    return event_gaps(click_ops.clean_clicks(raw_clicks(spark, lake_dir)))


def sessionize_clicks(spark: SparkSession, lake_dir: str, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Clean clicks with their session number and id; a session ends after more than ``gap_seconds`` without a click."""
    return sessionize(click_ops.clean_clicks(raw_clicks(spark, lake_dir)), gap_seconds)


def enrich_clicks_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Clean clicks with category and price looked up in the catalog."""
    return enrich_clicks(click_ops.clean_clicks(raw_clicks(spark, lake_dir)), catalog(spark, lake_dir))


def build_sessions_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per session before the contract is applied."""
    raw = raw_clicks(spark, lake_dir)
    return sessions_from_raw(raw, catalog(spark, lake_dir), tasks=task_count(raw, raw.count()))


def silver_load_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Valid and quarantined session counts of one run."""
    return run_counts(build_sessions_job(spark, lake_dir))


def bronze_to_silver_sessions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Silver after one batch run into an empty table."""
    return _run(spark, lake_dir).silver


def quarantine_failed_sessions(spark: SparkSession, lake_dir: str, run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """The quarantine table after one run into an empty table."""
    return _run(spark, lake_dir, run_at).quarantine


def session_funnel_by_category(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Sessions per day and session category reaching view, then cart, then purchase."""
    return funnel_from_clicks(enrich_clicks_job(spark, lake_dir), by_category=True)


def quarantine_reasons(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Why sessions were quarantined: failed sessions per day and first failing rule."""
    return quality.quarantine_reasons(build_sessions_job(spark, lake_dir))


def category_session_windows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Batch per user and category session windows, for comparison with the stream job."""
    return category_windows_op(enrich_clicks_job(spark, lake_dir))


def session_funnel(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Sessions per day reaching view, then cart, then purchase."""
    return funnel_from_clicks(click_ops.clean_clicks(raw_clicks(spark, lake_dir)))


def dedup_click_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per raw click event, the earliest landed copy."""
    return click_ops.dedup_events(raw_clicks(spark, lake_dir))


def conform_click_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw clicks that fit the silver event schema."""
    return click_ops.conform_events(raw_clicks(spark, lake_dir))


def reject_click_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw clicks that do not fit, with the reason."""
    return click_ops.reject_events(raw_clicks(spark, lake_dir))


def mask_personal_columns(spark: SparkSession, lake_dir: str, salt: str = "lake-salt-2024") -> DataFrame:
    """Raw clicks with salted user hashes and urls without query strings."""
    return click_ops.mask_columns(raw_clicks(spark, lake_dir), salt)


def late_event_users(spark: SparkSession, lake_dir: str, since: str = "2024-04-01T00:00:00Z") -> DataFrame:
    """Users whose clicks landed after ``since`` but happened before it."""
    return click_ops.late_event_users(click_ops.clean_clicks(raw_clicks(spark, lake_dir)), instant(since))


def unmatched_product_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Clicked products missing from the catalog, with click volume."""
    products = table(spark, lake_dir, "product_catalog").select("product_id")
    return click_ops.unmatched_product_events(click_ops.clean_clicks(raw_clicks(spark, lake_dir)), products)


def retain_bronze(spark: SparkSession, lake_dir: str, as_of: str = DEFAULT_RUN_AT, days: int = 30) -> DataFrame:
    """Raw clicks landed within ``days`` before ``as_of``."""
    return clicks_zone.retain_bronze(raw_clicks(spark, lake_dir), instant(as_of), days)


def land_bronze_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Append raw clicks to a fresh raw zone as gzip JSON lines and read the zone back."""
    zone = f"{run_folder(spark, 'raw')}/raw_clicks"
    clicks_zone.land_bronze(raw_clicks(spark, lake_dir), zone)
    return clicks_zone.read_landed(spark, zone)
