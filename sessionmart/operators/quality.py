"""Data checks on gold and silver, and the check report that gates publication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.time import utc_date


def gold_checks() -> dict[str, Column]:
    """Failure conditions of the gold mart's declared checks, by check name.

    Range bounds are inclusive and a null value passes a range check (the
    not-null checks catch nulls).
    """
    return {
        "activity_date_not_null": F.col("activity_date").isNull(),
        "revenue_not_null": F.col("revenue").isNull(),
        "revenue_non_negative": F.col("revenue") < 0,
        "conversion_rate_in_range": (F.col("conversion_rate") < 0) | (F.col("conversion_rate") > 1),
    }


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def check_range(df: DataFrame, column: str, minimum=None, maximum=None) -> DataFrame:
    """Rows where ``column`` lies outside the inclusive bounds; nulls pass."""
    cond = F.lit(False)
    if minimum is not None:
        cond = cond | (F.col(column) < F.lit(minimum))
    if maximum is not None:
        cond = cond | (F.col(column) > F.lit(maximum))
    return df.filter(F.coalesce(cond, F.lit(False)))


def freshness(
    sessions: DataFrame,
    as_of: Column,
    column: str = "session_end",
    warn_hours: int = 6,
    error_hours: int = 24,
) -> DataFrame:
    """Age of the newest ``column`` value at ``as_of``: pass, warn or error; an empty table is an error."""
    newest = sessions.agg(F.max(column).alias("newest_session_end"))
    age_micros = F.unix_micros(as_of) - F.unix_micros(F.col("newest_session_end"))
    return newest.select(
        "newest_session_end",
        # Whole seconds rounded down, in exact integer arithmetic.
        ((age_micros - F.pmod(age_micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long").alias("age_seconds"),
        F.when(F.col("newest_session_end").isNull(), F.lit("error"))
        .when(age_micros > F.lit(error_hours * 3_600_000_000), F.lit("error"))
        .when(age_micros > F.lit(warn_hours * 3_600_000_000), F.lit("warn"))
        .otherwise(F.lit("pass"))
        .alias("status"),
    )


def failure_counts(checks: Mapping[str, Column]) -> list[Column]:
    """The number of failing rows per check, as aggregates named after the checks."""
    return [F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias(name) for name, cond in checks.items()]


def report_of_counts(counts: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """One row per check from a single row of ``failure_counts``.

    ``extra`` may hold further (check_name, failures) rows, such as the
    freshness check.
    """
    rows = counts.unpivot([], counts.columns, "check_name", "failures")
    if extra is not None:
        rows = rows.unionByName(extra.select("check_name", F.col("failures").cast("long")))
    return rows.withColumn("passed", F.col("failures") == 0)


def quality_report(df: DataFrame, checks: Mapping[str, Column], extra: DataFrame | None = None) -> DataFrame:
    """One row per check with its failure count, from a single pass over ``df``."""
    return report_of_counts(df.agg(*failure_counts(checks)), extra)


def freshness_check_row(fresh: DataFrame) -> DataFrame:
    """The freshness grade as a check row: one failure when the status is 'error'."""
    return fresh.select(
        F.lit("silver_freshness").alias("check_name"),
        F.when(F.col("status") == "error", F.lit(1)).otherwise(F.lit(0)).cast("long").alias("failures"),
    )


def failure_reason() -> Column:
    """The first rule of the session contract a session breaks, or null when it passes."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("missing_user_id"))
        .when(F.col("session_id").isNull(), F.lit("missing_session_id"))
        .when(~(F.col("event_count") > 0), F.lit("no_events"))
        .when(F.col("revenue").isNull(), F.lit("null_revenue"))
        .when(F.col("revenue") < 0, F.lit("negative_revenue"))
    )


def quarantine_reasons(sessions: DataFrame) -> DataFrame:
    """Failed sessions per UTC start date and first failing rule: sessions, users and revenue."""
    failed = sessions.withColumn("reason", failure_reason()).filter(F.col("reason").isNotNull())
    return (
        failed.withColumn("activity_date", utc_date(F.col("session_start")))
        .groupBy("activity_date", "reason")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        )
    )


def gold_violations(candidate: DataFrame, names: list[str], value_columns: list[str]) -> DataFrame:
    """One row per candidate row and failed check among ``names``, from one pass over the candidate."""
    checks = gold_checks()
    failed = F.array(*[F.when(F.coalesce(checks[name], F.lit(False)), F.lit(name)) for name in names])
    return (
        candidate.withColumn("check_name", F.explode(F.array_compact(failed)))
        .select("check_name", "activity_date", "category", *value_columns)
    )
