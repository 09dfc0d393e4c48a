"""Gold marts built from silver sessions and the dashboard reports built from gold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.functions.numeric import rate_half_up
from sessionmart.functions.time import utc_date, week_start
from sessionmart.operators.sessions import session_contract
from sessionmart.schemas import GOLD_COLUMNS


def daily_revenue(sessions: DataFrame, by: Sequence[str] = ("category",)) -> DataFrame:
    """The gold mart: per UTC start date and category, sessions, users, revenue and conversion.

    ``by`` names the columns that share the date's sessions out.

    Silver holds one row per session_id (the upsert refuses repeated keys),
    so counting session ids is the distinct count; only users need a
    distinct aggregate, which keeps the plan to a single distinct group
    instead of an Expand over two.  A session crossing midnight counts on
    its start date.
    """
    daily = (
        sessions.withColumn("activity_date", utc_date(F.col("session_start")))
        .groupBy("activity_date", *by)
        .agg(
            F.count("session_id").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
            F.count_if(F.col("revenue") > 0).cast("long").alias("converting_sessions"),
        )
    )
    return daily.withColumn(
        "conversion_rate", rate_half_up(F.col("converting_sessions"), F.col("sessions"))
    ).select("activity_date", *by, *[c for c in GOLD_COLUMNS if c not in ("activity_date", "category")])


def gap_comparison(sessions: DataFrame, gaps: Sequence[int]) -> DataFrame:
    """Totals of the sessions that each of the ``gaps`` gives (column ``gap_minutes``); one row per gap, even without sessions."""
    ok = session_contract()
    totals = sessions.groupBy("gap_minutes").agg(
        F.count_if(ok).alias("valid_sessions"),
        F.count_if(~ok).alias("quarantined_sessions"),
        F.sum("event_count").alias("clicks"),
        F.sum(F.when(ok, F.col("revenue"))).cast("decimal(32,2)").alias("revenue"),
        F.count_if(ok & (F.col("revenue") > 0)).alias("converting_sessions"),
    )
    every_gap = sessions.sparkSession.createDataFrame([(g,) for g in gaps], "gap_minutes int")
    counts = ["valid_sessions", "quarantined_sessions", "clicks", "converting_sessions"]
    return (
        every_gap.join(totals, "gap_minutes", "left")
        .fillna(0, counts)
        .withColumn("conversion_rate", rate_half_up(F.col("converting_sessions"), F.col("valid_sessions")))
    )


def approx_daily_revenue(sessions: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Gold with approximate distinct users (HyperLogLog++), exact elsewhere.

    The sketch is merged map-side, so no group ever holds its user list.
    """
    return (
        sessions.withColumn("activity_date", utc_date(F.col("session_start")))
        .groupBy("activity_date", "category")
        .agg(
            F.count("session_id").alias("sessions"),
            F.approx_count_distinct("user_id", relative_error).cast("double").alias("approx_users"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
            F.count_if(F.col("revenue") > 0).cast("long").alias("converting_sessions"),
        )
        .select("activity_date", "category", "sessions", "approx_users", "revenue", "converting_sessions")
    )


def _avg_rate():
    """Mean of four-place rates, exact: rates are summed as whole 1/10000 units,
    so the only rounding is the final division, and the result does not depend
    on summation order."""
    units = F.round(F.col("conversion_rate") * F.lit(10000)).cast("long")
    return F.sum(units) / (F.count("conversion_rate") * F.lit(10000.0))


def kpi_totals(gold: DataFrame) -> DataFrame:
    """Dashboard headline row: revenue, sessions, summed per-day users, unweighted mean conversion."""
    return gold.agg(
        F.sum("revenue").cast("decimal(32,2)").alias("total_revenue"),
        F.sum("sessions").cast("long").alias("total_sessions"),
        F.sum("users").cast("long").alias("summed_users"),
        _avg_rate().alias("avg_conversion"),
    )


def weighted_kpi_totals(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Headline row with true distinct users and session-weighted conversion added."""
    totals = gold.agg(
        F.sum("revenue").cast("decimal(32,2)").alias("total_revenue"),
        F.sum("sessions").cast("long").alias("total_sessions"),
        F.sum("users").cast("long").alias("summed_users"),
        _avg_rate().alias("avg_conversion"),
        F.sum("converting_sessions").cast("long").alias("_converting"),
        F.lit(None).cast("long").alias("distinct_users"),
    )
    users = silver.agg(F.count_distinct("user_id").alias("distinct_users"))
    # Two one-row aggregates side by side: stack them and take each column's
    # only non-null value.
    stacked = totals.unionByName(users, allowMissingColumns=True)
    combined = stacked.agg(*[F.max(c).alias(c) for c in totals.columns])
    return combined.select(
        "total_revenue",
        "total_sessions",
        "summed_users",
        "distinct_users",
        "avg_conversion",
        rate_half_up(F.col("_converting"), F.col("total_sessions")).alias("weighted_conversion"),
    )


def revenue_by_category(gold: DataFrame) -> DataFrame:
    """Revenue per category, highest first (ties by category)."""
    return (
        gold.groupBy("category")
        .agg(F.sum("revenue").cast("decimal(32,2)").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def conversion_by_category(gold: DataFrame) -> DataFrame:
    """Unweighted mean daily conversion per category, highest first, nulls last."""
    return (
        gold.groupBy("category")
        .agg(_avg_rate().alias("avg_conversion"))
        .orderBy(F.col("avg_conversion").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def revenue_by_day(gold: DataFrame) -> DataFrame:
    """Revenue per day across categories; days without sessions are not filled."""
    return (
        gold.groupBy("activity_date")
        .agg(F.sum("revenue").cast("decimal(32,2)").alias("revenue"))
        .orderBy(F.col("activity_date").asc_nulls_first())
    )


def category_summary(gold: DataFrame) -> DataFrame:
    """Revenue, sessions and mean daily conversion per category, by revenue descending."""
    return (
        gold.groupBy("category")
        .agg(
            F.sum("revenue").cast("decimal(32,2)").alias("revenue"),
            F.sum("sessions").cast("long").alias("sessions"),
            _avg_rate().alias("avg_conversion"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def gold_by_revenue(gold: DataFrame) -> DataFrame:
    """The whole mart by revenue descending (nulls last), then date and category."""
    return gold.orderBy(
        F.col("revenue").desc_nulls_last(),
        F.col("activity_date").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    )


def reconcile_gold_to_silver(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per date, silver's session count and revenue beside gold's, and whether they agree."""
    silver_daily = (
        silver.withColumn("activity_date", utc_date(F.col("session_start")))
        .groupBy("activity_date")
        .agg(
            F.count(F.lit(1)).alias("silver_sessions"),
            F.sum("revenue").cast("decimal(32,2)").alias("silver_revenue"),
        )
    )
    gold_daily = gold.groupBy(F.col("activity_date").alias("_gold_date")).agg(
        F.sum("sessions").cast("long").alias("gold_sessions"),
        F.sum("revenue").cast("decimal(32,2)").alias("gold_revenue"),
    )
    # Null-safe, so a null date on both sides is one date, not two.
    joined = silver_daily.join(gold_daily, F.col("activity_date").eqNullSafe(F.col("_gold_date")), "full_outer")
    return joined.select(
        F.coalesce("activity_date", "_gold_date").alias("activity_date"),
        F.coalesce("silver_sessions", F.lit(0)).cast("long").alias("silver_sessions"),
        F.coalesce("gold_sessions", F.lit(0)).cast("long").alias("gold_sessions"),
        "silver_revenue",
        "gold_revenue",
    ).withColumn(
        "matches",
        (F.col("silver_sessions") == F.col("gold_sessions"))
        & F.col("silver_revenue").eqNullSafe(F.col("gold_revenue")),
    )


def customer_cohorts(sessions: DataFrame, period: str = "week") -> DataFrame:
    """Cohorts by first-seen week (or month): cohort size, active users, retention and revenue.

    Weeks start on Monday, UTC; with ``period="month"`` the columns keep
    their names but count calendar months.

    The first-seen week comes from a per-user aggregate joined back on
    user_id; unlike a window over each user, this aggregates partially and
    lets adaptive execution split a hot user in the join.
    """
    if period not in ("week", "month"):
        raise ValueError("period must be 'week' or 'month'")
    day = utc_date(F.col("session_start"))
    with_week = sessions.withColumn("_week", week_start(day) if period == "week" else F.trunc(day, "month"))
    firsts = with_week.groupBy("user_id").agg(F.min("_week").alias("cohort_week"))
    since = (
        (F.datediff(F.col("_week"), F.col("cohort_week")) / 7).cast("int")
        if period == "week"
        else F.months_between(F.col("_week"), F.col("cohort_week")).cast("int")
    )
    tagged = with_week.join(firsts, "user_id").withColumn("weeks_since", since)
    sizes = firsts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    activity = tagged.groupBy("cohort_week", "weeks_since").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )
    return activity.join(sizes, "cohort_week").select(
        "cohort_week",
        "weeks_since",
        F.col("cohort_users").cast("long").alias("cohort_users"),
        F.col("active_users").cast("long").alias("active_users"),
        rate_half_up(F.col("active_users"), F.col("cohort_users")).alias("retention"),
        "revenue",
    )


def session_funnel(sessionized: DataFrame) -> DataFrame:
    """Sessions per start day reaching view, then add to cart, then purchase, in time order.

    Per session: the earliest view, the latest purchase and the start come
    from one aggregate.  The earliest cart at or after the first view needs
    that view time, so carts are joined to the per-session row and reduced
    again; both steps aggregate partially, so a long session never sits
    whole in one task.
    """
    per_session = sessionized.groupBy("session_id").agg(
        F.min("event_time").alias("_start"),
        F.min(F.when(F.col("event_type") == "view", F.col("event_time"))).alias("_first_view"),
        F.max(F.when(F.col("event_type") == "purchase", F.col("event_time"))).alias("_last_purchase"),
    )
    carts = sessionized.filter(F.col("event_type") == "add_to_cart").select("session_id", "event_time")
    first_cart = (
        carts.join(per_session.filter(F.col("_first_view").isNotNull()).select("session_id", "_first_view"), "session_id")
        .filter(F.col("event_time") >= F.col("_first_view"))
        .groupBy("session_id")
        .agg(F.min("event_time").alias("_first_cart"))
    )
    flags = per_session.join(first_cart, "session_id", "left").select(
        utc_date(F.col("_start")).alias("activity_date"),
        F.col("_first_view").isNotNull().alias("viewed"),
        F.col("_first_cart").isNotNull().alias("carted"),
        (F.col("_last_purchase") >= F.col("_first_cart")).alias("purchased"),
    )
    return flags.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("viewed").cast("long").alias("viewed"),
        F.count_if("carted").cast("long").alias("carted"),
        F.count_if(F.coalesce("purchased", F.lit(False))).cast("long").alias("purchased"),
    )


# Sketches of 2^13 registers: a standard error of about one per cent, and 8 KB at most.
SKETCH_SIZE = 13


def daily_audience(sessions: DataFrame) -> DataFrame:
    """Per UTC start date and category: the sessions, and a sketch of their users that can be merged with others."""
    return sessions.groupBy(utc_date(F.col("session_start")).alias("activity_date"), "category").agg(
        F.count(F.lit(1)).alias("sessions"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users")
    )


def audience_by_period(daily: DataFrame) -> DataFrame:
    """Sessions and estimated unique users per week, month and overall, for each category and (null) for all.

    Reads the daily figures alone, whose number follows the calendar.
    """
    start = lambda unit: F.trunc("activity_date", unit)
    periods = [("week", start("week")), ("month", start("month")), ("all", F.lit(None).cast("date"))]
    period = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), first.alias("start")) for name, first in periods]))
    spread = daily.withColumn("period", period).withColumn("category", F.explode(F.array("category", F.lit(None))))
    merged = spread.groupBy("period", "category").agg(
        F.sum("sessions").alias("sessions"), F.hll_union_agg("users").alias("users"), F.min("activity_date").alias("first")
    )
    earliest = F.min("first").over(Window.partitionBy())
    return merged.select(
        F.col("period.name").alias("period"),
        F.coalesce("period.start", earliest).alias("period_start"),
        "category",
        "sessions",
        F.hll_sketch_estimate("users").cast("double").alias("approx_users"),
    )
