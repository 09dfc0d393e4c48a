"""Where shoppers come from, what each channel sells, which product they go to next and what they leave in the cart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.functions.time import utc_date, whole_seconds
from sessionmart.operators.previous import with_latest, with_previous
from sessionmart.operators.sessionize import CLICK_ORDER, DEFAULT_SPLIT_SECONDS, local_runs, stitch_pieces, whole_second_gap

DAY_SECONDS = 86_400


def channel_of(url: Column, referrer: Column) -> Column:
    """Acquisition channel of a click: its utm_source, else the referring host, else 'direct'."""
    source = F.regexp_extract(url, "[?&]utm_source=([^&#]*)", 1)
    host = F.regexp_extract(referrer, "://([^/?#]*)", 1)
    return F.coalesce(F.nullif(source, F.lit("")), F.nullif(host, F.lit("")), F.lit("direct"))


def next_products(sessionized: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` products that most shoppers click right after it in a session.

    Clicks without a product are passed over; a repeated product is no step.
    Steps are counted per shopper before shoppers are counted, so a popular
    pair never gathers its shoppers in one task.
    """
    clicks = sessionized.where("product_id IS NOT NULL").select("user_id", "session_id", *CLICK_ORDER)
    slice_of = F.floor(whole_seconds(F.col("event_time")) / F.lit(DEFAULT_SPLIT_SECONDS))
    steps = (
        with_previous(clicks, ["user_id", "session_id"], CLICK_ORDER, slice_of, ["product_id"])
        .where("previous.product_id <> product_id")
        .select("user_id", F.col("previous.product_id").alias("product_id"), F.col("product_id").alias("next_product_id"))
    )
    pairs = (
        steps.groupBy("product_id", "next_product_id", "user_id")
        .agg(F.count("*").alias("steps"))
        .groupBy("product_id", "next_product_id")
        .agg(F.count("*").alias("shoppers"), F.sum("steps").alias("steps"))
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("shoppers"), F.desc("steps"), "next_product_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("product_id", "rank", "next_product_id", "shoppers", "steps")


def abandoned_carts(enriched: DataFrame) -> DataFrame:
    """Per user and product: the latest carting that no purchase of the product followed.

    ``last_seen`` is the user's latest click of any kind.  Clicks are reduced to one
    row per user and product first, so a busy user never gathers clicks in one task.
    """
    latest = lambda kind: F.max(F.when(F.col("event_type") == kind, F.col("event_time")))
    carts = enriched.groupBy("user_id", "product_id").agg(
        latest("add_to_cart").alias("carted_at"),
        latest("purchase").alias("bought_at"),
        F.max("category").alias("category"),
        F.max("price").alias("price"),
        F.max("event_time").alias("last_click"),
    )
    seen = carts.withColumn("last_seen", F.max("last_click").over(Window.partitionBy("user_id")))
    left = F.col("bought_at").isNull() | (F.col("bought_at") < F.col("carted_at"))
    waiting = seen.filter(F.col("product_id").isNotNull() & F.col("carted_at").isNotNull() & left)
    return waiting.select("user_id", "product_id", "carted_at", "category", "price", "last_seen")


def visits(clean: DataFrame) -> DataFrame:
    """(user_id, started_at, channel) of every session, whether or not it passes the silver contract."""
    gap, first_click = whole_second_gap(), F.min("first_click").alias("first_click")
    clicks = clean.select("user_id", "event_time", F.struct(*CLICK_ORDER).alias("first_click"))
    pieces = (
        local_runs(clicks, ["user_id"], "event_time", gap, ["event_time"])
        .groupBy("user_id", "_slice", "_local_run")
        .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"), first_click)
    )
    sessions = stitch_pieces(pieces, ["user_id"], gap).groupBy("user_id", "_run_num").agg(first_click)
    channel = channel_of(F.col("first_click.url"), F.col("first_click.referrer"))
    return sessions.select("user_id", F.col("first_click.event_time").alias("started_at"), channel.alias("channel"))


def turnover_by_channel(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Orders, shoppers and amount per day, currency and the channel of the shopper's last visit before ordering.

    Orders without such a visit, a user or a time have no channel, so every order
    counts once.  Visits and orders are laid on one timeline per user, cut by day.
    """
    placed = orders.select("user_id", F.col("created_at").alias("at"), F.upper("currency").alias("currency"), "total_amount", F.lit(True).alias("is_order"))
    traceable = F.col("user_id").isNotNull() & F.col("at").isNotNull()
    timeline = placed.where(traceable).unionByName(
        visits.select("user_id", F.col("started_at").alias("at"), "channel"), allowMissingColumns=True
    )
    day = F.floor(whole_seconds(F.col("at")) / F.lit(DAY_SECONDS))
    credited = with_latest(timeline, ["user_id"], "at", day, "channel").where("is_order").drop("channel")
    unknown = placed.where(~traceable).withColumn("latest", F.lit(None).cast("string"))
    amount = F.coalesce(F.col("total_amount").cast("decimal(12,2)"), F.lit(0).cast("decimal(12,2)"))
    return (
        credited.unionByName(unknown)
        .groupBy(utc_date(F.col("at")).alias("ordered_on"), F.col("latest").alias("channel"), "currency")
        .agg(
            F.count("*").alias("orders"),
            F.countDistinct("user_id").alias("shoppers"),
            F.sum(amount).cast("decimal(22,2)").alias("amount"),
        )
    )
