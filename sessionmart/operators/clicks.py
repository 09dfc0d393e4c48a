"""Row-level operators on raw clicks: typing, cleaning, conforming and masking.

All are narrow transformations (no shuffle) except deduplication and the
per-user / per-product reports, which aggregate with map-side partial
aggregation so a hot user or product never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.text import is_json_object, salted_sha256, strip_query_string
from sessionmart.functions.time import parse_iso_instant
from sessionmart.schemas import CLICK_PAYLOAD_SCHEMA, EVENT_TYPES

EVENT_FIELDS = ["user_id", "event_type", "product_id", "url", "event_time"]


def parse_event_times(raw: DataFrame) -> DataFrame:
    """Replace the raw ``event_time`` text by a UTC timestamp, null where it does not parse."""
    return raw.withColumn("event_time", parse_iso_instant(F.col("event_time")))


def filter_clicks(parsed: DataFrame) -> DataFrame:
    """Clean clicks: parsed rows with both a user and an event time.

    Only null counts as missing; an empty user id is a user of its own.
    """
    return parsed.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


def clean_clicks(raw: DataFrame) -> DataFrame:
    """parse_event_times followed by filter_clicks."""
    return filter_clicks(parse_event_times(raw))


def _known_event_type() -> Column:
    return F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))


def _fits(event_time: Column) -> Column:
    return F.col("user_id").isNotNull() & event_time.isNotNull() & _known_event_type()


def conform_events(raw: DataFrame) -> DataFrame:
    """Rows that fit the silver event schema, with event_time typed.

    A row fits when it has a user, a parseable event time and one of the
    three event types written exactly.  Extra payload columns such as
    ``referrer`` never cause a misfit.
    """
    parsed = parse_event_times(raw)
    return parsed.filter(_fits(F.col("event_time")))


def reject_events(raw: DataFrame) -> DataFrame:
    """Rows that do not fit the silver event schema, raw text kept, with the first failing reason."""
    parsed_time = parse_iso_instant(F.col("event_time"))
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("missing_user_id"))
        .when(parsed_time.isNull(), F.lit("bad_event_time"))
        .when(~_known_event_type(), F.lit("bad_event_type"))
    )
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def dedup_events(raw: DataFrame) -> DataFrame:
    """One row per event, identified by its five event fields (exact text, null equal to null).

    The copy kept is the earliest landed, ties by source file then referrer,
    nulls first.  ``min`` of a struct orders field by field with nulls first,
    and it aggregates partially on the map side, so redelivery bursts of one
    event never gather in one task.
    """
    columns = raw.columns
    first_copy = F.min(F.struct("landed_at", "source_file", "referrer")).alias("_copy")
    return (
        raw.groupBy(*EVENT_FIELDS)
        .agg(first_copy)
        .select(
            *[F.col(f"_copy.{c}").alias(c) if c in ("landed_at", "source_file", "referrer") else F.col(c) for c in columns]
        )
    )


def mask_columns(raw: DataFrame, salt: str = "lake-salt-2024") -> DataFrame:
    """Hide personal data: salted SHA-256 of user_id and urls without query strings."""
    return raw.withColumn("user_id", salted_sha256(F.col("user_id"), salt)).withColumn(
        "url", strip_query_string(F.col("url"))
    )


def late_event_users(clean: DataFrame, since: Column) -> DataFrame:
    """Users with clicks that landed at or after ``since`` but happened before it."""
    late = clean.filter((F.col("landed_at") >= since) & (F.col("event_time") < since))
    return late.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.min("event_time").alias("earliest_event_time"),
        F.max("landed_at").alias("last_landed_at"),
    )


def unmatched_product_events(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clicked products that are missing from the catalog, with their click volume.

    The anti-join needs only the catalog's key column; Spark broadcasts it
    when its measured size is under the broadcast threshold and otherwise
    shuffles both sides, with adaptive execution splitting hot products.
    """
    keys = catalog.select("product_id").filter(F.col("product_id").isNotNull())
    missing = clean.filter(F.col("product_id").isNotNull()).join(keys, "product_id", "left_anti")
    return missing.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Landed lines (``raw_line``) typed as clicks, each with the first ``reason`` why it is none, if any.

    Fields are read by name from a line that is one whole JSON object; extra fields
    and their order don't matter.
    """
    whole = F.coalesce(is_json_object(F.col("raw_line")), F.lit(False))
    fields = lines.select("raw_line", whole.alias("whole"), F.from_json("raw_line", CLICK_PAYLOAD_SCHEMA).alias("_p"))
    typed = fields.select("raw_line", "whole", "_p.*").withColumn("event_time", parse_iso_instant(F.col("event_time")))
    reason = (
        F.when(~F.col("whole"), F.lit("malformed"))
        .when(F.col("user_id").isNull(), F.lit("missing_user_id"))
        .when(F.col("event_time").isNull(), F.lit("bad_event_time"))
        .when(~_known_event_type(), F.lit("bad_event_type"))
    )
    return typed.withColumn("reason", reason).drop("whole")


def clicks_in_lines(typed: DataFrame) -> DataFrame:
    """The typed clicks of the lines that pass."""
    return typed.filter(F.col("reason").isNull()).select(*EVENT_FIELDS)


def rejected_lines(typed: DataFrame) -> DataFrame:
    """The whole text of every line that can't become a clean click, with the reason."""
    return typed.filter(F.col("reason").isNotNull()).select("raw_line", "reason")
