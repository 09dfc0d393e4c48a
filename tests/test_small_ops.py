"""Single operators on small built frames (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from sessionmart.operators import clicks as click_ops
from sessionmart.operators.coerce import coerce_types
from sessionmart.operators.marts import customer_cohorts
from sessionmart.operators.quality import check_not_null, check_range
from sessionmart.operators.sessionize import event_gaps, session_starts
from sessionmart.schemas import GOLD_SCHEMA, SESSION_SCHEMA
from sessionmart.sources.clicks import evolve_schema
from tests import builders
from tests.helpers import spark_rows


def test_session_start_flags(spark):
    clean = click_ops.clean_clicks(builders.raw_clicks(spark, builders.EDGE_CLICKS))
    flags = session_starts(event_gaps(clean)).filter("user_id = 'u1'").orderBy("event_time")
    assert [r["is_new_session"] for r in flags.collect()] == [1, 0, 1]


def test_evolve_schema_fills_missing_columns(spark):
    new = builders.raw_clicks(spark, [("a", "view", "p1", "2024-01-01T00:00:00Z")]).fillna({"referrer": "r"})
    old = new.drop("referrer")
    both = evolve_schema(old, new)
    assert both.columns == new.columns
    assert sorted(r["referrer"] or "-" for r in both.collect()) == ["-", "r"]


def test_mask_keeps_nulls_and_cuts_query_strings(spark):
    df = spark.createDataFrame(
        [("a", "/p/1?utm=x&y=2"), (None, None), ("b", "/p/2")], "user_id string, url string"
    )
    got = click_ops.mask_columns(df).collect()
    assert got[1]["user_id"] is None and got[1]["url"] is None
    assert [r["url"] for r in got] == ["/p/1", None, "/p/2"]
    assert len(got[0]["user_id"]) == 64 and got[0]["user_id"] != got[2]["user_id"]


def test_coerce_turns_bad_text_into_null(spark):
    text = spark.createDataFrame(
        [("2024-01-01", "books", "3", "2", "10.50", "1", "0.3333"), ("2024-02-30", "x", "three", "2", "abc", "", "1e-4")],
        ", ".join(f"{c} string" for c in GOLD_SCHEMA.fieldNames()),
    )
    rows = coerce_types(text, GOLD_SCHEMA).collect()
    assert rows[0]["activity_date"] == dt.date(2024, 1, 1) and rows[0]["revenue"] == Decimal("10.50")
    assert rows[1]["activity_date"] is None and rows[1]["sessions"] is None and rows[1]["revenue"] is None
    assert rows[1]["converting_sessions"] is None and rows[1]["conversion_rate"] == 0.0001


def test_checks_treat_nulls_as_passing_ranges(spark):
    df = spark.createDataFrame([(1.0,), (None,), (-1.0,), (1.5,), (0.0,)], "v double")
    assert check_not_null(df, "v").count() == 1
    assert sorted(r["v"] for r in check_range(df, "v", 0, 1).collect()) == [-1.0, 1.5]


def test_monthly_cohorts(spark):
    def ts(days):
        """A made-up session time."""
        return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=days)

    rows = [("a-1", "a", "x", 1, Decimal("1.00"), ts(0), ts(0)), ("a-2", "a", "x", 1, Decimal("2.00"), ts(40), ts(40)),
            ("b-1", "b", "x", 1, Decimal("0.00"), ts(35), ts(35))]
    sessions = spark.createDataFrame(rows, SESSION_SCHEMA)
    got = sorted(spark_rows(customer_cohorts(sessions, period="month")))
    assert got == [
        ("2024-01-01", 0, 1, 1, "1.0", "1.00"),
        ("2024-01-01", 1, 1, 1, "1.0", "2.00"),
        ("2024-02-01", 0, 1, 1, "1.0", "0.00"),
    ]
