"""Small hand-built inputs shared by the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sessionmart.schemas import RAW_CLICK_SCHEMA

LANDED = dt.datetime(2024, 1, 3, 0, 0, tzinfo=dt.timezone.utc)


def raw_clicks(spark: SparkSession, rows, landed=LANDED) -> DataFrame:
    """Raw click rows from (user, type, product, event_time text[, landed_at]) tuples."""
    full = []
    for i, row in enumerate(rows):
        user, etype, product, etime = row[:4]
        landed_at = row[4] if len(row) > 4 else landed
        full.append((f"f{i % 3}", landed_at, user, etype, product, f"/p/{product}", etime, None))
    return spark.createDataFrame(full, RAW_CLICK_SCHEMA)


def catalog(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [("p1", "books", 10.0), ("p2", "toys", 25.5), ("p3", "home", -5.0)]
    return spark.createDataFrame(rows, "product_id string, category string, price double")


# Edge cases: exact 30-minute gaps, fractional seconds, unknown products,
# negative prices, ties, offsets, midnight crossings, null users, bad times.
EDGE_CLICKS = [
    ("u1", "view", "p1", "2024-01-01T10:00:00Z"),
    ("u1", "purchase", "p2", "2024-01-01T10:30:00Z"),
    ("u1", "purchase", "p1", "2024-01-01T11:00:01Z"),
    ("u2", "view", "p1", "2024-01-01T10:00:00.100Z"),
    ("u2", "view", "p1", "2024-01-01T10:30:00.900Z"),
    ("u3", "purchase", "p9", "2024-01-01T12:00:00Z"),
    ("u4", "view", "p9", "2024-01-01T12:00:00Z"),
    ("u4", "purchase", "p9", "2024-01-01T12:01:00Z"),
    ("u5", "purchase", "p3", "2024-01-01T13:00:00Z"),
    ("u6", "view", "p2", "2024-01-01T14:00:00Z"),
    ("u6", "view", "p1", "2024-01-01T14:00:00Z"),
    ("u7", "view", "p9", "2024-01-01T23:50:00Z"),
    ("u7", "purchase", "p2", "2024-01-02T02:10:00+02:00"),
    (None, "view", "p1", "2024-01-01T15:00:00Z"),
    ("u8", "view", "p1", "not-a-time"),
]

EDGE_SESSIONS = {
    "u1-1": ("books", 2, "25.50", True),
    "u1-2": ("books", 1, "10.00", True),
    "u2-1": ("books", 2, "0.00", True),
    "u3-1": ("unknown", 1, None, False),
    "u4-1": ("unknown", 2, "0.00", True),
    "u5-1": ("home", 1, "-5.00", False),
    "u6-1": ("books", 2, "0.00", True),
    "u7-1": ("toys", 2, "25.50", True),
}
