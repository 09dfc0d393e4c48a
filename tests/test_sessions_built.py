"""Session rules on hand-built clicks, and independence from the time-slice size."""

from __future__ import annotations

import pytest
from sessionmart.operators import clicks as click_ops
from sessionmart.operators.marts import daily_revenue
from sessionmart.sources.catalog import conform_catalog
from tests import builders
from tests.helpers import spark_rows


def _random_clicks(n_users=6, n=400, seed=7):
    """Made-up clicks with bursts, ties, exact 30-minute gaps and a hot user."""
    import random

    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = "hot" if i % 3 == 0 else f"u{rnd.randrange(n_users)}"
        minute = rnd.choice([0, 0, 1, 29, 30, 31, 59, 60, 61, 90, 240]) + (i // 40) * 37
        second = rnd.choice([0, 0, 0, 30, 59])
        frac = rnd.choice(["", ".5", ".999999"])
        etype = rnd.choice(["view", "view", "add_to_cart", "purchase", "Purchase"])
        product = rnd.choice(["p1", "p2", "p3", "p9", None])
        h, m = divmod(minute, 60)
        d, h = divmod(h, 24)
        rows.append((user, etype, product, f"2024-01-{1 + d:02d}T{h:02d}:{m:02d}:{second:02d}{frac}Z"))
    return rows


def test_parse_rules(spark):
    texts = [
        ("2024-03-21T09:31:25Z", "2024-03-21T09:31:25"),
        ("2024-03-21T09:31:25.123456+05:30", "2024-03-21T04:01:25.123456"),
        ("2024-03-21T09:31:25", "2024-03-21T09:31:25"),
        ("2024-03-21T09:31:25+18:00", "2024-03-20T15:31:25"),
        ("2024-03-21T09:31:25+18:30", None),
        ("2024-02-30T00:00:00Z", None),
        ("2024-03-21T25:00:00Z", None),
        ("2024-03-21T24:00:00Z", None),
        (" 2024-03-21T09:31:25Z", None),
        ("2024-03-21T09:31:25Z\n", None),
        ("2024-03-21 09:31:25Z", None),
        ("2024-03-21T09:31:25.1234567Z", None),
        ("1710000000000", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "event_time string")
    got = [r[0] for r in spark_rows(click_ops.parse_event_times(df).select("event_time"))]
    assert got == [e for _, e in texts]


def test_price_rounding(spark):
    cat = builders.catalog(
        spark,
        [("a", "x", 19.990000000000002), ("b", "x", 16.465), ("c", "x", 99999999.995), ("d", "x", None),
         ("e", "x", -0.005), ("f", "x", 1e-5), ("g", "x", 99999999.99)],
    )
    got = {r["product_id"]: (None if r["price"] is None else str(r["price"])) for r in conform_catalog(cat).collect()}
    assert got == {"a": "19.99", "b": "16.47", "c": None, "d": None, "e": "-0.01", "f": "0.00", "g": "99999999.99"}
