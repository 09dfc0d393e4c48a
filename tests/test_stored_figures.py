"""Stored tables that later deliveries add to: order history, orders by bucket, gold by day, audience sketches."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from sessionmart.operators import cdc, clicks, marts
from sessionmart.plans import analysis, history, replay, silver
from sessionmart.plans.lake import run_folder
from sessionmart.schemas import GOLD_SCHEMA, ORDER_CHANGE_SCHEMA
from sessionmart.sources import tables
from sessionmart.streaming import orders as order_stream
from tests.helpers import same_rows


def _files(path: str) -> dict[str, int]:
    return {str(f): f.stat().st_mtime_ns for f in Path(path.removeprefix("file:")).rglob("*.parquet")}


def test_order_history_takes_deliveries_in_any_order(spark, lake_small):
    orders, changes = history.shop_orders(spark, lake_small), history.order_changes(spark, lake_small)
    path = f"{run_folder(spark, 'history')}/orders"
    late = F.col("change_seq") % 3 == 0
    for part in (changes.filter(~late), cdc.logged_orders(orders), changes.filter(late | (F.col("change_seq") % 5 == 0))):
        history.add_to_order_history(spark, part, path)
    stored = history.stored_order_history(spark, path)
    assert same_rows(stored, history.order_history(spark, lake_small))
    for at in ("2024-03-10T00:00:00Z", history.DEFAULT_AT):
        moment = F.lit(at).cast("timestamp")
        then = stored.filter((F.col("valid_from").isNull() | (F.col("valid_from") <= moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
        expected = history.orders_as_of(spark, lake_small, at)
        assert same_rows(then.select(expected.columns), expected)


def test_a_change_rewrites_one_bucket_of_orders(spark, lake_small):
    path = f"{run_folder(spark, 'orders')}/state"
    orders = history.shop_orders(spark, lake_small)
    order_stream.start_state(orders, path)
    before = _files(path)
    one = orders.limit(1).select(F.lit(1).cast("long").alias("change_seq"), F.lit("D").alias("op"), "*", F.lit(None).cast("timestamp").alias("committed_at"))
    change = spark.createDataFrame(one.collect(), ORDER_CHANGE_SCHEMA)
    order_stream.merge_batch(spark, change, 0, path)
    after = _files(path)
    assert before.items() <= after.items() and len({Path(f).parent for f in after.keys() - before.keys()}) == 1
    assert order_stream.current_orders(spark, path).count() == orders.count() - 1


def test_refresh_leaves_files_of_other_days(spark, lake_small):
    path = f"{run_folder(spark, 'gold')}/daily"
    gold = silver.silver_table(spark, lake_small).transform(marts.daily_revenue).cache()
    tables.materialize(gold, path, partition_by=["activity_date"])
    before = _files(path)
    changed, emptied = [r[0] for r in gold.select("activity_date").distinct().orderBy("activity_date").take(2)]
    rows = gold.filter(F.col("activity_date") == F.lit(changed)).withColumn("sessions", F.col("sessions") + 1)
    days = spark.createDataFrame([(changed,), (emptied,)], "activity_date date")
    replay.replace_days(spark, rows, days, path)
    kept = {f: t for f, t in before.items() if str(changed) not in f and str(emptied) not in f}
    assert kept.items() <= _files(path).items()
    expected = gold.filter(~F.col("activity_date").isin(changed, emptied)).unionByName(rows)
    assert same_rows(tables.read_table(spark, path, GOLD_SCHEMA), expected)


def test_unique_users_of_any_period(spark, lake_mid):
    sessions = silver.silver_table(spark, lake_mid).withColumn("day", F.to_date("session_start"))
    found = {(r.period, r.period_start, r.category): r for r in analysis.unique_users_by_period(spark, lake_mid).collect()}
    first, errors = sessions.agg(F.min("day")).first()[0], []
    for name, start in (("week", F.trunc("day", "week")), ("month", F.trunc("day", "month")), ("all", F.lit(first))):
        for category in (F.col("category"), F.lit(None)):
            exact = sessions.groupBy(start.alias("start"), category.alias("category")).agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("users"))
            for row in exact.collect():
                own = found.pop((name, row.start, row.category))
                assert own.sessions == row.n
                errors.append(abs(own.approx_users - row.users) / row.users)
    assert not found and max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_every_landed_line_is_a_click_or_a_reject(spark):
    """Made-up lines, broken ones included."""
    good = '{"event_type": "view", "user_id": "", "extra": 1, "event_time": "2024-01-01T10:00:00Z"}'
    bad = {
        '{"user_id": "a"': "malformed",
        "": "malformed",
        '{"event_time": 5, "event_type": "x"}': "missing_user_id",
        '{"user_id": "a", "event_time": 1704103200000, "event_type": "view"}': "bad_event_time",
        '{"user_id": "a", "event_time": "2024-01-01T10:00:00Z", "event_type": "View"}': "bad_event_type",
    }
    typed = clicks.typed_lines(spark.createDataFrame([(line,) for line in [good, *bad]], "raw_line string"))
    assert {r.raw_line: r.reason for r in clicks.rejected_lines(typed).collect()} == bad
    assert [r.user_id for r in clicks.clicks_in_lines(typed).collect()] == [""]
