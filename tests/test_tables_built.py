"""Table jobs on built rows: upsert, idempotent quarantine, the gate, the lock, repair and replays."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path
import tempfile

import pytest
from pyspark.sql import functions as F

from sessionmart.functions.time import parse_iso_instant
from sessionmart.operators.marts import daily_revenue
from sessionmart.plans import gold as gold_plans
from sessionmart.plans import replay as replay_plans
from sessionmart.plans import silver as silver_plans
from sessionmart.operators import replay as replay_ops
from sessionmart.operators import clicks as click_ops
from sessionmart.schemas import SESSION_SCHEMA
from sessionmart.sources import tables
from sessionmart.sources.catalog import conform_catalog
from tests import builders
from tests.helpers import same_rows, spark_rows

def run_at():
    return parse_iso_instant(F.lit("2024-04-20T00:00:00Z"))


def _folder():
    return tempfile.mkdtemp(prefix="sessionmart-test-")


def test_rerun_changes_nothing(spark):
    folder = _folder()
    raw = builders.raw_clicks(spark, builders.EDGE_CLICKS)
    cat = conform_catalog(builders.catalog(spark))
    for _ in range(2):
        run = silver_plans.run_bronze_to_silver(
            spark, raw, cat, f"{folder}/silver", f"{folder}/quarantine", run_at()
        )
        assert run.silver.count() == 6
        assert run.quarantine.count() == 2
        assert spark_rows(run.counts) == [(6, 2)]


def test_upsert_replaces_inserts_and_keeps(spark):
    path = f"{_folder()}/silver"
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    first = spark.createDataFrame([("a-1", "a", "x", 1, None, ts, ts), ("b-1", "b", "x", 1, None, ts, ts)], SESSION_SCHEMA)
    tables.upsert(spark, first, path, ["session_id"], SESSION_SCHEMA)
    second = spark.createDataFrame([("a-1", "a", "y", 5, None, ts, ts), ("c-1", "c", "x", 1, None, ts, ts)], SESSION_SCHEMA)
    merged = {r["session_id"]: r for r in tables.upsert(spark, second, path, ["session_id"], SESSION_SCHEMA).collect()}
    assert set(merged) == {"a-1", "b-1", "c-1"}
    assert merged["a-1"]["category"] == "y" and merged["a-1"]["event_count"] == 5
    repeated = spark.createDataFrame([("d-1", "d", "x", 1, None, ts, ts)] * 2, SESSION_SCHEMA)
    with pytest.raises(ValueError):
        tables.upsert(spark, repeated, path, ["session_id"], SESSION_SCHEMA)
    assert tables.read_table(spark, path, SESSION_SCHEMA).count() == 3


def test_bucketed_writes_touch_only_their_buckets(spark):
    path = f"{_folder()}/silver"
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    users = [f"u{i}" for i in range(40)]
    rows = [(f"{u}-1", u, "x", 1, Decimal("1.00"), ts, ts) for u in users]
    tables.write_bucketed(spark.createDataFrame(rows, SESSION_SCHEMA), path, SESSION_SCHEMA)
    before = {p: os.path.getmtime(os.path.join(path, p)) for p in os.listdir(path) if p.startswith("user_bucket=")}
    staged = spark.createDataFrame([("u3-1", "u3", "y", 2, Decimal("2.00"), ts, ts)], SESSION_SCHEMA)
    after_upsert = tables.upsert_sessions_by_bucket(spark, staged, path, SESSION_SCHEMA)
    assert after_upsert.count() == 40
    assert after_upsert.filter("session_id = 'u3-1'").collect()[0]["category"] == "y"
    changed = [p for p, t in before.items() if os.path.getmtime(os.path.join(path, p)) != t]
    assert len(changed) == 1
    # Removing every session of the users of one bucket empties it; the table stays right.
    target_bucket = changed[0]
    gone = spark.createDataFrame([], SESSION_SCHEMA)
    ids = [r["user_id"] for r in spark.read.parquet(os.path.join(path, target_bucket)).select("user_id").collect()]
    bucket_users = spark.createDataFrame([(u,) for u in ids], "user_id string")
    replaced = tables.replace_user_rows(spark, gone, bucket_users, path, SESSION_SCHEMA)
    assert replaced.count() == 40 - bucket_users.count()
    with pytest.raises(ValueError):
        plain = f"{_folder()}/plain"
        spark.createDataFrame(rows, SESSION_SCHEMA).write.parquet(plain)
        tables.upsert_sessions_by_bucket(spark, staged, plain, SESSION_SCHEMA)


def test_lock_allows_one_run(spark):
    folder = _folder()
    with tables.run_lock(spark, folder):
        with pytest.raises(RuntimeError):
            with tables.run_lock(spark, folder):
                pass
    with tables.run_lock(spark, folder):
        pass


def _landing_rows():
    """Made-up clicks landing over four days, with late arrivals that merge and renumber sessions."""

    def d(day, hour=1):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    return [
        ("a", "view", "p1", "2024-01-01T10:00:00Z", d(1)),
        ("a", "purchase", "p1", "2024-01-01T11:00:00Z", d(1)),
        ("a", "purchase", "p2", "2024-01-01T12:00:00Z", d(2)),
        ("a", "view", "p2", "2024-01-01T10:35:00Z", d(3)),
        ("a", "purchase", "p3", "2024-01-01T09:00:00Z", d(4)),
        ("b", "view", "p2", "2024-01-02T08:00:00Z", d(2)),
        ("b", "purchase", "p2", "2024-01-02T08:20:00Z", d(4)),
        ("c", "purchase", "p9", "2024-01-01T08:00:00Z", d(1)),
        ("c", "view", "p1", "2024-01-01T08:10:00Z", d(3)),
    ]


def test_replay_reads_a_user_only_when_their_clicks_change(spark):
    """One landing date in a month of daily runs: the run that first reads it and the run that first lacks it."""
    days = [dt.date(2024, 1, 1) + dt.timedelta(k) for k in range(31) if k != 12]
    runs = spark.createDataFrame([(d,) for d in days], "run_date date")
    landed = spark.createDataFrame([("a", days[2])] * 3 + [("b", days[-1])], "user_id string, _landed_date date")
    found = {tuple(r) for r in replay_ops.changing_runs(landed, runs, 10).collect()}
    assert found == {("a", days[2]), ("a", dt.date(2024, 1, 14)), ("b", days[-1])}


def test_replay_tasks_are_sized_by_the_rows_that_runs_make(spark):
    """A user with half of all rows among many others; every piece meets every run of its user once."""
    pieces = spark.range(4000).select(F.when(F.col("id") < 400, 0).otherwise(F.col("id") % 300).cast("string").alias("user_id"), "id")
    runs = pieces.select("user_id").distinct().withColumn("_run", F.explode(F.sequence(F.lit(1), F.when(F.col("user_id") == "0", 90).otherwise(10))))
    joined = replay_ops.pieces_by_run(pieces, runs, 2000)
    assert same_rows(joined.select("user_id", "id", "_run"), pieces.join(runs, "user_id").select("user_id", "id", "_run"))
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 20 and max(sizes) < 10_000


def test_stale_search_deals_sessions_to_as_many_tasks_as_asked(spark):
    """Copies and nulls count: a loaded row stays, as often as it came, unless the rebuild has its equal."""
    row = "CAST(id AS string) session_id, 'u' user_id, CAST(NULL AS string) category, id event_count, CAST(1 AS decimal(12,2)) revenue"
    loaded = spark.range(3000).selectExpr(*row.split(", ", 4), "TIMESTAMP_SECONDS(id) session_start", "CAST(NULL AS timestamp) session_end")
    twice = loaded.where("event_count = 7")
    stale = replay_ops.stale_rows(loaded.union(twice), loaded.where("event_count >= 10"), 30)
    assert same_rows(stale, loaded.where("event_count < 10").union(twice))
    assert stale.rdd.getNumPartitions() == 30


def test_sessions_are_built_in_as_many_tasks_as_asked(spark):
    raw, cat = builders.raw_clicks(spark, builders.EDGE_CLICKS), conform_catalog(builders.catalog(spark))
    sessions = silver_plans.sessions_from_raw(raw, cat, tasks=30)
    assert same_rows(sessions, silver_plans.sessions_from_raw(raw, cat))
    assert sessions.rdd.getNumPartitions() == 30


def test_replay_and_incremental_gold_equal_rebuilds(spark, lake_small):
    replayed = replay_plans.replay_late_events(spark, lake_small)
    incremental = replay_plans.incremental_gold_refresh(spark, lake_small)
    assert same_rows(incremental, daily_revenue(replayed))
    users = replay_ops.affected_users(
        click_ops.clean_clicks(silver_plans.raw_clicks(spark, lake_small)),
        parse_iso_instant(F.lit(replay_plans.DEFAULT_SINCE)),
    )
    rebuilt = silver_plans.silver_rows(spark, lake_small).join(users, "user_id", "left_semi")
    assert same_rows(replayed.join(users, "user_id", "left_semi"), rebuilt)


def test_approx_users_accuracy(spark, lake_mid):
    approx = gold_plans.approx_daily_users(spark, lake_mid)
    exact = gold_plans.gold_rows(spark, lake_mid).select("activity_date", "category", "users")
    rows = approx.join(exact, ["activity_date", "category"]).collect()
    errors = [abs(r["approx_users"] - r["users"]) / r["users"] for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_optional_dedup_counts_copies_once(spark):
    folder = _folder()
    rows = builders.EDGE_CLICKS + builders.EDGE_CLICKS[:3]
    raw = builders.raw_clicks(spark, rows)
    cat = conform_catalog(builders.catalog(spark))
    plain = silver_plans.run_bronze_to_silver(spark, raw, cat, f"{folder}/a", f"{folder}/qa", run_at())
    once = silver_plans.run_bronze_to_silver(spark, raw, cat, f"{folder}/b", f"{folder}/qb", run_at(), dedup=True)
    counts = {r["session_id"]: r["event_count"] for r in plain.silver.collect()}
    deduped = {r["session_id"]: r["event_count"] for r in once.silver.collect()}
    assert counts["u1-1"] == 4 and deduped["u1-1"] == 2


def test_start_ids_keep_history_under_retention(spark):
    folder = _folder()
    cat = conform_catalog(builders.catalog(spark))
    rows = _landing_rows()
    full = builders.raw_clicks(spark, rows)
    first = silver_plans.run_bronze_to_silver(
        spark, full, cat, f"{folder}/s", f"{folder}/q", run_at(), id_style="start"
    ).silver
    starts = {r["session_id"]: r["session_start"] for r in first.collect()}
    kept = set(starts)
    retained = builders.raw_clicks(spark, [r for r in rows if r[4].day >= 2])
    second = silver_plans.run_bronze_to_silver(
        spark, retained, cat, f"{folder}/s", f"{folder}/q", run_at(), id_style="start"
    ).silver
    after = {r["session_id"]: r["session_start"] for r in second.collect()}
    assert kept <= set(after)
    # An id always names the same session start, so no row is overwritten
    # by a different session (ordinal ids would renumber user a here).
    assert all(after[sid] == start for sid, start in starts.items())
    assert all("-2024-" in sid for sid in kept)
