"""Order change capture in batch and as a stream, and stream behaviour on built records."""

from __future__ import annotations

import datetime as dt
import json
import math
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sessionmart.operators import cdc
from sessionmart.schemas import CLICK_MESSAGE_SCHEMA, ORDER_CHANGE_SCHEMA, ORDER_SCHEMA
from sessionmart.sources.catalog import conform_catalog
from sessionmart.streaming import clicks as stream_ops
from sessionmart.streaming import orders as order_stream
from sessionmart.plans import streams as stream_plans
from sessionmart.plans.lake import instant
from tests import builders
from tests.helpers import assert_same_rows, plan_sql, same_rows, spark_rows

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _orders(spark):
    rows = [
        (1, "u1", "placed", Decimal("10.00"), "USD", T0, T0),
        (2, "u2", "placed", Decimal("20.00"), "eur", T0, T0),
        (3, None, "shipped", None, "GBP", T0, T0),
    ]
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def _change(seq, op, order_id, status=None, amount=None):
    """A made-up change-log row; deletes carry no after-image."""
    image = (None, None, None, None, None, None) if op == "D" else ("u9", status, amount, "USD", T0, T0)
    return (seq, op, order_id, *image, T0 + dt.timedelta(seconds=seq))


CHANGES = [
    _change(5, "U", 1, "refunded", Decimal("0.00")),
    _change(3, "U", 1, "shipped", Decimal("10.00")),
    _change(3, "U", 1, "shipped", Decimal("10.00")),
    _change(7, "D", 2),
    _change(6, "U", 2, "shipped", Decimal("20.00")),
    _change(8, "U", 4, "placed", Decimal("4.00")),
    _change(9, "I", 5, "placed", Decimal("5.00")),
]


def test_apply_changes(spark):
    changes = spark.createDataFrame(CHANGES, ORDER_CHANGE_SCHEMA)
    got = {r["order_id"]: r for r in cdc.apply_changes(_orders(spark), changes).collect()}
    assert set(got) == {1, 3, 4, 5}
    assert got[1]["status"] == "refunded" and got[1]["total_amount"] == Decimal("0.00")
    assert got[3]["user_id"] is None and got[3]["total_amount"] is None
    assert got[4]["status"] == "placed"


def test_change_stream_in_any_order_equals_batch(spark):
    folder = tempfile.mkdtemp(prefix="sessionmart-cdc-")
    source, state = f"{folder}/source", f"{folder}/state"
    # Deliver the log in three micro-batches, newest first, with a repeat.
    for part in (CHANGES[3:], CHANGES[:3], CHANGES[:2]):
        spark.createDataFrame(part, ORDER_CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    order_stream.start_state(_orders(spark), state)
    query = order_stream.merge_change_stream(
        order_stream.read_change_stream(spark, source, files_per_trigger=1), state, f"{folder}/ckpt"
    )
    query.awaitTermination()
    expected = cdc.apply_changes(_orders(spark), spark.createDataFrame(CHANGES, ORDER_CHANGE_SCHEMA))
    assert same_rows(order_stream.current_orders(spark, state), expected)
    # A restart with nothing new leaves the table as it is.
    again = order_stream.merge_change_stream(
        order_stream.read_change_stream(spark, source, files_per_trigger=1), state, f"{folder}/ckpt"
    )
    again.awaitTermination()
    assert same_rows(order_stream.current_orders(spark, state), expected)


def _message(seq, user, time_text, arrival):
    """A made-up stream record carrying one click."""
    payload = json.dumps({"user_id": user, "event_type": "view", "product_id": "p1", "url": "/p/1", "event_time": time_text})
    return (str(seq), "shard-1", user, arrival, payload)


def test_late_rows_follow_the_watermark(spark):
    folder = tempfile.mkdtemp(prefix="sessionmart-late-")
    source = f"{folder}/source"
    cat = conform_catalog(builders.catalog(spark))

    def arrive(minute):
        return dt.datetime(2024, 1, 1, 12, minute, tzinfo=dt.timezone.utc)

    runs = [
        [_message(1, "a", "2024-01-01T10:00:00Z", arrive(0)), _message(2, "a", "2024-01-01T10:30:00Z", arrive(0)),
         _message(3, "b", "2024-01-01T12:00:00Z", arrive(0))],
        [_message(4, "c", "2024-01-01T09:00:00Z", arrive(1)), _message(5, "d", "2024-01-01T11:45:00Z", arrive(1)),
         _message(6, "b", "2024-01-01T11:59:50Z", arrive(1))],
    ]
    emitted = []
    for run in runs:
        spark.createDataFrame(run, CLICK_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream_plans.run_session_stream(spark, source, "*", cat, folder)
        emitted.append(spark.read.parquet(f"{folder}/sessions").count())
    final = stream_plans.sessions_so_far(spark, folder)
    windows = sorted((r["user_id"], r["session_start"].isoformat(), r["event_count"]) for r in final.collect())
    assert emitted[0] == 1
    assert windows == [
        ("a", "2024-01-01T10:00:00", 2),
        ("b", "2024-01-01T11:59:50", 2),
        ("d", "2024-01-01T11:45:00", 1),
    ]
    every = spark.createDataFrame(runs[0] + runs[1], CLICK_MESSAGE_SCHEMA)
    enriched = stream_ops.enrich_stream(stream_ops.clean_stream(stream_ops.type_click_records(every)), cat)
    dropped = [r["user_id"] for r in stream_ops.late_click_drops(enriched).collect()]
    assert dropped == ["c"]


def test_streams_go_on_after_a_finished_run(spark):
    """Runs over two deliveries equal one run over both, for sessions and sales, and count redeliveries of sales once."""
    cat = conform_catalog(builders.catalog(spark))
    arrive = lambda minute: dt.datetime(2024, 1, 1, 12, minute, tzinfo=dt.timezone.utc)
    first = [_message(1, "a", "2024-01-01T10:00:00Z", arrive(0)), _message(2, "b", "2024-01-01T10:04:00Z", arrive(0))]
    second = [first[1], _message(3, "b", "2024-01-01T10:04:59Z", arrive(1)), _message(4, "a", "2024-01-01T13:00:00Z", arrive(2))]
    results = []
    for parts in ([first, second], [first + second]):
        folder = tempfile.mkdtemp(prefix="sessionmart-go-on-")
        for part in parts:
            spark.createDataFrame(part, CLICK_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/source")
            stream_plans.run_session_stream(spark, f"{folder}/source", "*", cat, f"{folder}/a")
            sales = stream_plans.run_sales_stream(stream_ops.read_message_stream(spark, f"{folder}/source"), cat, f"{folder}/b")
        results.append((stream_plans.sessions_so_far(spark, f"{folder}/a"), sales))
    assert same_rows(results[0][0], results[1][0]) and same_rows(results[0][1], results[1][1])
    assert sorted((r["window_start"].isoformat(), r["clicks"]) for r in sales.collect()) == [("2024-01-01T10:00:00", 3), ("2024-01-01T13:00:00", 1)]


def test_start_at_newest_skips_on_the_first_start_only(spark):
    folder = tempfile.mkdtemp(prefix="sessionmart-newest-")
    cat = conform_catalog(builders.catalog(spark))
    arrive = lambda minute: dt.datetime(2024, 1, 1, 12, minute, tzinfo=dt.timezone.utc)
    old, new = _message(1, "old", "2024-01-01T12:00:00Z", arrive(0)), _message(2, "new", "2024-01-01T11:59:00Z", arrive(5))
    later = _message(3, "later", "2024-01-01T12:05:30Z", arrive(6))
    for part, start in (([old, new], "2024-01-01T12:05:00Z"), ([old, later], "2024-01-01T13:00:00Z")):
        spark.createDataFrame(part, CLICK_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/source")
        stream_plans.run_session_stream(spark, f"{folder}/source", "*", cat, folder, instant(start), at_newest=True)
    assert sorted(r["user_id"] for r in stream_plans.sessions_so_far(spark, folder).collect()) == ["later", "new"]


def test_landing_retry_replaces_its_files(spark):
    folder = tempfile.mkdtemp(prefix="sessionmart-land-")
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [_message(1, "a", "2024-01-01T10:00:00Z", now), ("2", "s", "k", now, "ping"), ("3", "s", "k", now, '{"user_id": "x"')]
    batch = spark.createDataFrame(rows, CLICK_MESSAGE_SCHEMA)
    for _ in range(2):
        stream_ops.land_batch(batch, 0, f"{folder}/bronze", f"{folder}/error")
    assert spark_rows(stream_ops.read_landed_records(spark, f"{folder}/bronze").select("sequence_number")) == [("1",)]
    errors = sorted(r[0] for r in spark_rows(stream_ops.read_landed_records(spark, f"{folder}/error").select("data")))
    assert errors == ["ping", '{"user_id": "x"']


def test_dedup_keeps_one_per_sequence(spark):
    folder = tempfile.mkdtemp(prefix="sessionmart-dedup-")
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [_message(1, "a", "2024-01-01T10:00:00Z", now)] * 3 + [_message(2, "a", "2024-01-01T10:00:00Z", now)]
    spark.createDataFrame(rows, CLICK_MESSAGE_SCHEMA).write.mode("append").parquet(f"{folder}/source")
    messages = stream_ops.read_message_stream(spark, f"{folder}/source")
    query = stream_ops.write_distinct_records(messages, f"{folder}/sink", f"{folder}/ckpt")
    query.awaitTermination()
    got = sorted(r[0] for r in spark.read.parquet(f"{folder}/sink").select("sequence_number").collect())
    assert got == ["1", "2"]


def test_stream_and_batch_windows_agree(spark, lake_small):
    compared = stream_plans.stream_windows_vs_batch(spark, lake_small)
    rows = compared.collect()
    assert rows and all(r["matches"] for r in rows)
    assert {r["session_id"] for r in rows} == {r["session_id"] for r in rows if r["in_stream"] and r["in_batch"]}


def test_landing_stream_restart_lands_nothing_twice(spark, lake_small):
    folder = tempfile.mkdtemp(prefix="sessionmart-landing-")
    for _ in range(2):
        messages = stream_ops.read_message_stream(spark, lake_small, "click_messages.parquet")
        query = stream_ops.land_stream(messages, f"{folder}/bronze", f"{folder}/error", f"{folder}/ckpt", trigger=None)
        query.awaitTermination()
    landed = stream_ops.read_landed_records(spark, f"{folder}/bronze").count()
    errors = stream_ops.read_landed_records(spark, f"{folder}/error").count()
    assert landed + errors == spark.read.parquet(f"{lake_small}/click_messages.parquet").count()


def test_dedup_catches_redelivery_in_a_later_batch(spark):
    folder = tempfile.mkdtemp(prefix="sessionmart-redelivery-")
    now = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    first = [_message(i, "a", "2024-01-01T10:00:00Z", now + dt.timedelta(seconds=i)) for i in (1, 2, 3)]
    # The consumer restarted: record 2 comes again, identical, with a new one.
    second = [first[1], _message(4, "a", "2024-01-01T10:00:00Z", now + dt.timedelta(seconds=4))]
    # A day later come a copy of record 3 and a new record that arrived 20 minutes before all others.
    third = [_message(5, "a", "2024-01-01T10:00:00Z", now + dt.timedelta(days=1)), first[2], _message(6, "b", "2024-01-01T10:00:00Z", now - dt.timedelta(minutes=20))]
    for part in (first, second, third):
        spark.createDataFrame(part, CLICK_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/source")
    messages = stream_ops.read_message_stream(spark, f"{folder}/source", files_per_trigger=1)
    query = stream_ops.write_distinct_records(messages, f"{folder}/sink", f"{folder}/ckpt")
    query.awaitTermination()
    got = sorted(r[0] for r in spark.read.parquet(f"{folder}/sink").select("sequence_number").collect())
    assert got == ["1", "2", "3", "4", "5", "6"]


def test_change_stream_restarts_mid_log(spark):
    folder = tempfile.mkdtemp(prefix="sessionmart-cdc-restart-")
    source, state = f"{folder}/source", f"{folder}/state"
    order_stream.start_state(_orders(spark), state)
    for part in (CHANGES[4:], CHANGES[:4]):
        spark.createDataFrame(part, ORDER_CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query = order_stream.merge_change_stream(order_stream.read_change_stream(spark, source), state, f"{folder}/ckpt")
        query.awaitTermination()
    expected = cdc.apply_changes(_orders(spark), spark.createDataFrame(CHANGES, ORDER_CHANGE_SCHEMA))
    assert same_rows(order_stream.current_orders(spark, state), expected)


@pytest.mark.parametrize("lake", ["lake_small", "lake_odd"])
@pytest.mark.parametrize("max_bytes", [2_000, stream_plans.MAX_FILE_BYTES])
def test_files_close_at_their_size(spark, request, lake, max_bytes):
    lake_dir = request.getfixturevalue(lake)
    landed = stream_plans.stream_land_by_size(spark, lake_dir, max_bytes).cache()
    assert_same_rows(landed.drop("files", "largest_file"), lake_dir, plan_sql("landed_sizes"))
    for row in landed.collect():
        assert row.largest_file <= max_bytes and math.ceil(row.bytes / max_bytes) <= row.files <= 1 + 2 * row.bytes / max_bytes


def test_records_of_any_size_are_filed(spark):
    sizes = [1, 40, 60, 99, 100, 101, 5000, 50, 51, 49, 50] * 7 + [0]
    records = spark.createDataFrame([(k % 2 or None, "é" * (n // 2) + "x" * (n % 2)) for k, n in enumerate(sizes)], "folder int, data string").repartition(5)
    size = F.octet_length("data") + 1
    files = stream_ops.fill_files(records, ["folder"], 100).groupBy("folder", "file").agg(F.count("*").alias("n"), F.sum(size).alias("bytes")).collect()
    assert sum(f.n for f in files) == len(sizes)
    assert all(f.bytes <= 100 or f.n == 1 for f in files)
    for folder in (None, 1):
        own = [f.bytes for f in files if f.folder == folder]
        assert len(own) <= 1 + 2 * sum(own) / 100


def test_landing_by_size_goes_on_after_a_restart(spark):
    folder = tempfile.mkdtemp(prefix="sessionmart-sized-")
    for part in (range(50), range(40, 90)):  # made-up records, ten of them delivered twice
        rows = [_message(k, "a", "2024-01-01T10:00:00Z", T0 + dt.timedelta(hours=k)) for k in part]
        spark.createDataFrame(rows, CLICK_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/source")
        messages = stream_ops.read_message_stream(spark, f"{folder}/source")
        stream_ops.land_stream(messages, f"{folder}/bronze", f"{folder}/error", f"{folder}/ckpt", None, 1_000).awaitTermination()
    landed = stream_ops.read_landed_records(spark, f"{folder}/bronze").select("sequence_number").collect()
    assert sorted(int(r[0]) for r in landed) == sorted([*range(50), *range(40, 90)])
