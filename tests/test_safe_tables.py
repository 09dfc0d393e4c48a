"""Tables survive failed writes, and streams read every layout of a table."""

from __future__ import annotations

import datetime as dt
import tempfile
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sessionmart.functions.text import is_json_object
from sessionmart.functions.time import utc_date, utc_text
from sessionmart.plans import history, streams
from sessionmart.schemas import SESSION_SCHEMA
from sessionmart.sources import tables


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def part_file_lake(spark, lake_small):
    """The small lake with its stream tables and catalog stored as several part files."""
    folder = tempfile.mkdtemp(prefix="part-files-")
    for name in ("click_messages", "order_changes", "shop_orders", "product_catalog"):
        spark.read.parquet(f"{lake_small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [streams.read_click_stream, streams.stream_session_windows, streams.stream_land_bronze, streams.stream_apply_order_changes],
)
def test_streams_read_part_files_like_one_file(spark, lake_small, part_file_lake, job):
    one_file = _rows(job(spark, lake_small))
    assert one_file and _rows(job(spark, part_file_lake)) == one_file


def test_failed_write_keeps_the_old_table(spark):
    path = f"{tempfile.mkdtemp()}/table"
    tables.materialize(spark.range(3), path)
    with pytest.raises(Exception):
        tables.materialize(spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 3
    tables.materialize(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5


def test_upsert_after_rollback(spark, lake_small):
    folder = tempfile.mkdtemp()
    history.session_history(spark, lake_small).write.parquet(f"{folder}/history")
    silver = history.rollback(spark, f"{folder}/history", f"{folder}/silver", "2024-03-25T00:00:00Z")
    before = silver.count()
    row = ("new-1", "new", None, 1, None, dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 1))
    staged = spark.createDataFrame([row], SESSION_SCHEMA)
    assert tables.upsert_sessions_by_bucket(spark, staged, f"{folder}/silver", SESSION_SCHEMA).count() == before + 1


def test_expired_lock_is_taken_over(spark):
    folder = tempfile.mkdtemp()
    with tables.run_lock(spark, folder):
        with pytest.raises(RuntimeError), tables.run_lock(spark, folder):
            pass
        with tables.run_lock(spark, folder, expires_hours=-1):
            pass


def test_a_run_keeps_its_lock_and_deletes_no_other(spark):
    folder = tempfile.mkdtemp()
    lock = Path(folder, "_run.lock")
    with tables.run_lock(spark, folder, expires_hours=1 / 3600):
        time.sleep(3)  # far longer than the lock would last without renewal
        with pytest.raises(RuntimeError), tables.run_lock(spark, folder, expires_hours=1 / 3600):
            pass
        lock.rename(f"{folder}/taken")
        with tables.run_lock(spark, folder):
            theirs = lock.read_bytes()
            lock.rename(f"{folder}/theirs")
        lock.write_bytes(theirs)
    assert lock.exists()


def test_table_moved_aside_comes_back(spark):
    folder = tempfile.mkdtemp()
    for n in (1, 2):
        tables.materialize(spark.range(n), f"{folder}/t")
    Path(folder, "t").rename(f"{folder}/t.__replaced-x")  # as if the run had ended between its two renames
    tables.recover_table(spark, f"{folder}/t")
    assert spark.read.parquet(f"{folder}/t").count() == 2
    tables.recover_table(spark, f"{folder}/t")
    assert spark.read.parquet(f"{folder}/t").count() == 2


def test_buckets_moved_aside_come_back(spark, monkeypatch):
    path = f"{tempfile.mkdtemp()}/silver"
    day = dt.datetime(2024, 4, 1)
    rows = lambda category: spark.createDataFrame([(f"u{k}-1", f"u{k}", category, 1, None, day, day) for k in range(30)], SESSION_SCHEMA)
    tables.write_bucketed(rows("old"), path, SESSION_SCHEMA)
    move, moves = tables._move, []

    def failing_move(*args):
        if len(moves) == 7:  # an old bucket is aside, its successor not yet in place
            raise OSError("made to fail")
        moves.append(args)
        move(*args)

    monkeypatch.setattr(tables, "_move", failing_move)
    with pytest.raises(OSError):
        tables.upsert_sessions_by_bucket(spark, rows("new"), path, SESSION_SCHEMA)
    monkeypatch.undo()
    held = lambda: tables.read_table(spark, path, SESSION_SCHEMA)
    assert held().count() < 30
    tables.recover_table(spark, path)
    assert held().count() == 30 and held().select("category").distinct().count() == 2
    assert tables.upsert_sessions_by_bucket(spark, rows("new"), path, SESSION_SCHEMA).where("category = 'new'").count() == 30
    tables.write_bucketed(rows("last").limit(1), path, SESSION_SCHEMA)
    tables.recover_table(spark, path)
    assert held().count() == 1


def test_text_after_an_object_is_not_an_object(spark):
    texts = ['{"a":1}', ' {"a":[1,2]} ', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", "ping", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json_object(F.col("t")).alias("x")).collect()
    assert [bool(r.x) for r in rows] == [True, True] + [False] * 6


def test_utc_clock_in_an_hour_that_comes_twice(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        instant = F.timestamp_micros(F.lit(1712421000123456))  # 2024-04-06T16:30:00.123456Z
        row = spark.range(1).select(utc_text(instant, "yyyy-MM-dd HH:mm:ss").alias("t"), utc_date(instant).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.t, row.d) == ("2024-04-06 16:30:00", dt.date(2024, 4, 6))
