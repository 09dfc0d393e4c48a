"""Parquet tables addressed by path: create, upsert, append and replace.

A table is never deleted before its replacement is complete: new content is
written to a folder beside the table, which then takes the table's place by
renaming.  The version it replaces stays beside it as ``<table>.__replaced-*``
(single buckets as ``<table>.__buckets-*``) until retention clears it.  Runs are serialised with a lock file (see
``run_lock``).

Session tables are partitioned by a hash bucket of ``user_id``
(``user_bucket``), so all sessions of a user sit in one bucket.  An upsert or
a per-user repair then reads and rewrites only the buckets its users hash
to, not the whole table.
"""

from __future__ import annotations

import contextlib
import threading
import time
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.schemas import QUARANTINE_SCHEMA, SESSION_COLUMNS


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """A table exists once a completed write left its success marker."""
    return path_exists(spark, f"{path}/_SUCCESS")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = filesystem(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def put_in_place(spark: SparkSession, written: str, path: str) -> None:
    """Make the finished folder ``written`` the table at ``path``; the old version moves aside."""
    fs, target = filesystem(spark, path)
    _, source = filesystem(spark, written)
    _, aside = filesystem(spark, f"{path}.__replaced-{uuid.uuid4().hex[:12]}")
    had_table = fs.exists(target)
    if had_table and not fs.rename(target, aside):
        raise OSError(f"cannot move {path} aside")
    if not fs.rename(source, target):
        if had_table:
            fs.rename(aside, target)
        raise OSError(f"cannot put {written} in place of {path}")


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, old = filesystem(spark, source)
    _, new = filesystem(spark, target)
    if not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def _recover_buckets(spark: SparkSession, path: str) -> None:
    """Put back the buckets that an unfinished replacement moved aside without putting others in their place."""
    fs, unfinished = filesystem(spark, f"{path}.__moving-*")
    for run in fs.globStatus(unfinished) or []:
        aside = run.getPath().toString()
        for bucket in sorted(_present_buckets(spark, aside) - _present_buckets(spark, path)):
            _move(spark, f"{aside}/{BUCKET_COLUMN}={bucket}", f"{path}/{BUCKET_COLUMN}={bucket}")
        _move(spark, aside, aside.replace(".__moving-", ".__buckets-"))


def recover_table(spark: SparkSession, path: str) -> None:
    """Undo what a run left unfinished when it ended between moving a version aside and putting its successor in place.

    That holds for whole tables, of which the newest replaced version comes back, and for single buckets.
    """
    fs, target = filesystem(spark, path)
    _, aside = filesystem(spark, f"{path}.__replaced-*")
    versions = [] if fs.exists(target) else list(fs.globStatus(aside) or [])
    if versions:
        fs.rename(max(versions, key=lambda v: v.getModificationTime()).getPath(), target)
    _recover_buckets(spark, path)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Scan a table with its declared schema (no footer inference), optionally only ``columns``.

    Partition columns of the layout (such as ``user_bucket``) are not part
    of the declared schema and are left out.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))


BUCKET_COLUMN = "user_bucket"
DEFAULT_BUCKETS = 64


def bucket_of(column: str = "user_id", buckets: int = DEFAULT_BUCKETS) -> Column:
    """The hash bucket of a key column, 0 to ``buckets`` - 1."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def _bucketed_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BUCKET_COLUMN, T.IntegerType())])


def _read_bucketed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(_bucketed_schema(schema)).parquet(path)


def _rebalanced(df: DataFrame) -> DataFrame:
    """Group rows by bucket before a partitioned write, so each bucket gets few files.

    The rebalance hint lets adaptive execution coalesce small partitions and
    split a skewed bucket (one holding a hot user) across several tasks.
    """
    return df.hint("rebalance", BUCKET_COLUMN)


def write_bucketed(df: DataFrame, path: str, schema: T.StructType, buckets: int = DEFAULT_BUCKETS) -> None:
    """Replace a session table in full, partitioned by the bucket of ``user_id``."""
    written = f"{path}.__written-{uuid.uuid4().hex[:12]}"
    (
        _rebalanced(df.select(*schema.fieldNames()).withColumn(BUCKET_COLUMN, bucket_of("user_id", buckets)))
        .write.partitionBy(BUCKET_COLUMN)
        .parquet(written)
    )
    recover_table(df.sparkSession, path)  # else an unfinished run's buckets could come back into the new version
    put_in_place(df.sparkSession, written, path)


def ensure_bucketed_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty bucketed session table unless it already exists.

    Its first bucket gets a file without rows, so that readers who only know the
    folder find the columns.
    """
    if not table_exists(spark, path):
        written = f"{path}.__written-{uuid.uuid4().hex[:12]}"
        spark.createDataFrame([], schema).write.parquet(f"{written}/{BUCKET_COLUMN}=0")
        fs, marker = filesystem(spark, f"{written}/_SUCCESS")
        fs.create(marker).close()
        put_in_place(spark, written, path)


def _present_buckets(spark: SparkSession, path: str) -> set[int]:
    fs, hpath = filesystem(spark, path)
    if not fs.exists(hpath):
        return set()
    prefix = f"{BUCKET_COLUMN}="
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return {int(n[len(prefix):]) for n in names if n.startswith(prefix)}


def _assert_bucketed(spark: SparkSession, path: str) -> None:
    """Refuse a table whose data files are not laid out in ``user_bucket`` folders."""
    fs, hpath = filesystem(spark, path)
    if fs.exists(hpath) and any(s.getPath().getName().endswith(".parquet") for s in fs.listStatus(hpath)):
        raise ValueError(f"{path} is not partitioned by {BUCKET_COLUMN}; rewrite it with write_bucketed first")


def _replace_buckets(
    spark: SparkSession, merged: DataFrame, path: str, schema: T.StructType, touched: set[int] | None
) -> DataFrame:
    """Put ``merged`` (all rows of the touched buckets, with ``user_bucket``) in place of those buckets.

    Rows are written once, beside the table.  Then each old bucket folder moves
    aside and the finished one takes its place; a touched bucket without rows
    is left out.  A run that ends in between is undone by ``recover_table``.
    """
    staging, run = f"{path}.__staging-{uuid.uuid4().hex[:12]}", uuid.uuid4().hex[:12]
    _rebalanced(merged).write.partitionBy(BUCKET_COLUMN).parquet(staging)
    fresh = _present_buckets(spark, staging)
    old = _present_buckets(spark, path)
    fs, aside = filesystem(spark, f"{path}.__moving-{run}")
    fs.mkdirs(aside)
    for bucket in sorted(fresh | (touched or set())):
        name = f"{BUCKET_COLUMN}={bucket}"
        if bucket in old:
            _move(spark, f"{path}/{name}", f"{path}.__moving-{run}/{name}")
        if bucket in fresh:
            _move(spark, f"{staging}/{name}", f"{path}/{name}")
    _move(spark, f"{path}.__moving-{run}", f"{path}.__buckets-{run}")
    remove_own_folder(spark, staging)
    return read_table(spark, path, schema)


def upsert_sessions_by_bucket(
    spark: SparkSession, staged: DataFrame, path: str, schema: T.StructType, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Upsert sessions by ``session_id`` into a bucketed table, rewriting only the staged users' buckets.

    A session id belongs to one user (it starts with the user id), so its
    current row lives in the same bucket as the staged row.  The target is
    narrowed with a semi-join on the bucket column, which Spark turns into
    dynamic partition pruning, so untouched buckets are neither read nor
    written.  Staged input with a repeated session_id is refused.
    """
    assert_unique_keys(staged, ["session_id"])
    ensure_bucketed_table(spark, path, schema)
    _assert_bucketed(spark, path)
    incoming = staged.select(*schema.fieldNames()).withColumn(BUCKET_COLUMN, bucket_of("user_id", buckets))
    target = _read_bucketed(spark, path, schema).join(
        incoming.select(BUCKET_COLUMN).distinct(), BUCKET_COLUMN, "left_semi"
    )
    merged = target.join(incoming.select("session_id"), "session_id", "left_anti").unionByName(incoming)
    return _replace_buckets(spark, merged, path, schema, None)


def replace_user_rows(
    spark: SparkSession,
    rows: DataFrame,
    users: DataFrame,
    path: str,
    schema: T.StructType,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Replace every row of ``users`` in a bucketed table by ``rows``; other users keep theirs.

    Only the buckets of ``users`` are read and rewritten.  Their ids are
    collected to the driver: at most ``buckets`` small integers.
    """
    _assert_bucketed(spark, path)
    touched = {
        r[0] for r in users.select(bucket_of("user_id", buckets).alias("b")).distinct().collect()
    }
    target = _read_bucketed(spark, path, schema).filter(F.col(BUCKET_COLUMN).isin(*sorted(touched)))
    kept = target.join(users.select("user_id"), "user_id", "left_anti")
    fresh = rows.select(*schema.fieldNames()).withColumn(BUCKET_COLUMN, bucket_of("user_id", buckets))
    return _replace_buckets(spark, kept.unionByName(fresh), path, schema, touched)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table with ``schema`` unless it already exists."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a table in full with ``df`` ; a failed write leaves the old table."""
    written = f"{path}.__written-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by).parquet(written)
    put_in_place(df.sparkSession, written, path)


def replace_table(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Replace the table at ``path`` with ``df`` even when ``df`` reads from it.

    ``df`` is written beside the table before that moves aside.
    """
    materialize(df, path)
    return read_table(spark, path, schema)


def assert_unique_keys(staged: DataFrame, keys: Sequence[str]) -> None:
    """Refuse input that repeats a key; a merge must never pick between two rows."""
    repeated = staged.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"staged rows repeat the key {list(keys)}; refusing to merge")


def merge_rows(target: DataFrame, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not staged, plus every staged row; nothing is deleted."""
    kept = target.join(staged.select(*keys), list(keys), "left_anti")
    return kept.unionByName(staged.select(*target.columns))


def upsert(
    spark: SparkSession, staged: DataFrame, path: str, keys: Sequence[str], schema: T.StructType
) -> DataFrame:
    """Merge ``staged`` into the table at ``path`` by ``keys`` and return the new table.

    Matching rows are replaced in all columns, new keys are inserted and
    other rows stay.  Staged input with a repeated key is refused.
    """
    assert_unique_keys(staged, keys)
    ensure_table(spark, path, schema)
    merged = merge_rows(read_table(spark, path, schema), staged.select(*schema.fieldNames()), keys)
    return replace_table(spark, merged, path, schema)


def anti_join_null_safe(rows: DataFrame, existing: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no row in ``existing`` equal in ``columns``, nulls comparing equal."""
    other = existing.select(*[F.col(c).alias(f"_o_{c}") for c in columns])
    cond = None
    for c in columns:
        term = F.col(c).eqNullSafe(F.col(f"_o_{c}"))
        cond = term if cond is None else cond & term
    return rows.join(other, cond, "left_anti")


def append_new_rows(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    compare: Sequence[str],
    schema: T.StructType,
    stamp: dict[str, Column] | None = None,
) -> DataFrame:
    """Append the rows not already present (equal in ``compare``, nulls equal), then return the table.

    Re-running with the same rows appends nothing, so the append is idempotent.
    """
    ensure_table(spark, path, schema)
    existing = read_table(spark, path, schema).select(*compare).distinct()
    fresh = anti_join_null_safe(rows, existing, compare)
    for name, value in (stamp or {}).items():
        fresh = fresh.withColumn(name, value)
    fresh.select(*schema.fieldNames()).write.mode("append").parquet(path)
    return read_table(spark, path, schema)


def append_quarantine(spark: SparkSession, failed: DataFrame, path: str, at: Column) -> DataFrame:
    """Append failed sessions stamped ``quarantined_at = at``, skipping sessions already held.

    Sessions are compared on all seven session columns, nulls equal, so a
    rerun on the same input appends nothing.
    """
    return append_new_rows(
        spark, failed, path, SESSION_COLUMNS, QUARANTINE_SCHEMA, stamp={"quarantined_at": at}
    )


LOCK_HOURS = 12


def _lock_owner(fs, lock) -> str | None:
    """Who holds a lock file, or None if there is none."""
    if not fs.exists(lock):
        return None
    file = fs.open(lock)
    try:
        return file.readUTF()
    finally:
        file.close()


@contextlib.contextmanager
def run_lock(spark: SparkSession, folder: str, expires_hours: float = LOCK_HOURS) -> Iterator[None]:
    """Allow one run at a time on ``folder`` by creating a lock file exclusively.

    The file names its owner, who renews its time for as long as the run works.  So
    a lock older than ``expires_hours`` was left by a run that died; it is moved
    aside, which only one waiting run can do.  A run deletes no lock but its own.
    """
    fs, lock = filesystem(spark, f"{folder}/_run.lock")
    if fs.exists(lock) and time.time() - fs.getFileStatus(lock).getModificationTime() / 1000 > expires_hours * 3600:
        fs.rename(lock, filesystem(spark, f"{folder}/_run.lock.expired-{uuid.uuid4().hex[:12]}")[1])
    owner = uuid.uuid4().hex
    try:
        file = fs.create(lock, False)
    except Exception as error:
        raise RuntimeError(f"another run holds {folder}/_run.lock") from error
    file.writeUTF(owner)
    file.close()

    done = threading.Event()

    def renew() -> None:
        while not done.wait(max(expires_hours, 0.001) * 3600 / 4):
            if _lock_owner(fs, lock) == owner:
                fs.setTimes(lock, int(time.time() * 1000), -1)

    renewal = threading.Thread(target=renew, daemon=True)
    renewal.start()
    try:
        yield
    finally:
        done.set()
        renewal.join()
        if _lock_owner(fs, lock) == owner:
            fs.delete(lock, False)
