"""Late-event repair and replays of the daily silver loads.

Silver ids are ordinals over a user's clicks, so a late click can renumber
or merge sessions.  A key upsert alone leaves stale rows behind; repair
therefore replaces *all* rows of the users whose clicks arrived late,
rebuilt from every click of theirs, and leaves every other user's rows
untouched.

The load replays answer "what would silver hold after the daily loads ran
in landing order?".  Rather than looping over days on the driver, every
daily run is computed in one distributed job: clean clicks are first reduced
to gap-free pieces per user and landing date, each piece is expanded to the
runs that read it, sessions are numbered per (user, run), and each session id
keeps its values from the latest run in which it was valid, which is exactly
what an ordered sequence of never-deleting upserts leaves.  Runs that read the
same clicks of a user as the run before repeat its sessions, so they are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.config import scratch_folder
from sessionmart.functions.time import utc_date
from sessionmart.operators.sessionize import DEFAULT_SPLIT_SECONDS, TASK_ROWS, task_count
from sessionmart.operators.sessions import load_pieces, session_contract, sessions_from_load_pieces
from sessionmart.schemas import SESSION_COLUMNS


def affected_users(clean: DataFrame, since: Column) -> DataFrame:
    """Distinct users with a clean click landed after ``since``."""
    return clean.filter(F.col("landed_at") > since).select("user_id").distinct()


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """UTC start dates of sessions added, removed or changed between two versions of silver rows."""
    cols = SESSION_COLUMNS
    removed = before.select(*cols).exceptAll(after.select(*cols))
    added = after.select(*cols).exceptAll(before.select(*cols))
    return removed.unionByName(added).select(utc_date(F.col("session_start")).alias("activity_date")).distinct()


def on_days(df: DataFrame, days: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``df`` to a set of days; a null date matches a null day."""
    other = days.select(F.col("activity_date").alias("_day"))
    return df.join(other, F.col("activity_date").eqNullSafe(F.col("_day")), how)


def changing_runs(landed: DataFrame, run_dates: DataFrame, retention_days: int | None = None) -> DataFrame:
    """(user_id, _run): the runs that read other clicks of a user than the run before.

    ``landed`` has the columns ``user_id`` and ``_landed_date``.  A landing date
    changes the next run; with ``retention_days`` so does its expiry.
    """
    days = landed.select("user_id", "_landed_date").distinct()
    if retention_days is None:
        return days.withColumnRenamed("_landed_date", "_run")
    # One row per calendar day with the first run on or after it.
    before = F.coalesce(F.lag("run_date").over(Window.orderBy("run_date")), F.date_sub("run_date", retention_days))
    spans = run_dates.distinct().withColumn("_before", before)
    next_runs = spans.select(F.col("run_date").alias("_run"), F.explode(F.sequence(F.date_add("_before", 1), F.col("run_date"))).alias("_day"))
    changes = F.array(F.col("_landed_date"), F.date_add("_landed_date", retention_days))
    return days.select("user_id", F.explode(changes).alias("_day")).join(next_runs, "_day").select("user_id", "_run").distinct()


def pieces_by_run(pieces: DataFrame, runs: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Join each piece to its user's ``runs``, in tasks of about ``task_rows`` rows.

    The join multiplies rows, so its tasks are sized by what comes out, not by what
    they read.  The runs of a user with more rows than that are dealt to several
    ``_share``s; there are few such users, so their list is broadcast.
    """
    users = pieces.groupBy("user_id").agg(F.count("*").alias("_pieces")).join(runs.groupBy("user_id").agg(F.count("*").alias("_runs")), "user_id")
    users = users.select("user_id", (F.col("_pieces") * F.col("_runs")).alias("_rows"))
    total = users.agg(F.sum("_rows")).first()[0] or 0
    tasks = task_count(pieces, total, task_rows)
    busy = F.broadcast(users.where(F.col("_rows") > task_rows).select("user_id", F.ceil(F.col("_rows") / task_rows).alias("_shares")))
    shares, by_share = F.coalesce("_shares", F.lit(1).cast("long")), ["user_id", "_share"]
    every_share = F.explode(F.sequence(F.lit(0).cast("long"), shares - 1))
    dealt = pieces.join(busy, "user_id", "left").withColumn("_share", every_share).drop("_shares").repartition(tasks, *by_share)
    own_share = F.pmod(F.xxhash64("_run"), shares)
    return dealt.join(runs.join(busy, "user_id", "left").withColumn("_share", own_share).drop("_shares").repartition(tasks, *by_share), by_share)


def _latest_valid(sessions_per_run: DataFrame, tasks: int) -> DataFrame:
    """Each session id's values from its latest run: first within a share, where its rows lie together, then over all."""
    value = F.struct(*[F.col(c) for c in SESSION_COLUMNS if c != "session_id"])
    by_share = sessions_per_run.groupBy("user_id", "_share", "session_id").agg(F.max_by(value, "_run").alias("_s"), F.max("_run").alias("_run"))
    latest = by_share.repartition(tasks, "session_id").groupBy("session_id").agg(F.max_by("_s", "_run").alias("_s"))
    return latest.select("session_id", *[F.col(f"_s.{c}").alias(c) for c in SESSION_COLUMNS if c != "session_id"])


def replay_daily_loads(
    enriched: DataFrame,
    run_dates: DataFrame,
    retention_days: int | None = None,
    split_seconds: int = DEFAULT_SPLIT_SECONDS,
    clicks: int | None = None,
) -> DataFrame:
    """Silver after one load per date in ``run_dates`` (ascending), each upserting its valid sessions.

    Run d reads the clicks landed before the end of date d (and, with
    ``retention_days``, at or after that end minus the retention), numbering
    sessions afresh.  ``enriched`` are clean, enriched clicks with
    ``landed_at``; ``run_dates`` has one column ``run_date``.

    A user's sessions only change on dates when one of their clicks landed or,
    with retention, expired, so each piece joins only its own user's changing runs.
    The pieces are written to the shared folder first.  ``clicks`` is about how many
    clicks there are, by which tasks are sized; they are counted if it is missing.
    """
    spark, folder = enriched.sparkSession, scratch_folder(enriched.sparkSession, "load-pieces")
    tasks = task_count(enriched, enriched.count() if clicks is None else clicks)
    load_pieces(enriched.withColumn("_landed_date", utc_date(F.col("landed_at"))), split_seconds, tasks).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    runs = changing_runs(pieces.select("user_id", "_landed_date").repartition(tasks, "user_id"), run_dates, retention_days)
    reads = F.col("_run") >= F.col("_landed_date")
    if retention_days is not None:
        reads &= F.col("_run") < F.date_add("_landed_date", retention_days)
    expanded = pieces_by_run(pieces, runs).filter(reads)
    return _latest_valid(sessions_from_load_pieces(expanded).filter(session_contract()), tasks)


def landing_dates(raw: DataFrame) -> DataFrame:
    """Distinct UTC landing dates: one load per date."""
    return raw.select(utc_date(F.col("landed_at")).alias("run_date")).distinct()


def stale_rows(loaded: DataFrame, rebuilt: DataFrame, tasks: int) -> DataFrame:
    """Rows of ``loaded`` with no equal row (all columns, nulls equal) in ``rebuilt``, found in ``tasks`` tasks."""
    ours = loaded.select(*SESSION_COLUMNS, F.lit(1).alias("_loaded"))
    both = ours.unionByName(rebuilt.select(*SESSION_COLUMNS, F.lit(0).alias("_loaded"))).repartition(tasks, "session_id")
    equal = both.groupBy(*SESSION_COLUMNS).agg(F.sum("_loaded").alias("_copies"), F.min("_loaded").alias("_only_loaded"))
    return equal.where("_only_loaded = 1").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*SESSION_COLUMNS)
