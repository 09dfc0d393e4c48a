"""Stream jobs run to completion over the lake's ``click_messages`` and ``order_changes``.

Each job streams the whole table as a file source, writes its sink and
checkpoint into a fresh run folder, runs with an ``availableNow`` trigger
(the production jobs take a processing-time trigger instead), and returns
the sink read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.operators.sessions import category_session_windows, valid_sessions
from sessionmart.plans import silver as silver_plans
from sessionmart.plans.history import shop_orders
from sessionmart.plans.lake import instant, prepare, run_folder, stream_files, table
from sessionmart.schemas import CLICK_MESSAGE_SCHEMA, RAW_CLICK_COLUMNS
from sessionmart.sources import tables
from sessionmart.streaming import clicks as stream_ops
from sessionmart.streaming import orders as order_stream

MESSAGES = "click_messages"
CHANGES = "order_changes"
MAX_FILE_BYTES = 1 << 20
DEFAULT_START_AT = "2024-03-26T16:00:00Z"


def _messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    prepare(spark)
    return stream_ops.read_message_stream(spark, *stream_files(spark, lake_dir, MESSAGES))


def _run_to_sink(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    query = stream_ops.write_append(df, f"{folder}/sink", f"{folder}/_checkpoint")
    query.awaitTermination()
    return spark.read.schema(df.schema).parquet(f"{folder}/sink")


def read_click_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Typed click records from the stream."""
    typed = stream_ops.type_click_records(_messages(spark, lake_dir))
    return _run_to_sink(typed, run_folder(spark, "stream-typed")).select(*stream_ops.TYPED_COLUMNS)


def stream_enrich_clicks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Clean streamed clicks with catalog category and price (stream-static join)."""
    clean = stream_ops.clean_stream(stream_ops.type_click_records(_messages(spark, lake_dir)))
    enriched = stream_ops.enrich_stream(clean, silver_plans.catalog(spark, lake_dir))
    return _run_to_sink(enriched, run_folder(spark, "stream-enriched")).select(
        *stream_ops.TYPED_COLUMNS, "category", "price"
    )


def run_session_stream(
    spark: SparkSession,
    message_folder: str,
    file_glob: str,
    catalog: DataFrame,
    folder: str,
    start_at: Column | None = None,
    at_newest: bool = False,
) -> None:
    """One availableNow run of the session-window stream over ``message_folder``.

    Sink and checkpoint live in ``folder``; calling it again resumes from the
    checkpoint and only reads files that arrived since.  With ``at_newest`` the first
    run skips records that arrived before ``start_at`` (by default, before now).
    """
    messages = stream_ops.read_message_stream(spark, message_folder, file_glob)
    if at_newest:
        messages = stream_ops.from_first_start(messages, folder, start_at)
    enriched = stream_ops.enrich_stream(stream_ops.clean_stream(stream_ops.type_click_records(messages)), catalog)
    query = stream_ops.write_session_stream(
        stream_ops.stream_sessions(enriched), f"{folder}/sessions", f"{folder}/_checkpoint"
    )
    query.awaitTermination()


def sessions_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """Every session window after a run: the closed ones from the sink, the open ones from the stream's state."""
    held = stream_ops.open_sessions(spark, f"{folder}/_checkpoint")
    return spark.read.schema(held.schema).parquet(f"{folder}/sessions").unionByName(held)


def stream_session_windows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per user and category session windows from the whole click stream.

    The whole table is one input: the first batch sees every record, and none is
    late, as no watermark exists yet.
    """
    prepare(spark)
    folder = run_folder(spark, "stream-sessions")
    run_session_stream(spark, *stream_files(spark, lake_dir, MESSAGES), silver_plans.catalog(spark, lake_dir), folder)
    return sessions_so_far(spark, folder)


def stream_start_at_newest(spark: SparkSession, lake_dir: str, start_at: str = DEFAULT_START_AT) -> DataFrame:
    """Session windows of a job that first starts at ``start_at`` on a stream already running."""
    prepare(spark)
    folder = run_folder(spark, "stream-newest")
    source = stream_files(spark, lake_dir, MESSAGES)
    run_session_stream(spark, *source, silver_plans.catalog(spark, lake_dir), folder, instant(start_at), at_newest=True)
    return sessions_so_far(spark, folder)


def run_sales_stream(messages: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """One availableNow run of the live sales stream; every window so far, closed and open."""
    enriched = stream_ops.enrich_stream(stream_ops.clean_stream(stream_ops.type_click_records(messages)), catalog)
    sales = stream_ops.live_sales(enriched)
    stream_ops.write_append(sales, f"{folder}/sales", f"{folder}/_checkpoint").awaitTermination()
    held = stream_ops.open_sales(messages.sparkSession, f"{folder}/_checkpoint")
    return messages.sparkSession.read.schema(held.schema).parquet(f"{folder}/sales").unionByName(held)


def stream_live_sales(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Clicks, purchases and revenue per category every five minutes."""
    return run_sales_stream(_messages(spark, lake_dir), silver_plans.catalog(spark, lake_dir), run_folder(spark, "stream-sales"))


def compare_windows(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """Per (session_id, category) window from either side: present in each, and whether the values agree."""
    cols = ["user_id", "event_count", "revenue", "session_start", "session_end"]
    s = stream.select("session_id", "category", *[F.col(c).alias(f"stream_{c}") for c in cols])
    b = batch.select("session_id", "category", *[F.col(c).alias(f"batch_{c}") for c in cols])
    s = s.withColumn("_in_stream", F.lit(True))
    b = b.withColumn("_in_batch", F.lit(True))
    joined = s.join(b, ["session_id", "category"], "full_outer")
    agree = None
    for c in cols:
        term = F.col(f"stream_{c}").eqNullSafe(F.col(f"batch_{c}"))
        agree = term if agree is None else agree & term
    return joined.select(
        "session_id",
        "category",
        F.coalesce("_in_stream", F.lit(False)).alias("in_stream"),
        F.coalesce("_in_batch", F.lit(False)).alias("in_batch"),
        F.coalesce("stream_event_count", F.lit(0)).cast("long").alias("stream_events"),
        F.coalesce("batch_event_count", F.lit(0)).cast("long").alias("batch_events"),
        (F.coalesce("_in_stream", F.lit(False)) & F.coalesce("_in_batch", F.lit(False)) & agree).alias("matches"),
    )


def stream_windows_vs_batch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Session windows of the stream job beside the batch windows over the same clean streamed clicks."""
    prepare(spark)
    messages = table(spark, lake_dir, MESSAGES)
    enriched = stream_ops.enrich_stream(
        stream_ops.clean_stream(stream_ops.type_click_records(messages)), silver_plans.catalog(spark, lake_dir)
    )
    return compare_windows(stream_session_windows(spark, lake_dir), category_session_windows(enriched))


def stream_late_click_drops(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Clean streamed clicks the session stream would discard behind its watermark (arrival order, 60 s batches)."""
    prepare(spark)
    messages = table(spark, lake_dir, MESSAGES)
    enriched = stream_ops.enrich_stream(
        stream_ops.clean_stream(stream_ops.type_click_records(messages)), silver_plans.catalog(spark, lake_dir)
    )
    return stream_ops.late_click_drops(enriched)


def stream_land_bronze(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Records landed by the raw-copy stream, with the path each went to."""
    folder = run_folder(spark, "stream-landing")
    query = stream_ops.land_stream(
        _messages(spark, lake_dir), f"{folder}/bronze", f"{folder}/error", f"{folder}/_checkpoint", trigger=None
    )
    query.awaitTermination()
    return _landed(spark, folder)


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for dest in ("bronze", "error"):
        path = f"{folder}/{dest}"
        if tables.path_exists(spark, path):
            parts.append(stream_ops.read_landed_records(spark, path).withColumn("destination", F.lit(dest)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("sequence_number", "arrival_time", "data", "destination")


def stream_land_by_size(spark: SparkSession, lake_dir: str, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Land the stream in files of ``max_bytes`` at most; per destination and arrival date, what was landed in which sizes."""
    folder = run_folder(spark, "stream-landing")
    roots = {"bronze": f"{folder}/bronze", "error": f"{folder}/error"}
    stream_ops.land_stream(
        _messages(spark, lake_dir), *roots.values(), f"{folder}/_checkpoint", trigger=None, max_bytes=max_bytes
    ).awaitTermination()
    sizes = [
        stream_ops.landed_file_sizes(spark, path).select(F.lit(name).alias("destination"), "*")
        for name, path in roots.items()
        if tables.path_exists(spark, path)
    ]
    return reduce(DataFrame.unionByName, sizes)


def landed_records_as_clicks(records: DataFrame) -> DataFrame:
    """Landed stream records as raw clicks: payload fields as text, arrival time as landing time."""
    payload = stream_ops.payload_fields(F.col("data"))
    return records.withColumn("_p", payload).select(
        F.col("sequence_number").alias("source_file"),
        F.col("arrival_time").alias("landed_at"),
        F.col("_p.user_id").alias("user_id"),
        F.col("_p.event_type").alias("event_type"),
        F.col("_p.product_id").alias("product_id"),
        F.col("_p.url").alias("url"),
        F.col("_p.event_time").alias("event_time"),
        F.lit(None).cast("string").alias("referrer"),
    ).select(*RAW_CLICK_COLUMNS)


def silver_from_stream_landing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Silver built by the batch job from the raw copy the stream lands."""
    folder = run_folder(spark, "stream-landing")
    query = stream_ops.land_stream(
        _messages(spark, lake_dir), f"{folder}/bronze", f"{folder}/error", f"{folder}/_checkpoint", trigger=None
    )
    query.awaitTermination()
    raw = landed_records_as_clicks(stream_ops.read_landed_records(spark, f"{folder}/bronze"))
    return valid_sessions(silver_plans.sessions_from_raw(raw, silver_plans.catalog(spark, lake_dir)))


def stream_dedup_clicks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One stream record per sequence number."""
    folder = run_folder(spark, "stream-dedup")
    stream_ops.write_distinct_records(_messages(spark, lake_dir), f"{folder}/records", f"{folder}/_checkpoint").awaitTermination()
    return tables.read_table(spark, f"{folder}/records", CLICK_MESSAGE_SCHEMA)


def stream_apply_order_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The orders table after merging the change log as a stream, batch by batch."""
    prepare(spark)
    folder = run_folder(spark, "stream-orders")
    state = f"{folder}/state"
    order_stream.start_state(shop_orders(spark, lake_dir), state)
    query = order_stream.merge_change_stream(
        order_stream.read_change_stream(spark, *stream_files(spark, lake_dir, CHANGES)), state, f"{folder}/_checkpoint"
    )
    query.awaitTermination()
    return order_stream.current_orders(spark, state)

