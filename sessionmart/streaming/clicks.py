"""Structured Streaming jobs over click records.

Records arrive as JSON payloads (one per stream message).  The jobs type the
payloads with a declared schema, look products up in a static catalog, group
clicks into per-user, per-category session windows behind an event-time
watermark, land the raw records as compressed files, and drop redelivered
records.  Every query keeps its progress and state in a checkpoint folder,
so a restart resumes without losing or repeating output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sessionmart.functions.text import is_json_object
from sessionmart.functions.time import parse_iso_instant, utc_date, utc_text
from sessionmart.schemas import CLICK_MESSAGE_SCHEMA, CLICK_PAYLOAD_SCHEMA, REVENUE_TYPE
from sessionmart.sources.tables import path_exists, table_exists

TYPED_COLUMNS = ["sequence_number", "arrival_time", "user_id", "event_type", "product_id", "url", "event_time"]
DEFAULT_GAP = "30 minutes"
DEFAULT_DELAY = "15 seconds"


def read_message_stream(spark: SparkSession, folder: str, file_glob: str = "*", files_per_trigger: int | None = None) -> DataFrame:
    """Stream click records from Parquet files landing in ``folder`` (declared schema)."""
    reader = spark.readStream.schema(CLICK_MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def payload_fields(data: Column) -> Column:
    """The payload typed with the declared schema: fields read by name, extras ignored."""
    return F.from_json(data, CLICK_PAYLOAD_SCHEMA)


def type_click_records(messages: DataFrame) -> DataFrame:
    """One row per record whose payload is a JSON object, with event_time parsed.

    Truncated JSON and keep-alive pings give no row.  A missing field or a
    JSON null gives null; an event_time that is not ISO-8601 text (such as
    epoch milliseconds) gives null.
    """
    objects = messages.filter(is_json_object(F.col("data"))).withColumn("_p", payload_fields(F.col("data")))
    return objects.select(
        "sequence_number",
        "arrival_time",
        F.col("_p.user_id").alias("user_id"),
        F.col("_p.event_type").alias("event_type"),
        F.col("_p.product_id").alias("product_id"),
        F.col("_p.url").alias("url"),
        parse_iso_instant(F.col("_p.event_time")).alias("event_time"),
    )


def clean_stream(typed: DataFrame) -> DataFrame:
    """Streamed clicks with both a user and an event time."""
    return typed.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


def enrich_stream(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stream-static left lookup of category and price by exact product_id."""
    lookup = catalog.select("product_id", "category", "price")
    return clean.join(lookup, "product_id", "left").select(*TYPED_COLUMNS, "category", "price")


def watermark_clicks(clicks: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Bound event-time disorder: state older than the latest event time minus ``delay`` may be closed."""
    return clicks.withWatermark("event_time", delay)


def stream_sessions(enriched: DataFrame, gap: str = DEFAULT_GAP, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Per user and category session windows behind an event-time watermark.

    A window closes ``gap`` after its last event and is emitted once, when
    the watermark (latest event time seen minus ``delay``) passes its end.
    A row whose own window would already have closed is late and dropped.
    """
    keyed = enriched.withColumn("category", F.coalesce(F.col("category"), F.lit("unknown")))
    revenue = F.when(F.col("event_type") == "purchase", F.col("price")).otherwise(F.lit(0).cast("decimal(10,2)"))
    windows = (
        watermark_clicks(keyed, delay)
        .groupBy("user_id", "category", F.session_window("event_time", gap).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.sum(revenue).alias("revenue"),
            F.min("event_time").alias("session_start"),
        )
    )
    return _session_rows(windows)


def _session_rows(windows: DataFrame) -> DataFrame:
    return windows.select(
        F.concat(F.col("user_id"), F.lit("-"), utc_text(F.col("w.start"), "yyyy-MM-dd HH:mm:ss.SSS")).alias(
            "session_id"
        ),
        "user_id",
        "category",
        "event_count",
        F.col("revenue").try_cast(REVENUE_TYPE).alias("revenue"),
        "session_start",
        F.col("w.end").alias("session_end"),
    )


def _trigger_args(trigger: str | None) -> dict:
    return {"availableNow": True} if trigger is None else {"processingTime": trigger}


def write_session_stream(sessions: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append closed session windows to a Parquet table; ``trigger=None`` processes what is available and stops."""
    return (
        sessions.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger_args(trigger))
        .start(path)
    )


def _open_groups(spark: SparkSession, checkpoint: str, values: list[str]) -> DataFrame:
    """Keys and running values of the groups that a stopped stream still holds, read from its state store.

    Values are named by place: the state store names them after their kind, so names can repeat there.
    """
    state = spark.read.format("statestore").load(checkpoint)
    types = [field.dataType.simpleString() for field in state.schema["value"].dataType]
    named = F.col("value").cast("struct<" + ",".join(f"{name}:{kind}" for name, kind in zip(values, types)) + ">")
    return state.select("key", named.alias("value"))


def _held_sum(total: str, nothing: str) -> Column:
    """A running sum, null while nothing has been added to it."""
    return F.when(~F.col(nothing), F.col(total))


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Session windows that are still open after a run of the session stream.

    They stay in the stream's state: a later run goes on with them and emits each
    when it closes.
    """
    values = ["user_id", "category", "w", "event_count", "revenue", "no_revenue", "session_start"]
    held = _open_groups(spark, checkpoint, values).select("value.*")
    return _session_rows(held.withColumn("revenue", _held_sum("revenue", "no_revenue")))


SALES_WINDOW = "5 minutes"


def _sales_rows(windows: DataFrame) -> DataFrame:
    return windows.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "category",
        "clicks",
        "purchases",
        F.coalesce(F.col("revenue").cast("decimal(22,2)"), F.lit(0).cast("decimal(22,2)")).alias("revenue"),
    )


def live_sales(enriched: DataFrame, window: str = SALES_WINDOW, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Clicks, purchases and revenue per category and fixed window of event time, each emitted once when closed.

    Redelivered records count once.  Their sequence numbers are remembered for as
    long as their window is open: a copy that comes later is late anyway.
    """
    bought = F.col("event_type").eqNullSafe("purchase")
    windowed = watermark_clicks(enriched, delay).withColumn("w", F.window("event_time", window))
    counted = (
        windowed.dropDuplicates(["sequence_number", "w"])
        .withColumn("category", F.coalesce("category", F.lit("unknown")))
        .groupBy("w", "category")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count(F.when(bought, 1)).alias("purchases"),
            F.sum(F.when(bought, F.col("price"))).alias("revenue"),
        )
    )
    return _sales_rows(counted)


def open_sales(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows of ``live_sales`` that are still open after a run."""
    values = ["clicks", "purchases", "revenue", "no_revenue"]
    held = _open_groups(spark, checkpoint, values).select("key.*", "value.*")
    return _sales_rows(held.withColumn("revenue", _held_sum("revenue", "no_revenue")))


def from_first_start(messages: DataFrame, folder: str, start_at: Column | None = None) -> DataFrame:
    """The records that arrive from the first start of a job on.

    The first start keeps ``start_at`` (the current time by default) in ``folder``;
    every later start reads it from there, so a restart skips nothing.  A skipped
    record has the same arrival time when it is delivered again, and is skipped again.
    """
    spark, kept = messages.sparkSession, f"{folder}/first-start"
    if not table_exists(spark, kept):
        moment = F.current_timestamp() if start_at is None else start_at
        spark.range(1).select(F.unix_micros(moment).alias("micros")).write.mode("overwrite").parquet(kept)
    micros = spark.read.schema("micros long").parquet(kept).first()[0]
    return messages.filter(F.col("arrival_time") >= F.timestamp_micros(F.lit(micros)))


def fill_files(records: DataFrame, folders: Sequence[str], max_bytes: int) -> DataFrame:
    """Add ``file``: the number of the file within its folder (a value of ``folders``) that each record goes to.

    A record's size is that of its ``data`` and a line end.  No file exceeds
    ``max_bytes`` unless it holds a single record, and a folder gets at most
    1 + 2 * its bytes / ``max_bytes`` files: a record of over half a file has one of
    its own (a negative number), and the others follow each other in steps that leave room
    for the largest of them.  Positions are summed per input partition first, so no task
    sees all records of a folder.
    """
    placed = records.withColumns(
        {"_folder": F.struct(*folders), "_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id(), "_size": F.octet_length("data") + F.lit(1).cast("long")}
    )
    small = F.when(2 * F.col("_size") <= max_bytes, F.col("_size"))
    before = Window.partitionBy("_folder").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_folder", "_part").agg(F.sum(small).alias("_bytes"), F.max(small).alias("_largest"))
    parts = parts.select(
        "_folder",
        "_part",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_start"),
        (max_bytes - F.max("_largest").over(Window.partitionBy("_folder"))).alias("_step"),
    )
    within = Window.partitionBy("_folder", "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_start") + F.coalesce(F.sum("_within").over(within), F.lit(0))
    return (
        placed.withColumn("_within", small)
        .join(parts, ["_folder", "_part"])
        .withColumn("file", F.when(F.col("_within").isNull(), -1 - F.col("_row")).otherwise(F.floor(start / F.col("_step"))))
        .select(*records.columns, "file")
    )


def land_batch(batch: DataFrame, batch_id: int, bronze_path: str, error_path: str, max_bytes: int | None = None) -> None:
    """Write one micro-batch of raw records: JSON objects to bronze, anything else to the error path.

    Each batch owns the folder ``batch=<id>`` on both paths and overwrites
    it, so a retried batch replaces its own files instead of adding copies.
    With ``max_bytes`` the records lie in a folder per arrival date, in files
    filled up to that size.
    """
    routed = batch.withColumn("_ok", is_json_object(F.col("data")))
    folders = []
    if max_bytes is not None:
        dated = routed.withColumn("ingest_date", utc_date(F.col("arrival_time")))
        folders = ["ingest_date", "file"]
        routed = fill_files(dated, ["_ok", "ingest_date"], max_bytes).repartition("_ok", *folders)
    routed = routed.persist()
    try:
        for ok, root in ((True, bronze_path), (False, error_path)):
            (
                routed.filter(F.col("_ok") == F.lit(ok))
                .drop("_ok")
                .write.mode("overwrite")
                .partitionBy(*folders)
                .option("compression", "gzip")
                .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
                .json(f"{root}/batch={batch_id}")
            )
    finally:
        routed.unpersist()


def land_stream(
    messages: DataFrame,
    bronze_path: str,
    error_path: str,
    checkpoint: str,
    trigger: str | None = "60 seconds",
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Land streamed records as gzip JSON lines every ``trigger``, errors on their own path.

    A file closes with its batch, or earlier when it reaches ``max_bytes``.
    """
    return (
        messages.writeStream.foreachBatch(lambda df, bid: land_batch(df, bid, bronze_path, error_path, max_bytes))
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger_args(trigger))
        .start()
    )


def landed_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Per arrival date: records landed by size at ``path``, their bytes, and the number and largest size of files."""
    schema = T.StructType([*CLICK_MESSAGE_SCHEMA.fields, T.StructField("ingest_date", T.DateType())])
    records = spark.read.schema(schema).json(path)
    size = F.octet_length("data") + F.lit(1).cast("long")
    files = records.groupBy("ingest_date", F.col("_metadata.file_path").alias("name")).agg(F.count("*").alias("records"), F.sum(size).alias("bytes"))
    return files.groupBy("ingest_date").agg(
        F.sum("records").alias("records"), F.sum("bytes").alias("bytes"), F.count("*").alias("files"), F.max("bytes").alias("largest_file")
    )


def read_landed_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed records read back, without the batch folder column."""
    return (
        spark.read.schema(CLICK_MESSAGE_SCHEMA)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
        .select(*CLICK_MESSAGE_SCHEMA.fieldNames())
    )


def keep_new_records(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add the records of one micro-batch whose sequence number the table at ``path`` doesn't have yet.

    A redelivered record has the arrival time of the first, so it is looked up only
    among records of the batch's own days and span of arrival times: what has to be
    read is bounded by them, however late a record or a copy comes.  A repeated
    batch replaces its own files.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(["sequence_number"]).withColumn("arrival_date", utc_date(F.col("arrival_time"))).withColumn("batch", F.lit(batch_id))
    first, last = batch.agg(F.min(F.unix_micros("arrival_time")), F.max(F.unix_micros("arrival_time"))).first()
    if first is None:
        return
    if path_exists(spark, path):
        span = [F.timestamp_micros(F.lit(t)) for t in (first, last)]
        held = spark.read.schema(fresh.schema).parquet(path).filter(F.col("batch") < batch_id)
        held = held.filter(F.col("arrival_date").between(*map(utc_date, span)) & F.col("arrival_time").between(*span))
        fresh = fresh.join(held.select("sequence_number"), "sequence_number", "left_anti").select(fresh.columns)
    writer = fresh.hint("rebalance", "arrival_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("arrival_date", "batch").parquet(path)


def write_distinct_records(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep one record per sequence number, whenever its copies arrive."""
    return (
        messages.writeStream.foreachBatch(lambda df, bid: keep_new_records(df, bid, path))
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger_args(trigger))
        .start()
    )


def write_append(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    return (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger_args(trigger))
        .start(path)
    )


def late_click_drops(
    enriched: DataFrame, trigger_seconds: int = 60, gap_seconds: int = 1800, delay_seconds: int = 15
) -> DataFrame:
    """Clean streamed clicks that the session stream discards as late.

    Records are delivered in arrival order with one micro-batch per
    ``trigger_seconds`` of arrival time.  The watermark in force during a
    batch is the latest event time of all earlier batches minus the delay;
    a click is dropped when its own session window (event time plus gap)
    ends at or before that watermark.  The running maximum runs over the
    per-batch table, one row per trigger interval: its size is bounded by
    the time span covered, not by the number of records.
    """
    batched = enriched.withColumn(
        "_batch", F.floor(F.unix_seconds(F.col("arrival_time")) / F.lit(trigger_seconds)).cast("long")
    )
    per_batch = batched.groupBy("_batch").agg(F.max("event_time").alias("_max_event"))
    running = per_batch.withColumn(
        "_watermark",
        F.max("_max_event").over(Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1))
        - F.expr(f"INTERVAL {delay_seconds} SECONDS"),
    ).select("_batch", "_watermark")
    late = batched.join(running, "_batch").filter(
        F.col("event_time") + F.expr(f"INTERVAL {gap_seconds} SECONDS") <= F.col("_watermark")
    )
    return late.select(*TYPED_COLUMNS, "category", "price", F.col("_watermark").alias("watermark"))
