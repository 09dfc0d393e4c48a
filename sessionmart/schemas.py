"""Declared schemas and column lists of the lake's tables."""

from pyspark.sql import types as T

RAW_CLICK_COLUMNS = [
    "source_file", "landed_at", "user_id", "event_type", "product_id", "url", "event_time", "referrer",
]

# Raw clicks as landed: every event field is text exactly as the client sent it.
RAW_CLICK_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("referrer", T.StringType()),
])

# The JSON payload of a streamed click record.
CLICK_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("event_time", T.StringType()),
])

CLICK_MESSAGE_SCHEMA = T.StructType([
    T.StructField("sequence_number", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

PRICE_TYPE = T.DecimalType(10, 2)
REVENUE_TYPE = T.DecimalType(12, 2)

SESSION_COLUMNS = [
    "session_id", "user_id", "category", "event_count", "revenue", "session_start", "session_end",
]

SESSION_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("revenue", REVENUE_TYPE),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
])

QUARANTINE_SCHEMA = T.StructType(SESSION_SCHEMA.fields + [T.StructField("quarantined_at", T.TimestampType())])

GOLD_COLUMNS = [
    "activity_date", "category", "sessions", "users", "revenue", "converting_sessions", "conversion_rate",
]

GOLD_SCHEMA = T.StructType([
    T.StructField("activity_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("users", T.LongType()),
    T.StructField("revenue", T.DecimalType(22, 2)),
    T.StructField("converting_sessions", T.LongType()),
    T.StructField("conversion_rate", T.DoubleType()),
])

ORDER_COLUMNS = ["order_id", "user_id", "status", "total_amount", "currency", "created_at", "updated_at"]

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

ORDER_CHANGE_SCHEMA = T.StructType(
    [T.StructField("change_seq", T.LongType()), T.StructField("op", T.StringType())]
    + ORDER_SCHEMA.fields
    + [T.StructField("committed_at", T.TimestampType())]
)

SESSION_LOAD_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("operation", T.StringType()),
    ]
    + SESSION_SCHEMA.fields
    + [T.StructField("deleted", T.BooleanType())]
)

# Event types that the silver event schema accepts, written exactly.
EVENT_TYPES = ["view", "add_to_cart", "purchase"]
