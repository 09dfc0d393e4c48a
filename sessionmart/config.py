"""Spark session settings and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime settings the jobs rely on: ANSI on (bad text is handled with try_*
# functions, never by silent casts) and adaptive execution for runtime skew
# splitting and partition coalescing.  The jobs compute dates and text on the
# UTC clock whatever the session time zone, so that is left to the caller.
SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Bytes of an Arrow batch on its way to a Python worker.  By default Spark fills
# batches up to 64 MB, and a task holds several times that much beside its heap.
ARROW_BATCH_BYTES = 2 << 20


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "sessionmart") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    # New sessions display timestamps in UTC, the lake's clock.
    builder = builder.config("spark.sql.session.timeZone", "UTC")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Pass rows to Python in small batches from now on, so long texts need no more memory than short ones."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach).  In
    local mode an unset value is filled with a fresh temporary folder, since
    the driver and executors share one machine.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    configured = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running sessionmart jobs")
    folder = tempfile.mkdtemp(prefix="sessionmart-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
