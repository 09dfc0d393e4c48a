"""Exact histogram of encoded lengths, with suffix sums for every context limit.

The histogram has a row for each length that occurs.  From its suffix sums
follow the number of documents and tokens at any limit, the total after
truncation to it, and quantiles, without another pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionmart.config import scratch_folder
from sessionmart.llm.byte_bpe import byte_bpe, read_definition
from sessionmart.llm.words import text_slices

BLOCK = 1024


def token_lengths(docs: DataFrame, definition: str) -> DataFrame:
    """Encoded length of every whole text, as column ``length``; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            offsets, _ = byte_bpe(shared.value).encode(batch.column("text"))
            lengths, documents = np.unique(np.diff(offsets), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(documents)], ["length", "documents"])

    return docs.select("text").mapInArrow(count, "length long, documents long").groupBy("length").agg(F.sum("documents").alias("documents"))


def length_table(lengths: DataFrame) -> DataFrame:
    """Add suffix sums to (length, documents).

    ``documents_from`` and ``tokens_from`` cover this length and longer ones,
    ``tokens_below`` shorter ones; ``truncated_total`` is the total when every
    document is cut to this length, and ``share_up_to`` the share of documents
    no longer than it.  Lengths are summed in blocks, then within each block, so
    no task sorts them all.  They are used twice, so they are written to the
    shared folder first: texts are encoded once.
    """
    folder = scratch_folder(lengths.sparkSession, "token-lengths")
    lengths.write.parquet(folder)
    lengths = lengths.sparkSession.read.schema(lengths.schema).parquet(folder)
    blocks = (
        lengths.groupBy(F.floor(F.col("length") / BLOCK).alias("block"))
        .agg(F.sum("documents").alias("d"), F.sum(F.col("length") * F.col("documents")).alias("t"))
    )
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("length"))
    tokens = F.col("length") * F.col("documents")
    summed = (
        lengths.withColumn("block", F.floor(F.col("length") / BLOCK))
        .join(blocks, "block")
        .withColumn("documents_from", F.sum("documents").over(inside) + F.col("later_documents"))
        .withColumn("tokens_from", F.sum(tokens).over(inside) + F.col("later_tokens"))
    )
    below = F.col("all_tokens") - F.col("tokens_from")
    return summed.select(
        "length",
        "documents",
        "documents_from",
        "tokens_from",
        below.alias("tokens_below"),
        (below + F.col("length") * F.col("documents_from")).alias("truncated_total"),
        ((F.col("all_documents") - F.col("documents_from") + F.col("documents")) / F.col("all_documents")).alias("share_up_to"),
    )


def truncated_total(table: DataFrame, limit: int) -> DataFrame:
    """All tokens when every document is cut to ``limit``, from the first length that reaches it."""
    at = F.struct("length", (F.col("tokens_below") + limit * F.col("documents_from")).alias("total"))
    whole = F.coalesce(F.sum(F.col("length") * F.col("documents")), F.lit(0))
    return table.agg(F.coalesce(F.min(F.when(F.col("length") >= limit, at))["total"], whole).alias("tokens"))


def length_quantile(table: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents don't exceed (null for an empty table)."""
    everything = F.sum("documents").over(Window.partitionBy())
    up_to = everything - F.col("documents_from") + F.col("documents")
    wanted = F.ceil(everything * F.lit(str(share)).cast("decimal(20,18)"))  # a tenth of 10 documents is 1, not a little more
    return table.select("length", (up_to >= wanted).alias("reached")).agg(F.min(F.when(F.col("reached"), F.col("length"))).alias("length"))


def document_lengths(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Length table of all documents."""
    docs = spark.read.parquet(f"{lake_dir}/documents.parquet")
    return length_table(token_lengths(docs, read_definition()))
