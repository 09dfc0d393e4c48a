"""From raw documents to an encoded training corpus, stage by stage.

Each stage takes the documents that the one before it kept.  Between stages they
are written to the shared folder and read again, so a lost executor costs one
stage at most.

Documents need ``doc_id``, ``text`` and ``source``; other columns, whatever their
names, pass through every stage.  Null texts count as empty and null sources as
one source.  Ids may repeat or be null: rows are told apart by themselves.  Of
equal texts the longest original stays, then the smallest id; of near duplicates
the smallest id.  Without documents the result is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.config import limit_arrow_batches, scratch_folder
from sessionmart.llm import exact_dedup, mixing, near_duplicates, pieces, quality


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the labelled ones, rejects."""
    limit_arrow_batches(spark)
    return quality.keep_good(docs, quality.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    limit_arrow_batches(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def keep_dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    limit_arrow_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks; each pass and each run of adjacent words gives a row of its own."""
    return mixing.mixed_documents(docs)


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; the ids take the place of the text.

    Their column is ``ids``, with underscores added while a column of that name exists.
    """
    limit_arrow_batches(spark)
    name = "ids"
    while name in docs.columns:
        name += "_"
    encoded = pieces.encode_texts(docs, pieces.read_model())
    return encoded.select(*[F.col(f"record.`{c}`").alias(c) for c in docs.columns if c != "text"], F.col("ids").alias(name))


STAGES = [
    ("quality", keep_good_texts),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_dissimilar_texts),
    ("mixing", mix_to_weights),
    ("encoding", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a lake folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = scratch_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
