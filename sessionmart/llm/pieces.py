"""SentencePiece encoding and decoding of whole texts, giant ones in parallel.

A model whose pieces never join a blank to the word before it encodes the parts
of a text alike whether they stand alone or not, if the text is cut at single
blanks between words.  Giant texts are cut there, their parts encoded in many
tasks, and the ids put together in order.  Other texts are encoded in one go.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.llm.byte_bpe import encode_by_word
from sessionmart.llm.words import column_of, text_slices

GIANT_CHARS = 1 << 16
PART_CHARS = 1 << 14
_CUT = re.compile(r"(?<=\S) (?=\S)")
_BLANK = "▁"


@lru_cache(maxsize=1)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def read_model(path: str | None = None) -> bytes:
    """The model file's content; by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def can_cut(model: bytes) -> bool:
    """True if no piece has a blank after another character."""
    known = processor(model)
    return not any(_BLANK in known.id_to_piece(k).lstrip(_BLANK) for k in range(known.get_piece_size()))


def cut_text(text: str, size: int = PART_CHARS) -> list[str]:
    """Parts of about ``size`` characters; the blank at each cut is left out, as the encoder puts one before every text."""
    parts, start = [], 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        parts.append(text[start : cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


def _encode(model: bytes, cuttable: bool, texts: pa.Array) -> pa.Array:
    """Ids of each text; a model whose texts can be cut encodes each distinct word once."""
    encode = partial(processor(model).encode, num_threads=1)
    if cuttable:
        offsets, ids = encode_by_word(texts, lambda words: encode([word.removeprefix(" ") for word in words]), processor(model).encode)
    else:
        lists = encode([text or "" for text in texts.to_pylist()])
        offsets, ids = np.cumsum([0, *map(len, lists)]), np.array(list(chain.from_iterable(lists)))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))


def encode_texts(docs: DataFrame, model: bytes, giant_chars: int = GIANT_CHARS) -> DataFrame:
    """``record`` (the whole input row as a struct) and ``ids`` of its text; null and empty texts have none."""
    spark = docs.sparkSession
    shared, cuttable = spark.sparkContext.broadcast(model), can_cut(model)
    record = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))
    giant = F.coalesce(F.length("record.text") > giant_chars, F.lit(False)) & F.lit(cuttable)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "record.text"):
            yield pa.RecordBatch.from_arrays([batch.column("record"), _encode(shared.value, cuttable, column_of(batch, "record.text"))], ["record", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in text_slices(batches, "record.text"):
            for at, text in enumerate(column_of(batch, "record.text").to_pylist()):
                parts = cut_text(text)
                first = batch.column("record").take(pa.array([at] + [None] * (len(parts) - 1), pa.int64()))
                yield pa.RecordBatch.from_arrays([first, pa.array([row] * len(parts)), pa.array(range(len(parts))), pa.array(parts)], ["record", "row", "part", "text"])
                row += 1

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("record", "row", "part")), _encode(shared.value, cuttable, batch.column("text"))], ["record", "row", "part", "ids"])

    ids = T.StructField("ids", T.ArrayType(T.IntegerType()))
    numbers = [T.StructField("row", T.LongType()), T.StructField("part", T.LongType())]
    own = T.StructField("record", record.schema["record"].dataType)
    parts = record.where(giant).mapInArrow(cut, T.StructType([own, *numbers, T.StructField("text", T.StringType())]))
    encoded = parts.repartition("row", "part").mapInArrow(encode_parts, T.StructType([own, *numbers, ids]))
    joined = encoded.groupBy("row").agg(F.first("record", ignorenulls=True).alias("record"), F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("part", "ids"))), lambda x: x["ids"])).alias("ids"))
    return record.where(~giant).mapInArrow(whole, T.StructType([own, ids])).union(joined.select("record", "ids"))


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to ``record`` and ``ids``."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                texts = processor(shared.value).decode(rows.column("ids").to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], ["record", "ids", "decoded"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def document_pieces(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Encoded length and a checksum of the ids of every document, and whether decoding gives its text back."""
    model = read_model()
    docs = spark.read.parquet(f"{lake_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, model), model)
    same = F.col("decoded") == F.coalesce("record.text", F.lit(""))
    return decoded.select("record.doc_id", F.size("ids").cast("long").alias("n_tokens"), F.crc32(F.array_join("ids", ",").cast("binary")).alias("ids_crc32"), same.alias("round_trip"))
