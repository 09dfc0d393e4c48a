"""Token ids in files of compressed bit or byte planes.

A file row holds whole documents in ascending id order.  Their ids are cut into
blocks of a fixed size; each block is transposed into planes (the first byte or
bit of all ids, then the second, ...), which compress far better than whole
ids, and each plane is compressed with zstandard.  The row's index has the end
of each plane, so a block can be read alone.  Parquet carries the rows: Spark
commits them, and any store that Spark writes to will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionmart.config import scratch_folder
from sessionmart.llm.byte_bpe import byte_bpe, read_definition
from sessionmart.llm.words import text_slices

BLOCK_IDS = 1 << 16
END_ID = 0
FILE_SCHEMA = "part long, ids_before long, n_ids long, doc_ids array<long>, doc_tokens array<long>, bits boolean, plane_ends array<long>, planes binary"


def pack_ids(ids: np.ndarray, bits: bool = False, block: int = BLOCK_IDS) -> tuple[list[int], bytes]:
    """(end of each compressed plane, all planes) of 32-bit ids."""
    compressor = zstandard.ZstdCompressor(level=1)
    ends, planes = [], []
    for start in range(0, len(ids), block):
        cells = ids[start : start + block].astype("<u4").view(np.uint8).reshape(-1, 4)
        if bits:
            cells = np.unpackbits(cells, axis=1, bitorder="little")
        for plane in np.ascontiguousarray(cells.T):
            planes.append(compressor.compress((np.packbits(plane, bitorder="little") if bits else plane).tobytes()))
            ends.append(len(planes[-1]))
    return np.cumsum(ends, dtype=np.int64).tolist(), b"".join(planes)


def unpack_ids(n_ids: int, ends: list[int], planes: bytes, bits: bool = False, block: int = BLOCK_IDS) -> np.ndarray:
    """The ids that ``pack_ids`` packed."""
    decompressor, view, found = zstandard.ZstdDecompressor(), memoryview(planes), []
    width, bounds = 32 if bits else 4, [0, *ends]
    for number, start in enumerate(range(0, n_ids, block)):
        size = min(block, n_ids - start)
        own = bounds[number * width : (number + 1) * width + 1]
        cells = np.stack([np.frombuffer(decompressor.decompress(view[a:b]), np.uint8) for a, b in zip(own, own[1:])])
        if bits:
            cells = np.packbits(np.unpackbits(cells, axis=1, count=size, bitorder="little"), axis=0, bitorder="little")
        found.append(np.ascontiguousarray(cells.T).view("<u4").ravel())
    return np.concatenate(found) if found else np.zeros(0, "<u4")


def write_token_files(docs: DataFrame, folder: str, definition: str, bits: bool = False, end_id: int = END_ID) -> None:
    """Encode every whole text (null: empty), add ``end_id``, and write the ids in ascending ``doc_id`` order.

    Rows without an id come first; rows that share one are ordered by text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches):
            offsets, ids = byte_bpe(shared.value).encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            ends, planes = pack_ids(ids, bits)
            row = {"part": part, "ids_before": written, "n_ids": len(ids), "doc_ids": batch.column("doc_id").to_pylist(), "doc_tokens": (np.diff(offsets) + 1).tolist(), "bits": bits, "plane_ends": ends, "planes": planes}
            written += len(ids)
            yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.option("compression", "uncompressed").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in the files; ``start`` counts the ids of all documents before it."""
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = memoryview(unpack_ids(get["n_ids"], get["plane_ends"], get["planes"], get["bits"]).view(np.uint8))
                sizes = np.array(get["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[4 * (end - size) : 4 * end]) for size, end in zip(sizes.tolist(), ends.tolist())]
                columns = [np.full(len(sizes), get["part"]), pa.array(get["doc_ids"], pa.int64()), ends - sizes + get["ids_before"], sizes, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    found = files.mapInArrow(decode, "part long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(parts, "part").select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32")


def document_token_index(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder and read back where each one lies."""
    folder = scratch_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{lake_dir}/documents.parquet"), folder, read_definition())
    return read_token_files(spark, folder)
