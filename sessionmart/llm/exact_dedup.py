"""Exact deduplication of texts by Grace hashing.

Equal texts are identical after deleting every space, tab, line feed, vertical
tab, form feed and carriage return; null counts as empty.  Of equal texts the
one with the most code points stays, then the smallest id (null last).

1. Each Arrow batch groups its own rows, so a text with millions of copies
   crosses the network once per batch.  The rows are written to the shared
   folder with the number of their group.
2. One row per batch group is partitioned by content hash.  A task that gets
   more than fits in memory partitions its rows again to spill files, until
   each fits an open-addressing table that compares complete contents.
3. The surviving row and the group size go back to all members.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.config import scratch_folder

BLANKS = b" \t\n\v\f\r"
TABLE_BYTES = 64 << 20
FANOUT = 16
MAX_DEPTH = 8


class ContentTable:
    """Open addressing with linear probing; two entries are the same only if their whole contents are."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.contents: list[bytes] = []

    def place(self, digest: bytes, content: bytes) -> int:
        """The number of the entry with this content, made if it is new."""
        if 2 * len(self.contents) >= len(self.slots):
            self._grow()
        hashed = int.from_bytes(digest[-8:])
        at = self._probe(hashed, content)
        if self.slots[at] < 0:
            self.slots[at] = len(self.contents)
            self.hashes.append(hashed)
            self.contents.append(content)
        return self.slots[at]

    def _probe(self, hashed: int, content: bytes) -> int:
        at = hashed % len(self.slots)
        while (entry := self.slots[at]) >= 0 and self.contents[entry] != content:
            at = (at + 1) % len(self.slots)
        return at

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        for entry, hashed in enumerate(self.hashes):
            self.slots[self._probe(hashed, self.contents[entry])] = entry


def _better(one: tuple, other: tuple) -> tuple:
    """Of (code points, id, row): most code points, then smallest id, then first row."""
    return min(one, other, key=lambda x: (-x[0], x[1] is None, x[1] or 0, x[2]))


def _group_batches(id_column: str, text_column: str):
    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row = TaskContext.get().partitionId() << 40
        for batch in batches:
            record = batch.column(0)
            texts = pc.fill_null(pc.struct_field(record, text_column), "")
            ids = pc.struct_field(record, id_column).to_pylist()
            lengths = pc.utf8_length(texts).to_pylist()
            table, best, classes, digests = ContentTable(), [], [], []
            for row, text in enumerate(texts):
                content = text.as_py().encode().translate(None, BLANKS)
                digests.append(hashlib.sha256(content).digest())
                entry = table.place(digests[-1], content)
                mine = (lengths[row], ids[row], row)
                if entry == len(best):
                    best.append(mine)
                else:
                    best[entry] = _better(best[entry], mine)
                classes.append(entry)
            sizes = np.bincount(classes, minlength=len(best))
            leads = np.array([x[2] for x in best], dtype=np.int64)
            leader = leads[classes]
            rows = np.arange(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    record,
                    pa.array(rows + next_row),
                    pa.array(leader + next_row),
                    pa.array(np.where(leader == rows, sizes[classes], 0)),
                    pa.array([x.hex() for x in digests]),
                ],
                names=["record", "row", "lead", "copies", "digest"],
            )
            next_row += batch.num_rows

    return group


def _spill(batches: Iterator[pa.RecordBatch], folder: str, depth: int) -> list[str]:
    """Deal rows to files by the next byte of their content hash."""
    paths = [os.path.join(folder, f"{depth}-{n}") for n in range(FANOUT)]
    writers: dict[int, pa.RecordBatchStreamWriter] = {}
    for batch in batches:
        bucket = np.array([int(x[depth], 16) for x in batch.column("digest").to_pylist()])
        for n in np.unique(bucket).tolist():
            if n not in writers:
                writers[n] = pa.ipc.new_stream(paths[n], batch.schema)
            writers[n].write_batch(batch.filter(pa.array(bucket == n)))
    for writer in writers.values():
        writer.close()
    return [paths[n] for n in writers]


def _read(path: str) -> Iterator[pa.RecordBatch]:
    with pa.OSFile(path) as file:
        yield from pa.ipc.open_stream(file)


def _unique(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group equal contents in one table, which holds each distinct content once."""
    table, best, size, members = ContentTable(), [], [], []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("digest", "text", "chars", "id", "row", "copies")]
        for digest, text, chars, doc, row, copies in zip(*columns):
            entry = table.place(bytes.fromhex(digest), (text or "").encode().translate(None, BLANKS))
            mine = (chars, doc, row)
            if entry == len(best):
                best.append(mine)
                size.append(copies)
            else:
                best[entry] = _better(best[entry], mine)
                size[entry] += copies
            members.append((row, entry))
    if members:
        yield pa.RecordBatch.from_pydict(
            {
                "lead": [row for row, _ in members],
                "keep_row": [best[e][2] for _, e in members],
                "keep_id": pa.array([best[e][1] for _, e in members], pa.int64()),
                "group_size": [size[e] for _, e in members],
            }
        )


def _grace(batches: Iterator[pa.RecordBatch], folder: str, depth: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Group equal contents: in one table if they fit, else bucket by bucket through spill files."""
    held, size = [], 0
    while size <= limit and (batch := next(batches, None)) is not None:
        held.append(batch)
        size += batch.nbytes
    if size <= limit or depth == MAX_DEPTH:
        yield from _unique(chain(held, batches))
        return

    def all_rows() -> Iterator[pa.RecordBatch]:
        while held:
            yield held.pop(0)
        yield from batches

    for path in _spill(all_rows(), tempfile.mkdtemp(dir=folder), depth):
        yield from _grace(_read(path), folder, depth + 1, limit)
        os.remove(path)


def _grace_task(limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryDirectory(prefix="grace-") as folder:
            yield from _grace(batches, folder, 0, limit)

    return run


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Returns ``record`` (the whole input row as a struct, so no column name can
    clash), ``keep_id``, ``group_size``, ``kept`` (true for exactly one row of a
    group, also where ids repeat) and ``text_sha256`` of the text without blanks.
    An empty table gives an empty result.
    """
    spark: SparkSession = docs.sparkSession
    record = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))
    grouped = T.StructType(record.schema.fields + [T.StructField(n, k) for n, k in (("row", T.LongType()), ("lead", T.LongType()), ("copies", T.LongType()), ("digest", T.StringType()))])
    folder = scratch_folder(spark, "exact-dedup")
    record.mapInArrow(_group_batches(id_column, text_column), grouped).write.parquet(folder)
    rows = spark.read.schema(grouped).parquet(folder)
    leads = rows.where("copies > 0").select(
        "digest",
        F.col(f"record.`{text_column}`").alias("text"),
        F.coalesce(F.length(f"record.`{text_column}`"), F.lit(0)).cast("long").alias("chars"),
        F.col(f"record.`{id_column}`").cast("long").alias("id"),
        "row",
        "copies",
    )
    kept = leads.repartition("digest").mapInArrow(_grace_task(table_bytes), "lead long, keep_row long, keep_id long, group_size long")
    joined = rows.join(kept, "lead")
    return joined.select("record", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``."""
    return exact_duplicates(docs).where("kept").select("record.*")


def exact_duplicate_groups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each document with the copy that stays for it."""
    found = exact_duplicates(spark.read.parquet(f"{lake_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("record.doc_id", "keep_id", "group_size", "kept", "text_sha256")
