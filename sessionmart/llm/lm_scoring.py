"""Stupid-backoff scores of documents under a bigram model of the whole corpus.

A word scores count(previous, word) / count(previous), or 0.4 * count(word) / N
where the pair occurs nowhere else: a document's own pairs don't count for it.

1. Words are counted.  The commonest get numbers and their counts are broadcast;
   all others are rare, go by 64-bit hashes and are counted in step 3.
2. Every document becomes its distinct word pairs, dealt to buckets: a pair of
   common words by its own hash, any other by the hash of its rare word.  A pair
   of two rare words goes to the buckets of both.
3. A bucket has all rows of its pairs and all occurrences of its rare words: it
   counts them, and returns the sums of the documents' log scores, packed for
   each slice of documents.  Of two rare words, the one whose count the score
   needs adds it.
4. The sums of a slice's documents are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.llm.words import Words, hash_strings, mix, split_words, text_slices

BACKOFF = 0.4
# Common words have numbers of 16 bits: two are for the start of a text and for rare words.
START, RARE = 65534, 65535
VOCABULARY = START
SLICE_BYTES = 16 << 20
BUCKET_WORDS = 4_000_000
PAIRS_SCHEMA = "bucket long, slice long, doc_ids array<long>, words array<long>, pairs binary, seconds binary, firsts binary, owners binary, times binary"
SUMS_SCHEMA = "slice long, doc_ids array<long>, words array<long>, owners binary, sums binary"


@dataclass
class Unigrams:
    """Sorted hashes of the common words, their numbers, and the count of each number (0 for rare words)."""

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    words: int

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of common words; rare ones keep their hashes."""
        if not len(self.hashes):
            return hashes
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], hashes)

    def count(self, numbers: np.ndarray) -> np.ndarray:
        """How often common words occur; 0 for rare ones."""
        return self.counts[np.minimum(numbers, RARE)]

    def log_scores(self, elsewhere: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Log scores of pairs from their counts in other documents and those of their words; 0 where the count needed is 0."""
        seen = elsewhere > 0
        scores = np.where(seen, elsewhere / np.maximum(before, 1), BACKOFF * after / max(self.words, 1))
        return np.log(np.where(np.where(seen, before, after) > 0, scores, 1))


def count_words(docs: DataFrame, vocabulary: int = VOCABULARY) -> Unigrams:
    """Count all words of all texts and keep the commonest; where to stop affects speed, not scores."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=2 * SLICE_BYTES):
            words = split_words(batch.column("text"))
            times = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.RecordBatch.from_arrays([pa.array(hash_strings(words.vocabulary).view(np.int64)), pa.array(times)], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    common = counted.orderBy(F.desc("n"), "word").limit(min(vocabulary, VOCABULARY)).toArrow()
    total = docs.select(F.count("*").alias("docs"), F.coalesce(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))), F.lit(0)).alias("words")).first()
    counts = np.zeros(RARE + 1, np.int64)
    counts[: len(common)] = common["n"].to_numpy()
    counts[START] = total["docs"]
    hashes = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Unigrams(hashes[order], order.astype(np.uint64), counts, total["words"])


def _document_pairs(words: Words, unigrams: Unigrams) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(pair, row, times) of the distinct pairs of each text: of common words, with a rare second word, with a rare first word.

    Common words make one number; otherwise a pair has two columns, the rare word
    first.  A text without words has the pair of two starts, no times.
    """
    word = unigrams.number(hash_strings(words.vocabulary))[words.codes]
    filled, row = words.counts() > 0, words.rows().astype(np.uint64)
    before = np.roll(word, 1)
    before[words.offsets[:-1][filled]] = START
    rare = np.maximum(before, word) >= RARE
    pairs, times = np.unique((row[~rare] << np.uint64(32)) | (before[~rare] << np.uint64(16)) | word[~rare], return_counts=True)
    empty = np.flatnonzero(~filled)
    pair = np.concatenate([pairs.astype(np.uint32), np.full(len(empty), START << 16 | START, np.uint32)])
    common = pair, np.concatenate([pairs >> np.uint64(32), empty.astype(np.uint64)]), np.concatenate([times, np.zeros(len(empty), int)])
    row, before, word = row[rare], before[rare], word[rare]
    _, at, times = np.unique(mix(mix(mix(row) + before) + word), return_index=True, return_counts=True)
    row, before, word = row[at], before[at], word[at]
    second, first = word >= RARE, before >= RARE
    return [common, (np.stack([word, before], axis=1)[second], row[second], times[second]), (np.stack([before, word], axis=1)[first], row[first], times[first])]


def _elsewhere(pairs: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each pair occurs in other rows."""
    _, place = np.unique(pairs, return_inverse=True)
    return np.bincount(place, times)[place] - times


def score_documents(docs: DataFrame, unigrams: Unigrams) -> DataFrame:
    """(doc_id, words, log_score, mean_log_score) of every document.

    Null and empty texts have no words, score 0 and a null mean.  Every input row
    gives a row, also where ids repeat or are null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(unigrams)
    buckets = 1 + unigrams.words // BUCKET_WORDS

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(text_slices(batches, limit=SLICE_BYTES), first):
            words = split_words(batch.column("text"))
            owner = np.uint16 if batch.num_rows <= 1 << 16 else np.uint32
            kinds, bounds = [], []
            for pair, row, times in _document_pairs(words, shared.value):
                bucket = mix(pair if pair.ndim == 1 else pair[:, 0]) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                bounds.append(np.searchsorted(bucket[order], np.arange(buckets + 1)))
                kinds.append((pair[order], row[order].astype(owner), times[order].astype(np.uint32)))
            ids, counts = batch.column("doc_id").to_pylist(), words.counts()
            for n in np.flatnonzero(np.diff(bounds).sum(axis=0)).tolist():
                pairs, owners, times = zip(*[[column[b[n] : b[n + 1]].tobytes() for column in kind] for kind, b in zip(kinds, bounds)])
                packed = dict(zip(("pairs", "seconds", "firsts"), pairs)) | {"owners": b"".join(owners), "times": b"".join(times)}
                lists = {"doc_ids": pa.array([ids], pa.list_(pa.int64())), "words": pa.array([counts], pa.list_(pa.int64()))}
                yield pa.RecordBatch.from_pydict({"bucket": [n], "slice": [number]} | lists | {c: [v] for c, v in packed.items()})
                ids = counts = None  # the first row of a slice carries them

    def score(table: pa.Table) -> pa.Table:
        known, kinds = shared.value, [table[c].to_pylist() for c in ("pairs", "seconds", "firsts")]
        sizes = np.array([[len(part) // width for part in kind] for kind, width in zip(kinds, (4, 16, 16))]).T
        kind = np.repeat(np.tile(np.arange(3), len(sizes)), sizes.ravel())
        times = np.frombuffer(b"".join(table["times"].to_pylist()), np.uint32).astype(np.int64)
        sums = np.empty(len(times))

        pairs, n = np.frombuffer(b"".join(kinds[0]), np.uint32), times[kind == 0]
        sums[kind == 0] = n * known.log_scores(_elsewhere(pairs, n), known.count(pairs >> np.uint32(16)), known.count(pairs & np.uint32(0xFFFF)))

        seconds, firsts = (np.frombuffer(b"".join(k), np.uint64).reshape(-1, 2) for k in kinds[1:])
        rare, place = np.unique(np.concatenate([seconds[:, 0], firsts[:, 0]]), return_inverse=True)
        counts = np.bincount(place[: len(seconds)], times[kind == 1], len(rare))[place]  # every occurrence is second in a pair
        for k, own, count in ((1, seconds, counts[: len(seconds)]), (2, firsts, counts[len(seconds) :])):
            n, other = times[kind == k], known.count(own[:, 1])
            before, after = (other, count) if k == 1 else (count, other)
            sums[kind == k] = n * known.log_scores(_elsewhere(mix(mix(own[:, 0]) + own[:, 1]), n), before, after)

        found, end = [], 0
        for size, owners in zip(sizes.sum(axis=1).tolist(), table["owners"].to_pylist()):
            start, end = end, end + size
            rows, own = np.unique(np.frombuffer(owners, np.uint16 if len(owners) == 2 * size else np.uint32), return_inverse=True)
            found.append((rows.astype(np.uint32).tobytes(), np.bincount(own, sums[start:end]).tobytes()))
        owners, totals = (pa.array(c, pa.binary()) for c in zip(*found))
        return pa.table({"slice": table["slice"], "doc_ids": table["doc_ids"], "words": table["words"], "owners": owners, "sums": totals})

    def add_up(table: pa.Table) -> pa.Table:
        ids, words = (next(x for x in table[c].to_pylist() if x is not None) for c in ("doc_ids", "words"))
        owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.uint32)
        sums = np.bincount(owners, np.frombuffer(b"".join(table["sums"].to_pylist())), len(ids))
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "words": pa.array(words, pa.int64()), "log_score": sums})

    pairs = docs.select("doc_id", "text").mapInArrow(deal, PAIRS_SCHEMA)
    summed = pairs.groupBy("bucket").applyInArrow(score, SUMS_SCHEMA).groupBy("slice").applyInArrow(add_up, "doc_id long, words long, log_score double")
    return summed.withColumn("mean_log_score", F.when(F.col("words") > 0, F.col("log_score") / F.col("words")))


def document_lm_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Score of every document under the model of all of them."""
    docs = spark.read.parquet(f"{lake_dir}/documents.parquet").select("doc_id", "text")
    return score_documents(docs, count_words(docs))
