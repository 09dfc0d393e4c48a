"""Text quality from a factorisation machine.

Features are hashed words (weighted by the root of their share of the text) and
ranges of structure statistics: lengths, capitals, punctuation, repetition.  A
score adds a weight for each feature and, for each pair of features, the product
of their low-rank vectors; by the sum-of-squares identity all pairs together
cost no more than one pass over the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.llm.words import Words, column_of, hash_strings, mix, split_words, text_slices

WORD_CELLS = 1 << 15
LEVELS = 16
RANK = 8
SAMPLE_ROWS = 12_000
EPOCHS = 6
THRESHOLD = 0.3


def _level(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Which of LEVELS equal ranges between low and high a value lies in."""
    return np.clip((values - low) / (high - low) * LEVELS, 0, LEVELS - 1).astype(np.int64)


def _structure(texts: pa.Array, words: Words) -> np.ndarray:
    """(texts, statistics): the range of each structure statistic."""
    count = np.maximum(words.counts(), 1)
    rows = words.rows()
    vocabulary = words.vocabulary

    def share(pattern: str) -> np.ndarray:
        """Share of the words that match."""
        match = pc.match_substring_regex(vocabulary, pattern).to_numpy(zero_copy_only=False)
        return np.bincount(rows, match[words.codes], len(texts)) / count if len(vocabulary) else np.zeros(len(texts))

    length = pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False)
    mean = np.bincount(rows, length[words.codes], len(texts)) / count if len(vocabulary) else np.zeros(len(texts))
    repeats = np.bincount(rows[1:], (words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1]), len(texts)) / count
    distinct = np.bincount(np.unique(rows * len(vocabulary) + words.codes) // max(len(vocabulary), 1), minlength=len(texts)) / np.sqrt(count)
    return np.stack(
        [
            _level(np.log1p(words.counts()), 0, 10),
            _level(mean, 0, 16),
            _level(repeats, 0, 1),
            _level(distinct, 0, 32),
            _level(np.sqrt(share(r"^\PL*\p{Lu}{2,}\PL*$")), 0, 1),
            _level(np.sqrt(share(r"^\PL+$")), 0, 1),
            _level(np.sqrt(share(r"[^\pL\s.,;:?!'\"()-]")), 0, 1),
            _level(np.sqrt(share(r"[^\pL]{2,}$")), 0, 1),
            _level(np.sqrt(share(r"[.,]$")), 0, 1),
        ],
        axis=1,
    )


STATISTICS = 9
FEATURES = WORD_CELLS + STATISTICS * LEVELS


@dataclass
class Features:
    """Sparse features: entry i gives text row[i] the feature cell[i] with weight value[i]; rows ascend."""

    texts: int
    row: np.ndarray
    cell: np.ndarray
    value: np.ndarray


def features(texts: pa.Array) -> Features:
    """Features of whole texts; null and empty texts have structure features only."""
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    cells = (mix(hash_strings(pc.utf8_lower(words.vocabulary))) % np.uint64(WORD_CELLS)).astype(np.int64)
    pairs, times = np.unique(words.rows() * WORD_CELLS + cells[words.codes], return_counts=True)
    row = pairs // WORD_CELLS
    value = np.sqrt(times / words.counts()[row])
    levels = _structure(texts, words) + np.arange(STATISTICS) * LEVELS + WORD_CELLS
    rows = np.concatenate([row, np.repeat(np.arange(len(texts)), STATISTICS)])
    order = np.argsort(rows, kind="stable")
    return Features(len(texts), rows[order], np.concatenate([pairs % WORD_CELLS, levels.ravel()])[order], np.concatenate([value, np.ones(levels.size)])[order].astype(np.float32))


class FactorisationMachine:
    """P(quality = 1) from single features and pairs of them."""

    def __init__(self, seed: int = 0):
        self.bias = 0.0
        self.weights = np.zeros(FEATURES, np.float32)
        self.vectors = (0.05 * np.random.default_rng(seed).standard_normal((FEATURES, RANK))).astype(np.float32)

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text before the logistic function, and the summed vectors of its features."""
        total = self.bias + np.bincount(x.row, self.weights[x.cell] * x.value, x.texts)
        summed = np.empty((x.texts, RANK), np.float32)
        for k in range(RANK):
            part = self.vectors[:, k][x.cell] * x.value
            summed[:, k] = np.bincount(x.row, part, x.texts)
            total += 0.5 * (summed[:, k] ** 2 - np.bincount(x.row, part * part, x.texts))
        return total, summed

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[0], -30, 30)))

    def fit(self, x: Features, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.1, batch: int = 256, seed: int = 0) -> None:
        """Logistic loss by AdaGrad over shuffled batches."""
        random, first = np.random.default_rng(seed), np.searchsorted(x.row, np.arange(x.texts + 1))
        squares = np.full((FEATURES, RANK + 1), 1e-6, np.float32)
        share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
        self.bias = float(np.log(share / (1 - share)))
        for _ in range(epochs):
            order = random.permutation(x.texts)
            for start in range(0, x.texts, batch):
                chosen = order[start : start + batch]
                at = np.concatenate([np.arange(first[r], first[r + 1]) for r in chosen])
                part = Features(len(chosen), np.repeat(np.arange(len(chosen)), first[chosen + 1] - first[chosen]), x.cell[at], x.value[at])
                total, summed = self._sums(part)
                error = ((1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[chosen]) / len(chosen)).astype(np.float32)
                cells, place = np.unique(part.cell, return_inverse=True)
                pull = error[part.row] * part.value
                step = np.empty((len(cells), RANK + 1), np.float32)
                step[:, RANK] = np.bincount(place, pull, len(cells))
                for k in range(RANK):
                    step[:, k] = np.bincount(place, pull * (summed[part.row, k] - self.vectors[part.cell, k] * part.value), len(cells))
                squares[cells] += step * step
                step *= rate / np.sqrt(squares[cells])
                self.vectors[cells] -= step[:, :RANK]
                self.weights[cells] -= step[:, RANK]
                self.bias -= rate * float(error.sum())


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality``; null labels don't count.  Without
    labelled documents the machine scores every text 0.5.
    """
    sample = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            x = features(batch.column("text"))
            bounds = np.searchsorted(x.row, np.arange(x.texts + 1))
            parts = list(zip(bounds.tolist(), bounds[1:].tolist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality").cast(pa.int32()), pa.array([x.cell[a:b].astype("<u4").tobytes() for a, b in parts], pa.binary()), pa.array([x.value[a:b].tobytes() for a, b in parts], pa.binary())],
                ["doc_id", "quality", "cells", "values"],
            )

    table = rows.mapInArrow(extract, "doc_id long, quality int, cells binary, values binary").toArrow().sort_by("doc_id")
    machine = FactorisationMachine()
    cells = [np.frombuffer(c, "<u4") for c in table["cells"].to_pylist()]
    if cells:
        values = np.concatenate([np.frombuffer(v, np.float32) for v in table["values"].to_pylist()])
        rows_of = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
        machine.fit(Features(len(cells), rows_of, np.concatenate(cells).astype(np.int64), values), table["quality"].to_numpy())
    return machine


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``record`` (the whole input row as a struct) and ``score``, from the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    record = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "record.text"):
            scores = shared.value.score(features(column_of(batch, "record.text")))
            yield pa.RecordBatch.from_arrays([batch.column("record"), pa.array(scores.astype(np.float64))], ["record", "score"])

    schema = record.select("record", F.lit(0.0).alias("score")).schema
    return record.mapInArrow(score, schema)


def keep_good(docs: DataFrame, machine: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` that score ``threshold`` or more."""
    return score_quality(docs, machine).where(F.col("score") >= threshold).select("record.*")


def document_quality(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quality of every document, learned from labels of four fifths; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = spark.read.parquet(f"{lake_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{lake_dir}/labels.parquet").where(~held_out)
    scored = score_quality(docs, learn_quality(docs, labels)).select("record.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
