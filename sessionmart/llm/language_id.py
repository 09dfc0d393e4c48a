"""Language identification: multinomial naive Bayes over hashed character n-grams.

Learning counts the n-grams of every labelled text inside the tasks and sums
the counts by language and hash cell.  The log-probability matrices have a fixed
number of cells and a limited number of languages each, which bounds what is
counted, built and scored at once; any number of languages takes more matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.config import scratch_folder
from sessionmart.llm.words import text_slices

CELLS = 1 << 15
SIZES = (1, 2, 3)
MATRIX_LANGUAGES = 200
SMOOTHING = 0.1


def ngram_cells(texts: pa.Array, sizes: tuple[int, ...] = SIZES, cells: int = CELLS) -> tuple[np.ndarray, list[np.ndarray]]:
    """Start of each text, and for each n the hash cell of the n-gram that ends at each character.

    Texts are lower-cased and begin with a blank, so that starts of words count;
    n-grams that reach into the text before use blanks instead.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    lengths = pc.utf8_length(lowered).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    joined = " " + " ".join(lowered.to_pylist())
    points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    found, value = [], np.zeros(len(points), np.uint32)
    for n in range(1, max(sizes) + 1):
        older = np.full(len(points), 32, np.uint32)
        older[n - 1 :] = points[: len(points) - n + 1]
        for start in range(n - 1):
            older[np.minimum(starts[:-1] + start, starts[1:] - 1)] = 32
        value = (value + older) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        if n in sizes:
            found.append((value * np.uint32(0x85EBCA6B)) >> np.uint32(32 - (cells.bit_length() - 1)))
    return starts, found


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language, cell, count), summed in a task for a limited number of languages at a time; cell -1 counts the texts."""
    totals: dict[str, np.ndarray] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for name, total in totals.items():
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(cells), pa.string()), "cell": np.where(cells == CELLS, -1, cells), "n": total[cells]})
        totals.clear()

    for batch in text_slices(batches, limit=4 << 20):
        languages = batch.column("lang").dictionary_encode()
        every = languages.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        for first in range(0, len(languages.dictionary), MATRIX_LANGUAGES):
            names = languages.dictionary[first : first + MATRIX_LANGUAGES].to_pylist()
            own = (every >= first) & (every < first + len(names))
            code = every[own] - first
            starts, found = ngram_cells(batch.column("text").filter(pa.array(own)))
            place = np.repeat(code * CELLS, np.diff(starts))
            counts = sum(np.bincount(place + cells, minlength=CELLS * len(names)) for cells in found).reshape(-1, CELLS)
            if len(totals.keys() | set(names)) > MATRIX_LANGUAGES:
                yield from counted()
            for k, name in enumerate(names):
                total = totals.setdefault(name, np.zeros(CELLS + 1, np.int64))
                total[:CELLS] += counts[k]
                total[CELLS] += (code == k).sum()
    yield from counted()


def _log_probabilities(names: list[str], counted: pa.Table) -> np.ndarray:
    """log P(cell | language) as float32, a column for each name."""
    language = pc.index_in(counted["lang"], pa.array(names, pa.string())).to_numpy()
    counts = np.full((CELLS, len(names)), SMOOTHING)
    counts[counted["cell"].to_numpy(), language] += counted["n"].to_numpy()
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


class LanguageModel:
    """Language names in code point order, their log priors, and matrices of log P(cell | language) for them in turn."""

    def __init__(self, names: list[str], texts: np.ndarray, matrices: list[np.ndarray]):
        self.names, self.matrices = names, matrices
        self.prior = np.log(np.maximum(texts, 1) / max(texts.sum(), 1))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior; ``und`` and 0 without a letter or a model."""
        starts, found = ngram_cells(texts)
        known = np.array([any(map(str.isalpha, text or "")) for text in texts.to_pylist()])
        if not self.names:
            return ["und"] * len(texts), np.zeros(len(texts))
        best, top, total, first = np.zeros(len(texts), int), np.full(len(texts), -np.inf), np.zeros(len(texts)), 0
        for matrix in self.matrices:
            score = np.tile(self.prior[first : first + matrix.shape[1]], (len(texts), 1))
            for k in range(matrix.shape[1]):
                column = np.ascontiguousarray(matrix[:, k])
                for cells in found:
                    score[:, k] += np.add.reduceat(column[cells], starts[:-1], dtype=np.float64)
            highest = np.maximum(top, score.max(axis=1))
            best = np.where(highest > top, first + score.argmax(axis=1), best)
            total = total * np.exp(top - highest) + np.exp(score - highest[:, None]).sum(axis=1)
            top, first = highest, first + matrix.shape[1]
        return [self.names[b] if k else "und" for b, k in zip(best.tolist(), known.tolist())], np.where(known, 1 / total, 0.0)


def learn_languages(docs: DataFrame, matrix_languages: int = MATRIX_LANGUAGES) -> LanguageModel:
    """Learn from every row with a text and a language.  A table without such rows gives a model that answers ``und``."""
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "languages")
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    labelled.mapInArrow(_count_cells, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).write.parquet(folder)
    counted = spark.read.parquet(folder)
    texts = dict(sorted((r.lang, r.n) for r in counted.where("cell = -1").select("lang", "n").collect()))
    names, matrices = list(texts), []
    for first in range(0, len(names), matrix_languages):
        own = names[first : first + matrix_languages]
        matrices.append(_log_probabilities(own, counted.where(F.col("lang").between(own[0], own[-1]) & (F.col("cell") >= 0)).toArrow()))
    return LanguageModel(names, np.array(list(texts.values()), float), matrices)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of each row; only the text is read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=4 << 20):
            names, scores = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def predicted_languages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{lake_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = predict_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
