"""Phrases whose words occur together far more often than apart.

Phrases grow word by word.  A phrase of k + 1 words is a pair of overlapping phrases
of k words, and it can only be frequent if both of them are.

1. Words are counted for each language.
2. The commonest phrases of k words are ranked.  A slice of texts splits its pairs of
   ranked phrases into square tiles of ranks.  Tiles with many pairs have a counter
   for each cell (``numpy.bincount``); pairs in other tiles, or of phrases without a
   rank, are sorted and counted as coordinates.  Spark adds up the slices' counts.
3. Frequent pairs are phrases of k + 1 words, ranked anew for the next pass.  A bit
   filter of fixed size tells where they occur; what it lets through in error is
   counted too, and falls short of the least count.

Phrases go by 64-bit hashes of their language and words while they are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionmart.config import scratch_folder
from sessionmart.llm.words import hash_strings, mix, text_slices

LEAST = 100
MAX_WORDS = 5
TOP = 2000
NO_LANGUAGE = "und"

SLICE_BYTES = 6 << 20
RANKS = 1 << 15
TILE = 1 << 10
DENSE_PAIRS = 1 << 17
SLOTS = 1 << 19
FILTER_WORDS = 1 << 20  # of 64 bits each: 8 MB in all, whatever the number of phrases
SORTED_ROWS = 100_000
PARTS = 16
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# What each byte is: part of a word, white space between words, or the end of a piece.
IN_WORD, BLANK, BREAK = 0, 1, 2
BYTE_KINDS = np.zeros(256, np.uint8)
BYTE_KINDS[list(b" \t")] = BLANK
BYTE_KINDS[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A") : ord("Z") + 1] += 32


@dataclass
class Pieces:
    """Lower-cased words of many texts as codes into ``vocabulary``; ``joined`` is true for a word that goes on the piece of the one before it."""

    rows: np.ndarray
    codes: np.ndarray
    joined: np.ndarray
    vocabulary: pa.Array


def split_pieces(texts: pa.Array) -> Pieces:
    """Cut texts into pieces at punctuation and line ends, and these into words at blanks.  Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(values or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    kinds = BYTE_KINDS[raw]
    inside = kinds == IN_WORD
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(raw)]
    opens[heads] = inside[heads]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    starts = np.flatnonzero(opens)
    ends = np.append(0, np.cumsum(np.flatnonzero(closes) + 1 - starts))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(LOWER_CASE[raw[inside]]))
    coded = words.dictionary_encode()
    rows = np.searchsorted(bounds, starts, side="right") - 1
    breaks = np.searchsorted(np.flatnonzero(kinds == BREAK), starts)
    joined = np.zeros(len(starts), bool)
    joined[1:] = (rows[1:] == rows[:-1]) & (breaks[1:] == breaks[:-1])
    return Pieces(rows, coded.indices.to_numpy(zero_copy_only=False), joined, coded.dictionary)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first * MULTIPLIER) + second)


class Ranking:
    """The commonest phrases by rank, found through a table addressed by their hash.

    Of two phrases at the same address the commoner is in the table; the other has no rank.
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self.table = keys, np.full(SLOTS, -1, np.int32)
        self.table[(keys % np.uint64(SLOTS))[::-1]] = np.arange(len(keys), dtype=np.int32)[::-1]

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each phrase, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        found = self.table[keys % np.uint64(SLOTS)]
        return np.where((found >= 0) & (self.keys[found] == keys), found, -1)


def count_pairs(first: np.ndarray, second: np.ndarray, ranking: Ranking, dense_pairs: int = DENSE_PAIRS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, second, times) of the distinct pairs."""
    row, column, side = ranking.of(first), ranking.of(second), -(-RANKS // TILE)
    tile = np.where((row >= 0) & (column >= 0), row // TILE * side + column // TILE, side * side)
    dense = np.bincount(tile, minlength=side * side + 1)[:-1] >= dense_pairs
    found = []
    for number in np.flatnonzero(dense).tolist():
        own, (down, across) = tile == number, divmod(number, side)
        times = np.bincount(row[own] % TILE * TILE + column[own] % TILE)
        cells = np.flatnonzero(times)
        found.append((ranking.keys[down * TILE + cells // TILE], ranking.keys[across * TILE + cells % TILE], times[cells]))
    rest = ~np.append(dense, False)[tile]
    first, second = first[rest], second[rest]
    keys = _pair_keys(first, second)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0])[: len(order)])
    at = order[starts]
    found.append((first[at], second[at], np.diff(np.append(starts, len(order)))))
    return tuple(np.concatenate(c) for c in zip(*found))


class PhraseFilter:
    """A bitmap of the hashes of frequent phrases."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def has(self, keys: np.ndarray) -> np.ndarray:
        """True for every phrase put in, and for some others."""
        places = keys % np.uint64(64 * FILTER_WORDS)
        return (self.bits[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def _add_to_filter(known: PhraseFilter, keys: DataFrame) -> PhraseFilter:
    """The filter with the phrases of column ``key`` as well; only its bits reach the driver."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("key").to_numpy().view(np.uint64) % np.uint64(64 * FILTER_WORDS)
            yield pa.RecordBatch.from_arrays([pa.array((places >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (places & np.uint64(63))).view(np.int64))], ["word", "bits"])

    marked = keys.select("key").mapInArrow(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = known.bits.copy()
    bits[marked["word"].to_numpy()] |= marked["bits"].to_numpy().view(np.uint64)
    return PhraseFilter(bits)


def _word_keys(batch: pa.RecordBatch) -> tuple[Pieces, np.ndarray]:
    """The words of (lang, text) and the hash of each together with its language."""
    pieces = split_pieces(batch.column("text"))
    languages = batch.column("lang").dictionary_encode()
    language = hash_strings(languages.dictionary)[languages.indices.to_numpy(zero_copy_only=False)]
    return pieces, mix(hash_strings(pieces.vocabulary)[pieces.codes] + mix(language)[pieces.rows])


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, key, n) of all words of (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            pieces, keys = _word_keys(batch)
            _, at, times = np.unique(keys, return_index=True, return_counts=True)
            languages = batch.column("lang").take(pa.array(pieces.rows[at]))
            words = pieces.vocabulary.take(pa.array(pieces.codes[at])).cast(pa.string())
            yield pa.RecordBatch.from_arrays([languages, words, pa.array(keys[at].view(np.int64)), pa.array(times)], ["lang", "word", "key", "n"])

    return texts.mapInArrow(count, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def count_longer(texts: DataFrame, words: int, known: PhraseFilter, ranked: np.ndarray) -> DataFrame:
    """(first, second, a): how often pairs of known phrases of ``words`` words overlap to one of ``words`` + 1."""
    shared = texts.sparkSession.sparkContext.broadcast((known, Ranking(ranked)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, ranking = shared.value
        for batch in text_slices(batches, limit=SLICE_BYTES):
            pieces, keys = _word_keys(batch)
            # ``at`` lists the places where a known phrase starts.
            at = np.flatnonzero(frequent.has(keys))
            keys = keys[at]
            for size in range(1, words + 1):
                follows = np.flatnonzero((np.diff(at) == 1) & pieces.joined[at[:-1] + size]) if len(at) else at
                first, second = keys[follows], keys[follows + 1]
                if size < words:
                    longer = _pair_keys(first, second)
                    held = frequent.has(longer)
                    at, keys = at[follows][held], longer[held]
            first, second, times = count_pairs(first, second, ranking)
            columns = [first.view(np.int64), second.view(np.int64), times]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first", "second", "a"])

    return texts.mapInArrow(count, "first long, second long, a long").groupBy("first", "second").agg(F.sum("a").alias("a"))


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the hash of each pair as the ``key`` of the longer phrase."""
    for batch in batches:
        keys = _pair_keys(*(batch.column(c).to_numpy().view(np.uint64) for c in ("first", "second")))
        yield batch.append_column("key", pa.array(keys.view(np.int64)))


def _lengthened(counted: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent pairs of phrases as phrases, with the counts of both parts for every cut.

    ``lefts`` has how often the first word, the first two words and so on occur, ``rights`` the same for the rest after each.
    """
    start = shorter.select(F.col("key").alias("first"), "lang", F.col("phrase").alias("start"), F.concat("lefts", F.array("a")).alias("lefts"))
    end = shorter.select(F.col("key").alias("second"), F.substring_index("phrase", " ", -1).alias("last"), F.concat(F.array("a"), "rights").alias("rights"))
    phrase = F.concat_ws(" ", "start", "last").alias("phrase")
    return counted.join(start, "first").join(end, "second").select("key", "lang", phrase, "a", "lefts", "rights", "first", "second")


def _score(n: Column) -> Column:
    """(score, cut, l, r) of the cut with the lowest score, in whole numbers of up to 38 digits."""
    exact = lambda c: c.cast("decimal(19,0)")

    def of(cut: Column) -> Column:
        left, right = F.element_at("lefts", cut), F.element_at("rights", cut)
        score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact(F.col("a")) * exact(n), exact(left) * exact(right))
        return F.struct(score.alias("score"), cut.alias("cut"), left.alias("l"), right.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("lefts")), of))


def mine_phrases(docs: DataFrame, least: int = LEAST, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language of (lang, text): (lang, rank, phrase, a, l, r, n, score).

    A phrase has 2 to ``max_words`` words of one piece and occurs ``a`` times, at
    least ``least``.  Of its cuts in two parts, which occur ``l`` and ``r`` times among
    the ``n`` words of the language, the one with the lowest 1000 * a * n / (l * r)
    counts.  Phrases that never occur outside one longer phrase are left out.  Null
    languages are named ``und``, null texts are empty; an empty table, or one without
    frequent phrases, gives an empty result.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")

    def written(table: DataFrame, name: str) -> DataFrame:
        folder = scratch_folder(spark, name)
        table.write.parquet(folder)
        return spark.read.schema(table.schema).parquet(folder)

    words = written(count_words(texts), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    no_cuts = F.array().cast("array<long>")
    phrases = words.where(F.col("n") >= least).select("key", "lang", F.col("word").alias("phrase"), F.col("n").alias("a"), no_cuts.alias("lefts"), no_cuts.alias("rights"))
    known, levels = PhraseFilter(np.zeros(FILTER_WORDS, np.uint64)), []
    for size in range(1, max_words):
        known = _add_to_filter(known, phrases)
        ranked = phrases.orderBy(F.desc("a"), "key").select("key").limit(RANKS).toArrow()["key"].to_numpy().view(np.uint64)
        counted = count_longer(texts, size, known, ranked).where(F.col("a") >= least)
        named = counted.mapInArrow(_named, "first long, second long, a long, key long")
        phrases = written(_lengthened(named, phrases), f"phrases-{size + 1}")
        levels.append(phrases)

    candidates = None
    for own, longer in zip(levels, [*levels[1:], None]):
        if longer is not None:
            around = longer.select(F.explode(F.array("first", "second")).alias("key"), "a")
            own = own.join(around, ["key", "a"], "left_anti")
        candidates = own if candidates is None else candidates.unionByName(own)
    best = candidates.join(totals, "lang").withColumn("best", _score(F.col("n")))
    scored = written(best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"), "scored-phrases")

    # The first phrases of each part of a language, then the first of these: no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS + scored.count() // SORTED_ROWS))
    first = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = first.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of all documents."""
    return mine_phrases(spark.read.parquet(f"{lake_dir}/documents.parquet"))
