"""Periodic runs of words in texts: stretches that repeat with some period, at least twice.

1. Every word of a run lies in a group of a few words that occurs again in the same
   stretch.  Words elsewhere are left out; what remains is cut into stretches.
2. Baier's grouping, the first phase of a suffix sorter, gives the Lyndon array: the
   length of the longest Lyndon word that starts at each place.  It runs under the
   order of word codes and under its reverse.
3. The period of every run is the length of such a Lyndon word inside it, under one
   of the two orders.  Longest common extensions to both sides of each Lyndon word
   give the runs; they come from ranks of windows whose lengths are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionmart.llm.words import Words, mix, split_words, text_slices

MIN_WORDS = 12
RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    Groups hold places whose Lyndon words found so far are equal, in ascending
    order of these words.  From the highest group down, the words of a group are
    appended to the nearest place before them that is in a lower group.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    by_code = np.argsort(codes, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(codes[by_code]) != 0]))
    sizes = np.diff(np.append(starts, n))
    first = np.empty(n, np.int64)
    first[by_code] = np.repeat(starts, sizes)
    place = np.empty(n, np.int64)
    place[by_code] = np.arange(n)
    held = np.zeros(n, np.int64)
    held[starts] = sizes
    # ``order`` lists all places group by group; ``group`` names each place's group by its first position there.
    order, place, group, size, length = by_code.tolist(), place.tolist(), first.tolist(), held.tolist(), [1] * n
    lower, found, top = [-1] * n, np.empty(n, np.int64), n
    while top > 0:
        current = group[order[top - 1]]
        members, own = order[current:top], length[current]
        members.sort()
        found[members] = own
        appended: dict[int, int] = {}
        for at in members:
            before = at - 1
            while before >= 0 and group[before] >= current:
                before = lower[before]
            lower[at] = before
            if before >= 0:
                appended[before] = appended.get(before, 0) + 1
        for times in sorted(set(appended.values()), reverse=True):
            chosen = [at for at, n_times in appended.items() if n_times == times]
            moved: dict[int, int] = {}
            for at in chosen:  # to the end of their group
                old = group[at]
                moved[old] = moved.get(old, 0) + 1
                size[old] -= 1
                last, here = old + size[old], place[at]
                other = order[last]
                order[here], place[other] = other, here
                order[last], place[at] = at, last
            for old, count in moved.items():
                new = old + size[old]
                length[new] = length[old] + times * own
                size[new] = count
                moved[old] = new
            for at in chosen:
                group[at] = moved[group[at]]
        top = current
    return found


class Extensions:
    """Longest common extensions of pairs of places, from ranks of all windows of 1, 2, 4, ... codes."""

    def __init__(self, codes: np.ndarray):
        self.n, self.ranks = len(codes), [codes]
        while 2 << len(self.ranks) - 1 <= self.n:
            half, last = 1 << len(self.ranks) - 1, self.ranks[-1].astype(np.uint64)
            values, ranks = np.unique(last[: len(last) - half] << np.uint64(32) | last[half:], return_inverse=True)
            self.ranks.append(ranks)
            if len(values) == len(ranks):
                break  # no longer windows are equal either

    def right(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many codes from ``one`` and from ``other`` (the later place) on are equal."""
        reach = np.zeros(len(one), np.int64)
        for level in reversed(range(len(self.ranks))):
            for _ in range(2 if level == len(self.ranks) - 1 else 1):
                ranks = self.ranks[level]
                inside = other + reach < len(ranks)
                a, b = np.where(inside, one + reach, 0), np.where(inside, other + reach, 0)
                reach += (inside & (ranks[a] == ranks[b])) * (1 << level)
        return reach

    def left(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many codes just before ``one`` (the earlier place) and ``other`` are equal."""
        reach = np.zeros(len(one), np.int64)
        for level in reversed(range(len(self.ranks))):
            for _ in range(2 if level == len(self.ranks) - 1 else 1):
                ranks, width = self.ranks[level], 1 << level
                start = one - reach - width
                inside = start >= 0
                a, b = np.where(inside, start, 0), np.where(inside, other - reach - width, 0)
                reach += (inside & (ranks[a] == ranks[b])) * width
        return reach


def sequence_runs(codes: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs of a sequence, by start and then period."""
    _, codes = np.unique(codes, return_inverse=True)
    starts, periods = [], []
    for ordered in (codes, codes.max(initial=0) - codes):
        lengths = lyndon_lengths(ordered)
        inside = np.flatnonzero(np.arange(len(codes)) + lengths < len(codes))
        starts.append(inside)
        periods.append(lengths[inside])
    start, period = np.unique(np.stack([np.concatenate(starts), np.concatenate(periods)]), axis=1)
    extensions = Extensions(codes)
    before = extensions.left(start, start + period)
    length = before + period + extensions.right(start, start + period)
    long = length >= np.maximum(min_words, 2 * period)
    found = np.unique(np.stack([start - before, period, length], axis=1)[long], axis=0)
    return found[:, [0, 2, 1]]


def _recurring(codes: np.ndarray, part: np.ndarray, size: int) -> np.ndarray:
    """True for codes inside groups of ``size`` that occur twice in the same part."""
    covered = np.zeros(len(codes) + 1, np.int64)
    if len(codes) >= size:
        ends = len(codes) - size + 1
        groups = mix(part[:ends].astype(np.uint64))
        for ahead in range(size):
            groups = mix(groups * MULTIPLIER + codes[ahead : ahead + ends].astype(np.uint64))
        at = np.flatnonzero(part[:ends] == part[size - 1 :])
        at = at[np.argsort(groups[at])]
        same = groups[at[1:]] == groups[at[:-1]]
        twice = at[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(at) else at
        covered += np.bincount(twice, minlength=len(covered)) - np.bincount(twice + size, minlength=len(covered))
    return np.cumsum(covered)[:-1] > 0


def text_runs(words: Words, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text, runs) of many texts: the number of the text that each row (start, length, period) belongs to."""
    at, part = np.arange(len(words.codes)), words.rows()
    while len(at):
        keep = _recurring(words.codes[at], part, min_words // 2)
        kept, own = at[keep], part[keep]
        if len(kept) == len(at):
            break
        cut = np.concatenate([[True], (np.diff(kept) != 1) | (np.diff(own) != 0)])[: len(kept)]
        part, at = np.cumsum(cut), kept
    # One sequence for all stretches, with a code of its own between each two.
    gap = part - part.min(initial=0)
    codes = np.arange(len(at) + gap.max(initial=0)) + len(words.vocabulary)
    codes[np.arange(len(at)) + gap] = words.codes[at]
    found = sequence_runs(codes, min_words)
    source = np.zeros(len(codes), np.int64)
    source[np.arange(len(at)) + gap] = at
    first = source[found[:, 0]]
    text = np.searchsorted(words.offsets, first, side="right") - 1
    found[:, 0] = first - words.offsets[text]
    return text, found


def word_runs(docs: DataFrame, carry: list[str] | None = None, text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Every row of ``docs`` with the periodic runs of its whole text.

    A run is a stretch of at least ``min_words`` words and two periods that no
    neighbouring word extends.  Returns ``record`` (the whole row, or its columns
    ``carry``, as a struct, so no column name can clash), ``runs`` by start and then
    period, with word numbers from 0, and ``collapsed``: the text with blanks made
    single and without the words that a run repeats after its first period.  Null
    texts count as empty: no runs, and nothing in ``collapsed``.  An empty table
    gives an empty result.
    """
    record = F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("record")
    rows = docs.select(record, F.col(f"`{text_column}`").alias("text"))
    schema = T.StructType([rows.schema["record"], T.StructField("runs", T.DataType.fromDDL(RUNS_TYPE)), T.StructField("collapsed", T.StringType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text")
            words = split_words(texts)
            text, runs = text_runs(words, min_words)
            start = words.offsets[text] + runs[:, 0]
            repeated = np.bincount(start + runs[:, 2], minlength=len(words.codes) + 1) - np.bincount(start + runs[:, 1], minlength=len(words.codes) + 1)
            kept = np.cumsum(repeated) == 0
            changed, collapsed = set(text.tolist()), []
            for row, value in enumerate(texts):
                own = (value.as_py() or "").encode().split()
                if row in changed:
                    own = compress(own, kept[words.offsets[row] : words.offsets[row + 1]].tolist())
                collapsed.append(b" ".join(own))
            offsets = np.searchsorted(text, np.arange(len(texts) + 1))
            fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields)
            yield pa.RecordBatch.from_arrays([batch.column("record"), lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["record", "runs", "collapsed"])

    return rows.mapInArrow(find, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document of (doc_id, text): how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    Of runs equally long, the longest is the first to start, then the one with the
    smallest period.  Documents without runs have nulls there.
    """
    found = word_runs(docs, carry=["doc_id"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.select(
        "record.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    return best.select(
        "doc_id",
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
