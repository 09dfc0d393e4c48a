"""Runs, Lyndon arrays and collapsed texts against brute force, on words made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from sessionmart.llm import repeats
from sessionmart.llm.words import split_words


def _plain_runs(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def _sequences() -> list[list[str]]:
    draw, found = random.Random(4), []
    for _ in range(400):
        words = draw.choices("abc"[: draw.randint(1, 3)], k=draw.randint(0, 40))
        for _ in range(draw.randint(0, 2)):
            cut = draw.choices("abcd", k=draw.randint(1, 9)) * draw.randint(1, 6)
            words = words[: draw.randint(0, 40)] + cut[: draw.randint(1, len(cut))] + words
        found.append(words)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    return [*found, list(fibonacci[-1]), ["a"] * 200, [str(k) for k in range(50)]]


def test_lyndon_lengths():
    for words in _sequences()[:150]:
        codes = [ord(w[0]) for w in words]
        # A longest Lyndon word ends where the next smaller suffix starts.
        expected = [next((k for k in range(at + 1, len(codes)) if codes[k:] < codes[at:]), len(codes)) - at for at in range(len(codes))]
        assert repeats.lyndon_lengths(np.array(codes, np.int64)).tolist() == expected


@pytest.mark.parametrize("least", [12, 4])
def test_runs(least):
    sequences = _sequences()
    words = split_words(pa.array([" ".join(s) for s in sequences] + [None]))
    text, runs = repeats.text_runs(words, least)
    found = [[] for _ in range(len(sequences) + 1)]
    for k, run in zip(text.tolist(), runs.tolist()):
        found[k].append(tuple(run))
    assert found == [_plain_runs(s, least) for s in sequences] + [[]]


def test_documents(spark):
    rows = [(k, " \n".join(s), "x") for k, s in enumerate(_sequences())] + [(None, None, None), (7, "", "y"), (8, "a b " * 50_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = repeats.word_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (row.record.text or "").split()
        runs = _plain_runs(words) if len(words) < 10_000 else [(0, 100_000, 2)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert repeats.word_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    text = "x " + "a b c " * 4 + "y " + "d e " * 6 + "f " * 12
    found = {r.doc_id: r for r in repeats.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(found[1]) == (1, 3, 1, 12, 3, 4000, sha("1,12,3\n14,12,2\n26,12,1\n"), sha("x a b c y d e f"))
    assert tuple(found[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
