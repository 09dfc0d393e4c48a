"""Phrases against a plain count of all of them, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sessionmart.llm import phrases


def _plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for _, lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[k : k + size]) for size in range(1, 6) for k in range(len(words) - size + 1))
    result = []
    for lang, own in counts.items():
        n = sum(times for phrase, times in own.items() if len(phrase) == 1)
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = set()
        for longer, times in frequent.items():
            for size in range(2, len(longer)):
                inside |= {p for k in range(len(longer) - size + 1) for p in [longer[k : k + size]] if times >= frequent[p]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        result += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def _rows() -> list[tuple]:
    draw = random.Random(6)
    words = ["the", "The", "of", "é", "É", "big", "data", "new", "york", "city", "x-1", "語", "a b"] + [f"w{k}" for k in range(40)]
    idioms = ["new york city hall", "once upon a time there", "ad hoc"]
    rows = []
    for k in range(400):
        parts = [draw.choice(idioms) if draw.random() < 0.15 else draw.choice(words) for _ in range(draw.randint(0, 60))]
        text = "".join(p + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for p in parts)
        rows.append((k, draw.choice(["en", "fr", None]), text))
    return [*rows, (500, "en", None), (501, "xx", ""), (502, "en", "one two " * 3000), (502, "en", "one two " * 3000)]


@pytest.mark.parametrize("least,top", [(5, 2000), (20, 7)])
def test_phrases(spark, monkeypatch, least, top):
    monkeypatch.setattr(phrases, "SORTED_ROWS", 20)
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, n long").repartition(3)
    found = phrases.mine_phrases(docs, least=least, top=top)
    assert sorted(map(tuple, found.collect())) == _plain(rows, least, top)


def test_nothing_frequent(spark):
    docs = spark.createDataFrame([(1, "en", "a b c"), (2, None, None)], "doc_id long, lang string, text string")
    assert phrases.mine_phrases(docs).count() == 0 and phrases.mine_phrases(docs.limit(0)).count() == 0


def test_dense_and_sparse_tiles_agree():
    draw = np.random.default_rng(1)
    keys = np.unique(draw.integers(1, 1 << 62, 5000, np.uint64))
    first, second = keys[(draw.random(50_000) ** 3 * len(keys)).astype(int)], keys[(draw.random(50_000) ** 3 * len(keys)).astype(int)]
    expected = Counter(zip(first.tolist(), second.tolist()))
    for ranked, dense in ((keys[:3000], 100), (keys, 1), (keys[:0], 1)):
        a, b, n = phrases.count_pairs(first, second, phrases.Ranking(ranked), dense)
        assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == expected and len(a) == len(expected)


def test_pieces():
    found = phrases.split_pieces(pa.array(["x", None, "Big data, É\nb", "", "b c"])[1:])
    assert [found.vocabulary[k].as_py() for k in found.codes] == ["big", "data", "É", "b", "b", "c"]
    assert found.rows.tolist() == [1, 1, 1, 1, 3, 3] and found.joined.tolist() == [False, True, False, False, False, True]
