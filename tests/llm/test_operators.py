"""Text and vector operators against brute-force versions, round trips and held-out accuracy.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionmart.config import scratch_folder
from sessionmart.llm import byte_bpe, exact_dedup, language_id, lm_scoring, mixing, near_duplicates, neighbours, pieces, quality, token_counts, token_files
from sessionmart.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, record string, row int, score double"
BLANK = re.compile(r"[\x20\x09-\x0D]")


def _texts() -> list[str | None]:
    """Random words, with copies, near copies, ties, odd blanks, nulls and a very long text."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéüß", k=draw.randint(1, 9))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    near = texts[0].split() + draw.choices(words, k=100)
    texts += [" ".join(near[:k] + ["changed"] + near[k + 1 :]) for k in (3, 50, 90)] + [" ".join(near)] * 3
    odd = [None, "", " ", "\n\t ", "a", "A", " a ", "a  b", "x  y", "It's 3rd.\nNext!! <|endoftext|> é", "語 語語", "🙂 ok"]
    return texts + odd + texts[:5] + [" ".join(draw.choices(words, k=30_000))]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    """Columns whose names also occur inside the operators are extra."""
    rows = [(k, t, None if k % 7 == 0 else "aa", f"s{k % 3}" if k % 5 else None, None, "x", 1, 0.5) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[str]:
    return [w for w in BLANK.split(text or "") if w]


def test_exact_duplicates(docs, empty):
    groups: dict[str, list[int]] = {}
    for k, text in enumerate(TEXTS):
        groups.setdefault(BLANK.sub("", text or ""), []).append(k)
    keep = {k: min(g, key=lambda x: (-len(TEXTS[x] or ""), x)) for g in groups.values() for k in g}
    for limit in (exact_dedup.TABLE_BYTES, 1000):  # the small table makes every task spill
        found = exact_dedup.exact_duplicates(docs, table_bytes=limit).select("record.doc_id", "keep_id", "kept").collect()
        assert {r.doc_id: r.keep_id for r in found} == keep and len(found) == len(TEXTS)
        assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("size,percent,tile", [(5, 80, 8192), (4, 85, 2), (2, 50, 8192)])
def test_near_duplicates(docs, size, percent, tile):
    sets = []
    for text in TEXTS:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in _words(text)]
        sets.append({tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    first = list(range(len(TEXTS)))
    for a, b in combinations(range(len(TEXTS)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and first[a] != first[b]:
            low, high = sorted((first[a], first[b]))
            first = [low if x == high else x for x in first]
    found = near_duplicates.near_duplicates(docs, size, percent, tile, tile).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), first[k]) for k, s in enumerate(sets)}


def test_common_passages_chain_no_texts(spark):
    """Made-up texts that each quote some of the same twenty passages, and one near copy."""
    draw = random.Random(7)
    passages = [" ".join(f"p{k}_{i}" for i in range(5)) for k in range(20)]
    texts = [" ".join(f"t{t}_{k} {draw.choice(passages)}" if k % 12 == 0 else f"t{t}_{k}" for k in range(100)) for t in range(200)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " end"])), "doc_id long, text string").repartition(4)
    assert near_duplicates.candidate_edges(docs, 5, 80).distinct().count() == 1


def test_texts_of_quotes_stay_apart(spark):
    """Made-up texts of ten quotes each, which one other text also has, so that hardly any shingle is unique."""
    draw = random.Random(3)
    quotes = [" ".join(f"q{k}_{i}" for i in range(40)) for k in range(1000)] * 2
    draw.shuffle(quotes)
    texts = [" ".join(quotes[k : k + 10]) for k in range(0, 2000, 10)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " end"])), "doc_id long, text string").repartition(4)
    groups = components(near_duplicates.candidate_edges(docs, 4, 85)).groupBy("component").count()
    assert groups.agg(F.max("count")).first()[0] < 20


@pytest.mark.parametrize("percent", [85, 80, 50, 100])
def test_similar_sets_share_a_key(percent):
    draw = np.random.default_rng(percent)
    levels, bands = draw.integers(0, 100, 1 << near_duplicates.COUNTER_BITS).astype(np.uint8), near_duplicates.size_bands(percent)
    for size in np.exp(draw.uniform(0, 7, 300)).astype(int).tolist():
        own = draw.integers(0, 1 << 64, size, np.uint64)
        lacking = int(draw.integers(0, size * (100 - percent) // 100 + 1))
        more = 100 * (size - lacking) // percent - size
        other = np.concatenate([own[lacking:], draw.integers(0, 1 << 64, more, np.uint64)])
        one, two = (near_duplicates.set_keys(np.sort(s), levels, percent, bands) for s in (own, other))
        assert len(np.intersect1d(one, two))


def test_signatures_bound_differences_across_widths():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 63, 2300, np.uint64)
    sets = [np.unique(np.concatenate([base[:n], draw.integers(0, 1 << 63, 40, np.uint64)])) for n in (800, 990, 1010, 1900, 2100, 2200)]
    sized = near_duplicates.SizedSignatures(np.array(list(map(len, sets))), list(map(near_duplicates.signature, sets)))
    assert len(sized.runs) == 3
    for at in range(1, len(sets)):
        for first in range(at):
            real = [len(np.setxor1d(other, sets[at])) for other in sets[first:at]]
            assert (sized.differing(first, at) <= real).all() and len(real) == len(sized.differing(first, at))


def test_near_duplicates_of_nothing(empty):
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_drop_by_row(spark):
    """Ids that repeat or are missing neither take other texts along nor keep copies."""
    long = " ".join(f"w{k}" for k in range(100))
    rows = [(1, long), (2, long + " end"), (2, "another text of its own"), (3, "twice the same id"), (3, "twice the same id"), (None, "no id at all"), (None, "no id at all"), (None, long), (4, ""), (4, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    expected = [(1, long), (2, "another text of its own"), (3, "twice the same id"), (None, "no id at all"), (4, ""), (4, None)]
    assert Counter(map(tuple, kept.collect())) == Counter(expected)


def test_components(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, 60), (60, 80), (200, 200)]
    found = {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(k, 0) for k in range(51)} | {(100, 60), (80, 60), (60, 60)}


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_components_of_busy_nodes(spark, limit):
    """Two stars whose centres have thousands of edges, joined by one of their tips."""
    edges = [(1, k) for k in range(10, 4000)] + [(2, k) for k in range(3999, 7000)] + [(8000 + k, 7999) for k in range(1500)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long"), limit).collect()))
    expected = {k: 1 for k in (1, 2, *range(10, 7000))} | {k: 7999 for k in range(7999, 9500)}
    assert found == expected


@pytest.mark.parametrize("common", [lm_scoring.VOCABULARY, 30, 0])
def test_lm_scores(docs, empty, common):
    """Every word and pair has its own count, however few words are common."""
    own = [Counter(zip([None, *w], w)) for w in map(_words, TEXTS)]
    pairs, words = sum(own, Counter()), Counter(w for t in TEXTS for w in _words(t))
    before, total = words | Counter({None: len(TEXTS)}), sum(words.values())
    found = {r.doc_id: r for r in lm_scoring.score_documents(docs, lm_scoring.count_words(docs, common)).collect()}
    for k, counted in enumerate(own):
        expected = sum(n * math.log((pairs[p] - n) / before[p[0]] if pairs[p] > n else 0.4 * words[p[1]] / total) for p, n in counted.items())
        assert found[k].words == sum(counted.values()) and math.isclose(found[k].log_score, expected, abs_tol=1e-6)
    assert lm_scoring.score_documents(empty, lm_scoring.count_words(empty)).count() == 0


def test_byte_bpe_files_and_lengths(spark, docs, empty):
    definition = byte_bpe.read_definition()
    library = Tokenizer.from_str(definition)
    ids = [library.encode(t or "", add_special_tokens=False).ids + [0] for t in TEXTS]
    for bits in (False, True):
        folder = scratch_folder(spark, "test-token-files")
        token_files.write_token_files(docs, folder, definition, bits)
        found = sorted(tuple(r) for r in token_files.read_token_files(spark, folder).collect())
        starts = np.cumsum([0, *map(len, ids)]).tolist()
        assert found == [(k, starts[k], len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for k, x in enumerate(ids)]
    lengths = np.array([len(x) - 1 for x in ids])
    table = token_counts.length_table(token_counts.token_lengths(docs, definition)).cache()
    for limit in (0, 7, 100, 10**6):
        assert token_counts.truncated_total(table, limit).first()[0] == np.minimum(lengths, limit).sum()
    assert token_counts.length_quantile(table, 0.5).first()[0] == np.sort(lengths)[math.ceil(len(lengths) / 2) - 1]
    assert token_counts.length_table(token_counts.token_lengths(empty, definition)).count() == 0


def test_quantiles_equal_a_sorted_list(spark):
    for lengths in ([*range(1, 11)], [5] * 7, [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]):
        counted = spark.createDataFrame(list(Counter(lengths).items()), "length long, documents long")
        table = token_counts.length_table(counted).cache()
        for tenth in range(1, 11):
            expected = sorted(lengths)[-(-tenth * len(lengths) // 10) - 1]
            assert token_counts.length_quantile(table, tenth / 10).first()[0] == expected
            assert table.where(F.col("share_up_to") >= tenth / 10).agg(F.min("length")).first()[0] == expected


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("count", [0, 1, 100, 1001])
def test_planes_round_trip(bits, count):
    ids = np.random.default_rng(1).integers(0, 2**32, count, dtype=np.uint64).astype("<u4")
    ends, planes = token_files.pack_ids(ids, bits, block=100)
    assert (token_files.unpack_ids(count, ends, planes, bits, block=100) == ids).all()


def test_pieces(docs, empty):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    decoded = pieces.decode_ids(pieces.encode_texts(docs, model, giant_chars=1000), model).select("record.doc_id", "ids", "decoded").collect()
    assert {r.doc_id: r.ids for r in decoded} == {k: library.encode(t or "") for k, t in enumerate(TEXTS)}
    assert all(r.decoded == library.decode(r.ids) for r in decoded)
    assert pieces.encode_texts(empty, model).count() == 0


def test_mixing(docs, empty):
    rows, taken = mixing.mix_sources(docs, block_words=16)
    counts = {r.row: r.n for r in taken.groupBy("row").agg(F.sum("words").alias("n")).collect()}
    sources: dict[str | None, list] = {}
    for r in rows.collect():
        assert r["size"] == len(_words(r.record.text)) and counts.get(r.row, 0) <= 2 * r["size"]
        sources.setdefault(r.record.source, [0, 0, r.target, r.source_size])
        sources[r.record.source][0] += r["size"]
        sources[r.record.source][1] += counts.get(r.row, 0)
    assert math.isclose(sum(x[2] for x in sources.values()), 1.5 * sum(x[0] for x in sources.values()))
    assert all(size == whole and n == round(target) for size, n, target, whole in sources.values())
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    texts = [(r.doc_id, r.text) for r in mixed.collect()]
    assert sum(len(_words(text)) for _, text in texts) == sum(counts.values())
    assert all(text in TEXTS[k] for k, text in texts)  # nothing is joined across a gap
    assert mixing.mixed_documents(empty).count() == 0


def _shared_out(sizes: dict[str, int]) -> dict[str, float]:
    """Targets by sharing out the excess of full sources again and again."""
    weights = dict(zip(sorted(sizes), [5, 2, 1] * len(sizes)))
    left, targets = 1.5 * sum(sizes.values()), dict.fromkeys(sizes, 0.0)
    free = set(sizes)
    while free and left > 1e-9:
        total = sum(weights[s] for s in free)
        share = {s: targets[s] + left * weights[s] / total for s in free}
        left = sum(max(0, share[s] - 2 * sizes[s]) for s in free)
        targets |= {s: min(share[s], 2 * sizes[s]) for s in free}
        free = {s for s in free if share[s] < 2 * sizes[s]}
    return targets


def test_mixing_small_sources_meet_their_targets(spark):
    """Three hundred sources smaller than two blocks, in one partition and in seven."""
    draw = random.Random(8)
    rows = [(k, "w " * draw.randint(1, 33), f"s{k % 300:03}") for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixes = []
    for parts in (1, 7):
        found, taken = mixing.mix_sources(docs.repartition(parts))
        counts = taken.groupBy("row").agg(F.sum("words").alias("n"))
        mixes.append({r.doc_id: (r.source, r.target, r.n or 0) for r in found.join(counts, "row", "left").select("record.*", "target", "n").collect()})
    assert mixes[0] == mixes[1]
    sizes, got = Counter(), Counter()
    for k, text, source in rows:
        sizes[source] += len(text) // 2
        got[source] += mixes[0][k][2]
    expected = _shared_out(sizes)
    assert all(math.isclose(mixes[0][k][1], expected[s], rel_tol=1e-9) for k, _, s in rows)
    assert all(abs(got[s] - expected[s]) <= 0.5 + 1e-6 for s in sizes)


@pytest.mark.parametrize("count", [1_000_001, 1_024_000])
def test_mixing_deals_slots_at_random(spark, count):
    """Counts of a source with a tenth of the slots spread over the shards as random draws do."""
    slots = spark.range(count).select("id", mixing.permuted(F.col("id"), F.lit(count), F.lit("slots")).alias("slot"))
    shards = slots.groupBy(F.floor(F.col("slot") / 1024).alias("shard")).agg(F.count_distinct("slot").alias("n"), F.count_if(F.col("id") < count // 10).alias("own"))
    found = shards.toPandas()
    assert found["n"].sum() == count and found["shard"].between(0, (count - 1) // 1024).all()
    assert 8.5 < found["own"][found["n"] == 1024].std() < 10.7  # 9.6 for a multinomial draw


def test_neighbours(spark):
    draw = np.random.default_rng(3)
    rows = [(k, v.tolist()) for k, v in enumerate(draw.standard_normal((900, 16)))]
    rows += [(k, rows[0][1]) for k in range(900, 930)] + [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] * 16), (1300, [None] * 16), (1400, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    points, hits = np.array([v for _, v in rows[:930]], np.float32).astype(float), 0
    for query in range(0, 930, 100):
        away = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        best = sorted((d, k) for k, d in enumerate(away.tolist()) if k != query)[:10]
        hits += len({k for _, k in best} & {k for _, k in found[query]})
    assert set(found) == set(range(0, 930, 100)) and hits >= 90
    assert [k for _, k in found[0]] == list(range(900, 910))


def test_languages_held_out(spark, empty):
    draw = random.Random(1)
    parts = {"xx": ["ka", "ro", "mi"], "yy": ["sch", "ung", "ei"]}
    rows = [(k, " ".join("".join(draw.choices(parts[n], k=3)) for _ in range(20)), n) for k in range(200) for n in [draw.choice(["xx", "yy"])]]
    known = spark.createDataFrame(rows[:100], "doc_id long, text string, lang string")
    unknown = spark.createDataFrame([*rows[100:], (900, None, "xx"), (901, "12 !", None)], known.schema)
    found = {r.doc_id: r for r in language_id.predict_languages(unknown, language_id.learn_languages(known)).collect()}
    assert all(found[k].lang_pred == n for k, _, n in rows[100:]) and found[900].lang_pred == found[901].lang_pred == "und"
    nothing = language_id.predict_languages(unknown, language_id.learn_languages(empty)).select("lang_pred").distinct().collect()
    assert [r[0] for r in nothing] == ["und"]


def test_many_languages(spark):
    """More languages than a matrix holds; the split into matrices changes nothing."""
    names = [f"l{k:03}" for k in range(230)]
    docs = spark.createDataFrame([(k, f"{chr(0x4E00 + k)}{chr(0x5E00 + k)} " * 9, n) for k, n in enumerate(names)], "doc_id long, text string, lang string").coalesce(2)
    several, one = (language_id.predict_languages(docs, language_id.learn_languages(docs, n)).orderBy("doc_id").collect() for n in (language_id.MATRIX_LANGUAGES, 1000))
    assert [r.lang_pred for r in several] == [r.lang_pred for r in one] == names
    assert np.allclose([r.score for r in several], [r.score for r in one])


def test_pairs_score_like_all_pairs():
    """The sum-of-squares identity equals the sum over all pairs of features."""
    machine, x = quality.FactorisationMachine(), quality.features(pa.array(["some words, some more", "", None]))
    for text, score in enumerate(machine.score(x)):
        own = np.flatnonzero(x.row == text)
        total = sum(machine.vectors[x.cell[a]] @ machine.vectors[x.cell[b]] * x.value[a] * x.value[b] for a, b in combinations(own, 2))
        assert math.isclose(score, 1 / (1 + math.exp(-total)), rel_tol=1e-4)


def test_quality_held_out(spark, docs, empty):
    draw = random.Random(2)
    good = lambda: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(50))
    rows = [(k, good() if k % 3 else " ".join([good().split()[0]] * 50), int(k % 3 > 0)) for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    machine = quality.learn_quality(table, table.where("doc_id < 400").select("doc_id", "quality"))
    found = quality.score_quality(table.where("doc_id >= 400"), machine).select("record.quality", "score").collect()
    assert sum((r.score >= 0.3) == r.quality for r in found) >= 0.97 * len(found)
    assert quality.score_quality(docs, machine).where("score between 0 and 1").count() == len(TEXTS)
    assert quality.keep_good(docs, quality.learn_quality(docs, empty.selectExpr("doc_id", "row as quality"))).columns == docs.columns
