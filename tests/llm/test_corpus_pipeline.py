"""The corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import random
import tempfile

import pyarrow as pa
import pytest
import sentencepiece

import corpus_pipeline
from sessionmart.config import ARROW_BATCH_BYTES
from sessionmart.llm import pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _lake(spark, rows, schema: str) -> str:
    folder = tempfile.mkdtemp(prefix="corpus-test-")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] % 4 > 0)) for r in rows if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _rows() -> list[tuple]:
    """Every fourth text is one word again and again; text 2 has a copy and a near copy."""
    draw = random.Random(9)
    good = lambda: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(60))
    texts = [good() if k % 4 else "spam " * 60 for k in range(120)]
    texts[5], texts[6] = texts[2], texts[2] + " end"
    return [(k, text, "en", None if k % 3 else "s", len(text)) for k, text in enumerate(texts)]


def test_stages_keep_what_they_should(spark):
    rows = _rows()
    found = corpus_pipeline.run(spark, _lake(spark, rows, SCHEMA)).collect()
    ids = {r.doc_id for r in found}
    assert ids <= {k for k in range(120) if k % 4} - {5, 6} and len(ids) >= 80
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    texts = {k: text for k, text, *_ in rows}
    assert all(library.decode(r.ids) in texts[r.doc_id] for r in found)


def test_other_columns_pass_through(spark):
    rows = [(*r, 7, 8, 9) for r in _rows()] + [(None, None, None, None, None, 7, 8, 9)]
    found = corpus_pipeline.run(spark, _lake(spark, rows, SCHEMA + ", ids int, `a.b` int, record int"))
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "ids", "a.b", "record", "ids_"]
    assert {tuple(r) for r in found.select("ids", "`a.b`", "record").collect()} == {(7, 8, 9)}


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_of_nothing(spark, stage):
    folder = _lake(spark, [], SCHEMA)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs, folder).count() == 0


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES if name != "mixing"])
def test_long_texts_reach_python_in_small_batches(spark, stage):
    folder = _lake(spark, [], SCHEMA)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]}) for batch in batches)
    long_texts = spark.range(0, 400, 1, 1).selectExpr("repeat('word ', 10000) AS text")
    found = [r.bytes for r in long_texts.mapInArrow(sizes, "bytes long").collect()]
    assert sum(found) >= 400 * 50_000 and max(found) <= ARROW_BATCH_BYTES + 100_000
