"""Personal data against plain patterns.  All names, numbers and addresses here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from sessionmart.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _plain(text: str) -> list[tuple[str, int, int]]:
    """What the patterns find, kind by kind."""
    found = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if _valid(kind, m.group())]
    return [(list(PATTERNS)[k], start, end) for start, k, end in sorted(found)]


def test_base_kinds_equal_the_patterns():
    draw, hits = random.Random(3), 0
    for alphabet in ("01+ ().-", "012.25", "ab.@-_é1", "0123456789 -", "+4 a@b.c0", "٣1.2@x+"):
        for _ in range(1500):
            text = "".join(draw.choices(alphabet, k=draw.randint(0, 60)))
            expected = _plain(text)
            assert [s for s in personal_data.find_spans(text) if s[0] in PATTERNS] == expected, text
            hits += len(expected)
    assert hits > 500


def test_identifiers_found_by_context():
    cases = {
        "Account no. 12345678 is closed": ["12345678"],
        "IBAN: GB82 WEST 1234 5698 7654 32, thanks": ["GB82 WEST 1234 5698 7654 32"],
        "IBAN: GB83 WEST 1234 5698 7654 32": [],
        "write to mailto:root@localhost?subject=x": ["root@localhost"],
        "see ftp://me:secret@files/a": ["me:secret@files"],
        "see https://example.com/page": [],
        "on account of 3 cats": [],
        "sip:jo@example.com": ["jo@example.com"],
        "account 4111 1111 1111 1111": ["4111 1111 1111 1111"],
    }
    for text, expected in cases.items():
        assert [text[start:end] for _, start, end in personal_data.find_spans(text)] == expected, text


ROWS = [
    (1, "Mail jo.b@mail.example.com or +1 (017) 555-7713 🙂 10.0.0.1", "a"),
    (2, None, "b"),
    (3, "", None),
    (None, "x" * 5_000 + " jo@example.org", "c"),
    (4, "4111111111111111 4111111111111112", "d"),
    (4, "4111111111111111 4111111111111112", "d"),
]


def test_documents(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, record string").repartition(3)
    found = personal_data.personal_data(docs).collect()
    assert len(found) == len(ROWS)
    for row in found:
        assert [tuple(s) for s in row.spans] == _plain(row.record.text or "")
    assert personal_data.personal_data(docs.limit(0)).count() == 0
    masked = {(r.doc_id, r.record): r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1, "a"] == "Mail <email> or <phone> 🙂 <ip>" and masked[2, "b"] is None and masked[3, None] == ""
    assert masked[None, "c"] == "x" * 5_000 + " <email>"


def test_registered_columns(spark, lake_small):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{lake_small}/documents.parquet").select("doc_id", "text").collect()}
    found = personal_data.document_personal_data(spark, lake_small).collect()
    assert len(found) == len(docs)
    for row in found:
        expected = _plain(docs[row.doc_id])
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in expected).encode()).hexdigest()
        assert row.base_sha256 == digest
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, _, _ in expected) for kind in PATTERNS]
