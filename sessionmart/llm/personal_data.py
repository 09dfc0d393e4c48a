"""Personal data in texts, found by anchor expansion.

1. One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs,
   digits, address schemes and words that announce an identifier.
2. A local parser expands each anchor to the left and right, finds the exact
   boundaries and validates what it found.  Parsers read each stretch of text
   once, so the time follows the length of the text.

Kinds with fixed boundaries, each leftmost and without overlaps of its own kind:
``email``, ``ip``, ``card`` (12 to 19 digits with a valid check digit) and
``phone`` (a plus sign and 9 to 15 digits).  Found by their context as well, where
none of the former lies: ``account`` (a valid IBAN, or 6 to 17 digits after a word
such as "account"), ``contact`` (what follows ``mailto:``, ``tel:`` or ``sip:``)
and ``login`` (user and host of an address with a user name, ``ftp://me:pw@host``).
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "contact", "login")
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Words that announce an account or identity number, and what may stand between them and it.
CUES = ("account", "acct", "iban", "passport", "ssn", "konto", "compte", "cuenta")
AFTER_CUE = re.compile(r"(?: ?(?:number|no\.?|nr\.?|#|is))?[ :=#\"']{0,4}")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"[0-9](?:[ -]?[0-9]){5,16}(?![0-9A-Za-z])")
SCHEMES = ("mailto:", "tel:", "sip:")
CONTACT = re.compile(r"[^\s<>\"',;?]+")
LOGIN = re.compile(r"[^\s/@:<>\"']+(?::[^\s/@<>\"']*)?@[A-Za-z0-9.-]+")


def passes_luhn(digits: str) -> bool:
    """True if the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or "0") <= 255


def is_iban(text: str) -> bool:
    """True if an account number without blanks has the remainder that its check digits ask for."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """All anchors with (what they announce, their length)."""
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("number", 1))
    for word, kind in {"@": "email", "+": "phone", "://": "login"}.items():
        found.add_word(word, (kind, len(word)))
    for words, kind in ((CUES, "account"), (SCHEMES, "contact")):
        for word in words:
            for form in {word, word.capitalize(), word.upper()}:
                found.add_word(form, (kind, len(word)))
    found.make_automaton()
    return found


def _email(text: str, at: int, done: int) -> tuple[int, int] | None:
    """The address around an at-sign, not reaching back before ``done``."""
    domain = DOMAIN.match(text, at + 1)
    start = at
    while domain and start > done and text[start - 1] in LOCAL_PART:
        start -= 1
    return (start, domain.end()) if domain and start < at else None


def _account(text: str, after: int) -> tuple[int, int] | None:
    """The identifier that a cue announces, if one follows at once."""
    start = AFTER_CUE.match(text, after).end()
    found = IBAN.match(text, start)
    if found and is_iban(found.group().replace(" ", "")):
        return found.span()
    found = ACCOUNT.match(text, start)
    return found.span() if found else None


def _contact(text: str, after: int) -> tuple[int, int] | None:
    found = CONTACT.match(text, after)
    known = found and ("@" in found.group() or sum(c in "0123456789" for c in found.group()) >= 7)
    return found.span() if known else None


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in a text, in code points, by start and then kind."""
    base, context = [], []
    done = dict.fromkeys((*KINDS, "number"), 0)
    for last, (kind, length) in anchors().iter(text):
        at = last - length + 1
        if kind == "number":
            if at < done["number"]:
                continue
            done["number"] = DIGITS.match(text, at).end()
            if at >= done["ip"] and (found := IP.match(text, at)):
                done["ip"] = found.end()
                if all(_at_most_255(part) for part in found.group().split(".")):
                    base.append((found.start(), 1, found.end()))
            if at >= done["card"] and (found := CARD.match(text, at)):
                done["card"] = found.end()
                digits = found.group().replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    base.append((found.start(), 2, found.end()))
        elif kind == "email":
            if span := _email(text, at, done["email"]):
                done["email"] = span[1]
                base.append((span[0], 0, span[1]))
        elif kind == "phone":
            if found := PHONE.match(text, at):
                if 9 <= sum(c in "0123456789" for c in found.group()) <= 15:
                    base.append((found.start(), 3, found.end()))
        elif at >= done[kind]:
            found = LOGIN.match(text, last + 1) if kind == "login" else None
            span = found.span() if found else {"account": _account, "contact": _contact}.get(kind, lambda *_: None)(text, last + 1)
            if span:
                done[kind] = span[1]
                context.append((span[0], KINDS.index(kind), span[1]))
    base.sort()
    starts, reach = [start for start, _, _ in base], list(accumulate((end for _, _, end in base), max))
    for start, kind, end in context:
        before = bisect_left(starts, end)
        if not before or reach[before - 1] <= start:
            base.append((start, kind, end))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(base)]


def personal_data(docs: DataFrame, carry: list[str] | None = None, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with the ``spans`` of personal data in its whole text.

    Returns ``record`` (the whole row, or its columns ``carry``, as a struct, so no
    column name can clash) and ``spans``, an array of (kind, start, end) in code
    points, end exclusive, by start and then kind.  Null texts count as empty and
    have none.  Rows may repeat; an empty table gives an empty result.
    """
    record = F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("record")
    rows = docs.select(record, F.col(f"`{text_column}`").alias("text"))
    schema = T.StructType([rows.schema["record"], T.StructField("spans", T.DataType.fromDDL(SPANS_TYPE))])
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), span)) for span in find_spans(text.as_py() or "")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("record"), pa.array(found, spans_type)], ["record", "spans"])

    return rows.mapInArrow(find, schema)


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets, such as ``<email>``.

    Of spans that overlap, the first is replaced and the rest of the others removed.
    """
    text = F.col(f"record.`{text_column}`")

    def step(state: Column, span: Column) -> Column:
        start, done = F.greatest(span["start"], state["done"]), state["done"]
        before = F.substring(text, (done + 1).cast("int"), (start - done).cast("int"))
        tag = F.when(span["start"] >= done, F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.concat(state["masked"], before, tag).alias("masked"), F.greatest(span["end"], done).alias("done"))

    first = F.struct(F.lit("").alias("masked"), F.lit(0).cast("long").alias("done"))
    rest = lambda state: F.concat(state["masked"], F.substring(text, (state["done"] + 1).cast("int"), F.length(text)))
    masked = F.when(F.size("spans") > 0, F.aggregate("spans", first, step, rest)).otherwise(text)
    return personal_data(docs, text_column=text_column).select(*[(masked if c == text_column else F.col(f"record.`{c}`")).alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Counts per kind and the places of all personal data of every document."""
    found = personal_data(spark.read.parquet(f"{lake_dir}/documents.parquet"), carry=["doc_id"])
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("record.doc_id", *counts, F.sha2(joined(of(*BASE_KINDS)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
