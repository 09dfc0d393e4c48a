"""Texts of Arrow batches in bounded slices, and their words as integer codes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def column_of(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A column, or with a dot a field of a struct column."""
    outer, *inner = name.split(".", 1)
    return pc.struct_field(batch.column(outer), inner) if inner else batch.column(outer)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text; a longer single text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(column_of(batch, column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


@dataclass
class Words:
    """Words of many texts: text i has codes[offsets[i]:offsets[i + 1]], which index ``vocabulary``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words are runs without space, tab, line feed, vertical tab, form feed or carriage return.

    Null counts as empty.  ``lower`` lower-cases A-Z only.
    """
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
    values = lists.flatten()
    filled = pc.not_equal(values, "").to_numpy(zero_copy_only=False)
    if not filled.all():
        offsets = np.concatenate([[0], np.cumsum(filled)])[offsets]
        values = values.filter(pa.array(filled))
    coded = values.dictionary_encode()
    return Words(offsets, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary)


def hash_strings(values: pa.Array) -> np.ndarray:
    """A stable 64-bit hash of each string."""
    if not len(values):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64), so that every bit depends on every other."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
