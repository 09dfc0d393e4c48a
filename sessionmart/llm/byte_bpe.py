"""Byte-level BPE encoding with the tokenizers library, each distinct word once.

The split pattern of such vocabularies never joins a blank to the word before
it, so a text whose blanks stand alone between words can be cut at them and
each distinct piece encoded once.  Other texts are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# A blank at an end of the text or beside other white space.
_WHITE = r"[\s\x0B\x{85}\p{Z}]"
_LOOSE_BLANK = f"(?:^|{_WHITE}) | (?:$|{_WHITE})"
_LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# The split pattern of byte-level BPE, used here on words of plain characters without a special token.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_PLAIN = re.compile(r"(?:[\x00-;=-ÿ]|<(?!\|))*")
_CACHED_PIECES = 300_000


def _byte_characters() -> dict[int, str]:
    """The character that byte-level BPE writes for each byte: itself if printable, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


def encode_by_word(texts: pa.Array, encode_words: Callable[[list[str]], list], encode_text: Callable[[str], list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, ids): text i has ids[offsets[i]:offsets[i + 1]].  Null counts as empty.

    Texts whose blanks stand alone between words are cut before each blank and
    every distinct piece is encoded once; ``encode_text`` gets the others whole.
    """
    texts = pc.fill_null(texts, "")
    whole = np.flatnonzero(pc.match_substring_regex(texts, _LOOSE_BLANK).to_numpy(zero_copy_only=False))
    lists = pc.split_pattern(texts, " ")
    pieces = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    first = np.concatenate([[0], np.cumsum(pieces)])
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    codes[first[:-1]] += len(words)  # the first piece has no blank before it
    used = np.zeros(2 * len(words), bool)
    keep = np.ones(len(codes), bool)
    for row in whole:
        keep[first[row] : first[row + 1]] = False
    used[codes[keep]] = True
    encoded = encode_words([words[k - len(words)] if k >= len(words) else " " + words[k] for k in np.flatnonzero(used).tolist()])
    place = np.cumsum(used) - 1
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    table = np.fromiter(chain.from_iterable(encoded), np.uint32, sizes.sum())
    starts = np.cumsum(sizes) - sizes
    chosen = place[codes[keep]]
    lengths = sizes[chosen]
    ends = np.cumsum(lengths)
    ids = table[np.repeat(starts[chosen] - ends + lengths, lengths) + np.arange(lengths.sum())]
    per_piece = np.zeros(len(codes), np.int64)
    per_piece[keep] = lengths
    counts = np.add.reduceat(per_piece, first[:-1]) if len(texts) else np.zeros(0, np.int64)
    if len(whole):
        before = np.concatenate([[0], np.cumsum(counts)])
        parts, last = [], 0
        for row in whole.tolist():
            own = np.array(encode_text(texts[row].as_py()), np.uint32)
            parts += [ids[last : before[row]], own]
            last, counts[row] = before[row], len(own)
        ids = np.concatenate([*parts, ids[last:]])
    return np.concatenate([[0], np.cumsum(counts)]), ids


class ByteBpe:
    """Encodes Arrow texts to ids; ``definition`` is the content of a tokenizers JSON file."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.characters = _byte_characters()
        self.recent: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _piece(self, piece: str) -> tuple[int, ...]:
        """Ids of a run that the split pattern keeps whole; the pieces used last stay known."""
        found = self.recent.get(piece)
        if found is None:
            found = self.older.get(piece)
            if found is None:
                plain = piece.isascii() and piece.isprintable()  # only blanks are written differently then
                spelled = piece.replace(" ", self.characters[0x20]) if plain else piece.encode().decode("latin-1").translate(self.characters)
                found = tuple([token.id for token in self.tokenizer.model.tokenize(spelled)])
            if len(self.recent) >= _CACHED_PIECES:
                self.older, self.recent = self.recent, {}
            self.recent[piece] = found
        return found

    def _word(self, word: str) -> tuple[int, ...]:
        if _LETTERS.fullmatch(word):
            return self._piece(word)
        if word[-1:] in (".", ",") and _LETTERS.fullmatch(word, 0, len(word) - 1):
            return self._piece(word[:-1]) + self._piece(word[-1])
        if _PLAIN.fullmatch(word):
            return tuple(chain.from_iterable(map(self._piece, _PIECES.findall(word))))
        return tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids) of texts, as the library encodes each whole."""
        return encode_by_word(
            texts,
            lambda words: [self._word(word) for word in words],
            lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids,
        )


@lru_cache(maxsize=1)
def byte_bpe(definition: str) -> ByteBpe:
    """One encoder for all tasks of a Python worker, so its words stay known."""
    return ByteBpe(definition)


def read_definition(path: str | None = None) -> str:
    """The tokenizer file's content; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
