"""Token ids of texts by a ``tokenizers`` vocabulary file whose tokens never hold white space.

Such a tokenizer treats what stands between ASCII white space on its own, and
letters apart from the punctuation behind them. So each distinct piece is
encoded once per worker and looked up from then on. Words of Latin
letters skip the tokenizer's normal forms and cutting, which leave them as they are.
"""

from __future__ import annotations

import functools
import os
import string
from collections.abc import Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pkgledger.llm.text import sliced

TOKENIZER_FILE = "word_bpe_49k.json"

_MARKS = string.punctuation.encode()

#: Byte-level vocabularies write bytes that are no visible Latin-1 character as the characters from 256 on, in order.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(_HIDDEN)}


def tokenizer_json(path: str | None = None) -> str:
    """The vocabulary file's text; ``path`` defaults to the word tokenizer in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def _lower(text: bytes) -> bytes:
    """ASCII letters in lower case, as the tokenizer has them, unless special tokens or combining marks may stand in the text."""
    return text if b"<|" in text or b"\xcc" in text else text.lower()


def _is_latin(word: bytes) -> bool:
    """Whether all are letters of Latin-1: no normal form turns their ends into marks."""
    return word.isalpha() or not word.isascii() and (text := word.decode("utf-8", "replace")).isalpha() and max(text) <= "\xff"


class PieceEncoder:
    """Encodes texts piece by piece; keeps about ``max_pieces`` pieces in memory."""

    def __init__(self, vocabulary: str, max_pieces: int = 700_000):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.max_pieces = max_pieces
        self.number: dict[bytes, int] = {}
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0
        self.starts, self.sizes = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def _forget(self) -> None:
        """Drop the pieces learnt last: frequent ones are met, and so learnt, first."""
        keep = len(self.number) // 2
        self.number = dict(islice(self.number.items(), keep))
        self.used = int(self.starts[keep])

    def _keep(self, pieces: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        n, m = len(self.number), len(pieces)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(max(len(ids), len(self.ids)), np.uint32)])
        if n + m > len(self.starts):
            more = np.zeros(max(m, n), np.int64)
            self.starts, self.sizes = np.concatenate([self.starts, more]), np.concatenate([self.sizes, more])
        self.ids[self.used:self.used + len(ids)] = ids
        self.sizes[n:n + m] = sizes
        self.starts[n:n + m] = self.used + np.cumsum(sizes) - sizes
        self.used += len(ids)
        self.number.update(zip(pieces, range(n, n + m)))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of Latin words, which need no cutting and so go straight to the merges."""
        merged = self.tokenizer.model.tokenize
        letters = (w.lower() if w.isascii() else w.lower().encode().decode("latin-1").translate(_BYTE_LETTERS) for w in words)
        found = [[t.id for t in merged(w)] for w in letters]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _encode_each(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _learn(self, pieces: set[bytes]) -> None:
        split, whole = {}, set()
        for p in pieces:
            word = p.rstrip(_MARKS)
            if len(word) < len(p) and _is_latin(word):
                split[p] = word, p[len(word):]
                whole.update(split[p])
            else:
                whole.add(p)
        letters, others = {}, {}
        for p in whole:
            if p not in self.number:
                text = p.decode("utf-8", "replace")
                (letters if _is_latin(p) else others)[p] = text
        for kind, encode in ((letters, self._encode_words), (others, self._encode_each)):
            names, texts = list(kind), list(kind.values())
            for at in range(0, len(names), 4096):  # the library's own results take far more memory than the ids
                self._keep(names[at:at + 4096], *encode(texts[at:at + 4096]))
        if split:
            word, marks = (np.fromiter((self.number[g[i]] for g in split.values()), np.int64, len(split)) for i in (0, 1))
            both = np.stack([word, marks], 1).ravel()
            self._keep(list(split), self._looked_up(both), self.sizes[word] + self.sizes[marks])

    def _looked_up(self, numbers: np.ndarray) -> np.ndarray:
        size = self.sizes[numbers]
        place = np.cumsum(size) - size
        return self.ids[np.repeat(self.starts[numbers] - place, size) + np.arange(int(size.sum()))]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of UTF-8 texts one after the other, without special tokens added, and how many each text has."""
        words = [_lower(t).split() for t in texts]
        pieces = list(chain.from_iterable(words))
        numbers = np.fromiter(map(self.number.get, pieces, repeat(-1)), np.int64, len(pieces))
        if len(new := np.flatnonzero(numbers < 0)):
            if len(self.number) > self.max_pieces:
                self._forget()
                new = np.flatnonzero((numbers < 0) | (numbers >= len(self.number)))
            unknown = [pieces[i] for i in new]
            self._learn(set(unknown))
            numbers[new] = np.fromiter(map(self.number.__getitem__, unknown), np.int64, len(unknown))
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(self.sizes[numbers])])
        last = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        return self._looked_up(numbers), np.diff(ends[last], prepend=0)


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str) -> PieceEncoder:
    """One encoder per Python worker, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(vocabulary)


def encoded(texts: pa.Array, vocabulary: str, end_id: int | None = None, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the place of the first, all their ids, and how many ids each text has.

    Null counts as empty. ``end_id`` follows every text, empty ones too.
    """
    tokens = encoder(vocabulary)
    for at, part in sliced(texts, max_bytes):
        ids, sizes = tokens.encode([t or b"" for t in part.cast(pa.large_binary()).to_pylist()])
        if end_id is not None:
            ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
        yield at, ids, sizes
