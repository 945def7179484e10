"""Vectorised hashing of the words of a column of texts.

A word's hash depends only on its bytes, so equal words hash alike in every
batch, task and run.  All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 1 << 18


def _lowered() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


#: Byte tables: ASCII lower case, and the bytes of words in the two senses used here.
LOWER = _lowered()
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mixed(LOWER.astype(np.uint64) + np.uint64(1))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(_STEP * 2, 1 << (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        inverse = pow(_BASE, -1, 1 << 64)
        _powers[size] = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, b, np.uint64))]) for b in (_BASE, inverse))
    return _powers[size]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends in them. Null counts as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def sliced(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``max_bytes`` at most (a longer text stands alone), with the place of their first."""
    _, offsets = raw_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end
        # Arrow keeps what it has freed; several workers share an executor's memory.
        pa.default_memory_pool().release_unused()


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and how many words each text has. A word never reaches across texts."""
    inside = letters[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[cuts[1:] - 1] = inside[cuts[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return starts, ends, counts


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words, ASCII letters in either case alike."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(ends, starts[at] + _STEP, "right")))
        lo, hi = int(starts[at]), int(ends[end - 1])
        power, inverse = _power_tables(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_VALUES[data[lo:hi]] * power[:hi - lo], out=sums[1:])
        s, e = starts[at:end] - lo, ends[at:end] - lo
        out[at:end] = (sums[e] - sums[s]) * inverse[s]
        at = end
    return mixed(out)


def run_hashes(words: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` consecutive words of each text, and how many each text has."""
    n = np.maximum(counts - k + 1, 0)
    if len(words) < k:
        return np.empty(0, np.uint64), np.zeros_like(counts)
    total = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        total = total * np.uint64(_BASE) + words[i:len(words) - k + 1 + i]
    firsts = np.cumsum(counts) - counts
    keep = np.zeros(len(words) + 1, np.int32)
    np.add.at(keep, firsts, (n > 0).astype(np.int32))
    np.add.at(keep, firsts + n, -(n > 0).astype(np.int32))
    return mixed(total[np.cumsum(keep)[:len(total)] > 0]), n
