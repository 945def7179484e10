"""Stretches of a text that repeat themselves word by word, and the text without the repeats.

A run is a maximal stretch of words with a smallest period that it holds at
least twice. Every run contains a Lyndon word as long as its period that reaches
from some word to the next smaller suffix, in one of two opposite orders of the
words. So each word gives two candidates; how far a candidate's period holds to
the right and to the left comes from suffix trees of the words and of their
reversal.

Words of a run of length n and period q lie in stretches of n/2 words or more
that occur twice. Words outside such stretches are set aside first, which
leaves ordinary prose with next to nothing to search.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.llm.suffix_tree import SuffixTree
from pkgledger.llm.text import mixed, sliced

_TREE_WORDS = 50_000
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeating_parts(codes: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches (start, end) outside which no run of ``least`` words or more has any word."""
    k = (least + 1) // 2
    parts = np.array([[0, len(codes)]])
    for _ in range(3):
        parts = parts[parts[:, 1] - parts[:, 0] >= least]
        if not len(parts):
            break
        before = int((parts[:, 1] - parts[:, 0]).sum())
        starts = np.concatenate([np.arange(a, b - k + 1) for a, b in parts])
        keys = np.repeat(np.arange(1, len(parts) + 1), parts[:, 1] - parts[:, 0] - k + 1).astype(np.uint64)
        for i in range(k):
            keys = mixed(keys + codes[starts + i])
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(keys), bool)
        again[order[1:]] = same
        again[order[:-1]] |= same
        # Parts are apart by a word or more, so stretches of different parts never touch.
        edge = np.zeros(len(codes) + 2, np.int32)
        np.add.at(edge, starts[again], 1)
        np.add.at(edge, starts[again] + k, -1)
        inside = np.concatenate([[False], np.cumsum(edge)[:len(codes)] > 0, [False]])
        parts = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
        if (parts[:, 1] - parts[:, 0]).sum() == before:
            break
    return [(int(a), int(b)) for a, b in parts if b - a >= least]


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For every place the next one with a smaller rank; the last place, which has none, gets itself."""
    out, stack = np.arange(len(rank)), []
    for i, r in enumerate(rank):
        while stack and rank[stack[-1]] > r:
            out[stack.pop()] = i
        stack.append(i)
    return out


def runs_of(parts: list[np.ndarray], least: int) -> list[np.ndarray]:
    """All runs of ``least`` words or more of each sequence: rows of start, length and period, by start, then period."""
    if not parts:
        return []
    # Each sequence stands between marks of its own, which are smaller than any word in either order.
    marks = len(parts) + 1
    sizes = np.array([len(p) for p in parts])
    places = np.cumsum(sizes + 1) - sizes
    _, words = np.unique(np.concatenate(parts), return_inverse=True)
    symbols = np.arange(marks).repeat(np.append(sizes, 0) + 1)
    is_word = np.ones(len(symbols), bool)
    is_word[np.append(places - 1, len(symbols) - 1)] = False
    symbols[is_word] = marks + words
    top = int(symbols.max())
    tree = SuffixTree(symbols.tolist())
    back = SuffixTree(symbols[::-1].tolist())
    opposite, _ = tree.tour(np.where(is_word, marks + top - symbols, symbols))
    own = np.flatnonzero(is_word)
    found = []
    for rank in (tree.rank, opposite):
        i, j = own, _next_smaller(rank.tolist())[own]
        period = j - i
        right = tree.agreement(i, j)
        left = back.agreement(len(symbols) - i, len(symbols) - j)
        length = left + period + right
        keep = length >= np.maximum(least, 2 * period)
        found.append(np.stack([i - left, length, period], 1)[keep])
    rows = np.unique(np.concatenate(found), axis=0)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    edges = np.searchsorted(rows[:, 0], np.append(places, len(symbols)))
    return [rows[a:b] - [at, 0, 0] for a, b, at in zip(edges, edges[1:], places)]


def _search(least: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in sliced(batch.column(1), 4 << 20):
                yield _searched(batch.column(0).slice(at, len(texts)), texts, least)
    return runs


def _searched(ids: pa.Array, texts: pa.Array, least: int) -> pa.RecordBatch:
    words = [(t or "").encode().split() for t in texts.to_pylist()]
    found: list[list[np.ndarray]] = [[] for _ in words]
    waiting: list[tuple[int, int, np.ndarray]] = []

    def settle() -> None:
        for (doc, start, _), runs in zip(waiting, runs_of([p for _, _, p in waiting], least)):
            found[doc].append(runs + [start, 0, 0])
        waiting.clear()

    size = 0
    for doc, own in enumerate(words):
        if len(own) < least:
            continue
        codes: dict[bytes, int] = defaultdict(count().__next__)
        coded = np.fromiter(map(codes.__getitem__, own), np.uint64, len(own))
        for a, b in repeating_parts(coded, least):
            waiting.append((doc, a, coded[a:b]))
            size += b - a
            if size > _TREE_WORDS:
                settle()
                size = 0
    settle()

    texts_out, counts, rows = [], [], []
    for own, parts in zip(words, found):
        runs = np.concatenate(parts) if parts else np.empty((0, 3), np.int64)
        counts.append(len(runs))
        if len(runs):
            rows.append(runs)
            edge = np.zeros(len(own) + 1, np.int64)
            np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
            own = [own[k] for k in np.flatnonzero(np.cumsum(edge)[:-1] == 0)]
        texts_out.append(b" ".join(own))
    columns = np.concatenate(rows).T if rows else np.empty((3, 0), np.int64)
    runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUNS.value_type))
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(w) for w in words], pa.int64()), pa.ListArray.from_arrays(offsets, runs), pa.array(texts_out, pa.binary()).cast(pa.string())],
        names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, least: int = 12, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` per row of ``docs``.

    ``runs`` holds start, length and period (in words, counted from 0) of every
    stretch of ``least`` words or more that no neighbouring word extends and
    that holds its smallest period at least twice, by start, then period.
    ``collapsed`` is the text with one period of each run: words that some run
    repeats are left out, the others are joined by one space. Words are split at
    ASCII white space and compare exactly. A null text counts as empty and has
    no runs. Rows that repeat an id, or have none, each give a row. Other
    columns are ignored; without rows the result is empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_search(least), "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of :func:`periodic_runs`: the number of runs, the longest one (the first of equals), and digests of all runs and of the collapsed text."""
    longest = F.expr("aggregate(runs, runs[0], (best, r) -> IF(r.length > best.length, r, best))")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, longest).alias("run"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "run.start", "run.length", "run.period", F.expr("run.length * 1000 div run.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
