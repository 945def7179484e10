"""Benchmark decontamination: one Aho-Corasick automaton of all test windows reads every document once.

Texts are compared as words in lower case. A window is a run of consecutive
words of a test item; a document's word inside any occurrence of a window is
hit. Hits are reported as spans of the original text.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.llm.storage import filtered_by_text, stored

_LETTERS = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_PLAIN = bytes((b + 32 if 0x41 <= b <= 0x5A else b) if (b + 32 if 0x41 <= b <= 0x5A else b) in _LETTERS else 0x20 for b in range(256))
_ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_OUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("words_hit", pa.list_(_SPAN)), ("spans", pa.list_(_SPAN))])
_SCHEMA = "doc_id long, n_words long, items array<string>, words_hit array<struct<start:int,end:int>>, spans array<struct<start:int,end:int>>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def windows(items: list[tuple[str, str | None]], size: int) -> dict[str, tuple[int, tuple[str, ...]]]:
    """Each window as text between spaces, with its number of words and the items that hold it."""
    found: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            run = w[i:i + size]
            found.setdefault(f" {b' '.join(run).decode()} ", (len(run), set()))[1].add(item)
    return {k: (n, tuple(sorted(ids))) for k, (n, ids) in found.items()}


def stretches(items: Iterable[tuple[str, str | None]], size: int, max_chars: int, longest: int = 10_000) -> Iterator[list[tuple[str, str]]]:
    """The items in parts of about ``max_chars``; items of more than ``longest`` words are cut so that no window is lost."""
    part, chars = [], 0
    for item, text in items:
        w = words(text)
        for at in range(0, max(1, len(w) - size + 1), longest):
            stretch = b" ".join(w[at:at + longest + size - 1]).decode()
            if part and chars + len(stretch) > max_chars:
                yield part
                part, chars = [], 0
            part.append((item, stretch))
            chars += len(stretch)
    yield part


_built: dict[bytes, ahocorasick.Automaton] = {}


def _automaton(packed: bytes) -> ahocorasick.Automaton:
    if packed not in _built:
        # The last one goes before the next is built, so that a worker never holds two.
        _built.clear()
        out = ahocorasick.Automaton()
        for window, value in pickle.loads(packed).items():
            out.add_word(window, value)
        out.make_automaton()
        _built[packed] = out
    return _built[packed]


def _runs(mask: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _scan(text: str | None, automaton) -> tuple[int, list[str], list[dict], list[dict]]:
    w = words(text)
    if not w or not len(automaton):
        return len(w), [], [], []
    plain = f" {b' '.join(w).decode()} "
    found = list(automaton.iter(plain))
    if not found:
        return len(w), [], [], []
    gaps = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), np.uint32) == 32)
    ends = np.searchsorted(gaps, [at for at, _ in found])
    depth = np.zeros(len(w) + 1, np.int64)
    np.add.at(depth, ends - [n for _, (n, _) in found], 1)
    np.add.at(depth, ends, -1)
    runs = _runs(np.cumsum(depth[:-1]) > 0)
    original = [m.span() for m in _ORIGINAL_WORD.finditer(text)]
    items = sorted({i for ids in {ids for _, (_, ids) in found} for i in ids})
    return (len(w), items, [{"start": a, "end": b} for a, b in runs],
            [{"start": original[a][0], "end": original[b - 1][1]} for a, b in runs])


def _scanner(packed):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(packed.value)
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                part = b.slice(at, 1000)
                n, items, hit, spans = zip(*(_scan(t, automaton) for t in part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(x, f.type) for x, f in zip((n, items, hit, spans), list(_OUT)[1:]))], schema=_OUT)
    return scan


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", id_col: str = "doc_id",
                   item_col: str = "item_id", max_chars: int = 1_000_000) -> DataFrame:
    """Per document: number of words, test items found in it, hit runs of words and their spans in the original text.

    Returns ``doc_id, n_words, items, words_hit, spans``; spans are code points,
    end exclusive. An item of fewer words than ``window`` is one window; null or
    wordless texts hold none. An item without an id counts as item "". An
    automaton takes about ``max_chars`` of test text at most (a million takes
    about 440 MB in every Python worker); a larger benchmark is dealt into
    several, each reading the documents once, with the same result. Rows that
    repeat a document id are read one by one.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if total <= max_chars:
        return _hits(rows, [tuple(r) for r in items.collect()], window)
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    keys = rows.select("row", "doc_id")
    found = None
    for own in stretches(items.toLocalIterator(), window, max_chars):
        hits = stored(_hits(rows.select(F.col("row").alias("doc_id"), "text"), own, window), "benchmark-hits")
        found = hits if found is None else found.unionByName(hits)
    merged = found.groupBy(F.col("doc_id").alias("row")).agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        _joined_runs().alias("runs"))
    return keys.join(merged, "row").select("doc_id", "n_words", "items", F.col("runs.words_hit").alias("words_hit"), F.col("runs.spans").alias("spans"))


def _joined_runs():
    """All runs of the automata of one document in order with their spans; runs whose words overlap or adjoin made one."""
    runs = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("words_hit", "spans"))))
    def add(done, x):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(*(F.struct(last[k]["start"].alias("start"), F.greatest(last[k]["end"], x[k]["end"]).alias("end")).alias(k) for k in ("words_hit", "spans")))
        touches = (F.size(done) > 0) & (last["words_hit"]["end"] >= x["words_hit"]["start"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(x)))
    empty = F.expr("CAST(array() AS array<struct<words_hit:struct<start:int,end:int>,spans:struct<start:int,end:int>>>)")
    return F.aggregate(runs, empty, add)


def _hits(rows: DataFrame, items: list[tuple[str, str | None]], window: int) -> DataFrame:
    packed = pickle.dumps(windows(items, window))
    return rows.mapInArrow(_scanner(rows.sparkSession.sparkContext.broadcast(packed)), _SCHEMA)


def hit_summary(hits: DataFrame) -> DataFrame:
    """Counts and an item digest per document of ``benchmark_hits``."""
    return hits.select(
        "doc_id", "n_words", F.aggregate("words_hit", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("words_hit") > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", max_chars: int = 1_000_000) -> DataFrame:
    """``docs`` without those that hold a window of the benchmark.

    Every row is judged by its own text, whether ids repeat or are missing; null
    and wordless texts stay. A benchmark larger than ``max_chars`` is dealt into
    several automata, which the documents pass one after the other.
    """
    items = benchmark.select(F.lit("").alias("item"), F.col("text"))
    for own in stretches(items.toLocalIterator(), window, max_chars):
        docs = filtered_by_text(docs, text_col, _clean(docs.sparkSession.sparkContext.broadcast(pickle.dumps(windows(own, window)))))
    return docs


def _clean(packed):
    def clean(texts: pa.Array) -> np.ndarray:
        automaton = _automaton(packed.value)
        return np.array([not _scan(t, automaton)[1] for t in texts.to_pylist()], bool)
    return clean
