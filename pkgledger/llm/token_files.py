"""Token files: the ids of a corpus in document order, compressed by Re-Pair grammars.

A file set is a Parquet folder with one row per block of whole documents. A
block replaces frequent pairs of ids by new symbols, again and again, and keeps
the rules with the length each symbol expands to. So any range of ids can be
decoded without the rest of the block.

A block's bytes, little-endian: the header (format mark, symbols below the
first rule, number of rules, number of symbols, all unsigned 32-bit), the rules
as pairs of symbols, the length of each rule's expansion (unsigned 32-bit), and
the symbols. Symbols take 16 bits where all fit, else 32.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgledger.context import new_run_dir
from pkgledger.llm.storage import text_batches
from pkgledger.llm.tokens import encoded, tokenizer_json

_MARK = 0x31505254
_HEADER = struct.Struct("<4I")
_BLOCK = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("sizes", pa.list_(pa.int64())), ("data", pa.binary())])
_BLOCK_SQL = "shard int, start long, n_ids long, doc_ids array<long>, sizes array<long>, data binary"


def _frequent_pairs(symbols: np.ndarray, least: int, most: int) -> np.ndarray:
    """The up to ``most`` commonest pairs that occur ``least`` times or more, as 64-bit codes in order."""
    if symbols.max() < 1 << 16:
        codes = np.sort(symbols[:-1] << np.uint32(16) | symbols[1:])
    else:
        codes = np.sort(symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:])
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    counts = np.diff(np.append(first, len(codes)))
    often = np.flatnonzero(counts >= least)
    if len(often) > most:
        often = often[np.argsort(-counts[often], kind="stable")[:most]]
    found = np.sort(codes[first[often]])
    if found.dtype == np.uint32:
        found = (found >> np.uint32(16)).astype(np.uint64) << np.uint64(32) | (found & np.uint32(0xFFFF))
    return found


def _replaced(symbols: np.ndarray, pairs: np.ndarray, first_new: int) -> np.ndarray:
    """``symbols`` with every pair replaced from left to right; of overlapping ones every second stays."""
    # A table from left and right halves, numbered from 1, to the pair's rule: a position takes three lookups.
    halves = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
    number, width = [], []
    for half in halves:
        known = np.unique(half)
        number.append(np.zeros(first_new, np.int32))
        number[-1][known] = np.arange(1, len(known) + 1)
        width.append(len(known) + 1)
    rules = np.full(width[0] * width[1], -1, np.int16 if len(pairs) < 1 << 15 else np.int32)
    number[0] *= width[1]
    rules[number[0][halves[0]] + number[1][halves[1]]] = np.arange(len(pairs))
    found = rules[number[0][symbols[:-1]] + number[1][symbols[1:]]]
    at = np.flatnonzero(found >= 0)
    rule = found[at].astype(np.uint32)
    begins = np.concatenate([[True], at[1:] != at[:-1] + 1]) if len(at) else np.empty(0, bool)
    run_start = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
    chosen = (np.arange(len(at)) - run_start) % 2 == 0
    at, rule = at[chosen], rule[chosen]
    out = symbols.copy()
    out[at] = first_new + rule
    keep = np.ones(len(symbols), bool)
    keep[at + 1] = False
    return out[keep]


def compressed(ids: np.ndarray, passes: int = 4, rules_a_pass: int = 4000, least: int = 12) -> bytes:
    """A block's bytes for its ids."""
    symbols = ids.astype(np.uint32)
    base = int(symbols.max()) + 1 if len(symbols) else 0
    rules, lengths = np.empty((0, 2), np.uint32), np.empty(0, np.uint32)
    for _ in range(passes):
        if len(symbols) < 2 or not len(pairs := _frequent_pairs(symbols, least, rules_a_pass)):
            break
        halves = np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        known = np.concatenate([np.ones(base, np.uint32), lengths])
        symbols = _replaced(symbols, pairs, base + len(rules))
        rules, lengths = np.concatenate([rules, halves]), np.concatenate([lengths, known[halves].sum(1, dtype=np.uint32)])
    kind = "<u2" if base + len(rules) <= 1 << 16 else "<u4"
    return b"".join([_HEADER.pack(_MARK, base, len(rules), len(symbols)), rules.astype(kind).tobytes(), lengths.astype("<u4").tobytes(), symbols.astype(kind).tobytes()])


class Block:
    """Random access to the ids of one block."""

    def __init__(self, data: bytes):
        mark, self.base, n_rules, n = _HEADER.unpack_from(data)
        if mark != _MARK:
            raise ValueError("not a block of token ids")
        kind = np.dtype("<u2" if self.base + n_rules <= 1 << 16 else "<u4")
        at = _HEADER.size
        rules = np.frombuffer(data, kind, 2 * n_rules, at).reshape(-1, 2)
        at += rules.nbytes
        lengths = np.frombuffer(data, "<u4", n_rules, at)
        self.symbols = np.frombuffer(data, kind, n, at + lengths.nbytes)
        self.sizes = np.concatenate([np.ones(self.base, np.int64), lengths])
        self.ends = np.cumsum(self.sizes[self.symbols])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.text = np.empty(int(self.sizes.sum()), np.uint32)
        self.text[:self.base] = np.arange(self.base)
        done = self.base
        while done < len(self.sizes):
            # Rules of one pass name only symbols of earlier ones, so they expand together.
            part = rules[done - self.base:]
            ready = int(np.argmax(np.append((part >= done).any(1), True)))
            expanded = self._expanded(part[:ready].ravel())
            self.text[self.starts[done]:self.starts[done] + len(expanded)] = expanded
            done += ready

    def _expanded(self, symbols: np.ndarray) -> np.ndarray:
        size = self.sizes[symbols]
        place = np.cumsum(size) - size
        return self.text[np.repeat(self.starts[symbols] - place, size) + np.arange(int(size.sum()))]

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Ids from ``start`` up to ``end``, decoding only the symbols that cover them."""
        end = int(self.ends[-1]) if end is None and len(self.ends) else end or 0
        if start >= end:
            return np.empty(0, np.uint32)
        a, b = np.searchsorted(self.ends, [start, end - 1], "right")
        skip = start - int(self.ends[a] - self.sizes[self.symbols[a]])
        return self._expanded(self.symbols[a:b + 1])[skip:skip + end - start]


def _blocks(vocabulary, end_id: int, block_ids: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        docs, sizes, held, n = [], [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((shard, start, n, docs, sizes, compressed(ids)), _BLOCK)], schema=_BLOCK)

        for b in batches:
            names = b.column(0).to_pylist()
            for at, ids, own in encoded(b.column(1), vocabulary.value, end_id):
                held.append(ids)
                docs += names[at:at + len(own)]
                sizes += own.tolist()
                n += len(ids)
                if n >= block_ids:
                    yield block()
                    start, docs, sizes, held, n = start + n, [], [], [], 0
        if docs:
            yield block()
    return write


def write_token_files(docs: DataFrame, end_id: int = 2, text_col: str = "text", id_col: str = "doc_id",
                      tokenizer: str | None = None, path: str | None = None, block_ids: int = 1_500_000) -> str:
    """Write the ids of all documents in ascending id order, ``end_id`` behind each, and return the folder.

    A null text counts as empty. ``path`` must not exist; it defaults to a fresh
    shared folder. A block closes after about ``block_ids`` ids, between documents.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(tokenizer_json(tokenizer))
    path = path or new_run_dir(spark, "token-files")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with text_batches(spark):
        ordered.mapInArrow(_blocks(vocabulary, end_id, block_ids), _BLOCK_SQL).write.parquet(path)
    return path


_DOCS = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for k in range(b.num_rows):
            row = {n: b.column(n)[k].as_py() for n in _BLOCK.names}
            ids = Block(row["data"]).ids().astype("<u4")
            ends = np.cumsum(np.array(row["sizes"], np.int64))
            starts = ends - row["sizes"]
            for at in range(0, len(ends), 2000):
                s, e = starts[at:at + 2000], ends[at:at + 2000]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(s), row["shard"], np.int32)), pa.array(row["doc_ids"][at:at + 2000], pa.int64()), pa.array(row["start"] + s),
                    pa.array(e - s), pa.array([ids[i:j].tobytes() for i, j in zip(s, e)], pa.binary())], schema=_DOCS)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: ``doc_id, start`` (ids before it in the whole set), ``n_tokens, ids``."""
    blocks = spark.read.schema(_BLOCK_SQL).parquet(path)
    shards = [(s, n) for s, n in blocks.groupBy("shard").agg(F.sum("n_ids")).sort("shard").collect()]
    before = np.cumsum([0, *(n for _, n in shards)]).tolist()
    base = spark.createDataFrame([(s, b) for (s, _), b in zip(shards, before)], "shard int, before long")
    docs = blocks.mapInArrow(_documents, "shard int, doc_id long, start long, n_tokens long, ids binary")
    # One row per file of the set, so the table of offsets is small.
    return docs.join(F.broadcast(base), "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
