"""Exact de-duplication by a Grace hash: texts are dealt into buckets until each bucket's distinct texts fit a table.

Every table is an open-addressing hash table that compares whole contents. A
first pass folds the copies that one input partition holds, so a text that a
third of all rows share reaches its bucket once per partition. A bucket whose
distinct texts outgrow the memory bound passes the rest on to the next level,
which deals them anew by another hash. The levels' files lie in the shared
folder, so a lost executor costs only its own tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.llm.storage import ROW, stored, without

_FIELDS = [("hash", pa.int64()), ("text", pa.string()), ("digest", pa.string()), ("keep_id", pa.int64()), ("copies", pa.int64())]
_SCHEMA = "hash long, text string, digest string, keep_id long, copies long"
_BATCH_BYTES = 8 << 20


class ContentTable:
    """Distinct texts with their largest id and number of copies, in open addressing with linear probing."""

    def __init__(self, max_bytes: int):
        self.max_bytes, self.bytes, self.closed = max_bytes, 0, False
        self.slots = [-1] * 1024
        self.entries: list[list] = []

    def add(self, key: int, text: str, keep_id: int | None, copies: int) -> bool:
        """Fold one record in; False when the text is new and the table takes no more."""
        slots, entries = self.slots, self.entries
        mask = len(slots) - 1
        at = key & mask
        while (e := slots[at]) >= 0:
            entry = entries[e]
            if entry[0] == key and entry[1] == text:
                if entry[2] is None or keep_id is not None and keep_id > entry[2]:
                    entry[2] = keep_id
                entry[3] += copies
                return True
            at = (at + 1) & mask
        if self.closed or entries and self.bytes + len(text) > self.max_bytes:
            self.closed = True
            return False
        slots[at] = len(entries)
        entries.append([key, text, keep_id, copies])
        self.bytes += len(text) + 200
        if 2 * len(entries) > len(slots):
            self._widen()
        return True

    def _widen(self) -> None:
        slots = [-1] * (4 * len(self.slots))
        mask = len(slots) - 1
        for e, entry in enumerate(self.entries):
            at = entry[0] & mask
            while slots[at] >= 0:
                at = (at + 1) & mask
            slots[at] = e
        self.slots = slots


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[1] or "")
        if size > _BATCH_BYTES:
            yield _batch(held)
            held, size = [], 0
    if held:
        yield _batch(held)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), _FIELDS)], names=[n for n, _ in _FIELDS])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for b in batches:
        for start in range(0, b.num_rows, 1000):
            part = b.slice(start, 1000)
            yield from zip(*(part.column(n).to_pylist() for n in ("hash", "text", "keep_id", "copies")))


def _fold_locally(max_bytes: int):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            table = ContentTable(max_bytes)
            for key, text, keep_id, copies in _records(batches):
                if not table.add(key, text, keep_id, copies):
                    yield from ((k, t, None, i, n) for k, t, i, n in table.entries)
                    table = ContentTable(max_bytes)
                    table.add(key, text, keep_id, copies)
            yield from ((k, t, None, i, n) for k, t, i, n in table.entries)
        return _batches(rows())
    return fold


def _fold_bucket(max_bytes: int):
    """Finished groups come with a digest and without their text; what did not fit comes with its text."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            table = ContentTable(max_bytes)
            for key, text, keep_id, copies in _records(batches):
                if not table.add(key, text, keep_id, copies):
                    yield key, text, None, keep_id, copies
            for key, text, keep_id, copies in table.entries:
                yield key, None, hashlib.sha256(text.encode()).hexdigest(), keep_id, copies
        return _batches(rows())
    return fold


def text_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", max_bytes: int = 128 << 20) -> DataFrame:
    """One row per distinct text: ``digest`` (SHA-256 of its UTF-8, hex), ``keep_id`` (largest id) and ``copies``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.xxhash64(text).alias("hash"), text.alias("text"), F.col(id_col).cast("long").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    rest = rows.mapInArrow(_fold_locally(max_bytes // 4), _SCHEMA)
    groups, level = None, 0
    while True:
        dealt = rest.repartition(F.xxhash64(F.lit(level), "hash"))
        folded = stored(dealt.mapInArrow(_fold_bucket(max_bytes), _SCHEMA), "text-groups")
        done = folded.filter("digest IS NOT NULL").select("digest", "keep_id", "copies")
        groups = done if groups is None else groups.unionByName(done)
        rest, level = folded.filter("digest IS NULL"), level + 1
        if rest.isEmpty():
            return groups


def exact_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", max_bytes: int = 128 << 20) -> DataFrame:
    """Which document stays for every document: those with identical texts form a group, its largest id stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row. A null text counts as empty. Rows that repeat both id and text
    are the same document and share its fate. Without rows the result is empty.
    Other columns of ``docs`` are ignored. ``max_bytes`` bounds each table.
    """
    shared = text_groups(docs, text_col, id_col, max_bytes).filter("copies > 1")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("digest"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return rows.join(shared, "digest", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each text, whether ids repeat or are missing. A null text counts as empty."""
    return without(docs, lambda rows: exact_copies(rows, text_col, ROW).filter("NOT kept"), "numbered-texts")
