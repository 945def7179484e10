"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Vectors are kept in blocks by dimension. Each anchor reads a block's dimensions
in the order of its own components, largest first, and adds up partial scores.
What the dimensions still to come can add at least and at most follows from
their smallest and largest value in the block, so rows that can't reach the
anchor's window any more drop out long before their scores are complete.

Anchors go to all blocks in batches of a fixed size, so what is broadcast does
not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pkgledger.llm.storage import stored
from pkgledger.llm.vectors import matrices

_STEP = 8
_BLOCK_SQL = "ids binary, labels binary, dimensions array<binary>"


def _blocks(scale: float, rows: int):
    """Rows of equal vector length as blocks, a column of scaled whole numbers per dimension."""
    def block(held: list[tuple]) -> pa.RecordBatch:
        ids, labels, matrix = (np.concatenate(x) for x in zip(*held))
        # Rows of a label lie together.
        order = np.lexsort((ids, labels))
        kind = np.int16 if np.abs(matrix).max() < 1 << 15 else np.float64
        dimensions = [[c.astype(kind).tobytes() for c in matrix[order].T]]
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[order].tobytes()], pa.binary()), pa.array([labels[order].tobytes()], pa.binary()), pa.array(dimensions, pa.list_(pa.binary()))], names=["ids", "labels", "dimensions"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}
        for b in batches:
            ids, labels = b.column(0).to_numpy(), b.column(1).to_numpy()
            for places, matrix in matrices(b.column(2)):
                own = held.setdefault(matrix.shape[1], [])
                own.append((ids[places], labels[places], np.floor(matrix * scale)))
                if sum(len(x[0]) for x in own) >= rows:
                    yield block(held.pop(matrix.shape[1]))
        for own in held.values():
            if sum(len(x[0]) for x in own):
                yield block(own)
    return fill


class _Block:
    def __init__(self, ids: bytes, labels: bytes, dimensions: list[bytes]):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        kind = np.int16 if len(dimensions[0]) == 2 * len(self.ids) else np.float64
        self.columns = np.stack([np.frombuffer(d, kind) for d in dimensions]).astype(np.float64)
        self.least, self.most = self.columns.min(1), self.columns.max(1)

    def scores(self, anchor: np.ndarray, rows: np.ndarray, floor: float, ceiling: float, wanted: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` whose score lies between ``floor`` and ``ceiling``, and their scores.

        With ``wanted``, rows that so many others surely exceed drop out too.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.least, anchor * self.most
        rest = [np.append(np.cumsum(np.take(end, order)[::-1])[::-1], 0.0) for end in (np.minimum(*ends), np.maximum(*ends))]
        partial = np.zeros(len(rows))
        for at in range(0, len(order), _STEP):
            dims = order[at:at + _STEP]
            columns = self.columns[dims]
            partial += anchor[dims] @ (columns if len(rows) == columns.shape[1] else columns[:, rows])
            low, high = (r[min(at + _STEP, len(order))] for r in rest)
            if wanted and len(rows) > wanted:
                floor = max(floor, np.partition(partial, -wanted)[-wanted] + low)
            stay = (partial + high >= floor) & (partial + low <= ceiling)
            if not stay.all():
                rows, partial = rows[stay], partial[stay]
                if not len(rows):
                    break
        return rows, partial


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for b in batches:
        for row in b.to_pylist():
            yield _Block(**row)


def _best(ids: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.lexsort((ids, -scores))[:n]
    return ids[first], scores[first]


def _results(found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    found = {k: v for k, v in found.items() if len(v[0])}
    if found:
        keys = np.repeat(np.array(list(found)), [len(ids) for ids, _ in found.values()], axis=0)
        ids, scores = (np.concatenate(x) for x in zip(*found.values()))
        yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(ids), pa.array(scores.astype(np.int64))], names=["anchor", "positive", "id", "score"])


_FOUND_SQL = "anchor long, positive long, id long, score long"
_NONE = np.empty(0, np.int64), np.empty(0)


def _positives(anchors, n: int):
    """Each anchor's ``n`` best rows of its own label in a task's blocks."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for block in _read(batches):
            for k, (own_id, label, vector) in enumerate(anchors.value):
                if len(vector) != len(block.columns):
                    continue
                rows = np.arange(*np.searchsorted(block.labels, [label, label + 1]))
                rows = rows[block.ids[rows] != own_id]
                ids, scores = found.get((k, 0), _NONE)
                rows, partial = block.scores(vector, rows, scores[-1] if len(scores) == n else -np.inf, np.inf, n)
                found[k, 0] = _best(np.append(ids, block.ids[rows]), np.append(scores, partial), n)
        yield from _results(found)
    return search


def _negatives(anchors, windows, n: int):
    """For each anchor and window of scores the ``n`` best rows of other labels in a task's blocks."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for block in _read(batches):
            for k, own in windows.value.items():
                own_id, label, vector = anchors.value[k]
                if len(vector) != len(block.columns):
                    continue
                # A full window takes no score below its last.
                floors = {p: max(low, found[k, p][1][-1]) if len(found.get((k, p), _NONE)[0]) == n else low for p, low, _ in own}
                rows = np.flatnonzero((block.labels != label) & (block.ids != own_id))
                rows, scores = block.scores(vector, rows, min(floors.values()), max(high for _, _, high in own))
                for p, low, high in own:
                    fits = (scores >= low) & (scores <= high)
                    ids, before = found.get((k, p), _NONE)
                    found[k, p] = _best(np.append(ids, block.ids[rows[fits]]), np.append(before, scores[fits]), n)
        yield from _results(found)
    return search


def _ranked(found: DataFrame, n: int) -> DataFrame:
    """The ``n`` best of all tasks' results, with their rank."""
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def _mined(blocks: DataFrame, anchors: list[tuple], positives: int, negatives: int, least: int, most: int) -> DataFrame:
    spark = blocks.sparkSession
    sent = spark.sparkContext.broadcast(anchors)
    best = _ranked(blocks.mapInArrow(_positives(sent, positives), _FOUND_SQL), positives).toArrow().to_pylist()
    windows: dict[int, list[tuple[int, int, int]]] = {}
    for r in best:
        low, high = -(-least * r["score"] // 100), most * r["score"] // 100
        if low <= high:
            windows.setdefault(r["anchor"], []).append((r["rank"], low, high))
    pairs = spark.createDataFrame([(r["anchor"], r["rank"], anchors[r["anchor"]][0], r["id"], r["score"]) for r in best],
                                  "anchor long, positive long, anchor_id long, positive_id long, positive_score long")
    found = _ranked(blocks.mapInArrow(_negatives(sent, spark.sparkContext.broadcast(windows), negatives), _FOUND_SQL), negatives)
    return stored(found.join(F.broadcast(pairs), ["anchor", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "hard-negatives")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: float = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", batch: int = 20_000, block_rows: int = 16_384) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components count as ``floor(scale * x)``; a score is the inner product of
    two such vectors, exact up to 2**53. An anchor's positives are its first
    ``positives`` other rows of the same (whole-number) label, highest score
    first, ties by smaller id. For each, the first ``negatives`` rows of other
    labels are returned whose score is ``least`` to ``most`` percent of the
    positive's. Every row is searched for every anchor.

    Rows without id, label or vector, or with a null or non-finite component,
    take no part; vectors of different length are never compared. Rows that
    repeat an id each count, but none as another row of an anchor with that id;
    equal anchors count once. Other columns are ignored. ``batch`` anchors at a
    time are broadcast.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * F.lit(float(scale))) < float("inf")))
    columns = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector")]
    whole = rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite & (F.size(vector) > 0))
    blocks = stored(whole.select(*columns).mapInArrow(_blocks(scale, block_rows), _BLOCK_SQL), "vector-blocks")
    anchors = stored(whole.filter(is_anchor).select(*columns).distinct(), "anchors")
    n = -(-anchors.count() // batch)
    deal = F.pmod(F.xxhash64("id", "vector"), F.lit(max(n, 1)))
    mined = []
    for k in range(max(n, 1)):
        table = anchors.filter(deal == k).toArrow()
        own = [(i, label, np.floor(np.array(v, np.float64) * scale)) for i, label, v in zip(*(table.column(c).to_pylist() for c in ("id", "label", "vector")))]
        mined.append(_mined(blocks, own, positives, negatives, least, most))
    return reduce(DataFrame.unionByName, mined)
