"""Near-duplicate vectors by sorted projection passes.

Every pass orders the vectors by a string of random hashes, each the axis that
a randomly turned vector lies closest to. Near vectors share a long start of
their strings more often than others, so they come to lie close together, and
each vector is compared with its neighbours in a window of fixed size. A pass
finds a link with a probability that follows from the number of vectors; there
are as many passes as it takes to find nearly all.

Links of all passes join vectors to components. How many links a vector has is
then settled per component: members close enough to its centre are all linked
with each other, and only the others are compared with the whole component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.llm.components import components
from pkgledger.llm.storage import stored
from pkgledger.llm.vectors import directions, matrices, usable

#: Random axes per hash; a hash is one of them or its opposite, so 7 bits.
_AXES = 64
_SAMPLE = 1 << 18
_MOST_CELLS = 4096


def _hashes(matrix: np.ndarray, run: int, count: int) -> np.ndarray:
    """``count`` hashes of each direction in pass ``run``, as one number that orders them lexicographically."""
    out = np.zeros(len(matrix), np.int64)
    for k in range(count):
        axes = np.random.default_rng([run, k, matrix.shape[1]]).normal(size=(matrix.shape[1], _AXES))
        turned = matrix @ axes
        nearest = np.abs(turned).argmax(1)
        out = out * (2 * _AXES) + 2 * nearest + (turned[np.arange(len(matrix)), nearest] > 0)
    return out


def passes_for(rows: int, threshold: float, window: int, recall: float) -> tuple[int, int]:
    """Passes needed to find a link of exactly ``threshold`` with probability ``recall``, and hashes per pass."""
    draw = np.random.default_rng(0)
    one, other = draw.normal(size=(2, 20_000, _AXES))
    other = threshold * one + math.sqrt(1 - threshold * threshold) * other
    first, second = np.abs(one).argmax(1), np.abs(other).argmax(1)
    at = np.arange(len(one))
    alike = float(np.mean((first == second) & ((one[at, first] > 0) == (other[at, second] > 0))))
    # As many hashes must agree as leave a window's worth of other vectors with the same start.
    depth = max(1.0, math.log(max(rows / window, 1)) / math.log(2 * _AXES))
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - alike ** depth))), min(8, math.ceil(depth) + 2)


def _places(run: int, count: int):
    """Sort keys of a pass; the last bits are dealt by key, so even equal hashes make an order that can be cut."""
    def place(keys: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        mixed = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(57)).astype(np.int64)
        return _hashes(directions(matrix), run, count) * 128 + mixed
    return place


def _sampled(runs: int, count: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = b.column(0).to_numpy()
            for rows, matrix in matrices(b.column(1)):
                yield pa.RecordBatch.from_arrays([pa.array(_places(run, count)(keys[rows], matrix)) for run in range(runs)], names=[f"p{run}" for run in range(runs)])
    return sample


def _dealt(run: int, count: int, cuts):
    """Each vector with its place in the pass's order and its cell: a stretch of that order. Those at a cell's start also close the cell before."""
    place = _places(run, count)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, overlaps = cuts.value[run]
        for b in batches:
            keys = b.column(0).to_numpy()
            for rows, matrix in matrices(b.column(1)):
                at = place(keys[rows], matrix)
                cell = np.searchsorted(starts, at, "right")
                again = np.flatnonzero((cell > 0) & (at < overlaps[np.maximum(cell, 1) - 1])) if len(starts) else np.empty(0, np.int64)
                take = np.concatenate([np.arange(len(rows)), again])
                cells = np.concatenate([cell, cell[again] - 1])
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(at[take]), pa.array(keys[rows[take]]), b.column(1).take(pa.array(rows[take]))], names=["cell", "place", "key", "vector"])
    return deal


def _groups(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Pieces of sorted batches that hold one group each, and whether a group begins."""
    last = None
    for b in batches:
        if not b.num_rows:
            continue
        keys = np.stack([b.column(n).to_numpy() for n in names], 1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for start, end in zip([0, *cuts], [*cuts, b.num_rows]):
            yield start > 0 or last is None or (keys[0] != last).any(), b.slice(start, end - start)
        last = keys[-1]


def _window_links(threshold: float, window: int):
    """Links between neighbours: enough of them to connect all that the windows link."""
    def links(keys: np.ndarray, matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for at in range(0, max(len(keys) - window, 1), window):
            part = matrix[at:at + 2 * window]
            near = part @ part.T >= threshold
            np.fill_diagonal(near, True)
            root = np.arange(len(part))
            while True:
                lower = np.where(near, root, len(part)).min(1)
                if (lower == root).all():
                    break
                root = lower
            own = np.flatnonzero(root != np.arange(len(part)))
            if len(own):
                yield keys[at + own], keys[at + root[own]]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per length of vectors, the end of the order read so far.
        rest: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for begins, b in _groups(batches, ["cell"]):
            if begins:
                rest = {}
            found = []
            for rows, matrix in matrices(b.column("vector")):
                keys, matrix = b.column("key").to_numpy()[rows], directions(matrix)
                if (before := rest.get(matrix.shape[1])) is not None:
                    keys, matrix = np.concatenate([before[0], keys]), np.concatenate([before[1], matrix])
                found += links(keys, matrix)
                rest[matrix.shape[1]] = keys[-2 * window:], matrix[-2 * window:]
            if found:
                a, b_ = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b_)], names=["a", "b"])
    return search


def _linked(classes: DataFrame, threshold: float, window: int, recall: float) -> DataFrame:
    """Edges (``a, b``) found by all passes."""
    spark, n = classes.sparkSession, classes.count()
    runs, count = passes_for(n, threshold, window, recall)
    cells = max(1, min(_MOST_CELLS, n // (32 * window)))
    cuts = [(np.empty(0, np.int64),) * 2] * runs
    if cells > 1:
        # Only where the order is cut depends on the sample.
        sample = classes.select("key", "vector").sample(min(1.0, _SAMPLE / n), seed=1).mapInArrow(_sampled(runs, count), ", ".join(f"p{k} long" for k in range(runs))).toArrow()
        at = np.arange(1, cells) / cells
        cuts = [tuple(np.quantile(c.to_numpy(), q, method="nearest") for q in (at, at + 1 / (8 * cells))) for c in sample.columns]
    sent = spark.sparkContext.broadcast(cuts)
    edges = []
    for run in range(runs):
        dealt = classes.select("key", "vector").mapInArrow(_dealt(run, count, sent), f"cell long, place long, key long, vector {classes.schema['vector'].dataType.simpleString()}")
        ordered = dealt.repartition("cell").sortWithinPartitions("cell", "place", "key")
        edges.append(stored(ordered.mapInArrow(_window_links(threshold, window), "a long, b long"), "vector-links"))
    return reduce(DataFrame.unionByName, edges)


def _outside(angle: float):
    """Members farther than ``angle`` from their component's centre."""
    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            outer = np.ones(b.num_rows, bool)
            for (rows, matrix), (places, centres) in zip(matrices(b.column("vector")), matrices(b.column("centre"))):
                if len(rows) == len(places):
                    with np.errstate(invalid="ignore"):
                        cosine = (directions(matrix) * directions(centres)).sum(1)
                    outer[rows] = ~(cosine >= math.cos(angle))
            yield pa.RecordBatch.from_arrays([b.column("key"), b.column("component"), pa.array(outer)], names=["key", "component", "outer"])
    return test


def _counted(threshold: float):
    """Links between a group's outer members, which come first, and all of its members."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[np.ndarray] = []
        copies: list[np.ndarray] = []
        vectors: list[np.ndarray] = []
        for begins, b in _groups(batches, ["component", "mine", "theirs"]):
            if begins:
                keys, copies, vectors = [], [], []
            own, n, asks, outer = (b.column(c).to_numpy(zero_copy_only=False) for c in ("key", "copies", "asks", "outer"))
            (_, matrix), = matrices(b.column("vector"))
            matrix = directions(matrix)
            if asks.any():
                keys.append(own[asks])
                copies.append(n[asks])
                vectors.append(matrix[asks])
            if asks.all():
                continue
            asking = np.concatenate(keys), np.concatenate(copies), np.concatenate(vectors)
            near = (asking[2] @ matrix[~asks].T >= threshold) & (asking[0][:, None] != own[~asks])
            inner = ~outer[~asks]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([asking[0], own[~asks][inner]])), pa.array(np.concatenate([near @ n[~asks], asking[1] @ near[:, inner]]))], names=["key", "links"])
    return count


def _link_counts(members: DataFrame, threshold: float, block: int) -> DataFrame:
    """``key, links``: how many rows of other vectors each member of a component is linked with."""
    centres = members.select("component", F.posexplode("vector").alias("axis", "x")).groupBy("component", "axis").agg(F.avg("x").alias("x"))
    centres = centres.groupBy("component").agg(F.transform(F.sort_array(F.collect_list(F.struct("axis", "x"))), lambda s: s["x"]).alias("centre"))
    # Two members are linked for certain if their angles to the centre add up to no more than the threshold's.
    placed = members.join(centres, "component").select("key", "component", "vector", "centre").mapInArrow(
        _outside(math.acos(threshold) / 2 - 1e-9), "key long, component long, outer boolean")
    members = stored(members.join(placed.drop("component"), "key"), "vector-members")
    totals = members.groupBy("component").agg(F.sum(F.when(~F.col("outer"), F.col("copies"))).alias("inside"), F.count(F.when(F.col("outer"), 1)).alias("n_outer"), F.count("*").alias("n"))
    within = members.join(totals, "component")
    # Outer members ask; both sides are dealt into blocks so that no task holds a whole component.
    open_ = within.filter("n_outer > 0").withColumn("n_mine", F.ceil(F.col("n_outer") / block)).withColumn("n_theirs", F.ceil(F.col("n") / (8 * block)))
    fields = ["component", "mine", "theirs", "key", "copies", "outer", "vector"]
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    dealt = lambda n: F.pmod(F.xxhash64("key"), F.col(n))
    asking = open_.filter("outer").withColumn("mine", dealt("n_mine")).withColumn("theirs", every("n_theirs")).select(*fields, F.lit(True).alias("asks"))
    asked = open_.withColumn("theirs", dealt("n_theirs")).withColumn("mine", every("n_mine")).select(*fields, F.lit(False).alias("asks"))
    groups = asking.unionByName(asked).repartition("component", "mine", "theirs").sortWithinPartitions("component", "mine", "theirs", F.desc("asks"))
    compared = groups.mapInArrow(_counted(threshold), "key long, links long")
    settled = within.filter("NOT outer").select("key", (F.col("inside") - F.col("copies")).alias("links"))
    return settled.unionByName(compared).groupBy("key").agg(F.sum("links").alias("links"))


def near_vectors(rows: DataFrame, threshold: float = 0.95, window: int = 64, recall: float = 0.999, id_col: str = "vec_id", vector_col: str = "embedding", block: int = 1024) -> DataFrame:
    """``vec_id, n_links, component_id, kept``, one row per input row.

    Vectors are linked when their cosine, in double precision, is ``threshold``
    or more. ``n_links`` counts the other rows that a row is linked with,
    ``component_id`` is the smallest id reachable by links, itself included,
    and ``kept`` marks the row with that id. No link is below the threshold; a
    link that is a vector's only one is found with probability ``recall`` or
    more.

    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, nor do vectors of different length. Rows that repeat an
    id each count. A row without id takes the smallest id of its component.
    Other columns are ignored; without rows the result is empty.
    """
    vector = F.col(vector_col)
    # Equal vectors are found again by a 128-bit hash, so the vectors themselves move once.
    digests = [F.xxhash64("vector").alias("d1"), F.xxhash64(F.reverse("vector")).alias("d2")]
    given = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.when(usable(vector), vector).alias("vector"))
    distinct = given.filter("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = stored(distinct.select(F.monotonically_increasing_id().alias("key"), "vector", "first", "copies", *digests), "vector-classes")
    linked = components(_linked(classes, threshold, window, recall))
    members = stored(classes.join(linked, classes["key"] == linked["id"]).select("key", "component", "vector", "first", "copies", "d1", "d2"), "linked-vectors")
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    counts = _link_counts(members.select("key", "component", "vector", "copies"), threshold, block)
    groups = members.join(smallest, "component").join(counts, "key").select("d1", "d2", "component_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    alone = classes.filter("copies > 1").join(linked, classes["key"] == linked["id"], "left_anti").select("d1", "d2", F.col("first").alias("component_id"), (F.col("copies") - 1).alias("n_links"))
    own = given.select("vec_id", F.when(F.col("vector").isNotNull(), digests[0]).alias("d1"), F.when(F.col("vector").isNotNull(), digests[1]).alias("d2"))
    component = F.coalesce("component_id", "vec_id")
    return own.join(groups.unionByName(alone), ["d1", "d2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
