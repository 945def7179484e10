"""Vector operators against brute force, over small rows made up for the tests, odd ones included."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pkgledger.llm.hard_negatives import hard_negatives
from pkgledger.llm.near_vectors import near_vectors, passes_for

#: The last columns' names clash with those the operators use inside.
ROWS = "vec_id long, embedding array<double>, label int, key long, component string"


def near(draw, base, angle):
    """A vector at ``angle`` degrees from ``base``."""
    side = draw.normal(size=len(base))
    side -= side @ base * base / (base @ base)
    side *= np.linalg.norm(base) / np.linalg.norm(side)
    a = math.radians(angle)
    return base * math.cos(a) + side * math.sin(a)


@pytest.fixture(scope="module")
def vectors():
    """Tight and loose groups, a chain, copies, scaled copies and vectors without a direction."""
    draw = np.random.default_rng(3)
    found = [list(draw.normal(size=24)) for _ in range(150)]
    for angle in (2, 7, 12, 16):
        base = draw.normal(size=24)
        found += [list(near(draw, base, angle)) for _ in range(40)]
    link = draw.normal(size=24)
    for _ in range(30):
        link = near(draw, link, 15)
        found.append(list(link))
    found += [found[0]] * 5 + [found[200]] * 3 + [[1000 * x for x in found[1]]]
    found += [None, None, [], [0.0] * 24, [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0], [1e300, -1e300], [1e300, -1.01e300]]
    order = draw.permutation(len(found))
    return [(int(i), None if found[k] is None else [None if x is None else float(x) for x in found[k]]) for i, k in enumerate(order)]


def brute_links(vectors, threshold):
    def direction(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        a = np.array(v) / max(map(abs, v))
        return a / np.linalg.norm(a)
    units = [direction(v) for _, v in vectors]
    links = [{j for j, b in enumerate(units) if a is not None and b is not None and i != j and len(a) == len(b) and a @ b >= threshold} for i, a in enumerate(units)]
    component = [i for i, _ in vectors]
    changed = True
    while changed:
        changed = False
        for i, own in enumerate(links):
            least = min([component[i], *(component[j] for j in own)])
            changed |= least < component[i]
            component[i] = least
    return {i: (len(own), c) for (i, _), own, c in zip(vectors, links, component)}


@pytest.mark.parametrize("window, block", [(64, 1024), (8, 16)])
def test_near_vectors(spark, vectors, window, block):
    """Loose groups and chains have members far from their centre, which are compared in blocks."""
    rows = spark.createDataFrame([(i, v, 0, 7, "x") for i, v in vectors], ROWS)
    got = near_vectors(rows, window=window, block=block, recall=0.999999).collect()
    assert len(got) == len(vectors)
    want = brute_links(vectors, 0.95)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_near_vectors_without_ids(spark):
    rows = spark.createDataFrame([(None, [1.0, 0.0], 0, 0, ""), (4, [1.0, 0.0], 0, 0, ""), (4, [1.0, 0.1], 0, 0, ""), (None, [0.0, 1.0], 0, 0, "")], ROWS)
    got = sorted(map(tuple, near_vectors(rows).collect()), key=str)
    assert got == sorted([(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (None, 0, None, True)], key=str)
    assert near_vectors(rows.limit(0)).collect() == []


def test_more_vectors_take_more_passes():
    few, many = passes_for(10_000, 0.95, 64, 0.999)[0], passes_for(10_000_000, 0.95, 64, 0.999)[0]
    assert 1 < few < many < 100


def brute_negatives(rows, anchors):
    whole = [(i, l, [math.floor(256 * x) for x in v]) for i, v, l in rows if None not in (i, l, v) and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, l, v in whole:
        if not anchors(i):
            continue
        scored = sorted(((-sum(a * b for a, b in zip(v, w)), j, m) for j, m, w in whole if j != i and len(w) == len(v)))
        for s, j, _ in [x for x in scored if x[2] == l][:5]:
            fits = [(n, k) for n, k, m in scored if m != l and 50 * -s <= 100 * -n <= 95 * -s][:3]
            out += [(i, j, r + 1, k, -s, -n) for r, (n, k) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("batch, block_rows", [(20_000, 16_384), (7, 50)])
def test_hard_negatives(spark, batch, block_rows):
    """Few different components give many ties; several batches and blocks give the same rows as one."""
    draw = np.random.default_rng(8)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, size=12) / 4 + (i % 4 == 0)], int(draw.integers(0, 4))) for i in range(400)]
    rows += [(400, None, 1), (401, [1.0] * 12, None), (402, [float("nan")] * 12, 1), (405, [None] * 12, 1), (410, [0.0] * 12, 1), (415, [1.0, 2.0], 1), (416, [1.0, 2.5], 1), (417, [0.5, 1.0], 2),
             (420, [], 1), (425, [300.0] * 12, 2), (None, [1.0] * 12, 1)]
    table = spark.createDataFrame([(i, v, l, 1, "x") for i, v, l in rows], ROWS)
    got = hard_negatives(table, F.col("vec_id") % 5 == 0, batch=batch, block_rows=block_rows).collect()
    want = brute_negatives(rows, lambda i: i % 5 == 0)
    assert len(want) > 500
    assert sorted(map(tuple, got)) == want


def test_hard_negatives_of_nothing(spark):
    rows = spark.createDataFrame([(1, [1.0], 1, 1, "x"), (2, [1.0], 1, 1, "x")], ROWS)
    for table in (rows, rows.limit(0)):
        assert hard_negatives(table, F.col("vec_id") == 1).collect() == []
