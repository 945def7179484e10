"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A document is described by its words and by the shapes of its characters
(runs of letters, capitals, digits and marks). Term weights and the latent
space are fitted on a bounded sample of labelled documents. Every document is
then compared with all labelled vectors of the sample, block by block, and its
nearest neighbours vote with their similarity.
"""

from __future__ import annotations

import functools
import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgledger.llm.storage import filtered_by_text
from pkgledger.llm.text import NOT_SPACE, raw_bytes, sliced, word_hashes, word_spans

WORDS, SHAPES, REPEATS = 1024, 12 ** 3, 12
TERMS = WORDS + SHAPES + REPEATS


def _shape_table() -> np.ndarray:
    """Bytes by kind: other marks, white space, small and capital letters, digits, beyond ASCII, and common marks by name."""
    table = np.zeros(256, np.int64)
    for kind, chars in enumerate((" \t\r", "\n", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "*#$%&@", "|\\/_<>=", "'\"()-"), 1):
        table[[ord(c) for c in chars]] = kind
    table[0x80:] = 11
    return table


_KIND = _shape_table()


def term_counts(texts: pa.Array) -> np.ndarray:
    """A row of term weights for each text: dampened counts of hashed words, of character shapes, and of repetition."""
    data, offsets = raw_bytes(texts)
    out = np.zeros((len(texts), TERMS), np.float32)
    doc_of = lambda places: np.searchsorted(offsets, places, "right") - 1
    count = lambda row, term, terms: np.bincount(row * terms + term, minlength=len(texts) * terms).reshape(len(texts), terms)
    starts, ends, counts = word_spans(data, offsets, NOT_SPACE)
    hashes, row = word_hashes(data, starts, ends), np.repeat(np.arange(len(texts)), counts)
    out[:, :WORDS] = np.log1p(count(row, (hashes % np.uint64(WORDS)).astype(np.int64), WORDS))
    kind = _KIND[data]
    change = np.ones(len(data), bool)
    change[1:] = kind[1:] != kind[:-1]
    change[offsets[:-1][offsets[:-1] < len(data)]] = True
    at = np.flatnonzero(change)
    if len(at) > 2:
        kinds, owner = kind[at], doc_of(at)
        same = owner[2:] == owner[:-2]
        shapes = count(owner[2:][same], (kinds[:-2] * 144 + kinds[1:-1] * 12 + kinds[2:])[same], SHAPES)
        out[:, WORDS:WORDS + SHAPES] = np.log1p(1000 * shapes / np.maximum(shapes.sum(1, keepdims=True), 1))
    # How much of the text repeats: the share of distinct words among all, in steps.
    distinct = np.bincount((np.unique(np.stack([row.astype(np.uint64), hashes], 1), axis=0)[:, 0]).astype(np.int64), minlength=len(texts)) if len(row) else np.zeros(len(texts))
    share = distinct / np.maximum(counts, 1)
    step = np.minimum((share * REPEATS).astype(int), REPEATS - 1)
    out[np.arange(len(texts)), WORDS + SHAPES + step] = np.where(counts > 0, 5, 0)
    return out


@dataclass
class Neighbours:
    """The fitted space: term weights, projection, labelled unit vectors and their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def project(self, terms: np.ndarray) -> np.ndarray:
        x = terms * self.weights
        x = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12) @ self.axes
        return (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)).astype(np.float32)

    def scores(self, terms: np.ndarray, neighbours: int, block: int = 1024) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled vectors; the prior where a text has no terms."""
        out = np.full(len(terms), self.prior)
        k = min(neighbours, len(self.labels))
        for at in range(0, len(terms) if k else 0, block):
            vectors = self.project(terms[at:at + block])
            cosine = vectors @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            vote = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(float) ** 8
            total = vote.sum(1)
            out[at:at + block] = np.where(total > 0, (vote * self.labels[near]).sum(1) / np.where(total > 0, total, 1), self.prior)
        return np.clip(out, 0, 1)

    def packed(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, weights=self.weights, axes=self.axes, vectors=self.vectors, labels=self.labels, prior=self.prior)
        return out.getvalue()


@functools.lru_cache(maxsize=1)
def _unpacked(data: bytes) -> Neighbours:
    with np.load(io.BytesIO(data)) as f:
        return Neighbours(f["weights"], f["axes"], f["vectors"], f["labels"], float(f["prior"]))


def fitted(terms: np.ndarray, labels: np.ndarray, dimensions: int = 64, seed: int = 7) -> Neighbours:
    """The latent space of the sample by a randomised singular value decomposition of its weighted terms."""
    weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(0))).astype(np.float32) + 0.1
    x = terms * weights
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
    basis = np.random.default_rng(seed).standard_normal((x.shape[1], min(dimensions + 16, x.shape[1]))).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(x.T @ (x @ basis))
    _, _, axes = np.linalg.svd(x @ basis, full_matrices=False)
    space = Neighbours(weights, (basis @ axes[:dimensions].T).astype(np.float32), np.empty((0, 0)), labels.astype(np.float32), float(labels.mean()) if len(labels) else 0.5)
    space.vectors = space.project(terms)
    return space


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for at, part in sliced(b.column(1)):
            rows = [r.astype("<f2").tobytes() for r in term_counts(part)]
            yield pa.RecordBatch.from_arrays([b.column(0).slice(at, len(part)), pa.array(rows, pa.binary())], names=["label", "terms"])


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample: int = 6000, usable: Column | None = None) -> Neighbours:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``usable`` is a condition on ``doc_id`` that labelled documents must meet.
    """
    known = labels.filter(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.filter(usable)
    chosen = known.select("doc_id", F.col(label_col).cast("int").alias("label")).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # An id that repeats counts once, so no more than the sample reaches the driver.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    rows = texts.select("label", "text").mapInArrow(_terms, "label int, terms binary").collect()
    rows.sort()
    terms = np.array([np.frombuffer(r.terms, "<f2") for r in rows], np.float32).reshape(len(rows), TERMS)
    return fitted(terms, np.array([r.label for r in rows], float))


def scored(docs: DataFrame, model: Neighbours, neighbours: int = 25, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, score`` per row: how likely label 1 is, from 0 to 1.

    Null counts as empty; a text without words gets the share of label 1 in the sample.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.packed())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = _unpacked(shared.value)
        for b in batches:
            for at, part in sliced(b.column(1)):
                out = space.scores(term_counts(part), neighbours)
                yield pa.RecordBatch.from_arrays([b.column(0).slice(at, len(part)), pa.array(out, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, is never learnt from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 6000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per document; ``predicted`` is 1 from ``threshold`` on."""
    model = fit(docs, labels, sample=sample, usable=~held_out())
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_poor(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those whose score lies below ``threshold``.

    Every row is judged by its own text, whether ids repeat or are missing. A
    null or wordless text gets the share of label 1 in the sample.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, usable=~held_out()).packed())

    def good(texts: pa.Array) -> np.ndarray:
        space = _unpacked(shared.value)
        return np.concatenate([np.empty(0), *(space.scores(term_counts(part), 25) for _, part in sliced(texts))]) >= threshold
    return filtered_by_text(docs, "text", good)
