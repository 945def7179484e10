"""Documents whose word-shingle sets nearly coincide: an exact Jaccard join that uses relations between sets.

Two sets can only reach the threshold if they share one of their first tokens,
in an order that puts common tokens last. An index lists the sets by these
tokens. Two relations keep the work near the number of sets:

* Within a list, blocks of sets are skipped whole where size or position of the
  shared token rules their pairs out; a parity sketch rules out most others.
* Answers are derived from those of a similar set: sets already linked through
  a common neighbour are not compared again, so a large group of near copies
  needs one comparison or two for each of its members instead of all pairs.

Every link that these rules leave open is decided on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pkgledger.llm.components import components
from pkgledger.llm.storage import ROW, stored, text_batches, without
from pkgledger.llm.text import NOT_SPACE, mixed, raw_bytes, run_hashes, sliced, word_hashes, word_spans

SKETCH_WORDS = 4
_BLOCK = 512


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Place and sorted distinct shingle hashes of every text; fewer words than ``size`` make one shingle, none an empty set."""
    for at, part in sliced(texts):
        data, offsets = raw_bytes(part)
        starts, ends, counts = word_spans(data, offsets, NOT_SPACE)
        words = word_hashes(data, starts, ends)
        runs, n = run_hashes(words, counts, size)
        run_ends, word_ends = np.cumsum(n), np.cumsum(counts)
        for k in range(len(part)):
            if n[k]:
                yield at + k, np.unique(runs[run_ends[k] - n[k]:run_ends[k]])
            elif counts[k]:
                short = words[word_ends[k] - counts[k]:word_ends[k]]
                yield at + k, run_hashes(short, np.array([len(short)]), len(short))[0] + np.uint64(len(short))
            else:
                yield at + k, np.empty(0, np.uint64)


def signature(tokens: np.ndarray) -> tuple[int, int, int]:
    """Size and 128 bits that tell sets apart."""
    sums = (mixed(tokens).sum(dtype=np.uint64), mixed(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
    return len(tokens), *(int(x.astype(np.int64)) for x in sums)


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = zip(*(signature(s) for _, s in shingle_sets(b.column(1), size))) if b.num_rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(k, pa.int64()) for k in keys)], names=["doc_id", "n", "k1", "k2"])
    return sign


def _common(size: int, least: int = 2):
    """Shingles that several sets of one input partition hold, with how many do."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def counted() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= least
            return pa.RecordBatch.from_arrays([pa.array(tokens[often].astype(np.int64)), pa.array(counts[often])], names=["token", "n"])

        for b in batches:
            for _, tokens in shingle_sets(b.column(1), size):
                held.append(tokens)
                n += len(tokens)
                if n > 1_500_000:
                    yield counted()
                    held, n = [], 0
        if held:
            yield counted()
    return count


def _sketch(tokens: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """Parity of the tokens per bit: two sets differ in at least as many tokens as their sketches in bits.

    The halves of a sketch of twice the words, combined by exclusive or, are the sketch.
    """
    bits = np.bincount((mixed(tokens) >> np.uint64(40)).astype(np.int64) % (64 * words), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def _entries(size: int, percent: int, common):
    """The first tokens of every set, rare ones first, with their position. Of equal sets in a partition one is indexed."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        tokens_known, counts_known = (np.frombuffer(x, np.int64) for x in common.value)
        tokens_known = tokens_known.view(np.uint64)
        for b in batches:
            docs = b.column(0).to_pylist()
            tokens, owners, sizes, places, sketches = [], [], [], [], []

            def batch() -> pa.RecordBatch:
                n = list(map(len, tokens))
                sketch = np.repeat(np.stack(sketches), n, axis=0)
                return pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).astype(np.int64)), pa.array(np.repeat(owners, n).astype(np.int64)), pa.array(np.repeat(sizes, n).astype(np.int32)),
                     pa.array(np.concatenate(places).astype(np.int32)), *(pa.array(sketch[:, k].astype(np.int64)) for k in range(SKETCH_WORDS))], names=_ENTRY)

            waiting = 0
            for k, own in shingle_sets(b.column(1), size):
                if not len(own) or docs[k] is None or (key := signature(own)) in seen:
                    continue
                seen.add(key)
                rank = np.zeros(len(own), np.int64)
                if len(tokens_known):
                    at = np.minimum(np.searchsorted(tokens_known, own), len(tokens_known) - 1)
                    rank = np.where(tokens_known[at] == own, counts_known[at], 0)
                first = len(own) - -(-percent * len(own) // 100) + 1
                tokens.append(own[np.lexsort((own, rank))[:first]])
                owners.append(docs[k])
                sizes.append(len(own))
                places.append(np.arange(first))
                sketches.append(_sketch(own))
                waiting += first
                if waiting > 200_000:
                    yield batch()
                    tokens, owners, sizes, places, sketches, waiting = [], [], [], [], [], 0
            if tokens:
                yield batch()
    return index


_ENTRY = ["token", "doc", "n", "place", *(f"s{k}" for k in range(SKETCH_WORDS))]
_ENTRY_SQL = "token long, doc long, n int, place int, " + ", ".join(f"s{k} long" for k in range(SKETCH_WORDS))


def _lists(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[list[np.ndarray]]:
    """The columns of each token's rows that hold more than one row; rows arrive sorted by token."""
    rest = None
    for b in batches:
        columns = [b.column(n).to_numpy(zero_copy_only=False) for n in names]
        if rest is not None:
            columns = [np.concatenate([r, c]) for r, c in zip(rest, columns)]
        cuts = np.flatnonzero(columns[0][1:] != columns[0][:-1]) + 1
        last = cuts[-1] if len(cuts) else 0
        rest = [c[last:] for c in columns]
        edges = np.concatenate([[0], cuts])
        for k in np.flatnonzero(np.diff(edges) > 1):
            yield [c[edges[k]:edges[k + 1]] for c in columns]
    if rest is not None and len(rest[0]) > 1:
        yield rest


def _open_pairs(n: np.ndarray, place: np.ndarray, sketch: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Index pairs of one list (sorted by size) that may reach the threshold, with a lower bound of their difference.

    With sizes n and m, similarity reaches p percent when at most
    (100 - p)(n + m) / (100 + p) tokens differ. All tokens before the shared one differ.
    """
    p, q = 100 - percent, 100 + percent
    edges = list(range(0, len(n), _BLOCK)) + [len(n)]
    blocks = [(a, b, int(n[a]), int(n[b - 1]), int(place[a:b].min())) for a, b in zip(edges, edges[1:])]
    for i, (a, b, _, most, first) in enumerate(blocks):
        for c, d, least, top, other in blocks[i:]:
            if 100 * most < percent * least:
                break
            if q * (first + other) > p * (most + top):
                continue
            x, y = np.arange(a, b)[:, None], np.arange(c, d)[None, :]
            total = n[x].astype(np.int64) + n[y]
            near = (x < y) & (100 * n[x].astype(np.int64) >= percent * n[y]) & (q * (place[x].astype(np.int64) + place[y]) <= p * total)
            i_, j_ = np.nonzero(near)
            i_, j_ = i_ + a, j_ + c
            apart = np.bitwise_count((sketch[i_] ^ sketch[j_]).view(np.uint64)).sum(1, dtype=np.int64)
            keep = q * apart <= p * (n[i_].astype(np.int64) + n[j_])
            if keep.any():
                yield i_[keep], j_[keep], apart[keep]


def _first_answers(percent: int):
    """Keep the sets that have a possible partner in their list, with two partners to compare first.

    One is the partner whose shared token comes earliest, that is, which has the
    fewest tokens of its own: members of a group of near copies choose the same.
    The other is the nearest by sketch.
    """
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _grouped(_lists(batches, _ENTRY), lambda c: _chosen(c, percent)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*_ENTRY, "central", "nearest"])
    return answer


def _chosen(columns: list[np.ndarray], percent: int) -> list[np.ndarray] | None:
    doc, n, place, sketch = columns[1], columns[2], columns[3], np.stack(columns[4:4 + SKETCH_WORDS], 1)
    size = len(doc)
    order = np.lexsort((doc, place))
    rank = np.empty(size, np.int64)
    rank[order] = np.arange(size)
    central, nearest = np.full(size, size), np.full(size, np.iinfo(np.int64).max)
    for i, j, apart in _open_pairs(n, place, sketch, percent):
        for x, y in ((i, j), (j, i)):
            np.minimum.at(central, x, rank[y])
            np.minimum.at(nearest, x, apart * size + rank[y])
    live = central < size
    if not live.any():
        return None
    return [*(c[live] for c in columns), doc[order[central[live]]], doc[order[nearest[live] % size]]]


def _grouped(lists: Iterator[list[np.ndarray]], work) -> Iterator[list[np.ndarray]]:
    """Results of many lists joined into batches of moderate size."""
    held, n = [], 0
    for columns in lists:
        out = work(columns)
        if out is None:
            continue
        held.append(out)
        n += len(out[0])
        if n > 100_000:
            yield [np.concatenate(c) for c in zip(*held)]
            held, n = [], 0
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


#: How many of the set's live tokens before its own an entry names.
_EARLIER = 4


def _remaining(percent: int):
    """Possible pairs whose sets are not linked yet.

    A pair's turn is in the list of its first common token, so it is left out
    where both sets name another common token before this one.
    """
    def pairs(columns: list[np.ndarray]) -> list[np.ndarray] | None:
        doc, n, place, sketch, component, earlier = columns[1], columns[2], columns[3], np.stack(columns[4:4 + SKETCH_WORDS], 1), columns[-2], columns[-1]
        if (component == component[0]).all():
            return None
        # Missing tokens differ between both sides of a comparison.
        before = np.full((2, len(doc), _EARLIER), [[[0]], [[1]]])
        for k, tokens in enumerate(earlier):
            before[:, k, :len(tokens)] = tokens
        found = []
        for i, j, _ in _open_pairs(n, place, sketch, percent):
            apart = component[i] != component[j]
            i, j = i[apart], j[apart]
            first = ~(before[0][i][:, :, None] == before[1][j][:, None, :]).any((1, 2))
            found.append((doc[i[first]], doc[j[first]]))
        return [np.concatenate(c) for c in zip(*found)] if found else None

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in _grouped(_lists(batches, [*_ENTRY, "component", "earlier"]), pairs):
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
    return answer


def _filter(rows: DataFrame, id_col: str, ids: DataFrame):
    """``rows`` with the slot of their id, and a function that keeps those of a batch that may belong to one of ``ids``.

    The filter has a fixed size and goes to every task, so other rows need not move.
    """
    wanted = rows.sparkSession.sparkContext.broadcast(_marked(ids))

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        marks, slot = np.frombuffer(wanted.value, np.uint64), batch.column("slot").to_numpy()
        return batch.filter(pa.array((marks[slot >> 6] >> (slot & 63).astype(np.uint64) & np.uint64(1)).astype(bool)))

    return rows.withColumn("slot", _slot(id_col)), keep


def _fine_sketches(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    """Sketches fine enough for the size of each set."""
    fine = [_sketch(s, 1 << max(0, (len(s) // 32).bit_length())).astype(np.int64) for s in sets]
    return pa.RecordBatch.from_arrays([ids, pa.array(map(len, sets), pa.int64()), pa.array(fine, pa.list_(pa.int64()))], names=["id", "n", "sketch"])


def _whole_sets(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "tokens"])


def _per_set(size: int, keep, batch):
    """``batch`` of the sets of all documents that ``keep`` lets through."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in map(keep, batches):
            held, first, n = [], 0, 0
            for k, own in shingle_sets(b.column("text"), size):
                held.append(own)
                n += len(own)
                if n > 1 << 18 or k == b.num_rows - 1:
                    yield batch(b.column("doc_id").slice(first, len(held)), held)
                    held, first, n = [], k + 1, 0
    return sets


def _slot(column: str, bits: int = 1 << 26):
    return F.pmod(F.xxhash64(column), F.lit(bits))


def _marked(ids: DataFrame, bits: int = 1 << 26) -> bytes:
    """A bit per slot that an id falls into."""
    words = ids.select(_slot("id").alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("mark")).toArrow()
    out = np.zeros(bits // 64, np.int64)
    out[words.column("word").to_numpy()] = words.column("mark").to_numpy()
    return out.tobytes()


def _linked(percent: int):
    """Compare each set with the one its group starts with."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, mine = None, None
        for batch in batches:
            a_out, b_out = [], []
            for a, b, tokens in zip(*(batch.column(n) for n in ("a", "b", "tokens"))):
                own = np.frombuffer(tokens.as_buffer(), np.uint64)
                if not b.is_valid:
                    held, mine = a.as_py(), own.copy()
                    continue
                assert held == a.as_py()
                both = len(np.intersect1d(mine, own, assume_unique=True))
                if 100 * both >= percent * (len(mine) + len(own) - both):
                    a_out.append(held)
                    b_out.append(b.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(a_out, pa.int64()), pa.array(b_out, pa.int64())], names=["a", "b"])
    return compare


def _possible(percent: int):
    """Whether the sketches of both sides leave the threshold within reach; the finer one is folded to the other's size."""
    def folded(x, y):
        half = F.size(y).cast("int")
        return F.when(F.size(x) > half, F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))).otherwise(x)
    x, y = F.col("sketch_a"), F.col("sketch_b")
    apart = F.aggregate(F.zip_with(folded(x, y), folded(y, x), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda n, k: n + F.coalesce(k, F.lit(0)))
    return apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)


def _verified(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``a, b``) whose whole sets reach the threshold.

    Only pairs that their sketches allow are compared, on sets made anew from
    the texts. ``a``'s set is sent once to each of the up to 16 groups that its
    partners are dealt into.
    """
    side = lambda c: sketches.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    likely = pairs.distinct().join(side("a"), "a").join(side("b"), "b").filter(_possible(percent))
    pairs = stored(likely.select("a", "b", F.pmod(F.xxhash64("b"), F.lit(16)).alias("deal")), "set-pairs")
    slotted, keep = _filter(texts, "doc_id", pairs.select(F.explode(F.array("a", "b")).alias("id")))
    sets = slotted.mapInArrow(_per_set(size, keep, _whole_sets), "id long, tokens binary")
    heads = pairs.select(F.col("a").alias("id"), "a", "deal", F.lit(None).cast("long").alias("b")).distinct()
    members = heads.unionByName(pairs.select(F.col("b").alias("id"), "a", "deal", "b"))
    dealt = sets.join(members, "id").select("a", "deal", "b", "tokens").repartition("a", "deal").sortWithinPartitions("a", "deal", F.asc_nulls_first("b"))
    return stored(dealt.mapInArrow(_linked(percent), "a long, b long"), "set-links")


def similar_documents(docs: DataFrame, size: int = 3, percent: int = 90, text_col: str = "text", id_col: str = "doc_id", max_common: int = 500_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row: documents are linked when their shingle sets' Jaccard similarity is ``percent`` or more.

    ``component_id`` is the smallest id reachable by links. Null counts as
    empty; an empty set is linked with nothing. Rows that repeat an id are one
    document as far as links go. Every link counts, however large its group.
    ``max_common`` bounds the table of common shingles, which only sets the
    order of tokens and never the result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(_signatures(size), "doc_id long, n long, k1 long, k2 long"), "set-signatures")
    key = ["n", "k1", "k2"]
    same = signed.filter("n > 0").groupBy(key).agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).filter("rows > 1").drop("rows")
    named = stored(signed.join(same, key, "left").select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")), "set-classes")
    counted = texts.mapInArrow(_common(size), "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(max_common)
    with text_batches(docs.sparkSession):
        common = counted.toArrow()
    tokens, counts = (common.column(n).to_numpy() for n in ("token", "n"))
    order = np.argsort(tokens.astype(np.int64).view(np.uint64))
    table = docs.sparkSession.sparkContext.broadcast(tuple(x[order].astype(np.int64).tobytes() for x in (tokens, counts)))

    entries = texts.mapInArrow(_entries(size, percent, table), _ENTRY_SQL).repartition("token").sortWithinPartitions("token", "n", "doc")
    live = stored(entries.mapInArrow(_first_answers(percent), f"{_ENTRY_SQL}, central long, nearest long"), "live-entries")
    near, keep = _filter(texts, "doc_id", live.select(F.col("doc").alias("id")))
    sketches = stored(near.mapInArrow(_per_set(size, keep, _fine_sketches), "id long, n long, sketch array<long>"), "set-sketches")
    ordered = lambda c: live.select(F.least("doc", c).alias("a"), F.greatest("doc", c).alias("b")).filter("a <> b")
    edges = _verified(ordered("central").unionByName(ordered("nearest")), sketches, texts, size, percent)
    # Copies of a set in several partitions: one edge each to the first of them.
    copies = named.filter("first <> doc_id").join(live.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi")
    edges = edges.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    linked = components(edges)

    labelled = live.join(linked, live["doc"] == linked["id"], "left").select(*_ENTRY, F.coalesce("component", "doc").alias("component"))
    earlier = F.collect_list("token").over(Window.partitionBy("doc").orderBy("place").rowsBetween(-_EARLIER, -1))
    lists = labelled.withColumn("earlier", earlier).repartition("token").sortWithinPartitions("token", "n", "doc")
    more = _verified(lists.mapInArrow(_remaining(percent), "a long, b long"), sketches, texts, size, percent)
    if not more.isEmpty():
        linked = components(edges.unionByName(more))
    smallest = F.coalesce("component", "first")
    return named.join(linked, named["first"] == linked["id"], "left").select("doc_id", F.col("n").alias("n_shingles"), smallest.alias("component_id"))


def one_of_each(docs: DataFrame, size: int = 3, percent: int = 90, text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each component, whether ids repeat or are missing. Null and empty texts all stay."""
    return without(docs, lambda rows: similar_documents(rows, size, percent, text_col, ROW).filter("component_id <> doc_id"), "numbered-sets")
