"""Packing of documents into training sequences of a fixed length by a grouping genetic algorithm.

Documents are cut only where they exceed a sequence. Pieces are dealt evenly
into districts that one task can hold. Each district starts from best-fit
decreasing; where that leaves more sequences than its tokens need, several
islands evolve the district's packing: a crossover injects whole well-filled
sequences of one parent into the other, removes the sequences that now hold
duplicates, and best-fits the displaced pieces. Between epochs every island
sends its elite to the next. Sequences that stay poorly filled are opened again
and dealt into new districts, as long as that saves sequences.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.llm.storage import stored
from pkgledger.llm.tokens import encoded, tokenizer_json

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("ids", pa.binary())])
_PLACED = "key long, length long, district long, island int, excess long, bin long, place long"


def _cut(vocabulary, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            docs = b.column(0).to_pylist()
            for at, ids, sizes in encoded(b.column(1), vocabulary.value, end_id):
                rows, first, ids = [], 0, ids.astype("<u4")
                for doc, size in zip(docs[at:at + len(sizes)], sizes.tolist()):
                    for piece, start in enumerate(range(0, size, capacity)):
                        data = ids[first + start:first + min(size, start + capacity)].tobytes()
                        rows.append((doc, piece, start, len(data) // 4, zlib.crc32(data), data))
                    first += size
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)
    return cut


def token_pieces(docs: DataFrame, capacity: int = 4096, end_id: int = 1, text_col: str = "text", id_col: str = "doc_id",
                 tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document with ``end_id`` behind them, in pieces of ``capacity``; only the last may be shorter.

    Returns ``key`` (unique), ``doc_id, piece, start, length, ids_crc32, ids``
    (little-endian unsigned 32-bit). A null text counts as empty and has its end id.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    pieces = rows.mapInArrow(_cut(vocabulary, capacity, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    return stored(pieces.select(F.monotonically_increasing_id().alias("key"), "*"), "token-pieces")


class Packing:
    """Sequences as lists of item numbers, with the sequences that have room kept by their free space."""

    def __init__(self, lengths: list[int], capacity: int, bins: list[list[int]] = ()):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0
        for items in bins:
            self._open(items, capacity - sum(lengths[i] for i in items))

    def _open(self, items: list[int], room: int) -> None:
        self.bins.append(items)
        self._offer(len(self.bins) - 1, room)

    def _offer(self, b: int, room: int) -> None:
        self.by_room[room].append(b)
        self.rooms |= 1 << room

    def best_fit(self, items: list[int]) -> Packing:
        """Put each item where it leaves the least room, in the given order."""
        for i in items:
            size = self.lengths[i]
            if fitting := self.rooms >> size:
                room = size + (fitting & -fitting).bit_length() - 1
                b = self.by_room[room].pop()
                if not self.by_room[room]:
                    self.rooms ^= 1 << room
                self.bins[b].append(i)
                self._offer(b, room - size)
            else:
                self._open([i], self.capacity - size)
        return self

    def fitness(self) -> tuple[int, int]:
        """Fewer sequences first; among equals the one that gathers its free space in few of them."""
        return -len(self.bins), sum(room * room * len(b) for room, b in enumerate(self.by_room))


def fewest(lengths: list[int], capacity: int) -> int:
    return -(-sum(lengths) // capacity)


def decreasing(items: list[int], lengths: list[int]) -> list[int]:
    return sorted(items, key=lengths.__getitem__, reverse=True)


def crossed(receiver: Packing, giver: Packing, rng: random.Random) -> Packing:
    """A child of ``receiver`` that takes a share of the giver's well-filled sequences whole."""
    lengths, capacity = receiver.lengths, receiver.capacity
    filled = [b for b in giver.bins if sum(lengths[i] for i in b) >= 0.999 * capacity]
    taken = rng.sample(filled, rng.randint(1, max(1, len(filled) // 2))) if filled else []
    inside = {i for b in taken for i in b}
    stay, displaced = [], []
    for b in receiver.bins:
        if inside.isdisjoint(b):
            stay.append(list(b))
        else:
            displaced += [i for i in b if i not in inside]
    # The emptiest sequence gives up its items too: only then can a sequence disappear.
    stay.sort(key=lambda b: sum(lengths[i] for i in b))
    displaced += stay.pop(0) if stay else []
    return Packing(lengths, capacity, [list(b) for b in taken] + stay).best_fit(decreasing(displaced, lengths))


def evolved(population: list[Packing], generations: int, rng: random.Random) -> Packing:
    best = max(population, key=Packing.fitness)
    goal = fewest(best.lengths, best.capacity)
    for _ in range(generations):
        if len(best.bins) <= goal:
            break
        a, b = rng.sample(population, 2)
        child = crossed(a, b, rng)
        worst = min(range(len(population)), key=lambda k: population[k].fitness())
        if child.fitness() > population[worst].fitness():
            population[worst] = child
            best = max(best, child, key=Packing.fitness)
    return best


def _table(group: pa.Table, packing: Packing, island: int) -> pa.Table:
    n = group.num_rows
    bins, places = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for b, items in enumerate(packing.bins):
        at = 0
        for i in items:
            bins[i], places[i] = b, at
            at += packing.lengths[i]
    excess = len(packing.bins) - fewest(packing.lengths, packing.capacity)
    same = lambda v, t: pa.array(np.full(n, v), t)
    return pa.table([group["key"], group["length"], group["district"], same(island, pa.int32()), same(excess, pa.int64()), pa.array(bins), pa.array(places)],
                    names=["key", "length", "district", "island", "excess", "bin", "place"])


def _settle(capacity: int):
    def settle(group: pa.Table) -> pa.Table:
        group = group.sort_by("key")
        lengths = group["length"].to_pylist()
        return _table(group, Packing(lengths, capacity).best_fit(decreasing(range(len(lengths)), lengths)), 0)
    return settle


def _evolve(capacity: int, generations: int, epoch: int, population: int = 6):
    def evolve(group: pa.Table) -> pa.Table:
        """Own and guest elites arrive as rows of the same items, told apart by ``origin``."""
        island, district = group["island"][0].as_py(), group["district"][0].as_py()
        rng = random.Random(f"{district} {island} {epoch}")
        elites = []
        for origin in sorted(set(group["origin"].to_pylist())):
            own = group.filter(pa.compute.equal(group["origin"], origin)).sort_by("key")
            lengths, bins = own["length"].to_pylist(), {}
            for i, b in enumerate(own["bin"].to_pylist()):
                bins.setdefault(b, []).append(i)
            elites.append(Packing(lengths, capacity, list(bins.values())))
        people = list(elites)
        while len(people) < population:
            # Newcomers: near-decreasing orders, so that parents differ.
            order = sorted(range(len(lengths)), key=lambda i: -lengths[i] * rng.uniform(0.7, 1))
            people.append(Packing(lengths, capacity).best_fit(order))
        return _table(own, evolved(people, generations, rng), island)
    return evolve


def _packed_once(pieces: DataFrame, districts: int, capacity: int, islands: int, epochs: int, generations: int, level: int) -> DataFrame:
    dealt = pieces.select("key", "length", F.pmod(F.xxhash64("key", F.lit(level)), F.lit(districts)).alias("district"))
    first = stored(dealt.groupBy("district").applyInArrow(_settle(capacity), _PLACED), "packing")
    open_, done = first.filter("excess > 0"), first.filter("excess = 0")
    if open_.isEmpty():
        return first
    state = open_.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1)))).withColumn("origin", F.col("island"))
    for epoch in range(epochs):
        grown = stored(state.groupBy("district", "island").applyInArrow(_evolve(capacity, generations, epoch), _PLACED), "packing")
        home = grown.withColumn("origin", F.col("island"))
        state = home.unionByName(home.withColumn("island", F.pmod(F.col("island") + 1, F.lit(islands))))
    best = grown.groupBy("district").agg(F.min(F.struct("excess", "island"))["island"].alias("island"))
    return done.unionByName(grown.join(best, ["district", "island"], "left_semi"))


def _number(level: int):
    """Level, district and sequence in one number: unique for 2**32 districts of 2**24 sequences."""
    return F.lit(level << 56).cast("long") + F.shiftleft("district", 24) + F.col("bin")


def packed(pieces: DataFrame, capacity: int = 4096, district_rows: int = 50_000, islands: int = 3, epochs: int = 2,
           generations: int = 12) -> DataFrame:
    """``key, sequence_id, offset`` for every piece of ``pieces`` (``key``, ``length`` up to ``capacity``).

    Every piece is in one sequence, and a sequence's pieces follow each other
    without gaps from 0. Without pieces the result is empty. No task packs many
    more than ``district_rows`` pieces at once, however poorly they fit together;
    packing ends when dealing the rest anew saves less than a sequence per district.
    """
    waiting, level, found = pieces.filter(F.col("length") < capacity).select("key", "length"), 0, []
    whole = pieces.filter(F.col("length") >= capacity).select("key", (-1 - F.col("key")).alias("id"), F.lit(0).cast("long").alias("place"))
    rows, sequences = waiting.count(), None
    while rows:
        districts = -(-rows // district_rows)
        placed = _packed_once(waiting, districts, capacity, islands, epochs, generations, level)
        named = placed.select("key", "length", _number(level).alias("id"), "place")
        # Every sequence has one piece at 0.
        saved = districts if sequences is None else sequences - named.filter("place = 0").count()
        if saved <= 0:
            found.append(waiting.select("key", "id", "place"))
            break
        if districts == 1 or saved < districts:
            found.append(named.drop("length"))
            break
        loose = named.groupBy("id").agg(F.sum("length").alias("filled")).filter(F.col("filled") < 0.97 * capacity).select("id")
        found.append(named.join(loose, "id", "left_anti").select("key", "id", "place"))
        waiting = stored(named.join(loose, "id", "left_semi").select("key", "length", "id", "place"), "packing")
        rows, sequences = waiting.agg(F.count("*"), F.count_if(F.col("place") == 0)).first()
        level += 1
    for part in found:
        whole = whole.unionByName(part)
    return whole.select("key", F.col("id").alias("sequence_id"), F.col("place").alias("offset"))


def packed_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 1, text_col: str = "text", id_col: str = "doc_id",
                     tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids``.
    Rows that repeat a document id are packed one by one; columns other than
    the id and the text are ignored.
    """
    pieces = token_pieces(docs, capacity, end_id, text_col, id_col, tokenizer)
    return pieces.join(packed(pieces, capacity), "key").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids")
