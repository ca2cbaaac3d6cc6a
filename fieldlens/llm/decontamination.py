"""Finds passages of benchmark items inside documents.

Every benchmark item is compared with document windows of its own length.  SimHash
fingerprints (Charikar 2002) of item and window differ in few bits if most of their
words agree.  An index over ``RADIUS + 1`` blocks of the fingerprint finds all items
within ``RADIUS`` bits, since two such fingerprints agree in at least one block.  The
weighted similarity of five-word shingles then decides.  Windows without any shingle of
the benchmark have similarity zero, so no fingerprints are made for them.  A document
shorter than an item is one window, compared with every longer item that shares a shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.arrays import FOLDED, Texts, mix, shingles, slices, words

SHINGLE = 5
#: Of 1,500 passages cut at their end to a similarity of 0.8, a radius of 11 bits missed 37,
#: 13 bits missed 3 and 15 bits none.
RADIUS = 15
#: Benchmark text held by one executor at a time; a larger benchmark takes more scans.
BLOCK_BYTES = 4 << 20
_BITS = np.linspace(0, 64, RADIUS + 2).astype(int)
_FILTER = 1 << 22


def _running_bits(hashes: np.ndarray) -> np.ndarray:
    """Running sums over words of their 64 hash bits, as votes of -1 and 1."""
    bits = np.unpackbits(mix(hashes).view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits.astype(np.int8) * 2 - 1, axis=0, dtype=np.int32, out=sums[1:])
    return sums


def _fingerprints(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    votes = sums[starts + length] - sums[starts] > 0
    return np.packbits(votes, axis=1).view(np.uint64).ravel()


class HammingIndex:
    """Finds all stored 64-bit fingerprints within ``RADIUS`` bits of a query."""

    def __init__(self, prints: np.ndarray):
        self.prints, self.blocks = prints, []
        for low, high in zip(_BITS[:-1], _BITS[1:], strict=True):
            values = self._values(prints, low, high)
            order = np.argsort(values, kind="stable")
            edges = np.searchsorted(values[order], np.arange((1 << (high - low)) + 1))
            self.blocks.append((low, high, order, edges))

    @staticmethod
    def _values(prints: np.ndarray, low: int, high: int) -> np.ndarray:
        return ((prints >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)).astype(np.int64)

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of indexes ``(query, stored)``, each once."""
        pairs = [np.zeros(0, np.int64)]
        for low, high, order, edges in self.blocks:
            values = self._values(queries, low, high)
            counts = edges[values + 1] - edges[values]
            for a, b in _runs(counts):
                n = counts[a:b]
                query = np.repeat(np.arange(a, b), n)
                within = np.arange(len(query)) - np.repeat(np.cumsum(n) - n, n)
                stored = order[np.repeat(edges[values[a:b]], n) + within]
                close = np.bitwise_count(queries[query] ^ self.prints[stored]) <= RADIUS
                pairs.append(query[close] * len(self.prints) + stored[close])
        found = np.unique(np.concatenate(pairs))
        return found // len(self.prints), found % len(self.prints)


def _runs(counts: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cuts the queries so that a run has about ``most`` candidates."""
    sums, a = np.cumsum(counts), 0
    while a < len(counts):
        done = sums[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(sums, done + most, "right")))
        yield a, b
        a = b


class Benchmark:
    """One block of benchmark items, ready for comparison."""

    def __init__(self, table: pa.Table):
        self.shingles: list[dict[int, float]] = []
        self.ids: list = []
        lengths, prints, counts = [], [], {}
        ids = table.column(0).to_pylist()
        for first, texts in slices(table.column(1).combine_chunks()):
            found = words(texts, FOLDED)
            keys, at = shingles(found, SHINGLE)
            sizes = np.bincount(found.rows, minlength=len(texts))
            sums = _running_bits(found.hashes)
            begin = np.cumsum(sizes) - sizes
            for row in np.flatnonzero(sizes >= SHINGLE):
                own = set(keys[found.rows[at] == row].tolist())
                self.ids.append(ids[first + row])
                self.shingles.append(own)
                lengths.append(int(sizes[row]))
                prints.append(_fingerprints(sums, begin[row:row + 1], int(sizes[row]))[0])
                for key in own:
                    counts[key] = counts.get(key, 0) + 1
        # Phrases that many items share, such as instructions, weigh less.
        n = max(len(self.ids), 2)
        self.weights = {k: 2 - float(np.log(c) / np.log(n)) for k, c in counts.items()}
        self.totals = [sum(self.weights[k] for k in own) for own in self.shingles]
        self.known = np.sort(np.fromiter(counts, np.uint64, len(counts)))
        self.maybe = np.zeros(_FILTER, bool)
        self.maybe[self._cells(self.known)] = True
        lengths, prints = np.array(lengths, int), np.array(prints, np.uint64)
        self.lengths = lengths
        # The items of every shingle, sorted by shingle.
        held = np.fromiter((k for own in self.shingles for k in own), np.uint64)
        order = np.argsort(held, kind="stable")
        self.held = held[order]
        self.holders = np.repeat(np.arange(len(lengths)), [len(own) for own in self.shingles])[order]
        self.by_length = {int(size): (np.flatnonzero(lengths == size),
                                      HammingIndex(prints[lengths == size]))
                          for size in np.unique(lengths)}

    @staticmethod
    def _cells(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(42)).view(np.int64)

    def anchors(self, keys: np.ndarray) -> np.ndarray:
        """Indexes of the keys that some item has."""
        at = np.flatnonzero(self.maybe[self._cells(keys)])
        place = np.minimum(np.searchsorted(self.known, keys[at]), max(len(self.known) - 1, 0))
        return at[self.known[place] == keys[at]] if len(self.known) else at[:0]

    def similarity(self, item: int, window: list[int]) -> float:
        own, other = self.shingles[item], set(window)
        common = sum(self.weights[k] for k in own & other)
        total = self.totals[item] + sum(self.weights.get(k, 2.0) for k in other)
        return common / (total - common)

    def longer_items(self, text: np.ndarray, size: int) -> Iterator[tuple[int, float]]:
        """Similarity of a whole text of ``size`` words with the longer items that share a shingle."""
        own = np.unique(text)
        weights = np.array([self.weights.get(k, 2.0) for k in own.tolist()])
        low, high = np.searchsorted(self.held, own), np.searchsorted(self.held, own, "right")
        holders = np.concatenate([self.holders[a:b] for a, b in zip(low, high, strict=True)])
        longer = self.lengths[holders] > size
        items, at = np.unique(holders[longer], return_inverse=True)
        common = np.bincount(at, np.repeat(weights, high - low)[longer], len(items))
        for item, shared in zip(items.tolist(), common.tolist(), strict=True):
            yield item, shared / (self.totals[item] + float(weights.sum()) - shared)

    def matches(self, texts: Texts, threshold: float) -> list[tuple[int, int, float]]:
        """Best similarity of every ``(row, item)`` at or above ``threshold``."""
        found = words(texts, FOLDED)
        keys, at = shingles(found, SHINGLE)
        hits = at[self.anchors(keys)]
        if not len(hits):
            return []
        # Only words that share a window with a hit need running sums.
        reach = max(self.by_length)
        edges = np.searchsorted(found.rows, np.arange(len(texts) + 1))
        owner = found.rows[hits]
        near = np.zeros(len(found.rows) + 1, np.int64)
        np.add.at(near, np.maximum(hits - reach, edges[owner]), 1)
        np.add.at(near, np.minimum(hits + reach, edges[owner + 1]), -1)
        near = np.flatnonzero(np.cumsum(near[:-1]) > 0)
        sums = _running_bits(found.hashes[near])
        marks = np.zeros(len(near) + 1, np.int64)
        marks[np.searchsorted(near, hits) + 1] = 1
        marks = np.cumsum(marks)
        rows = found.rows[near]
        best: dict[tuple[int, int], float] = {}
        lengths = np.diff(edges)
        for row in np.unique(owner[lengths[owner] < reach]).tolist():
            a, b = np.searchsorted(at, edges[row:row + 2])
            for item, value in self.longer_items(keys[a:b], int(lengths[row])):
                if value >= threshold:
                    best[row, item] = value
        for size, (items, index) in self.by_length.items():
            starts = np.arange(max(len(near) - size + 1, 0))
            # Windows of neighbouring words of one row with at least one hit.
            whole = ((near[starts + size - 1] - near[starts] == size - 1)
                     & (rows[starts + size - 1] == rows[starts])
                     & (marks[starts + size - SHINGLE + 1] > marks[starts]))
            starts = starts[whole]
            query, stored = index.near(_fingerprints(sums, starts, size))
            for start, item in zip(starts[query].tolist(), items[stored].tolist(), strict=True):
                pair = int(rows[start]), item
                if best.get(pair, 0) < 1:
                    first = int(np.searchsorted(at, near[start]))
                    value = self.similarity(item, keys[first:first + size - SHINGLE + 1].tolist())
                    if value >= max(threshold, best.get(pair, 0)):
                        best[pair] = value
        return [(row, item, value) for (row, item), value in best.items()]


def _held_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Broadcast]:
    """The benchmark as broadcast tables of about ``BLOCK_BYTES``, which bounds each of them."""
    items = benchmark.select(F.col(item_col).alias("_item"), F.col(text_col).alias("_text"))
    size = items.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("_item", "_text"), F.lit(blocks)) == block)
        yield benchmark.sparkSession.sparkContext.broadcast(part.toArrow())


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                 threshold: float = 0.8) -> DataFrame:
    """Rows ``(id, item, similarity)`` for every document that holds a benchmark item.

    Words are compared without case and punctuation.  Null or empty documents match
    nothing, and neither do items of fewer than five words, which any text may hold by
    chance.  Repeated documents or items give repeated matches.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type, item_type = rows.schema["_id"].dataType, benchmark.schema[item_col].dataType
    schema = (f"{id_col} {id_type.simpleString()}, {item_col} {item_type.simpleString()}, "
              "similarity double")
    names = [id_col, item_col, "similarity"]

    def scan(held):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Benchmark(held.value)
            for batch in batches:
                for first, texts in slices(batch.column(1)):
                    found = items.matches(texts, threshold) if items.ids else []
                    if found:
                        row, item, value = zip(*found, strict=True)
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(pa.array(np.array(row) + first)),
                            pa.array([items.ids[i] for i in item], held.value.schema[0].type),
                            pa.array(value)], names=names)
        return rows.mapInArrow(run, schema)

    return reduce(DataFrame.union, map(scan, _held_blocks(benchmark, item_col, item_text_col)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` in which ``contaminated`` finds no item, with all their columns.

    Rows are filtered where they are read, so ids may be null or repeated.  Only the texts
    go to Python.
    """
    def clean(docs: DataFrame, held) -> DataFrame:
        @F.arrow_udf("boolean")
        def free(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            items = Benchmark(held.value)
            for column in columns:
                keep = np.ones(len(column), bool)
                for first, texts in slices(column):
                    for row, _, _ in items.matches(texts, threshold) if items.ids else ():
                        keep[first + row] = False
                yield pa.array(keep)
        return docs.where(free(text_col))

    return reduce(clean, _held_blocks(benchmark, item_col, item_text_col), docs)
