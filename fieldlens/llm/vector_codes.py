"""Short codes for vectors: each part of a vector becomes the nearest entry of a codebook.

The parts live with their entry: a partition holds all parts of some (position, entry, salt)
cells, so it sums its members where they lie.  After each round only parts that change entry
move to another partition; the others stay in place.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.session import scratch_path

#: Most vectors of one entry that share a cell, on average.
CELL = 8192
#: Rows compared with a codebook at once.
_CHUNK = 4096
#: Whole numbers beyond this could overflow a sum of squares.
_LARGEST = 1 << 28


def finite_vectors(vectors: DataFrame, vector_col: str) -> Column:
    """True for vectors whose components are all finite numbers."""
    return F.coalesce(F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))), F.lit(False))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each row of ``parts`` and its squared distance.

    Of equally near entries the first counts.
    """
    found, least = np.zeros(len(parts), np.int16), np.zeros(len(parts), np.int64)
    for a in range(0, len(parts), _CHUNK):
        part = parts[a:a + _CHUNK].astype(np.int64)
        distance = np.zeros((len(part), len(entries)), np.int64)
        for j in range(part.shape[1]):
            distance += (part[:, j, None] - entries[None, :, j]) ** 2
        best = distance.argmin(1)
        found[a:a + _CHUNK], least[a:a + _CHUNK] = best, distance[np.arange(len(part)), best]
    return found, least


class Members:
    """Parts of vectors, column by column: row number, position, entry and whole numbers."""

    def __init__(self, row: np.ndarray, position: np.ndarray, entry: np.ndarray, part: np.ndarray):
        self.row, self.position, self.entry, self.part = row, position, entry, part

    def __len__(self) -> int:
        return len(self.row)

    def take(self, chosen: np.ndarray) -> Members:
        return Members(self.row[chosen], self.position[chosen], self.entry[chosen], self.part[chosen])

    def assign(self, codebooks: np.ndarray) -> tuple[Members, np.ndarray]:
        """The same parts with their nearest entries, and the squared distances."""
        entry, distance = np.zeros(len(self), np.int16), np.zeros(len(self), np.int64)
        for p in np.unique(self.position):
            own = np.flatnonzero(self.position == p)
            entry[own], distance[own] = nearest(self.part[own], codebooks[p])
        return Members(self.row, self.position, entry, self.part), distance

    def dealt(self, entries: int, salts: int, partitions: int) -> Iterator[tuple[int, Members]]:
        """The parts by the partition that owns their cell."""
        cell = (self.position.astype(np.int64) * entries + self.entry) * salts + self.row % salts
        owner = cell % partitions
        order = np.argsort(owner, kind="stable")
        targets, starts = np.unique(owner[order], return_index=True)
        ends = np.append(starts, len(order))[1:]
        for target, a, b in zip(targets.tolist(), starts, ends, strict=True):
            yield target, self.take(order[a:b])


def _sums(blocks: Iterator[tuple[int, Members]], shape: tuple[int, int, int]) -> Iterator[np.ndarray]:
    """Count and sum of the members of each entry, one array for a partition."""
    total = np.zeros((*shape[:2], shape[2] + 1), np.int64)
    for _, m in blocks:
        np.add.at(total, (m.position, m.entry), np.column_stack([np.ones(len(m), np.int64), m.part]))
    yield total


def _cut(batches: Iterator[pa.RecordBatch], parts: int, deal: Callable) -> Iterator[pa.RecordBatch]:
    """Vectors cut into parts and packed by the partition that owns them."""
    for batch in batches:
        whole = np.floor(batch.column(1).flatten().to_numpy(zero_copy_only=False) * 256)
        if len(whole) and np.abs(whole).max() > _LARGEST:
            raise OverflowError("vector components must stay below 2 ** 20")
        rows = batch.column(0).to_numpy()
        dealt = list(deal(Members(
            np.repeat(rows, parts), np.tile(np.arange(parts, dtype=np.int16), len(rows)),
            np.zeros(len(rows) * parts, np.int16), whole.astype(np.int32).reshape(len(rows) * parts, -1))))
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in dealt], pa.int64()), pa.array(
            [pickle.dumps(m) for _, m in dealt], pa.binary())], names=["owner", "members"])


def _migrated(members: RDD, codebooks: np.ndarray, salts: int, partitions: int) -> tuple[RDD, RDD]:
    """The parts with their new entries, each in the partition that owns its cell.

    Also returns the cached step between, for the caller to drop later.
    """

    def split(blocks: Iterator[tuple[int, Members]]) -> Iterator[tuple[int, Members, bool]]:
        for owner, m in blocks:
            now = m.assign(codebooks)[0]
            moves = now.entry != m.entry
            yield owner, now.take(~moves), False
            for target, gone in now.take(moves).dealt(codebooks.shape[1], salts, partitions):
                yield target, gone, True

    both = members.mapPartitions(split, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    resident = both.filter(lambda x: not x[2]).mapPartitions(lambda it: ((k, m) for k, m, _ in it), True)
    moved = both.filter(lambda x: x[2]).map(lambda x: x[:2]).partitionBy(partitions, int)
    # Both sides are dealt out alike, so only ``moved`` travels.
    return resident.union(moved), both


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column(0):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in pickle.loads(packed.as_py())], names=["row", "position", "entry", "distance"])


def compress_vectors(vectors: DataFrame, id_col: str, vector_col: str, parts: int = 16, entries: int = 64,
                     rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array ``[part, entry, component]``.

    Components count in steps of 1/256, rounded down.  Each part's codebook starts as that
    part of the ``entries`` first vectors by id (null ids last).  In each of ``rounds`` rounds
    every part joins its nearest entry, and each entry becomes the mean of its parts, rounded
    down; an entry without parts stays as it is.

    The DataFrame has the columns of ``vectors`` but for the vector, ``code`` (the entry of
    each part) and ``error`` (the squared distance, summed over the parts).  Vectors that are
    null or hold a null or an infinite component are left out; rows that repeat are coded
    each for itself.  Vectors whose length is not the same multiple of ``parts`` raise an error.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    row, vector = (f"_{name}_{uuid.uuid4().hex[:8]}" for name in ("row", "vector"))
    vectors.where(finite_vectors(vectors, vector_col)).withColumns({
        row: F.monotonically_increasing_id(), vector: F.col(vector_col).cast("array<double>")}).drop(
        vector_col).write.parquet(path)
    kept = spark.read.parquet(path)
    count, shortest, longest = kept.agg(F.count("*"), F.min(F.size(vector)), F.max(F.size(vector))).first()
    if not count:
        return kept.drop(row, vector).withColumns({
            "code": F.array().cast("array<int>"), "error": F.lit(0).cast("long")}), np.zeros((parts, 0, 0), np.int64)
    if shortest != longest or not longest or longest % parts:
        raise ValueError(f"vectors of {shortest} to {longest} components can't be cut into {parts} equal parts")
    first = kept.orderBy(F.col(id_col).asc_nulls_last(), vector).select(vector).limit(entries).collect()
    codebooks = np.floor(np.array([r[0] for r in first]) * 256).astype(np.int64).reshape(
        len(first), parts, -1).transpose(1, 0, 2)
    shape, salts = codebooks.shape, -(-count // (CELL * len(first)))
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)

    start = codebooks
    members = kept.select(row, vector).mapInArrow(
        lambda batches: _cut(batches, parts, lambda found: found.assign(start)[0].dealt(shape[1], salts, partitions)),
        "owner long, members binary").rdd.map(lambda r: (r[0], pickle.loads(r[1]))).partitionBy(partitions, int)
    held = []
    for turn in range(rounds):
        if turn:
            members, between = _migrated(members, codebooks, salts, partitions)
            held.append(between)
        held.append(members.persist(StorageLevel.MEMORY_AND_DISK))
        total = members.mapPartitions(lambda blocks: _sums(blocks, shape)).treeReduce(np.add)
        codebooks = np.where(total[..., :1] > 0, total[..., 1:] // np.maximum(total[..., :1], 1), codebooks)

    def code(blocks: Iterator[tuple[int, Members]], final: np.ndarray = codebooks) -> Iterator[tuple[bytes]]:
        for _, m in blocks:
            found, distance = m.assign(final)
            yield (pickle.dumps((found.row, found.position.astype(np.int32), found.entry.astype(np.int32), distance)),)

    codes_path = scratch_path(spark, "vector-codes")
    spark.createDataFrame(members.mapPartitions(code), "packed binary").mapInArrow(
        _unpacked, "row long, position int, entry int, distance long").write.parquet(codes_path)
    for step in held:
        step.unpersist()
    codes = spark.read.parquet(codes_path).groupBy(F.col("row").alias(row)).agg(
        F.sort_array(F.collect_list(F.struct("position", "entry")))["entry"].alias("code"),
        F.sum("distance").alias("error"))
    return kept.drop(vector).join(codes, row).drop(row), codebooks
