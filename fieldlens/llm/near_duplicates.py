"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

Two documents are near duplicates if the weighted Jaccard similarity of their
five-word shingles is at least ``threshold``; classes are the connected components of
that relation.  The steps:

1. The document frequencies of all shingles are counted in a table of fixed size.
2. Improved consistent weighted sampling (Ioffe 2010) draws ``BANDS * BAND_ROWS``
   samples of each document; two documents agree in a sample with a probability equal
   to their similarity.  Documents with the same shingles collapse to one.
3. All documents that agree in a whole band are compared by their samples.  Those that
   agree in most of them, directly or through others, form a cell.  The components of
   all cells are groups that hold the candidates.
4. Inside each group the exact similarity decides, whatever the sampling estimated.
   Groups beyond ``BLOCK`` documents are cut into blocks; representatives of what each
   block joined meet again until one block holds them.  As similarity is not transitive,
   every document of a cell that still has several classes is then compared with those
   of the other classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.llm.arrays import Texts, mix, shingles, slices, words
from fieldlens.llm.components import connected_components
from fieldlens.session import stored

SHINGLE = 5
BANDS, BAND_ROWS = 12, 3
#: Share of equal samples from which two documents of a band are linked.  Documents at
#: the similarity threshold fall below it once in a few hundred bands.
ESTIMATE = 0.6
#: Shingles share the cells of this table, so frequencies below about one in a thousand
#: documents look alike; the share depends on the length of documents, not their number.
FREQUENCY_CELLS = 1 << 18
#: Documents of a group that are compared in one task.
BLOCK = 500
#: Documents of a band whose samples are compared in one task; a sample takes two bytes.
SAMPLE_BLOCK = 4096

_random = np.random.default_rng(20100613)
_VARIATES = 1 << 16
_r = _random.gamma(2, 1, _VARIATES).astype(np.float32)
_log_c = np.log(_random.gamma(2, 1, _VARIATES)).astype(np.float32)
_beta = _random.random(_VARIATES, np.float32)
_per_r = 1 / _r
_SALTS = _random.integers(1 << 62, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def document_shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every row: hashes, counts, and the row of each, sorted by both.

    A text of one to four words has one shingle, the whole text.
    """
    found = words(texts)
    keys, first = shingles(found, SHINGLE)
    rows = found.rows[first]
    sizes = np.bincount(found.rows, minlength=len(texts))
    short = np.flatnonzero(sizes[found.rows] < SHINGLE)
    if len(short):
        place = short - np.searchsorted(found.rows, found.rows[short])
        whole = np.zeros(len(texts), np.uint64)
        np.add.at(whole, found.rows[short], mix(found.hashes[short] + place.astype(np.uint64)))
        own = np.unique(found.rows[short])
        at = np.searchsorted(rows, own)
        keys, rows = np.insert(keys, at, mix(whole[own])), np.insert(rows, at, own)
    edges = np.searchsorted(rows, np.arange(len(texts) + 1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        keys[a:b].sort()
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(new)
    return keys[at[:-1]], np.diff(at), rows[at[:-1]]


def _cells(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(40)).view(np.int64) & (FREQUENCY_CELLS - 1)


def document_weights(docs: DataFrame) -> np.ndarray:
    """The weight of each frequency cell: 1 for what all documents hold, 2 for the rarest.

    The range is narrow on purpose: the shingles of a large group of copies are
    frequent only because they were copied, and must still outweigh its few edits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(FREQUENCY_CELLS, np.int64), 0
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                keys, _, _ = document_shingles(texts)
                counts += np.bincount(_cells(keys), minlength=FREQUENCY_CELLS)
                n += len(texts)
        at = np.flatnonzero(counts)
        for a in range(0, len(at), 1 << 16):
            part = at[a:a + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)),
                                              pa.array(counts[part])], names=["cell", "n"])
        yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([n])],
                                         names=["cell", "n"])

    counted = docs.select("_text").mapInArrow(run, "cell int, n long")
    # At most FREQUENCY_CELLS + 1 rows reach the driver, for a corpus of any size.
    table = counted.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells, n = table["cell"].to_numpy(), table["n"].to_numpy()
    total = max(int(n[cells < 0].sum()), 2)
    share = np.full(FREQUENCY_CELLS, 1 / total)
    share[cells[cells >= 0]] = np.minimum(n[cells >= 0] / total, 1)
    rarest = max(1 / total, 1e-3)
    return (1 + np.log(np.maximum(share, rarest)) / np.log(rarest)).astype(np.float32)


def _samples(keys: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One consistent weighted sample per salt of every row that has shingles."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    lengths = np.diff(starts, append=len(rows))
    log_w = np.log(weights)
    out = np.empty((len(starts), len(_SALTS)), np.uint64)
    for i, salt in enumerate(_SALTS):
        at = ((keys * salt) >> np.uint64(48)).view(np.int64)
        r, beta = _r[at], _beta[at]
        t = np.floor(log_w * _per_r[at] + beta)
        cost = _log_c[at] - r * (t - beta + 1)
        least = np.flatnonzero(cost == np.repeat(np.minimum.reduceat(cost, starts), lengths))
        # Equal costs: the least hash wins, in every document alike.
        least = least[np.flatnonzero(np.diff(rows[least], prepend=-1))]
        out[:, i] = mix(keys[least] + t[least].astype(np.int64).view(np.uint64) * salt)
    return out


def _sign(docs: DataFrame, weights) -> DataFrame:
    """``_id``, the 128-bit fingerprint of the shingles, band keys and 16 bits of each sample.

    Texts without words give no row.
    """
    id_type = docs.schema["_id"].dataType.simpleString()
    schema = f"_id {id_type}, f1 long, f2 long, bands array<long>, samples binary"
    names = ["_id", "f1", "f2", "bands", "samples"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = weights.value
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                keys, counts, rows = document_shingles(texts)
                if not len(keys):
                    continue
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                samples = _samples(keys, counts * table[_cells(keys)], rows)
                tagged = mix(keys + counts.astype(np.uint64))
                f1 = np.add.reduceat(tagged, starts).view(np.int64)
                f2 = np.add.reduceat(mix(tagged), starts).view(np.int64)
                bands = np.zeros((len(starts), BANDS), np.uint64)
                for j in range(BAND_ROWS):
                    bands = mix(bands + samples[:, j::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
                short = np.ascontiguousarray(samples.astype(np.uint16))
                width = short.shape[1] * 2
                edges = np.arange(len(starts) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(first + rows[starts])), pa.array(f1), pa.array(f2),
                    pa.ListArray.from_arrays(pa.array(edges * BANDS), pa.array(bands.ravel().view(np.int64))),
                    pa.Array.from_buffers(pa.binary(), len(starts), [
                        None, pa.py_buffer(edges * width), pa.py_buffer(short)])], names=names)

    return docs.select("_id", "_text").mapInArrow(run, schema)


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches sorted by ``block``, cut so that no block goes on in the next, and their blocks."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        blocks = batch["block"].to_numpy()
        if rest and blocks[-1] == rest[0]["block"][0].as_py():
            rest.append(batch)
            continue
        last = int(np.searchsorted(blocks, blocks[-1]))
        done = [*rest, batch.slice(0, last)]
        if sum(map(len, done)):
            held = pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            yield held, held["block"].to_numpy()
        rest = [batch.slice(last)]
    if rest:
        held = pa.Table.from_batches(rest).combine_chunks().to_batches()[0]
        yield held, held["block"].to_numpy()


def _edges(blocks: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the end."""
    return np.append(np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])), len(blocks))


def _least(ids: pa.Array, heads: np.ndarray) -> np.ndarray:
    """For each row the row with the least id among those of the same head.

    Links to the least id are often the stars that the search for components looks for.
    """
    order = pc.sort_indices(ids).to_numpy()[::-1]
    least = np.empty(len(heads), np.int64)
    # Of rows with one head the last one written stays.
    least[heads[order]] = order
    return least[heads]


def sample_heads(samples: np.ndarray) -> np.ndarray:
    """For each row the first row that it agrees with in most samples, directly or through others."""
    heads, rest = np.arange(len(samples)), np.arange(len(samples))
    least = ESTIMATE * samples.shape[1]
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            near = np.count_nonzero(samples[rest] == samples[reached.pop()], axis=1) >= least
            if near.any():
                heads[rest[near]] = first
                reached.extend(rest[near])
                rest = rest[~near]
    return heads


def _candidate_cells(texts: DataFrame) -> DataFrame:
    """Rows ``(cell, node, head)``: documents that may be near duplicates share a cell.

    A band with more than ``SAMPLE_BLOCK`` documents is cut into parts, and every two
    parts meet.
    """
    id_type = texts.schema["rep"].dataType.simpleString()
    buckets = texts.select("rep", "samples", F.explode("bands").alias("band"))
    sizes = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.when(F.col("n") > SAMPLE_BLOCK, F.ceil(2 * F.col("n") / SAMPLE_BLOCK)).otherwise(F.lit(1))
    dealt = buckets.join(sizes, "band").withColumn("parts", parts.cast("long")).withColumn(
        "i", F.pmod(F.xxhash64("rep"), "parts")).withColumn(
        "j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where(
        "parts = 1 OR i <> j").select(
        "rep", "samples", F.xxhash64("band", F.least("i", "j"), F.greatest("i", "j")).alias("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, blocks in _whole_blocks(batches):
            samples = np.frombuffer(b"".join(batch["samples"].to_pylist()), np.uint16).reshape(len(batch), -1)
            edges = _edges(blocks)
            heads = np.concatenate([a + sample_heads(samples[a:b]) for a, b in
                                    zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)])
            at = np.flatnonzero(np.bincount(heads, minlength=len(heads))[heads] > 1)
            cells = mix(blocks[at].view(np.uint64) + mix(heads[at].astype(np.uint64)
                                                         - edges[np.searchsorted(edges, at, "right") - 1]
                                                         .astype(np.uint64)))
            ids = batch["rep"]
            yield pa.RecordBatch.from_arrays([
                pa.array(cells.view(np.int64)), ids.take(pa.array(at)), ids.take(pa.array(_least(ids, heads)[at]))],
                names=["cell", "node", "head"])

    return (dealt.repartition("block").sortWithinPartitions("block")
            .mapInArrow(run, f"cell long, node {id_type}, head {id_type}"))


def group_representatives(keys: np.ndarray, weights: np.ndarray, starts: np.ndarray,
                          threshold: float) -> np.ndarray:
    """For each document the representative of its class, by exact weighted Jaccard similarity.

    Document ``i`` has the entries from ``starts[i]`` to the next start.  One document is
    compared with all others at once; the search goes on from every document it reaches
    while any is left, so it finds the connected components of the similarity relation,
    and a group of copies takes one comparison.
    """
    n = len(starts)
    _, local, found = np.unique(keys, return_inverse=True, return_counts=True)
    ends = np.append(starts[1:], len(keys))
    totals = np.add.reduceat(weights, starts)
    central = np.add.reduceat(found[local], starts) / (ends - starts)
    dense = np.zeros(len(found), weights.dtype)
    rep = np.full(n, -1)
    for first in np.argsort(-central, kind="stable"):
        if rep[first] >= 0:
            continue
        rep[first] = first
        reached = [first]
        while reached and (rep < 0).any():
            i = reached.pop()
            own = slice(starts[i], ends[i])
            dense[local[own]] = weights[own]
            common = np.add.reduceat(np.minimum(dense[local], weights), starts)
            dense[local[own]] = 0
            near = np.flatnonzero((common >= threshold * (totals + totals[i] - common)) & (rep < 0))
            rep[near] = first
            reached.extend(near)
    return rep


def _verify(members: DataFrame, weights, threshold: float) -> DataFrame:
    """Rows ``(a, b, central)`` within each block: a document, the least id of its class, and
    whether the document represents the class.
    """
    id_type = members.schema["_id"].dataType.simpleString()

    def judge(batch: pa.RecordBatch, groups: np.ndarray) -> pa.RecordBatch:
        keys, values, rows = [], [], []
        for first, texts in slices(batch.column(1)):
            k, counts, r = document_shingles(texts)
            keys.append(k)
            values.append(counts * weights.value[_cells(k)])
            rows.append(r + first)
        keys, values, rows = map(np.concatenate, (keys, values, rows))
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        edges = _edges(groups).tolist()
        reps = np.empty(len(groups), np.int64)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            lo, hi = starts[a], starts[b] if b < len(starts) else len(keys)
            reps[a:b] = a + group_representatives(keys[lo:hi], values[lo:hi], starts[a:b] - lo,
                                                  threshold)
        ids = batch.column(0)
        return pa.RecordBatch.from_arrays([ids, ids.take(pa.array(_least(ids, reps))),
                                           pa.array(reps == np.arange(len(reps)))], names=["a", "b", "central"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, blocks in _whole_blocks(batches):
            yield judge(batch, blocks)

    return (members.select("_id", "_text", "block").repartition("block")
            .sortWithinPartitions("block").mapInArrow(run, f"a {id_type}, b {id_type}, central boolean"))


def _verified_classes(docs: DataFrame, cells: DataFrame, weights, threshold: float) -> DataFrame:
    """Rows ``(node, component)``: each candidate and the least id of its class."""
    groups = connected_components(cells.where("node <> head").select("node", "head"))
    # Only candidates are compared, so their texts are picked out once.  Candidates grow with
    # the documents: such ids are never broadcast.
    candidates = stored(docs.hint("merge").join(groups, F.col("_id") == F.col("node"), "left_semi"),
                        "candidate-texts")

    def verify(dealt: DataFrame) -> DataFrame:
        texts = candidates.hint("merge").join(dealt.select("node", "block"), F.col("_id") == F.col("node"))
        return stored(_verify(texts, weights, threshold), "near-duplicate-links")

    large, links, turn, left = None, None, 0, float("inf")
    while True:
        sizes = groups.groupBy("component").agg(F.count("*").alias("n")).where("n > 1")
        blocks = F.ceil(F.col("n") / BLOCK)
        dealt = stored(groups.join(sizes, "component").select("node", "component", blocks.alias("blocks"), F.xxhash64(
            "component", F.pmod(F.xxhash64("node", F.lit(turn)), blocks)).alias("block")), "group-blocks")
        now = verify(dealt)
        links = now if links is None else links.union(now)
        cut = dealt.where("blocks > 1")
        large = cut.select("node") if large is None else large
        if cut.isEmpty():
            break
        # What several blocks of one group have joined may belong together.
        again = cut.join(now.where("central"), F.col("node") == F.col("a"))
        groups = stored(again.select("node", "component").distinct(), "block-representatives")
        n = groups.count()
        if n > 0.9 * left:
            break
        left, turn = n, turn + 1
    classes = connected_components(links.select("a", "b"))
    if turn == 0:
        return classes
    # A document may be similar to others than the representative of their class.
    members = cells.select("cell", "node").join(large, "node").join(
        classes.withColumnRenamed("component", "class"), "node")
    split = stored(_split_cells(members), "split-cells")
    if split.isEmpty():
        return classes
    return connected_components(classes.union(verify(split).select("a", "b")))


def _split_cells(members: DataFrame) -> DataFrame:
    """Blocks ``(node, block)`` in which all documents ``(cell, node, class)`` of a cell meet
    those of its other classes.

    Cells beyond ``BLOCK`` documents are cut into parts in the order of their classes, and
    every two parts meet unless one class fills both.  A cell comes from one comparison of
    samples, so it never holds many more than ``SAMPLE_BLOCK`` documents.
    """
    cell = Window.partitionBy("cell")
    mixed = stored(members.select(
        "cell", "node", "class", F.count("*").over(cell).alias("n"), F.min("class").over(cell).alias("lo"),
        F.max("class").over(cell).alias("hi"), F.floor((F.row_number().over(cell.orderBy("class", "node")) - 1)
                                                       / (BLOCK // 2)).alias("part")).where("lo <> hi"), "mixed-cells")
    placed = mixed.where(F.col("n") > BLOCK).select("cell", "node", "class", "part")
    parts = placed.groupBy("cell", "part").agg(F.min("class").alias("lo"), F.max("class").alias("hi"))
    pairs = parts.join(parts.toDF("cell", "other", "l", "h"), "cell").where(
        (F.col("part") < F.col("other")) & (F.least("lo", "l") < F.greatest("hi", "h"))).select(
        "cell", F.xxhash64("cell", "part", "other").alias("block"),
        F.explode(F.array("part", "other")).alias("part"))
    return mixed.where(F.col("n") <= BLOCK).select("node", F.col("cell").alias("block")).union(
        placed.join(pairs, ["cell", "part"]).select("node", "block"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           threshold: float = 0.8) -> DataFrame:
    """One row per document: its id and ``class_id``, the least id of its class.

    Documents without a near duplicate, and null or wordless texts, are classes of
    their own.  Equal texts always share a class, as do rows that repeat an id and its
    text.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    weights = spark.sparkContext.broadcast(document_weights(docs))
    signed = stored(_sign(docs, weights), "shingle-samples")
    texts = stored(signed.groupBy("f1", "f2").agg(
        F.min("_id").alias("rep"), F.first("bands").alias("bands"), F.first("samples").alias("samples")),
        "distinct-texts")
    classes = _verified_classes(docs, stored(_candidate_cells(texts), "candidate-cells"), weights, threshold)
    owners = (texts.select("f1", "f2", "rep")
              .join(classes, F.col("rep") == F.col("node"), "left")
              .select("f1", "f2", F.coalesce("component", "rep").alias("class_id")))
    known = signed.select("_id", "f1", "f2").join(owners, ["f1", "f2"]).select("_id", "class_id")
    wordless = docs.where(F.coalesce(~F.col("_text").rlike(r"[^ \t-\r]"), F.lit(True)))
    return known.union(wordless.select("_id", "_id")).toDF(id_col, "class_id")
