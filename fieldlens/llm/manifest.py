"""Merkle manifest of a table: one root digest, and for every row a proof that it belongs.

Rows are the leaves of one tree for each group, and the groups' roots are the leaves of a
last tree.  Every node starts with the digests beside it.  Repeated self-joins then double
how far up a node sees: it takes over the digests of the ancestor it has reached.  After as
many joins as the tree's height has binary digits, every row holds its proof.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.session import cut_lineage

#: Neighbours that one digest covers.
FAN = 3
#: Levels built from one gathered block, so a block has at most ``FAN ** LEVELS`` digests.
LEVELS = 5
#: The tree whose leaves are the groups' roots, and the place of nodes above the root.
_TOP, _ABOVE = -1, -2
#: Leaves that trees of 0, 1, 2 and more levels have at most.
_POWERS = [FAN ** k for k in range(39)]


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of one row's values, each written as its length in bytes, a colon and its text.

    A null is written as ``-``, so it differs from every text, also from an empty one.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by its ``proof``; any other leaf leads to another root."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(
        F.lower(F.hex(beside["left"])), node, F.lower(F.hex(beside["right"]))), 256))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.lower(F.hex(
        F.concat(beside["left"], beside["right"])))), ""), 256)


def merkle_proofs(rows: DataFrame, group_col: str, order_cols: list[str], leaf_col: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``.

    Each group's leaves stand in the order of ``order_cols``, nulls first, and the groups in
    the order of their bytes, the null group first.  While several nodes remain, each run of
    ``FAN`` neighbours (the last may be shorter) becomes the digest of their digests.
    ``proof`` lists, from the leaf up, the digests ``left`` and ``right`` of a node in its
    run.  Rows that repeat are leaves of their own; an empty table gives no rows.
    """
    clash = {"subroot", "root", "proof"} & set(rows.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} exist already")
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    leaves = _ranked(rows.select(
        row.alias("row"), F.col(f"`{group_col}`").alias("name"), F.col(f"`{leaf_col}`").alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in order_cols], F.monotonically_increasing_id()).alias("place")),
        "name", "place")
    groups = cut_lineage(_ranked(leaves.groupBy("name").agg(
        F.min("rank").alias("first"), F.count("*").alias("n")), "first").select(
        "name", "first", F.col("rank").alias("tree"),
        F.size(F.filter(F.lit(_POWERS), lambda power: power < F.col("n"))).alias("height")))
    count, tallest = groups.agg(F.count("*"), F.max("height")).first()
    tallest, size = tallest or 0, sum(power < count for power in _POWERS)
    placed = leaves.join(groups, leaves["name"].eqNullSafe(groups["name"])).select(
        "tree", (F.col("rank") - F.col("first")).alias("pos"), "height", "digest", "row")
    held, nodes, subroots = _grow(placed, tallest)
    top_held, top_nodes, root = _grow(subroots.select(
        F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(size).alias("height"),
        "digest", F.lit(0).alias("row")), size)
    jumps = nodes.union(top_held.drop("row")).union(top_nodes)
    return _climb(held, jumps, max(tallest, 1) + size).join(subroots.withColumnRenamed(
        "digest", "subroot"), "tree").crossJoin(F.broadcast(root.select(F.col("digest").alias("root")))).select(
        "row.*", "subroot", "root", "proof")


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their 0-based ``rank`` in ``order``, from one range-partitioned sort."""
    kept = cut_lineage(rows.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_local")))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = kept.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_local").bitwiseAND((1 << 33) - 1)
    return kept.join(F.broadcast(offsets), "_part").withColumn("rank", F.col("_offset") + within).drop(
        "_part", "_local", "_offset")


def _node(tree: Column, level: Column, pos: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), pos.cast("long").alias("pos"))


def _beside(run: Column, i: Column) -> Column:
    """The digests before and after place ``i`` in its run of ``FAN`` neighbours."""
    first = i - i % FAN
    return F.struct(F.unhex(F.array_join(F.slice(run, first + 1, i - first), "")).alias("left"),
                    F.unhex(F.array_join(F.slice(run, i + 2, F.lit(FAN - 1) - i + first), "")).alias("right"))


def _above(digests: Column) -> Column:
    """One digest for each run of ``digests``."""
    return F.transform(F.sequence(F.lit(0), F.size(digests) - 1, F.lit(FAN)),
                       lambda i: F.sha2(F.array_join(F.slice(digests, i + 1, FAN), ""), 256))


def _grow(leaves: DataFrame, tallest: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Builds all trees at once from the leaves ``(tree, pos, height, digest, row)``.

    Returns the leaves ``(tree, at, up, proof, row)``, the inner nodes without ``row``, and
    the roots ``(tree, digest)``.  ``up`` names the node above ``at``, and ``proof`` has the
    digests beside it.  A tree's root goes by its place among the leaves of the top tree.
    """
    parts, current = [], leaves
    for low in range(0, tallest + 1, LEVELS):
        row = ["row"] if low == 0 else []
        blocks = current.groupBy("tree", F.floor(F.col("pos") / FAN ** LEVELS).alias("block"), "height").agg(
            F.sort_array(F.collect_list(F.struct("pos", "digest", *row))).alias("items")).withColumn(
            "l0", F.col("items.digest"))
        steps = []
        for k in range(LEVELS):
            inner = F.col("height") > low + k
            blocks = blocks.withColumn(f"l{k + 1}", F.when(inner & (F.size(f"l{k}") > 0), _above(
                F.col(f"l{k}"))).otherwise(F.array().cast("array<string>")))
            steps.append(F.when(inner | F.lit(low + k == 0), _steps(
                F.col(f"l{k}"), low + k, F.col("block") * FAN ** (LEVELS - k), inner)).otherwise(F.array()))
        parts.append(cut_lineage(blocks.withColumn("steps", F.concat(*steps))))
        current = parts[-1].where(F.size(f"l{LEVELS}") > 0).select(
            "tree", F.col("block").alias("pos"), "height", F.col(f"l{LEVELS}")[0].alias("digest"))

    def edges(blocks: DataFrame) -> DataFrame:
        return blocks.select("*", F.explode("steps").alias("step")).withColumn("at", _node(
            F.col("tree"), F.col("step.level"), F.col("step.pos"))).withColumn("up", F.when(
                F.col("step.level") + 1 < F.col("height"), _node(
                    F.col("tree"), F.col("step.level") + 1, F.floor(F.col("step.pos") / FAN))).otherwise(
                F.when(F.col("tree") == _TOP, _node(F.lit(_ABOVE), F.lit(0), F.col("step.pos"))).otherwise(
                    _node(F.lit(_TOP), F.lit(0), F.col("tree")))))

    held = edges(parts[0].withColumn("steps", F.filter("steps", lambda s: s["level"] == 0))).select(
        "tree", "at", "up", "step.proof", F.col("items")[(F.col("step.pos") % FAN ** LEVELS).cast("int")]["row"]
        .alias("row"))
    nodes = [edges(p.withColumn("steps", F.filter("steps", lambda s: s["level"] > 0))).select(
        "tree", "at", "up", "step.proof") for p in parts]
    roots = [p.where((F.col("height") >= low) & (F.col("height") < low + LEVELS)).select(
        "tree", F.array(*[f"l{k}" for k in range(LEVELS)])[F.col("height") - low][0].alias("digest"))
        for low, p in zip(range(0, tallest + 1, LEVELS), parts, strict=True)]
    return held, reduce(DataFrame.union, nodes), cut_lineage(reduce(DataFrame.union, roots))


def _steps(digests: Column, level: int, first: Column, inner: Column) -> Column:
    """For each of ``digests``, its level, its place in the tree and the digests beside it."""
    return F.transform(digests, lambda _, i: F.struct(
        F.lit(level).alias("level"), (first + i).alias("pos"),
        F.when(inner, F.array(_beside(digests, i))).otherwise(F.array()).alias("proof")))


def _climb(leaves: DataFrame, jumps: DataFrame, height: int) -> DataFrame:
    """The leaves with their whole proofs; the root is at most ``height`` links away."""
    reach = 1
    while reach < height:
        # From here on, only nodes at least this high are reached.
        jumps = cut_lineage(jumps.where((F.col("tree") == _TOP) | (F.col("at.level") >= reach)))
        leaves, jumps = _further(leaves, jumps), _further(jumps, jumps)
        reach *= 2
    return leaves


def _further(nodes: DataFrame, jumps: DataFrame) -> DataFrame:
    """``nodes`` that see as far again as the nodes above them do."""
    ahead = jumps.select(F.col("at").alias("_at"), F.col("up").alias("_up"), F.col("proof").alias("_proof"))
    ended = F.col("_at").isNull()
    # A node that sees the root keeps a name of its own, so that such nodes spread over all tasks.
    return nodes.join(ahead, F.col("up") == F.col("_at"), "left").withColumns({
        "up": F.when(ended, _node(F.lit(_ABOVE), F.col("at.level"), F.col("at.pos"))).otherwise(F.col("_up")),
        "proof": F.when(ended, F.col("proof")).otherwise(F.concat("proof", "_proof"))}).drop("_at", "_up", "_proof")
