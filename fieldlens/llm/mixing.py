"""Mixes text sources to target sizes, repeating documents where a source is short.

A document may belong to several sources.  Documents with the same memberships are
interchangeable, so the mix is planned on one row per membership pattern: a min-cost
flow carries words from patterns to the quotas of their sources, and the k-th use of a
pattern's words costs k - 1, so nothing is repeated while unused words could serve.  The
documents of each pattern are then taken in a seeded random order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.session import scratch_path

#: Ranges of the random order that are summed before the one range is searched in
#: which a pattern's last words are taken.
RANGES = 4096


def share_out(sizes: Mapping, weights: Mapping, total: float, most: float) -> dict:
    """Shares of ``total`` by weight, none above ``most`` times its size.

    What a full source can't take is shared among the others, again by weight.
    """
    shares: dict = {}
    rest = dict(weights)
    while rest:
        left = total - sum(shares.values())
        unit = left / sum(rest.values())
        full = [s for s in rest if unit * rest[s] > most * sizes[s]]
        if not full:
            return shares | {s: unit * w for s, w in rest.items()}
        for s in full:
            shares[s] = float(most * sizes[s])
            del rest[s]
    return shares


def route(patterns: Mapping[frozenset, int], quotas: Mapping, repeats: int) -> dict[frozenset, int]:
    """Words to take of each pattern: a min-cost flow to the quotas of its sources.

    Augments along cheapest paths.  Every step fills an arc, so their number depends on
    patterns and sources, not on words.
    """
    taken = dict.fromkeys(patterns, 0)
    flow = {(p, s): 0 for p in patterns for s in p if s in quotas}
    left = dict(quotas)
    while True:
        # Costs of reaching each node; the next use of a pattern costs its uses so far.
        cost, back = {}, {}
        for p, size in patterns.items():
            if size and taken[p] < repeats * size:
                cost[p] = taken[p] // size
                back[p] = None
        changed = True
        while changed:
            changed = False
            for (p, s), used in flow.items():
                if p in cost and cost[p] < cost.get(("s", s), float("inf")):
                    cost["s", s], back["s", s], changed = cost[p], p, True
                if used and ("s", s) in cost and cost["s", s] < cost.get(p, float("inf")):
                    cost[p], back[p], changed = cost["s", s], ("s", s), True
        ends = [s for s in left if left[s] > 0 and ("s", s) in cost]
        if not ends:
            return taken
        end = min(ends, key=lambda s: cost["s", s])
        path, node = [], ("s", end)
        while back[node] is not None:
            path.append((back[node], node))
            node = back[node]
        size = patterns[node]
        amount = min(left[end], size - taken[node] % size)
        for a, b in path:
            if isinstance(a, tuple):
                amount = min(amount, flow[b, a[1]])
        for a, b in path:
            if isinstance(a, tuple):
                flow[b, a[1]] -= amount
            else:
                flow[a, b[1]] += amount
        taken[node] += amount
        left[end] -= amount


def _located(docs: DataFrame, id_col: str, sources_col: str, size_col: str, seed: int) -> DataFrame:
    """Adds what decides about a document: its size, its sources as text and its random place."""
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    sources = F.coalesce(F.col(sources_col), F.array().cast("array<string>"))
    return docs.withColumns({
        "_size": size, "_pattern": F.to_json(F.struct(F.array_distinct(F.array_sort(sources)).alias("s"))),
        "_place": F.shiftrightunsigned(F.xxhash64(F.col(id_col), size, F.lit(seed)), 1)})


def plan_mix(sized: DataFrame, quotas: Mapping[str | None, float], id_col: str = "doc_id",
             sources_col: str = "sources", size_col: str = "size", repeats: int = 2,
             seed: int = 0) -> DataFrame:
    """One row per combination of sources: which of its documents the mix takes, and how often.

    Every document is taken ``whole`` times, and those before the place ``cut`` once more.
    At the cut itself, ``room`` of ``tied`` words fit.  The rows pass through the driver;
    their number is that of the combinations that occur.
    """
    spark = sized.sparkSession
    path = scratch_path(spark, "mix-sizes")
    _located(sized, id_col, sources_col, size_col, seed).select(
        "_pattern", "_size", "_place", F.col(sources_col).alias("names")).write.parquet(path)
    docs = spark.read.parquet(path).withColumn("range", F.shiftright("_place", 64 - RANGES.bit_length()))
    rows = docs.groupBy("_pattern").agg(F.first("names").alias("names"), F.sum("_size").alias("size")).collect()
    totals = {frozenset(r.names or ()): r["size"] for r in rows}
    flows = route(totals, {s: round(q) for s, q in quotas.items()}, repeats)
    uses = {r["_pattern"]: divmod(flows[frozenset(r.names or ())], r["size"] or 1) for r in rows}
    rest = spark.createDataFrame([(p, part) for p, (_, part) in uses.items() if part], "_pattern string, rest long")

    def crossing(sums: DataFrame, step: str) -> DataFrame:
        """The step of each pattern's order in which the rest runs out."""
        before = Window.partitionBy("_pattern").orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
        room = F.col("rest") - F.coalesce(F.sum("tied").over(before), F.lit(0))
        return sums.withColumn("room", room).where((F.col("room") > 0) & (F.col("room") <= F.col("tied")))

    # The range that holds the cut is found first, so that only its documents are sorted.
    ranges = crossing(docs.groupBy("_pattern", "range").agg(F.sum("_size").alias("tied")).join(rest, "_pattern"),
                      "range").select("_pattern", "range", "room").collect()
    inside = spark.createDataFrame(ranges, "_pattern string, range long, rest long")
    places = docs.join(F.broadcast(inside), ["_pattern", "range"]).groupBy("_pattern", "_place", "rest").agg(
        F.sum("_size").alias("tied"))
    cuts = {r["_pattern"]: (r["_place"], r.room, r.tied) for r in crossing(places, "_place").collect()}
    return spark.createDataFrame(
        [(p, whole, *cuts.get(p, (-1, 0, 1))) for p, (whole, _) in uses.items()],
        "_pattern string, whole long, cut long, room long, tied long")


def take_words(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", sources_col: str = "sources",
               size_col: str = "size", seed: int = 0) -> DataFrame:
    """``docs`` with ``taken``, the words that the plan takes of each row.

    A row's own columns decide, so no row moves, whatever ids are null or repeated.
    """
    placed = _located(docs, id_col, sources_col, size_col, seed).join(F.broadcast(plan), "_pattern")
    part = F.when(F.col("_place") < F.col("cut"), F.col("_size")).when(
        F.col("_place") == F.col("cut"), F.expr("_size * room div tied")).otherwise(0)
    kept = [placed[name] for name in docs.columns if name.lower() != "taken"]
    return placed.select(*kept, (F.col("_size") * F.col("whole") + part).alias("taken"))


def mix_sources(sized: DataFrame, quotas: Mapping[str | None, float], id_col: str = "doc_id",
                sources_col: str = "sources", size_col: str = "size", repeats: int = 2,
                seed: int = 0) -> DataFrame:
    """``sized`` with ``taken``: how many words of each document the mix takes.

    ``sources_col`` is an array of source names (null is a name too), ``quotas`` the
    words wanted of each.  ``taken`` counts repeats, so it lies between 0 and
    ``repeats`` times the size; in each pattern one document at most is taken in part.
    Documents of size 0 or without a source in ``quotas`` take 0.  Rows that repeat an
    id are documents of their own; equal ones are taken alike.
    """
    plan = plan_mix(sized, quotas, id_col, sources_col, size_col, repeats, seed)
    return take_words(sized, plan, id_col, sources_col, size_col, seed)


def word_count(text_col: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_quotas(sizes: Mapping[str | None, int], weights: Sequence[float] = (3, 1, 2),
                  share: float = 1.5, most: float = 2) -> dict:
    """Quotas for sources in code-point order, null last, whose weights repeat in a cycle.

    Together they ask for ``share`` times all words, none for more than ``most`` times
    its own.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    cycle = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    return share_out(sizes, cycle, share * sum(sizes.values()), most)
