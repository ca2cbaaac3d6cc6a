"""Exact running sums and ranks that never put one key's rows in one task.

A running sum over a key's rows in value order is usually a window
partitioned by the key.  With few keys (a handful of models or groups, one
of them holding a third of all rows) that window runs in a few tasks.  Here
all rows are range-partitioned by key and value, every partition is summed
per key, and the running sum of these totals (one row per key and partition)
gives the offsets of the sums inside each partition.  The number of
partitions follows the shuffle settings, so it grows with the cluster and
the data.  Equal values always fall into the same partition, so the result
is exact, ties included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.session import cut_lineage


def prefix_sums(df: DataFrame, keys: Sequence[str], order: str, weights: Sequence[str],
                with_next: bool = False, partitions: int | None = None,
                with_total: bool = False) -> DataFrame:
    """Adds ``cum_<w>`` for each weight: the sum of ``w`` over the key's rows
    whose ``order`` value is at most this row's (ties included).

    With ``with_next`` also adds ``next_<order>``, the smallest ``order``
    value of the key greater than this row's (null for the largest).  That
    is exact when ``order`` is unique within a key, as in a table of
    distinct values.  ``with_total`` adds ``total_<w>``, the sum over all the key's rows.
    """
    keys = list(keys)
    count = [partitions] if partitions else []
    # Written once, since the partition numbers must not change between uses.
    tagged = cut_lineage(df.repartitionByRange(*count, *keys, order)
                         .withColumn("_b", F.spark_partition_id()))
    totals = tagged.groupBy(*keys, "_b").agg(
        *[F.sum(w).alias(f"_t_{w}") for w in weights], F.min(order).alias("_bmin"))
    before = (Window.partitionBy(*keys).orderBy("_b")
              .rowsBetween(Window.unboundedPreceding, -1))
    following = Window.partitionBy(*keys).orderBy("_b")
    offsets = totals.select(
        *keys, "_b",
        *[F.coalesce(F.sum(f"_t_{w}").over(before), F.lit(0)).alias(f"_o_{w}") for w in weights],
        F.lead("_bmin").over(following).alias("_next_min"),
        *[F.sum(f"_t_{w}").over(Window.partitionBy(*keys)).alias(f"total_{w}")
          for w in weights if with_total])
    inside = Window.partitionBy(*keys, "_b").orderBy(order)
    out = tagged.join(offsets, keys + ["_b"])
    out = out.withColumns({f"cum_{w}": F.col(f"_o_{w}") + F.sum(w).over(inside) for w in weights})
    if with_next:
        out = out.withColumn(f"next_{order}", F.coalesce(F.lead(order).over(inside),
                                                         F.col("_next_min")))
    return out.drop("_b", "_next_min", *[f"_o_{w}" for w in weights])


def dense_positions(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Adds ``position``: 1-based rank of each row in ``order`` within its key.

    ``order`` must be unique within a key (an id); the ranks then run 1..n.
    """
    one = df.withColumn("_one", F.lit(1).cast("long"))
    return prefix_sums(one, keys, order, ["_one"]).withColumnRenamed(
        "cum__one", "position").drop("_one")


def sorted_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     name: str = "position") -> DataFrame:
    """Adds ``name``: the 1-based row number of each row in ``order`` within its keys.

    For a key holding most of the rows (one whole-corpus graph) a window
    partitioned by the key would run in one task.  Here one range-partitioned
    global sort orders all rows; each row takes its partition index and its
    index inside the partition, the frame is checkpointed so those indexes
    stay fixed, and a row's global position is the row count of the earlier
    partitions (a table of one row per partition) plus its own index.  A
    key's first global position (one row per key)
    turns that into the position within the key.  ``order`` must make rows
    of a key unique (end it with an id) for the positions to be stable.
    """
    keys = list(keys)
    tagged = cut_lineage(df.orderBy(*[F.col(k) for k in keys], *order).select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid")))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    placed = (tagged.join(F.broadcast(offsets), "_pid")
              .withColumn("_g", F.col("_off") + local))
    first = placed.groupBy(*keys).agg(F.min("_g").alias("_first"))
    return (placed.join(first, keys)
            .withColumn(name, (F.col("_g") - F.col("_first") + 1).cast("int"))
            .drop("_pid", "_mid", "_off", "_g", "_first"))
