"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for the links ``(a, b)``; the component is its least node.

    Alternates the two star operations of Kiveris et al. (2014): every node hands its
    larger, then its smaller neighbours over to its least neighbour, until the links
    are stars around the least nodes.  One aggregate per node tells whether they are,
    so links that already form such stars need no other pass.  No neighbour list is ever
    held in memory.  Links with a null end are ignored; a node that only links to itself
    is its own component.
    """
    edges = stored(_oriented(links.toDF("a", "b").where("a IS NOT NULL AND b IS NOT NULL")), "links")
    while True:
        nodes = stored(edges.union(edges.select("b", "a")).groupBy("a").agg(
            F.min("b").alias("least"), F.max("b").alias("most"),
            F.max(F.when(F.col("b") < F.col("a"), F.col("b"))).alias("below")), "link-ends")
        if nodes.where("least < a AND (least < below OR most > a)").isEmpty():
            return nodes.select(F.col("a").alias("node"), F.least("a", "least").alias("component"))
        # Larger neighbours: only nodes between two others have any to hand over.
        inner = nodes.where("least < a AND most > a").select(F.col("a").alias("k"), "least")
        large = edges.join(inner, F.col("b") == F.col("k"), "left").select("a", F.coalesce("least", "b").alias("b"))
        # Smaller neighbours: the least one itself stays linked to the node.
        least = F.min("b").over(Window.partitionBy("a"))
        small = large.repartition("a").dropDuplicates(["a", "b"]).withColumn("m", least)
        edges = stored(_oriented(small.select(
            F.when(F.col("b") != F.col("m"), F.col("b")).otherwise(F.col("a")), "m")), "links")


def _oriented(links: DataFrame) -> DataFrame:
    links = links.toDF("a", "b")
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
