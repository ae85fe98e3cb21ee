"""Connected components of a large graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edge list ``(a, b)``.

    The component is its smallest node. Each round first links the larger
    neighbours of every node to the smallest neighbour, then the smaller ones,
    which about squares the distance covered; it ends when nothing changes.
    Every round aggregates before it shuffles and is written to the shared
    folder. Loops and repeated or null edges do no harm; no edges give no rows.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before, now = cut_lineage(edges.distinct()), None, ()
    while now != before:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        root = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.filter("b > a").join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        root = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(root, "a").filter("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = cut_lineage(smaller.unionAll(root).distinct())
        before, now = now, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return edges.toDF("node", "component").unionAll(edges.select("b", "b").distinct())
