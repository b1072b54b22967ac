"""Distributed union-find: connected components of a link table.

Large-star and small-star rounds rewire every link towards the smallest node
of its neighbourhood until each component is a star around its smallest node.
Every step is an aggregation with map-side combining or a join that adaptive
execution may split, so a hub with a third of all links stays spread out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.staging import Staging


def connected_components(links: DataFrame, staging: Staging, name: str) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node).

    ``links`` has two columns of one sortable type; direction, repeats, loops
    and rows with a null do not matter.  Only nodes with a link to another
    node are returned, the smallest node of each component included.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    edges = staging.keep(edges.distinct(), name)
    while not _all_stars(edges):
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        large = staging.keep(large, name)
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = staging.keep(small.union(least).distinct(), name)
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every upper node has one lower node, which is nobody's upper node."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("lo", F.lit(0), F.lit(1)))
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up > 1 OR (up = 1 AND down = 1)").isEmpty()
