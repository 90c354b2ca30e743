"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.session import discard, materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    linked = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.union(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The least reachable node for every node that has an edge to a smaller one.

    ``edges`` holds two bigint columns; direction, repeats and loops do not
    matter, and edges with a null end are ignored. Returns ``node`` and
    ``component``; a node that is missing from the result is the least of its
    component. Each pass halves the distances at least, joins on node ids only
    (a hub's edges are a skewed join side, which adaptive execution splits) and
    is written to the shared folder, so a lost executor costs one pass at most.
    """
    a, b = (F.col(c) for c in edges.columns)
    current = materialize(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where((a != b)).distinct()
    )
    mark = None
    while True:
        stars = materialize(_small_star(_large_star(current).distinct()).distinct())
        discard(current)
        current = stars
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == mark or now[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = now
