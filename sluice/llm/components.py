"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.frames import staged


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component) for every id in `links` but those linked only to
    themselves; the component is its smallest id.

    Each round points the larger neighbours of every id to its smallest one
    (large star), then does so for the smaller ones (small star), until all
    ids point straight to their component's smallest. Each round's links are
    written to the shared folder, so plans stay short."""
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))

    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(large.distinct(), "large-star")
        least = smallest(edges)
        small = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        edges = staged(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "small-star")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            roots = edges.select(F.col("v").alias("id")).distinct()
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                roots.select("id", F.col("id").alias("component")))
        before = state
