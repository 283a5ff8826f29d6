"""Connected components of a table of links, by alternating large and small stars.

Each round hangs every vertex's larger, then smaller, neighbours on the least of them, until
all vertices of a component hang on its least vertex.  Links stay in tables throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.scratch import Scratch


def components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """(vertex, root) for every vertex of the links (a, b), both long; root is the least vertex."""
    edges = scratch.save(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        following = scratch.save(hung.union(least).distinct())
        before, state = state, following.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        scratch.drop(edges)
        edges = following
        if state == before:
            roots = edges.select(F.col("v").alias("vertex")).distinct().select("vertex", F.col("vertex").alias("root"))
            return edges.select(F.col("u").alias("vertex"), F.col("v").alias("root")).union(roots)
