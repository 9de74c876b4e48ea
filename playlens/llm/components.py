"""Connected components of a link table that need not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b: long); the component is its smallest node.

    Two steps alternate until nothing changes: each node first hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows. The
    number of links never grows, and every component ends as a star around its
    smallest node within a few rounds. A table without links gives no rows.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = stored(links.where("a != b").select(larger, smaller).distinct(), "components")
    state = fingerprint(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        handed = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = handed.groupBy("a").agg(F.min("b").alias("low"))
        stars = stored(handed.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(lowest).distinct(), "components")
        before, state = state, fingerprint(stars)
        if state == before:
            break
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def fingerprint(links: DataFrame) -> tuple:
    """Changes when a link does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
