"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _toward_least(links: DataFrame, greater_only: bool) -> DataFrame:
    """Replace each node's links by links to the least node around it."""
    ends = links.where(F.col("a") > F.col("b")) if not greater_only else links.select("a", "b").union(
        links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = ends.join(least, "a").where((F.col("b") > F.col("a")) if greater_only else F.lit(True)).select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    if not greater_only:
        moved = moved.union(least.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for every node of
    the links ``a, b`` (two columns of one ordered type, no nulls).

    Each round links every node's greater neighbours to the least node around
    it, then its smaller ones (Kiveris et al., "Connected components in
    MapReduce and beyond"). The links shrink to stars in a number of rounds
    that grows with the logarithm of the longest path. Rounds are stored."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        links = stored(_toward_least(_toward_least(links, True), False), "component-links")
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 1))")).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
