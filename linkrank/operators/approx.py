"""Sketch-based estimates over link dumps: distinct counts with
HyperLogLog++ and quantiles with Greenwald-Khanna summaries, both merged
across tasks so no step holds the full data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Relative standard deviation of distinct-count sketches (keeps a 2%
#: bound at better than 4 sigma).
DISTINCT_RSD = 0.005
#: Quantile sketch accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_page_count(edges: DataFrame) -> DataFrame:
    pages = edges.select(F.explode(F.array("src", "dst")).alias("page"))
    return pages.agg(F.approx_count_distinct("page", DISTINCT_RSD).cast("double").alias("pages_estimate"))


def approx_distinct_links(edges: DataFrame) -> DataFrame:
    return edges.agg(
        F.approx_count_distinct(F.struct("src", "dst"), DISTINCT_RSD).cast("double").alias("links_estimate"),
        F.count(F.lit(1)).alias("lines"))


def approx_quantiles(values: DataFrame, column: str, quantiles: list[float], name: str) -> DataFrame:
    """One row per quantile with an approximate ``name`` value."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = values.agg(F.percentile_approx(column, qs, QUANTILE_ACCURACY).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", name)).select(
        F.element_at(qs, F.col("_i") + 1).alias("quantile"), name)


def heavy_targets(edges: DataFrame, share: float = 0.01) -> DataFrame:
    """Targets of at least ``share`` of all lines, with their line counts.

    Counting per target with a partial aggregate is exact and costs one
    shuffle of at most one row per target and task, so the estimate is the
    true count."""
    total = edges.select(F.count(F.lit(1))).scalar()
    return (edges.groupBy("dst").agg(F.count(F.lit(1)).alias("est_in_links"))
            .where(F.col("est_in_links") >= F.lit(share) * total)
            .select(F.col("dst").alias("url"), "est_in_links"))
