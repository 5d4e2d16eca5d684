"""Approximate answers about a link dump, to size skew cheaply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx
from ..operators.edges import parse_edges
from ..sources.tables import link_lines
from .ranking import final_ranks


def approx_page_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pages (sources and targets), estimated within 2%."""
    return approx.approx_page_count(parse_edges(link_lines(spark, folder)))


def approx_distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct links estimated within 2%, with the exact line count."""
    return approx.approx_distinct_links(parse_edges(link_lines(spark, folder)))


def approx_indegree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of distinct in-degree within 1% rank error, to size skew."""
    pairs = parse_edges(link_lines(spark, folder)).select("src", "dst").distinct()
    degrees = pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("in_degree"))
    return approx.approx_quantiles(degrees, "in_degree", [0.5, 0.9, 0.99, 0.999], "in_degree")


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of final set-mode ranks within 1% rank error."""
    return approx.approx_quantiles(final_ranks(spark, folder), "rank", [0.01, 0.25, 0.5, 0.75, 0.99], "rank")


def approx_heavy_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets of at least 1% of all lines, with their line counts."""
    return approx.heavy_targets(parse_edges(link_lines(spark, folder)))
