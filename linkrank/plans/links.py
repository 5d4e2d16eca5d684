"""Queries over the structure of a link dump (no ranking involved)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph
from ..operators.edges import adjacency, line_kinds, link_copies, parse_edges, parse_edges_with_predicate
from ..session import fresh_folder
from ..sources.tables import link_lines

KINDS = ["short", "comment", "shifted", "literal", "iri", "other"]


def parse_link_edges(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Write one edge per dump line (``line_no, src, dst``) to the new folder ``table``, and return them."""
    table = table or fresh_folder(spark, "edges")
    parse_edges(link_lines(spark, folder), keep=("line_no",)).write.parquet(table)
    return spark.read.parquet(table)


def distinct_link_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct ``(src, dst)`` with the number of lines giving it."""
    return link_copies(parse_edges(link_lines(spark, folder)))


def link_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Out-link lists per source (repeats kept) with out-degrees."""
    return adjacency(parse_edges(link_lines(spark, folder)))


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: lines leaving it and distinct targets."""
    return graph.out_degrees(parse_edges(link_lines(spark, folder)))


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Per target: lines reaching it and distinct sources."""
    return graph.in_degrees(parse_edges(link_lines(spark, folder)))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Pages per out-degree and per in-degree (lines counted), to show skew."""
    return graph.degree_distribution(parse_edges(link_lines(spark, folder)))


def duplicate_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links given by two or more lines, with line and distinct-text counts."""
    return graph.duplicate_links(parse_edges(link_lines(spark, folder), keep=("value",)))


def self_loop_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pages linking to themselves, with loop lines and all lines they give."""
    return graph.self_loops(parse_edges(link_lines(spark, folder)))


def unreferenced_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that link out but receive nothing; the ranking drops them after round 0."""
    return graph.unreferenced_sources(parse_edges(link_lines(spark, folder)))


def host_link_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and distinct links from each source host to each target host."""
    return graph.host_link_matrix(parse_edges(link_lines(spark, folder)))


def hub_pages(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Targets holding at least ``share`` of all distinct links: the skewed keys of the ranking."""
    return graph.hub_pages(parse_edges(link_lines(spark, folder)), share)


def predicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and distinct links per predicate token."""
    return graph.predicate_counts(parse_edges_with_predicate(link_lines(spark, folder)))


def percent_encoding_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written under several spellings (raw and percent-encoded)."""
    return graph.percent_encoding_aliases(parse_edges(link_lines(spark, folder)))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Kind of every dump line under the token rule (never fails)."""
    return line_kinds(link_lines(spark, folder)).drop("value")


def line_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and distinct line texts per kind; all six kinds appear."""
    per_text = line_kinds(link_lines(spark, folder)).groupBy("kind", "value").agg(
        F.count(F.lit(1)).alias("n"))
    counted = per_text.groupBy("kind").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_values"))
    kinds = spark.createDataFrame([(k,) for k in KINDS], "kind string")
    return F.broadcast(kinds).join(counted, "kind", "left").select(
        "kind", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))
