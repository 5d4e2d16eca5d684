"""One row for each page: its label, how it is linked, and its rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE, tokens
from .clean import is_page

#: The literal of a label line: from the quote that starts its third token to the line's last
#: quote, if the language tag ``@en`` and a blank or nothing follow.
ENGLISH_LITERAL = rf'(?sU)^\S*{WHITESPACE}+\S+{WHITESPACE}+"(.*)"@en(?:{WHITESPACE}[^"]*)?$'


def english_labels(lines: DataFrame) -> DataFrame:
    """``url`` and ``label`` of pages with English labels; of several the least."""
    t = lines.select("value", tokens(F.col("value"), 4).alias("_t")).where(
        is_page(F.get("_t", F.lit(0))) & F.get("_t", F.lit(1)).endswith("/label>") & F.get("_t", F.lit(2)).startswith('"'))
    return t.where(F.col("value").rlike(ENGLISH_LITERAL)).groupBy(F.get("_t", F.lit(0)).alias("url")).agg(
        F.min(F.regexp_extract("value", ENGLISH_LITERAL, 1)).alias("label"))


def page_catalog(lines: DataFrame, edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``url, label, in_links, out_links, rank`` of every page of the distinct ``edges``. Label and
    rank are null for pages without one.

    Link counts are summed before they meet, so a hub is one row by then."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("url"), F.lit(0).alias("in"), F.lit(1).alias("out")),
        F.struct(F.col("dst").alias("url"), F.lit(1).alias("in"), F.lit(0).alias("out")))).alias("e"))
    pages = ends.where(is_page(F.col("e.url"))).groupBy("e.url").agg(F.sum("e.in").alias("in_links"), F.sum("e.out").alias("out_links"))
    return pages.join(english_labels(lines), "url", "left").join(ranks, "url", "left").select("url", "label", "in_links", "out_links", "rank")
