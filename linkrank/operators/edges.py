"""From dump lines to edge tables.

A line is split on runs of Unicode whitespace; token 0 is the source and
token 2 the target, kept verbatim (angle brackets, case and percent-encoding
included). This is a token rule, not an N-Triples parser: comments of three
or more words and quoted literals become edges, and a leading blank shifts
the tokens so the source is empty. A line with fewer than three tokens fails
the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import tokens

SHORT_LINE_ERROR = "link line has fewer than three tokens: "


def _parsed(lines: DataFrame, keep: tuple[str, ...], **places: int) -> DataFrame:
    """``keep`` and one column for each of ``places``, the token at that place of ``lines.value``.

    The tokens come out of a generator. Spark doesn't move later filters and keys below one, where
    each mention of a token would split the line again, and it runs the length check even when no
    token is used."""
    split = lines.select(*keep, "value", tokens(F.col("value"), 4).alias("_tokens"))
    found = F.array(F.struct(*[F.col("_tokens")[i].alias(name) for name, i in places.items()]))
    return split.select(*keep, F.inline(
        F.when(F.size("_tokens") < 3, F.raise_error(F.concat(F.lit(SHORT_LINE_ERROR), F.col("value")))).otherwise(found)))


def parse_edges(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(keep..., src, dst)`` for every line of ``lines.value``.

    The split is computed once per line and bounded to four pieces, so long
    literals are not split further than needed.
    """
    return _parsed(lines, keep, src=0, dst=2)


def parse_edges_with_predicate(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """As :func:`parse_edges`, also keeping token 1 as ``predicate``."""
    return _parsed(lines, keep, src=0, predicate=1, dst=2)


def link_copies(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` with ``copies``, the lines giving each pair.

    One shuffle on the pair; partial counts collapse repeats map-side."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Each ``(src, dst)`` pair once, whatever predicate or spacing gave it."""
    return edges.select("src", "dst").distinct()


def adjacency(edges: DataFrame) -> DataFrame:
    """Out-link lists per source, repeats kept and sorted: ``src, links,
    out_degree, distinct_out_degree``.

    Pairs are counted first, so the list is built from one row per distinct
    pair and repeated by its count; the per-source step then handles at most
    one row per distinct target.
    """
    pairs = link_copies(edges)
    return pairs.groupBy("src").agg(
        F.sort_array(F.flatten(F.collect_list(F.array_repeat("dst", F.col("copies").cast("int"))))).alias("links"),
        F.sum("copies").alias("out_degree"),
        F.count(F.lit(1)).alias("distinct_out_degree"),
    )


def _is_iri(token):
    return token.startswith("<") & token.endswith(">")


def line_kinds(lines: DataFrame) -> DataFrame:
    """Classify each line by how the token rule reads it.

    ``kind`` is the first of: short (under three tokens), comment (first
    non-blank character '#'), shifted (leading whitespace, so token 0 is
    empty), literal (token 2 starts with a double quote), iri (tokens 0 and 2
    both '<...>'), other. ``tokens`` counts all tokens, empty ones included.
    Never fails.
    """
    t = tokens(F.col("value"))
    df = lines.select("line_no", "value", t.alias("_t"))
    n = F.size("_t")
    t0, t2 = F.get(F.col("_t"), 0), F.get(F.col("_t"), 2)
    first_visible = F.regexp_extract("value", r"(?U)^[\s\x1c-\x1f]*(.)", 1)
    starts_blank = F.col("value").rlike(r"(?U)^[\s\x1c-\x1f]")
    kind = (
        F.when(n < 3, "short")
        .when(first_visible == "#", "comment")
        .when(starts_blank, "shifted")
        .when(t2.startswith('"'), "literal")
        .when(_is_iri(t0) & _is_iri(t2), "iri")
        .otherwise("other")
    )
    return df.select(
        "line_no", "value",
        n.cast("int").alias("tokens"),
        kind.alias("kind"),
        F.when(n >= 3, t0).alias("src"),
        F.when(n >= 3, t2).alias("dst"),
    )
