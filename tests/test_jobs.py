"""Filing jobs: written ranks read back equal, resume after a stop, and
partitioned runs equal unpartitioned ones."""

from __future__ import annotations

import os

import pytest

from linkrank.operators import timings as T

# A made-up dump with repeats, a self-loop, a dangling page and a comment.
DUMP = ["<a> <p> <b> .", "<a> <p> <b> .", "<a>\t<q>\t<c> .", "<b> <p> <a> .", "<c> <p> <a> .",
        "<c> <p> <c> .", "<a> <p> <d> .", "# started 2026-03-01T00:00:00Z"]


@pytest.fixture()
def tables(spark, scratch):
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame(list(enumerate(DUMP, 1)), "line_no long, value string") \
        .write.parquet(os.path.join(folder, "link_lines.parquet"))
    return folder


def ranks_of(df):
    return {r.url: r.rank for r in df.collect()}


def test_repartitioned_contributions_give_same_ranks(spark, tables):
    from linkrank.operators.edges import parse_edges
    from linkrank.operators.rank import pagerank
    from linkrank.sources.tables import link_lines
    edges = parse_edges(link_lines(spark, tables))
    plain = ranks_of(pagerank(edges, 10, dedup=False))
    moved = ranks_of(pagerank(edges, 10, dedup=False, contributions_by_target=True))
    assert moved == pytest.approx(plain, abs=1e-12)
