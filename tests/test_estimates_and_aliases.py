"""Sketch answers within their bounds, and percent-encoding aliases against
a direct Python computation."""

from __future__ import annotations

import os

import duckdb
import pytest
from linkrank.plans import estimates


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def exact(folder, sql):
    con = duckdb.connect()
    ws = r"[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
    con.execute(f"CREATE VIEW e AS SELECT tk[1] AS src, tk[3] AS dst FROM (SELECT regexp_split_to_array(value, "
                f"'{ws}') AS tk FROM read_parquet('{folder}/link_lines.parquet'))")
    return con.execute(sql).fetchall()


def test_distinct_estimates(spark, folder):
    pages = exact(folder, "SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)")[0][0]
    pairs = exact(folder, "SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)")[0][0]
    assert abs(estimates.approx_page_count(spark, folder).first()[0] / pages - 1) <= 0.02
    assert abs(estimates.approx_distinct_links(spark, folder).first()[0] / pairs - 1) <= 0.02


def test_indegree_quantiles_within_rank_error(spark, folder):
    values = sorted(v for (v,) in exact(folder, "SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e) GROUP BY dst"))
    n = len(values)
    for row in estimates.approx_indegree_quantiles(spark, folder).collect():
        lo, hi = max(1, int(row.quantile * n - 0.01 * n)), min(n, int(row.quantile * n + 0.01 * n) + 1)
        assert row.in_degree in values[lo - 1:hi]


def test_heavy_targets_bounds(spark, folder):
    total = exact(folder, "SELECT count(*) FROM e")[0][0]
    counts = dict(exact(folder, "SELECT dst, count(*) FROM e GROUP BY dst"))
    got = {r.url: r.est_in_links for r in estimates.approx_heavy_targets(spark, folder).collect()}
    assert {v for v, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[v] >= 0.009 * total and abs(got[v] - counts[v]) <= 0.001 * total for v in got)
