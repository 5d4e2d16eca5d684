"""Queries without reference SQL, checked against direct Python
computations on the smallest tables."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from linkrank.plans import estimates, report, runs

WS = re.compile(r"\s+")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def edges(folder):
    lines = pq.read_table(os.path.join(folder, "link_lines.parquet"), columns=["value"]).column(0).to_pylist()
    out = []
    for line in lines:
        parts = WS.split(line)
        out.append((parts[0], parts[2]))
    return out


def rounds(pairs, until):
    """Ranks by the experiment's rule, yielding every round."""
    deg = defaultdict(int)
    for s, _ in pairs:
        deg[s] += 1
    ranks = {s: 1.0 for s, _ in pairs}
    yield ranks
    for _ in range(until):
        sums = defaultdict(float)
        for s, d in pairs:
            if s in ranks:
                sums[d] += ranks[s] / deg[s]
        ranks = {d: v * 0.85 + 0.15 for d, v in sums.items()}
        yield ranks


def test_rank_quantiles_within_rank_error(spark, folder):
    final = list(rounds(sorted(set(edges(folder))), 10))[-1]
    values = sorted(final.values())
    n = len(values)
    for row in estimates.approx_rank_quantiles(spark, folder).collect():
        lo = max(1, int(row.quantile * n - 0.01 * n))
        hi = min(n, int(row.quantile * n + 0.01 * n) + 1)
        assert any(abs(row.rank - v) < 1e-9 for v in values[lo - 1:hi]), row


def test_scaling_series_in_worker_order(spark, folder):
    means = {(r.job, r.partitioner, r.workers): r.mean_s for r in report.runtime_report(spark, folder).collect()}
    for row in report.scaling_series(spark, folder).collect():
        workers = [p.workers for p in row.points]
        assert workers == sorted(workers)
        for p in row.points:
            assert p.mean_s == pytest.approx(means[(row.job, row.partitioner, p.workers)])


def test_compare_run_outputs_counts_runs(spark, folder):
    rows = report.read_rank_outputs(spark, folder).where("url is not null").collect()
    per = defaultdict(set)
    ranks = defaultdict(list)
    for r in rows:
        per[(r.job, r.url)].add((r.execution, r.partitioner, r.workers))
        ranks[(r.job, r.url)].append(r.rank)
    got = {(r.job, r.url): (r.runs, r.spread) for r in report.compare_run_outputs(spark, folder).collect()}
    assert got.keys() == per.keys()
    for key, (n, spread) in got.items():
        assert n == len(per[key])
        assert spread == pytest.approx(max(ranks[key]) - min(ranks[key]))


def test_runtime_predictor_covers_untried_cells(spark, folder):
    tried = {(r.job, r.partitioner, r.workers) for r in runs.run_config_join(spark, folder).collect()}
    got = runs.runtime_predictor(spark, folder).collect()
    cells = {(r.job, r.partitioner, r.workers) for r in got}
    assert not cells & tried
    assert all(r.predicted_s is None or r.basis in ("fit", "mean") for r in got)
