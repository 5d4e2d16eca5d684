"""Run a query on Spark and its reference SQL on DuckDB over the same
tables, and compare the results as multisets (floats within a tolerance)."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

from linkrank.plans import estimates, feed, links, report, runs
from linkrank.plans.sql import reference_sql

QUERIES = {
    "parse_link_edges": links.parse_link_edges, "distinct_link_edges": links.distinct_link_edges,
    "link_adjacency": links.link_adjacency, "out_degrees": links.out_degrees, "in_degrees": links.in_degrees,
    "degree_distribution": links.degree_distribution, "duplicate_links": links.duplicate_links,
    "self_loop_links": links.self_loop_links, "unreferenced_sources": links.unreferenced_sources,
    "host_link_matrix": links.host_link_matrix, "hub_pages": links.hub_pages,
    "predicate_counts": links.predicate_counts, "line_quality": links.line_quality,
    "line_quality_summary": links.line_quality_summary,
    
    
    
    
    
    
    
    "scan_timer_files": report.scan_timer_files,
    "last_part_files": report.last_part_files, "parse_timings": report.parse_timings,
    "runtime_report": report.runtime_report, "list_executions": report.list_executions,
    "missing_timings": report.missing_timings, "missing_run_cells": report.missing_run_cells,
    "execution_summary": report.execution_summary, "timing_extents": report.timing_extents,
    "speedup_report": report.speedup_report, "partitioner_effect": report.partitioner_effect,
    "job_comparison": report.job_comparison, "timing_spread": report.timing_spread,
    "runtime_scaling_fit": report.runtime_scaling_fit, "invalid_timer_files": report.invalid_timer_files,
    "read_rank_outputs": report.read_rank_outputs, "compare_run_outputs": report.compare_run_outputs,
    "approx_heavy_targets": estimates.approx_heavy_targets,
    "incomplete_run_dirs": report.incomplete_run_dirs,
    "timing_history_merge": runs.timing_history_merge, "validate_job_arguments": runs.validate_job_arguments,
    "cluster_worker_mismatch": runs.cluster_worker_mismatch, "resubmitted_runs": runs.resubmitted_runs,
    "run_config_join": runs.run_config_join, "submission_coverage": runs.submission_coverage,
    "merge_feed_into_edges": feed.merge_feed_into_edges,
    
    
    
}

ESTIMATES = estimates


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b, tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def compare(spark_rows, duck_rows):
    """None when equal as multisets, else a short description."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return f"first difference: {x} != {y}"
    return None


def check(spark, folder: str, name: str):
    df = QUERIES[name](spark, folder)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duck(folder, reference_sql()[name])
    assert df.columns == cols, (df.columns, cols)
    return compare(rows, expected)
