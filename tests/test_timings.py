"""Run-time report rules on a hand-made bucket tree."""

from __future__ import annotations

import datetime as dt
import os

from linkrank.operators import timings as T
from linkrank.sources.bucket import list_objects

TREE = {
    "pagerankRDD/execution-1/url-partionner/timer/timer-1workers/part-00000": "",
    "pagerankRDD/execution-1/url-partionner/timer/timer-1workers/part-00001": "10.0",
    "pagerankRDD/execution-1/url-partionner/timer/timer-1workers/_SUCCESS": "",
    "pagerankRDD/execution-2/url-partionner/timer/timer-1workers/part-00000": "99.0",
    "pagerankRDD/execution-2/url-partionner/timer/timer-1workers/part-00001": "14.0",
    "pagerankRDD/execution-1/url-partionner/timer/timer-2workers/part-00000": "7.5",
    "pagerankRDD/execution-2/url-partionner/timer/timer-2workers/part-00000": "1.0",
    "pagerankRDD/execution-2/url-partionner/timer/timer-2workers/part-00001": "oops",
    "pagerankRDD/execution-1/url-partionner/timer/timer-8workers/part-00000": "2.0",
    "pagerankRDD/execution-3/url-partionner/output-1workers/part-00000": "('a', 1.0)",
    "pagerankDF/execution-1/no-url-partionner/timer/timer-4workers/part-00000-x.csv": "0.5",
}


def listing(spark):
    when = dt.datetime(2026, 3, 1)
    rows = [(p, len(c), when, c) for p, c in TREE.items()]
    return spark.createDataFrame(rows, "path string, size_bytes long, updated_at timestamp, content string")


def test_report_from_tree(spark):
    means = {(r.job, r.partitioner, r.workers): r.mean_s
             for r in T.mean_timings(T.parse_timings(listing(spark))).collect()}
    assert means == {("pagerankDF", "no-url-partionner", 4): 0.5, ("pagerankRDD", "url-partionner", 1): 12.0,
                     ("pagerankRDD", "url-partionner", 2): 7.5}


def test_missing_cells_and_invalid_files(spark):
    timings = T.parse_timings(listing(spark))
    assert T.missing_timings(timings).count() == 13
    invalid = {r.path: r.reason for r in T.invalid_timer_files(listing(spark)).collect()}
    assert invalid == {"pagerankRDD/execution-2/url-partionner/timer/timer-2workers/part-00001": "not_a_number"}


def test_executions_include_runs_without_timer(spark):
    ex = {(r.job, r.execution) for r in T.list_executions(listing(spark)).collect()}
    assert ("pagerankRDD", "execution-3") in ex and len(ex) == 4


def test_empty_last_part_skips_the_run(spark):
    rows = [("pagerankDF/execution-1/url-partionner/timer/timer-1workers/part-00000", 3, None, "3.0"),
            ("pagerankDF/execution-1/url-partionner/timer/timer-1workers/part-00001", 0, None, " \r\n")]
    df = spark.createDataFrame(rows, "path string, size_bytes long, updated_at timestamp, content string")
    assert T.parse_timings(df).count() == 0
    assert [r.reason for r in T.invalid_timer_files(df).collect()] == ["empty"]


def test_numbers_follow_float_rules(spark):
    texts = [" 1_000.5\n", "1e3", "+inf", "NaN", ".5", "5.", "1__0", "1d", "ten", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from linkrank.functions.text import to_number
    got = [r.v for r in df.select(to_number(df.t).alias("v")).collect()]
    assert got[:3] == [1000.5, 1000.0, float("inf")]
    assert got[3] != got[3]
    assert got[4:6] == [0.5, 5.0]
    assert got[6:] == [None] * 5


def test_rank_outputs_are_read_back(spark):
    rows = [("pagerankDF/e/l/output-1workers/part-0.csv", 0, None, '"a,b",1.5\r\nc,2\n\nbad line\n'),
            ("pagerankRDD/e/l/output-2workers/part-00000", 0, None, "('x\\'y', 0.25)\n(\"q\", 1e-05)\n"),
            ("pagerankRDD/e/l/output-2workers/_SUCCESS", 0, None, ""),
            ("pagerankRDD/e/l/output-2workers/part-00001", 0, None, None)]
    df = spark.createDataFrame(rows, "path string, size_bytes long, updated_at timestamp, content string")
    got = sorted((r.url or "", r.rank or 0.0) for r in T.read_rank_outputs(df).collect())
    assert got == [("", 0.0), ("a,b", 1.5), ("c", 2.0), ("q", 1e-05), ("x'y", 0.25)]


def test_listing_a_real_folder(spark, scratch):
    for rel, text in TREE.items():
        full = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w") as fh:
            fh.write(text)
    objects = list_objects(spark, scratch)
    assert {r.path for r in objects.select("path").collect()} == set(TREE)
    means = {(r.job, r.workers): r.mean_s for r in T.mean_timings(T.parse_timings(objects)).collect()}
    assert means == {("pagerankDF", 4): 0.5, ("pagerankRDD", 1): 12.0, ("pagerankRDD", 2): 7.5}
