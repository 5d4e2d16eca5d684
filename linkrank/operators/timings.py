"""Run times recorded in a results bucket, from object listing to report.

A listing has ``path`` (relative to the bucket root), ``size_bytes``,
``updated_at`` and ``content``. Runs file their time as
``<job>/<execution>/<label>/timer/timer-<N>workers/part-*``; the RDD job
leaves several parts of which only the last holds the number.

Report rules: jobs ``pagerankRDD`` and ``pagerankDF``; labels exactly
``url-partionner`` and ``no-url-partionner``; workers 1 to 4. Executions of
a job are the second path segments of objects whose path starts with the job
name and contains ``execution-``. Per timer directory only the greatest path
containing ``part-`` is read (even if empty); the run is skipped when that
object is unreadable or its stripped text is not a number.

Everything here is grouping and joining on small keys; no step gathers the
listing on the driver.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import strip_whitespace, to_number
from ..session import ship_package

JOBS = ["pagerankRDD", "pagerankDF"]
LABELS = ["url-partionner", "no-url-partionner"]
WORKERS = [1, 2, 3, 4]
RUN_KEY = ["job", "execution", "partitioner", "workers"]
CELL_KEY = ["job", "partitioner", "workers"]

TIMER_FILE = r"^([^/]*)/([^/]*)/([^/]*)/timer/timer-([0-9]+)workers/(.+)$"
OUTPUT_FILE = r"^([^/]*)/([^/]*)/([^/]*)/output-([0-9]+)workers/([^/]+)$"
TIMER_DIR = r"^(([^/]*)/([^/]*)/([^/]*)/timer/timer-([0-9]+)workers)/.+$"
OUTPUT_DIR = r"^(([^/]*)/([^/]*)/([^/]*)/output-([0-9]+)workers)/.+$"


def _workers(text):
    return text.try_cast("int")


def scan_timer_files(listing: DataFrame) -> DataFrame:
    """Every timer part file with the labels taken from its path (no filtering
    of jobs, labels or worker counts)."""
    p = F.col("path")
    return listing.where(p.rlike(TIMER_FILE) & F.regexp_extract(p, TIMER_FILE, 5).contains("part-")).select(
        "path",
        F.regexp_extract(p, TIMER_FILE, 1).alias("job"),
        F.regexp_extract(p, TIMER_FILE, 2).alias("execution"),
        F.regexp_extract(p, TIMER_FILE, 3).alias("partitioner"),
        _workers(F.regexp_extract(p, TIMER_FILE, 4)).alias("workers"),
        "content",
    )


def last_part_files(candidates: DataFrame) -> DataFrame:
    """Per timer directory, the candidate whose path sorts last in byte order,
    whatever its content."""
    return candidates.groupBy(*RUN_KEY).agg(F.max(F.struct("path", "content")).alias("f")).select(
        *RUN_KEY, "f.path", "f.content")


def list_executions(listing: DataFrame, jobs: list[str] = JOBS) -> DataFrame:
    """Distinct ``(job, execution)``: second segment of every object path that
    starts with the job name and contains ``execution-``."""
    segment = F.element_at(F.split("path", "/"), 2)
    per_job = [
        listing.where(F.col("path").startswith(job) & F.col("path").contains("execution-")
                      & (F.size(F.split("path", "/")) >= 2))
        .select(F.lit(job).alias("job"), segment.alias("execution"))
        for job in jobs
    ]
    out = per_job[0]
    for df in per_job[1:]:
        out = out.unionByName(df)
    return out.distinct()


def report_candidates(listing: DataFrame) -> DataFrame:
    """Timer files the report may read: known job and label, 1 to 4 workers,
    a listed execution, and 'part-' in the path."""
    p = F.col("path")
    files = listing.where(p.rlike(TIMER_FILE) & p.contains("part-")).select(
        "path", "content",
        F.regexp_extract(p, TIMER_FILE, 1).alias("job"),
        F.regexp_extract(p, TIMER_FILE, 2).alias("execution"),
        F.regexp_extract(p, TIMER_FILE, 3).alias("partitioner"),
        F.regexp_extract(p, TIMER_FILE, 4).alias("n"),
    ).where(F.col("job").isin(JOBS) & F.col("partitioner").isin(LABELS)
            & F.col("n").isin([str(w) for w in WORKERS]))
    files = files.withColumn("workers", F.col("n").cast("int")).drop("n")
    # Adaptive execution broadcasts the execution list when it is small.
    return files.join(list_executions(listing), ["job", "execution"], "left_semi")


def chosen_timer_files(listing: DataFrame) -> DataFrame:
    """Per report timer directory, the last part file and its number (null
    when unreadable or not a number)."""
    chosen = last_part_files(report_candidates(listing))
    return chosen.withColumn("elapsed_s", to_number(F.col("content")))


def parse_timings(listing: DataFrame) -> DataFrame:
    """One timing per run kept: ``job, execution, partitioner, workers, elapsed_s``."""
    return chosen_timer_files(listing).where(F.col("elapsed_s").isNotNull()).select(*RUN_KEY, "elapsed_s")


def invalid_timer_files(listing: DataFrame) -> DataFrame:
    """Chosen timer files that give no run time, with the reason:
    ``unreadable`` (no content), ``empty`` (only whitespace) or
    ``not_a_number``."""
    chosen = chosen_timer_files(listing).where(F.col("elapsed_s").isNull())
    reason = (F.when(F.col("content").isNull(), "unreadable")
              .when(strip_whitespace(F.col("content")) == "", "empty")
              .otherwise("not_a_number"))
    return chosen.select("path", *RUN_KEY, reason.alias("reason"))


def mean_timings(timings: DataFrame) -> DataFrame:
    """Mean seconds per ``(job, partitioner, workers)`` over executions."""
    return timings.groupBy(*CELL_KEY).agg(F.avg("elapsed_s").alias("mean_s"), F.count(F.lit(1)).alias("runs"))


def grid(spark) -> DataFrame:
    """The configurations the experiment expects: jobs x labels x 1..4 workers."""
    rows = [(j, lab, w) for j in JOBS for lab in LABELS for w in WORKERS]
    return spark.createDataFrame(rows, "job string, partitioner string, workers int")


def missing_timings(timings: DataFrame) -> DataFrame:
    """Grid cells with no usable timing in any execution."""
    cells = timings.select(*CELL_KEY).distinct()
    return F.broadcast(grid(timings.sparkSession)).join(cells, CELL_KEY, "left_anti")


def missing_run_cells(listing: DataFrame, timings: DataFrame) -> DataFrame:
    """Per listed execution, the label x worker cells without a usable timing."""
    cells = F.array(*[F.struct(F.lit(lab).alias("partitioner"), F.lit(w).alias("workers"))
                      for lab in LABELS for w in WORKERS])
    expected = list_executions(listing).select("job", "execution", F.explode(cells).alias("c")).select(
        "job", "execution", "c.partitioner", "c.workers")
    return expected.join(timings.select(*RUN_KEY), RUN_KEY, "left_anti")


def execution_summary(listing: DataFrame, timings: DataFrame) -> DataFrame:
    """Per listed execution: cells timed, cells missing and total seconds."""
    per_exec = timings.groupBy("job", "execution").agg(
        F.count(F.lit(1)).alias("timed_cells"), F.sum("elapsed_s").alias("total_s"))
    cells = len(LABELS) * len(WORKERS)
    return list_executions(listing).join(per_exec, ["job", "execution"], "left").select(
        "job", "execution",
        F.coalesce("timed_cells", F.lit(0)).cast("long").alias("timed_cells"),
        (F.lit(cells) - F.coalesce("timed_cells", F.lit(0))).cast("long").alias("missing_cells"),
        F.coalesce("total_s", F.lit(0.0)).alias("total_s"))


def timing_extents(means: DataFrame) -> DataFrame:
    """Per job: largest worker count and slowest mean with data (1 and 0.0
    without), and whether it has any data."""
    spark = means.sparkSession
    jobs = spark.createDataFrame([(j,) for j in JOBS], "job string")
    ext = means.groupBy("job").agg(F.max("workers").alias("mw"), F.max("mean_s").alias("mm"),
                                   F.count(F.lit(1)).alias("cells"))
    return F.broadcast(jobs).join(ext, "job", "left").select(
        "job", F.coalesce("mw", F.lit(1)).cast("int").alias("max_workers"),
        F.coalesce("mm", F.lit(0.0)).alias("max_mean_s"),
        F.col("cells").isNotNull().alias("has_data"))


def scaling_series(means: DataFrame) -> DataFrame:
    """Per job and label, the (workers, mean_s) points in worker order."""
    return means.groupBy("job", "partitioner").agg(
        F.sort_array(F.collect_list(F.struct("workers", "mean_s"))).alias("points"))


def speedup_report(means: DataFrame) -> DataFrame:
    """Speedup and efficiency of each cell against its one-worker mean."""
    base = means.where(F.col("workers") == 1).select("job", "partitioner", F.col("mean_s").alias("base_s"))
    speedup = F.try_divide("base_s", "mean_s")
    return means.join(base, ["job", "partitioner"], "left").select(
        *CELL_KEY, "mean_s", speedup.alias("speedup"), (speedup / F.col("workers")).alias("efficiency"))


def _pair_means(means: DataFrame, key: list[str], split: str, first: str, second: str,
                names: tuple[str, str, str]) -> DataFrame:
    a = means.where(F.col(split) == first).select(*key, F.col("mean_s").alias(names[0]))
    b = means.where(F.col(split) == second).select(*key, F.col("mean_s").alias(names[1]))
    both = a.join(b, key, "full_outer")
    return both.select(*key, names[0], names[1], F.try_divide(names[0], names[1]).alias(names[2]))


def partitioner_effect(means: DataFrame) -> DataFrame:
    """Per job and worker count: partitioned and unpartitioned means and their ratio."""
    return _pair_means(means, ["job", "workers"], "partitioner", "url-partionner", "no-url-partionner",
                       ("partitioned_s", "unpartitioned_s", "ratio"))


def job_comparison(means: DataFrame) -> DataFrame:
    """Per label and worker count: RDD and DataFrame job means and DF/RDD."""
    out = _pair_means(means, ["partitioner", "workers"], "job", "pagerankDF", "pagerankRDD",
                      ("df_mean_s", "rdd_mean_s", "df_over_rdd"))
    return out.select("partitioner", "workers", "rdd_mean_s", "df_mean_s", "df_over_rdd")


def timing_spread(timings: DataFrame) -> DataFrame:
    """Runs, min, max, mean and sample standard deviation per cell."""
    return timings.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("runs"), F.min("elapsed_s").alias("min_s"), F.max("elapsed_s").alias("max_s"),
        F.avg("elapsed_s").alias("mean_s"), F.stddev_samp("elapsed_s").alias("stddev_s"))


def scaling_fit(runs: DataFrame, value: str = "elapsed_s") -> DataFrame:
    """Least-squares fit ``value = a + b / workers`` per job and label, for
    labels with runs at two or more worker counts; ``r2`` is null when all
    values are equal."""
    x, y = F.lit(1.0) / F.col("workers"), F.col(value)
    sums = runs.groupBy("job", "partitioner").agg(
        F.count(F.lit(1)).alias("runs"), F.countDistinct("workers").alias("counts"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"),
    ).where(F.col("counts") >= 2)
    n = F.col("runs")
    b = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (n * F.col("sxx") - F.col("sx") * F.col("sx"))
    fit = sums.select("job", "partitioner", "runs", b.alias("b"), F.col("sx"), F.col("sy")).select(
        "job", "partitioner", "runs", "b", ((F.col("sy") - F.col("b") * F.col("sx")) / F.col("runs")).alias("a"))
    # Residuals need the fitted line, so join it back: one row per job and label.
    resid = runs.join(F.broadcast(fit), ["job", "partitioner"]).withColumn(
        "err", y - F.col("a") - F.col("b") * x)
    mean_y = resid.groupBy("job", "partitioner").agg(F.avg(value).alias("my"))
    stats = resid.join(F.broadcast(mean_y), ["job", "partitioner"]).groupBy("job", "partitioner").agg(
        F.sum(F.col("err") * F.col("err")).alias("ss_res"),
        F.sum((y - F.col("my")) * (y - F.col("my"))).alias("ss_tot"))
    return fit.join(stats, ["job", "partitioner"]).select(
        "job", "partitioner", "a", "b", "runs",
        F.when(F.col("ss_tot") != 0, F.lit(1.0) - F.col("ss_res") / F.col("ss_tot")).alias("r2"))


def incomplete_run_dirs(listing: DataFrame) -> DataFrame:
    """Timer and output directories holding objects but no ``_SUCCESS``."""
    p = F.col("path")
    parts = []
    for kind, rx in (("timer", TIMER_DIR), ("output", OUTPUT_DIR)):
        parts.append(listing.where(p.rlike(rx)).select(
            F.regexp_extract(p, rx, 1).alias("directory"), F.lit(kind).alias("kind"),
            F.regexp_extract(p, rx, 2).alias("job"), F.regexp_extract(p, rx, 3).alias("execution"),
            F.regexp_extract(p, rx, 4).alias("partitioner"), _workers(F.regexp_extract(p, rx, 5)).alias("workers"),
            "path"))
    objects = parts[0].unionByName(parts[1])
    success = F.col("path") == F.concat(F.col("directory"), F.lit("/_SUCCESS"))
    return (objects.groupBy("directory", "kind", "job", "execution", "partitioner", "workers")
            .agg(F.count(F.lit(1)).alias("files"), F.max(success).alias("committed"))
            .where(~F.col("committed")).drop("committed")
            .select("directory", "kind", "job", "execution", "partitioner", "workers", "files"))


# ('url', rank) lines written by the RDD job: url quoted with ' or ".
TUPLE_LINE = r"""^\((['"])(.*)\1, (.*)\)$"""
# url,rank lines written by the DataFrame job, with standard CSV quoting.
CSV_LINE = r'''^(?:"((?:[^"]|"")*)"|([^",]*)),([^,"]*)$'''


def _literal(quote: str, raw: str):
    try:
        value = ast.literal_eval(quote + raw + quote)
    except (ValueError, SyntaxError):
        return None
    return value if isinstance(value, str) else None


@F.pandas_udf(StringType())
def _unquote_python(quotes: pd.Series, raws: pd.Series) -> pd.Series:
    return pd.Series([_literal(q, r) for q, r in zip(quotes, raws)], dtype=object)


def _unescape_python(quote, raw):
    """Undo backslash escapes of a quoted Python string; the Python step runs
    only on the rare urls holding a backslash."""
    return F.when(raw.contains("\\"), _unquote_python(quote, raw)).otherwise(raw)


def read_rank_outputs(listing: DataFrame) -> DataFrame:
    """Rows ``url, rank`` of stored rank outputs (``output-<N>workers/part-*``).

    One row per non-empty line; a line that does not parse gives nulls."""
    ship_package(listing.sparkSession)
    p = F.col("path")
    files = listing.where(p.rlike(OUTPUT_FILE) & F.regexp_extract(p, OUTPUT_FILE, 5).startswith("part-")
                          & F.col("content").isNotNull()).select(
        "path",
        F.regexp_extract(p, OUTPUT_FILE, 1).alias("job"),
        F.regexp_extract(p, OUTPUT_FILE, 2).alias("execution"),
        F.regexp_extract(p, OUTPUT_FILE, 3).alias("partitioner"),
        _workers(F.regexp_extract(p, OUTPUT_FILE, 4)).alias("workers"),
        F.explode(F.split("content", "\n")).alias("line"))
    line = F.regexp_replace("line", "\r$", "")
    files = files.withColumn("line", line).where(F.col("line") != "")
    l_ = F.col("line")
    csv_ok = l_.rlike(CSV_LINE)
    csv_url = F.when(l_.startswith('"'), F.regexp_replace(F.regexp_extract(l_, CSV_LINE, 1), '""', '"')) \
        .otherwise(F.regexp_extract(l_, CSV_LINE, 2))
    csv_rank = to_number(F.regexp_extract(l_, CSV_LINE, 3))
    tup_ok = l_.rlike(TUPLE_LINE)
    tup_url = _unescape_python(F.regexp_extract(l_, TUPLE_LINE, 1), F.regexp_extract(l_, TUPLE_LINE, 2))
    tup_rank = to_number(F.regexp_extract(l_, TUPLE_LINE, 3))
    is_df, is_rdd = F.col("job") == "pagerankDF", F.col("job") == "pagerankRDD"
    ok = (is_df & csv_ok & csv_rank.isNotNull()) | (is_rdd & tup_ok & tup_rank.isNotNull() & tup_url.isNotNull())
    url = F.when(is_df, csv_url).when(is_rdd, tup_url)
    rank = F.when(is_df, csv_rank).when(is_rdd, tup_rank)
    return files.select("path", "job", "execution", "partitioner", "workers",
                        F.when(ok, url).alias("url"), F.when(ok, rank).alias("rank"))


def compare_run_outputs(outputs: DataFrame) -> DataFrame:
    """Per job and url: runs reporting it and the range of their ranks."""
    parsed = outputs.where(F.col("url").isNotNull() & F.col("rank").isNotNull())
    per_run = parsed.groupBy("job", "url", "execution", "partitioner", "workers").agg(
        F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    return per_run.groupBy("job", "url").agg(
        F.count(F.lit(1)).alias("runs"), F.min("lo").alias("min_rank"), F.max("hi").alias("max_rank")
    ).withColumn("spread", F.col("max_rank") - F.col("min_rank"))
