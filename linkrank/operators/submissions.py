"""Ranking jobs as submitted: argument checks, restart chains, and the link
from a submission to the run time it recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import to_integer
from ..session import checkpoint_dir

USAGE_ARGS = 8


def unique_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission (identical repeated rows count once)."""
    return submissions.dropDuplicates(["submission_id"])


def validate_arguments(submissions: DataFrame) -> DataFrame:
    """Check the eight positional arguments as the jobs' entry point does and
    derive settings and output paths.

    ``argv``: input, iterations, bucket, output name, timer name, execution,
    worker count, partitioner label. ``reason`` is ``usage`` (not eight
    arguments), ``iterations`` or ``workers`` (not an integer), else null.
    """
    subs = unique_submissions(submissions)
    argv = F.col("argv")
    iterations, workers = to_integer(F.get(argv, F.lit(1))), to_integer(F.get(argv, F.lit(6)))
    reason = (F.when(F.size(argv) != USAGE_ARGS, "usage")
              .when(iterations.isNull(), "iterations")
              .when(workers.isNull(), "workers"))
    job = F.regexp_replace(F.element_at(F.split("script", "/"), -1), r"\.py$", "")
    label = F.lower(F.get(argv, F.lit(7)))
    base = F.concat_ws("/", job, F.get(argv, F.lit(5)), label)
    df = subs.select("submission_id", job.alias("job"), reason.alias("reason"), iterations.alias("it"),
                     workers.alias("wk"), label.alias("label"), F.get(argv, F.lit(5)).alias("ex"),
                     F.concat_ws("/", base, F.get(argv, F.lit(3))).alias("op"),
                     F.concat_ws("/", base, F.lit("timer"), F.get(argv, F.lit(4))).alias("tp"))
    valid = F.col("reason").isNull()
    return df.select(
        "submission_id", "job", valid.alias("valid"), "reason",
        F.when(valid, F.col("it")).alias("iterations"), F.when(valid, F.col("wk")).alias("workers"),
        F.when(valid, F.col("label") == "url-partionner").alias("partitioned"),
        F.when(valid, F.col("ex")).alias("execution"),
        F.when(valid, F.col("op")).alias("output_path"), F.when(valid, F.col("tp")).alias("timer_path"))


def run_keys(submissions: DataFrame) -> DataFrame:
    """Valid submissions keyed by the run they file: job, execution,
    lower-cased label and the worker count named by the timer folder."""
    subs = unique_submissions(submissions)
    argv = F.col("argv")
    valid = (F.size(argv) == USAGE_ARGS) & to_integer(F.get(argv, F.lit(1))).isNotNull() & to_integer(F.get(argv, F.lit(6))).isNotNull()
    return subs.where(valid).select(
        "submission_id",
        F.regexp_replace(F.element_at(F.split("script", "/"), -1), r"\.py$", "").alias("job"),
        F.get(argv, F.lit(5)).alias("execution"), F.lower(F.get(argv, F.lit(7))).alias("partitioner"),
        F.regexp_extract(F.get(argv, F.lit(4)), r"^timer-([0-9]+)workers$", 1).try_cast("int").alias("workers"),
        to_integer(F.get(argv, F.lit(1))).alias("iterations"))


def cluster_worker_mismatch(submissions: DataFrame) -> DataFrame:
    """Submissions whose worker-count argument differs from the cluster size
    (``rank-cluster-<M>w``)."""
    subs = unique_submissions(submissions)
    argv = F.col("argv")
    m = F.regexp_extract("cluster", r"-([0-9]+)w$", 1).try_cast("int")
    w = to_integer(F.get(argv, F.lit(6)))
    return subs.where((F.size(argv) == USAGE_ARGS) & F.col("cluster").rlike(r"-[0-9]+w$") & w.isNotNull()
                      & (m != w)).select("submission_id", "cluster", m.alias("cluster_workers"),
                                         w.alias("argv_workers"))


def restart_chains(submissions: DataFrame, max_steps: int = 64) -> DataFrame:
    """Follow ``retry_of`` back to each chain's first try by pointer jumping:
    every step replaces a pointer by its target's pointer, so a chain of
    length L resolves in about log2(L) joins. A ``retry_of`` naming no listed
    submission starts a chain at that row."""
    checkpoint_dir(submissions.sparkSession)
    subs = unique_submissions(submissions).select("submission_id", "retry_of", "submitted_at")
    ids = subs.select(F.col("submission_id").alias("retry_of"))
    parent = subs.join(ids.withColumn("known", F.lit(True)), "retry_of", "left").select(
        "submission_id", "submitted_at",
        F.when(F.col("known"), F.col("retry_of")).otherwise(F.col("submission_id")).alias("root"))
    parent = parent.checkpoint()
    for _ in range(max_steps):
        hop = parent.select(F.col("submission_id").alias("root"), F.col("root").alias("next"))
        moved = parent.join(hop, "root", "left").select(
            "submission_id", "submitted_at", F.coalesce("next", "root").alias("root"),
            (F.coalesce("next", "root") != F.col("root")).alias("changed"))
        moved = moved.checkpoint()
        parent = moved.drop("changed")
        if not moved.where("changed").limit(1).count():
            break
    else:
        raise ValueError("retry_of names form a cycle")
    last = F.max(F.struct("submitted_at", "submission_id"))
    return (parent.groupBy("root").agg(F.count(F.lit(1)).alias("attempts"), last.alias("last"))
            .where(F.col("attempts") >= 2)
            .select(F.col("root").alias("first_id"), "attempts", F.col("last.submission_id").alias("last_id"),
                    F.col("last.submitted_at").alias("last_submitted_at")))
