"""Queries joining submitted jobs with the run times they recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import submissions as S
from ..operators import timings as T
from ..session import fresh_folder
from ..sources.tables import job_submissions, run_files
from . import history


def validate_job_arguments(spark: SparkSession, folder: str) -> DataFrame:
    """Each submission's arguments checked, with settings and output paths."""
    return S.validate_arguments(job_submissions(spark, folder))


def cluster_worker_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions whose worker-count argument differs from their cluster's size."""
    return S.cluster_worker_mismatch(job_submissions(spark, folder))


def resubmitted_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Restart chains of resubmitted jobs, back to their first try."""
    return S.restart_chains(job_submissions(spark, folder))


def _timed_submissions(spark: SparkSession, folder: str) -> DataFrame:
    keys = S.run_keys(job_submissions(spark, folder))
    return keys.join(T.parse_timings(run_files(spark, folder)), T.RUN_KEY)


def run_config_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid submission with the time recorded at its output location."""
    return _timed_submissions(spark, folder).select(
        "submission_id", "job", "execution", "partitioner", "workers", "iterations", "elapsed_s")


def submission_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per configuration: distinct executions submitted, timed and missing."""
    submitted = S.run_keys(job_submissions(spark, folder)).select(*T.RUN_KEY).distinct()
    timed = T.parse_timings(run_files(spark, folder)).select(*T.RUN_KEY).withColumn("timed", F.lit(1))
    both = submitted.join(timed, T.RUN_KEY, "left")
    return both.groupBy(*T.CELL_KEY).agg(
        F.count(F.lit(1)).alias("submitted"), F.count("timed").alias("timed")
    ).withColumn("missing", F.col("submitted") - F.col("timed"))


def runtime_predictor(spark: SparkSession, folder: str, iterations: int = 10,
                      max_workers: int = 8) -> DataFrame:
    """Predicted run time of configurations never timed.

    Recorded runs are joined with their submissions to get seconds per
    round; per job and label a line ``a + b / workers`` is fitted to those
    (``basis`` 'fit'), falling back to the label's mean per round when its
    runs cover a single worker count ('mean'). Candidates are every job,
    label and worker count from 1 to ``max_workers`` plus every submitted
    configuration, minus those with a recorded run. ``predicted_s`` is for
    ``iterations`` rounds.
    """
    runs = _timed_submissions(spark, folder).where(F.col("iterations") > 0).withColumn(
        "per_round_s", F.col("elapsed_s") / F.col("iterations"))
    fit = T.scaling_fit(runs.where(F.col("partitioner").isin(T.LABELS)), "per_round_s").select(
        "job", "partitioner", "a", "b")
    means = runs.groupBy("job", "partitioner").agg(F.avg("per_round_s").alias("m"),
                                                   F.count(F.lit(1)).alias("runs_used"))
    grid = spark.createDataFrame(
        [(j, lab, w) for j in T.JOBS for lab in T.LABELS for w in range(1, max_workers + 1)],
        "job string, partitioner string, workers int")
    submitted = S.run_keys(job_submissions(spark, folder)).select(*T.CELL_KEY)
    candidates = grid.unionByName(submitted).where(F.col("workers") > 0).distinct()
    untried = candidates.join(runs.select(*T.CELL_KEY).distinct(), T.CELL_KEY, "left_anti")
    joined = untried.join(fit, ["job", "partitioner"], "left").join(means, ["job", "partitioner"], "left")
    per_round = F.when(F.col("a").isNotNull(), F.col("a") + F.col("b") / F.col("workers")).otherwise(F.col("m"))
    return joined.select(
        *T.CELL_KEY, (per_round * F.lit(iterations)).alias("predicted_s"),
        F.when(F.col("a").isNotNull(), "fit").when(F.col("m").isNotNull(), "mean").alias("basis"),
        F.coalesce("runs_used", F.lit(0)).alias("runs_used"))


def merge_timing_history(spark: SparkSession, listing: DataFrame, root: str) -> DataFrame:
    """Upsert the runs of ``listing`` into the timing history at ``root``.

    Keyed by job, execution, partitioner and workers. Per key the timer file
    with the greatest path decides, in its latest version, even when it holds
    no number; the history keeps it so that merging the same listing again, or
    in any order or batches, gives the same runs."""
    chosen = T.chosen_timer_files(listing)
    stamped = chosen.join(listing.select("path", "updated_at"), "path").select(
        *T.RUN_KEY, "path", "elapsed_s", "updated_at")
    current = history.latest(spark, root)
    versions = history.committed_versions(spark, root)
    merged = stamped if current is None else current.unionByName(stamped)
    best = F.max(F.struct("path", "updated_at", "elapsed_s"))
    table = merged.groupBy(*T.RUN_KEY).agg(best.alias("b")).select(
        *T.RUN_KEY, "b.path", "b.elapsed_s", "b.updated_at")
    history.commit(table, root, (versions[-1] + 1) if versions else 0)
    return history.latest(spark, root).where(F.col("elapsed_s").isNotNull()).select(
        *T.RUN_KEY, "elapsed_s", "updated_at")


def timing_history_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the bucket listing into a timing history table and return it."""
    return merge_timing_history(spark, run_files(spark, folder), root or fresh_folder(spark, "timing-history"))
