"""Named Parquet tables in one folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a link dump: ``line_no``, ``value``.

    Splitting lines is the costliest per-row step. When the dump arrives in
    parts for less than half of the session's cores (one large file with few
    row groups), the lines are spread evenly first; a dump stored in many files
    is read as it is, as moving all of it would cost more than a few idle cores."""
    lines = read_table(spark, folder, "link_lines")
    cores = spark.sparkContext.defaultParallelism
    if 2 * lines.rdd.getNumPartitions() < cores:
        lines = lines.repartition(cores, "line_no")
    return lines


def link_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Live link changes as a batch table."""
    return read_table(spark, folder, "link_feed")


def job_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking jobs as submitted, one row per submission (copies possible)."""
    return read_table(spark, folder, "job_submissions")


def run_files(spark: SparkSession, folder: str) -> DataFrame:
    """Object listing of a results bucket with each object's text."""
    return read_table(spark, folder, "run_files")


def link_feed_path(folder: str) -> tuple[str, str]:
    """The feed table as a stream source: the folder and the table's file."""
    return folder.rstrip("/"), "link_feed.parquet"


def run_files_path(folder: str) -> tuple[str, str]:
    """The bucket listing as a stream source: the folder and the table's file."""
    return folder.rstrip("/"), "run_files.parquet"


__all__ = ["read_table", "link_lines", "link_feed", "job_submissions", "run_files"]
