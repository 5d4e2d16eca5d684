"""The run-time comparison report and its companion views, over the object
listing of a results bucket (the ``run_files`` table, or
:func:`linkrank.sources.bucket.list_objects` for a real folder tree)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import timings as T
from ..session import fresh_folder
from ..sources.tables import run_files


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return run_files(spark, folder)


def _timings(spark: SparkSession, folder: str) -> DataFrame:
    return T.parse_timings(_listing(spark, folder))


def _means(spark: SparkSession, folder: str) -> DataFrame:
    return T.mean_timings(_timings(spark, folder))


def scan_timer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every timer part file with job, execution, label and workers from its path."""
    return T.scan_timer_files(_listing(spark, folder))


def last_part_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per timer directory, the part file whose name sorts last, whatever it holds."""
    return T.last_part_files(T.scan_timer_files(_listing(spark, folder)))


def parse_timings(spark: SparkSession, folder: str) -> DataFrame:
    """One run time per run kept by the report's rules."""
    return _timings(spark, folder)


def runtime_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean run time by job, partitioner label and worker count."""
    return _means(spark, folder).drop("runs")


def list_executions(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's execution names with their position in byte order."""
    ex = T.list_executions(_listing(spark, folder))
    return ex.withColumn("position", F.row_number().over(
        Window.partitionBy("job").orderBy("execution")).cast("int"))


def missing_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the 16-cell grid with no usable run time in any execution."""
    return T.missing_timings(_timings(spark, folder))


def missing_run_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed execution, the label and worker cells with no usable run time."""
    listing = _listing(spark, folder)
    return T.missing_run_cells(listing, T.parse_timings(listing))


def execution_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and execution: cells timed, cells missing and total seconds."""
    listing = _listing(spark, folder)
    return T.execution_summary(listing, T.parse_timings(listing))


def timing_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: largest worker count and slowest mean with data, and whether it has any."""
    return T.timing_extents(_means(spark, folder))


def scaling_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean time by worker count per job and label, in worker order."""
    return T.scaling_series(_means(spark, folder))


def speedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Speedup and parallel efficiency of each cell against its one-worker mean."""
    return T.speedup_report(_means(spark, folder))


def partitioner_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Mean time with and without URL partitioning per job and worker count."""
    return T.partitioner_effect(_means(spark, folder))


def job_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """DataFrame job against RDD job mean time per label and worker count."""
    return T.job_comparison(_means(spark, folder))


def timing_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, range, mean and sample deviation of run times per cell."""
    return T.timing_spread(_timings(spark, folder))


def runtime_scaling_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of run time as a + b / workers per job and label."""
    return T.scaling_fit(_timings(spark, folder))


def invalid_timer_files(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Chosen timer files that give no run time, written to a quarantine
    table (``quarantine``, a new folder by default) and returned from it."""
    path = quarantine or fresh_folder(spark, "timer-quarantine")
    T.invalid_timer_files(_listing(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def incomplete_run_dirs(spark: SparkSession, folder: str) -> DataFrame:
    """Timer and output directories with files but no _SUCCESS marker."""
    return T.incomplete_run_dirs(_listing(spark, folder))


def read_rank_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rank outputs of earlier runs read back as url and rank rows."""
    return T.read_rank_outputs(_listing(spark, folder))


def compare_run_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and url: runs reporting it and the range of their ranks."""
    return T.compare_run_outputs(T.read_rank_outputs(_listing(spark, folder)))
