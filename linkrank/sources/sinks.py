"""Writers that file a run's ranks and run time under its labels.

Layout below a root folder::

    <job>/<execution>/<label>/output-<N>workers/part-*
    <job>/<execution>/<label>/timer/timer-<N>workers/part-*
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class RunLabels:
    """Where one run files its results."""

    job: str
    execution: str
    partitioner: str
    workers: int
    output: str | None = None
    timer: str | None = None

    @property
    def label(self) -> str:
        return self.partitioner.lower()

    def output_path(self, root: str) -> str:
        name = self.output or f"output-{self.workers}workers"
        return f"{root.rstrip('/')}/{self.job}/{self.execution}/{self.label}/{name}"

    def timer_path(self, root: str) -> str:
        name = self.timer or f"timer-{self.workers}workers"
        return f"{root.rstrip('/')}/{self.job}/{self.execution}/{self.label}/timer/{name}"


def write_ranks_csv(ranks: DataFrame, path: str) -> None:
    """One headerless ``url,rank`` CSV file, replacing an earlier one.

    Ranks should already be materialised: only the final write runs in a
    single task, never the ranking itself."""
    ranks.select("url", "rank").coalesce(1).write.mode("overwrite").option("escape", '"').csv(path)


def rank_tuple_line(url, rank):
    """``('url', rank)`` with the url single-quoted, backslash and quote escaped."""
    quoted = F.regexp_replace(F.regexp_replace(url, r"\\", r"\\\\"), "'", r"\\'")
    return F.concat(F.lit("('"), quoted, F.lit("', "), rank.cast("string"), F.lit(")"))


def write_ranks_text(ranks: DataFrame, path: str) -> None:
    """Text parts of ``('url', rank)`` lines; fails if ``path`` exists."""
    ranks.select(rank_tuple_line(F.col("url"), F.col("rank")).alias("value")) \
        .write.mode("errorifexists").text(path)


def write_timing(spark: SparkSession, elapsed_s: float, path: str, fmt: str = "csv") -> None:
    """A one-value file holding the elapsed seconds (CSV replaces, text fails if present)."""
    df = spark.createDataFrame([(float(elapsed_s),)], T.StructType([T.StructField("elapsed_s", T.DoubleType())]))
    if fmt == "csv":
        df.coalesce(1).write.mode("overwrite").csv(path)
    else:
        df.select(F.col("elapsed_s").cast("string").alias("value")).coalesce(1) \
            .write.mode("errorifexists").text(path)
