"""Link dumps stored as text files (one link per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump file or folder as text lines (``value``), on any Hadoop URI."""
    return spark.read.text(path)
