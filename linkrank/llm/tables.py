"""Intermediate tables of long jobs, kept on storage that all executors share."""

from __future__ import annotations

from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_folder
from ..sources.workspace import remove_folder

#: Where the tables that this process stored lie.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: Bytes that a task gathers before it writes them. Tasks of wide rows share an executor's memory.
ROW_GROUP_BYTES = 32 << 20

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _freeing_shuffles(spark: SparkSession):
    """Let Spark delete an execution's shuffle files as soon as it ends."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the session's shared
    checkpoint folder and read it back.

    The result no longer depends on the steps that made it, so losing an
    executor repeats none of them, and their shuffle files are freed."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    with _freeing_shuffles(spark):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def remove(*tables: DataFrame) -> None:
    """Remove tables that :func:`stored` wrote and no later step reads."""
    for table in tables:
        remove_folder(table.sparkSession, _FOLDERS.pop(table))
