"""Intermediate tables of jobs that run in rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_folder


class Workspace:
    """A new folder on storage that all executors share, for the tables that one job writes
    between its rounds. A written table doesn't depend on the steps that made it, so a lost
    executor repeats none of them, and Spark knows its size when it plans the next join.

    ``finish`` writes the job's result to a folder of its own and removes all tables made here."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.root = fresh_folder(spark, f"{name}-steps")
        self.made: list[str] = []
        self.paths: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back."""
        path = f"{self.root}/{len(self.made)}"
        self.made.append(path)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[table] = path
        return table

    def together(self, tables: list[DataFrame]) -> DataFrame:
        """All rows of stored tables of one schema, as one scan."""
        return self.spark.read.schema(tables[0].schema).parquet(*[self.paths[t] for t in tables])

    def drop(self, *tables: DataFrame) -> None:
        """Remove stored tables that no later step reads."""
        for table in tables:
            remove_folder(self.spark, self.paths.pop(table))

    def finish(self, df: DataFrame) -> DataFrame:
        """Write the result ``df``, remove the intermediate tables and return the result."""
        path = fresh_folder(self.spark, self.name)
        df.write.parquet(path)
        self.drop(*list(self.paths))
        return self.spark.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
