"""A results bucket (or any folder tree) as an object listing.

The listing has the schema of a bucket inventory: ``path`` relative to the
root, ``size_bytes``, ``updated_at`` and ``content`` (the object's text).
Object metadata comes from the file system's recursive listing, which also
sees the ``_SUCCESS`` markers and empty part files that Spark's file sources
skip; bodies are read by the executors with the ``binaryFile`` source, and
only when ``content`` is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.schemas import RUN_FILES


def _list_files(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    qualified = fs.makeQualified(base).toString().rstrip("/")
    it = fs.listFiles(base, True)
    while it.hasNext():
        status = it.next()
        full = status.getPath().toString()
        yield (full[len(qualified) + 1:], status.getLen(),
               dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc).replace(tzinfo=None),
               full)


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List every file below ``root`` (any depth) with its text."""
    root = root.rstrip("/")
    meta = spark.createDataFrame(list(_list_files(spark, root)),
                                 "path string, size_bytes long, updated_at timestamp, full_path string")
    bodies = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
              .select(F.col("path").alias("full_path"), F.decode(F.col("content"), "UTF-8").alias("body")))
    joined = meta.join(bodies, "full_path", "left")
    content = F.when(F.col("size_bytes") == 0, F.lit("")).otherwise(F.col("body"))
    return joined.select("path", "size_bytes", "updated_at", content.alias("content")).select(
        *[F.col(f.name).cast(f.dataType) for f in RUN_FILES.fields])
