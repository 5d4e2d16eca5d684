"""A training corpus from raw documents: drop poor and toxic texts, keep one of
each group of near duplicates, drop benchmark text, mix the sources, and deal
the result into shards.

Each stage takes a session, the documents that the last one kept and the folder
of the other tables, and returns documents with the columns it got; the last
one adds each document's shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.decontamination import benchmark_passages
from linkrank.llm.mixing import mix_sources
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.sharding import even_tree, shard_documents
from linkrank.llm.tables import stored
from linkrank.llm.weak_labels import quality_scores
from linkrank.sources.tables import read_table

SHARDS = 24


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id isn't in ``dropped``. Documents without an id stay."""
    return docs.join(dropped.select(F.col("doc_id").alias("_dropped")).distinct(),
                     F.col("doc_id") == F.col("_dropped"), "left_anti")


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return _without(docs, quality_scores(docs, read_table(spark, folder, "labels")).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates. Rows that repeat an id are
    copies of one document, of which one stays."""
    kept = _without(docs, near_duplicates(docs).where("not kept"))
    named = kept.where("doc_id is not null").dropDuplicates(["doc_id"])
    return named.unionByName(kept.where("doc_id is null"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return _without(docs, benchmark_passages(docs, read_table(spark, folder, "benchmark")).where("contaminated"))


def _fingerprint(docs: DataFrame) -> Column:
    """128 bits that tell rows apart by all their columns, as ids can be null or repeat."""
    values = [x for c in docs.columns for x in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("second"), *values).alias("b"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, up to twice. Equal
    rows are kept once and repeated as often as all of them are taken."""
    rows = docs.withColumn("_row", _fingerprint(docs))
    times = stored(mix_sources(rows, id_col="_row").where("epochs > 0").groupBy("_row").agg(
        F.sum("epochs").cast("int").alias("_times")), "mix-times")
    taken = rows.dropDuplicates(["_row"]).join(times, "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document with its shard and its place there."""
    return shard_documents(docs, even_tree(SHARDS), keep_columns=True).drop("grown_shard")


STAGES = [
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
