"""Batch merges of the live change feed into the dump's link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.edges import parse_edges
from ..operators.feed import apply_changes, deciding_changes, link_periods, valid_changes
from ..session import fresh_folder
from ..sources.tables import link_feed, link_lines
from ..sources.workspace import remove_folder
from . import history

LINK_STATE = ["src", "dst", "change_id", "emitted_at", "present"]


def base_link_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct links of the dump, as present links touched by no change."""
    pairs = parse_edges(link_lines(spark, folder)).select("src", "dst").distinct()
    return pairs.select("src", "dst", F.lit(None).cast("long").alias("change_id"),
                        F.lit(None).cast("timestamp").alias("emitted_at"), F.lit(True).alias("present"))


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge valid changes into a link-state table (with tombstones).

    Per link the newest change by ``(emitted_at, change_id)`` wins against
    the newest change already recorded; links no change touches keep their
    row. The merge is idempotent and order-independent."""
    decided = deciding_changes(changes).select(
        "src", "dst", "change_id", "emitted_at", (F.col("action") == "add").alias("present"))
    both = state.select(*LINK_STATE).unionByName(decided)
    newest = F.max(F.struct(F.col("emitted_at").isNotNull().alias("touched"), "emitted_at", "change_id",
                            "present"))
    return both.groupBy("src", "dst").agg(newest.alias("n")).select(
        "src", "dst", "n.change_id", "n.emitted_at", "n.present")


def unmerged_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The deciding changes of links for which ``state`` holds no change as new."""
    known = state.where("change_id is not null").select(
        "src", "dst", F.struct("emitted_at", "change_id").alias("_known"))
    decided = deciding_changes(changes)
    return decided.join(known, ["src", "dst"], "left").where(
        F.col("_known").isNull() | (F.struct("emitted_at", "change_id") > F.col("_known"))).drop("_known")


def merge_feed_into_edges(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the feed's changes into the dump's distinct link table below ``table``, one row per link.

    A merge writes the next version of the table, which readers take once it is complete. If the
    feed holds nothing new, nothing is written. The first merge starts from the dump, and removes
    that version once the merged one is complete."""
    root = table or fresh_folder(spark, "link-table")
    first = not history.committed_versions(spark, root)
    if first:
        history.commit(base_link_state(spark, folder), root, 0)
    current = history.latest(spark, root)
    new = unmerged_changes(current, valid_changes(link_feed(spark, folder)))
    if not new.isEmpty():
        version = history.committed_versions(spark, root)[-1]
        history.commit(merge_changes(current, new), root, version + 1)
        if first:
            remove_folder(spark, f"{root}/v={version}")
    return history.latest(spark, root).where("present").select("src", "dst", "change_id")


def feed_applied_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct links after applying the whole feed to the dump."""
    base = parse_edges(link_lines(spark, folder)).select("src", "dst").distinct()
    decided = deciding_changes(valid_changes(link_feed(spark, folder).dropDuplicates(["change_id"])))
    return apply_changes(base, decided)


def link_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Write the periods in which each link of the dump and the feed was present to ``table``,
    a new folder, and return them. :func:`~linkrank.operators.feed.links_at` reads the link
    graph of any time from it."""
    table = table or fresh_folder(spark, "link-history")
    base = parse_edges(link_lines(spark, folder)).select("src", "dst")
    link_periods(base, valid_changes(link_feed(spark, folder))).write.parquet(table)
    return spark.read.parquet(table)
