"""Which pages reach which along links: distances from a page, and groups of pages that
reach each other.

Links are prepared as for ranking: keyed, and kept where their source belongs. A search
goes on from newly reached pages only, so over all its rounds it moves one key for each
link at most. It takes as many rounds as the longest of the shortest ways, few in a link
graph, and ends when a round reaches nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Workspace
from .rank import LinkTable, discard, materialize, prepare_links, round_settings, send_along_links


def all_links(links: LinkTable) -> DataFrame:
    """``src, dst, mult`` of every link."""
    both = links.cold if links.hot is None else links.cold.unionByName(links.hot)
    return both.select("src", "dst", "mult")


def turned(links: LinkTable) -> LinkTable:
    """The same links, each from its target to its source."""
    back = all_links(links).select(F.col("dst").alias("src"), F.col("src").alias("dst"), "mult")
    return prepare_links(back, partitions=links.partitions, encode=False, copies="mult")


def page_names(links: LinkTable) -> DataFrame:
    """``page``, its key in ``links``, and ``url`` of every page."""
    if links.names is not None:
        return links.names.select(F.col("key").alias("page"), F.col("name").alias("url"))
    return all_links(links).select(F.explode(F.array("src", "dst")).alias("page")).distinct().select("page", F.col("page").alias("url"))


def distances(links: LinkTable, start: DataFrame, pages: DataFrame) -> DataFrame:
    """``page`` and ``distance``, the fewest links from any ``page`` of ``start``, for every one of
    all ``pages``; null for those that can't be reached from there."""
    with round_settings(start.sparkSession, links.partitions):
        begun = start.select("page", F.lit(0).alias("distance")).distinct()
        known = materialize(pages.select("page").repartition(links.partitions, "page").join(begun, "page", "left"))
        rounds = 0
        while not (new := known.where(F.col("distance") == rounds)).isEmpty():
            rounds += 1
            ahead = send_along_links(links, new.select(F.col("page").alias("url"))).select(F.col("dst").alias("page")).distinct()
            # Both sides are dealt out by page, so only the keys sent along links have moved.
            both = known.join(ahead.withColumn("_next", F.lit(rounds)).hint("shuffle_hash"), "page", "left")
            before, known = known, materialize(both.select("page", F.coalesce("distance", "_next").alias("distance")))
            discard(before)
    return known


def most_linked(links: LinkTable) -> DataFrame:
    """``page`` of the target of the most distinct links, of several the one with the least url."""
    counts = all_links(links).groupBy(F.col("dst").alias("page")).count()
    most = counts.agg(F.max("count").alias("count"))
    return counts.join(F.broadcast(most), "count").join(page_names(links), "page").orderBy("url").select("page").limit(1)


def _search(links: DataFrame, start: DataFrame, work: Workspace) -> DataFrame:
    """``page`` of all pages that ``start`` reaches along ``links``, a few stored ``src, dst`` pairs."""
    levels = [work.store(start.select("page").distinct())]
    while not levels[-1].isEmpty():
        ahead = links.join(levels[-1], F.col("src") == F.col("page")).select(F.col("dst").alias("page")).distinct()
        levels.append(work.store(ahead.join(work.together(levels), "page", "left_anti")))
    return work.together(levels)


def trim(links: DataFrame, work: Workspace) -> DataFrame:
    """Drop links until all that are left come from a linked page and lead to a linking
    one. Links on cycles always stay."""
    before, now = None, links.count()
    while now != before:
        kept = links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi").join(
            links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst")
        links, before = work.store(kept), now
        now = links.count()
    return links


def _first_ancestors(links: DataFrame, work: Workspace) -> DataFrame:
    """For every page of ``links`` the first of itself and all pages that reach it: ``page,
    first``. The page with the most in-links comes before all others, so the largest group is
    told apart at once; the rest are in the order of their keys."""
    hub = links.groupBy(F.col("dst").alias("page")).count().orderBy(F.desc("count"), "page").limit(1).select("page", F.lit(False).alias("rest"))
    pages = work.store(links.select(F.explode(F.array("src", "dst")).alias("page")).distinct().join(F.broadcast(hub), "page", "left").select(
        "page", F.struct(F.coalesce("rest", F.lit(True)).alias("rest"), F.col("page").alias("root")).alias("first")))
    changes = [pages]
    while changes[-1].count():
        told = links.join(changes[-1], F.col("src") == F.col("page")).groupBy(F.col("dst").alias("page")).agg(F.min("first").alias("new"))
        known = work.together(changes).join(told.select("page"), "page", "left_semi").groupBy("page").agg(F.min("first").alias("first"))
        changes.append(work.store(told.join(known, "page").where("new < first").select("page", F.col("new").alias("first"))))
    return work.store(work.together(changes).groupBy("page").agg(F.min("first").alias("first")).select("page", F.col("first.root").alias("first")))


def _around(links: LinkTable, page: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """The group of the one ``page``: all pages that it reaches and that reach it, and the links on
    which other groups may lie. A group is reached by the page or reaches it as a whole or not at
    all, so these are the links between pages outside that are alike in both."""
    back = turned(links)
    pages = page_names(links)
    after, before = distances(links, page, pages), distances(back, page, pages)
    back.release()
    reached, reaching = (table.select("page", F.col("distance").isNotNull().alias(name)) for table, name in ((after, "reached"), (before, "reaching")))
    sides = work.store(reached.join(reaching, "page").select("page", F.struct("reached", "reaching").alias("side")))
    discard(after)
    discard(before)
    group = sides.where("side.reached and side.reaching").select("page")
    left = all_links(links).where("src != dst").select("src", "dst")
    for end in ("src", "dst"):
        left = left.join(sides.select(F.col("page").alias(end), F.col("side").alias(f"_{end}")), end)
    outside = left.where("_src = _dst and not (_src.reached and _src.reaching)")
    return group, work.store(outside.select("src", "dst"))


def strong_components(graph: LinkTable, work: Workspace) -> DataFrame:
    """``page`` and ``root``, a page of its group, for every page that shares a cycle with
    another page.

    The group of the most linked page, which holds most of a link graph, is found by a search from
    that page in both directions. On the links left, trimming drops all outside and between cycles
    that it can. Each page then learns the first page that reaches it. Pages of a group learn the
    same one, so links between pages that learned different ones go; a group is complete when its
    first page belongs to it, and is found by a search from that page against the links. What is
    left starts anew."""
    hub = work.store(most_linked(graph))
    core, links = _around(graph, hub, work)
    root = F.broadcast(hub.select(F.col("page").alias("root")))
    found = [work.store(core.crossJoin(root).select("page", "root"))]
    links = trim(links, work)
    while links.count():
        first = _first_ancestors(links, work)
        there = first.select(F.col("page").alias("dst"), F.col("first").alias("_same"))
        inside = work.store(links.join(first, F.col("src") == F.col("page")).join(there, "dst").where("first = _same").select("src", "dst"))
        back = inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        group = _search(back, first.where("page = first"), work)
        found.append(work.store(first.join(group, "page").select("page", F.col("first").alias("root"))))
        links = trim(inside.join(group.withColumnRenamed("page", "src"), "src", "left_anti"), work)
    return work.together(found)
