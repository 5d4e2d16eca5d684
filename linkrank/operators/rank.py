"""Damped iterative rank propagation over a link table.

Semantics (the experiment's jobs, not textbook PageRank):

* ``E`` is the edge table, a bag (repeated links count again) or a set.
* ``d(u)`` counts the edges of ``E`` leaving ``u``.
* Round 0 ranks every source 1.0; pages that are only targets are absent.
* Round k+1 ranks exactly the pages ``v`` having an edge ``(u, v)`` from a
  page ``u`` ranked in round k, with ``teleport + damping * sum r_k(u)/d(u)``.
* A page receiving nothing is dropped, the rank of pages without out-links
  is lost, and nothing is normalised.

Physical design, for link tables far larger than memory:

* Edges are hash-partitioned by source, there collapsed to one row per distinct
  pair with its multiplicity and the source's degree, and persisted. Each round
  joins ranks to that table without moving it.
* Contributions are summed per target with a partial (map-side) sum before
  the one shuffle of the round, so a hub target costs one row per task.
* Sources whose fan-out exceeds a partition's fair share ("hot" sources)
  would make one join task do most of the work. Their edges are kept apart,
  spread over all partitions by ``(src, dst)``, and joined to a broadcast of
  just their ranks. With ``n`` partitions fewer than ``n`` sources can have
  more than an ``n``-th of all lines, which bounds the broadcast. Hot sources
  are set apart before the links are partitioned.
* Pages are keyed in the loop by a 64-bit hash of their name, so the cached
  link table, every join and every shuffle carry 8-byte keys instead of page
  names that can run to thousands of characters. The build checks the keys are
  collision-free (and falls back to 128-bit hashes if not, and from these to
  the names); names come back through a join with a name table partitioned
  like the ranks, which moves no rows.
* Every round's ranks are checkpointed to the session's checkpoint folder:
  the plan stays one round deep and a lost executor costs one round. The
  round runs with as many shuffle partitions as the link table has parts and
  without adaptive re-planning, so the checkpointed ranks keep their hash
  partitioning by url and the next round's join moves neither side: each
  round has exactly one shuffle, of partial sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..sources.workspace import remove_folder

DAMPING = 0.85
TELEPORT = 0.15


def page_key(name) -> Column:
    """128-bit key of a page name: xxHash64 of the name under two seeds."""
    return F.struct(F.xxhash64(name).alias("h1"), F.xxhash64(F.lit("page-key"), name).alias("h2"))


#: Keys of page names, shortest first.
KEYS = (F.xxhash64, page_key)


@dataclass
class LinkTable:
    """Edges prepared for ranking.

    ``cold``: ``src, dst, mult, deg, fanout`` (the source's edges and distinct targets) hash-partitioned by ``src`` into
    ``partitions`` parts and persisted. ``hot``: the same columns for hot
    sources, spread by pair; ``hot_sources``: their urls, fewer than
    ``partitions``. ``sources``: every source once.
    """

    cold: DataFrame
    hot: DataFrame | None
    hot_sources: DataFrame | None
    sources: DataFrame
    partitions: int
    dedup: bool
    names: DataFrame | None = None
    #: Makes the loop key of a page name, if there is a name table.
    key: Callable[[Column], Column] | None = None
    #: Hash-partition contributions by target before summing. Off by default:
    #: it moves one row per link before any partial sum.
    contributions_by_target: bool = False
    #: All links as :func:`send_in_one_read` reads them, once it has run.
    sliced: DataFrame | None = None
    #: Every frame persisted while building the table, released together.
    cached: list = field(default_factory=list)

    def initial_ranks(self) -> DataFrame:
        """Round 0: every source ranked 1.0 (in loop keys)."""
        return self.sources.select(F.col("src").alias("url"), F.lit(1.0).alias("rank"))

    def encode(self, ranks: DataFrame) -> DataFrame:
        """Ranks by page name to ranks by loop key."""
        if self.names is None:
            return ranks.select("url", "rank")
        return ranks.select(self.key(F.col("url")).alias("url"), "rank")

    def decode(self, ranks: DataFrame) -> DataFrame:
        """``ranks``, or any rows by loop key ``url``, to rows by page name. The name
        table is partitioned like the ranks, so the join moves no rows."""
        if self.names is None:
            return ranks
        others = [c for c in ranks.columns if c != "url"]
        return ranks.hint("shuffle_hash").join(self.names, ranks.url == self.names.key).select(
            F.col("name").alias("url"), *others)

    def release(self) -> None:
        """Drop the cached tables."""
        for df in self.cached:
            df.unpersist()
        self.cached.clear()


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_sources(degrees: DataFrame, count: str, n: int) -> DataFrame:
    """``src`` of the sources that hold more than an ``n``-th of the sum of
    ``count``; there are fewer than ``n``."""
    total = degrees.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    return degrees.where(F.col(count) * n > total).select("src")


def join_degrees(links: DataFrame, degrees: DataFrame, hot: DataFrame) -> DataFrame:
    """``links`` with their source's columns of ``degrees``. Links of ``hot``
    sources meet a broadcast of those few rows where they are, so no task gets
    all links of one source."""
    few = F.broadcast(degrees.join(F.broadcast(hot), "src", "left_semi"))
    rest = links.join(F.broadcast(hot), "src", "left_anti").join(degrees, "src")
    return rest.unionByName(links.join(few, "src"))


def prepare_links(
    edges: DataFrame,
    dedup: bool = True,
    partitions: int | None = None,
    encode: bool = True,
    copies: str | None = None,
) -> LinkTable:
    """Build the persisted link table from ``(src, dst)`` edges.

    ``dedup`` ignores repeated links (set semantics); otherwise each repeat
    counts again in the degree and the sum (bag semantics). ``partitions``
    defaults to ``spark.sql.shuffle.partitions`` so each round's aggregation
    output lines up with the link table without another shuffle. When
    ``copies`` names a column, ``edges`` already holds distinct pairs with
    their line counts in it (so both modes can share one count).
    """
    spark, n = edges.sparkSession, partitions or shuffle_partitions(edges)
    names, key = _page_names(edges, n) if encode else (None, None)
    ends = [(key(F.col(c)) if key else F.col(c)).alias(c) for c in ("src", "dst")]
    mult = F.col(copies).cast("long") if copies else F.lit(1).cast("long")
    # From here on only keys move, and the links but once.
    lines = edges.select(*ends, mult.alias("mult")).persist(StorageLevel.MEMORY_AND_DISK)
    counts = lines.groupBy("src").agg(F.count(F.lit(1)).alias("lines")).persist(StorageLevel.MEMORY_AND_DISK)
    hot_urls = hot_sources(counts, "lines", n).persist(StorageLevel.MEMORY_AND_DISK)
    crowded = hot_urls.count()
    counts.unpersist()
    total = F.lit(1).cast("long") if dedup else F.sum("mult")
    degrees = {"deg": F.sum("mult"), "fanout": F.count(F.lit(1))}
    hot = hot_list = None
    with round_settings(spark, n):
        # Repeats of a link, and all links of a source, are in one part by now.
        rest = lines.join(F.broadcast(hot_urls), "src", "left_anti").repartition(n, "src")
        of_source = Window.partitionBy("src")
        cold = rest.groupBy("src", "dst").agg(total.alias("mult")).select(
            "*", *[d.over(of_source).alias(name) for name, d in degrees.items()]).persist(StorageLevel.MEMORY_AND_DISK)
        cold.count()
        sources = cold.select("src").distinct()
        if crowded:
            pairs = lines.join(F.broadcast(hot_urls), "src", "left_semi").groupBy("src", "dst").agg(total.alias("mult")).persist(StorageLevel.MEMORY_AND_DISK)
            few = pairs.groupBy("src").agg(*[d.alias(name) for name, d in degrees.items()])
            hot = pairs.join(F.broadcast(few), "src").persist(StorageLevel.MEMORY_AND_DISK)
            hot.count()
            pairs.unpersist()
            hot_list = hot_urls.select(F.col("src").alias("url"))
            sources = sources.unionByName(hot_urls)
    lines.unpersist()
    cached = [df for df in (cold, hot, hot_urls, names) if df is not None]
    return LinkTable(cold, hot, hot_list, sources, n, dedup, names, key, cached=cached)


def _page_names(edges: DataFrame, n: int):
    """Name table ``(key, name)`` partitioned like the ranks, and what makes the keys: the
    shortest hash that no two names share. ``(None, None)`` when there is none."""
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
    for key in KEYS:
        names = endpoints.select(key(F.col("name")).alias("key"), "name").repartition(n, "key")
        names = names.persist(StorageLevel.MEMORY_AND_DISK)
        if names.groupBy("key").count().where(F.col("count") > 1).isEmpty():
            return names, key
        names.unpersist()
    return None, None


def send_along_links(links: LinkTable, values: DataFrame, **shares: Column) -> DataFrame:
    """``dst`` and the columns ``shares`` for every link whose source is a ``url`` of ``values``. The
    shares may use the columns of both tables."""
    sent = [share.alias(name) for name, share in shares.items()]
    near = values.hint("shuffle_hash")
    cold = links.cold.join(near, links.cold.src == near.url).select("dst", *sent)
    if links.hot is None:
        return cold
    few = values.join(F.broadcast(links.hot_sources), "url", "left_semi")
    return cold.unionByName(links.hot.join(F.broadcast(few), links.hot.src == few.url).select("dst", *sent))


def send_in_one_read(links: LinkTable, values: DataFrame, **shares: Column) -> DataFrame:
    """As :func:`send_along_links`, but ``values`` occurs once in the plan, so that a plan of many rounds
    that aren't stored grows by one step with each, and doesn't double. For this, hot sources are copied
    to every slice of their links, which costs one more shuffle of ``values``."""
    if links.hot is None:
        return send_along_links(links, values, **shares)
    n = links.partitions
    if links.sliced is None:
        hot = links.hot.withColumn("slice", F.pmod(F.xxhash64("dst"), F.lit(n)).cast("int"))
        links.sliced = links.cold.withColumn("slice", F.lit(0)).unionByName(hot).repartition(n, "src", "slice").persist(StorageLevel.MEMORY_AND_DISK)
        links.cached.append(links.sliced)
    slices = F.broadcast(links.hot_sources.select("url", F.sequence(F.lit(0), F.lit(n - 1)).alias("slices")))
    copied = values.join(slices, "url", "left").withColumn("slice", F.explode(F.coalesce("slices", F.array(F.lit(0))))).hint("shuffle_hash")
    joined = links.sliced.join(copied, (links.sliced.src == copied.url) & (links.sliced.slice == copied.slice))
    return joined.select("dst", *[share.alias(name) for name, share in shares.items()])


def contributions(links: LinkTable, ranks: DataFrame, send=send_along_links) -> DataFrame:
    """Rank shares ``(dst, contrib)`` sent along every link: ``rank / deg``
    once per copy of the link."""
    return send(links, ranks.select("url", "rank"), contrib=(F.col("rank") / F.col("deg")) * F.col("mult"))


def rank_step(links: LinkTable, ranks: DataFrame, damping: float = DAMPING,
              teleport: float = TELEPORT, send=send_along_links) -> DataFrame:
    """One round: sum contributions per target, then damp and shift. Rounds whose ranks aren't
    stored need :func:`send_in_one_read` to ``send`` them."""
    contribs = contributions(links, ranks, send)
    if links.contributions_by_target:
        contribs = contribs.repartition(links.partitions, "dst")
    sums = contribs.groupBy("dst").agg(F.sum("contrib").alias("total"))
    return sums.select(F.col("dst").alias("url"),
                       (F.col("total") * F.lit(damping) + F.lit(teleport)).alias("rank"))


@contextmanager
def round_settings(spark, partitions: int):
    """Plan a round with ``partitions`` shuffle parts and a fixed plan."""
    keys = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.enabled": "false"}
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def materialize(ranks: DataFrame) -> DataFrame:
    """Write ranks to the session's checkpoint folder and cut the lineage."""
    checkpoint_dir(ranks.sparkSession)
    return ranks.checkpoint(eager=True)


def stored_path(ranks: DataFrame) -> str:
    """The folder to which :func:`materialize` wrote ``ranks``."""
    return ranks._jdf.queryExecution().logical().rdd().getCheckpointFile().get()


def discard(ranks: DataFrame | None) -> None:
    """Remove ranks that :func:`materialize` wrote and no later step reads."""
    if ranks is not None:
        remove_folder(ranks.sparkSession, stored_path(ranks))


def rank_rounds(
    links: LinkTable,
    rounds: int,
    start: DataFrame | None = None,
    start_round: int = 0,
    damping: float = DAMPING,
    teleport: float = TELEPORT,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(k, ranks_k)`` for k from ``start_round`` to ``rounds``, each
    materialised and keyed by loop key (see :meth:`LinkTable.decode`).
    ``start`` (ranks by page name) defaults to the initial ranks."""
    spark = links.cold.sparkSession
    with round_settings(spark, links.partitions):
        first = links.encode(start) if start is not None else links.initial_ranks()
        ranks = materialize(first.repartition(links.partitions, "url"))
    yield start_round, ranks
    for k in range(start_round + 1, rounds + 1):
        with round_settings(spark, links.partitions):
            ranks = materialize(rank_step(links, ranks, damping, teleport))
        yield k, ranks


def compared_rounds(links: LinkTable, rounds: int) -> Iterator[tuple[int, DataFrame, Row]]:
    """As :func:`rank_rounds` from the start, with one row on how each round differs from the one
    before: ``pages`` and ``total_rank``, ``dropped`` and ``gained`` pages, and ``l1_change`` and
    ``max_change`` of the ranks, where an absent rank counts as 0. Round 0 is compared with itself.

    Both rounds lie in the same parts, so comparing them moves no rows. Only the ranks of the round
    yielded last stay stored."""
    before = None
    change = F.abs(F.coalesce("cur", F.lit(0.0)) - F.coalesce("old", F.lit(0.0)))
    for k, ranks in rank_rounds(links, rounds):
        cur = ranks.select("url", F.col("rank").alias("cur"))
        old = (ranks if before is None else before).select("url", F.col("rank").alias("old"))
        with round_settings(ranks.sparkSession, links.partitions):
            row = cur.join(old.hint("shuffle_hash"), "url", "full_outer").agg(
                F.count("cur").alias("pages"), F.coalesce(F.sum("cur"), F.lit(0.0)).alias("total_rank"),
                F.count(F.when(F.col("cur").isNull(), 1)).alias("dropped"), F.count(F.when(F.col("old").isNull(), 1)).alias("gained"),
                F.coalesce(F.sum(change), F.lit(0.0)).alias("l1_change"), F.coalesce(F.max(change), F.lit(0.0)).alias("max_change")).first()
        discard(before)
        before = ranks
        yield k, ranks, row


def last_ranks(links: LinkTable, iterations: int, damping: float = DAMPING, teleport: float = TELEPORT) -> DataFrame:
    """Ranks after ``iterations`` rounds, by loop key. Those of earlier rounds are removed."""
    ranks = None
    for _, new in rank_rounds(links, max(iterations, 0), damping=damping, teleport=teleport):
        discard(ranks)
        ranks = new
    return ranks


def pagerank(
    edges: DataFrame,
    iterations: int = 10,
    dedup: bool = True,
    partitions: int | None = None,
    damping: float = DAMPING,
    teleport: float = TELEPORT,
    contributions_by_target: bool = False,
    **link_options,
) -> DataFrame:
    """Ranks ``(url, rank)`` after ``iterations`` rounds (round 0 if fewer
    than one). Set semantics with ``dedup``, bag semantics without.
    ``contributions_by_target`` repartitions each round's contributions by
    target before the sum (the same ranks, more data moved)."""
    links = prepare_links(edges, dedup=dedup, partitions=partitions, **link_options)
    links.contributions_by_target = contributions_by_target
    ranks = last_ranks(links, iterations, damping, teleport)
    result = materialize(links.decode(ranks))
    discard(ranks)
    links.release()
    return result


def rank_in_both_modes(links: LinkTable, iterations: int = 10) -> DataFrame:
    """``url, rank_bag, rank_set``, by loop key: ranks that count repeated links and ranks that ignore
    them, from ``links`` that hold the repeats.

    Both modes rank the same pages in every round, so one loop carries both sums."""
    modes = {"rank_bag": (F.col("rank_bag") / F.col("deg")) * F.col("mult"), "rank_set": F.col("rank_set") / F.col("fanout")}
    with round_settings(links.cold.sparkSession, links.partitions):
        ranks = materialize(links.sources.select(F.col("src").alias("url"), *[F.lit(1.0).alias(m) for m in modes]).repartition(links.partitions, "url"))
        for _ in range(iterations):
            sums = send_along_links(links, ranks, **modes).groupBy(F.col("dst").alias("url")).agg(
                *[(F.sum(m) * F.lit(DAMPING) + F.lit(TELEPORT)).alias(m) for m in modes])
            before, ranks = ranks, materialize(sums)
            discard(before)
    return ranks
