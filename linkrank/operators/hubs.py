"""Hub and authority scores (Kleinberg, "Authoritative sources in a hyperlinked environment").

A page is a good authority if good hubs link to it, and a good hub if it links to good
authorities. Each round sums hubs along the links and then authorities against them, and
scales both to length 1. The links are prepared once in each direction as for ranking,
so a sum joins scores to links where these lie, and shuffles only partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rank import LinkTable, discard, materialize, prepare_links, round_settings, send_along_links
from .reach import turned


def _summed(links: LinkTable, scores: DataFrame, stored: list[DataFrame]) -> DataFrame:
    """For each target of ``links`` the sum of its sources' scores, all scaled to length 1:
    ``url, score``. Only the last two sums stay in ``stored``."""
    with round_settings(scores.sparkSession, links.partitions):
        sums = materialize(send_along_links(links, scores, score=F.col("score")).groupBy(F.col("dst").alias("url")).agg(F.sum("score").alias("score")))
    stored.append(sums)
    if len(stored) > 2:
        discard(stored.pop(0))
    length = sums.agg(F.sqrt(F.sum(F.col("score") * F.col("score")))).first()[0]
    return sums.select("url", (F.col("score") / F.lit(length or 1.0)).alias("score"))


def hub_authority_scores(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """``url, hub, authority`` of every page of the ``(src, dst)`` edges after ``rounds`` rounds (at
    least one). Repeated edges count once. A page without out-links is no hub, one without
    in-links no authority: their scores are 0."""
    ahead = prepare_links(edges, dedup=True)
    back = turned(ahead)
    hubs = ahead.sources.select(F.col("src").alias("url"), F.lit(1.0).alias("score"))
    stored: list[DataFrame] = []
    for _ in range(max(rounds, 1)):
        authorities = _summed(ahead, hubs, stored)
        hubs = _summed(back, authorities, stored)
    both = hubs.withColumnRenamed("score", "hub").join(authorities.withColumnRenamed("score", "authority"), "url", "full")
    scores = both.select("url", F.coalesce("hub", F.lit(0.0)).alias("hub"), F.coalesce("authority", F.lit(0.0)).alias("authority"))
    if ahead.names is not None:
        scores = scores.join(ahead.names, scores.url == ahead.names.key).select(F.col("name").alias("url"), "hub", "authority")
    result = materialize(scores)
    for sums in stored:
        discard(sums)
    ahead.release()
    back.release()
    return result
