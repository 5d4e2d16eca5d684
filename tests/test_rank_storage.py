"""What rankings leave on disk, and the measured cost of storing rounds."""

import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators import rank
from linkrank.operators.edges import parse_edges
from linkrank.operators.rank import prepare_links, rank_step, send_in_one_read
from linkrank.sources.tables import link_lines


def folders(spark):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return {name for name in os.listdir(root) if name.startswith("rdd-")}


def test_a_plan_of_rounds_not_stored_grows_by_the_same_with_each(spark, data_dir):
    links = prepare_links(parse_edges(link_lines(spark, f"{data_dir}/sf0.001")), partitions=64)
    assert links.hot is not None
    ranks, sizes, steps = links.initial_ranks(), [], []
    for _ in range(6):
        ranks = rank_step(links, ranks, send=send_in_one_read)
        steps.append(ranks)
        sizes.append(ranks._jdf.queryExecution().analyzed().toString().count("Aggregate ["))
    assert sizes[5] - sizes[4] == sizes[1] - sizes[0]
    stored = links.initial_ranks()
    for _ in range(2):
        stored = rank_step(links, stored)
    expected = {r.url: r["rank"] for r in stored.collect()}
    assert {r.url: r["rank"] for r in steps[1].collect()} == pytest.approx(expected, rel=1e-9)
    links.release()


def test_names_that_share_a_short_key_get_longer_ones(spark, data_dir, monkeypatch):
    edges = parse_edges(link_lines(spark, f"{data_dir}/sf0.001"))
    expected = {r.url: r["rank"] for r in rank.pagerank(edges, 3).collect()}
    links = prepare_links(edges)
    assert links.cold.schema["src"].dataType.typeName() == "long"
    links.release()

    def few(name):
        return F.xxhash64(name) % 100

    for keys in ((few, rank.page_key), (few,)):
        monkeypatch.setattr(rank, "KEYS", keys)
        assert {r.url: r["rank"] for r in rank.pagerank(edges, 3).collect()} == pytest.approx(expected, rel=1e-9)
