"""Ranks on small graphs, against values computed by hand in exact fractions."""

from __future__ import annotations

import pytest

from linkrank.operators.rank import pagerank, prepare_links, rank_rounds

GRAPHS = {
    "cycle": ["ab", "bc", "ca"],
    "basic": ["ab", "ac", "bc", "ca"],
    "dup": ["ab", "ab", "ac", "ba", "ca"],
    "dangling": ["ab", "ba", "ac"],
    "source": ["sa", "ab", "ba"],
    "chain": ["ab", "bc", "cd"],
    "loop": ["aa", "ab", "ba"],
}

# (graph, modes, {round: expected ranks}); a page not listed must be absent.
BOTH = (True, False)
CASES = [
    ("cycle", BOTH, {10: {"a": 1, "b": 1, "c": 1}}),
    ("basic", BOTH, {1: {"a": 1, "b": 0.575, "c": 1.425}, 2: {"a": 1.36125, "b": 0.575, "c": 1.06375},
                     10: {"a": 1.166739176, "b": 0.643249412, "c": 1.190011412}}),
    ("dup", (True,), {1: {"a": 1.85, "b": 0.575, "c": 0.575},
                      10: {"a": 1.369003652, "b": 0.815498174, "c": 0.815498174}}),
    ("dup", (False,), {1: {"a": 1.85, "b": 0.716666667, "c": 0.433333333},
                       10: {"a": 1.369003652, "b": 1.037330899, "c": 0.593665449}}),
    ("dangling", BOTH, {0: {"a": 1, "b": 1}, 1: {"a": 1, "b": 0.575, "c": 0.575},
                        10: {"a": 0.437921765, "b": 0.338731488, "c": 0.338731488}}),
    ("source", BOTH, {0: {"a": 1, "b": 1, "s": 1}, 1: {"a": 1.85, "b": 1}, 10: {"a": 1, "b": 1.196874404}}),
    ("chain", BOTH, {1: {"b": 1, "c": 1, "d": 1}, 3: {"d": 1}, 4: {}}),
    ("loop", BOTH, {1: {"a": 1.425, "b": 0.575}, 10: {"a": 1.298188273, "b": 0.701811727}}),
]


def edges_of(spark, name):
    return spark.createDataFrame([(e[0], e[1]) for e in GRAPHS[name]], "src string, dst string")


def as_dict(df):
    return {r.url: r.rank for r in df.collect()}


@pytest.mark.parametrize("graph,modes,expected", CASES)
def test_golden(spark, graph, modes, expected):
    for dedup in modes:
        links = prepare_links(edges_of(spark, graph), dedup=dedup)
        got = {k: as_dict(links.decode(r)) for k, r in rank_rounds(links, max(expected)) if k in expected}
        links.release()
        for k, want in expected.items():
            assert set(got[k]) == set(want), (graph, dedup, k)
            for url, value in want.items():
                assert got[k][url] == pytest.approx(value, abs=1e-9), (graph, dedup, k, url)


@pytest.mark.parametrize("dedup", BOTH)
def test_hot_sources_give_same_ranks(spark, dedup):
    # Every source with two or more targets goes to the broadcast path.
    edges = edges_of(spark, "dup").unionByName(edges_of(spark, "basic"))
    plain = as_dict(pagerank(edges, 10, dedup=dedup))
    hot = as_dict(pagerank(edges, 10, dedup=dedup, partitions=64))
    assert plain.keys() == hot.keys()
    for url in plain:
        assert hot[url] == pytest.approx(plain[url], abs=1e-12)


def test_partition_count_does_not_change_ranks(spark):
    edges = edges_of(spark, "dup").unionByName(edges_of(spark, "loop"))
    base = as_dict(pagerank(edges, 10, dedup=False))
    for n in (1, 3, 5):
        other = as_dict(pagerank(edges, 10, dedup=False, partitions=n))
        assert base.keys() == other.keys()
        assert all(other[u] == pytest.approx(base[u], abs=1e-12) for u in base)


def test_set_mode_equals_bag_mode_on_distinct_edges(spark):
    edges = edges_of(spark, "dup")
    assert as_dict(pagerank(edges, 10, dedup=True)) == pytest.approx(
        as_dict(pagerank(edges.distinct(), 10, dedup=False)), abs=1e-12)


def test_negative_rounds_return_round_zero(spark):
    assert as_dict(pagerank(edges_of(spark, "source"), -3)) == {"a": 1.0, "b": 1.0, "s": 1.0}


def _round_exchanges(node) -> int:
    """Shuffles of the round itself; cached link-table scans are leaves."""
    name = node.nodeName()
    if name == "InMemoryTableScan":
        return 0
    children = node.children()
    return (name == "Exchange") + sum(_round_exchanges(children.apply(i)) for i in range(children.size()))


def test_round_plan_moves_no_link_rows(spark):
    from linkrank.operators.rank import round_settings, materialize, rank_step
    links = prepare_links(edges_of(spark, "basic"), dedup=True, partitions=4)
    with round_settings(spark, links.partitions):
        ranks = materialize(links.initial_ranks().repartition(links.partitions, "url"))
        executed = rank_step(links, ranks)._jdf.queryExecution().executedPlan()
        plan, exchanges = executed.toString(), _round_exchanges(executed)
    links.release()
    # One exchange: the partial sums by target. Neither join side moves.
    assert exchanges == 1, plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_link_table_is_dealt_out_once(spark):
    links = prepare_links(edges_of(spark, "basic"), dedup=True, partitions=1)
    plan = links.cold._jdf.queryExecution().executedPlan()
    while plan.nodeName() != "InMemoryTableScan":
        plan = plan.children().apply(0)
    cached = plan.relation().cachedPlan()
    exchanges, text = _round_exchanges(cached), cached.toString()
    links.release()
    # Repeats are dropped and degrees counted where the links lie.
    assert exchanges == 1, text


@pytest.mark.parametrize("dedup", BOTH)
def test_hashed_keys_give_same_ranks_as_names(spark, dedup):
    edges = edges_of(spark, "dup").unionByName(edges_of(spark, "dangling"))
    hashed = as_dict(pagerank(edges, 10, dedup=dedup, encode=True))
    named = as_dict(pagerank(edges, 10, dedup=dedup, encode=False))
    assert hashed.keys() == named.keys()
    assert all(hashed[u] == pytest.approx(named[u], abs=1e-12) for u in named)


@pytest.mark.parametrize("partitions", [1, 64])
def test_ranking_leaves_nothing_cached(spark, partitions):
    before = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    pagerank(edges_of(spark, "dup").unionByName(edges_of(spark, "basic")), 3, partitions=partitions).collect()
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == before
