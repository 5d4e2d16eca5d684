"""Quality, decontamination, mixing and sharding on small tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

from linkrank.llm import queries
from linkrank.llm.decontamination import benchmark_passages
from linkrank.llm.mixing import mix_sources
from linkrank.llm.sharding import Shard, even_tree, shard_documents
from linkrank.llm.weak_labels import quality_scores
from linkrank.sources.tables import read_table

SCHEMA = "doc_id long, text string, source string, shard string, component string, toxic string, n_hit string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def table(spark, rows):
    """Rows of id, text and source, with columns named like those that are made."""
    return spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], SCHEMA)


#: Made up for the tests: nulls, blanks, repeated rows, and a very long text.
ODD = [(1, None, "a"), (2, "", None), (3, " \n", "b"), (4, "one two three", "a"), (4, "one two three", "a"),
       (None, "no id here", None), (5, "Öl ist gut. " * 20_000, "b"), (6, "x", "c")]


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def passages(docs, items):
    """Words inside windows that items have too, by comparing every window."""
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[i:i + n])].add(item)
    lengths = {len(k) for k in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (at := windows.get(tuple(w[i:i + n]))) is not None:
                    hit |= set(range(i, i + n))
                    found |= at
        out[doc] = (len(w), len(hit), sorted(map(str, found - {None})))
    return out


def found(df):
    return {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in df.collect()}


def test_benchmark_passages_of_a_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    expected = passages([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert found(benchmark_passages(docs, items)) == expected
    assert any(hit for _, hit, _ in expected.values())
    got = {r.doc_id: r.items_sha256 for r in queries.contaminated_documents(spark, folder).collect()}
    assert got == {d: hashlib.sha256(",".join(i).encode()).hexdigest() for d, (_, _, i) in expected.items()}


def test_odd_benchmark_rows(spark):
    items = [(1, "one TWO"), (2, ""), (3, None), (None, "gut öl"), (5, "x"), (6, " ".join(map(str, range(30)))), (6, "x")]
    docs = [*ODD, (7, "ends with one two", "a"), (8, "a b " + " ".join(map(str, range(5, 16))) + " 40", "a")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert found(benchmark_passages(table(spark, docs), tests)) == passages([d[:2] for d in docs], items)
    assert benchmark_passages(table(spark, docs), tests.limit(0)).where("contaminated").count() == 0
    assert benchmark_passages(table(spark, []), tests).count() == 0


def test_mix_meets_its_targets(spark, data_dir):
    rows = queries.mixed_documents(spark, f"{data_dir}/sf0.01").collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    # Share 150% by weight, and deal out again what sources can't take.
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, left = set(), 1.5 * sum(sizes.values())
    while True:
        rest = left - sum(2 * sizes[s] for s in full)
        share = {s: rest * weight[s] / sum(weight[x] for x in names if x not in full) for s in names if s not in full}
        over = {s for s, x in share.items() if x > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for s in names:
        assert abs(target[s] - share.get(s, 2 * sizes[s])) < 1e-6 * target[s]
        assert abs(taken[s] - target[s]) <= max(r.size for r in rows if r.source == s) / 2 + 1


def test_mix_of_odd_rows(spark):
    rows = mix_sources(table(spark, ODD)).collect()
    assert len(rows) == len(ODD) and all(r.taken <= 2 * r.size for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(table(spark, ODD[::-1])).collect()))
    assert mix_sources(table(spark, [])).count() == 0


def test_shards(spark):
    docs = table(spark, [*ODD, *[(100 + i, f"text {i}", "a") for i in range(3000)]])
    rows = shard_documents(docs, even_tree(24), even_tree(25)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert len(rows) == 3000 + len(ODD) and sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 200
    byte_size = {r.doc_id: (r.size, r.text_crc32) for r in rows}
    assert byte_size[1] == (8, 0) and byte_size[5] == (8 + len(ODD[6][1].encode()), zlib.crc32(ODD[6][1].encode()))
    assert shard_documents(table(spark, []), even_tree(3)).count() == 0


def test_weights_move_only_what_they_must(spark):
    docs = table(spark, [(i, "", "") for i in range(4000)])
    tree = even_tree(24)
    heavier = [Shard(s.number, s.region, s.rack, 3.0 if s.number == 5 else 1.0) for s in tree]
    rows = shard_documents(docs, tree, heavier).collect()
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert moved and all(r.grown_shard // 12 == 0 for r in moved)  # into the region that gained weight


def test_quality_on_labelled_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = queries.document_quality(spark, folder).withColumnRenamed("toxic", "score").join(
        read_table(spark, folder, "labels"), "doc_id").collect()
    clean = [r.kept for r in rows if r.quality == 1 and r.toxic == 0]
    assert sum(clean) >= 0.99 * len(clean)
    for bad in ([r.kept for r in rows if r.toxic == 1], [r.kept for r in rows if r.quality == 0]):
        assert sum(bad) <= 0.1 * len(bad)


def test_quality_of_odd_rows(spark):
    """The insults are made up for the test."""
    docs = table(spark, [*ODD, (9, "### $$$ %%% " * 9, "a"), (10, "You stupid idiot, you moron. Go away now.", "a"),
                         *[(100 + i, f"Plain words, number {i}, stand here." + " ### $$$ %%%" * (i % 10 == 0)
                            + " You stupid idiot, moron." * (i % 10 == 5), "a") for i in range(300)]])
    kept = {r.doc_id: r.kept for r in quality_scores(docs).collect()}
    assert kept[1] and kept[2] and kept[3] and kept[4] and not kept[9] and not kept[10]
    assert quality_scores(table(spark, [])).count() == 0
