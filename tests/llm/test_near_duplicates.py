"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from linkrank.llm.near_duplicates import near_duplicates
from linkrank.sources.tables import read_table

WORDS = re.compile(r"[^ \t-\r]+")
SCHEMA = "doc_id long, text string, component_id string"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def shingles(text):
    words = WORDS.findall(lowered(text))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected(rows, percent):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    full = sorted(i for i in sets if sets[i])
    for k, a in enumerate(full):
        for b in full[k + 1:]:
            x, y = sets[a], sets[b]
            if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    lo, hi = sorted((top(a), top(b)))
                    root[hi] = lo
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def found(df, threshold):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df, threshold).collect()}


def test_every_link_of_a_corpus(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for percent in (80, 85):
        assert found(docs, percent / 100) == expected(rows, percent)


def test_odd_rows(spark):
    """Made-up texts: empty, short, repeated, edited, in chains, and one very long."""
    rng = random.Random(4)
    base = [f"w{rng.randrange(5000)}" for _ in range(400)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE\ttwo"), (6, "one two three"), (7, "Éa b"), (8, "éa b")]
    for i in range(90):  # each differs from the last in three words
        base[rng.randrange(400)] = base[rng.randrange(400)] = base[rng.randrange(400)] = f"new{i}"
        rows.append((100 + i, " ".join(base)))
    rows += [(300, " ".join(base)), (301, "x " * 60_000), (302, "x " * 70_000)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    assert found(df, 0.85) == expected(rows, 85)


def test_empty_table_null_and_repeated_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    df = spark.createDataFrame([(None, "a b", ""), (None, "a b", ""), (9, "a b", ""), (9, "a b", "")], SCHEMA)
    got = sorted(map(tuple, near_duplicates(df).collect()), key=str)
    assert got == [(9, 1, 9, True)] * 2 + [(None, 1, None, True)] * 2
