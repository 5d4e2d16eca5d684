"""Language identification, neighbour search and language-model scores."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd

from linkrank.llm import class_model, neighbours, queries
from linkrank.llm.class_model import score_texts
from linkrank.llm.languages import predict_languages, typical_grams
from linkrank.llm.neighbours import nearest_neighbours
from linkrank.sources.tables import read_table


def test_languages_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = queries.document_languages(spark, folder).join(
        read_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id").collect()
    held = [r.lang == r.lang_pred for r in rows if r.held_out and r.lang]
    assert len(rows) == 10_000 and sum(held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "en"), (2, "", "en"), (3, "12 !?", None), (4, "the cat and the dog", "en"), (5, "der Hund und die Katze", "de"),
         (5, "der Hund und die Katze", "de"), (None, "the dog", "en"), (6, "und der", None), (7, "x", None)],
        "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in predict_languages(docs, typical_grams(docs)).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", 5: "de", None: "en", 6: "de", 7: "de"}
    assert predict_languages(docs.limit(0), typical_grams(docs.limit(0))).count() == 0
    assert {r.lang_pred for r in predict_languages(docs, typical_grams(docs.limit(0))).collect()} == {"und"}


def nearest(rows, k=20):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    for i, v in rows:
        if i % 20 == 0:
            score = vectors @ np.array(v, float)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            yield i, [(int(ids[j]), float(score[j])) for j in order]


def test_neighbours_against_all_vectors(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, folder, "embeddings").collect()]
    found = {}
    for r in sorted(queries.embedding_neighbours(spark, folder).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    right = total = 0
    for query, expected in nearest(rows):
        assert len(found[query]) == 20 and found[query] == sorted(found[query], key=lambda x: (-x[1], x[0]))
        right += len({i for i, _ in expected} & {i for i, _ in found[query]})
        total += 20
    assert right >= 0.93 * total


def test_neighbours_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0, 0.0]), (20, None), (40, [0.0, 0.0, 0.0]), (60, [1.0, None, 0.0]), (80, [float("nan"), 1.0, 0.0]),
            *[(100 + i, [1.0, 0.0, 0.0]) for i in range(1, 60)]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(df, df.where("vec_id = 0 or vec_id < 100")).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(i, 100 + i, 1.0) for i in range(1, 21)]
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_neighbours_in_small_tables(spark):
    vectors = np.random.RandomState(0).normal(size=(15, 64))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = Counter(r.query_id for r in nearest_neighbours(df, df).collect())
    assert got == {i: 14 for i in range(15)}


def test_neighbours_across_blocks(spark, monkeypatch):
    vectors = np.random.RandomState(1).normal(size=(300, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[8].tolist()), (301, vectors[9].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = sorted(nearest_neighbours(df, df.where("vec_id % 20 = 0")).collect())
    monkeypatch.setattr(neighbours, "VECTORS", 50)
    monkeypatch.setattr(neighbours, "QUERIES", 4)
    assert sorted(nearest_neighbours(df, df.where("vec_id % 20 = 0")).collect()) == whole and len(whole) == 15 * 20


def test_a_vector_is_compared_in_one_group_for_each_block_of_queries():
    block = pd.DataFrame({"id": range(1000), "vector": list(np.random.RandomState(2).normal(size=(1000, 16)))})
    found = neighbours._ranked(20, neighbours.PROBED)(block[:50], block)
    assert found.groupby("query_id").size().tolist() == [20] * 50


def tokens(text):
    return re.findall(r"[^ \t-\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


def test_likelihoods_of_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = {r.doc_id: tokens(r.text) for r in read_table(spark, folder, "documents").collect()}
    held = {i for i in docs if zlib.crc32(str(i).encode()) % 10 == 0}
    count = Counter(t for i, ts in docs.items() if i not in held for t in ts)
    total, kinds = sum(count.values()), len(count)
    score = base = 0
    for r in queries.document_likelihoods(spark, folder).collect():
        own = docs[r.doc_id]
        expected = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id in held, len(own), sum(count[t] > 0 for t in own), total)
        assert abs(r.base_score - expected) < 1e-6 * abs(expected)
        if r.held_out:
            score, base = score + r.score, base + r.base_score
    assert score > base


def test_likelihoods_of_odd_texts(spark):
    rows = [(1, "a b a b c"), (2, "a b"), (3, None), (3, None), (None, "c c"), (4, "b")]
    training = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(0, ""), *enumerate(["a", "b", "c", "zz"], 1), *enumerate(["a a", "a b", "a c", "a zz"], 10)], "doc_id long, text string")
    p = {r.doc_id: 10 ** r.score for r in score_texts(asked, training).collect()}
    assert len(p) == 9 and all(0 < x < 1 for x in p.values()) and p[2] > p[4] and p[11] > p[10]
    assert score_texts(asked.limit(0), training).count() == 0
    assert score_texts(asked, training.limit(0)).count() == 9


def test_words_beyond_the_clustered_ones_have_classes(spark, monkeypatch):
    """Made up for the test: rare words that stand only between "le" and "of", or
    only between "un" and "to", after 4,200 others that are more frequent."""
    frames = ("le", "x", "of"), ("un", "y", "to")
    texts = [f"{a} {kind}{i % 10} {b}" for a, kind, b in frames for i in range(500)]
    texts += [f"{a} rare{kind}{i % 20} {b}" for a, kind, b in frames for i in range(80)]
    texts += [" ".join(f"filler{i}" for i in range(n, 4200, 7)) for n in range(7)] * 6
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([(0, "le rarex1 of"), (1, "un rarex1 to"), (2, "un rarey1 to"), (3, "le rarey1 of"),
                                   (4, "le rarex1 rarey1 new of new"), (5, "rarex2"), (6, "")], "doc_id long, text string")

    def gains():
        return {r.doc_id: r.score - r.base_score for r in score_texts(asked, training).collect()}

    held = gains()
    assert held[0] > held[1] + 1 and held[2] > held[3] + 1
    # Words that tasks don't hold are looked up, with the same result.
    monkeypatch.setattr(class_model, "FREQUENT", class_model.CLUSTERED)
    looked_up = gains()
    assert all(abs(held[i] - looked_up[i]) < 1e-6 for i in range(7))


def test_larger_corpora_have_more_classes():
    assert class_model.class_count(1000) == 64 < class_model.class_count(10**8) < class_model.class_count(10**11)
