"""Cutting repeated text, against a table of every 50-byte string."""

import hashlib
import random

import pytest

from linkrank.llm import queries, repeated_text
from linkrank.llm.repeated_text import remove_repeated_text
from linkrank.sources.tables import read_table


def expected(rows):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, b in texts:
        for k in range(len(b) - 49 if i is not None else 0):
            s = b[k:k + 50]
            first[s] = min(first.get(s, i), i)
    for i, b in texts:
        gone = bytearray(len(b))
        for k in range(len(b) - 49 if i is not None else 0):
            if first[b[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        yield i, len(b), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(b, gone, strict=True) if not g)).hexdigest()


def test_repeats_of_a_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    assert sorted(map(tuple, queries.documents_without_repeats(spark, folder).collect())) == sorted(expected(rows))


@pytest.mark.parametrize("crowd", [repeated_text.CROWD, 0])
def test_odd_texts(spark, monkeypatch, crowd):
    """Made-up texts: runs of one byte, overlapping repeats, edges, copies."""
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    rng = random.Random(7)
    line = "".join(rng.choice("abcé ") for _ in range(300))
    rows = [(1, None), (2, ""), (3, line[:49]), (4, line[:50]), (5, line), (6, line), (6, line), (None, line), (7, "x" + line[100:149]),
            (8, "x" + line[100:150]), (9, line[200:] + line[:120]), (10, "a" * 70), (11, "b" + "a" * 50 + "b"), (12, "a" * 60_000),
            (13, "zyx" * 30), (14, "qzyx" + "zyx" * 20), (15, line[20:90] + "?" + line[60:130])]
    df = spark.createDataFrame([(i, t, "c") for i, t in rows], "doc_id long, text string, grams string")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeated_text(df).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    assert remove_repeated_text(df.limit(0)).count() == 0
