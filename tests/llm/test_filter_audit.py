"""Filter orders against a program that applies every order to every document."""

import re
from itertools import permutations

from linkrank.llm import queries
from linkrank.llm.filter_audit import audit_filters, failed_filters, lattice_edges


def fails(docs):
    """For each row (id, text, ...) the filters that it fails."""
    first = {}
    for doc, text, *_ in docs:
        known = first.get(text or "")
        first[text or ""] = doc if known is None else known if doc is None else min(known, doc)
    for doc, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": first[text] != doc}
        yield {f for f, yes in failed.items() if yes}


def audit(docs, good, toxic):
    """Rows of (id, text, part) through all orders."""
    parts = {}
    for row, failed in zip(docs, fails(docs)):
        parts.setdefault(row[2] or "", []).append((row[0], failed))
    out = {}
    for part, rows in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[1] for r in rows) - len(gone), sum(r[1] == {f} for r in rows),
                    sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(total[order[step - 1]])
    return out


def test_every_order_of_a_corpus(spark, data_dir):
    for folder in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]
        labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
        expected = audit(docs, {r.doc_id for r in labels if r.quality == 1} - {None}, {r.doc_id for r in labels if r.toxic == 1} - {None})
        got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in queries.filter_order_audit(spark, folder).collect()}
        assert got == expected


def test_odd_documents(spark):
    """The texts are made up for the test."""
    docs = [(1, None, "a"), (2, "", "a"), (2, "", "a"), (3, "ONE TWO", None), (None, "ONE TWO", ""), (None, "alone", "b"),
            (4, "a long text with many words " * 30_000, "b"), (5, " \n\t ", "b"), (6, "x|y", "b")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, part string, A string, mask int")
    got = [{f for f in "ABCDE" if r[f]} for r in failed_filters(table).orderBy("doc_id", "part").collect()]
    assert sorted(map(sorted, got)) == sorted(map(sorted, fails(docs)))
    assert audit_filters(failed_filters(table.limit(0)), "ABCDE", "part").count() == 0


def test_orders_through_the_lattice():
    edges = lattice_edges(4)
    assert len(edges) == 32
    for f in range(4):
        assert sum(orders for _, g, orders in edges if g == f) == 24
