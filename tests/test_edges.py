"""The token rule that turns dump lines into edges."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from linkrank.operators.edges import line_kinds, parse_edges

LINES = [
    ("<a> <p> <b> .", ("<a>", "<b>")),
    ("a\tp   b", ("a", "b")),
    (" a p b", ("", "p")),
    ("a p ", ("a", "")),
    ("# started 2012", ("#", "2012")),
    ('a p "x y"@en .', ("a", '"x')),
    ("a\xa0p b c", ("a", "b")),
    ("a\x1cp b c", ("a", "b")),
    ("a　p b\r", ("a", "b")),
]


def test_token_rule(spark):
    df = spark.createDataFrame([(line,) for line, _ in LINES], "value string")
    got = [(r.src, r.dst) for r in parse_edges(df).collect()]
    assert sorted(got) == sorted(expected for _, expected in LINES)


@pytest.mark.parametrize("line", ["a p", ""])
def test_short_line_fails_the_job(spark, line):
    df = spark.createDataFrame([("a p b",), (line,)], "value string")
    with pytest.raises(PySparkException):
        parse_edges(df).select("dst").collect()


def test_line_kinds_never_fail(spark):
    rows = [(1, "a p"), (2, "  # comment here"), (3, " a p b"), (4, 'a p "lit x" .'), (5, "<a> <p> <b> ."),
            (6, "a p b"), (7, "")]
    df = spark.createDataFrame(rows, "line_no long, value string")
    got = {r.line_no: (r.kind, r.tokens, r.src) for r in line_kinds(df).collect()}
    assert got[1] == ("short", 2, None)
    assert got[2][0] == "comment"
    assert got[3] == ("shifted", 4, "")
    assert got[4][0] == "literal"
    assert got[5][0] == "iri"
    assert got[6][0] == "other"
    assert got[7] == ("short", 1, None)


@pytest.mark.parametrize("parse", [parse_edges])
def test_later_filters_split_no_line_again(spark, parse):
    df = parse(spark.range(3).selectExpr("id AS line_no", "concat('<a> <p> <b', id, '> .') AS value"))
    linked = df.where("src IS NOT NULL AND dst LIKE '%1%'").groupBy("src", "dst").count()
    assert linked._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [r.dst for r in linked.collect()] == ["<b1>"]
