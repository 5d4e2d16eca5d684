"""Removing near-repeated lines, against a comparison of all earlier lines."""

from collections import defaultdict

from linkrank.llm import queries
from linkrank.llm.repeated_lines import remove_repeated_lines
from linkrank.sources.tables import read_table


def words(line):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in line)
    for blank in "\t\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    return frozenset(w for w in lowered.split(" ") if w)


def expected(rows):
    seen, by_word = set(), defaultdict(set)
    for doc, text in sorted({r for r in rows if r[0] is not None and r[1] is not None}):
        kept = []
        for line in text.split("\n"):
            own = words(line)
            near = {s for w in own for s in by_word[w]} if own not in seen else {own}
            if not any(5 * len(own & s) >= 4 * len(own | s) for s in near):
                kept.append(line)
            if own and own not in seen:
                seen.add(own)
                for w in own:
                    by_word[w].add(own)
        yield doc, text.count("\n") + 1, "\n".join(kept)


def found(df):
    return {(r.doc_id, r.n_lines, r.text) for r in df.collect() if r.doc_id is not None and r.text is not None}


def test_lines_of_a_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    assert found(queries.documents_without_repeated_lines(spark, folder)) == set(expected(rows))


def test_odd_lines(spark):
    """Made-up lines: blank, short, reordered, edited, repeated within a text."""
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "a b c d e\na b c d\nx\nX \r\n"), (5, "e d c b a f\n a  b c d e\ny"), (5, "e d c b a f\n a  b c d e\ny"),
            (None, "a b c d e"), (6, " ".join(f"w{i}" for i in range(30_000))), (7, " ".join(f"w{i}" for i in range(4000, 30_000)) + "\ny\nz")]
    df = spark.createDataFrame([(i, t, "c") for i, t in rows], "doc_id long, text string, words string")
    result = remove_repeated_lines(df)
    assert found(result) == set(expected(rows)) and result.count() == len(rows)
    assert remove_repeated_lines(df.limit(0)).count() == 0
