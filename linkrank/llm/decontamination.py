"""Finding benchmark passages in documents by winnowing.

Of every window of ten consecutive words, the least hash of its five-word grams
is kept as its fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing"). A
window that a document shares with a benchmark item has the same fingerprint in
both, so joining fingerprints finds every document that can hold one. In those
documents the hits are extended: their windows are compared with the items'
windows, and the words inside equal windows are counted.

Everything is a DataFrame expression. The words of a text stay in one array, so
a corpus is neither exploded into words nor sent to Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

WINDOW = 10
GRAM = 5

#: What parts words once A-Z are lower-cased: ASCII without letters and digits.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, not for each array element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _positions(n: Column) -> Column:
    """0, 1, ..., n - 1; nothing if n isn't positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def words(text: Column) -> Column:
    """The lower-cased words of a text; null has none."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _word_hashes(tokens: Column) -> Column:
    return F.transform(tokens, lambda w: F.xxhash64(w))


def _fingerprints(hashes: Column) -> Column:
    """The distinct fingerprints of all windows, from the words' hashes."""

    def grams(h: Column) -> Column:
        return F.transform(_positions(F.size(h) - GRAM + 1),
                           lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(GRAM)]))

    def least(g: Column) -> Column:
        width = WINDOW - GRAM + 1
        return F.transform(_positions(F.size(g) - width + 1),
                           lambda i: F.least(*[F.get(g, i + j) for j in range(width)]))

    return _with(hashes, lambda h: F.array_distinct(_with(grams(h), least)))


def _windows(tokens: Column, width: Column) -> Column:
    """Every window of ``width`` words as ``at`` and two hashes of its words."""
    return _with(tokens, lambda w: F.transform(_positions(F.size(w) - width + 1), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.slice(w, i + 1, width)).alias("h"),
        F.xxhash64(F.lit("second"), F.slice(w, i + 1, width)).alias("g"))))


def benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each document is benchmark text.

    Returns one row per input row: the id, ``n_words``, ``n_hit`` (words inside
    a window of ten words that an item has too; an item of fewer words is one
    window), ``items`` (the sorted ids of those items, as strings) and
    ``contaminated``. Null and empty texts have no words and hit nothing; items
    without words are ignored, and items with a null id count for hits but are
    not listed."""
    # Rows are told apart by id and text, as ids may repeat or be null.
    keys = [F.col(id_col).alias("_id"), F.xxhash64(F.col(text_col)).alias("_text")]
    tests = items.select(F.col(item_col).cast("string").alias("_item"), words(F.col(item_text_col)).alias("w")).where(
        F.size("w") > 0)
    width = F.least(F.size("w"), F.lit(WINDOW))
    test_windows = stored(
        tests.select("_item", width.alias("width"), F.explode(_windows(F.col("w"), width)).alias("x"))
        .select("_item", "width", "x.h", "x.g").distinct(), "benchmark-windows")
    # An item shorter than a window is found by one of its words.
    short = F.size("w") < WINDOW
    prints = stored(tests.select(short.alias("short"), F.explode(F.when(
        short, F.array(F.array_min(_word_hashes(F.col("w"))))).otherwise(_fingerprints(_word_hashes(F.col("w"))))
    ).alias("print")).distinct(), "benchmark-prints")

    texts = docs.select(*keys, F.col(text_col).alias("_body"))
    hashes = _word_hashes(words(F.col("_body")))
    own = _fingerprints(hashes)
    if not prints.where("short").isEmpty():
        own = _with(hashes, lambda h: F.array_union(_fingerprints(h), h))
    # Spark broadcasts the items' fingerprints if their stored size allows it.
    suspects = stored(texts.select("_id", "_text", F.explode(own).alias("print")).join(
        prints.select("print").distinct(), "print", "left_semi").select("_id", "_text").distinct(), "benchmark-suspects")

    widths = [r.width for r in test_windows.select("width").distinct().collect()]  # at most ten
    body = texts.hint("merge").join(suspects.withColumnsRenamed({"_id": "_i", "_text": "_t"}), F.expr(
        "_id <=> _i and _text = _t"), "left_semi").dropDuplicates(["_id", "_text"])

    def of_width(n: int) -> Column:
        return F.transform(_windows(F.col("w"), F.lit(n)), lambda x: F.struct(
            F.lit(n).alias("width"), x["at"].alias("at"), x["h"].alias("h"), x["g"].alias("g")))

    spans = [of_width(n) for n in widths]
    every = F.concat(*spans) if spans else F.expr("cast(array() as array<struct<width:int,at:int,h:bigint,g:bigint>>)")
    hits = stored(
        body.select("_id", "_text", words(F.col("_body")).alias("w"))
        .select("_id", "_text", F.explode(every).alias("x")).select("_id", "_text", "x.*")
        .join(test_windows, ["width", "h", "g"]).select("_id", "_text", "at", "width", "_item"), "benchmark-hits")
    covered = F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.struct("at", "width")), lambda s: F.sequence(s["at"], s["at"] + s["width"] - 1))))
    found = hits.groupBy("_id", "_text").agg(
        F.size(covered).alias("n_hit"), F.array_sort(F.collect_set("_item")).alias("items"))

    counted = docs.select(*keys, F.size(words(F.col(text_col))).cast("long").alias("n_words"))
    found = found.withColumnsRenamed({"_id": "_i", "_text": "_t"})
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(found, F.expr("_id <=> _i and _text = _t"), "left").select(
        F.col("_id").alias(id_col), "n_words", hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (hit > 0).alias("contaminated"))
