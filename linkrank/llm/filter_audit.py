"""How filters that run one after another share the work of removing documents.

A document that several filters would remove is removed by whichever runs first, so
what a filter removes depends on the order. The filters applied so far form a set, and
these sets a lattice: each way from the empty set to the full one is an order, and each
edge adds one filter to a set. What an edge removes is counted once. How many orders
run through an edge follows from the orders that reach its lower end and those that
leave its upper end, counted forward and backward through the lattice. Weighted by
that number, the edges of a filter give its Shapley value; the steps of a single order
are read from the edges on its way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blanks and U+0009 to U+000D part words.
BLANKS = r"[\x20\x09-\x0D]+"


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """Every edge of the lattice of subsets of ``n`` filters: the set before it (a bit
    for each filter), the filter that it adds, and how many orders run through it."""
    full = (1 << n) - 1
    reaching, leaving = [0] * (full + 1), [0] * (full + 1)
    reaching[0] = leaving[full] = 1
    edges = [(state, f) for state in range(full + 1) for f in range(n) if not state >> f & 1]
    for state, f in edges:
        reaching[state | 1 << f] += reaching[state]
    for state, f in reversed(edges):
        leaving[state] += leaving[state | 1 << f]
    return [(state, f, reaching[state] * leaving[state | 1 << f]) for state, f in edges]


def audit_filters(rows: DataFrame, filters: Sequence[str], part: str, losses: Mapping[str, str] | None = None) -> DataFrame:
    """Compare all orders of ``filters``, boolean columns that are true where the filter
    of that name removes a row (null: it doesn't).

    Returns for each value of ``part``, each order of the filters (``filter_order``, their
    names joined) and each ``step`` from 1: the rows ``kept`` after the step, those
    ``removed`` by it, those it would have removed too if earlier steps hadn't
    (``redundant``), those that fail its filter alone (``unique_fails``), and the filter's
    removals summed over all orders (``shapley``; divided by their number, it is the
    Shapley value). ``losses`` names further columns: new name to boolean column, the removed
    rows for which it is true. No rows give no result; the number of orders is the
    factorial of the number of filters, so this suits up to about seven."""
    spark, n, losses = rows.sparkSession, len(filters), dict(losses or {})
    mask = sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * (1 << f) for f, name in enumerate(filters)), F.lit(0))
    kinds = rows.groupBy(F.col(part).alias("part"), mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c)).alias(f"_{new}") for new, c in losses.items()])

    def bit(f: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1), f)

    steps = kinds.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit((1 << n) - 1)))).withColumn(
        "filter", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).where(F.col("state").bitwiseAND(bit(F.col("filter"))) == 0)
    there = F.col("mask").bitwiseAND(F.col("state")) == 0
    fails = F.col("mask").bitwiseAND(bit(F.col("filter"))) != 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    edges = steps.groupBy("part", "state", "filter").agg(
        total(there & ~fails).alias("kept"), total(there & fails).alias("removed"), total(~there & fails).alias("redundant"),
        total(F.col("mask") == bit(F.col("filter"))).alias("unique_fails"),
        *[total(there & fails, f"_{new}").alias(new) for new in losses])
    weights = F.broadcast(spark.createDataFrame(lattice_edges(n), "state int, filter int, orders long"))
    # A window rather than a second aggregate, which would read the texts again.
    shapley = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))
    weighted = edges.join(weights, ["state", "filter"]).withColumn("shapley", shapley)
    ways = [("".join(filters[f] for f in order), at + 1, sum(1 << f for f in order[:at]), f)
            for order in permutations(range(n)) for at, f in enumerate(order)]
    orders = F.broadcast(spark.createDataFrame(ways, "filter_order string, step int, state int, filter int"))
    return weighted.join(orders, ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley")


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its texts, and for each of five filters whether the document fails it:
    ``A`` under 50 words; ``B`` under 65 % of its words distinct; ``C`` over 5 % of its
    characters in A-Z; ``D`` one of ``#$%&*|``; ``E`` the text of a document with a smaller id.

    A null text is empty. Without words, a text fails A and no other of A to D. Rows
    without an id come after all others, and rows that share an id don't repeat each other."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    key = [F.xxhash64(text).alias("_a"), F.xxhash64(F.lit("second"), text).alias("_b")]
    # Both sides meet by text and id, so copies of one text spread over all tasks.
    first = docs.select(*key, F.col(id_col).alias("_id")).groupBy("_a", "_b").agg(F.min("_id").alias("_id")).withColumn("_first", F.lit(True))
    rest = [c for c in docs.columns if c not in (text_col, *"ABCDE")]
    found = docs.select(
        *rest, *key, F.col(id_col).alias("_own"), words.alias("_words"), F.length(text).alias("_length"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("_capitals"), text.rlike(r"[#$%&*|]").alias("D"))
    n = F.size("_words")
    judged = found.select(
        *rest, F.col("_a").alias("_x"), F.col("_b").alias("_y"), "_own", (n < 50).alias("A"),
        (100 * F.size(F.array_distinct("_words")) < 65 * n).alias("B"), (100 * F.col("_capitals") > 5 * F.col("_length")).alias("C"), "D")
    same = (F.col("_x") == F.col("_a")) & (F.col("_y") == F.col("_b")) & F.col("_own").eqNullSafe(F.col("_id"))
    return judged.join(first, same, "left").select(*rest, "A", "B", "C", "D", F.col("_first").isNull().alias("E"))
