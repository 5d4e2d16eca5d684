"""Mixing sources to target weights by weighted sampling without replacement.

Each document gets the key ``-ln(u) / quality`` with ``u`` uniform and fixed by
its id (Efraimidis and Spirakis): in ascending key order, better documents tend
to come first. A source whose target is beyond its size is taken whole as often
as it fits; the remaining budget is filled in key order by a prefix sum.

A source can hold most of the corpus, so its prefix sum isn't run by one task.
Keys are cut into ranges, the ranges' sizes are summed, and only the one range
in which the budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .tables import stored

#: Ranges per unit of the keys' logarithm. The fullest range holds about a
#: ten-thousandth of its source, whatever the scale of the weights.
KEY_RANGES = 4096

WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, split at blanks and ASCII control spaces; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A plain quality weight from 0.05 to 1: the share of a text's characters
    that aren't ASCII punctuation, digits or symbols."""
    marks = F.length(text) - F.length(F.translate(text, "0123456789!\"#$%&()*+/:;<=>@[\\]^_`{|}~", ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - F.try_divide(marks, F.length(text))), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Targets for sources given as ``source, source_size``.

    In order of their names (by code point, null last) the sources weigh
    ``weights``, repeating. They share ``share`` times the total size by
    weight; none gets more than ``most`` times its own size, and what that
    leaves over goes to the others by weight, until all is dealt. That fixed
    point is one factor ``x`` with ``target = min(most * size, x * weight)``,
    found by a prefix sum over the sources by ``size / weight``."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn(
        "_w", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ).withColumn("_cap", F.col("source_size") * float(most))
    capped_before = F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
    weight_left = F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(earlier), F.lit(0.0))
    factor = (F.sum("source_size").over(everything) * float(share) - capped_before) / weight_left
    found = weighed.withColumn("_x", factor)
    # The first source by ratio that the factor doesn't fill fixes it.
    fixed = F.min(F.when(F.col("_x") * F.col("_w") <= F.col("_cap"), F.struct(
        (F.col("_cap") / F.col("_w")).alias("ratio"), F.col("_x").alias("x")))).over(everything)
    return found.withColumn("_fixed", fixed["x"]).select(
        "source", "source_size",
        F.coalesce(F.least(F.col("_cap"), F.col("_fixed") * F.col("_w")), F.col("_cap")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
                most: float = 2.0, quality: Column | None = None, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document a mix takes.

    Returns one row per input row: the id, ``source``, ``size`` in words,
    ``source_size``, ``target`` (see :func:`source_targets`), ``epochs`` (how
    often the document is taken) and ``taken`` (its words, repeats counted).
    Whole documents are taken, so a source misses its target by half of one
    document at most. ``quality`` is a positive weight for each row, by default
    :func:`letter_share`; null or non-positive weights count as tiny. Documents
    with a null source form a source; those without words are taken along.
    The choice depends on the ids and ``seed`` alone, so reruns agree."""
    quality = letter_share(F.col(text_col)) if quality is None else quality
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11).cast("double") + 0.5) / float(1 << 53)
    weight = F.greatest(F.coalesce(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(1e-6))
    key = -F.log(uniform) / weight
    keyed = docs.select(
        F.col(id_col), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        key.alias("_key"),
    ).withColumn("_range", F.floor(F.log("_key") * KEY_RANGES).cast("int"))
    keyed = stored(keyed, "mix-keys")  # texts are read once

    ranges = keyed.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    sizes = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))
    goals = source_targets(sizes, weights, share, most).withColumn(
        "_epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    ).withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
    # Ranges before the one in which the budget ends are taken whole.
    last = ranges.join(goals.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).where(
        (F.col("_before") <= F.col("_rest")) & (F.col("_before") + F.col("_words") > F.col("_rest"))
    ).groupBy("_s").agg(F.min("_range").alias("_last"), F.min_by("_before", "_range").alias("_before"))
    goals = goals.withColumnRenamed("source", "_source").join(
        last, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s")

    rows = keyed.join(goals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    whole = rows.where(F.col("_last").isNull() | (F.col("_range") != F.col("_last"))).withColumn(
        "_more", F.coalesce(F.col("_range") < F.col("_last"), F.lit(False)))
    in_order = Window.partitionBy("source").orderBy("_key", id_col, "size")
    prefix = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    ending = rows.where(F.col("_range") == F.col("_last")).withColumn(
        "_more", F.col("_before") + prefix - F.col("size") / 2 <= F.col("_rest"))
    times = F.col("_epochs") + F.col("_more").cast("long")
    return whole.unionByName(ending).select(
        id_col, "source", "size", "source_size", "target",
        times.cast("int").alias("epochs"), (times * F.col("size")).alias("taken"))
