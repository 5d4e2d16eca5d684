"""Removing lines that nearly repeat an earlier line.

An exact set-similarity join (Xiao et al., "Efficient similarity joins for near
duplicate detection") finds all pairs of lines whose sets of words reach a Jaccard
similarity. With words in order of rarity, two such lines share a word among their
first few, so only those are joined; sizes and the places of the shared word rule
out many pairs, a bitmap of the words nearly all others (Sandes et al., "Bitmap
filter: speeding up exact set similarity joins with bitwise operations"), and the
rest are verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .packed import BYTE_CODES, Piece, Rolling, lower_ascii, mixed, packed_texts, word_spans
from .tables import remove, stored

#: Slots in which words are counted. Words that share a slot count as one; that
#: only moves them in the order, which any order serves.
SLOTS = 1 << 20

#: Sets that share a rare word are all compared with each other up to this number.
CROWD = 100


def _words(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and line numbers of a piece's words, lines counted through all
    texts, and the first line of each text (one entry more than texts)."""
    begins, ends, _ = word_spans(piece)
    words = Rolling(BYTE_CODES[lower_ascii(piece.data)]).spans(begins, ends)
    breaks = np.concatenate([[0], np.cumsum(piece.data == 10)])
    text = np.searchsorted(piece.starts, begins, "right") - 1
    lines = np.concatenate([[0], np.cumsum(breaks[piece.ends] - breaks[piece.starts] + 1)])
    return words, breaks[begins] - breaks[piece.starts[text]] + lines[text], lines


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for piece in packed_texts(batch.column(0)):
            total += np.bincount((_words(piece)[0] >> np.uint64(44)).astype(np.int64), minlength=SLOTS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])


def _bits(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bit of each word among 128, as two halves of which one is 0."""
    bit = np.uint64(1) << (words & np.uint64(63))
    upper = (words & np.uint64(64)) > 0
    return np.where(upper, np.uint64(0), bit), np.where(upper, bit, np.uint64(0))


def _line_sets(counts):
    """Each line with words: its document and number, two hashes of its set, its
    bitmap in two halves, and the set in order of rarity. Every word flips one bit,
    so two sets differ in at least as many words as their bitmaps do in bits.
    Words are told apart by 32 bits here, which misjudges one word in some hundred
    million lines."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = counts.value
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            for piece in packed_texts(batch.column(1)):
                words, line, lines = _words(piece)
                order = np.lexsort([words, frequency[(words >> np.uint64(44)).astype(np.int64)], line])
                words, line = words[order], line[order]
                once = np.ones(len(words), bool)
                once[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
                words, line = words[once], line[once]
                first = np.flatnonzero(np.append(True, line[1:] != line[:-1])) if len(line) else np.zeros(0, np.int64)
                a, b = (np.add.reduceat(x, first) if len(first) else np.zeros(0, np.uint64) for x in (words, mixed(words)))
                low, high = (np.bitwise_xor.reduceat(x, first) if len(first) else np.zeros(0, np.uint64) for x in _bits(words))
                text = np.searchsorted(lines, line[first], "right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs[piece.first + text]), pa.array(line[first] - lines[text]),
                    pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                    pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.append(first, len(words)).astype(np.int32)),
                                             pa.array(words.astype(np.uint32).view(np.int32)))],
                    ["doc", "line", "a", "b", "low", "high", "words"])

    return of


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every line whose set of lower-cased words reaches ``threshold`` in
    Jaccard similarity with that of a line before it: one in a document with a
    smaller id, or further up in the same document.

    Returns one row per input row: the id, ``n_lines``, ``n_removed`` and ``text``
    without those lines. Lines end at a line feed. Lines without words stay. Null
    texts stay null, with no lines; rows with a null id stay whole and remove
    nothing elsewhere. Rows that repeat an id must repeat its text."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    real = texts.where("doc is not null and text is not null")
    counted = real.select("text").mapInArrow(_count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(SLOTS, np.int64)
    table[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    counts = spark.sparkContext.broadcast(table)

    lines = stored(real.mapInArrow(
        _line_sets(counts), "doc long, line long, a long, b long, low long, high long, words array<int>"), "lines")
    size = F.size("words")
    # A set shares a word with any similar one within its first few words.
    few = size - F.ceil(size * threshold - 1e-9) + 1
    # Lines with equal sets are one; its first place speaks for it.
    place = F.struct("doc", "line")
    sets = stored(lines.select("a", "b", F.struct(
        "doc", "line", size.alias("n"), "low", "high", F.slice("words", 1, few.cast("int")).alias("rarest")).alias("line")).groupBy(
            "a", "b").agg(F.min("line").alias("first")).select("a", "b", "first.*"), "line-sets")
    rare = sets.where(F.col("n") >= threshold / (1 - threshold) - 1e-6 if threshold < 1 else F.lit(False)).select(
        place.alias("first"), "n", "low", "high", F.posexplode("rarest").alias("at", "word"))
    places = lines.select(place.alias("at"), "words")

    # What must be shared, and what can be: the word itself and what follows it in both.
    need = (F.col("x.n") + F.col("y.n")) * (threshold / (1 + threshold)) - 1e-6
    differing = sum(F.bit_count(F.col(f"x.{half}").bitwiseXOR(F.col(f"y.{half}"))) for half in ("low", "high"))
    possible = ((F.col("x.first") < F.col("y.first")) & (F.least("x.n", "y.n") >= threshold * F.greatest("x.n", "y.n") - 1e-6)
                & (F.least("x.at", "y.at") + F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) >= need)
                & (differing <= F.col("x.n") + F.col("y.n") - 2 * need))

    def similar(together: DataFrame) -> DataFrame:
        """Places of the sets ``y`` that are similar to the set ``x`` beside them."""
        pairs = stored(together.where(possible).select(F.col("x.first").alias("early"), F.col("y.first").alias("late")).distinct(), "line-pairs")
        both = pairs.join(places.select(F.col("at").alias("late"), F.col("words").alias("v")), "late").join(
            places.select(F.col("at").alias("early"), F.col("words").alias("w")), "early")
        shared = F.size(F.array_intersect("v", "w"))
        found = stored(both.where(shared >= threshold * (F.size("v") + F.size("w") - shared) - 1e-9).select("late").distinct(), "similar-lines")
        remove(pairs)
        return found

    # Sets that share a rare word with many are first compared with the first set that has it. In a large
    # group of similar lines this settles nearly every line, and the group makes no pairs of all its lines.
    crowded = stored(rare.groupBy("word").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") > CROWD).select("word"), "crowded-words")
    row = F.struct("first", "n", "low", "high", "at")
    leader = F.first(row).over(Window.partitionBy("word").orderBy("first").rowsBetween(Window.unboundedPreceding, 0))
    settled = similar(rare.join(crowded, "word", "left_semi").select(leader.alias("x"), row.alias("y")))
    rest = rare.join(settled, F.col("first") == F.col("late"), "left_anti")
    others = similar(rare.alias("x").join(rest.alias("y"), F.col("x.word") == F.col("y.word")))
    similar_lines = settled.union(others).select("late.*", F.lit(True).alias("late"))

    firsts = sets.select("a", "b", "doc", "line").join(similar_lines, ["doc", "line"], "left").select(
        "a", "b", place.alias("first"), "late")
    removed = lines.select("doc", "line", "a", "b").join(firsts, ["a", "b"]).where(
        F.coalesce("late", F.lit(False)) | (place > F.col("first")))
    removed = stored(removed.groupBy("doc").agg(F.collect_set("line").alias("gone")), "removed-lines")
    remove(lines, sets)
    parts = F.split("text", "\n", -1)
    gone = F.coalesce("gone", F.array().cast("array<bigint>"))
    kept = F.filter(F.transform(parts, lambda t, i: F.struct(t.alias("t"), i.cast("long").alias("i"))), lambda s: ~F.array_contains(gone, s["i"]))
    return texts.join(removed, "doc", "left").select(
        F.col("doc").alias(id_col), F.coalesce(F.size(parts), F.lit(0)).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_removed"),
        F.array_join(F.transform(kept, lambda s: s["t"]), "\n").alias("text"))
