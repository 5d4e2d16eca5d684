"""Language identification with bit-sliced Bloom filters.

Every language has a Bloom filter of the byte four-grams that are typical of it.
The filters share their hash functions and lie side by side: a slot holds one bit
for each language, so a gram's three slots, combined with AND, name all languages
that may contain it. A text's bits are counted by language, the expected false
positives are taken off, and the largest count decides."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..session import ship_package
from .packed import Piece, lower_ascii, mixed, packed_texts

GRAM_BYTES = 4
#: Grams that a language's filter holds at most, the most frequent ones first.
GRAMS = 20_000
SLOTS = 1 << 19
UNKNOWN = "und"

_SPACES = np.arange(256)
_SPACES = (_SPACES < 97) | ((_SPACES > 122) & (_SPACES < 128))


def _grams(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every four-gram of the piece's texts, with ASCII non-letters as blanks,
    and the first and the next-to-last gram of each text."""
    data = lower_ascii(piece.data)
    data = np.where(_SPACES[data], 32, data).astype(np.uint32)
    n = max(0, len(data) - GRAM_BYTES + 1)
    codes = np.zeros(n, np.uint32)
    for k in range(GRAM_BYTES):
        codes = (codes << np.uint32(8)) | data[k:k + n]
    ends = np.maximum(piece.starts, piece.ends - GRAM_BYTES + 1)
    return codes, np.minimum(piece.starts, n), np.minimum(ends, n)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, gram, n`` over the task's texts."""
    totals: dict[str, pd.Series] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for piece in packed_texts(batch.column(1)):
            codes, starts, ends = _grams(piece)
            own = langs[piece.first:piece.first + len(piece)]
            for lang in set(own):
                parts = [codes[a:b] for a, b in zip(starts[own == lang], ends[own == lang], strict=True)]
                grams, n = np.unique(np.concatenate(parts), return_counts=True)
                counted = pd.Series(n, index=grams)
                totals[lang] = counted if lang not in totals else totals[lang].add(counted, fill_value=0)
    for lang, counted in totals.items():
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(counted), pa.string()), pa.array(counted.index.to_numpy(np.int64)),
            pa.array(counted.to_numpy(np.int64))], ["lang", "gram", "n"])


def typical_grams(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, gram``: the frequent grams of each language that are at least half
    as frequent there as in any other."""
    counted = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    total = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    share = counted.join(total, "lang").withColumn("share", F.col("n") / F.col("total"))
    most = share.groupBy("gram").agg(F.max("share").alias("most"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return share.join(most, "gram").where(F.col("share") >= F.col("most") / 2).withColumn(
        "place", F.row_number().over(by_count)).where(F.col("place") <= GRAMS).select("lang", "gram")


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    h = mixed(codes.astype(np.uint64) + np.uint64(1))
    return [((h >> np.uint64(20 * k)) & np.uint64(SLOTS - 1)).astype(np.int64) for k in range(3)]


def predict_languages(docs: DataFrame, grams: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text, by filters of ``grams`` (``lang, gram``).

    Returns one row per input row: the id, ``lang_pred`` and ``score``, the share
    of that language in all counts. Null texts and texts without a letter are
    ``und`` with a score of 0, as is everything if there are no grams; texts too
    short for a gram or without a known one get the first language, with 0. The
    grams are brought to the driver; :data:`GRAMS` bounds them."""
    spark = docs.sparkSession
    ship_package(spark)
    known = grams.toPandas()
    langs = sorted(known.lang.unique())
    filters = np.zeros((-(-len(langs) // 64) or 1, SLOTS), np.uint64)
    wrong = []
    for i, lang in enumerate(langs):
        bit = np.uint64(1 << (i % 64))
        for slots in _slots(known.gram[known.lang == lang].to_numpy()):
            filters[i // 64, slots] |= bit
        wrong.append(np.count_nonzero(filters[i // 64] & bit) / SLOTS)
    false_rate = np.array(wrong) ** 3
    shared = spark.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for piece in packed_texts(batch.column(1)):
                codes, starts, ends = _grams(piece)
                slots, counts = _slots(codes), np.zeros((len(piece), len(langs)))
                for word, rows in enumerate(table):
                    masks = rows[slots[0]] & rows[slots[1]] & rows[slots[2]]
                    for i in range(word * 64, min(len(langs), word * 64 + 64)):
                        found = np.concatenate([[0], np.cumsum((masks >> np.uint64(i % 64)) & np.uint64(1))])
                        counts[:, i] = found[ends] - found[starts]
                letters = lettered[piece.first:piece.first + len(piece)] & bool(langs)
                if langs:
                    n = (ends - starts)[:, None]
                    counts = np.maximum(0, (counts - n * false_rate) / (1 - false_rate))
                    best = counts.argmax(axis=1)
                    score = counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1e-9)
                    names = np.where(letters, np.array(langs, object)[best], UNKNOWN)
                else:
                    score, names = np.zeros(len(piece)), np.full(len(piece), UNKNOWN, object)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(piece.first, len(piece)), pa.array(names, pa.string()),
                    pa.array(np.where(letters, score, 0.0))], [id_col, "lang_pred", "score"])

    text: Column = F.col(text_col).cast("string")
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text.alias("_text"), F.coalesce(text.rlike("\\p{L}"), F.lit(False)).alias("_letters")).mapInArrow(
        predict, f"`{id_col}` {kind}, lang_pred string, score double")
