"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes, so their tokens meet wherever both end. Between two
such places lies a group: some tokens of one and some of the other that cover the same
bytes. In long stretches both cut alike, only their indices differ by a constant shift.
There, whole slices of the two arrays of token ends are compared at that shift, in
steps that double while they agree; only where they stop agreeing is a group resolved
token by token, which gives the next shift.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import stored
from .vocabularies import text_chunks, word_encoder


def token_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of tokens on either side in each group, for two arrays of increasing
    32-bit token ends with equal last entries."""
    a, b, bytes_a, bytes_b = ends_a.tolist(), ends_b.tolist(), ends_a.tobytes(), ends_b.tobytes()
    cuts_a, cuts_b = [0], [0]
    i = j = 0
    while i < len(a):
        here, there = a[i], b[j]
        if here == there:
            room, run, step = min(len(a) - i, len(b) - j), 1, 1
            x, y = 4 * i + 4, 4 * j + 4
            while run + step <= room and bytes_a[x:x + 4 * step] == bytes_b[y:y + 4 * step]:
                run, x, y, step = run + step, x + 4 * step, y + 4 * step, 2 * step
            while step > 1:
                step //= 2
                if run + step <= room and bytes_a[x:x + 4 * step] == bytes_b[y:y + 4 * step]:
                    run, x, y = run + step, x + 4 * step, y + 4 * step
            cuts_a.extend(range(i + 1, i + run + 1))
            cuts_b.extend(range(j + 1, j + run + 1))
            i, j = i + run, j + run
        else:
            while here != there:
                if here < there:
                    i += 1
                    here = a[i]
                else:
                    j += 1
                    there = b[j]
            i, j = i + 1, j + 1
            cuts_a.append(i)
            cuts_b.append(j)
    return np.diff(np.array(cuts_a, np.uint32)), np.diff(np.array(cuts_b, np.uint32))


def _id_type(byte_level: bytes, pieces: bytes) -> type:
    """The smallest type that holds the ids of both tokenizers."""
    first, second = word_encoder(byte_level, pieces).tokenizers
    size = max(len(first.sizes), len(second.bytes))
    return np.uint16 if size <= 1 << 16 else np.uint32


def _align(byte_level, pieces, kind: type):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(byte_level.value, pieces.value)
        sizes_a, bytes_b = encoder.tokenizers[0].sizes, encoder.tokenizers[1].bytes
        sizes_b = np.array([len(t) for t in bytes_b])
        for batch in batches:
            for ids, texts in text_chunks(batch.column(0), batch.column(1)):
                rows = []
                for text, a, b in zip(texts, *encoder.encode([" " + t for t in texts])):
                    whole, row = (" " + text).encode(), (b"",) * 4
                    # Byte-level tokens are parts of the text itself, so their length tells whether some are missing.
                    if text and sizes_a[a].sum() == len(whole) and b"".join([bytes_b[t] for t in b.tolist()]) == whole:
                        groups = token_groups(np.cumsum(sizes_a[a], dtype=np.int32), np.cumsum(sizes_b[b], dtype=np.int32))
                        row = tuple(x.tobytes() for x in (a.astype(kind), b.astype(kind), *groups))
                    rows.append(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), *(pa.array(column, pa.binary()) for column in zip(*rows))], ["id", "a", "b", "sizes_a", "sizes_b"])

    return of


def _numbers(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers packed in a binary column, row after row, and where each row begins and ends."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    width = np.dtype(kind).itemsize
    return np.frombuffer(values.tobytes(), kind), (at - at[0]) // width


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few texts, as arrays over their tokens take much more memory than the texts."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            yield batch.slice(at, 500)
    # The worker serves other tasks after this one.
    pa.default_memory_pool().release_unused()


def _links(batch: pa.RecordBatch, kind: type) -> np.ndarray:
    """The two ids that end each group of a batch, in one number."""
    a, b = (_numbers(batch.column(side), kind)[0][np.cumsum(_numbers(batch.column(f"sizes_{side}"), np.uint32)[0], dtype=np.int64) - 1]
            for side in "ab")
    return a.astype(np.int64) << 32 | b


def _count(kind: type):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            pairs, n = np.unique(_links(batch, kind), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return of


def _joined(texts: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Neighbouring texts joined, from each of ``ends`` to the next."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), texts), separator)


def _judge(counts, kind: type):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, total, best = counts.value
        for batch in _slices(batches):
            at = np.searchsorted(pairs, _links(batch, kind))
            _, groups = _numbers(batch.column("sizes_a"), np.uint32)
            n_best, count_sum = (np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[groups]) for x in (best, total))
            n, sides = [], []
            for side in "ab":
                ids, tokens = _numbers(batch.column(side), kind)
                ends = np.cumsum(_numbers(batch.column(f"sizes_{side}"), np.uint32)[0], dtype=np.int32)
                n.append(np.diff(tokens).astype(np.int64))
                sides.append(_joined(pa.array(ids).cast(pa.string()), np.append(np.int32(0), ends), ","))
            written = _joined(pc.binary_join_element_wise(*sides, "|"), groups.astype(np.int32), ";")
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), *map(pa.array, n), pa.array(np.diff(groups).astype(np.int64)), written, pa.array(n_best), pa.array(count_sum)],
                ["id", "n_a", "n_b", "n_groups", "groups", "n_best", "count_sum"])

    return of


def align_tokenizers(docs: DataFrame, byte_level: bytes, pieces: bytes,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers on every whole text: ``byte_level``, a file of the
    tokenizers library whose tokens stand for bytes, on a blank and the text, and ``pieces``,
    a sentencepiece model that puts that blank there itself. Strings of special tokens in
    texts are ordinary text.

    Returns one row per input row: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``, the ids of the
    groups as ``groups`` (``a1,a2|b1;a3|b2,b3``), ``n_best`` and ``count_sum``. Two tokens are linked where they end
    together, so each group holds one link. A link's count says how often its two ids are
    linked in all texts; ``count_sum`` adds the counts of a text's links, and ``n_best`` are
    those with the highest count of their id of ``pieces``. Null and empty texts, and those
    that a tokenizer alters, have no tokens."""
    spark = docs.sparkSession
    ship_package(spark)
    send = spark.sparkContext.broadcast
    kind = _id_type(byte_level, pieces)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    aligned = stored(texts.mapInArrow(_align(send(byte_level), send(pieces), kind), "id long, a binary, b binary, sizes_a binary, sizes_b binary"),
                     "aligned-tokens")
    # Of two linked tokens one ends with the other. A token has no more endings than bytes,
    # so there are fewer pairs than bytes in both vocabularies: some 600,000.
    counted = aligned.mapInArrow(_count(kind), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair")
    pairs, total = counted["pair"].to_numpy(), counted["n"].to_numpy()
    highest = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, total)
    judged = aligned.mapInArrow(_judge(send((pairs, total, total == highest[pairs & 0xFFFFFFFF])), kind),
                                "id long, n_a long, n_b long, n_groups long, groups string, n_best long, count_sum long")
    return judged.withColumnRenamed("id", id_col)
