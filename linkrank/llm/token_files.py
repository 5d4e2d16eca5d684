"""Token ids of a corpus in compressed files that can be searched.

Documents are encoded in the order of their ids. Their tokens lie in blocks, each a
wavelet matrix (Claude, Navarro and Ordóñez, "The wavelet matrix"): one plane of bits for
each binary digit of the ids, highest first. Below a plane, tokens with a 0 come before
those with a 1, in their old order. Counting bits before a place (rank) and finding the
n-th bit (select) then lead a token down to its place in the order of all ids and
back, so a block tells the token at a place, counts an id and finds its places without
being decoded.

A folder of token files holds ``blocks``, one Parquet file for each part of the
corpus and one row for each block, and ``parts``, where each part begins in the whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .vocabularies import word_encoder, text_chunks

#: A block ends with the document that brings it to this many tokens.
BLOCK_TOKENS = 1 << 20
#: Ones are counted up to every 64th byte of a plane.
STRIDE = 64

BLOCK = ("part int, block int, before long, n_tokens long, doc_ids array<long>, lengths array<int>, "
         "planes array<binary>, ones array<binary>")


def _width(levels: int) -> type:
    return np.uint16 if levels <= 16 else np.uint32


class WaveletMatrix:
    """A sequence of ids as ``planes`` of packed bits and ``ones``, the number of ones in
    each plane before every ``STRIDE``-th byte and, last, in all of it."""

    def __init__(self, n: int, planes: list[np.ndarray], ones: list[np.ndarray]):
        self.n, self.planes, self.ones = n, planes, ones

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        levels = int(ids.max(initial=0)).bit_length()
        ids = ids.astype(_width(levels))
        planes, ones = [], []
        for level in reversed(range(levels)):
            bits = (ids & ids.dtype.type(1 << level)) != 0
            plane = np.packbits(bits, bitorder="little")
            counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), STRIDE), dtype=np.int64)
            planes.append(plane)
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32))
            ids = np.concatenate([np.compress(~bits, ids), np.compress(bits, ids)])
        return cls(len(ids), planes, ones)

    def ids(self) -> np.ndarray:
        """The whole sequence, merged from the lowest plane up."""
        below = np.zeros(self.n, _width(len(self.planes)))
        for level, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane, count=self.n, bitorder="little").astype(bool)
            zeros = self.n - int(np.count_nonzero(bits))
            below[zeros:] |= below.dtype.type(1 << level)
            here = np.empty_like(below)
            here[np.flatnonzero(~bits)] = below[:zeros]
            here[np.flatnonzero(bits)] = below[zeros:]
            below = here
        return below

    def rank(self, level: int, at: int) -> int:
        """Ones of a plane before place ``at``."""
        byte, plane = at >> 3, self.planes[level]
        start = byte // STRIDE * STRIDE
        rest = int(plane[byte]) & (1 << (at & 7)) - 1 if at & 7 else 0
        return int(self.ones[level][byte // STRIDE]) + int(np.bitwise_count(plane[start:byte]).sum()) + rest.bit_count()

    def select(self, level: int, bit: int, nth: int) -> int:
        """The place of the ``nth`` (from 0) ``bit`` of a plane."""
        ones, plane = self.ones[level].astype(np.int64), self.planes[level]
        before = ones if bit else np.arange(len(ones)) * (8 * STRIDE) - ones
        stride = int(np.searchsorted(before[:-1], nth, "right")) - 1
        bits = np.unpackbits(plane[stride * STRIDE:(stride + 1) * STRIDE], bitorder="little")
        return stride * STRIDE * 8 + int(np.flatnonzero(bits == bit)[nth - before[stride]])

    def token(self, at: int) -> int:
        """The id at place ``at``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit, ones = int(plane[at >> 3]) >> (at & 7) & 1, self.rank(level, at)
            at = self.n - int(self.ones[level][-1]) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int) -> tuple[int, int]:
        """Where the places of ``token`` end up below the last plane."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        first, last = 0, self.n
        for level in range(len(self.planes)):
            a, b = self.rank(level, first), self.rank(level, last)
            if token >> (len(self.planes) - 1 - level) & 1:
                zeros = self.n - int(self.ones[level][-1])
                first, last = zeros + a, zeros + b
            else:
                first, last = first - a, last - b
        return first, last

    def count(self, token: int) -> int:
        """How often ``token`` occurs."""
        first, last = self._range(token)
        return last - first

    def places(self, token: int) -> list[int]:
        """All places of ``token``, in order."""
        found = list(range(*self._range(token)))
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            zeros = self.n - int(self.ones[level][-1]) if bit else 0
            found = [self.select(level, bit, at - zeros) for at in found]
        return found


def _blocks(model, end: int, size: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(model.value), TaskContext.get().partitionId()
        docs, parts, held, before, number = [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(parts))
            row = {"part": part, "block": number, "before": before, "n_tokens": matrix.n, "doc_ids": docs, "lengths": [len(p) for p in parts],
                   "planes": [p.tobytes() for p in matrix.planes], "ones": [o.tobytes() for o in matrix.ones]}
            return pa.RecordBatch.from_pylist([row], schema=ARROW_BLOCK)

        for batch in batches:
            for ids, texts in text_chunks(batch.column(0), batch.column(1)):
                for doc, found in zip(ids, encoder.encode(texts)[0]):
                    docs.append(doc)
                    parts.append(np.append(found, np.uint32(end)))
                    held += len(parts[-1])
                    if held >= size:
                        yield block()
                        docs, parts, held, before, number = [], [], 0, before + held, number + 1
        if docs:
            yield block()

    return of


ARROW_BLOCK = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int32())), ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary()))])


def write_token_files(docs: DataFrame, folder: str, tokenizer: bytes, end: int,
                      id_col: str = "doc_id", text_col: str = "text", block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text of ``docs`` with ``tokenizer`` (the bytes of a file of the
    tokenizers library), add the id ``end`` to each, and write token files to the new
    folder ``folder``, in the order of the document ids.

    A null text is empty. Rows without an id come first; rows that share one are ordered by
    their texts. No rows give a folder without blocks."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    model = spark.sparkContext.broadcast(tokenizer)
    ordered.mapInArrow(_blocks(model, end, block_tokens), BLOCK).write.parquet(f"{folder}/blocks")
    # One row for each part: a sum that needs no more than one task.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.schema(BLOCK).parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")).write.parquet(f"{folder}/parts")


def _open(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks of token files, with the place of their first token in the whole."""
    ship_package(spark)
    parts = spark.read.schema("part int, start long").parquet(f"{folder}/parts")
    return spark.read.schema(BLOCK).parquet(f"{folder}/blocks").join(parts, "part").withColumn("start", F.col("start") + F.col("before"))


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["n_tokens"], [np.frombuffer(p, np.uint8) for p in row["planes"]],
                         [np.frombuffer(o, np.uint32) for o in row["ones"]])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(len(batch)):
            yield batch.slice(at, 1).to_pylist()[0]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of token files: ``doc_id``, ``start`` (the tokens of all documents before
    it) and ``tokens``, its ids as little-endian unsigned 32-bit integers."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ends = np.cumsum(row["lengths"])
            tokens, starts = _matrix(row).ids().astype("<u4"), ends - row["lengths"]
            offsets = np.append(4 * starts, 4 * ends[-1:]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)])],
                ["doc_id", "start", "tokens"])

    return _open(spark, folder).mapInArrow(decode, "doc_id long, start long, tokens binary")


def count_tokens(spark: SparkSession, folder: str, ids: Sequence[int]) -> DataFrame:
    """How often each of ``ids`` occurs in token files: ``token`` and ``n``."""
    wanted = sorted(set(ids))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            matrix = _matrix(row)
            yield pa.RecordBatch.from_pydict({"token": pa.array(wanted, pa.int64()), "n": pa.array([matrix.count(t) for t in wanted], pa.int64())})

    return _open(spark, folder).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def find_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """Every place of an id in token files: ``doc_id`` and ``at``, its place in the document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ends = np.cumsum(row["lengths"])
            places = np.array(_matrix(row).places(token), np.int64)
            doc = np.searchsorted(ends, places, "right")
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()).take(pa.array(doc)), pa.array(places - (ends - row["lengths"])[doc])], ["doc_id", "at"])

    return _open(spark, folder).mapInArrow(find, "doc_id long, at long")


def read_tokens(spark: SparkSession, folder: str, first: int, last: int) -> DataFrame:
    """The tokens at places ``first`` to ``last - 1`` of the whole: ``at`` and ``token``. Only
    blocks that hold some are opened."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            matrix, start = _matrix(row), row["start"]
            places = range(max(first - start, 0), min(last - start, matrix.n))
            yield pa.RecordBatch.from_pydict({"at": pa.array([start + p for p in places], pa.int64()),
                                              "token": pa.array([matrix.token(p) for p in places], pa.int64())})

    blocks = _open(spark, folder).where((F.col("start") < last) & (F.col("start") + F.col("n_tokens") > first))
    return blocks.mapInArrow(look, "at long, token long")
