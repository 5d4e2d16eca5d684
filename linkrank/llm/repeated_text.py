"""Removing text that an earlier document has too, byte by byte.

Two texts that share 50 bytes share the place where a hash of 16-byte grams is
least in them. Those places part every text into runs of windows, and grouping the
runs by the gram at their place finds all that can be equal in different documents;
the rest of the corpus is left alone. Within a group, the windows are compared by a
suffix array: two-stage sorting (Itoh and Tanaka) sorts directly only suffixes that
are no larger than their successors, induces the order of the others by scanning
the buckets, and neighbours with a common prefix of 50 bytes are equal windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .packed import BYTE_CODES, Piece, Rolling, packed_texts
from .tables import remove, stored

LENGTH = 50
GRAM = 16
#: Bytes of passages whose suffixes are sorted at once.
SORTED_BYTES = 1 << 21
#: Different passages at one gram that a task compares; windows of more crowded
#: grams are grouped by their whole text instead.
CROWD = 20_000

_U = np.uint64


def _runs(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with their least gram at one place: the first and last
    window start, the text, and the gram's hash."""
    n = len(piece.data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, _U),)
    grams = Rolling(BYTE_CODES[piece.data]).windows(GRAM)
    # The place stands in the low bits, so that the first of equal grams wins.
    least = (grams >> _U(28) << _U(28)) | np.arange(len(grams), dtype=_U)
    width, span = LENGTH - GRAM + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    place = (np.minimum(least[:n], least[width - span:width - span + n]) & _U((1 << 28) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(piece)), piece.ends - piece.starts)[:n]
    inside = np.arange(n) + LENGTH <= piece.ends[text]
    at = np.flatnonzero(inside)
    if not len(at):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, _U),)
    new = np.ones(len(at), bool)
    new[1:] = (place[at[1:]] != place[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return at[first], at[last], text[at[first]], grams[place[at[first]]]


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column(0).to_numpy(zero_copy_only=False)
        for piece in packed_texts(batch.column(1)):
            _, _, text, gram = _runs(piece)
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(docs[piece.first + text])], ["gram", "doc"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs at the grams listed for each document, with their bytes."""
    for batch in batches:
        docs, wanted = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
        for piece in packed_texts(batch.column(1)):
            first, last, text, gram = _runs(piece)
            offsets = wanted.offsets.to_numpy()[piece.first:piece.first + len(piece) + 1]
            # Pairs of text and gram, by a hash of both.
            listed = np.repeat(np.arange(len(piece)), np.diff(offsets)).astype(_U)
            listed = wanted.values.to_numpy()[offsets[0]:offsets[-1]].view(_U) + listed * _U(0x9E3779B97F4A7C15)
            keep = np.isin(gram + text.astype(_U) * _U(0x9E3779B97F4A7C15), listed)
            first, last, text, gram = first[keep], last[keep], text[keep], gram[keep]
            sizes = last - first + LENGTH
            ends = np.concatenate([[0], np.cumsum(sizes)])
            take = np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)
            passages = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(piece.data[take])])
            yield pa.RecordBatch.from_arrays([
                pa.array(gram.view(np.int64)), pa.array(docs[piece.first + text]), pa.array(first - piece.starts[text]), passages],
                ["gram", "doc", "start", "passage"])


def sorted_windows(data: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted window starts in the order of their first :data:`LENGTH` bytes,
    and for each whether it equals the one before it. ``data`` has at least
    ``LENGTH`` bytes after every wanted start."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(64, np.uint8)]).astype(_U)
    eight = np.zeros(n + 56, _U)
    for k in range(8):
        eight = (eight << _U(8)) | padded[k:k + n + 56]
    # Suffixes larger than their successor follow from the order of those.
    induced = np.append(data[:-1] > data[1:], False)
    needed = np.zeros(n, bool)
    needed[wanted] = True
    more = needed & induced
    while more.any():
        after = np.flatnonzero(more) + 1
        after = after[~needed[after]]
        needed[after] = True
        more = np.zeros(n, bool)
        more[after] = induced[after]
    direct = np.flatnonzero(needed & ~induced)
    direct = direct[np.lexsort([eight[direct + k] for k in range(48, -1, -8)])]
    bounds = np.searchsorted(data[direct], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        here = np.concatenate([*buckets[byte], direct[bounds[byte]:bounds[byte + 1]]])
        order.append(here)
        before = here[here > 0] - 1
        before = before[needed[before] & induced[before]]
        if len(before):
            heads = data[before]
            before, heads = before[np.argsort(heads, kind="stable")], np.sort(heads)
            cuts = np.flatnonzero(np.diff(heads)) + 1
            for part in np.split(before, cuts):
                buckets[data[part[0]]].append(part)
    final = np.concatenate(order).astype(np.int64)
    asked = np.zeros(n, bool)
    asked[wanted] = True
    final = final[asked[final]]
    same = np.zeros(len(final), bool)
    if len(final):
        same[1:] = True
        for k in (0, 8, 16, 24, 32, 40, LENGTH - 8):
            same[1:] &= eight[final[1:] + k] == eight[final[:-1] + k]
    return final, same


def _first_documents(passages: list[bytes], first: np.ndarray) -> pa.Array:
    """For each window of each passage, the least document that has it."""
    data = np.frombuffer(b"".join(passages), np.uint8)
    sizes = np.array([len(p) for p in passages])
    counts, starts = sizes - LENGTH + 1, np.concatenate([[0], np.cumsum(sizes)])[:-1]
    at = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(passages)), counts)
    wanted = np.arange(at[-1]) - at[owner] + starts[owner]
    order, same = sorted_windows(data, wanted)
    owner_at = np.zeros(len(data), np.int64)
    owner_at[wanted] = owner
    heads = np.flatnonzero(~same)
    least = np.minimum.reduceat(first[owner_at[order]], heads)
    out = np.zeros(len(data), np.int64)
    out[order] = np.repeat(least, np.diff(np.append(heads, len(order))))
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(out[wanted]))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare passages, which come sorted by gram, some whole grams at a time. The
    windows of a passage that has its gram to itself are in no other passage, so
    the first document with the passage is the first with each of them."""
    held: list[tuple[int, int, int, bytes]] = []
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        grams, keys, first = (np.array([row[k] for row in held], np.int64) for k in range(3))
        passages = np.array([row[3] for row in held], object)
        new = np.concatenate([[True], grams[1:] != grams[:-1], [True]])
        alone = new[1:] & new[:-1]
        if alone.any():
            counts = np.array([len(p) - LENGTH + 1 for p in passages[alone]])
            yield pa.RecordBatch.from_arrays([pa.array(keys[alone]), pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(np.repeat(first[alone], counts)))],
                ["passage_key", "firsts"])
        if not alone.all():
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[~alone]), _first_documents(list(passages[~alone]), first[~alone])], ["passage_key", "firsts"])

    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if size >= SORTED_BYTES and row[0] != held[-1][0]:
                yield from flush()
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield from flush()


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of bytes whose windows an earlier document has."""
    for batch in batches:
        docs, starts = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        offsets, firsts = batch.column(2).offsets.to_numpy(), batch.column(2).values.to_numpy()[:]
        row = np.repeat(np.arange(len(docs)), np.diff(offsets))
        at = np.arange(offsets[0], offsets[-1])
        hit = np.flatnonzero(firsts[at] < docs[row])
        row, place = row[hit], (at - offsets[row])[hit]
        new = np.ones(len(hit), bool)
        new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
        a = np.flatnonzero(new)
        b = np.append(a[1:], len(hit)) - 1 if len(a) else a
        yield pa.RecordBatch.from_arrays([
            pa.array(docs[row[a]]), pa.array(starts[row[a]] + place[a]), pa.array(starts[row[a]] + place[b] + LENGTH)],
            ["doc", "begin", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, copies, spans = (batch.column(k) for k in range(4))
        out = []
        for text, copy, cuts in zip(texts, copies.to_pylist(), spans, strict=True):
            data = np.frombuffer(text.as_py(), np.uint8)
            gone = np.zeros(len(data) + 1, np.int64)
            if copy and len(data) >= LENGTH:
                gone[0] = 1
            elif cuts.is_valid:
                np.add.at(gone, np.minimum(cuts.values.field(0).to_numpy(), len(data)), 1)
                np.add.at(gone, np.minimum(cuts.values.field(1).to_numpy(), len(data)), -1)
            covered = np.cumsum(gone)[:-1] > 0
            runs = np.count_nonzero(covered[1:] & ~covered[:-1]) + int(covered[:1].any())
            out.append((len(data), int(covered.sum()), runs, data[~covered].tobytes()))
        size, removed, runs, kept = zip(*out, strict=True) if out else ((),) * 4
        yield pa.RecordBatch.from_arrays([
            ids, pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a 50-byte string which also starts in a
    document with a smaller id.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept``, the remaining bytes; a cut may fall inside a
    character. Null texts are empty. Rows with a null id are left as they are and
    remove nothing elsewhere. Rows that repeat an id must repeat its text."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(
        F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    # Later copies of a whole text go as a whole.
    print_of = [F.xxhash64("text").alias("h"), F.xxhash64(F.lit("copy"), "text").alias("g"), F.octet_length("text").alias("n")]
    prints = stored(texts.where("doc is not null").select("doc", *print_of), "text-prints")
    least = prints.groupBy("h", "g", "n").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    copies = stored(prints.join(least, ["h", "g", "n"]).where("doc > least").select("doc").distinct(), "text-copies")
    remove(prints)
    originals = texts.where("doc is not null").join(copies, "doc", "left_anti")

    grams = stored(originals.mapInArrow(_grams, "gram long, doc long"), "text-grams")
    shared = stored(grams.groupBy("gram").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("gram"), "shared-grams")
    listed = stored(grams.join(shared, "gram").groupBy("doc").agg(F.collect_set("gram").alias("grams")), "document-grams")
    remove(grams, shared)
    passages = stored(
        originals.dropDuplicates(["doc"]).join(listed, "doc").select("doc", "text", "grams")
        .mapInArrow(_passages, "gram long, doc long, start long, passage binary")
        .withColumn("passage_key", F.xxhash64("gram", "passage")), "passages")

    remove(listed)
    distinct = passages.groupBy("gram", "passage_key").agg(F.min("doc").alias("first"), F.first("passage").alias("passage"))
    distinct = stored(distinct, "distinct-passages")
    crowded = stored(distinct.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select("gram"), "crowded-grams")
    compared = distinct.join(crowded, "gram", "left_anti").select("gram", "passage_key", "first", "passage").repartition("gram").sortWithinPartitions(
        "gram").mapInArrow(_compared, "passage_key long, firsts array<long>")
    windows = distinct.join(crowded, "gram").select("passage_key", "first", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.octet_length("passage") - LENGTH + 1), lambda i: F.substring("passage", i, F.lit(LENGTH)))).alias("at", "window"))
    by_text = windows.join(windows.groupBy("window").agg(F.min("first").alias("least")), "window").groupBy("passage_key").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "least"))), lambda x: x["least"]).alias("firsts"))
    firsts = stored(compared.unionByName(by_text), "window-firsts")
    remove(distinct, crowded)
    spans = passages.select("doc", "start", "passage_key").join(firsts, "passage_key").select("doc", "start", "firsts").mapInArrow(
        _covered, "doc long, begin long, end long").groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    spans = stored(spans, "repeated-spans")
    remove(passages, firsts)
    cut = texts.join(copies.withColumn("copy", F.lit(True)), "doc", "left").join(spans, "doc", "left").select(
        "doc", "text", F.coalesce("copy", F.lit(False)).alias("copy"), "spans")
    return cut.mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
