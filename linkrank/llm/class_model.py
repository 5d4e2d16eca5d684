"""Scoring texts with a class-based bigram model (Brown et al., "Class-based
n-gram models of natural language").

Exchange clustering assigns the most frequent words to classes: a word moves to
the class that makes the class bigrams most likely, until few words move. Every
other word that occurs often enough then joins the class whose neighbours are most
like its own. Larger corpora have more classes. The probability
of a word is that of its class after the last word's class, times that of the
word within its class. Classes without a count for a pair fall back to the class's
own frequency, so the probabilities of all words, unseen ones included, add up to
one.

Counts and classes cover the whole vocabulary and stay distributed. Tasks hold
only the most frequent words; the others of a text are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .packed import BYTE_CODES, Piece, Rolling, lower_ascii, packed_texts, word_spans
from .tables import stored

#: Words whose counts and classes every task holds; the others are looked up by a join.
FREQUENT = 200_000
#: The most frequent words, which exchange clustering assigns. The others follow them.
CLUSTERED = 4096
#: Places of words: one for each clustered word, one for all others, one for the end.
PLACES = CLUSTERED + 2
#: Classes of a small corpus; see :func:`class_count`.
CLASSES = 64
#: Occurrences from which a word gets a class by its neighbours. Rarer words are
#: one class, which stands for unseen words too.
ENOUGH = 3
#: Weight of a class's own frequency against the counts after a class.
PRIOR = 20.0
ADDED = 0.1
#: Entries that a task counts before it passes them on.
HELD = 1 << 20


def class_count(tokens: int) -> int:
    """Classes for a corpus: the fourth root of its tokens, so that the table of
    class bigrams grows with the square root and its cells fill up."""
    return max(CLASSES, round(tokens ** 0.25))


def _words(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of words before each text."""
    begins, ends, at = word_spans(piece)
    return Rolling(BYTE_CODES[lower_ascii(piece.data)]).spans(begins, ends), at


def _summed(parts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counts of the values in ``parts``, in batches that may repeat values."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= 8 * HELD:
            yield np.unique(np.concatenate(held), return_counts=True)
            held, size = [], 0
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = (_words(piece)[0] for batch in batches for piece in packed_texts(batch.column(0)))
    for values, n in _summed(words):
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["word", "n"])


@dataclass
class Vocabulary:
    """Frequent words, by hash in ascending order, with their counts and a label:
    their place by frequency or their class. Other words are labelled ``other``."""

    hashes: np.ndarray
    counts: np.ndarray
    labels: np.ndarray
    other: int

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts (0 if not frequent) and labels of words."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int64), np.full(len(words), self.other)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        known = self.hashes[at] == words
        return np.where(known, self.counts[at], 0), np.where(known, self.labels[at], self.other)


def _sequence(labels: np.ndarray, at: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Labels with an end after each text, and where the ends are."""
    ends = at[1:] + np.arange(len(at) - 1)
    out = np.insert(labels, at[1:], end)
    return out, ends


def _count_pairs(vocabulary):
    """Bigrams ``a, b`` of the texts. Clustered words and ends are given by their
    place, other words by their hash."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in packed_texts(batch.column(0)):
                words, at = _words(piece)
                places = vocabulary.value.find(words)[1].astype(np.int64)
                after, _ = _sequence(np.where(places < CLUSTERED, places, words.view(np.int64)), at, CLUSTERED + 1)
                before = np.insert(after[:-1], 0, CLUSTERED + 1)  # a text starts after an end
                placed = (before >= 0) & (before < PLACES) & (after >= 0) & (after < PLACES)
                values, n = np.unique(before[placed] * PLACES + after[placed], return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([values // PLACES, before[~placed]])),
                    pa.array(np.concatenate([values % PLACES, after[~placed]])),
                    pa.array(np.concatenate([n, np.ones(np.count_nonzero(~placed), np.int64)]))], ["a", "b", "n"])

    return of


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(before: np.ndarray, after: np.ndarray, n: np.ndarray, classes: int = CLASSES,
                     rounds: int = 5) -> np.ndarray:
    """The class of every place, by exchange clustering of the bigram counts.

    Rare words and the end keep classes of their own. Words start in classes
    dealt out by frequency and move one by one, the most frequent first."""
    group = np.append(np.arange(CLUSTERED) % classes, [classes, classes + 1])
    table = np.zeros((classes + 2, classes + 2))
    np.add.at(table, (group[before], group[after]), n)
    by_before, by_after = np.argsort(before, kind="stable"), np.argsort(after, kind="stable")
    starts = np.searchsorted(before[by_before], np.arange(PLACES + 1))
    stops = np.searchsorted(after[by_after], np.arange(PLACES + 1))
    for _ in range(rounds):
        moves = 0
        for word in range(CLUSTERED):
            nexts, lasts = by_before[starts[word]:starts[word + 1]], by_after[stops[word]:stops[word + 1]]
            if not len(nexts) and not len(lasts):
                continue
            old, own = group[word], n[nexts[after[nexts] == word]].sum()
            out = np.bincount(group[after[nexts]], n[nexts], minlength=classes + 2)
            into = np.bincount(group[before[lasts]], n[lasts], minlength=classes + 2)
            out[old] -= own
            into[old] -= own
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= own
            # Likelihood of the counts with the word in each of the classes.
            free = table[:classes]
            rows = (_xlogx(free + out) - _xlogx(free)).sum(axis=1)
            columns = (_xlogx(table[:, :classes] + into[:, None]) - _xlogx(table[:, :classes])).sum(axis=0)
            inside = np.diagonal(table)[:classes]
            both = out[:classes] + into[:classes]
            cross = _xlogx(inside + both + own) + _xlogx(inside) - _xlogx(inside + out[:classes]) - _xlogx(inside + into[:classes])
            left, right = table.sum(axis=1)[:classes], table.sum(axis=0)[:classes]
            alone = (_xlogx(left + out.sum() + own) - _xlogx(left) + _xlogx(right + into.sum() + own) - _xlogx(right))
            new = int(np.argmax(rows + columns + cross - alone))
            table[new] += out
            table[:, new] += into
            table[new, new] += own
            group[word] = new
            moves += new != old
        if moves < CLUSTERED // 100:
            break
    return group


def _cluster(classes: int):
    """Classes from the bigram table of the places, which is bounded by their
    number squared."""

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = pd.concat([pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64"), *frames])
        group = exchange_classes(*(pairs[c].to_numpy(np.int64) for c in "abn"), classes)
        yield pd.DataFrame({"place": np.arange(len(group)), "grouped": group})

    return of


def _follow(fit: np.ndarray):
    """The class of each word that makes its neighbours most likely. ``fit`` has
    a row for each class of a neighbour, before and then after the word, and a
    column for each class that the word can join."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            near = batch.column(1)
            starts = near.offsets.to_numpy()[:-1] - near.offsets[0].as_py()
            sides, n = (near.flatten().field(k).to_numpy() for k in (0, 1))
            grouped = np.zeros(len(batch), np.int32)
            stops = np.append(starts[1:], len(sides))
            for lo in range(0, len(batch), 256):
                hi = min(len(batch), lo + 256)
                own = slice(starts[lo], stops[hi - 1])
                total = np.add.reduceat(fit[sides[own]] * n[own, None], starts[lo:hi] - starts[lo])
                grouped[lo:hi] = total.argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grouped)], ["word", "grouped"])

    return of


def _score(vocabulary, gains):
    """Per text: words, and sums over the end and the frequent words. The other
    words are left for a join, with the classes next to them; -1 stands for a
    neighbour that is left too."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, end = TaskContext.get().partitionId() << 33, len(gains.value) - 1
        for batch in batches:
            for piece in packed_texts(batch.column(1)):
                words, at = _words(piece)
                counts, labels = vocabulary.value.find(words)
                after, ends = _sequence(np.where(counts > 0, labels, -1), at, end)
                before = np.insert(after[:-1], 0, end)
                gain = np.concatenate([[0], np.cumsum(np.where((before >= 0) & (after >= 0), gains.value[before, after], 0), dtype=float)])
                firsts = np.insert(ends[:-1] + 1, 0, 0)
                known = np.concatenate([[0], np.cumsum(counts > 0)])
                logs = np.concatenate([[0], np.cumsum(np.where(counts > 0, np.log10(counts + ADDED), 0))])
                rare = np.concatenate([[0], np.cumsum(counts == 0)]).astype(np.int32)
                left = np.flatnonzero(after < 0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row + np.arange(len(piece))), batch.column(0).slice(piece.first, len(piece)),
                    pa.array(np.diff(at) + 1), pa.array(known[at[1:]] - known[at[:-1]]), pa.array(logs[at[1:]] - logs[at[:-1]]),
                    pa.array(gain[ends + 1] - gain[firsts]),
                    pa.ListArray.from_arrays(pa.array(rare[at]), pa.StructArray.from_arrays([
                        pa.array(words[counts == 0].view(np.int64)), pa.array(before[left].astype(np.int32)),
                        pa.array(after[left + 1].astype(np.int32))], ["word", "before", "after"])),
                ], ["row", "id", "n_tokens", "known", "logs", "gain", "rare"])
                row += len(piece)

    return of


def _late_gains(gains):
    """Sums over the transitions from and to the words that a join has looked up,
    given for each text in their order."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            found = batch.column(3)
            starts = found.offsets.to_numpy()[:-1] - found.offsets[0].as_py()
            before, after, grouped = (found.flatten().field(k).to_numpy() for k in (1, 2, 3))
            before = np.where(before < 0, np.insert(grouped[:-1], 0, 0), before)
            gain = gains.value[before, grouped] + np.where(after < 0, 0, gains.value[grouped, after])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.add.reduceat(gain.astype(float), starts))], ["row", "seen", "more", "late"])

    return of


def _word_classes(pairs: DataFrame, counts: DataFrame, group: np.ndarray, table: np.ndarray) -> DataFrame:
    """``word, grouped`` of the words that aren't clustered but occur often enough."""
    classes = len(table) - 2
    # How likely a class is next to another, on either side.
    share = table.sum(axis=1) / max(1, table.sum()), table.sum(axis=0) / max(1, table.sum())
    fit = np.concatenate([
        np.log((counted + PRIOR * own[:, None] + 1e-9) / (counted.sum(axis=0) + PRIOR))[:, :classes]
        for counted, own in zip((table, table.T), share, strict=True)])
    labels = F.broadcast(_labels(pairs, group))
    near = [pairs.where(~_placed(word)).join(labels, F.col(other) == F.col("place"), "left").select(
        F.col(word).alias("word"), (F.coalesce("grouped", F.lit(classes)) + side * len(table)).cast("int").alias("side"), "n")
        for side, (word, other) in enumerate(["ba", "ab"])]
    often = counts.where(F.col("n") >= ENOUGH).select("word")
    return near[0].unionByName(near[1]).groupBy("word", "side").agg(F.sum("n").alias("n")).groupBy("word").agg(
        F.collect_list(F.struct("side", "n")).alias("near")).join(often, "word", "left_semi").mapInArrow(
        _follow(fit), "word long, grouped int")


def _placed(word: str) -> Column:
    return F.col(word).between(0, PLACES - 1)


def _labels(df: DataFrame, group: np.ndarray) -> DataFrame:
    return df.sparkSession.createDataFrame(pd.DataFrame({"place": np.arange(len(group)), "grouped": group}))


def _classed(pairs: DataFrame, word: str, group: np.ndarray, classes: DataFrame, rare: int) -> DataFrame:
    """The pairs with the column ``word`` replaced by the word's class."""
    placed = pairs.where(_placed(word)).join(F.broadcast(_labels(pairs, group)), F.col(word) == F.col("place"))
    others = pairs.where(~_placed(word)).join(classes.withColumnRenamed("word", "_word"), F.col(word) == F.col("_word"), "left")
    both = placed.select(*pairs.columns, "grouped").unionByName(others.select(*pairs.columns, "grouped"))
    return both.withColumn(word, F.coalesce(F.col("grouped").cast("long"), F.lit(rare))).drop("grouped").groupBy("a", "b").agg(
        F.sum("n").alias("n"))


def _table(pairs: DataFrame, side: int) -> np.ndarray:
    rows, table = pairs.toPandas(), np.zeros((side, side))
    table[rows.a.to_numpy(np.int64), rows.b.to_numpy(np.int64)] = rows.n
    return table


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` under a model of ``training``.

    Returns one row per input row: the id, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (each
    token by its smoothed frequency alone) and ``score`` (by the class model).
    Perplexity is ``10 ** (-score / n_tokens)``. Null texts are empty. Without
    training texts every token has the same probability."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = training.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counts = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("kinds")).first()
    n_ends = texts.count()
    total, kinds = totals.n + n_ends, totals.kinds + (n_ends > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    hashes = top.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    frequent = hashes[order], top.n.to_numpy(np.int64)[order]
    places = spark.sparkContext.broadcast(Vocabulary(*frequent, np.minimum(order, CLUSTERED), CLUSTERED))

    pairs = stored(texts.mapInArrow(_count_pairs(places), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")), "word-pairs")
    classes = class_count(total)
    side = classes + 2
    by_place = stored(pairs.select(*[F.when(_placed(c), F.col(c)).otherwise(CLUSTERED).alias(c) for c in "ab"], "n").groupBy(
        "a", "b").agg(F.sum("n").alias("n")), "place-pairs")
    group = by_place.coalesce(1).mapInPandas(_cluster(classes), "place long, grouped long").toPandas().sort_values("place").grouped.to_numpy()
    if not len(group):
        group = np.append(np.arange(CLUSTERED) % classes, [classes, classes + 1])
    nothing = spark.createDataFrame([], "word long, grouped int")
    first = _table(_classed(_classed(by_place, "a", group, nothing, classes), "b", group, nothing, classes), side)
    followers = stored(_word_classes(pairs, counts, group, first), "word-classes")
    table = _table(_classed(_classed(pairs, "a", group, followers, classes), "b", group, followers, classes), side)

    # Classes of the frequent words go to all tasks.
    held = spark.createDataFrame(pd.DataFrame({"word": top.word.to_numpy(np.int64)}), "word long")
    later = followers.join(F.broadcast(held), "word", "left_semi").toPandas().set_index("word").grouped
    labels = later.reindex(top.word).fillna(classes).to_numpy(np.int64)
    labels[:CLUSTERED] = group[:min(len(top), CLUSTERED)]
    words = spark.sparkContext.broadcast(Vocabulary(*frequent, labels[order], classes))
    # A class's share in the smoothed counts of all its words; the words that
    # were never seen are one more word of the rare class.
    members = np.bincount(group[:min(len(top), CLUSTERED)], minlength=side).astype(float)
    for r in followers.groupBy("grouped").count().collect():
        members[r.grouped] += r["count"]
    members[classes] = totals.kinds - members[:classes].sum() + 1
    members[classes + 1] = n_ends > 0
    own = (table.sum(axis=0) + ADDED * members) / (total + ADDED * (kinds + 1))
    after = (table + PRIOR * own) / (table.sum(axis=1, keepdims=True) + PRIOR)
    gain = np.log10(np.where(own > 0, after / np.where(own > 0, own, 1), 1))
    gains = spark.sparkContext.broadcast(gain)

    kind = docs.schema[id_col].dataType.simpleString()
    scored = stored(docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).mapInArrow(
        _score(words, gains), f"row long, id {kind}, n_tokens long, known long, logs double, gain double, "
        "rare array<struct<word: long, before: int, after: int>>"), "scored")
    # Words that aren't frequent: their logarithms differ from an unseen word's.
    unseen = float(np.log10(ADDED))
    lexicon = counts.join(followers, "word", "left")
    looked_up = scored.select("row", F.posexplode("rare").alias("at", "x")).select("row", "at", "x.*").join(lexicon, "word", "left")
    found = looked_up.groupBy("row").agg(
        F.count("n").alias("seen"), F.coalesce(F.sum(F.log10(F.col("n") + ADDED) - unseen), F.lit(0.0)).alias("more"),
        F.array_sort(F.collect_list(F.struct("at", "before", "after", F.coalesce("grouped", F.lit(classes)).alias("grouped")))).alias("found"),
    ).mapInArrow(_late_gains(gains), "row long, seen long, more double, late double")
    base = (F.col("logs") + F.size("rare") * unseen + F.coalesce("more", F.lit(0.0)) + float(np.log10(n_ends + ADDED))
            - F.col("n_tokens") * float(np.log10(total + ADDED * (kinds + 1))))
    return scored.join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("seen", F.lit(0)) + int(n_ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain") + F.coalesce("late", F.lit(0.0))).alias("score"))
