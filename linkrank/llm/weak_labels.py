"""A document classifier that needs few or no hand-made labels.

Heuristic labellers look at each document and either fire or stay silent.
Expectation-maximisation over their outcomes estimates how often each fires for
either class and how common the class is (Dawid and Skene). The posterior of
each document is its soft label, and a linear scorer over hashed features is
trained on those.

Two classes are learned apart: ``poor`` (text that isn't prose: symbols,
capitals, lists, repetition) and ``toxic``. Insults come in many languages, so
besides a short English list, word beginnings that mark toxic documents are
learned from whatever labelled rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .packed import BYTE_CODES, Piece, Rolling, lower_ascii, mixed, packed_texts, word_spans

#: Common English insults.
INSULTS = ("clown", "disgusting", "dumb", "idiot", "imbecile", "loser", "moron", "pathetic",
           "scum", "stupid", "trash", "vermin", "worthless")

#: Documents that the model is fitted on, at most about so many: labelled ones
#: if there are any. They are chosen by the hash of their id.
TRAINING_DOCUMENTS = 8_000
#: Features of the linear scorer: hashed words, then the labellers' outcomes.
HASHED = 1 << 18
FEATURES = HASHED + 16
#: Bytes of a word that can mark a family of words; 0 stands for the whole word.
BEGINNINGS = (4, 5, 6, 7, 8, 0)
#: A document is rejected from this score on.
REJECT = 0.5

_ASCII = np.arange(256)
_LETTERS = ((_ASCII >= 97) & (_ASCII <= 122)) | ((_ASCII >= 65) & (_ASCII <= 90)) | (_ASCII >= 128)
_SYMBOLS = np.isin(_ASCII, list(b"#$%&*+<=>@\\^_`{}~!"))
_CAPITALS = (_ASCII >= 65) & (_ASCII <= 90)
_BARS = np.isin(_ASCII, list(b"|;\t"))
_COMMAS = _ASCII == ord(",")

#: Measure, and the share from which its labeller calls a text poor.
POOR = {"symbols in each word": 0.3, "capitals in each letter": 0.3, "words that repeat the last": 0.2,
        "separators in each word": 0.15, "commas in each word": 0.5}


@dataclass
class Looked:
    """What one pass over a piece finds: a row of measures for each text, and
    for each kind of word beginning the pairs of text and hash."""

    measures: np.ndarray
    text_of: list[np.ndarray]
    hashes: list[np.ndarray]


def _per_text(flags: np.ndarray, piece: Piece) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[piece.ends] - total[piece.starts]


def look(piece: Piece) -> Looked:
    """Measures and word beginnings of the texts of a piece."""
    begins, ends, at = word_spans(piece)
    n_words = np.maximum(1, np.diff(at))
    codes = Rolling(BYTE_CODES[lower_ascii(piece.data)])
    whole = codes.spans(begins, ends)
    again = np.zeros(len(whole) + 1, np.int64)
    if len(whole) > 1:
        again[2:] = np.cumsum(whole[1:] == whole[:-1])
    firsts = np.minimum(at[:-1] + 1, at[1:])
    measures = np.stack([
        _per_text(_SYMBOLS[piece.data], piece) / n_words,
        _per_text(_CAPITALS[piece.data], piece) / np.maximum(1, _per_text(_LETTERS[piece.data], piece)),
        (again[at[1:]] - again[firsts]) / n_words,
        _per_text(_BARS[piece.data], piece) / n_words,
        _per_text(_COMMAS[piece.data], piece) / n_words,
    ], axis=1)
    begins, ends, at = word_spans(piece, ~_LETTERS)
    text = np.repeat(np.arange(len(piece)), np.diff(at))
    text_of, hashes = [], []
    for size in BEGINNINGS:
        long = (ends - begins) >= max(size, 1)
        stop = begins + size if size else ends
        text_of.append(text[long])
        hashes.append(codes.spans(begins[long], stop[long]))
    return Looked(measures, text_of, hashes)


def _hash_words(words: tuple[str, ...]) -> np.ndarray:
    data = [np.frombuffer(w.encode(), np.uint8) for w in words]
    return np.sort(np.array([Rolling(BYTE_CODES[d]).spans(np.array([0]), np.array([len(d)]))[0] for d in data]))


def _known(hashes: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if not len(sorted_set):
        return np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(sorted_set, hashes), len(sorted_set) - 1)
    return sorted_set[at] == hashes


def _fires(seen: Looked, markers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Outcomes of the labellers of ``poor`` and ``toxic``."""
    n = len(seen.measures)
    poor = seen.measures >= np.array(list(POOR.values()))
    lists = [(len(BEGINNINGS) - 1, _hash_words(INSULTS)), *enumerate(markers)]
    toxic = np.stack([np.bincount(seen.text_of[k][_known(seen.hashes[k], words)], minlength=n) > 0
                      for k, words in lists], axis=1)
    return poor, toxic


def _features(seen: Looked, fired: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and feature: hashed words and word beginnings,
    and each labeller's outcome. ``wanted`` flags the features that matter."""
    keys = []
    for text, hashes in zip(seen.text_of, seen.hashes, strict=True):
        feature = (hashes >> np.uint64(46)).astype(np.int64)
        if wanted is not None:
            text, feature = text[wanted[feature]], feature[wanted[feature]]
        keys.append(text.astype(np.int64) * FEATURES + feature)
    rows, labeller = np.nonzero(fired)
    pairs = np.unique(np.concatenate([*keys, rows * FEATURES + HASHED + labeller]))
    return pairs // FEATURES, pairs % FEATURES


def posterior(fired: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each row belongs to the class that makes labellers fire.

    ``fired`` has a row for each document and a column for each labeller. The
    prior says that labellers seldom fire for other documents, and weighs three
    times the sample: labellers that never fire together could otherwise not be
    told from false alarms."""
    patterns, which, n = np.unique(fired, axis=0, return_inverse=True, return_counts=True)
    x, share = patterns.astype(float), 0.1
    if_class, if_not = np.full(x.shape[1], 0.5), np.full(x.shape[1], 0.001)
    for _ in range(rounds):
        with_it = np.log(share) + x @ np.log(if_class) + (1 - x) @ np.log(1 - if_class)
        without = np.log(1 - share) + x @ np.log(if_not) + (1 - x) @ np.log(1 - if_not)
        p = 1 / (1 + np.exp(np.clip(without - with_it, -500, 500)))
        yes, no = n * p, n * (1 - p)
        share = (yes.sum() + 1) / (n.sum() + 10)
        if_class = (yes @ x + 1) / (yes.sum() + 2)
        if_not = np.minimum((no @ x + 0.1) / (no.sum() + 3 * n.sum() + 10), if_class)
    return p[which.reshape(-1)]


def _telling(rows: np.ndarray, features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Features whose documents' mean label is clearly off the overall mean."""
    n = np.bincount(features, minlength=FEATURES)
    mean = target.mean() if len(target) else 0.0
    off = np.bincount(features, target[rows], minlength=FEATURES) - n * mean
    return np.abs(off) > 5 * np.sqrt(n * mean * (1 - mean) + 0.05)


def _train(rows: np.ndarray, features: np.ndarray, target: np.ndarray, rounds: int = 400,
           sparse: float = 2e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated proximal gradient
    steps. An L1 penalty on the hashed words, not on the labellers, gives those
    that tell little a weight of zero."""
    n = max(1, len(target))
    telling = _telling(rows, features, target)[features]
    rows, features = rows[telling], features[telling]
    kept, at = np.unique(features, return_inverse=True)
    mean = target.mean() if len(target) else 0.0
    w, bias = np.zeros(len(kept)), float(np.log((mean + 1e-3) / (1 - mean + 1e-3)))
    penalty = np.where(kept < HASHED, sparse, 0.0)
    # No step overshoots: the curvature is at most a quarter of the features of
    # a document.
    crowd = np.bincount(rows, minlength=n).max(initial=1)
    pace = 4 / (crowd + 1) * n / np.maximum(np.bincount(at, minlength=len(kept)), 1)
    ahead, before, momentum = np.append(w, bias), np.append(w, bias), 1.0
    for _ in range(rounds):
        score = ahead[-1] + np.bincount(rows, ahead[at], minlength=n)
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        error[:len(target)] -= target
        moved = ahead[:-1] - pace * np.bincount(at, error[rows], minlength=len(kept)) / n
        new = np.append(np.sign(moved) * np.maximum(0, np.abs(moved) - pace * penalty), ahead[-1] - 4 / (crowd + 1) * error.mean())
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, before, momentum = new + (momentum - 1) / faster * (new - before), new, faster
    out = np.zeros(FEATURES)
    out[kept] = before[:-1]
    return out, float(before[-1])


def _markers(pairs: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """Hashes that clearly go with toxic documents; ``toxic`` is 1, 0 or -1."""
    rows, hashes = (np.concatenate(x) for x in zip(*pairs, strict=True))
    labelled = toxic[rows] >= 0
    rows, hashes = rows[labelled], hashes[labelled]
    _, once = np.unique(hashes + mixed(rows.astype(np.uint64) + np.uint64(1)), return_index=True)
    rows, hashes = rows[once], hashes[once]
    known, at = np.unique(hashes, return_inverse=True)
    bad = np.bincount(at, toxic[rows], minlength=len(known))
    seen = np.bincount(at, minlength=len(known))
    usual = max(1, (toxic == 1).sum()) / max(1, (toxic >= 0).sum())
    share = bad / np.maximum(1, seen)
    evidence = 2 * bad * np.log(np.maximum(share, 1e-9) / usual)
    return known[(share >= 0.9) & (evidence >= 24)]


def _fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The model, from the whole (bounded) sample of documents."""
    frame = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *frames], ignore_index=True)
    given = frame.toxic.fillna(-1).to_numpy(dtype=np.int64)
    seen, first = [], []
    for piece in packed_texts(pa.array(frame.text.tolist(), pa.string())):
        seen.append(look(piece))
        first.append(piece.first)
    markers = [_markers([(s.text_of[k] + f, s.hashes[k]) for s, f in zip(seen, first, strict=True)], given)
               if seen else np.zeros(0, np.uint64) for k in range(len(BEGINNINGS))]
    fired = [_fires(s, markers) for s in seen]
    out = [pd.DataFrame({"part": f"markers {k}", "key": m.view(np.int64), "value": 1.0}) for k, m in enumerate(markers)]
    for c, name in enumerate(("poor", "toxic")):
        votes = np.concatenate([f[c] for f in fired]) if fired else np.zeros((0, 1), bool)
        target = posterior(votes) if len(votes) else np.zeros(0)
        pairs = [_features(s, f[c]) for s, f in zip(seen, fired, strict=True)]
        rows = np.concatenate([np.zeros(0, np.int64), *[r + f for (r, _), f in zip(pairs, first, strict=True)]])
        features = np.concatenate([np.zeros(0, np.int64), *[f for _, f in pairs]])
        weights, bias = _train(rows, features, target)
        used = np.flatnonzero(weights)
        out.append(pd.DataFrame({"part": name, "key": np.append(used, -1), "value": np.append(weights[used], bias)}))
    yield pd.concat(out)


def quality_scores(docs: DataFrame, labels: DataFrame | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document.

    Returns one row per input row: the id, ``poor`` and ``toxic`` (0 to 1) and
    ``kept``, true if both are below :data:`REJECT`. ``labels`` (``doc_id``,
    ``toxic`` 0 or 1) helps to find insults in languages without a list; rows
    with nulls are ignored. Null and empty texts have nothing against them and
    are kept. The model is fitted on a bounded sample; its size is bounded by
    the number of features, and tasks get it with their code."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    sample, size = texts.withColumn("_toxic", F.lit(None).cast("int")), None
    if labels is not None:
        given = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(
            F.max("toxic").cast("int").alias("_toxic"))
        size = given.count()
        sample = texts.join(given, F.col(id_col) == F.col("_id")) if size else sample
    share = min(1.0, TRAINING_DOCUMENTS / max(1, size or docs.count()))
    chosen = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = sample.where(chosen).select("text", F.col("_toxic").alias("toxic"))
    model = sample.coalesce(1).mapInPandas(_fit, "part string, key long, value double").toPandas()
    parts = {name: rows for name, rows in model.groupby("part")}
    empty = model.iloc[:0]
    markers = [np.sort(parts.get(f"markers {k}", empty).key.to_numpy(np.int64).view(np.uint64)) for k in range(len(BEGINNINGS))]
    scorers = []
    for name in ("poor", "toxic"):
        rows, weights = parts[name], np.zeros(FEATURES)
        real = rows[rows.key >= 0]
        weights[real.key.to_numpy()] = real.value
        scorers.append((weights.astype(np.float32), float(rows.value[rows.key < 0].iloc[0])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in packed_texts(batch.column(1)):
                seen, out = look(piece), []
                for fired, (weights, bias) in zip(_fires(seen, markers), scorers, strict=True):
                    rows, features = _features(seen, fired, weights != 0)
                    total = bias + np.bincount(rows, weights[features], minlength=len(piece))
                    out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
                keep = (np.maximum(*out) < REJECT) | (piece.ends == piece.starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, len(piece)), *map(pa.array, out), pa.array(keep)],
                    [id_col, "poor", "toxic", "kept"])

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(score, f"`{id_col}` {kind}, poor double, toxic double, kept boolean")
