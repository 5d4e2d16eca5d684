"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct five-word shingles; two documents are
linked when the Jaccard similarity of their sets reaches a threshold. Similar
pairs are found with a forest of independent trees (Christiani and Pagh, "Set
similarity search beyond MinHash"): every node picks one or two of the
documents' minwise shingles and sends each document to the children named by
them, so that a pair stays together with a probability near its similarity.

* Equal sets are one class from the start, so copies cost one row.
* In every node each member is first tried against the member that shares the
  fullest nodes, usually the original of a group of edited copies. That joins
  large groups with one link for each member.
* Nodes whose members still belong to several groups are compared exhaustively
  when small, and branch again when large. Members of one group need no
  comparison: their links can't change it.
* Sketches of the minwise hashes drop hopeless pairs; every link is confirmed
  on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .components import connected_components
from .packed import Piece, Rolling, BYTE_CODES, lower_ascii, mixed, packed_texts, word_spans
from .tables import stored

SHINGLE_WORDS = 5
#: Minwise hashes of a set; a sketch keeps one byte of each.
HASHES = 256
#: Hashes that nodes pick from.
PICKED = 64
#: Independent trees. A pair at the threshold of 0.8 is missed by one tree with
#: probability 0.2 at most, by all of them with 1e-11; every further level that
#: a crowded node needs adds to that.
TREES = 16
#: Members that one task compares with as many others at a time.
LEAF = 1024
#: Levels after which nodes no longer branch; crowded ones are compared in blocks.
LEVELS = 3

_U = np.uint64
_SALTS = mixed(np.arange(1, HASHES + 1, dtype=_U) * _U(0xA24BAED4963EE407))
_FACTORS = mixed(_SALTS) | _U(1)


def shingle_sets(piece: Piece) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a piece. A text with
    fewer words than a shingle is one shingle; one without words has none."""
    codes = BYTE_CODES[lower_ascii(piece.data)]
    begins, ends, at = word_spans(piece)
    words = Rolling(Rolling(codes).spans(begins, ends))
    grams = words.windows(SHINGLE_WORDS)
    sets = []
    for lo, hi in zip(at[:-1], at[1:], strict=True):
        if hi - lo >= SHINGLE_WORDS:
            sets.append(np.unique(grams[lo:hi - SHINGLE_WORDS + 1]))
        else:
            sets.append(words.spans(np.array([lo]), np.array([hi])) if hi > lo else grams[:0])
    return sets


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "least"]
    for batch in batches:
        for piece in packed_texts(batch.column(1)):
            sets = shingle_sets(piece)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            at = np.concatenate([[0], np.cumsum(sizes[full])])[:-1].astype(np.int64)
            prints, least = np.zeros((2, len(sets)), _U), np.zeros((len(sets), HASHES), _U)
            if len(full):
                every = np.concatenate(sets)
                prints[0, full] = np.add.reduceat(every, at)
                prints[1, full] = np.add.reduceat(mixed(every), at)
                for k in range(HASHES):
                    least[full, k] = np.minimum.reduceat((every ^ _SALTS[k]) * _FACTORS[k], at)
            least = mixed(least)
            picked = (least[:, :PICKED] >> _U(32)).astype(np.uint32).view(np.int32).reshape(-1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(piece.first, len(piece)), pa.array(sizes, pa.int64()),
                pa.array(_signed(prints[0])), pa.array(_signed(prints[1])),
                pa.array([row.tobytes() for row in (least & _U(255)).astype(np.uint8)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * PICKED), pa.array(picked)),
            ], names)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in packed_texts(batch.column(1)):
            sets = shingle_sets(piece)
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(piece.first, len(piece)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(_signed(np.concatenate(sets)))),
            ], ["doc", "shingles"])


class _Forest:
    """Nodes of the trees: ``node`` and the member documents ``doc``."""

    def __init__(self, classes: DataFrame, threshold: float):
        self.classes = classes
        #: Share of nodes that pick a second hash, so that a pair at the
        #: threshold is expected to meet in one child.
        self.second = min(1.0, 1 / threshold - 1)

    def _children(self, node: Column) -> Column:
        """The hashes a node picks, as a short list of positions."""
        first = F.pmod(F.xxhash64(node, F.lit(1)), F.lit(PICKED)).cast("int")
        other = F.pmod(F.xxhash64(node, F.lit(2)), F.lit(PICKED)).cast("int")
        more = F.pmod(F.xxhash64(node, F.lit(3)), F.lit(1 << 20)) < int(self.second * (1 << 20))
        return F.when(more & (first != other), F.array(first, other)).otherwise(F.array(first))

    def _branched(self, members: DataFrame) -> DataFrame:
        at = members.withColumn("_at", F.explode(self._children(F.col("node"))))
        return at.select(F.xxhash64("node", "_at", F.element_at("least", F.col("_at") + 1)).alias("node"), "doc")

    def first_level(self) -> DataFrame:
        trees = F.explode(F.array(*[F.lit(t).cast("long") for t in range(TREES)]))
        return self._branched(self.classes.select("doc", "least", trees.alias("node")))

    def next_level(self, members: DataFrame) -> DataFrame:
        return self._branched(members.join(self.classes.select("doc", "least"), "doc"))


def _least_agreement(threshold: float) -> float:
    """Equal bytes that the sketches of a pair at the threshold have, but for
    one pair in 30,000 (four standard deviations)."""
    equal = threshold + (1 - threshold) / 256
    return HASHES * equal - 4 * math.sqrt(HASHES * equal * (1 - equal))


def _agreement(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Equal bytes of two sketches, for each row. Eight bytes are added at a time."""
    lanes = (many == one).view(_U).sum(axis=1, dtype=_U)
    pairs = _U(0x00FF00FF00FF00FF)
    lanes = (lanes & pairs) + (lanes >> _U(8) & pairs)
    return (lanes * _U(0x0001000100010001) >> _U(48)).astype(np.int64)


def _reaches(shared: int, x: int, y: int, threshold: float) -> bool:
    return shared * 10_000 >= (x + y - shared) * round(threshold * 10_000)


def _close_pairs(threshold: float):
    least = _least_agreement(threshold)

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in frames:
            x, y = (np.frombuffer(b"".join(pairs[c]), np.uint8).reshape(len(pairs), HASHES) for c in "xy")
            yield pairs.loc[np.count_nonzero(x == y, axis=1) >= least, ["a", "b"]]

    return of


def _hopeful(threshold: float):
    """Of the members of a block, those with a partner in another group whose
    sketch is close enough; ``rare`` members are tried against all others whose
    sets have a size that lets the two be similar."""
    least = _least_agreement(threshold)

    def of(block: pd.DataFrame) -> pd.DataFrame:
        rare, common = block[block.rare], block[~block.rare].sort_values("n_shingles")
        sketches = np.frombuffer(b"".join(common.sketch), np.uint8).reshape(len(common), HASHES)
        groups, hit, mine = common.component.to_numpy(), np.zeros(len(common), bool), np.zeros(len(rare), bool)
        first = np.searchsorted(common.n_shingles, rare.n_shingles * threshold - 1e-6)
        last = np.searchsorted(common.n_shingles, rare.n_shingles / threshold + 1e-6, "right")
        for i, (sketch, group, a, b) in enumerate(zip(rare.sketch, rare.component, first, last, strict=True)):
            near = (_agreement(np.frombuffer(sketch, np.uint8), sketches[a:b]) >= least) & (groups[a:b] != group)
            hit[a:b] |= near
            mine[i] = near.any()
        return pd.concat([rare[mine], common[hit]])[["node", "part", "rare", "doc", "component"]]

    return of


def _joining(threshold: float):
    """Links between the groups of a block, confirmed on full sets. Once a link
    has joined two groups, no other between them is looked for."""

    def of(block: pd.DataFrame) -> pd.DataFrame:
        top: dict[int, int] = {}

        def root(x: int) -> int:
            while x in top:
                x = top[x]
            return x

        rare, common = block[block.rare], block[~block.rare]
        sizes, found = common.shingles.map(len).to_numpy(), []
        docs, groups, sets = common.doc.to_numpy(), common.component.to_numpy(), common.shingles.to_list()
        for doc, group, x in zip(rare.doc, rare.component, rare.shingles, strict=True):
            fits = np.minimum(sizes, len(x)) >= threshold * np.maximum(sizes, len(x)) - 1e-6
            for j in np.flatnonzero(fits & (groups != group)):
                if root(group) != root(groups[j]):
                    shared = len(np.intersect1d(x, sets[j], assume_unique=True))
                    if _reaches(shared, len(x), len(sets[j]), threshold):
                        top[root(group)] = root(groups[j])
                        found.append((doc, docs[j]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return of


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc, shingles`` of the wanted documents. The corpus is dealt out by id
    whatever the number of those, so the step costs alike at every size."""
    texts = docs.hint("merge").join(wanted.select("doc").distinct(), "doc", "left_semi")
    return stored(texts.mapInArrow(_full_sets, "doc long, shingles array<long>").dropDuplicates(["doc"]), "near-sets")


def _starred(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` whose full sets reach the threshold."""
    sets = _sets_of(docs, pairs.select(F.col("a").alias("doc")).union(pairs.select("b")))
    both = pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y")).cast("long")
    union = F.size("x") + F.size("y") - shared
    return both.where(shared * 10_000 >= union * round(threshold * 10_000)).select("a", "b")


def _blocks(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Members of mixed nodes in blocks of about ``LEAF`` rare and ``LEAF``
    other members. Members outside a node's largest group are rare; in a node's
    blocks each of them meets every member."""
    rows = members.join(nodes, "node").withColumn("rare", F.col("component") != F.col("largest"))
    spread = F.xxhash64("doc", F.lit("block"))
    down, across = F.ceil(F.col("n_rare") / LEAF), F.ceil(F.col("n") / LEAF)
    common = rows.select("node", "doc", "component", F.lit(False).alias("rare"), F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), down - 1), lambda i: i * across + F.pmod(spread, across))).alias("part"))
    rare = rows.where("rare").select("node", "doc", "component", "rare", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), across - 1), lambda i: F.pmod(spread, down) * across + i)).alias("part"))
    return common.unionByName(rare)


def _dealt(blocks: DataFrame) -> DataFrame:
    """Blocks dealt over all shuffle partitions. They are small but take long to
    compare, so Spark, which goes by size, would put many or all into one task."""
    return blocks.repartition(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node", "part")


def near_duplicates(docs: DataFrame, threshold: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that links of at least ``threshold`` connect.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    least id of the group) and ``kept``, true for that document. Texts are
    lower-cased (A-Z) and split at ASCII blanks. Documents without words, or
    with a null text or id, are linked with nothing and kept. Ids are whole
    numbers; rows that repeat an id and a text belong to one group."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, least array<int>"),
        "near-signatures")
    same = ["set_a", "set_b", "n_shingles"]
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
        .agg(F.min_by(F.struct("doc_id", "sketch", "least"), "doc_id").alias("s"))
        .select(F.col("s.doc_id").alias("doc"), *same, "s.sketch", "s.least"), "near-classes")

    forest = _Forest(classes, threshold)
    members = stored(forest.first_level(), "near-nodes")
    crowds = members.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(crowds, "node"), "near-members")
    fame = members.groupBy("doc").agg(F.sum("n").alias("fame"))
    heads = members.join(fame, "doc").groupBy("node").agg(
        F.max(F.struct("fame", (-F.col("doc")).alias("id"))).alias("h")).select("node", (-F.col("h.id")).alias("head"))
    members = members.select("node", "doc")
    stars = members.join(heads, "node").where("doc != head").select(
        F.least("doc", "head").alias("a"), F.greatest("doc", "head").alias("b")).distinct()
    sketches = classes.select("doc", "sketch", "n_shingles")
    near = stars.join(sketches.toDF("a", "x", "n"), "a").join(sketches.toDF("b", "y", "m"), "b").where(
        F.least("n", "m") >= threshold * F.greatest("n", "m") - 1e-6)
    near = stored(near.select("a", "b", "x", "y").mapInPandas(_close_pairs(threshold), "a long, b long"), "near-pairs")
    links = stored(_starred(near, texts, threshold), "near-links")

    # Only nodes that hold several groups can still hide a link.
    groups = stored(connected_components(links), "near-groups").withColumnRenamed("node", "doc")
    hopeful = None
    for level in range(LEVELS):
        members = members.join(groups, "doc", "left").select("node", "doc", F.coalesce("component", "doc").alias("component"))
        per_group = members.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"))
        nodes = per_group.groupBy("node").agg(
            F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("top")).select(
            "node", "n", F.col("top.component").alias("largest"), (F.col("n") - F.col("top.n")).alias("n_rare")).where("n_rare > 0")
        if level < LEVELS - 1:
            crowded = stored(members.join(nodes.where(F.col("n") > LEAF), "node").select("node", "doc"), "near-crowded")
            nodes = nodes.where(F.col("n") <= LEAF)
        tried = _dealt(_blocks(members, nodes).join(sketches, "doc")).groupBy("node", "part").applyInPandas(
            _hopeful(threshold), "node long, part long, rare boolean, doc long, component long")
        hopeful = stored(tried if hopeful is None else hopeful.union(tried), "near-hopeful")
        if level == LEVELS - 1 or crowded.isEmpty():
            break
        members = stored(forest.next_level(crowded), "near-nodes")
    joining = _dealt(hopeful.join(_sets_of(texts, hopeful), "doc")).groupBy("node", "part").applyInPandas(
        _joining(threshold), "a long, b long")
    links = stored(links.union(joining), "near-links")

    groups = connected_components(links)
    named = classes.join(groups, F.col("doc") == F.col("node"), "left").select(
        *same, F.coalesce("component", "doc").alias("component"))
    found = signed.join(named, same, "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return found.select(F.col("doc_id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))
