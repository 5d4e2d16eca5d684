"""Assigning documents to shards by a hierarchical weighted hash tree.

Shards hang below racks, racks below regions. A document descends from the
root: at each node every child draws a number from the document's id and the
child's name, scaled by the child's weight (the total weight of its shards),
and the smallest draw wins. A child wins in proportion to its weight, and a
change of weights moves documents only into subtrees that gained weight or out
of subtrees that lost some; everything else stays where it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Parts in which a shard's documents are numbered. Each part is sorted by one
#: task, so a shard of a billion documents sorts some 250,000 at a time.
NUMBERING_PARTS = 4096


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: where shard ``number`` stands and its weight."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 3, shards_per_rack: int = 4) -> list[Shard]:
    """Equal shards, filled rack by rack and region by region. Shards beyond
    the last full region open a region of their own, so a tree that grows past
    a full region moves documents into the new shard only."""
    per_region = racks_per_region * shards_per_rack
    return [Shard(n, n // per_region, n % per_region // shards_per_rack) for n in range(shards)]


def _descend(key: Column, level: str, parent: Column | None, children: dict) -> Column:
    """The child of ``parent`` with the smallest draw, an exponential variate
    that is fixed by key and child and whose rate is the child's weight."""
    options = {p: F.array(*[F.struct(F.lit(c).alias("child"), F.lit(float(w)).alias("weight"))
                            for c, w in sorted(kids.items())]) for p, kids in children.items()}
    if parent is None:
        offered = next(iter(options.values()))
    else:
        offered = F.element_at(F.create_map(*[x for p, kids in options.items() for x in (F.lit(p), kids)]), parent)

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["child"]), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["child"].alias("child"))

    return F.array_min(F.transform(offered, draw))["child"]


def place(key: Column, tree: list[Shard]) -> Column:
    """Shard number of a document with id ``key``; a null id is a key too."""
    tree = [s for s in tree if s.weight > 0]
    if not tree:
        raise ValueError("the tree needs a shard with a positive weight")
    regions_of: dict = {}
    racks_of: dict = {}
    shards_of: dict = {}
    for s in tree:
        rack = f"{s.region}/{s.rack}"
        for level, parent, child in ((regions_of, None, s.region), (racks_of, s.region, rack), (shards_of, rack, s.number)):
            kids = level.setdefault(parent, {})
            kids[child] = kids.get(child, 0.0) + s.weight
    region = _descend(key, "region", None, regions_of)
    rack = _descend(key, "rack", region, racks_of)
    return _descend(key, "shard", rack, shards_of)


def shard_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None,
                    id_col: str = "doc_id", text_col: str = "text", keep_columns: bool = False) -> DataFrame:
    """Place every document of ``docs`` in a shard.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text
    plus 8 for the id; a null text has none), ``text_crc32`` (of the UTF-8
    bytes; a null text counts as empty), ``shard``, ``slot`` (0, 1, 2, ...
    within the shard) and ``grown_shard``, the place in the tree ``grown`` if
    one is given. With ``keep_columns``, the other columns of ``docs`` come along, the text
    too, except those with the name of a new one. Rows that repeat an id share its shard and get slots of
    their own; rows with a null id share one shard."""
    key = F.col(id_col)
    part = F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(NUMBERING_PARTS)).cast("int")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    made = ("size", "text_crc32", "shard", "slot", "grown_shard", "_part", "_slot", "_start")
    kept = [c for c in docs.columns if c not in (id_col, *made)] if keep_columns else []
    placed = docs.select(
        key,
        *kept,
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        place(key, tree).alias("shard"),
        part.alias("_part"),
        (place(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        docs.select(place(key, tree).alias("shard"), part.alias("_part"))
        .groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy("shard", "_part").orderBy(id_col, "text_crc32", "size")
    return (
        placed.withColumn("_slot", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "_part"])
        .select(id_col, *kept, "size", "text_crc32", "shard",
                (F.col("_start") + F.col("_slot")).cast("long").alias("slot"), "grown_shard")
    )
