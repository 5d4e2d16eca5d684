"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times) turns
a unit vector; its cell is the signed axis it comes closest to. Several tables
rotate differently. A query looks into the cells of its nearest axes in every
table, and what it finds there is ranked exactly. If that is too little, it looks
into more cells, in the end into all.

Tasks get blocks of vectors and of queries and put them into cells themselves, so a
vector is shuffled once for each block of queries, not once for each cell."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import ArrayType, FloatType

from ..session import ship_package
from .tables import remove, stored

#: Rotations, and the share of the signed axes that a query looks at in each.
#: Chosen for neighbours as far off as a cosine of 0.35: each table finds four of
#: ten such neighbours or more, all of them nearly every one.
TABLES = 8
PROBED = 0.15
#: Vectors and queries that meet in one group, and queries that are ranked at a time.
VECTORS, QUERIES, STEP = 32768, 16384, 256


def _rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Unit vectors after the pseudo-rotation of a table, padded with zeros to a
    power of two."""
    n, d = vectors.shape
    size = 1 << max(1, (d - 1).bit_length())
    out = np.zeros((n, size))
    out[:, :d] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.RandomState(table).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        out *= flips
        half = 1
        while half < size:
            pairs = out.reshape(n, size // (2 * half), 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            half *= 2
        out /= np.sqrt(size)
    return out


def _near_axes(vectors: np.ndarray, table: int, share: float = 0.0) -> np.ndarray:
    """The nearest signed axes of each vector in a table: one, or a ``share`` of all."""
    out = []
    for start in range(0, len(vectors), STEP * 16):
        turned = _rotated(vectors[start:start + STEP * 16], table)
        axes = np.concatenate([turned, -turned], axis=1)
        take = max(1, round(share * axes.shape[1]))
        out.append(np.argpartition(-axes, take - 1, axis=1)[:, :take])
    return np.concatenate(out)


def _best(score: np.ndarray, rows: np.ndarray, ids: np.ndarray, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` ids with the best finite scores, and these. Scores are summed anew in the
    order of the components, so that equal vectors tie wherever they lie."""
    take = k
    while True:
        least = np.partition(score, -take)[-take] if take < len(score) else -np.inf
        near = np.flatnonzero((score >= least - 1e-9 * max(1.0, abs(least))) if least > -np.inf else np.isfinite(score))
        near = near[np.isfinite(score[near])]
        # An id may come with several vectors.
        if least == -np.inf or len(np.unique(ids[near])) >= k:
            break
        take *= 4
    exact = np.cumsum(rows[near] * vector, axis=1)[:, -1] if len(near) else np.zeros(0)
    order = np.lexsort((ids[near], -exact))
    first = np.sort(np.unique(ids[near][order], return_index=True)[1])[:k]
    return ids[near][order][first], exact[order][first]


def _ranked(k: int, share: float):
    """The ``k`` best vectors of a block for each query, of those in the ``share`` of all cells
    that the query probes. One table is enough to look into every cell."""

    def of(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.zeros(0, "int64"), "vec_id": np.zeros(0, "int64"), "score": np.zeros(0)})]
        if not len(queries) or not len(block):
            return out[0]
        rows, ids = np.stack(block.vector.to_numpy()).astype(float), block.id.to_numpy()
        tables = []
        for table in range(TABLES if share < 1 else 1):
            cell = _near_axes(rows, table)[:, 0]
            order = np.argsort(cell, kind="stable")
            cells, starts = np.unique(cell[order], return_index=True)
            tables.append(list(zip(cells, np.split(order, starts[1:]), strict=True)))
        for start in range(0, len(queries), STEP):
            asking = queries.id.to_numpy()[start:start + STEP]
            asked = np.stack(queries.vector.to_numpy()[start:start + STEP]).astype(float)
            scores = np.full((len(asked), len(rows)), -np.inf)
            for table, members in enumerate(tables):
                near = _near_axes(asked, table, share=share)
                probed = np.zeros((len(asked), 1 + max(near.max(), members[-1][0])), bool)
                np.put_along_axis(probed, near, True, axis=1)
                for cell, inside in members:
                    who = np.flatnonzero(probed[:, cell])
                    if len(who):
                        scores[np.ix_(who, inside)] = asked[who] @ rows[inside].T
            for query, vector, score in zip(asking, asked, scores, strict=True):
                score[ids == query] = -np.inf
                found, exact = _best(score, rows, ids, vector, k)
                out.append(pd.DataFrame({"query_id": query, "vec_id": found, "score": exact}))
        return pd.concat(out)

    return of


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row
    of ``queries``, apart from rows with the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id. Null and zero vectors and those with null or non-finite components
    take no part; all others need one length. Equal vectors are one candidate of
    which the ``k + 1`` smallest ids count, since no more can be among the nearest."""
    ship_package(vectors.sparkSession)

    def clean(df: DataFrame) -> DataFrame:
        x = F.transform(F.col(vector_col), lambda v: v.cast("double"))
        fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
        # Floats stay floats until they are multiplied, as doubles take twice the room.
        vector = F.col(vector_col) if df.schema[vector_col].dataType == ArrayType(FloatType()) else x
        return df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & fine).select(
            F.col(id_col).cast("long").alias("id"), vector.alias("vector"))

    by_id = Window.partitionBy("vector").orderBy("id")
    rows = stored(clean(vectors).withColumn("_n", F.dense_rank().over(by_id)).where(F.col("_n") <= k + 1).select("id", "vector").distinct(),
                  "vectors")
    wanted = stored(clean(queries).distinct(), "vector-queries")
    blocks = max(1, -(-rows.count() // VECTORS))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def part(n: int, *of) -> Column:
        return F.pmod(F.xxhash64("id", *of), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(asking: DataFrame, share: float) -> DataFrame:
        # Each block of vectors meets each block of queries.
        rounds = max(1, -(-asking.count() // QUERIES))
        index = rows.select("id", "vector", part(blocks).alias("block"), every(rounds).alias("round"))
        asked = asking.select("id", "vector", every(blocks).alias("block"), part(rounds, F.lit("query")).alias("round"))
        found = asked.groupBy("block", "round").cogroup(index.groupBy("block", "round")).applyInPandas(
            _ranked(k, share), "query_id long, vec_id long, score double")
        return stored(found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn(
            "rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"), "neighbours")

    share, out = PROBED, search(wanted, PROBED)
    while share < 1:
        full = out.where(F.col("rank") == k)
        wanted = stored(wanted.join(full, F.col("id") == F.col("query_id"), "left_anti"), "vector-queries")
        if wanted.isEmpty():
            break
        share = min(1.0, 3 * share)
        more = search(wanted, share)
        out = out.join(wanted.select("id").distinct(), F.col("query_id") == F.col("id"), "left_anti").unionByName(more)
    remove(rows)
    return out
