"""Nearest vectors by inner product through stable low-dimensional projections.

Vectors get one more component that makes all norms equal, which turns the largest inner product
into the smallest distance.  They are projected to a few dimensions with a fixed Gaussian matrix
and indexed by a kd-tree.  A query visits the tree's leaves in order of projected distance and
compares the original vectors there, until a chi-square test says that a nearer vector would
have shown up by now: squared projected distance over squared true distance follows a
chi-square distribution with as many degrees of freedom as there are projections.

Vectors and queries are dealt into blocks of bounded size, and every pair of blocks is one group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

PROJECTIONS = 8
LEAF_VECTORS = 64
# The search of a block stops once a nearer vector is this unlikely to be still unseen.
CONFIDENCE = 0.98
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 8192
CALL_QUERIES = 128


def projection_matrix(dimensions: int) -> np.ndarray:
    """The same Gaussian matrix in every task and run."""
    return np.random.default_rng(2014).standard_normal((dimensions, PROJECTIONS))


def chi_square_cdf(x: np.ndarray) -> np.ndarray:
    """Distribution function for ``PROJECTIONS`` (an even number) degrees of freedom."""
    terms = [(x / 2) ** k / math.factorial(k) for k in range(PROJECTIONS // 2)]
    return 1 - np.exp(-x / 2) * sum(terms)


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf of a kd-tree that halves the widest dimension at its median."""
    pending, leaves = [np.arange(len(points))], []
    while pending:
        rows = pending.pop()
        if len(rows) <= LEAF_VECTORS:
            leaves.append(rows)
            continue
        held = points[rows]
        widest = (held.max(0) - held.min(0)).argmax()
        order = np.argpartition(held[:, widest], len(rows) // 2)
        pending += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
           norm: float, confidence: float = CONFIDENCE) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``k`` ids and inner products found, best first; -inf marks missing ones.

    ``norm`` is at least the norm of every vector.  A vector with the query's own id doesn't count.
    """
    matrix = projection_matrix(vectors.shape[1] + 1)
    lift = np.sqrt(np.maximum(norm ** 2 - np.square(vectors).sum(1), 0))
    points = vectors @ matrix[:-1] + lift[:, None] * matrix[-1]
    leaves = kd_leaves(points)
    low = np.stack([points[rows].min(0) for rows in leaves])
    high = np.stack([points[rows].max(0) for rows in leaves])
    width = max(map(len, leaves))
    members = np.stack([np.pad(rows, (0, width - len(rows)), constant_values=-1) for rows in leaves])
    packed = vectors[members]

    found_ids = np.full((len(queries), k), -1)
    found = np.full((len(queries), k), -np.inf)
    for begin in range(0, len(queries), CALL_QUERIES):
        part = slice(begin, begin + CALL_QUERIES)
        asked, own = queries[part], query_ids[part]
        square = norm ** 2 + np.square(asked).sum(1)
        place = asked @ matrix[:-1]
        gap = np.zeros((len(asked), len(leaves)))
        for axis in range(PROJECTIONS):
            p = place[:, axis, None]
            gap += np.square(np.maximum(low[:, axis] - p, 0) + np.maximum(p - high[:, axis], 0))
        order = gap.argsort(1)
        best_ids, best = found_ids[part], found[part]
        active = np.arange(len(asked))
        for step in range(len(leaves)):
            leaf = order[active, step]
            reached = gap[active, leaf]
            farthest = square[active] - 2 * best[active, -1]  # infinite until k vectors are found
            seen = chi_square_cdf(reached / np.maximum(farthest, 1e-300)) >= confidence
            active, leaf = active[~seen], leaf[~seen]
            if not len(active):
                break
            rows = members[leaf]
            scores = np.matmul(packed[leaf], asked[active, :, None])[:, :, 0]
            labels = ids[rows]
            scores[(rows < 0) | (labels == own[active, None])] = -np.inf
            scores = np.hstack([best[active], scores])
            labels = np.hstack([best_ids[active], labels])
            top = np.lexsort((labels, -scores), axis=1)[:, :k]
            best[active] = np.take_along_axis(scores, top, 1)
            best_ids[active] = np.take_along_axis(labels, top, 1)
    return found_ids, found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have vec_id and embedding.  Returns query_id, rank (from 1), vec_id and score; ties go to
    the smaller vec_id.  Vectors that are null or zero or hold null or non-finite components take
    no part, and only vectors of equal length are compared.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = lambda rows: rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    vectors, queries = usable(vectors), usable(queries)
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    count, largest = vectors.agg(F.count("*"), F.max(square)).first()
    shards = max(1, math.ceil(count / BLOCK_VECTORS))
    parts = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    norm = math.sqrt(largest or 0) * (1 + 1e-12)

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (rows.withColumn("length", F.size("embedding"))
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))))

    def block(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            found = np.zeros((0, k), int), np.zeros((0, k))
            asked = np.zeros(0, int)
        else:
            (ids, held), (asked, wanted) = _arrays(left), _arrays(right)
            found = search(ids, held, asked, wanted, k, norm)
        kept = found[1] > -np.inf
        return pa.table({"query_id": np.repeat(asked, kept.sum(1)), "vec_id": found[0][kept], "score": found[1][kept]})

    keys = ["length", "shard", "part"]
    near = (dealt(vectors, "shard", shards, "part", parts).groupBy(*keys)
            .cogroup(dealt(queries, "part", parts, "shard", shards).groupBy(*keys))
            .applyInArrow(block, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["vec_id"].to_numpy(), flat.reshape(len(table), -1)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
