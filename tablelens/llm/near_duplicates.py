"""Near-duplicate documents by DartMinHash signatures of their shingle sets.

Every unit of weight of a shingle is a region at which hashed darts are thrown, ranked by
arrival.  A document throws only as many ranks as it needs to fill its signature, so long
documents need about as many darts as short ones, and keeps the earliest dart per coordinate.
Two documents agree in a coordinate with the probability of their weighted similarity.  Every
distinct shingle weighs the same here, so that is the similarity of the sets, by which documents
are classed.

Documents that agree in a whole band of coordinates are candidates.  Their shingle sets are then
compared exactly, inside connected groups of candidates; a large group is cut into blocks and
every pair of blocks is one task, which returns at most one link per document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.tables import read_table
from .components import connected_components
from .repeats import row_key
from .shingles import mix, shingle_hashes

SIMILARITY = 0.8
# 16 bands of 4 coordinates: a pair of similarity 0.8 shares a band in 9998 of 10000 cases.
BANDS = 16
BAND_ROWS = 4
# Shingles of the documents that are compared with each other or another block in one task.
BLOCK_SHINGLES = 1 << 19

SEEDS = mix(np.arange(1, 4096, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates, for distinct elements of positive weight."""
    layers = np.ceil(weights).astype(int)
    layer = np.arange(layers.sum()) - np.repeat(np.cumsum(layers) - layers, layers)
    height = np.repeat(weights, layers) - layer  # what the top layer of an element has of a full one
    cells = mix(np.repeat(elements, layers) + layer.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    latest = size * (math.log(size) + 3) / weights.sum()
    while True:
        first = -np.log((mix(cells ^ SEEDS[0]) >> np.uint64(11)) * 2.0 ** -53 + 2.0 ** -54)
        near = np.flatnonzero(first < latest)
        throws = min(len(SEEDS), math.ceil(latest + 8 * math.sqrt(latest) + 8))
        darts = mix(cells[near, None] ^ SEEDS[:throws])
        ranks = np.cumsum(-np.log((darts >> np.uint64(11)) * 2.0 ** -53 + 2.0 ** -54), 1)
        spots = mix(darts + np.uint64(1))
        inside = (ranks < latest) & ((spots >> np.uint64(32)) * 2.0 ** -32 < height[near, None])
        ranks, darts, spots = ranks[inside], darts[inside], spots[inside] & np.uint64(0xFFFFFFFF)
        order = np.argsort(-ranks, kind="stable")
        signature, filled = np.zeros(size, np.uint64), np.zeros(size, bool)
        spots = (spots % np.uint64(size)).astype(int)
        signature[spots[order]], filled[spots] = darts[order], True
        if filled.all():
            return signature
        latest *= 2


def band_keys(elements: np.ndarray) -> list[int]:
    """A signed 64-bit key for each band of the signature of a shingle set; none for an empty set."""
    if not len(elements):
        return []
    rows = dart_signature(elements, np.ones(len(elements))).reshape(BANDS, BAND_ROWS)
    keys = SEEDS[:BANDS].copy()
    for row in rows.T:
        keys = mix(keys ^ row)
    return keys.view(np.int64).tolist()


def linked_documents(sets: list[np.ndarray], similarity: float = SIMILARITY) -> np.ndarray:
    """For each set, the first set that it is linked to directly or through others.

    Two sets are linked if their Jaccard similarity is at least ``similarity``.  The set with the
    most common elements goes first, as it tends to link a whole group.  Sets are tried until all
    that are left lie in one group, so a group's pairs are hardly ever all compared, and of two sets
    in different groups at least one has been tried.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    common = np.add.reduceat(np.bincount(ids)[ids], starts) / sizes
    group = np.arange(len(sets))
    mark = np.zeros(ids.max() + 1, np.int32)
    left = np.argsort(-common, kind="stable")
    at = left[0]
    while True:
        mine = ids[starts[at]:starts[at] + sizes[at]]
        mark[mine] = 1
        shared = np.add.reduceat(mark[ids], starts)
        mark[mine] = 0
        near = shared >= similarity * (sizes + sizes[at] - shared) - 1e-9
        joined = np.unique(group[near])
        group[np.isin(group, joined)] = joined[0]
        left = left[left != at]
        outside = left[group[left] != np.bincount(group[left]).argmax()] if len(left) else left
        if not len(outside):
            return group
        at = outside[0]


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id of its class) and class_size.

    Documents are in one class if links of shingle similarity 0.8 or more connect them.  Equal
    sequences of words are always in one class, texts without words and null texts included.
    Repeated rows stay repeated.  Rows may lack an id or share one; a class without any id has a
    null class_id.
    """
    return _classed_rows(documents).select("doc_id", "class_id", "class_size")


def _classed_rows(documents: DataFrame) -> DataFrame:
    """The columns of :func:`near_duplicate_classes`, with each row's ``row_key`` and its ``class``."""
    def signatures(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            texts = [text or "" for text in batch.column(2).to_pylist()]
            digests = [hashlib.md5(" ".join(t.lower().split()).encode(), usedforsecurity=False).digest() for t in texts]
            sets = [np.unique(shingle_hashes(text)) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(digests, pa.binary()), pa.array([band_keys(s) for s in sets], pa.list_(pa.int64())),
                 pa.array([len(s) for s in sets], pa.int64())], ["doc_id", "row_key", "digest", "bands", "shingles"])

    signed = checkpointed(documents.select("doc_id", row_key().alias("row_key"), "text").mapInArrow(
        signatures, "doc_id long, row_key long, digest binary, bands array<long>, shingles long"))
    firsts = signed.groupBy("digest").agg(F.min("row_key").alias("first"))
    bands = signed.join(firsts.select(F.col("first").alias("row_key")), "row_key", "left_semi").select(
        "row_key", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("row_key").alias("hub"), F.max("row_key").alias("last")).where("hub < last")
    candidates = connected_components(bands.join(hubs, "band").select(F.col("row_key").alias("u"), F.col("hub").alias("v")))

    sizes = signed.groupBy(F.col("row_key").alias("node")).agg(F.max("shingles").alias("shingles"))
    links = _verified_links(documents, candidates.join(sizes, "node"))
    classes = connected_components(links).withColumnRenamed("node", "first")
    named = (signed.join(firsts, "digest").join(classes, "first", "left")
             .select("doc_id", "row_key", F.coalesce("component", "first").alias("class")))
    sizes = named.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return named.join(sizes, "class")


def _verified_links(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Links (u, v) that connect exactly the candidates whose shingle sets are similar enough."""
    def sets(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            found = [np.unique(shingle_hashes(text)).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["node", "shingles"])

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes = table["node"].to_numpy()
        group = linked_documents([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()])
        return pa.table({"u": nodes, "v": nodes[group]})

    blocks = candidates.groupBy("component").agg(F.ceil(F.sum("shingles") / BLOCK_SHINGLES).alias("blocks"))
    placed = (candidates.join(blocks, "component")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", "component", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    texts = (documents.select(row_key().alias("node"), "text").join(candidates.select("node"), "node", "left_semi")
             .dropDuplicates(["node"]).mapInArrow(sets, "node long, shingles binary"))
    return (placed.join(texts, "node").groupBy("component", "low", "high")
            .applyInArrow(links, "u long, v long").where("u <> v"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each class, that of the smallest doc_id; all columns are kept.

    A row without an id stays if no row of its class has one.
    """
    kept = (_classed_rows(documents).where("doc_id <=> class_id").groupBy("class")
            .agg(F.min("doc_id").alias("_kept_id"), F.min("row_key").alias("_kept_key")))
    # The documents travel in a struct, so none of their columns can clash with a name used here.
    keyed = documents.select(F.struct(*documents.columns).alias("_row"), row_key().alias("_row_key"), F.col("doc_id").alias("_id"))
    same = (F.col("_row_key") == F.col("_kept_key")) & F.col("_id").eqNullSafe(F.col("_kept_id"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["_row_key", "_id"]).select("_row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
