"""The best documents for each benchmark item by a term-weighting score, searched through FP-trees.

Documents are first restricted to terms that items use.  Blocks of such term vectors then become
FP-trees: each document is a path of its terms, most frequent first, so documents share the upper
parts of their paths.  Every subtree knows the largest count of each term and the smallest length
measure among its documents, which bound the score of all of them.  Each item walks the trees
depth first, the most promising subtree first, and skips those that can't reach its best
documents so far.

Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.tables import read_table
from .spans import byte_set, span_hashes, spans

IN_TERM = byte_set(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Restricted terms in one tree, and item terms that are searched together.
TREE_TERMS = 1 << 21
ITEM_TERMS = 1 << 14
# Documents in a subtree that isn't divided further.
LEAF_DOCUMENTS = 64
# Bits of the table that tells which terms items use; a term that is let in by chance costs a little work only.
FILTER_BITS = 1 << 23

VECTORS = "doc_id long, n long, terms array<long>, counts array<int>"
FOUND = "item_id long, doc_id long, score long"


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each distinct term and how often it occurs.

    Terms are runs of letters, digits and characters beyond ASCII; A to Z count as a to z.
    """
    data = LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    return np.unique(span_hashes(data, *spans(IN_TERM[data])), return_counts=True)


def term_vectors(rows: DataFrame, used: np.ndarray | None = None) -> DataFrame:
    """(doc_id, n, terms, counts) of each row (id, text): all its terms, or those in the table ``used``."""
    def vectors(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            totals, terms, counts = [], [], []
            for text in batch.column(1).to_pylist():
                term, count = term_counts(text)
                totals.append(int(count.sum()))
                if used is not None:
                    slot = term & np.uint64(FILTER_BITS - 1)
                    kept = (used[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                    term, count = term[kept], count[kept]
                terms.append(term.view(np.int64))
                counts.append(count.astype(np.int32))
            ends = np.cumsum([0, *map(len, terms)], dtype=np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, kind), *part])))
                     for part, kind in ((terms, np.int64), (counts, np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return rows.mapInArrow(vectors, VECTORS)


def used_terms(item_terms: DataFrame) -> np.ndarray:
    """A bit table of fixed size with the terms of all items."""
    slot = F.col("term").bitwiseAND(FILTER_BITS - 1)
    bits = item_terms.groupBy(F.shiftright(slot, 3).alias("byte")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast(term & 7 as int))")).alias("bits")).collect()  # at most FILTER_BITS / 8 rows
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for byte, value in bits:
        table[byte] = value
    return table


@dataclass
class FPTree:
    """Documents sorted by their paths, so that every subtree is a range of them."""

    doc_ids: np.ndarray
    measure: np.ndarray  # m of each document
    terms: np.ndarray  # distinct terms, sorted
    postings: list[tuple[np.ndarray, np.ndarray]]  # per term: documents that have it, and its count there
    ranges: np.ndarray  # first and last document (exclusive) of each subtree
    children: list[list[int]]
    most: np.ndarray  # per subtree and term: the largest count
    least: np.ndarray  # per subtree: the smallest m
    first_id: np.ndarray  # per subtree: the smallest document id


def build_tree(doc_ids: np.ndarray, measure: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> FPTree:
    """``terms`` and ``counts`` hold the vectors end to end; ``starts`` has one entry more than documents."""
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(doc_ids)), sizes)
    distinct, code, frequency = np.unique(terms, return_inverse=True, return_counts=True)
    rank = np.empty(len(distinct), np.int64)
    rank[np.argsort(-frequency, kind="stable")] = np.arange(len(distinct))
    order = np.lexsort((rank[code], owner))
    path = (rank[code][order] + 1).astype(">u4")
    keys = [path[a:b].tobytes() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
    by_path = np.array(sorted(range(len(keys)), key=lambda d: (keys[d], measure[d], doc_ids[d])), np.int64)

    place = np.empty(len(by_path), np.int64)
    place[by_path] = np.arange(len(by_path))
    at = place[owner]
    by_term = np.lexsort((at, code))
    edges = np.concatenate([[0], np.cumsum(frequency)])
    postings = [(at[by_term[a:b]], counts[by_term[a:b]].astype(np.int64)) for a, b in zip(edges[:-1], edges[1:], strict=True)]

    ranges, children = _subtrees(path, starts[:-1][by_path], sizes[by_path])
    most = np.zeros((len(ranges), len(distinct)), np.int32)
    leaves = np.array([n for n, below in enumerate(children) if not below])
    leaves = leaves[np.argsort(ranges[leaves, 0])]
    np.maximum.at(most, (leaves[np.searchsorted(ranges[leaves, 1], at, side="right")], code), counts)
    for node in range(len(children) - 1, -1, -1):  # children come after their parents
        if children[node]:
            most[node] = most[children[node]].max(0)
    measure, doc_ids = measure[by_path], doc_ids[by_path]
    return FPTree(doc_ids, measure, distinct, postings, ranges, children, most,
                  np.array([measure[a:b].min() for a, b in ranges]), np.array([doc_ids[a:b].min() for a, b in ranges]))


def _subtrees(path: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
    """Ranges and children of the subtrees of documents that are sorted by their paths.

    Small neighbouring branches are one leaf, and so are parts of large groups with equal paths.
    """
    ranges, children, depths = [(0, len(sizes))], [[]], [0]
    node = 0
    while node < len(ranges):
        (low, high), depth = ranges[node], depths[node]
        if high - low > LEAF_DOCUMENTS:
            while True:  # one step down the path, or several if all documents share them
                inside = sizes[low:high] > depth
                step = np.where(inside, path[np.minimum(starts[low:high] + depth, len(path) - 1)], 0) if len(path) else np.zeros(high - low)
                cuts = np.flatnonzero(np.diff(step)) + low + 1
                depth += 1
                if len(cuts) or not inside.any():
                    break
            if not len(cuts):  # equal paths
                cuts = np.arange(low + LEAF_DOCUMENTS, high, LEAF_DOCUMENTS)
            begin = low
            bounds = [*cuts.tolist(), high]
            for k, end in enumerate(bounds):
                if k + 1 < len(bounds) and bounds[k + 1] - begin <= LEAF_DOCUMENTS:
                    continue  # the next branch still fits in
                children[node].append(len(ranges))
                ranges.append((begin, end))
                children.append([])
                # a range of several branches is small, so it is never divided
                depths.append(depth)
                begin = end
        node += 1
    return np.array(ranges), children


def part_scores(weight: np.ndarray, count: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """What terms of this ``weight`` that occur ``count`` times add to the score of a document of ``measure``."""
    return weight * (1_000_000_000 * count // (1000 * count + 8 * measure))


def search(tree: FPTree, terms: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The ``k`` best (score, doc_id) above 0 of one tree, ties to the smaller id."""
    spot = np.searchsorted(tree.terms, terms)
    known = tree.terms[np.minimum(spot, len(tree.terms) - 1)] == terms if len(tree.terms) else np.zeros(len(terms), bool)
    spot, weights = spot[known], weights[known]
    if not len(spot):
        return []
    bounds = part_scores(weights, tree.most[:, spot].astype(np.int64), tree.least[:, None]).sum(1)
    best: list[tuple[int, int]] = []  # (-score, doc_id), best first
    stack = [0]
    while stack:
        node = stack.pop()
        bound = int(bounds[node])
        if bound <= 0 or len(best) == k and (-bound, int(tree.first_id[node])) >= best[-1]:
            continue
        if tree.children[node]:
            stack.extend(sorted(tree.children[node], key=lambda child: bounds[child]))  # the most promising is taken next
            continue
        low, high = tree.ranges[node]
        scores = np.zeros(high - low, np.int64)
        for s, weight in zip(spot[tree.most[node, spot] > 0].tolist(), weights[tree.most[node, spot] > 0].tolist(), strict=True):
            where, count = tree.postings[s]
            a, b = np.searchsorted(where, (low, high))
            scores[where[a:b] - low] += part_scores(weight, count[a:b], tree.measure[where[a:b]])
        hits = np.flatnonzero(scores)
        best = sorted([*best, *zip((-scores[hits]).tolist(), tree.doc_ids[low:high][hits].tolist(), strict=True)])[:k]
    return [(-score, doc) for score, doc in best]


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: item_id, rank, doc_id, score.

    ``documents`` has doc_id and text, ``items`` item_id and text.  A document's score for an item
    sums, over the item's terms with repeats, a weight that falls with the number of documents that
    hold the term, times a share that rises with the term's count in the document and falls with the
    document's length.  All texts count whole.  Null texts have no terms and are never found; equal
    scores rank by doc_id, null ids last.  Every document row counts by itself, also if it repeats;
    item rows that share an id are one item with the terms of its distinct texts.
    """
    item_vectors = term_vectors(items.select(F.col("item_id").cast("long"), "text").distinct())
    item_terms = checkpointed(
        item_vectors.select(F.col("doc_id").alias("item_id"), F.explode(F.arrays_zip("terms", "counts")).alias("t"))
        .groupBy("item_id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("times")))
    vectors = checkpointed(term_vectors(documents.select(F.col("doc_id").cast("long"), "text"), used_terms(item_terms)))
    n_docs, n_terms, held = vectors.where("n > 0").agg(F.count("*"), F.sum("n"), F.sum(F.size("terms"))).first()
    n_terms = n_terms or 1

    wanted = item_terms.select("term").distinct()
    frequency = vectors.select(F.explode("terms").alias("term")).groupBy("term").count()
    queries = item_terms.join(wanted.join(frequency, "term"), "term")
    item_parts = math.ceil((item_terms.count() or 1) / ITEM_TERMS)
    trees = math.ceil((held or 1) / TREE_TERMS)

    def dealt(rows: DataFrame, own: str, own_parts: int, key: str, other: str, other_parts: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64(*key.split()), F.lit(own_parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long")))))

    def best(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(held) and len(asked):
            asked = asked.sort_by("item_id")
            terms, times = asked["term"].to_numpy(), asked["times"].to_numpy()
            weights = times * np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in asked["count"].to_pylist()])
            tree = _tree_of(held, np.unique(terms), n_docs, n_terms)
            ids = asked["item_id"].to_pylist()
            starts = [i for i, item in enumerate(ids) if not i or item != ids[i - 1]]
            for a, b in zip(starts, [*starts[1:], len(ids)], strict=True):
                found += [(ids[a], doc, score) for score, doc in search(tree, terms[a:b], weights[a:b], k)]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table([pa.array(column, pa.int64()) for column in columns], ["item_id", "doc_id", "score"])

    keys = ["tree", "part"]
    hits = (dealt(vectors.where(F.size("terms") > 0), "tree", trees, "doc_id n terms", "part", item_parts).groupBy(*keys)
            .cogroup(dealt(queries, "part", item_parts, "item_id", "tree", trees).groupBy(*keys)).applyInArrow(best, FOUND))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


NO_ID = (1 << 63) - 1  # stands for a missing document id, so that it sorts last


def _tree_of(held: pa.Table, wanted: np.ndarray, n_docs: int, n_terms: int) -> FPTree:
    """The tree of a block of vectors, without terms that no item of the part uses."""
    lists = held["terms"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    terms = lists.flatten().to_numpy()
    kept = np.isin(terms, wanted)
    starts = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(sizes)])]
    measure = 25 + 75 * held["n"].to_numpy() * n_docs // n_terms
    doc_ids = held["doc_id"].fill_null(NO_ID).to_numpy()
    return build_tree(doc_ids, measure, starts, terms[kept], held["counts"].combine_chunks().flatten().to_numpy()[kept])


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their terms."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
