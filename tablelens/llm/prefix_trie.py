"""Conversation prefixes that several conversations share, found with z-fast tries.

A node is a distinct sequence of first turns.  Conversations are sorted by the digests of their
prefixes, so those that share turns lie together, and are split over tasks wherever a partition
fills up, also inside a large group.  Each task inserts them batch by batch into a trie of
compacted nodes: a node is stored under the hash of its handle, the prefix whose length is the
two-fattest number on its edge, and the node where a new conversation leaves the trie is found by
fat binary search over these handles.  The edges are then expanded to one row per depth, and the
few nodes that several batches share are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed, shuffle_partitions
from ..sources.store import stored

# Turns of the conversations that a trie holds at a time.
BATCH_TURNS = 1 << 16
# Ids of conversations that end at the same node are passed on in texts of about this many ids.
PIECE_IDS = 4096

ROOT = b""
PATHS = "conv_id long, path array<binary>, words array<long>"
PARTS = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, place long, ends array<string>")
NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, batches long, ends_sha256 string")
TYPES = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<binary>": pa.list_(pa.binary()),
         "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


@dataclass(eq=False)
class Node:
    """A compacted node: all prefixes of ``path`` that are longer than its parent and end by ``length``."""

    path: list[bytes]
    words: list[int]
    length: int
    parent: Node | None
    children: dict[bytes, Node] = field(default_factory=dict)
    members: list[int] = field(default_factory=list)  # conversations that end here

    def handle(self) -> bytes:
        return self.path[two_fattest(self.parent.length, self.length) - 1]


class ZFastTrie:
    """Compacted trie of conversations, each given by the digests of its prefixes."""

    def __init__(self) -> None:
        self.root = Node([], [], 0, None)
        self.handles: dict[bytes, Node] = {}
        self.last = self.root  # where the conversation inserted last ends

    def deepest_prefix(self, path: list[bytes]) -> Node:
        """The deepest node whose whole sequence ``path`` begins with, by fat binary search."""
        node, low, high = self.root, 0, len(path)
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path[middle - 1])
            if found is None:
                high = middle - 1
            elif found.length <= len(path) and path[found.length - 1] == found.path[found.length - 1]:
                node, low = found, found.length
            else:  # the path leaves the trie on this node's edge
                return found.parent
        return node

    def insert(self, conv_id: int, path: list[bytes], words: list[int]) -> None:
        node = self.deepest_prefix(path)
        if node.length < len(path):
            child = node.children.get(path[node.length])
            if child is not None:  # part of the child's edge is shared: split it there
                low, high = node.length + 1, min(child.length, len(path))
                while low < high:
                    middle = (low + high + 1) // 2
                    low, high = (middle, high) if path[middle - 1] == child.path[middle - 1] else (low, middle - 1)
                node = self._split(child, low)
            if node.length < len(path):
                leaf = Node(path, words, len(path), node)
                node.children[path[node.length]] = leaf
                self.handles[leaf.handle()] = leaf
                node = leaf
        node.members.append(conv_id)
        self.last = node

    def _split(self, child: Node, length: int) -> Node:
        del self.handles[child.handle()]
        upper = Node(child.path, child.words, length, child.parent)
        child.parent.children[child.path[upper.parent.length]] = upper
        child.parent = upper
        upper.children[child.path[length]] = child
        for node in (upper, child):
            self.handles[node.handle()] = node
        return upper

    def top_down(self) -> list[Node]:
        """All compacted nodes, parents before their children."""
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        return order


def node_rows(trie: ZFastTrie, counted: set[bytes], open_end: bool, place: int) -> Iterator[tuple]:
    """One row for each prefix in ``trie``, with what this batch adds to it.

    The prefixes in ``counted`` were in an earlier batch.  With ``open_end`` the next batch begins
    with all turns of this one's last conversation, so whether that is a leaf is seen there.
    """
    nodes = trie.top_down()
    sizes: dict[Node, tuple[int, int, int]] = {}  # members, the smallest of them, leaves
    for node in reversed(nodes):
        below = [sizes[child] for child in node.children.values()]
        leaves = sum(b[2] for b in below) if below else int(not (open_end and node is trie.last))
        sizes[node] = (len(node.members) + sum(b[0] for b in below), min([*node.members, *(b[1] for b in below)]), leaves)
    saved: dict[Node, int] = {}
    for node in reversed(nodes):
        members, smallest, leaves = sizes[node]
        total = sum(saved.pop(child) for child in node.children.values())
        children = sum(child.path[node.length] not in counted for child in node.children.values())
        pieces = [",".join(map(str, node.members[i:i + PIECE_IDS])) for i in range(0, len(node.members), PIECE_IDS)]
        top = node.parent.length + 1 if node.parent else 0
        for depth in range(node.length, top - 1, -1):
            name, above, above_id = ROOT, None, None
            if depth:
                name = node.path[depth - 1]
                above = node.path[depth - 2] if depth > 1 else ROOT
                above_id = sizes[node.parent][1] if depth == top else smallest
                total += (members - (name not in counted)) * node.words[depth - 1]
            yield name, above, depth, smallest, above_id, members, children, leaves, total, place, pieces
            children, pieces = int(name not in counted), []
        saved[node] = total


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(column.split() for column in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, TYPES[k]) for c, k in zip(columns, kinds, strict=True)], list(names))


def conversation_paths(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns (conv_id, digest, words) to one row per conversation with the digest of each prefix."""
    current, path, words = None, [], []
    for batch in stream:
        done = []
        for conv_id, digest, count in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conv_id != current:
                if current is not None:
                    done.append((current, path, words))
                current, path, words = conv_id, [], []
            if digest is not None:
                path.append(hashlib.blake2b((path[-1] if path else ROOT) + digest, digest_size=16).digest())
                words.append(count)
        yield _batch(done, PATHS)
    if current is not None:
        yield _batch([(current, path, words)], PATHS)


def trie_parts(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of :data:`PARTS` for the sorted conversations of one partition, trie by trie."""
    trie, turns, counted, before, place, open_end = None, 0, set(), [], 0, False
    for batch in stream:
        for conv_id, path, words, pid, known, open_end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if trie is None:
                trie, counted, place = ZFastTrie(), set([ROOT, *path[:known]] if known >= 0 else []), pid << 32
            elif turns >= BATCH_TURNS:
                begins = len(path) >= len(before) and path[len(before) - 1:len(before)] == before[-1:]
                yield _batch(list(node_rows(trie, counted, begins, place)), PARTS)
                common = set(before)
                trie, turns, counted, place = ZFastTrie(), 0, {ROOT, *(p for p in path if p in common)}, place + 1
            trie.insert(conv_id, path, words)
            before, turns = path, turns + len(path) + 1
    if trie is not None:
        yield _batch(list(node_rows(trie, counted, open_end, place)), PARTS)


def merged_nodes(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts sorted by node and place to one row per node; the ids that end there are hashed as they pass."""
    current, ends = None, None

    def row() -> tuple:
        return *current, ends.hexdigest()

    for batch in stream:
        done = []
        for *part, _, pieces in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or part[0] != current[0]:
                if current:
                    done.append(row())
                current, ends, empty = [*part, 1], hashlib.sha256(), True
            else:
                current[3] = min(current[3], part[3])
                current[5:] = [a + b for a, b in zip(current[5:], [*part[5:], 1], strict=True)]
            for piece in pieces:
                ends.update(piece.encode() if empty else b"," + piece.encode())
                empty = False
        yield _batch(done, NODES)
    if current:
        yield _batch([row()], NODES)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the root without turns included.

    ``turns`` has conv_id, turn, role and text.  A conversation's turns are ordered by turn, nulls
    first, equal numbers in a fixed order; null role and text count as empty, and rows without a
    conv_id belong to no conversation.  ``conversations`` (conv_id) may name conversations that have
    no turns at all.  Without any conversation the result is empty.

    Returns conv_id (the smallest of the conversations that begin with the sequence), depth (its
    turns), parent_conv_id, n_convs, n_children, n_leaves (childless nodes from here down),
    saved_tokens (words that needn't be processed again if each node of the subtree is processed
    once) and ends_sha256 (of the ascending ids of conversations that end here, comma-joined).
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", "turn", F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("digest"),
                          F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("words"))
    if conversations is not None:
        hashed = hashed.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    paths = (hashed.where("conv_id is not null").repartition("conv_id")
             .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), F.asc_nulls_first("digest"))
             .select("conv_id", "digest", "words").mapInArrow(conversation_paths, PATHS))
    ordered = checkpointed(
        paths.repartitionByRange(shuffle_partitions(turns.sparkSession), "path", "conv_id").sortWithinPartitions("path", "conv_id")
        .withColumn("pid", F.spark_partition_id().cast("long")).withColumn("at", F.monotonically_increasing_id()))

    # One row per partition: what its first conversation shares with the one before, and whether
    # the next partition goes on with all turns of its last one.
    edges = ordered.groupBy("pid").agg(F.min_by("path", "at").alias("first"), F.max_by("path", "at").alias("last"))
    along = Window.orderBy("pid")
    edges = edges.select(
        "pid", F.coalesce(F.size(F.array_intersect("first", F.lag("last").over(along))), F.lit(-1)).cast("long").alias("known"),
        F.coalesce(F.size(F.array_intersect("last", F.lead("first").over(along))) == F.size("last"), F.lit(False)).alias("open_end"))
    parts = (ordered.join(F.broadcast(edges), "pid").select("conv_id", "path", "words", "pid", "known", "open_end")
             .mapInArrow(trie_parts, PARTS))
    nodes = stored(parts.repartition("node").sortWithinPartitions("node", "place").mapInArrow(merged_nodes, NODES))

    # Only nodes at the edges of batches are in several; for others the batch knew the parent's smallest id.
    spread = nodes.where("batches > 1").select(F.col("node").alias("parent"), F.col("conv_id").alias("spread_id"))
    return nodes.join(stored(spread), "parent", "left").select(
        "conv_id", "depth", F.coalesce("spread_id", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256")
