"""Removal of passages that an earlier document already has, byte for byte.

A byte goes if a string of 50 bytes around it also starts in a document with a smaller id.  Such
strings are found through sorted suffixes, in steps that each keep one task small:

1. Every 50-byte window belongs to an anchor, the smallest hash among its 24-byte strings.  Equal
   windows have equal anchors, wherever they are, and neighbouring windows mostly share one.
2. Only anchors that occur in several documents matter.  The runs of windows that belong to them
   (passages of about 60 bytes) are brought together by anchor.
3. There, all suffixes of the passages are sorted by their first 50 bytes.  For each suffix the
   nearest ones before and after it that belong to an earlier document give its longest previous
   factor: the longest beginning that an earlier document also has.  Where that reaches 50 bytes,
   the later copy goes and the first one stays.

Exact copies of earlier documents go as a whole and take no part in these steps.

Documents are dealt into blocks of a few megabytes.  Each block sends an anchor or a passage once,
however many of its documents have it, so a passage that is everywhere makes one row per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .shingles import mix

LENGTH = 50
ANCHOR = 24
BLOCK_BYTES = 4 << 20
# Bytes of passages that are searched for copies at a time, and windows that are sorted at a time.
SEARCH_BYTES = 1 << 20
SORTED_WINDOWS = 1 << 18
# Windows of an anchor in more blocks than this are dealt out one by one, by their own hash.
COMMON_BLOCKS = 2000
LAST_ID = (1 << 63) - 1

PASSAGES = "place long, block int, number int, passage binary, first_doc long, last_doc long"
# What a block is told: number -2 names a copy's row key, -1 a shared anchor, others are passages.
FINDINGS = "block int, number int, begin int, end int, value long"
COPY, SHARED = -2, -1


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position, built by doubling."""
    power, size = np.full(1, 0x9E3779B97F4A7C15, np.uint64), 1
    part = mix(data + np.uint64(1))
    total, done = None, 0
    while True:
        if length & size:
            total = part if total is None else total[:len(part) - done] * power + part[done:done + len(total)]
            done += size
        if 2 * size > length:
            return total[:len(data) - length + 1]
        part = part[:-size] * power + part[size:]
        power, size = power * power, 2 * size


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - width + size], values[width - size:])


@dataclass
class Block:
    """The texts of a block end to end, in document order, and their runs of windows by anchor."""

    doc_ids: np.ndarray
    data: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    begins: np.ndarray  # first window of each run
    stops: np.ndarray  # end of its last window's start positions
    docs: np.ndarray  # row of the run's document
    row_keys: np.ndarray
    copied: np.ndarray  # bytes of each exact copy, whose text is left out; 0 for other documents


def anchor_bits(size: int) -> int:
    """Bits of an anchor that tell the anchors of ``size`` bytes of text apart.

    About one anchor in 200 then looks shared and isn't, at any size; its passages are compared
    like all others, so that costs a little work and changes no result.
    """
    return min(64, size.bit_length() + 4)


def read_block(table: pa.Table, findings: pa.Table, bits: int) -> Block:
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    copies = findings["value"].to_numpy()[findings["number"].to_numpy() == COPY]
    is_copy = np.isin(table["row_key"].to_numpy(), copies)
    texts = [text.encode() for text in table["text"].to_pylist()]
    copied = np.array([len(text) for text in texts], np.int64) * is_copy
    texts = [b"" if copy else text for text, copy in zip(texts, is_copy.tolist(), strict=True)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    none = np.zeros(0, np.int64)
    block = Block(table["doc_id"].to_numpy(), data, ends, none.astype(np.uint64), none, none, none,
                  table["row_key"].to_numpy(), copied)
    if len(data) < LENGTH:
        return block
    least = sliding_minimum(mix(window_hashes(data, ANCHOR)), LENGTH - ANCHOR + 1) & np.uint64((1 << bits) - 1)
    inside = np.ones(len(least), bool)
    for end in ends[:-1]:  # windows across two documents
        inside[max(0, end - LENGTH + 1):end] = False
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    block.begins = np.flatnonzero(new & inside)
    last = np.ones(len(least), bool)
    last[:-1] = new[1:] | ~inside[1:]
    block.stops = np.flatnonzero(last & inside) + 1
    block.anchors = least[block.begins]
    block.docs = np.searchsorted(ends, block.begins, side="right")
    return block


def passages(block: Block, shared: np.ndarray, common: np.ndarray) -> tuple[dict[tuple[int, bytes], int], list[tuple]]:
    """Numbers of the distinct passages at ``shared`` anchors, and where each occurs.

    Passages are keyed by the place they are compared at: their anchor or, for ``common`` anchors,
    the hash of the single window that they are cut into.
    """
    numbers: dict[tuple[int, bytes], int] = {}
    found = []
    text = block.data.tobytes()
    wanted = np.flatnonzero(np.isin(block.anchors, shared))
    single = np.isin(block.anchors[wanted], common)
    for run, alone in zip(wanted.tolist(), single.tolist(), strict=True):
        begin, stop, doc = int(block.begins[run]), int(block.stops[run]), int(block.docs[run])
        for at, end in ((p, p + 1) for p in range(begin, stop)) if alone else ((begin, stop),):
            passage = text[at:end + LENGTH - 1]
            place = (int.from_bytes(hashlib.blake2b(passage, digest_size=8).digest(), "little") if alone
                     else int(block.anchors[run]))
            found.append((numbers.setdefault((place, passage), len(numbers)), doc, at))
    return numbers, found


def block_anchors(texts: pa.Table, findings: pa.Table, bits: int) -> pa.Table:
    """Each anchor of the block once, and whether two of its documents have it."""
    block = read_block(texts, findings, bits)
    order = np.lexsort((block.docs, block.anchors))
    anchors, docs = block.anchors[order], block.docs[order]
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else order
    last = np.concatenate([first[1:], [len(anchors)]])[:len(first)] - 1
    own = texts["block"][0].as_py() if len(texts) else 0
    return pa.table({"anchor": anchors[first].view(np.int64),
                     "block": pa.array(np.full(len(first), own), pa.int32()), "several": docs[first] != docs[last]})


def shared_anchors(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors that occur in several documents, for each block that has them."""
    batches = [batch for batch in stream if len(batch)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    anchors, blocks = table["anchor"].to_numpy(), table["block"].to_numpy()
    several = table["several"].to_numpy()
    order = np.argsort(anchors, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(anchors[order]) != 0]))
    count = np.diff(np.concatenate([first, [len(order)]]))
    kept = np.repeat((count > 1) | np.logical_or.reduceat(several[order], first), count)
    rows, common = order[kept], (np.repeat(count, count) > COMMON_BLOCKS)[kept]
    yield _findings(blocks[rows], np.full(len(rows), SHARED), common, np.zeros(len(rows)), anchors[rows])


def _findings(*columns: np.ndarray) -> pa.RecordBatch:
    names = ["block", "number", "begin", "end", "value"]
    kinds = [np.int32] * 4 + [np.int64]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(k)) for c, k in zip(columns, kinds, strict=True)], names)


def _shared(findings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    anchors = findings["value"].to_numpy().view(np.uint64)
    is_anchor = findings["number"].to_numpy() == SHARED
    return anchors[is_anchor], anchors[is_anchor & (findings["begin"].to_numpy() > 0)]


def block_passages(texts: pa.Table, findings: pa.Table, bits: int) -> pa.Table:
    """The block's distinct passages at shared anchors, with its first and last document of each."""
    block = read_block(texts, findings, bits)
    numbers, found = passages(block, *_shared(findings))
    first, last = np.full(len(numbers), len(block.ends)), np.full(len(numbers), -1)
    if found:
        number, doc, _ = np.array(found).T
        np.minimum.at(first, number, doc)
        np.maximum.at(last, number, doc)
    places = np.array([place for place, _ in numbers], np.uint64).view(np.int64)
    own = texts["block"][0].as_py() if len(texts) else 0
    return pa.table({"place": places, "block": pa.array(np.full(len(numbers), own), pa.int32()),
                     "number": pa.array(np.arange(len(numbers)), pa.int32()),
                     "passage": pa.array([passage for _, passage in numbers], pa.binary()),
                     "first_doc": block.doc_ids[first], "last_doc": block.doc_ids[last]})


def previous_factors(owner: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest previous factor of every suffix, and the suffix that it is shared with.

    Suffixes are given in sorted order by their ``owner`` and by the length of the beginning that
    each has in ``common`` with the suffix before it.  The nearest suffixes before and after one
    that have a smaller owner share more with it than all others of smaller owners do.  Suffixes
    without a previous factor have length 0 and name themselves.
    """
    def nearest_smaller(owner: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, shared = np.arange(len(owner)) - 1, common.copy()
        open_ = np.flatnonzero(shared > 0)
        while True:  # jump over what earlier jumps have skipped, so steps double
            open_ = open_[owner[at[open_]] >= owner[open_]]
            if not len(open_):
                return at, shared
            over = at[open_]
            jump, left = at[over], np.minimum(shared[open_], shared[over])
            at[open_], shared[open_] = jump, left
            open_ = open_[left > 0]

    if not len(owner):
        return common, np.arange(0)
    common = np.concatenate([[0], common[1:]])
    before, shared_before = nearest_smaller(owner, common)
    after, shared_after = nearest_smaller(owner[::-1], np.concatenate([[0], common[:0:-1]]))
    after, shared_after = len(owner) - 1 - after[::-1], shared_after[::-1]
    length = np.maximum(shared_before, shared_after)
    source = np.where(shared_before >= shared_after, before, after)
    return length, np.where(length > 0, source, np.arange(len(owner)))


def _distinct_windows(data: np.ndarray, starts: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first of equal windows in each text, by 64-bit hash, which of these each window equals, and their hashes."""
    hashes = np.empty(len(data) - LENGTH + 1, np.uint64)
    for at in range(0, len(hashes), SORTED_WINDOWS):
        hashes[at:at + SORTED_WINDOWS] = mix(window_hashes(data[at:at + SORTED_WINDOWS + LENGTH - 1], LENGTH))
    hashes = hashes[starts]
    _, first, same = np.unique(mix(hashes + text.astype(np.uint64)), return_index=True, return_inverse=True)
    return first, same, hashes[first]


def earliest_copies(texts: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``texts``, end to end, the smallest document that has it.

    Also returns where each text's windows begin.  ``docs`` has each text's document.
    """
    sizes = np.array([len(text) for text in texts])
    windows = sizes - LENGTH + 1
    offsets = np.concatenate([[0], np.cumsum(windows)])
    starts = np.arange(offsets[-1]) + np.repeat(np.arange(len(texts)) * (LENGTH - 1), windows)
    data = np.frombuffer(b"".join(texts), np.uint8)
    views = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    earliest, same_as = np.repeat(docs, windows), None
    parts = 1 + len(starts) // SORTED_WINDOWS
    if parts > 1:
        # A text that repeats itself is searched once, and parts by hash one after the other, as equal windows share theirs.
        first, same_as, hashes = _distinct_windows(data, starts, np.repeat(np.arange(len(texts)), windows))
        starts, earliest, part = starts[first], earliest[first], hashes % np.uint64(parts)
    for number in range(parts):
        chosen = np.arange(len(starts)) if parts == 1 else np.flatnonzero(part == number)
        suffixes = views[starts[chosen]].view(f"S{LENGTH}").ravel()
        order = np.argsort(suffixes, kind="stable")
        ordered = suffixes[order]
        same = np.concatenate([[False], ordered[1:] == ordered[:-1], [False]])
        # Only suffixes that share all their bytes with a neighbour can have a previous factor of full length.
        tied = np.flatnonzero(same[:-1] | same[1:]) if len(order) else order
        order = chosen[order[tied]]
        _, source = previous_factors(earliest[order], same[tied] * LENGTH)
        while True:  # the earlier copy may have an earlier one itself
            further = source[source]
            if np.array_equal(further, source):
                break
            source = further
        earliest[order] = earliest[order][source]
    return earliest if same_as is None else earliest[same_as], offsets


def earlier_copies(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per passage of a block, the windows of which an earlier document has a copy."""
    batches = [batch for batch in stream if len(batch)]
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by("place")
    places = table["place"].to_numpy()
    ends = np.concatenate([np.flatnonzero(places[1:] != places[:-1]) + 1, [len(places)]])
    share = np.cumsum(pc.binary_length(table["passage"]).to_numpy())[ends - 1] // SEARCH_BYTES
    begin = 0
    for end in ends[np.concatenate([share[1:] != share[:-1], [True]])].tolist():
        yield from _copies_at_places(table.slice(begin, end - begin))
        begin = end


def _copies_at_places(table: pa.Table) -> Iterator[pa.RecordBatch]:
    coded = table["passage"].combine_chunks().dictionary_encode()
    code = coded.indices.to_numpy()
    first = np.full(len(coded.dictionary), LAST_ID)
    np.minimum.at(first, code, table["first_doc"].to_numpy())
    earliest, offsets = earliest_copies(coded.dictionary.to_pylist(), first)
    # Runs of windows with the same earliest document, for each distinct passage.
    new = np.ones(len(earliest), bool)
    new[1:] = earliest[1:] != earliest[:-1]
    new[offsets[:-1]] = True
    begins = np.flatnonzero(new)
    stops = np.concatenate([begins[1:], [len(earliest)]])
    runs = np.searchsorted(begins, offsets)
    count = np.diff(runs)[code]
    share = np.cumsum(count) // SORTED_WINDOWS
    ends = np.flatnonzero(np.concatenate([share[1:] != share[:-1], [True]])) + 1
    last, block, passage = (table[name].to_numpy() for name in ("last_doc", "block", "number"))
    for low, high in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
        own = count[low:high]
        row = np.repeat(np.arange(low, high), own)
        run = np.arange(len(row)) - np.repeat(np.cumsum(own) - own, own) + runs[code[row]]
        kept = earliest[begins[run]] < last[row]
        row, run = row[kept], run[kept]
        yield _findings(block[row], passage[row], begins[run] - offsets[code[row]], stops[run] - offsets[code[row]], earliest[begins[run]])


def cut_block(texts: pa.Table, findings: pa.Table, bits: int, as_text: bool) -> pa.Table:
    """The block's documents without the bytes that earlier documents have.

    With ``as_text`` the rest is decoded, without characters that a removed passage splits.
    ``again`` marks all but the first of equal rows.
    """
    block = read_block(texts, findings, bits)
    _, found = passages(block, *_shared(findings))
    copies = findings.filter(pc.greater_equal(findings["number"], 0)).sort_by("number")
    depth = np.zeros(len(block.data) + 1, np.int32)
    if found and len(copies):
        number, doc, at = np.array(found).T
        numbers = copies["number"].to_numpy()
        low, high = np.searchsorted(numbers, number), np.searchsorted(numbers, number, side="right")
        where = np.repeat(np.arange(len(number)), high - low)
        copy = np.arange(len(where)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[where]
        later = block.doc_ids[doc[where]] > copies["value"].to_numpy()[copy]
        where, copy = where[later], copy[later]
        np.add.at(depth, at[where] + copies["begin"].to_numpy()[copy], 1)
        np.add.at(depth, at[where] + copies["end"].to_numpy()[copy] + LENGTH - 1, -1)
    gone = np.cumsum(depth[:-1]) > 0
    removed, spans, kept = [], [], []
    for begin, end in zip([0, *block.ends[:-1].tolist()], block.ends.tolist(), strict=True):
        cut = gone[begin:end]
        removed.append(int(cut.sum()))
        spans.append(int(np.count_nonzero(cut[1:] & ~cut[:-1]) + (end > begin and cut[0])))
        left = block.data[begin:end][~cut].tobytes()
        kept.append(left.decode(errors="ignore") if as_text else left)
    sizes = np.diff(np.concatenate([[0], block.ends])) + block.copied
    return pa.table({"doc_id": block.doc_ids, "n_bytes": sizes, "n_removed": np.array(removed, np.int64) + block.copied,
                     "n_spans": np.array(spans, np.int64) + (block.copied > 0), "kept": pa.array(kept, pa.string() if as_text else pa.binary()),
                     "row_key": block.row_keys, "again": np.diff(block.row_keys, prepend=~block.row_keys[:1]) == 0})


def row_key() -> Column:
    """Tells rows apart by doc_id and text, as ids may be null or repeated."""
    return F.xxhash64(F.coalesce("doc_id", F.lit(LAST_ID)), F.coalesce("text", F.lit("")))


def without_repeats(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the bytes ``kept``.

    Whole texts count, as UTF-8; null text is empty.  Matches never cross documents, and strings are
    judged on the input, not on what is left.  Rows with equal doc_id don't cut each other, and a
    null doc_id counts as the largest.
    """
    return _cut_rows(documents).drop("row_key", "again")


def _cut_rows(documents: DataFrame, as_text: bool = False) -> DataFrame:
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, bits = size // BLOCK_BYTES + 1, anchor_bits(size)
    texts = documents.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                             row_key().alias("row_key"))
    dealt = texts.withColumn("block", F.pmod("row_key", F.lit(blocks)).cast("int"))
    by_block = dealt.groupBy("block")

    digests = dealt.where(F.octet_length("text") >= LENGTH).select(
        "doc_id", "row_key", F.col("block").alias("home"), F.unhex(F.sha2("text", 256)).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    none = F.lit(0).cast("int")
    repeated = digests.join(firsts, "digest").where("doc_id > first").select(
        F.col("home").alias("block"), F.lit(COPY).alias("number"), none.alias("begin"), none.alias("end"), F.col("row_key").alias("value"))

    anchors = by_block.cogroup(repeated.groupBy("block")).applyInArrow(
        lambda texts, found: block_anchors(texts, found, bits), "anchor long, block int, several boolean")
    shared = repeated.unionByName(anchors.repartition("anchor").mapInArrow(shared_anchors, FINDINGS))
    found = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        lambda texts, found: block_passages(texts, found, bits), PASSAGES)
    copies = found.repartition("place").mapInArrow(earlier_copies, FINDINGS)
    cut = by_block.cogroup(shared.unionByName(copies).groupBy("block")).applyInArrow(
        lambda texts, found: cut_block(texts, found, bits, as_text),
        f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}, row_key long, again boolean")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID)))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without the passages that earlier documents have, all other columns kept.

    Characters that a removed passage splits go too, and so do documents of which nothing is left.
    ``n_chars``, if there is one, counts the characters left.
    """
    left = _cut_rows(documents, as_text=True).where("not again and (n_removed = 0 or n_removed < n_bytes)")
    texts = left.select(F.struct("doc_id", "row_key", F.col("kept").alias("text")).alias("left"))
    own = F.struct("doc_id", row_key().alias("row_key"), F.struct(*[c for c in documents.columns if c != "text"]).alias("others"))
    # Both sides are structs, so no column of the documents can clash with a name used here.
    joined = documents.select(own.alias("own")).join(
        texts, F.col("own.doc_id").eqNullSafe(F.col("left.doc_id")) & (F.col("own.row_key") == F.col("left.row_key")))

    def column(name: str) -> Column:
        if name == "n_chars":
            return F.length("left.text").cast(documents.schema[name].dataType)
        return F.col("left.text") if name == "text" else F.col("own").getField("others").getField(name)

    return joined.select(*[column(name).alias(name) for name in documents.columns])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier documents already have, and the digest of the rest."""
    cut = without_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
