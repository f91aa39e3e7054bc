"""Token ids in a compressed store with direct access to single documents.

The store is a Parquet table of segments in ascending document order.  A segment holds up to
``SEGMENT_BYTES`` of frames, one zstandard frame per document, all compressed with one shared
dictionary that was trained on serialized id arrays.  Beside the frames it keeps their offset
index and the hash of the dictionary, so a short document is read by slicing one frame.
Spark's own writer commits the table, so a lost executor leaves no half-written segment.

Columns: shard and segment (order), start_in_shard (ids before the segment in its shard),
n_tokens, dictionary_sha256, doc_ids (64-bit), ends (64-bit end offset of each frame) and frames.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import workspace
from ..sources.tables import read_table
from .text_encoding import encoder, tokenizer_file

SEGMENT_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
# The dictionary is trained on this many documents of at most this many bytes of text each.
DICTIONARY_DOCUMENTS = 1000
DICTIONARY_TEXT_BYTES = 20_000

# Stands for a missing doc_id in the store.
NO_ID = (1 << 63) - 1

SEGMENTS = ("shard int, segment int, start_in_shard long, n_tokens long, dictionary_sha256 string, "
            "doc_ids binary, ends binary, frames binary")


def _with_end(ids: bytes, end_id: int) -> bytes:
    return ids + end_id.to_bytes(4, "little")


def train_dictionary(documents: DataFrame, vocabulary: str, end_id: int) -> bytes:
    """A shared dictionary from a bounded sample of short documents, chosen by hash of the id.

    Too few samples to train on give an empty dictionary: frames are then compressed alone.
    """
    def serialize(stream):
        for batch in stream:
            encode = encoder(vocabulary).encode
            yield pa.RecordBatch.from_arrays(
                [pa.array([_with_end(encode(t), end_id) for t in batch.column(0).to_pylist()], pa.binary())], ["ids"])

    chosen = (documents.where(F.octet_length("text").between(1, DICTIONARY_TEXT_BYTES))
              .select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(DICTIONARY_DOCUMENTS).distinct())
    sample = documents.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    samples = [bytes(row.ids) for row in sample.mapInArrow(serialize, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _zdict(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def write_token_store(documents: DataFrame, path: str, vocabulary: str, end_id: int) -> bytes:
    """Encode every whole text, append ``end_id`` and write the store; returns the dictionary.

    ``documents`` has doc_id and text; null text counts as empty and is stored as ``end_id``
    alone.  Rows with equal doc_id are all stored, in order of their text, and rows without one last.
    """
    rows = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    dictionary = train_dictionary(rows, vocabulary, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()

    def segments(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, start = TaskContext.get().partitionId(), 0, 0
        encode = encoder(vocabulary).encode
        zdict = _zdict(dictionary)
        press = zstandard.ZstdCompressor(level=3, dict_data=zdict).compress
        ids, frames, size, tokens = [], [], 0, 0

        def segment():
            ends = np.cumsum([len(f) for f in frames], dtype="<i8")
            values = [shard, number, start, tokens, digest, np.array(ids, "<i8").tobytes(), ends.tobytes(),
                      b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v]).cast(t) for v, t in zip(values, types, strict=True)],
                                              names)

        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), *[pa.binary()] * 3]
        names = [column.split()[0] for column in SEGMENTS.split(", ")]
        for batch in stream:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data = _with_end(encode(text), end_id)
                frame = press(data)
                ids.append(doc_id)
                frames.append(frame)
                size += len(frame)
                tokens += len(data) // 4
                if size >= SEGMENT_BYTES:
                    yield segment()
                    number, start = number + 1, start + tokens
                    ids, frames, size, tokens = [], [], 0, 0
        if ids:
            yield segment()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "none").parquet(path)
    return dictionary


def read_token_store(spark: SparkSession, path: str, dictionary: bytes) -> DataFrame:
    """Per document, read back from the store: doc_id, start, n_tokens and the ids' CRC-32.

    ``start`` counts the ids of all earlier documents.  Frames written with another dictionary
    are an error.
    """
    digest = hashlib.sha256(dictionary).hexdigest()

    def documents(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=_zdict(dictionary)).decompress
        for batch in stream:
            for row in batch.to_pylist():
                if row["dictionary_sha256"] != digest:
                    raise ValueError("the segment was written with another dictionary")
                ends = np.frombuffer(row["ends"], "<i8").tolist()
                counts, sums = [], []
                for begin, end in zip([0, *ends], ends, strict=False):
                    data = unpack(row["frames"][begin:end])
                    counts.append(len(data) // 4)
                    sums.append(zlib.crc32(data))
                counts = np.array(counts, "i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), row["shard"], "i4")), pa.array(np.frombuffer(row["doc_ids"], "<i8")),
                     pa.array(row["start_in_shard"] + np.cumsum(counts) - counts), pa.array(counts),
                     pa.array(sums, pa.int64())],
                    ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    table = spark.read.schema(SEGMENTS).parquet(path)
    # One row per shard, so never more rows than the writing job had tasks.
    totals = table.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    before = totals.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    rows = table.mapInArrow(documents, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(before), "shard").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def read_document(spark: SparkSession, path: str, dictionary: bytes, doc_id: int) -> list[int] | None:
    """The ids of one document, decompressing only its own frame; None if it isn't stored."""
    wanted = np.int64(doc_id).astype("<i8").tobytes()
    found = (spark.read.schema(SEGMENTS).parquet(path).where(F.instr(F.hex("doc_ids"), wanted.hex().upper()) > 0)
             .select("doc_ids", "ends", "frames").toLocalIterator())
    for row in found:
        at = np.flatnonzero(np.frombuffer(row.doc_ids, "<i8") == doc_id)
        if len(at):
            ends = np.concatenate([[0], np.frombuffer(row.ends, "<i8")])
            frame = bytes(row.frames[ends[at[0]]:ends[at[0] + 1]])
            data = zstandard.ZstdDecompressor(dict_data=_zdict(dictionary)).decompress(frame)
            return np.frombuffer(data, "<u4").tolist()
    return None


def document_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store and report each document as read back from it."""
    path = workspace(spark, "token_store", uuid.uuid4().hex)
    dictionary = write_token_store(read_table(spark, data_dir, "documents"), path,
                                   tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_store(spark, path, dictionary)
