"""Best-fit packing of documents into training sequences under several capacities at once.

Texts become token pieces in one pass; only documents longer than a sequence are cut.  The
pieces are dealt at random into groups of a bounded size, and each group is packed alone:
pieces from long to short, each into the open sequence that has room in every capacity and
fits best by weighted dot product or residual norm.  A group ends with about one sequence
that isn't full, so cutting the work into groups costs about one sequence in thousands.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.tables import read_table
from .text_encoding import encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 20_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, vocabulary: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and CRC-32 of the piece's ids.

    A document is its ids and ``end_id``; null text counts as empty.  Longer ones than ``size``
    are cut so that every piece but the first is full.
    """
    def pieces(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            encode = encoder(vocabulary).encode
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data = memoryview(encode(text) + end_id.to_bytes(4, "little"))
                total, begin = len(data) // 4, 0
                for piece in range(-(-total // size)):
                    end = begin + ((total - 1) % size + 1 if piece == 0 else size)
                    out.append((doc_id, piece, begin, end - begin, zlib.crc32(data[4 * begin:4 * end])))
                    begin = end
            columns = zip(*out, strict=True) if out else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(pieces, PIECES)


def best_fit(lengths: np.ndarray, capacities: tuple[float, float, float], weights: tuple[float, float, float],
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    The capacities are tokens, documents and attention cost (sum of squared lengths) of a
    sequence.  ``rule`` picks among the sequences with room: ``norm`` takes the smallest
    weighted residual after placing, ``dot`` the smallest weighted dot product of demand and
    residual.  Equal scores go to the older sequence, equal lengths keep their input order.
    A piece that exceeds a capacity by itself gets a sequence of its own.
    """
    capacity, weight = np.array(capacities, float), np.array(weights, float)
    demands = np.stack([lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)], 1) / capacity
    number, offset = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    room = np.empty((len(lengths), 3))
    names, used, held, made = np.empty(len(lengths), "i8"), np.zeros(len(lengths), "i8"), 0, 0
    least = demands.min(0) if len(lengths) else capacity
    for at in np.argsort(-lengths, kind="stable"):
        demand = demands[at]
        left = room[:held] - demand
        score = (np.square(left) if rule == "norm" else room[:held] * demand) @ weight
        score[(left < -1e-12).any(1)] = np.inf
        best = int(score.argmin()) if held else 0
        if not held or score[best] == np.inf:
            best, held = held, held + 1
            room[best], names[best], used[best], made = 1.0, made, 0, made + 1
        number[at], offset[at] = names[best], used[best]
        room[best] -= demand
        used[best] += lengths[at]
        if (room[best] < least - 1e-12).any():  # nothing fits any more: close it, keeping the others in order
            for column in (room, names, used):
                column[best:held - 1] = column[best + 1:held]
            held -= 1
    return number, offset


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, documents: int = SEQUENCE_TOKENS,
         attention: int = SEQUENCE_TOKENS ** 2, weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
         rule: str = "norm") -> DataFrame:
    """``pieces`` (doc_id, piece, length and any others) with ``sequence_id`` and ``offset``.

    Every sequence keeps within ``tokens``, ``documents`` and ``attention``.  Sequence ids are
    unique, not consecutive.  An empty table gives an empty result.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"

    def assign(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        number, offset = best_fit(table["length"].to_numpy(), (tokens, documents, attention), weights, rule)
        return (table.drop_columns(["_group"])
                .append_column("sequence_id", pa.array((key[0].as_py() << 32) + number))
                .append_column("offset", pa.array(offset)))

    kept = checkpointed(pieces)
    groups = max(1, math.ceil(kept.count() / GROUP_PIECES))
    dealt = kept.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(assign, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens; one row per piece."""
    return pack(token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0))
