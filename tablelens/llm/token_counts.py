"""Token counts per document from SentencePiece, without ever shipping token ids.

Arrow batches are regrouped into library calls of about equal bytes, and a long text is cut
at safe boundaries first, so neither a batch nor a text decides how much memory a call needs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text_encoding import tokenizer_file

CALL_BYTES = 1 << 20
PART_CHARS = 50_000

# A single space between two characters that are neither spaces nor the space mark of the
# model.  Pieces hold the mark only in front, and the library puts one before each text, so
# the parts around such a space have the same pieces alone as in the whole text.
SAFE_CUT = re.compile(r"(?<=[^ \u2581]) (?=[^ \u2581])")


def safe_parts(text: str, size: int = PART_CHARS) -> list[str]:
    """``text`` cut at safe boundaries into parts of about ``size`` characters.

    The space at a cut is dropped.  A stretch without any safe boundary stays whole.
    """
    parts, begin = [], 0
    while len(text) - begin > size:
        cut = SAFE_CUT.search(text, begin + size)
        if cut is None:
            break
        parts.append(text[begin:cut.start()])
        begin = cut.end()
    return [*parts, text[begin:]]


def _counter(model_file: str):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def lengths(texts: list[str]) -> list[int]:
        return [len(ids) for ids in model.encode(texts, num_threads=1)] if texts else []

    def count(texts: list[str]) -> list[int]:
        totals, owners, parts, held = [0] * len(texts), [], [], 0

        def flush():
            for owner, n in zip(owners, lengths(parts), strict=True):
                totals[owner] += n
            owners.clear()
            parts.clear()

        for row, text in enumerate(texts):
            for part in safe_parts(text):
                owners.append(row)
                parts.append(part)
                held += len(part)
                if held >= CALL_BYTES:
                    flush()
                    held = 0
        flush()
        return totals

    return count


def count_tokens(texts: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """One row per input row: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Null text counts as empty: 0 bytes, 0 tokens.  Repeated rows stay repeated, other columns
    are not read, and an empty table gives an empty result.
    """
    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = None
        for batch in stream:
            count = count or _counter(model_file)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(count(batch.column(2).to_pylist()), pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = texts.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                        text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(batches, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
