"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir) that works on all documents its predecessor
kept.  Its result is written as Parquet to the shared folder and read again, so a lost executor
repeats at most one stage.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.decontamination import contained_items
from tablelens.llm.near_duplicates import without_near_duplicates
from tablelens.llm.packing import pack, token_pieces
from tablelens.llm.repeats import remove_repeats, row_key
from tablelens.llm.text_encoding import tokenizer_file
from tablelens.llm.toxicity import train, without_toxic
from tablelens.session import workspace
from tablelens.sources.store import stored
from tablelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language isn't toxic by a model fitted on the labelled ones."""
    return without_toxic(docs, train(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return remove_repeats(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    # Ids may be null or repeated, so rows are told apart by key; the struct keeps their columns from clashing with it.
    keyed = docs.select(F.struct(*docs.columns).alias("_row"), row_key().alias("_row_key"))
    texts = keyed.select(F.col("_row_key").alias("doc_id"), F.col("_row.text").alias("text"))
    leaks = contained_items(texts, read_table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("_row_key")).distinct()
    return keyed.join(stored(leaks), "_row_key", "left_anti").select("_row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return pack(token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    docs, folder = read_table(spark, data_dir, "documents"), workspace(spark, "pipeline", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
