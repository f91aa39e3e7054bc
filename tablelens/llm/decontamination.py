"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short item has little weight in the signature of a long document, so signatures are kept for
the items only: the smallest shingle hashes of each item, as many as its size class needs for a
document that contains the item to hold some of them, whichever shingles it lacks.  The search
therefore misses nothing, and candidates are verified by exact shingle containment.  Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.tables import read_table

CONTAINMENT = 0.8
WORDS = 5
# Hashes of an item that a containing document must share, where the item has enough.
SHARED = 3
# Signatures of at most this many hashes (16 MB) are broadcast; more are joined by shuffle.
BROADCAST_HASHES = 1 << 20


def words_of(text: Column) -> Column:
    """The runs of letters and digits in ``text``, in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def with_shingles(texts: DataFrame, text: Column, short: tuple[int, ...] = ()) -> DataFrame:
    """``texts`` with ``shingles``: the distinct hashes of every five words of ``text``.

    A shorter text has one shingle of all its words; a text without words has none.  Runs of as many
    words as ``short`` names are hashed too, to find items of that length inside longer texts.
    """
    words = words_of(text)

    def runs(words: Column) -> Column:
        def hashes(length: int, least: int) -> Column:
            after = [lambda at, k=k: F.get(words, at + k) for k in range(1, length)]
            found = F.transform(words, lambda word, at: F.xxhash64(word, *[next_word(at) for next_word in after]))
            return F.slice(found, F.lit(1), F.greatest(F.size(words) - (length - 1), F.lit(least)))

        every = hashes(WORDS, 1)
        return F.concat(every, *[hashes(length, 0) for length in short]) if short else every

    # The one-element array binds the split words to a variable, so a text is split only once.
    return texts.withColumn("shingles", F.array_distinct(F.flatten(F.transform(F.array(words), runs))))


def item_signatures(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(item_id, shingle, required) for the smallest hashes of each item.

    Items are partitioned by size into powers of two.  With n shingles, a containing document lacks
    at most ``spare`` = n - ceil(n * containment) of them; the signature length is set by the
    largest size of the class, and ``required`` of its hashes must then occur in the document.
    """
    n = F.size("shingles")
    lacking = lambda size: size - F.ceil(size * containment - 1e-9)
    largest = F.pow(F.lit(2), F.floor(F.log2(n)) + 1) - 1
    length = F.least(n, (lacking(largest) + SHARED).cast("int"))
    return (items.where(n > 0).withColumn("length", length)
            .select("item_id", (F.col("length") - lacking(n)).alias("required"),
                    F.explode(F.slice(F.array_sort("shingles"), F.lit(1), F.col("length"))).alias("shingle")))


def contained_items(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs (doc_id, item_id, containment) of documents that hold most of an item's shingles.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.  Null texts count as empty and
    match nothing; items that repeat an id count as one item with all their shingles.
    """
    length = F.size(words_of(F.col("text")))
    lengths = benchmark.select(length.alias("length")).where(F.col("length").between(1, WORDS - 1)).distinct()
    short = tuple(sorted(row.length for row in lengths.collect()))  # at most four numbers
    items = with_shingles(benchmark.select("item_id", "text"), F.col("text")).groupBy("item_id").agg(
        F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("shingles"))
    items = checkpointed(items)
    signatures = checkpointed(item_signatures(items, containment))
    if signatures.count() <= BROADCAST_HASHES:
        signatures = F.broadcast(signatures)

    texts = documents.select("doc_id", "text")
    held = with_shingles(texts, F.col("text"), short).select("doc_id", F.explode("shingles").alias("shingle"))
    candidates = (held.join(signatures, "shingle").groupBy("doc_id", "item_id", "required").count()
                  .where("count >= required").select("doc_id", "item_id"))
    pairs = (with_shingles(texts.join(candidates.groupBy("doc_id").agg(F.collect_list("item_id").alias("items")), "doc_id"),
                           F.col("text"), short)
             .select("doc_id", F.col("shingles").alias("held"), F.explode("items").alias("item_id"))
             .join(items, "item_id"))
    share = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    return (pairs.select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= containment - 1e-9)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
