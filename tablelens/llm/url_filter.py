"""Host and path rules for page addresses, screened by a blocked Bloom filter.

Listed addresses are canonical (host, path) pairs.  A page's address is expanded to the pairs
that could be listed for it: its host and every parent domain, each with the prefixes of its
path.  A blocked Bloom filter (one 64-bit block per key, a few bits in it) lets through all
listed pairs and few others, and an exact join on host and path removes those.  Only
DataFrame functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# Keys per 64-bit block and bits per key: about 2 in 100 unlisted keys pass.
KEYS_PER_BLOCK = 8
BITS_PER_KEY = 4
# A filter of at most this many blocks (8 MB of bits) is broadcast; a larger one is joined.
BROADCAST_BLOCKS = 1 << 20

# Sections of the sites that this job admits or rejects.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(key, F.lit(blocks))


def _bits(key: Column) -> Column:
    """The key's bits within its block."""
    spread = F.xxhash64(key, F.lit("bits"))
    bits = F.lit(0).cast("long")
    for n in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(spread, 6 * n).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct (host, path), with its verdict; no row if none fits.

    A rule fits its host and all subdomains if the path starts with the rule's path.  ``rules``
    has host, path and verdict; of repeated rules that disagree the verdict first in order wins.
    """
    keys = rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict")).where("host <> ''")
    keys = keys.withColumn("key", F.xxhash64("host", "path"))
    # Distinct path lengths: never more than the longest listed path has characters.
    n, lengths = keys.agg(F.count("*"), F.collect_set(F.length("path"))).first()
    blocks = max(1, -(-n // KEYS_PER_BLOCK))
    bloom = (keys.groupBy(_block(F.col("key"), blocks).alias("block"))
             .agg(F.bit_or(_bits(F.col("key"))).alias("filled")))

    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    prefixes = F.array(*[F.lit(size) for size in sorted(lengths)]).cast("array<int>")
    possible = (addresses.select("host", "path").distinct()
                .withColumn("rule_host", F.explode(parents))
                .withColumn("size", F.explode(F.filter(prefixes, lambda size: size <= F.length("path"))))
                .withColumn("rule_path", F.substring("path", F.lit(1), F.col("size")))
                .withColumn("key", F.xxhash64("rule_host", "rule_path"))
                .withColumn("block", _block(F.col("key"), blocks)))
    hits = possible.join(F.broadcast(bloom) if blocks <= BROADCAST_BLOCKS else bloom, "block").where(
        F.col("filled").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")))
    listed = keys.select("key", F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    exact = hits.join(listed, ["key", "rule_host", "rule_path"])
    rule = F.concat("rule_host", "rule_path")
    return (exact.groupBy("host", "path")
            .agg(F.max(F.struct(F.length(rule).alias("size"), rule.alias("rule"), "verdict")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, the longest fitting rule and the verdict.

    A page whose address no rule fits, or whose url is null or has no ``://``, gets no rule and
    the verdict ``unlisted``.  Repeated pages stay repeated.
    """
    addresses = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return (addresses.join(match_rules(addresses, rules), ["host", "path"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(unlisted)).alias("verdict")))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every crawled page by the site rules."""
    listed = F.array(*[F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict"))
                       for host, path, verdict in SITE_RULES])
    rules = spark.range(1).select(F.inline(listed))
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
