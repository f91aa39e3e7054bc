"""A stored table with one row per key, kept up to date by upserts that rewrite only what they touch.

Rows lie in buckets by a hash of their key.  An upsert merges its rows into the buckets that they
fall into, writes those buckets to a new folder and then makes a new list of bucket folders the
current one.  Readers see the table before or after an upsert, and a run that stops half-way
changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .store import commit_version, current_version, new_version

BUCKET = "key_bucket"


class KeyedStore:
    """The table at ``root``; ``latest`` picks one row per key from old and new rows together.

    ``latest`` must be a total order over rows: then batches of any size, in any order of
    arrival and also repeated ones, lead to the same table.  ``buckets`` counts when the table is
    begun, later the stored number does.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str,
                 latest: Callable[[DataFrame], DataFrame], buckets: int = 64):
        self.spark, self.root, self.schema, self.key, self.latest, self.buckets = spark, root, schema, key, latest, buckets

    def _folders(self) -> dict[int, str]:
        """The folder of each bucket of the current table, at most one per bucket."""
        version = current_version(self.spark, self.root)
        if version is None:
            return {}
        rows = self.spark.read.parquet(f"{version}/buckets").collect()
        self.buckets = rows[0].buckets if rows else self.buckets
        return {row.bucket: row.folder for row in rows}

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._rows(sorted(self._folders().values()))

    def _touched(self, rows: DataFrame, bucket: Column) -> set[int]:
        """The buckets that ``rows`` fall into.

        The first rows of a large batch nearly always show that these are all buckets.  Only if
        they don't, the keys of all rows are read.
        """
        found, few = rows.select(bucket), 16 * self.buckets
        first = found.take(few)
        touched = {row[0] for row in first}
        if len(first) < few or len(touched) == self.buckets:
            return touched
        return {row[0] for row in found.distinct().collect()}

    def upsert(self, rows: DataFrame) -> None:
        """Merge ``rows`` into the table; rows without a key are left out."""
        folders = self._folders()
        bucket = F.pmod(F.hash(self.key), F.lit(self.buckets)).cast("int")
        rows = rows.select(*self.schema.fieldNames()).where(F.col(self.key).isNotNull())
        touched = self._touched(rows, bucket)
        if not touched:
            return
        stored = self._rows([folders[b] for b in touched if b in folders])
        version = new_version(self.root)
        # Spark deals rows by the same hash: each task gets one bucket, and ``latest`` needs no shuffle of its own
        dealt = stored.unionByName(rows).repartition(self.buckets, self.key)
        self.latest(dealt).withColumn(BUCKET, bucket).write.partitionBy(BUCKET).parquet(f"{version}/rows")
        folders |= {b: f"{version}/rows/{BUCKET}={b}" for b in touched}
        listed = [(b, self.buckets, folder) for b, folder in folders.items()]
        self.spark.createDataFrame(listed, "bucket int, buckets int, folder string").coalesce(1).write.parquet(f"{version}/buckets")
        commit_version(self.spark, self.root, version)
