"""Published tables and saved models, kept as versions below the shared workspace.

Every version gets a folder of its own that is never written again, so a frame that was
handed out stays readable whatever is published later.  One small record per version,
appended when the version is complete, names its folder and the data folder it was made
from; readers take the newest record.  A run that stops half-way leaves no record, and
the version before it stays the current one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import workspace

RECORD = "folder string, written bigint, source string"


def new_version(root: str) -> str:
    """A folder for the next version of what lives at ``root``."""
    return f"{root}/{uuid.uuid4().hex}"


def commit_version(spark: SparkSession, root: str, folder: str, source: str | None = None) -> None:
    """Make the complete ``folder`` the current version of ``root``, as made from the data folder ``source``."""
    record = [(folder.rsplit("/", 1)[-1], time.time_ns(), source.rstrip("/") if source else None)]
    spark.createDataFrame(record, RECORD).coalesce(1).write.mode("append").json(f"{root}/versions")


def current_version(spark: SparkSession, root: str, source: str | None = None) -> str | None:
    """The folder of the newest version (of those made from ``source``, if given); None without any."""
    try:
        records = spark.read.schema(RECORD).json(f"{root}/versions")
    except AnalysisException:  # nothing was ever committed
        return None
    if source:
        records = records.where(F.col("source") == source.rstrip("/"))
    newest = records.agg(F.max_by("folder", F.struct("written", "folder"))).first()[0]
    return f"{root}/{newest}" if newest else None


def publish(df: DataFrame, name: str, partitions: int | None = None, partition_by: list[str] | None = None,
            source: str | None = None) -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return it read back.

    ``source`` is the data folder that the table was made from.  ``partition_by`` writes one
    folder per value (``<column>=<value>``), so readers of one value prune the others.
    """
    spark, root = df.sparkSession, workspace(df.sparkSession, "tables", name)
    folder = new_version(root)
    writer = (df.repartition(partitions) if partitions else df).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    commit_version(spark, root, folder, source)
    return spark.read.schema(_read_schema(df, partition_by)).parquet(folder)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder and read back: its lineage is cut and Spark knows its size for later joins."""
    folder = new_version(workspace(df.sparkSession, "intermediate"))
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _read_schema(df: DataFrame, partition_by: list[str] | None):
    """The written columns in the order in which Parquet folders return them, so no file is opened to learn them."""
    last = partition_by or []
    return df.select(*[c for c in df.columns if c not in last], *last).schema


def read_published(spark: SparkSession, name: str, source: str | None = None) -> DataFrame:
    """The current version of table ``name``, made from the data folder ``source`` if that is given."""
    folder = current_version(spark, workspace(spark, "tables", name), source)
    if folder is None:
        raise KeyError(f"no published table named {name!r}")
    return spark.read.parquet(folder)
