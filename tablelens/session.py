"""Session settings and the shared folder that jobs write to.

Jobs that persist tables, models or checkpoints write below the folder named by
``spark.checkpoint.dir``.  On a cluster that setting points at shared storage
(HDFS, S3, ...), so written tables and checkpoints survive the loss of any
executor.  On a cluster the library never invents a machine-local folder: when the setting
is missing it raises and the caller decides where the shared folder is.
"""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.sql import DataFrame, SparkSession

ROOT_NAME = "tablelens"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured for this session (``spark.checkpoint.dir``).

    A local-mode session without the setting (a laptop or a test run) gets a fresh
    scratch folder; any other session must name shared storage explicitly.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    active = sc.getCheckpointDir()
    if active:
        return active.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):  # one process, so any folder is shared
        scratch = tempfile.mkdtemp(prefix="tablelens-")
        sc.setCheckpointDir(scratch)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: configure a shared folder for checkpoints and job output"
    )


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``workspace(spark, 'tables', 'contacts')``."""
    return posixpath.join(shared_dir(spark), ROOT_NAME, *parts)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(master: str = "local[*]", checkpoint_dir: str | None = None,
                  shuffle: int = 8, app_name: str = "tablelens") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI.

    Used by the command line and by tests; on a cluster the session comes from
    ``spark-submit`` and only ``spark.checkpoint.dir`` must point at shared storage.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, with its lineage cut.

    Used where a plan is read by several branches and must not be recomputed
    differently (sampled range boundaries), and to keep lineage short in loops.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
