"""Named models stored below the shared workspace, looked up case-insensitively.

Each saved version of a model is a folder with the fitted model and a small metadata
record: algorithm, settings, features, target and the training schema.  A name can have
versions from several data folders; with ``source`` only those trained on that one count.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ..session import workspace
from ..sources.store import commit_version, current_version, new_version


def model_key(name: str) -> str:
    return name.strip().lower()


def _root(spark: SparkSession, name: str) -> str:
    return workspace(spark, "models", model_key(name))


def model_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    path = current_version(spark, _root(spark, name), source)
    if path is None:
        raise KeyError(f"no saved model named {model_key(name)!r}")
    return path


def load_meta(spark: SparkSession, name: str, source: str | None = None) -> dict:
    return _read_meta(spark, model_path(spark, name, source))


def _read_meta(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.schema("meta string").json(f"{path}/meta").first()["meta"])
