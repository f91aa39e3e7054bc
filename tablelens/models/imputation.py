"""Filling a missing category with a decision tree trained on the rows where it is known."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import Imputer, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import UNKNOWN
from .classifiers import SEED, category_slots, in_even_parts, numeric_cleaner


def impute_category_by_tree(df: DataFrame, target: str, features: Sequence[str], keep: Sequence[str],
                            sentinel: str = UNKNOWN, max_depth: int = 8) -> DataFrame:
    """(keep..., target, imputed, <target>_filled): known values kept, missing ones predicted.

    A value is missing when NULL or exactly the sentinel.  The tree's classes are the
    stored known values, so every filled value is one of them.
    """
    types = dict(df.dtypes)
    numeric = [c for c in features if types[c] != "string"]
    categorical = [c for c in features if types[c] == "string"]
    missing = F.col(target).isNull() | (F.col(target) == sentinel)
    known = in_even_parts(df.where(~missing).select(*dict.fromkeys([*keep, *features, target])), keep or features).persist()
    slots = category_slots(known, categorical)
    stages = [
        numeric_cleaner(numeric),
        Imputer(inputCols=[f"{c}__num" for c in numeric], outputCols=[f"{c}__imp" for c in numeric],
                strategy="median"),
        StringIndexer(inputCols=list(categorical), outputCols=[f"{c}__idx" for c in categorical],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        StringIndexer(inputCol=target, outputCol="_label", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=[f"{c}__imp" for c in numeric] + [f"{c}__idx" for c in categorical],
                        outputCol="features", handleInvalid="keep"),
        DecisionTreeClassifier(labelCol="_label", featuresCol="features", maxDepth=max_depth,
                               maxBins=max(32, slots), seed=SEED),
    ]
    model = Pipeline(stages=stages).fit(known)
    known.unpersist()
    labels = model.stages[3].labels
    # every fitted stage but the label indexer, so rows with a missing target are scored too
    scored = df
    for i, stage in enumerate(model.stages):
        if i != 3:
            scored = stage.transform(scored)
    scored = IndexToString(inputCol="prediction", outputCol="_predicted", labels=labels).transform(scored)
    return scored.select(*keep, target, missing.alias("imputed"),
                         F.when(missing, F.col("_predicted")).otherwise(F.col(target)).alias(f"{target}_filled"))
