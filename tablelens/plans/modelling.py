"""Training, scoring and evaluating the contact classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import classifiers, evaluation, naive_bayes, registry, settings
from ..sources.store import publish, stored
from ..sources.tables import CONTACT_INPUTS, CONTACT_TARGET, read_table
from . import contact_rows

CASE_ID = "contact_id"
POSITIVE, NEGATIVE = "yes", "no"

# The five named models and the algorithm each is meant to be.
MODELS = {
    "tree_model": classifiers.TREE,
    "bayes_model": classifiers.BAYES,
    "glm_model": classifiers.GLM,
    "svm_model": classifiers.SVM,
    "forest_model": classifiers.FOREST,
}


def feature_columns(schema) -> tuple[list[str], list[str]]:
    """The model inputs split into numeric and categorical columns by their type."""
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    numeric = [c for c in CONTACT_INPUTS if types.get(c, "string") != "string"]
    categorical = [c for c in CONTACT_INPUTS if types.get(c) == "string"]
    return numeric, categorical


def model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_settings")


def model_settings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the settings of each model and resolve its algorithm and preparation flag."""
    return settings.check_settings(model_settings(spark, data_dir))


def model_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attributes a contact classifier is trained on: the twenty inputs and the target."""
    numeric, _ = feature_columns(read_table(spark, data_dir, "bank_contacts").schema)
    return _attributes(spark, CONTACT_INPUTS, numeric, CONTACT_TARGET)


def saved_model_attributes(spark: SparkSession, model_name: str, source: str | None = None) -> DataFrame:
    """The attributes that the saved model ``model_name`` was trained on; KeyError if it was never saved."""
    meta = registry.load_meta(spark, model_name, source)
    inputs = [name for name, _ in meta["training_schema"] if name in meta["numeric"] + meta["categorical"]]
    return _attributes(spark, inputs, meta["numeric"], meta["target"])


def _attributes(spark: SparkSession, inputs: list[str], numeric: list[str], target: str) -> DataFrame:
    rows = [(c.lower(), "NUMERICAL" if c in numeric else "CATEGORICAL", "ACTIVE", "YES" if c == target else "NO")
            for c in [*inputs, target]]
    return spark.createDataFrame(rows, "attribute_name string, attribute_type string, usage_type string, "
                                       "target string")


def split_tables(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Publish the training / test split (of the ``current`` contacts, if at hand) and return both tables."""
    split = contact_rows.published_split(spark, data_dir, current)
    return tuple(split.where(F.col("split") == side).drop("split") for side in ("train", "test"))


def usable_settings(spark: SparkSession, data_dir: str, name: str) -> dict:
    """The settings of model ``name``; an error unless they choose the algorithm it is meant to be."""
    expected = MODELS[registry.model_key(name)]
    checked = settings.resolve(model_settings(spark, data_dir), name)
    if checked["algorithm"] != expected:
        raise ValueError(f"model {name!r} is set to {checked['algorithm']!r}, not {expected!r}")
    return checked


def train_named_model(spark: SparkSession, data_dir: str, name: str, train: DataFrame) -> dict:
    """Fit model ``name`` with its settings on ``train`` and save it under that name."""
    return fit_and_save(name, usable_settings(spark, data_dir, name), train, data_dir)


def fit_and_save(name: str, checked: dict, train: DataFrame, source: str, inputs: Sequence[str] = CONTACT_INPUTS,
                 case_id: str = CASE_ID) -> dict:
    """Fit the algorithm of the ``checked`` settings on the labelled rows of ``train`` and save it as ``name``."""
    (meta,) = fit_and_save_all({name: checked}, train, source, inputs, case_id).values()
    return meta


def fit_and_save_all(models: Mapping[str, dict], train: DataFrame, source: str, inputs: Sequence[str] = CONTACT_INPUTS,
                     case_id: str = CASE_ID) -> dict[str, dict]:
    """Fit and save a model per name with its ``checked`` settings, all on the labelled rows of ``train``.

    What the models have in common, the preparation of the inputs, is done once.
    """
    numeric, categorical = ([c for c in columns if c in inputs] for columns in feature_columns(train.schema))
    needed = [c for c in train.columns if c in {case_id, CONTACT_TARGET, *numeric, *categorical}]
    labelled = train.where(F.col(CONTACT_TARGET).isin(POSITIVE, NEGATIVE)).select(
        *needed, (F.col(CONTACT_TARGET) == POSITIVE).cast("double").alias("label"))
    rows, saved = classifiers.TrainingRows(labelled, numeric, categorical, case_id), {}
    try:
        # models of one kind after each other, as they share their vectors
        for name, checked in sorted(models.items(), key=lambda model: model[1]["algorithm"] in classifiers.LINEAR):
            algorithm, prep_auto = checked["algorithm"], bool(checked["prep_auto"])
            if algorithm == classifiers.BAYES:
                model = naive_bayes.fit(labelled, numeric, categorical, CONTACT_TARGET)
            else:
                model = classifiers.fit(rows, algorithm, prep_auto)
            saved[name] = {
                "algorithm": algorithm, "prep_auto": prep_auto, "problems": checked["problems"],
                "case_id": case_id, "target": CONTACT_TARGET, "positive": POSITIVE, "negative": NEGATIVE,
                "numeric": numeric, "categorical": categorical,
                "training_schema": [[f.name, f.dataType.simpleString()] for f in train.schema.fields],
            }
            registry.save(train.sparkSession, name, saved[name], model, source=source)
    finally:
        rows.release()
    return saved


def score_test(spark: SparkSession, name: str, test: DataFrame, data_dir: str | None = None) -> DataFrame:
    """Score the test contacts with the saved model ``name`` (reloaded by name), trained on ``data_dir`` if given."""
    model = registry.SavedModel(spark, name, source=data_dir)
    scored = model.score(test, keep=[CASE_ID, CONTACT_TARGET])
    return scored.select(CASE_ID, F.col(CONTACT_TARGET).alias("actual_value"), "predicted_value", "probability")


def train_and_score(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    train, test = split_tables(spark, data_dir)
    train_named_model(spark, data_dir, name, train)
    return publish(score_test(spark, name, test, data_dir), f"test_scores_{registry.model_key(name)}", source=data_dir)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train tree_model on the training contacts and score the test contacts."""
    return train_and_score(spark, data_dir, "tree_model")


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train bayes_model on the training contacts and score the test contacts."""
    return train_and_score(spark, data_dir, "bayes_model")


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train glm_model on the training contacts and score the test contacts."""
    return train_and_score(spark, data_dir, "glm_model")


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train svm_model on the training contacts and score the test contacts."""
    return train_and_score(spark, data_dir, "svm_model")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train forest_model on the training contacts and score the test contacts."""
    return train_and_score(spark, data_dir, "forest_model")


def create_scoring_view(contacts: DataFrame, model_name: str, view_name: str) -> DataFrame:
    """Name a view that scores ``contacts`` with the saved model ``model_name`` whenever it is queried.

    The view reads the files that ``contacts`` had when it was made; ``spark.catalog.refreshTable``
    adds later ones.  :func:`model_reports.create_live_view` needs no refresh.
    """
    scored = registry.SavedModel(contacts.sparkSession, model_name).score(contacts, keep=[CASE_ID])
    scored.createOrReplaceTempView(view_name)
    return contacts.sparkSession.table(view_name)


def score_pending(spark: SparkSession, data_dir: str, model_name: str, current: DataFrame | None = None) -> DataFrame:
    """Score current contacts whose outcome is pending with the model ``model_name`` trained on ``data_dir``.

    A model that was never saved is a KeyError.  ``current`` holds the current contacts, if at hand.
    """
    model = registry.SavedModel(spark, model_name, source=data_dir)
    if current is None:
        current = contact_rows.current_contacts(contact_rows.contacts(spark, data_dir))
    pending = current.where(F.col(CONTACT_TARGET).isNull())
    scored = model.score(pending, keep=[CASE_ID])
    out = scored.select(CASE_ID, F.lit(model.name).alias("model_name"), "predicted_value", "probability")
    return publish(out, f"pending_scores_{model.name}", source=data_dir)


def score_pending_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train glm_model on the contacts of ``data_dir`` and score those whose outcome is pending."""
    current = stored(contact_rows.current_contacts(contact_rows.contacts(spark, data_dir)))
    train, _ = split_tables(spark, data_dir, current)
    train_named_model(spark, data_dir, "glm_model", train)
    return score_pending(spark, data_dir, "glm_model", current)


def scored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "contact_scores")
    contacts = read_table(spark, data_dir, "bank_contacts").select(CASE_ID, CONTACT_TARGET, "loaded_ts")
    return evaluation.matched_cases(scores, contacts, CASE_ID, CONTACT_TARGET, "loaded_ts")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted outcome counts per scoring model, written as one table per model."""
    matrix = evaluation.confusion_matrix(scored_cases(spark, data_dir))
    return publish(matrix, "confusion_matrix", partition_by=["model_name"], source=data_dir).select(*matrix.columns)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each scoring model's matched contacts predicted correctly, to four places."""
    matrix = evaluation.confusion_matrix(scored_cases(spark, data_dir))
    return evaluation.accuracy(matrix)


def compare_five_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all five classifiers on one split and compare accuracy on the same test contacts."""
    checked = {name: usable_settings(spark, data_dir, name) for name in MODELS}
    train, test = split_tables(spark, data_dir)
    n_test = test.count()
    majority = test.groupBy(CONTACT_TARGET).count().agg(F.max("count")).first()[0] or 0
    fit_and_save_all(checked, train, data_dir)
    matrices = []
    for name in MODELS:
        scored = score_test(spark, name, test, data_dir)
        matrices.append(scored.groupBy(F.lit(name).alias("model_name"), "actual_value", "predicted_value").agg(
            F.count(F.lit(1)).cast("bigint").alias("n")))
    matrix = matrices[0]
    for m in matrices[1:]:
        matrix = matrix.unionByName(m)
    matrix = publish(matrix, "model_confusion_matrix", partition_by=["model_name"], source=data_dir)
    algo = spark.createDataFrame([(k, checked[k]["algorithm"]) for k in MODELS], "model_name string, algorithm string")
    correct = matrix.groupBy("model_name").agg(
        F.coalesce(F.sum(F.when(F.col("actual_value") == F.col("predicted_value"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("n_correct"))
    table = algo.join(correct, "model_name", "left").select(
        "model_name", "algorithm", F.lit(n_test).cast("bigint").alias("n_test"),
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
        F.round(F.try_divide(F.coalesce("n_correct", F.lit(0)).cast("double"), F.lit(n_test)), 4).alias("accuracy"),
        F.try_divide(F.lit(float(majority)), F.lit(n_test)).alias("majority_share"))
    return publish(table, "model_comparison", partitions=1, source=data_dir)


def contact_impute_by_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing education with a decision tree trained on contacts whose education is known."""
    from ..models.imputation import impute_category_by_tree

    df = read_table(spark, data_dir, "bank_contacts")
    return impute_category_by_tree(
        df, "education", ["age", "job", "marital", "credit_default", "housing", "loan"],
        keep=["contact_id", "loaded_ts"])
