"""Model laws on the smallest tables: beat the majority class, probabilities, reload, odd values."""

import dataclasses
import math
import os

import pandas as pd
import pytest
from tablelens.plans import contact_rows, modelling


@pytest.fixture(scope="module")
def split(spark, small_dir):
    return modelling.split_tables(spark, small_dir)


def check_scores(scored, n_test):
    assert len(scored) == n_test
    assert all(r.predicted_value in ("yes", "no") and 0.5 <= r.probability <= 1.0 for r in scored)


@pytest.mark.parametrize("name", ["tree_model", "glm_model", "svm_model", "forest_model"])
def test_pipeline_models_beat_the_majority_class(spark, medium_dir, name):
    train, test = modelling.split_tables(spark, medium_dir)
    modelling.train_named_model(spark, medium_dir, name, train)
    scored = modelling.score_test(spark, name, test).collect()
    check_scores(scored, test.count())
    majority = max(sum(r.actual_value == v for r in scored) for v in ("yes", "no")) / len(scored)
    accuracy = sum(r.actual_value == r.predicted_value for r in scored) / len(scored)
    assert accuracy >= majority
    again = {r.contact_id: (r.predicted_value, r.probability) for r in
             modelling.score_test(spark, name.upper(), test).collect()}
    assert all(again[r.contact_id][0] == r.predicted_value and
               math.isclose(again[r.contact_id][1], r.probability, rel_tol=1e-9) for r in scored)


def test_naive_bayes_scores_and_reloads(spark, small_dir, split):
    train, test = split
    modelling.train_named_model(spark, small_dir, "bayes_model", train)
    first = {r.contact_id: (r.predicted_value, r.probability)
             for r in modelling.score_test(spark, "bayes_model", test).collect()}
    assert len(first) == test.count()
    assert all(v in ("yes", "no") and 0.5 <= p <= 1.0 for v, p in first.values())
    again = {r.contact_id: (r.predicted_value, r.probability)
             for r in modelling.score_test(spark, "Bayes_Model", test).collect()}
    assert again == first


@pytest.mark.parametrize("name", ["tree_model", "forest_model"])
def test_trees_rank_contacts(spark, medium_dir, name):
    train, test = modelling.split_tables(spark, medium_dir)
    modelling.train_named_model(spark, medium_dir, name, train)
    scored = modelling.score_test(spark, name, test).toPandas()
    chance = scored.probability.where(scored.predicted_value == "yes", 1 - scored.probability)
    ranks, positive = chance.rank(), scored.actual_value == "yes"
    n = positive.sum()
    auc = (ranks[positive].sum() - n * (n + 1) / 2) / (n * (len(scored) - n))
    assert chance.nunique() > 2 and auc > 0.65


def test_attributes_and_view_of_a_saved_model(spark, small_dir, split):
    train, test = split
    modelling.train_named_model(spark, small_dir, "glm_model", train)
    attributes = modelling.saved_model_attributes(spark, " GLM_Model").collect()
    assert len(attributes) == 21
    assert [r.attribute_name for r in attributes if r.target == "YES"] == ["y"]
    assert {r.attribute_name: r.attribute_type for r in attributes}["job"] == "CATEGORICAL"
    assert sorted(attributes) == sorted(modelling.model_attributes(spark, small_dir).collect())

    modelling.create_scoring_view(test, "GLM_MODEL", "glm_scores")
    seen = {(r.contact_id, r.predicted_value) for r in spark.sql("select * from glm_scores").collect()}
    assert seen == {(r.contact_id, r.predicted_value) for r in modelling.score_test(spark, "glm_model", test).collect()}


def test_pending_contacts_need_a_saved_model(spark, small_dir):
    for use in (lambda: modelling.saved_model_attributes(spark, "never_saved"),
                lambda: modelling.score_pending(spark, small_dir, "never_saved")):
        with pytest.raises(KeyError):
            use()


def test_pending_contacts_are_all_scored(spark, small_dir):
    scored = modelling.score_pending_contacts(spark, small_dir).collect()
    pending = contact_rows.current_contacts(contact_rows.contacts(spark, small_dir)).where("y is null")
    assert sorted(r.contact_id for r in scored) == sorted(r.contact_id for r in pending.collect())
    assert all(r.model_name == "glm_model" and r.predicted_value in ("yes", "no") and 0.5 <= r.probability <= 1
               for r in scored)


# Settings made up for the test: one model per problem, with what the check says and whether it can be trained.
SETTINGS_CASES = [
    ("fine", [("algo_name", "algo_naive_bayes"), ("prep_auto", "prep_auto_on")], [], True),
    ("two_preps", [("algo_name", "algo_naive_bayes"), ("prep_auto", "prep_auto_on"), ("prep_auto", "prep_auto_off")],
     ["conflicting_values"], True),
    ("odd_name", [("algo_name", "algo_naive_bayes"), ("depth", "3")], ["unknown_setting"], True),
    ("no_value", [("algo_name", "algo_naive_bayes"), ("prep_auto", None)], ["null_value"], True),
    ("odd_prep", [("algo_name", "algo_naive_bayes"), ("prep_auto", "maybe")], ["unknown_value"], True),
    ("two_algorithms", [("algo_name", "algo_naive_bayes"), ("algo_name", "algo_random_forests")], ["conflicting_values"], False),
    ("odd_algorithm", [("algo_name", "algo_guess")], ["unknown_algorithm"], False),
    ("no_algorithm", [("prep_auto", "prep_auto_off")], ["missing_algorithm"], False),
]


def test_models_and_tables_of_two_data_folders_stay_apart(spark, small_dir, odd_dir):
    train, test = modelling.split_tables(spark, small_dir)
    before = sorted(r.contact_id for r in test.collect())
    modelling.train_named_model(spark, small_dir, "bayes_model", train)
    scores = {r.contact_id: r.probability for r in modelling.score_test(spark, "bayes_model", test, small_dir).collect()}
    other, _ = modelling.split_tables(spark, odd_dir)
    modelling.train_named_model(spark, odd_dir, "bayes_model", other)
    assert sorted(r.contact_id for r in test.collect()) == before  # the earlier frame still reads its own files
    assert {r.contact_id: r.probability for r in modelling.score_test(spark, "bayes_model", test, small_dir).collect()} == scores
    assert {r.contact_id: r.probability for r in modelling.score_test(spark, "bayes_model", test).collect()} != scores
