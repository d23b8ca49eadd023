"""Test the rule ensemble quality classifier. The low-quality texts are synthetic."""

import re
from functools import partial

import numpy as np
import pytest

from hydroprofile.llm import jobs
from hydroprofile.llm.quality_classifier import (
    RuleEnsemble,
    TrainingConfig,
    fit_rule_ensemble,
    lasso_logistic,
)
from hydroprofile.llm.trees import Condition
from hydroprofile.runtime import small_table
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpus import documents, generate_text, with_clashing_columns

LABELS_SCHEMA = "doc_id long, quality int"
LONG_LOW_CAPS_RULE = (
    Condition("words", True, 2.5),
    Condition("capital_share", False, 0.5),
)
MANUAL_ENSEMBLE = RuleEnsemble(-2.0, ((LONG_LOW_CAPS_RULE, 3.0),))


def test_held_out_documents_are_classified_correctly(spark, larger_dir):
    scores = jobs.quality_scores(spark, larger_dir).toPandas()
    labelled = scores.merge(
        spark.read.parquet(f"{larger_dir}/labels.parquet").toPandas()
    )
    held_out = labelled[labelled.held_out]
    assert (held_out.predicted == held_out.quality).mean() > 0.97
    assert (held_out.predicted[held_out.quality == 0] == 0).mean() > 0.85
    assert scores.doc_id.is_unique and scores.score.between(0, 1).all()


def test_lasso_meets_optimality_conditions_and_drops_uninformative_rules():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 12)) < 0.4
    labels = (
        rng.random(4000) < 1 / (1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1]))
    ) * 1.0
    intercept, weights = lasso_logistic(features, labels, penalty=0.02)
    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - labels
    gradient = residuals @ features / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, -0.02, 0.02], abs=1e-6
    )
    assert np.abs(gradient[2:]).max() <= 0.02


def test_scoring_handles_edge_case_rows_and_preserves_other_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "A B C"),
        (None, "a b c"),
        (5, generate_text(5, 50_000)),
        (2, ""),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "words", "n_words", "row", "score"
    )
    low = pytest.approx(1 / (1 + np.e**2))
    high = pytest.approx(1 / (1 + np.e**-1))
    scored_df = MANUAL_ENSEMBLE.score(docs_df)
    assert collect_rows(scored_df.select("score", "predicted")) == [
        *[(low, 0)] * 3,
        *[(high, 1)] * 2,
        (low, 0),
    ]
    assert collect_rows(scored_df.drop("score", "predicted")) == collect_rows(
        docs_df.drop("score")
    )
    assert collect_rows(MANUAL_ENSEMBLE.accepted(docs_df)) == collect_rows(docs_df)[3:5]


def test_score_at_threshold_is_accepted(spark):
    assert (
        RuleEnsemble(0.0).accepted(documents(spark, [(1, "a")]), threshold=0.5).count()
        == 1
    )


def test_training_ignores_partitioning_duplicates_and_invalid_labels(spark):
    rows = [
        (n, generate_text(n, 80).upper() if n % 3 == 0 else generate_text(n, 80))
        for n in range(60)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(60)]
    fit = partial(fit_rule_ensemble, training=TrainingConfig(trees=8))
    baseline = fit(documents(spark, rows), small_table(spark, labels, LABELS_SCHEMA))
    dirty_docs_df = documents(
        spark, [*rows, *rows[:9], (None, "x"), (70, "y"), (71, "z")]
    )
    dirty_labels_df = small_table(
        spark, [*labels, (None, 1), (70, None), (71, 5), (99, 0)], LABELS_SCHEMA
    )
    assert baseline.rules and baseline == fit(
        dirty_docs_df.repartition(3), dirty_labels_df
    )


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(1, 1)], 0.7, 1), ([(1, 0)], 0, 0.3)]
)
def test_too_few_labels_produce_constant_model(spark, labels, low, high):
    docs_df = documents(spark, [(1, "a b")])
    model = fit_rule_ensemble(
        docs_df,
        small_table(spark, labels, LABELS_SCHEMA),
        training=TrainingConfig(trees=2),
    )
    assert low <= model.score(docs_df).first().score <= high
    assert model.score(documents(spark, [])).count() == 0


def test_reloaded_model_scores_without_python_udfs_or_shuffle(
    spark, sample_dir, tmp_path
):
    MANUAL_ENSEMBLE.save(spark, f"{tmp_path}/model.json")
    loaded = RuleEnsemble.load(spark, f"{tmp_path}/model.json")
    assert loaded == MANUAL_ENSEMBLE
    plan = get_physical_plan(
        loaded.accepted(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Exchange", plan)
