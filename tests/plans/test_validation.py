from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier

from holdfast.operators.learning.boosting import BoostSettings, TrainingRows
from holdfast.plans.modelling.churn import (
    balanced_rows,
    evaluate_holdout,
    validate_churn,
)
from holdfast.plans.modelling.revenue import validate_revenue
from holdfast.plans.modelling.splits import Examples

SETTINGS = BoostSettings(max_trees=2, max_depth=2, learning_rate=0.5)


@pytest.fixture(scope="module")
def examples(spark) -> Examples:
    accounts = spark.range(100).selectExpr(
        "id AS customer_id", "int(id % 2) AS churn", "id % 2 + 3 * sin(id) AS x"
    )
    return Examples.of(accounts, "churn", ["x"])


def test_cross_validation_scores_each_training_account_once(examples, rows_scored):
    scored = rows_scored(SETTINGS)
    (folds,) = validate_churn(examples, [SETTINGS], 2)
    assert (
        scored.value
        == sum(fold.validation_retained + fold.validation_churned for fold in folds)
        == 80
    )


def test_a_model_that_is_not_kept_scores_its_holdout_once(examples, rows_scored):
    model = balanced_rows(examples.training, examples.features).fit(
        GBTClassifier, SETTINGS
    )
    scored = rows_scored(SETTINGS)
    assert evaluate_holdout(model, examples)["holdout_rows"] == scored.value == 20


@pytest.mark.parametrize(
    "validate",
    [validate_churn, validate_revenue],
    ids=lambda validate: validate.__name__,
)
def test_a_fit_that_ends_early_serves_every_limit_that_it_stays_within(
    examples, validate, monkeypatch
):
    candidates = [replace(SETTINGS, max_trees=limit) for limit in (30, 1, 60)] + [
        replace(SETTINGS, max_depth=1)
    ]
    alone = [
        validate(examples, [settings], 2, stop_early=True)[0] for settings in candidates
    ]
    fitted, fit = [], TrainingRows.fit

    def fit_and_note(rows, learner, settings):
        fitted.append(settings.max_trees)
        return fit(rows, learner, settings)

    monkeypatch.setattr(TrainingRows, "fit", fit_and_note)
    assert validate(examples, candidates, 2, stop_early=True) == alone
    assert sorted(fitted) == [1, 1, 2, 2, 60, 60]
