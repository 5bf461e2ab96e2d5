"""Tests for the trained models and their downstream outputs."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from holdfast.plans.modelling.churn import (
    CHURN_MODEL,
    CHURN_SETTINGS,
    churn_cross_validation,
    leakage_ablation,
    train_churn_classifier,
)
from holdfast.plans.modelling.revenue import REVENUE_MODEL, train_revenue_regressor
from holdfast.plans.modelling.search import (
    churn_parameter_search,
    read_best_settings,
    revenue_parameter_search,
)
from holdfast.plans.modelling.training import headline_metrics, tuned_metrics
from holdfast.plans.preparation.modelling_table import (
    get_prepared_workspace,
    read_modelling_table,
)
from holdfast.sources.schemas import SCORE_REQUESTS
from tests.support.results import to_sorted_pandas


@pytest.fixture(scope="module")
def table(spark, sample_dir):
    return read_modelling_table(get_prepared_workspace(spark, sample_dir))


def read_json_lines(folder) -> list[dict]:
    files = Path(folder.path.removeprefix("file:")).glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_selects_revenue_model_with_lowest_rmse(trained):
    metrics = trained.read_document("model_metrics")["revenue_regression"]
    scores = to_sorted_pandas((trained / REVENUE_MODEL).read_table("scores"))
    holdout = scores.query("split == 'test'")
    assert len(holdout) == np.ceil(len(scores) / 5)
    assert metrics["rmse"] == pytest.approx(
        np.sqrt(np.mean(holdout["residual_usd"] ** 2))
    )
    assert metrics["rmse"] == min(
        candidate["rmse"] for candidate in metrics["all_candidates"].values()
    )
    assert metrics["r2"] == pytest.approx(
        1 - metrics["rmse"] ** 2 / holdout["actual_usd"].var(ddof=0)
    )
    assert min(metrics["r2"], metrics["cv_r2_mean"]) >= 0.6


def test_report_includes_headline_metrics_and_cross_checks(trained):
    assert to_sorted_pandas(headline_metrics(trained))["value"].count() == 16
    segmentation = trained.read_document("model_metrics")["segmentation"]
    assert (
        segmentation["cross_checks"]["hierarchical"]["k"] == segmentation["selected_k"]
    )
    assert len(segmentation["cross_checks"]["density"]) == 6


@pytest.mark.parametrize(
    ("model", "search", "floor"),
    [
        ("churn_classification", "churn_search", 0.7),
        ("revenue_regression", "revenue_search", 0.6),
    ],
)
def test_search_evaluates_twenty_candidates_and_final_model_reaches_max_trees(
    trained, model, search, floor
):
    candidates = to_sorted_pandas((trained / search).read_table("candidates"))
    assert (
        candidates["candidate_no"].tolist() == list(range(1, 21))
        and candidates["selected"].sum() == 1
    )
    metrics = to_sorted_pandas(tuned_metrics(trained)).set_index(
        ["model", "metric"], verify_integrity=True
    )["value"]
    assert len(metrics) == 33
    assert metrics[model, "search_score"] == candidates["mean_score"].max() >= floor
    assert (
        metrics[model, "trees_grown"] == metrics[model, "max_trees"]
        and metrics[model, "cv_mean"] >= floor
    )


def test_training_and_validation_on_dirty_extract(spark, odd_dir):
    settings = replace(CHURN_SETTINGS, max_trees=2)
    scores = to_sorted_pandas(train_churn_classifier(spark, odd_dir, settings=settings))
    assert (
        scores["predicted_churn"].tolist()
        == (scores["churn_probability"] > 0.5).tolist()
    )
    num_retained, num_churned = np.bincount(scores.query("split == 'train'")["churn"])

    folds = to_sorted_pandas(churn_cross_validation(spark, odd_dir, settings=settings))
    assert (folds["validation_retained"].sum(), folds["validation_churned"].sum()) == (
        num_retained,
        num_churned,
    )
    assert (
        np.ptp(folds["validation_retained"]) <= 1
        and np.ptp(folds["validation_churned"]) <= 1
    )
    assert folds["balanced_rows"].equals(
        2 * (num_retained - folds["validation_retained"])
    )
    assert folds["roc_auc_std"][0] == pytest.approx(folds["roc_auc"].std(ddof=0))

    baseline, leaky = to_sorted_pandas(
        leakage_ablation(spark, odd_dir, settings=settings)
    ).itertuples()
    assert baseline.cv_roc_auc_mean == pytest.approx(folds["roc_auc"].mean())
    assert (baseline.roc_auc_gain, leaky.roc_auc_gain) == (
        0,
        leaky.roc_auc - baseline.roc_auc,
    )
    assert (
        baseline.holdout_rows
        == leaky.holdout_rows
        == len(scores) - num_retained - num_churned
    )

    forecasts = to_sorted_pandas(
        train_revenue_regressor(spark, odd_dir, trial_trees=10)
    )
    assert forecasts["residual_usd"].equals(
        forecasts["actual_usd"] - forecasts["predicted_usd"]
    )


@pytest.mark.parametrize(
    ("search", "output"),
    [
        (churn_parameter_search, "churn_search"),
        (revenue_parameter_search, "revenue_search"),
    ],
)
def test_parameter_search_writes_best_candidate(spark, odd_dir, search, output):
    candidates = to_sorted_pandas(search(spark, odd_dir, count=2))
    assert candidates["mean_score"].to_numpy() == pytest.approx(
        np.stack(candidates["fold_scores"]).sum(axis=1) / 3
    )
    (best,) = candidates.query("selected").itertuples()
    settings = read_best_settings(get_prepared_workspace(spark, odd_dir).latest(output))
    assert best.mean_score == candidates["mean_score"].max()
    assert (settings.max_trees, settings.max_depth, settings.learning_rate) == best[2:5]
