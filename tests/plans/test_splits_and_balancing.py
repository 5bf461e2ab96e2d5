from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from holdfast.plans.modelling.balancing import (
    approx_minority_neighbours,
    build_training_sets,
    minority_nearest_neighbours,
    smote_oversample,
)
from holdfast.plans.modelling.splits import (
    seeded_account_sample,
    stratified_folds,
    stratified_holdout_split,
)
from holdfast.plans.modelling.yardsticks import residual_qq_points
from holdfast.plans.preparation.accounts import dedupe_customers
from holdfast.plans.preparation.modelling_table import (
    get_prepared_workspace,
    read_modelling_table,
)
from holdfast.sources.schemas import ACCOUNT_MEASURES
from tests.support import brute_force
from tests.support.results import JobResults, to_sorted_pandas

JOBS = (
    dedupe_customers,
    stratified_holdout_split,
    stratified_folds,
    seeded_account_sample,
    minority_nearest_neighbours,
    approx_minority_neighbours,
    smote_oversample,
    build_training_sets,
    residual_qq_points,
)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def results(request, spark) -> JobResults:
    return JobResults(spark, request.getfixturevalue(request.param), JOBS)


@pytest.fixture(scope="module")
def accounts(results) -> pd.DataFrame:
    return results[dedupe_customers].set_index("customer_id")


@pytest.fixture(scope="module")
def churned(accounts) -> pd.DataFrame:
    measures = accounts[list(ACCOUNT_MEASURES)].astype(float)
    return measures.fillna(measures.median()).fillna(0)[accounts["churn"] == 1]


def test_holdout_is_one_fifth_of_each_class(results, accounts):
    split = results[stratified_holdout_split].set_index("customer_id")
    assert split["churn"].equals(accounts["churn"])
    assert all(
        (rows["split"] == "test").sum() == round(len(rows) / 5)
        for _, rows in split.groupby("churn")
    )


@pytest.mark.parametrize("folds", [3, 5])
def test_fold_sizes_are_balanced_within_each_class(results, folds):
    sizes = pd.crosstab(
        results[stratified_folds][f"fold_of_{folds}"],
        results[stratified_folds]["churn"],
    )
    assert (
        list(sizes.index) == list(range(folds))
        and (sizes.max() - sizes.min()).max() <= 1
    )


def test_sample_contains_distinct_unmodified_accounts(results, accounts):
    sample = results[seeded_account_sample].set_index("customer_id")
    assert (
        sample["sample_no"].tolist() == list(range(1, min(500, len(accounts)) + 1))
        and sample.index.is_unique
    )
    assert sample.drop(columns="sample_no").equals(
        accounts.loc[sample.index, ["churn", "health_score", "acv_usd"]]
    )


@pytest.mark.parametrize(
    ("job", "share"),
    [(minority_nearest_neighbours, 1), (approx_minority_neighbours, 0.9)],
)
def test_minority_neighbours_match_brute_force(results, churned, job, share):
    actual = results[job].sort_values(["customer_id", "neighbour_rank"])
    expected = churned.index[
        brute_force.find_nearest_neighbours(churned.to_numpy(), 5).ravel()
    ]
    assert (actual["neighbour_id"] == expected).mean() >= share
    deltas = (
        churned.loc[actual["customer_id"]].to_numpy()
        - churned.loc[actual["neighbour_id"]].to_numpy()
    )
    assert actual["distance"].to_numpy() == pytest.approx(
        np.linalg.norm(deltas, axis=1)
    )


def test_smote_interpolates_between_minority_neighbours(
    spark, results, accounts, churned
):
    samples = results[smote_oversample]
    assert samples["synthetic_no"].tolist() == list(
        range(1, len(accounts) - 2 * len(churned) + 1)
    )
    pairs = results[minority_nearest_neighbours].rename(
        columns={"customer_id": "base_id"}
    )
    assert len(samples.merge(pairs)) == len(samples) and set(
        samples.merge(pairs)["neighbour_rank"]
    ) == {1, 2, 3, 4, 5}
    assert samples["gap"].between(0, 1, inclusive="left").all() and samples[
        "gap"
    ].mean() == pytest.approx(0.5, abs=0.15)
    base = churned.loc[samples["base_id"]].to_numpy()
    neighbour = churned.loc[samples["neighbour_id"]].to_numpy()
    assert np.stack(samples["features"]) == pytest.approx(
        base + samples[["gap"]].to_numpy() * (neighbour - base)
    )
    assert to_sorted_pandas(smote_oversample(spark, results.source_dir)).equals(samples)


def test_holdout_is_unmodified_and_excluded_from_oversampling(spark, results):
    workspace = get_prepared_workspace(spark, results.source_dir)
    df = to_sorted_pandas(read_modelling_table(workspace))
    output = workspace.latest("training_sets")
    is_test = (results[stratified_holdout_split]["split"] == "test").to_numpy()
    pd.testing.assert_frame_equal(
        to_sorted_pandas(output.read_table("test_holdout")),
        df[is_test].reset_index(drop=True),
    )

    oversampled = (
        to_sorted_pandas(output.read_table("train_balanced"))
        .query("churn == 1")
        .fillna(0)
    )
    train_minority = (
        df[~is_test].query("churn == 1")[oversampled.columns].fillna(0).to_numpy()
    )
    bases = train_minority.repeat(5, axis=0)
    deltas = (
        train_minority[brute_force.find_nearest_neighbours(train_minority, 5).ravel()]
        - bases
    )
    for row in oversampled.to_numpy():
        gaps = (
            ((row - bases) * deltas).sum(axis=1) / np.square(deltas).sum(axis=1)
        ).clip(0, 1)
        assert np.abs(bases + gaps[:, None] * deltas - row).max(axis=1).min() < 1e-6


def test_qq_points(results, accounts):
    residuals = (
        accounts["next_quarter_revenue_usd"] - 3 * accounts["last_invoice_amount_usd"]
    ).dropna()
    actual = results[residual_qq_points].sort_values("residual_rank")
    n = len(residuals)
    assert (
        actual["customer_id"].tolist()
        == residuals.round(6).sort_values(kind="stable").index.tolist()
    )
    plotting_positions = [
        1 - 0.5 ** (1 / n),
        *((i - 0.3175) / (n + 0.365) for i in range(2, n)),
        0.5 ** (1 / n),
    ]
    quantiles = [NormalDist().inv_cdf(position) for position in plotting_positions]
    assert actual["normal_quantile"].tolist() == pytest.approx(quantiles)
    coefficients = np.polyfit(quantiles, actual["residual_usd"], 1)
    assert actual["line_usd"].to_numpy() == pytest.approx(
        np.polyval(coefficients, quantiles)
    )
