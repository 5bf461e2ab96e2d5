from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from holdfast.errors import MissingColumnError
from holdfast.operators.learning.boosting import (
    BoostSettings,
    Ensemble,
    TrainingRows,
    sample_hyperparameters,
    num_fit_partitions,
)
from holdfast.operators.learning.metrics import (
    evaluate_classifier,
    normal_qq_points,
    regression_metrics,
    spearman,
)
from holdfast.operators.learning.oversampling import (
    ClassSizes,
    oversample_minority,
    generate_smote_samples,
)
from holdfast.operators.learning.shapley import Explainer
from holdfast.sources.folders import Folder
from holdfast.sources.tables import create_local_table
from tests.support.results import to_sorted_pandas

EXAMPLE_COLUMNS = "id bigint, label int, features array<double>"
SCORE_COLUMNS = "id int, label double, score double"
FEATURES = ["d", "b", "constant", "a"]
SETTINGS = BoostSettings(max_trees=3, max_depth=4, learning_rate=0.3, row_share=0.8)


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 4)).round(1) * [1, 1, 0, 1]
    y = x[:, 0] * x[:, 1] + np.abs(x[:, 3]) + rng.normal(size=400) / 2 > 0.8
    return create_local_table(
        spark, [(i, int(y[i]), x[i].tolist()) for i in range(400)], EXAMPLE_COLUMNS
    )


@pytest.fixture(scope="module")
def saved(spark, examples, tmp_path_factory) -> Folder:
    folder = Folder(spark, str(tmp_path_factory.mktemp("model")))
    TrainingRows.of(examples, 400, FEATURES).fit(GBTClassifier, SETTINGS).save(folder)
    return folder


def expand_feature_columns(df):
    return df.selectExpr(
        "id", *(f"features[{index}] AS {name}" for index, name in enumerate(FEATURES))
    )


def expected_log_odds(
    nodes: dict, weights: list[float], known_features: dict[int, float]
) -> float:
    def evaluate_subtree(tree_id: int, node) -> float:
        if node.leftChild < 0:
            return node.prediction
        left = nodes[tree_id, node.leftChild]
        right = nodes[tree_id, node.rightChild]
        if node.split.featureIndex in known_features:
            (threshold,) = node.split.leftCategoriesOrThreshold
            return evaluate_subtree(
                tree_id,
                left if known_features[node.split.featureIndex] <= threshold else right,
            )
        return (
            left.rawCount * evaluate_subtree(tree_id, left)
            + right.rawCount * evaluate_subtree(tree_id, right)
        ) / node.rawCount

    return 2 * sum(
        weight * evaluate_subtree(tree_id, nodes[tree_id, 0])
        for tree_id, weight in enumerate(weights)
    )


@pytest.mark.parametrize("rows", [2, 400], ids=["solved directly", "looked up"])
def test_shapley_values_match_brute_force_sum_over_coalitions(examples, saved, rows):
    model = Ensemble.load(saved)
    explainer = Explainer.load(saved)
    features_df = expand_feature_columns(examples).where(f"id < {rows}").coalesce(1)
    result = to_sorted_pandas(explainer.explain(model.predict(features_df, "p"), 2))
    shap_values = np.stack(result["shap_values"])
    assert explainer.base_value + shap_values.sum(axis=1) == pytest.approx(
        np.log(result["p"] / (1 - result["p"]))
    )
    assert not shap_values[:, explainer.features.index("constant")].any()

    nodes = {
        (tree_id, node.id): node
        for tree_id, node in (saved / "trees").read_table("data").collect()
    }
    weights = model.trees.treeWeights
    for row, row_shap_values in zip(
        result[FEATURES].to_numpy()[:10], shap_values, strict=False
    ):
        for index, name in enumerate(FEATURES):
            other_features = [other for other in range(4) if other != index]
            contributions = [
                (
                    expected_log_odds(
                        nodes, weights, {f: row[f] for f in (*coalition, index)}
                    )
                    - expected_log_odds(nodes, weights, {f: row[f] for f in coalition})
                )
                / (4 * comb(3, size))
                for size in range(4)
                for coalition in combinations(other_features, size)
            ]
            assert row_shap_values[explainer.features.index(name)] == pytest.approx(
                sum(contributions), abs=1e-12
            )
    top_magnitudes = [abs(entries[0]["shap_value"]) for entries in result["strongest"]]
    assert top_magnitudes == np.abs(shap_values).max(axis=1).tolist()


def test_model_is_independent_of_row_and_column_order(examples, saved):
    refitted_model = TrainingRows.of(examples.repartition(5), 400, FEATURES).fit(
        GBTClassifier, SETTINGS
    )
    features_df = expand_feature_columns(examples)
    reordered = to_sorted_pandas(
        refitted_model.predict(features_df.select(*sorted(features_df.columns)), "p"),
        "id",
    )
    assert (
        reordered["p"].tolist()
        == to_sorted_pandas(Ensemble.load(saved).predict(features_df, "p"))[
            "p"
        ].tolist()
    )
    with pytest.raises(MissingColumnError, match="constant"):
        refitted_model.predict(features_df.drop("constant"), "p")


def test_small_dataset_and_loss_plateau_do_not_limit_tree_count(examples):
    leaked_label_df = examples.limit(20).selectExpr(
        "id", "label", "array(double(label)) AS features"
    )
    settings = BoostSettings(max_trees=120, max_depth=8, learning_rate=0.08)
    assert (
        TrainingRows.of(leaked_label_df, 20, ["x"])
        .fit(GBTRegressor, settings)
        .trees.getNumTrees
        == 120
    )


def test_validation_rows_trigger_early_stopping_but_are_excluded_from_training(
    examples,
):
    train_df = examples.where("id < 300")
    validation_df = examples.where("id >= 300")
    settings = BoostSettings(max_trees=500, max_depth=3, learning_rate=0.3)
    early_stopped_model = TrainingRows.of(train_df, 300, FEATURES, validation_df).fit(
        GBTRegressor, settings
    )
    baseline_model = TrainingRows.of(train_df, 300, FEATURES).fit(
        GBTRegressor, settings.limited(early_stopped_model.trees.getNumTrees)
    )
    assert 1 < early_stopped_model.trees.getNumTrees < 500
    assert to_sorted_pandas(
        early_stopped_model.predict(expand_feature_columns(examples), "y")
    ).equals(
        to_sorted_pandas(baseline_model.predict(expand_feature_columns(examples), "y"))
    )


def test_fit_uses_few_partitions_until_memory_limit_requires_more(examples):
    assert (
        TrainingRows.of(examples, 50_000_000, FEATURES).table.rdd.getNumPartitions()
        == 36
    )
    assert [
        num_fit_partitions(num_rows, 159)
        for num_rows in (1, 14_000, 140_000, 1_400_000, 8_400_000)
    ] == [1, 2, 4, 12, 48]
    assert 10**9 * 159 / num_fit_partitions(10**9, 159) <= 2**25


def test_sampled_hyperparameters_are_distinct_and_deterministic():
    grid = {"max_depth": (3, 4, 5), "learning_rate": (0.1, 0.2)}
    assert len(set(sample_hyperparameters(SETTINGS, grid, 6))) == 6
    assert sample_hyperparameters(SETTINGS, grid, 3) == sample_hyperparameters(
        SETTINGS, grid, 3
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([0, 0, 0, 1], (3, 1)),
        ([0, 0, 1, 1], (2, 2)),
        ([1] * 9 + [0] * 2, (9, 9)),
        ([0] * 3, (3, 0)),
    ],
    ids=["a lone minority row", "already even", "class 0 smaller", "one class"],
)
def test_oversampling_handles_tiny_classes(spark, labels, expected):
    df = create_local_table(
        spark,
        [(i, label, [float(i), None]) for i, label in enumerate(labels)],
        EXAMPLE_COLUMNS,
    )
    sizes = ClassSizes.of(df)
    assert ClassSizes.of(oversample_minority(df, sizes)) == ClassSizes(*expected)
    assert generate_smote_samples(df, sizes).count() == sum(expected) - len(labels)


def test_auc_gives_ties_half_credit_and_score_at_threshold_predicts_negative(spark):
    scored_df = create_local_table(
        spark, [(1, 1, 0.5), (2, 0, 0.5), (3, 1, 0.9), (4, 0, 0.1)], SCORE_COLUMNS
    )
    assert evaluate_classifier(scored_df) == (0.875, (1, 0, 1, 2))
    roc_auc, confusion = evaluate_classifier(scored_df.where("label = 0"))
    assert (
        roc_auc,
        confusion.precision,
        confusion.recall,
        confusion.f1,
        confusion.accuracy,
    ) == (None, 0, 0, 0, 1)


def test_undefined_metrics_are_null(spark):
    scored_df = create_local_table(
        spark, [(1, 0.1, 1.0), (2, 0.1, 2.0), (3, 0.1, 4.0)], SCORE_COLUMNS
    )
    assert regression_metrics(scored_df, 1).first()[-2:] == (None, None)
    assert regression_metrics(scored_df.limit(0), 1).first() == (
        0,
        None,
        None,
        None,
        None,
        None,
    )
    assert spearman(scored_df, "id", "label", "score") == (None, 3)
    assert normal_qq_points(scored_df.where("id = 1"), "id").first() == (
        1,
        -0.9,
        1,
        0.0,
        None,
    )
