"""Exact SHAP values for a saved boosted-tree classifier, in log-odds.

An excluded feature follows both branches of a split, weighted by their training row counts (Lundberg et al., 2020).
The model is a sum over leaves, and a leaf's contribution to a row's SHAP values depends only on which of its path
conditions the row satisfies. Contributions are therefore computed once per bitmask of conditions and looked up per row.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql_text import array, text
from holdfast.operators.learning.boosting import feature_array
from holdfast.operators.matrices import to_list_array, to_matrix
from holdfast.sources.folders import Folder

# Spark ML's classifier gives probability sigmoid(2 * sum of weighted trees).
LOG_ODDS_PER_MARGIN = 2
# Adjacent leaves share most of their conditions, so recent results are cached. Each entry costs one byte per row.
MAX_CACHED_CONDITIONS = 256

NODE_FIELDS = (
    "treeID AS tree",
    "nodeData.id",
    "nodeData.prediction",
    "nodeData.rawCount AS rows",
    "nodeData.leftChild AS left",
    "nodeData.rightChild AS right",
    "nodeData.split.featureIndex AS feature",
    "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
)


@dataclass(frozen=True)
class Leaf:
    """A tree leaf, reached when `low < x <= high` holds for every feature on its path.

    `share` is the fraction of training rows that passed each feature's splits.
    """

    value: float
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    def contributions(
        self, satisfied: np.ndarray, quadrature: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Compute SHAP values with shape (features, cases) from a mask of the conditions each case satisfies.

        The weighted sum over coalitions equals the integral over t from 0 to 1 of a product in which every other
        feature is present with probability t (Owen, 1972). The integrand is a polynomial, so quadrature is exact.
        """
        fraction, (nodes, weights) = self.share[:, None], quadrature
        factors = (
            fraction[..., None] + (satisfied - fraction)[..., None] * (nodes + 1) / 2
        )
        return (
            self.value
            * (satisfied - fraction)
            * ((factors.prod(axis=0) / factors) @ (weights / 2))
        )


@dataclass(frozen=True)
class Explainer:
    """A SHAP explainer over a model's leaves. `features` is sorted by name, and all value arrays follow that order."""

    features: list[str]
    leaves: list[Leaf]

    @classmethod
    def load(cls, folder: Folder) -> "Explainer":
        """Load a saved `Ensemble`. The collected node table is bounded by the hyperparameters, not the data size."""
        metadata = folder.read_document("model")
        features = sorted(metadata["features"])
        feature_indices = [features.index(name) for name in metadata["features"]]
        trees: list[dict] = [{} for _ in metadata["tree_weights"]]
        for node in (
            (folder / "trees")
            .read_table("data")
            .selectExpr(*NODE_FIELDS)
            .toArrow()
            .to_pylist()
        ):
            trees[node["tree"]][node["id"]] = node
        weighted_trees = zip(trees, metadata["tree_weights"], strict=True)
        return cls(
            features,
            [
                leaf
                for nodes, weight in weighted_trees
                for leaf in _leaves(nodes, weight, feature_indices)
            ],
        )

    @property
    def base_value(self) -> float:
        """The expected log-odds with every feature excluded."""
        return float(sum(leaf.value * leaf.share.prod() for leaf in self.leaves))

    def values(self, rows: np.ndarray) -> np.ndarray:
        """Compute SHAP values for a batch, with shape (rows, features)."""
        by_feature = np.ascontiguousarray(rows.T)
        totals = np.zeros_like(by_feature)
        quadrature = np.polynomial.legendre.leggauss(
            max(len(leaf.features) for leaf in self.leaves) // 2 + 1
        )

        @lru_cache(MAX_CACHED_CONDITIONS)
        def is_in_range(feature: int, low: float, high: float) -> np.ndarray:
            return ((by_feature[feature] > low) & (by_feature[feature] <= high)).view(
                np.uint8
            )

        for leaf in self.leaves:
            features = leaf.features.tolist()
            num_patterns = 2 ** len(leaf.features)
            if num_patterns < len(rows):
                bitmasks = _pack_bits(
                    list(
                        map(
                            is_in_range, features, leaf.low.tolist(), leaf.high.tolist()
                        )
                    ),
                    len(rows),
                )
                patterns = (
                    np.arange(num_patterns) >> np.arange(len(features))[:, None]
                ) & 1
                for feature, by_pattern in zip(
                    features, leaf.contributions(patterns, quadrature), strict=True
                ):
                    totals[feature] += by_pattern.take(bitmasks)
            else:
                feature_values = by_feature[leaf.features]
                satisfied = (feature_values > leaf.low[:, None]) & (
                    feature_values <= leaf.high[:, None]
                )
                totals[leaf.features] += leaf.contributions(satisfied, quadrature)
        return totals.T

    def explain(
        self, df: DataFrame, top_n: int, include_all_values: bool = True
    ) -> DataFrame:
        """Add `strongest`, each row's `top_n` (feature, value, shap_value) entries by descending absolute SHAP value,
        with ties broken by name. Also add the full `shap_values` array if `include_all_values` is set.
        """

        @F.arrow_udf(
            "shap_values array<double>, slot array<int>, value array<double>, shap_value array<double>"
        )
        def explain_batch(features: pa.Array) -> pa.Array:
            rows = to_matrix(features)
            shap_values = self.values(rows)
            top_indices = np.argsort(-np.abs(shap_values), axis=1, kind="stable")[
                :, :top_n
            ].astype(np.int32)
            fields = {
                "shap_values": (
                    shap_values if include_all_values else shap_values[:, :0]
                ),
                "slot": top_indices,
                "value": np.take_along_axis(rows, top_indices, axis=1),
                "shap_value": np.take_along_axis(shap_values, top_indices, axis=1),
            }
            return pa.StructArray.from_arrays(
                [to_list_array(field) for field in fields.values()], list(fields)
            )

        entry_sql = f"struct({array(map(text, self.features))}[e.slot] AS feature, e.value, e.shap_value)"
        top_n_sql = f"transform(arrays_zip(_shap.slot, _shap.value, _shap.shap_value), e -> {entry_sql}) AS strongest"
        df = df.withColumn("_shap", explain_batch(F.expr(feature_array(self.features))))
        return df.selectExpr(
            "*", top_n_sql, *["_shap.shap_values"] * include_all_values
        ).drop("_shap")

    def cells(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and `feature`, with its `value` and `shap_value`."""
        arrays_sql = f"{array(map(text, self.features))}, {feature_array(self.features)}, shap_values"
        return self.explain(df, 0).selectExpr(
            f"inline(arrays_zip({arrays_sql})) AS (feature, value, shap_value)"
        )


def _pack_bits(bits: list[np.ndarray], num_rows: int) -> np.ndarray:
    """Pack each row's bits into an integer, least significant first, accumulating in the narrowest dtype that fits."""
    packed = np.zeros(num_rows, np.min_scalar_type(2 ** len(bits) - 1))
    for bit in reversed(bits):
        packed += packed
        packed += bit
    return packed.astype(np.intp)


def _leaves(
    nodes: dict[int, dict], weight: float, feature_indices: list[int]
) -> Iterator[Leaf]:
    # Each path maps a feature to its (low, high, fraction); splits on the same feature merge into one condition.
    stack: list[tuple[dict, dict]] = [(nodes[0], {})]
    while stack:
        node, conditions = stack.pop()
        if node["left"] < 0:
            value = LOG_ODDS_PER_MARGIN * weight * node["prediction"]
            yield Leaf(
                value,
                np.array(list(conditions), dtype=int),
                *np.reshape(list(conditions.values()), (-1, 3)).T,
            )
            continue
        feature_index = feature_indices[node["feature"]]
        threshold = node["threshold"]
        low, high, fraction = conditions.get(feature_index, (-np.inf, np.inf, 1.0))
        for side, bounds in (
            ("left", (low, min(high, threshold))),
            ("right", (max(low, threshold), high)),
        ):
            child = nodes[node[side]]
            stack.append(
                (
                    child,
                    conditions
                    | {
                        feature_index: (
                            *bounds,
                            fraction * child["rows"] / node["rows"],
                        )
                    },
                )
            )
