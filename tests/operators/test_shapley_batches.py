import tracemalloc

import numpy as np
import pytest

from holdfast.operators.learning.shapley import Explainer, Leaf


def make_single_leaf_explainer(num_conditions: int, num_features: int) -> Explainer:
    lower_bounds, upper_bounds, cover_fractions = (
        np.full(num_conditions, value) for value in (-1.0, 1.5, 0.7)
    )
    return Explainer(
        [f"x{index}" for index in range(num_features)],
        [
            Leaf(
                2.0,
                np.arange(num_conditions),
                lower_bounds,
                upper_bounds,
                cover_fractions,
            )
        ],
    )


@pytest.mark.parametrize("conditions", [0, 1, 8, 9])
def test_batched_shapley_values_match_single_row_values(conditions):
    explainer = make_single_leaf_explainer(conditions, 9)
    rows = np.random.default_rng(1).normal(size=(600, 9)).round(1)
    single_row_values = np.vstack([explainer.values(row[None]) for row in rows])
    assert explainer.values(rows) == pytest.approx(single_row_values, abs=1e-14)


def test_leaf_does_not_copy_decision_path_columns():
    explainer = make_single_leaf_explainer(8, 8)
    rows = np.random.default_rng(2).normal(size=(50_000, 8))
    explainer.values(rows[:1])
    tracemalloc.start()
    try:
        explainer.values(rows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # The feature-major copy of the input and the result each allocate rows.nbytes.
    assert peak_bytes < 3 * rows.nbytes
