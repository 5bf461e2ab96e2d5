import numpy as np
import pyarrow as pa
import pytest

from holdfast.operators.imputation import impute, compute_modes
from holdfast.operators.quantiles import medians, order_statistics, quantiles
from holdfast.sources.tables import create_local_table

RANDOM = np.random.default_rng(1)
COLUMNS = {
    "narrow": 1e6 + RANDOM.random(5000),
    "long_tail": RANDOM.lognormal(0, 20, 5000) * RANDOM.choice([-1, 1], 5000),
    "mostly_zero": np.where(
        RANDOM.random(5000) < 0.4, 0.0, RANDOM.normal(size=5000) / 1e4
    ),
    "constant": np.full(5000, -3.5),
}


def test_quantiles_match_numpy(spark):
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    result = quantiles(
        spark.createDataFrame(pa.table(COLUMNS)), list(COLUMNS), probabilities
    )
    for name, values in COLUMNS.items():
        assert result[name] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-14
        )


def test_order_statistics_are_exact_across_multiple_passes(spark):
    positions = [0, 1, 777, 2500, 4999]
    result = order_statistics(
        spark.createDataFrame(pa.table(COLUMNS)),
        list(COLUMNS),
        lambda _: positions,
        parts=8,
    )
    for name, values in COLUMNS.items():
        assert [result[name].at[position] for position in positions] == np.sort(values)[
            positions
        ].tolist()


def test_medians_skip_missing_values_and_handle_infinities(spark):
    rows = [
        (1, None, float("inf")),
        (None, None, 2.0),
        (4, None, float("-inf")),
        (None, None, float("nan")),
    ]
    df = create_local_table(spark, rows, "pair int, empty double, wild double")
    assert medians(df, df.columns) == {"pair": 2.5, "empty": None, "wild": 2.0}
    assert medians(df.limit(0), ["pair"]) == {"pair": None}


def test_mode_breaks_ties_by_lowest_code_point(spark):
    rows = [(value, None) for value in ("a", "B", "a", "B", None, None, None)]
    df = create_local_table(spark, rows, "x string, y string")
    assert compute_modes(df, ["x", "y"]) == {"x": "B", "y": "Unknown"}


def test_impute_fills_only_nulls_in_specified_columns(spark):
    rows = [(1, "it's ${x} \\", None), (None, None, None), (2, "it's ${x} \\", 5)]
    imputed_df = impute(
        create_local_table(spark, rows, "n int, t string, untouched int"), ["n", "t"]
    )
    assert sorted(imputed_df.collect()) == [
        (1.0, rows[0][1], None),
        (1.5, rows[0][1], None),
        (2.0, rows[0][1], 5),
    ]
