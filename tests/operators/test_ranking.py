import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdfast.operators.dedupe import top_n_per_key
from holdfast.operators.ranking import (
    top_n_rows,
    with_average_ranks,
    with_running_totals,
)
from holdfast.operators.sampling import (
    numbered_sample,
    sample_fixed_size,
    with_shuffled_positions,
)
from tests.support.results import to_sorted_pandas

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    rng = np.random.default_rng(2)
    skewed = np.where(
        rng.random(NUM_ROWS) < 0.4,
        rng.choice([0.0, -0.0], NUM_ROWS),
        rng.normal(size=NUM_ROWS).round(3),
    )
    return pd.DataFrame(
        {
            "id": range(NUM_ROWS),
            "hot": skewed,
            "smooth": rng.lognormal(size=NUM_ROWS),
            "constant": 7.0,
        }
    )


@pytest.fixture(scope="module")
def table(spark, values):
    return spark.createDataFrame(pa.Table.from_pandas(values))


def test_average_ranks_match_pandas(table, values):
    columns = ["hot", "smooth", "constant"]
    ranked_df, row_count = with_average_ranks(
        table, "id", {f"{name}_rank": name for name in columns}
    )
    assert row_count == NUM_ROWS
    assert (
        to_sorted_pandas(ranked_df).filter(like="_rank").to_numpy()
        == values[columns].rank().to_numpy()
    ).all()


def test_approximate_ranks_are_within_tolerance_and_preserve_order(table, values):
    result = to_sorted_pandas(
        with_average_ranks(table, "id", {"rank": "hot"}, exact=False)[0]
    )
    assert (result["rank"] - values["hot"].rank()).abs().max() <= 0.003 * NUM_ROWS + 1
    assert result.sort_values("hot")["rank"].is_monotonic_increasing
    assert result.groupby("hot")["rank"].nunique().max() == 1


def test_ranking_empty_input_returns_no_rows(table):
    ranked_df, row_count = with_average_ranks(table.limit(0), "id", {"rank": "hot"})
    assert (ranked_df.count(), row_count) == (0, 0)
    assert with_running_totals(table.limit(0), ["id"], {"n": F.lit(1)}).count() == 0


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(400_000).withColumn("noise", F.xxhash64("id"))
    totals_df = with_running_totals(
        df, [F.desc("id")], {"n": F.lit(1), "odd": F.col("id") % 2}
    )
    assert totals_df.where("n != 400000 - id OR odd != ceil(n / 2)").count() == 0


def test_top_n_rows_assigns_row_numbers_and_breaks_ties(table, values):
    result = to_sorted_pandas(
        top_n_rows(table, [-F.col("constant"), F.col("smooth")], 4, "place")
    )
    assert result["place"].tolist() == [1, 2, 3, 4]
    assert result["id"].tolist() == values.nsmallest(4, "smooth")["id"].tolist()


def test_top_n_per_key_applies_partial_limit_before_shuffle(table, capsys):
    top_n_per_key(table, ["constant"], ["id"], 3).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("Partial")


def test_shuffled_positions_are_a_seeded_permutation_of_each_stratum(spark):
    df = spark.range(3000).selectExpr("id", "id % 3 AS stratum")
    baseline = to_sorted_pandas(with_shuffled_positions(df, "id", "stratum"), "id")
    for _, stratum in baseline.groupby("stratum"):
        assert sorted(stratum["position"]) == list(range(1000))
    assert (
        len(baseline) == 3000 and abs(baseline["position"].corr(baseline["id"])) < 0.06
    )
    assert baseline.equals(
        to_sorted_pandas(
            with_shuffled_positions(df.repartition(5), "id", "stratum"), "id"
        )
    )
    assert not baseline.equals(
        to_sorted_pandas(with_shuffled_positions(df, "id", "stratum", seed=43), "id")
    )


def test_sample_has_exact_size_regardless_of_partitioning(table):
    sample = to_sorted_pandas(numbered_sample(table, "id", 50, "number"))
    assert sample["number"].tolist() == list(range(1, 51))
    assert set(sample["id"]) == set(
        to_sorted_pandas(sample_fixed_size(table.repartition(7), "id", 50))["id"]
    )
    assert sample_fixed_size(table.where("id < 9"), "id", 50).count() == 9
