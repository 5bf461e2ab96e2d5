"""Force the large-table query plans on small inputs and check that results match the default plans."""

import pytest

from holdfast.operators import partitioning
from holdfast.operators.partitioning import find_hot_keys, salted_join, summarise_by_key
from holdfast.plans.preparation.activity import summarise_usage
from holdfast.plans.preparation.customer_table import AGGREGATORS
from holdfast.session import session_settings
from holdfast.sources.schemas import USAGE
from holdfast.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.odd_extract import SKEWED_CUSTOMER_ID
from tests.support.results import to_sorted_pandas


@pytest.mark.parametrize("name", AGGREGATORS)
def test_skew_aware_aggregation_matches_default_aggregation(spark, odd_dir, name):
    df = read_table(spark, odd_dir, name)
    assert SKEWED_CUSTOMER_ID in find_hot_keys(
        df.dropna(subset="customer_id"), "customer_id", df.count()
    )
    skew_aware_df = summarise_by_key(df, "customer_id", AGGREGATORS[name], small_rows=0)
    assert_same_rows(
        skew_aware_df.toArrow(),
        summarise_by_key(df, "customer_id", AGGREGATORS[name]).toArrow(),
    )


def test_non_skewed_keys_are_shuffled_once(spark, odd_dir, capsys):
    usage_df = read_table(spark, odd_dir, USAGE).where(
        f"customer_id != {SKEWED_CUSTOMER_ID} AND usage_id > 1"
    )
    summarise_by_key(usage_df, "customer_id", summarise_usage, small_rows=0).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_aggregation_scales_partition_count_to_bound_partition_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "SUMMARY_ROWS_PER_TASK", 1000)
    df = spark.range(40_000).selectExpr("id DIV 4 AS k")
    counts_df = summarise_by_key(
        df, "k", lambda input_df: input_df.groupBy("k").count(), small_rows=0
    )
    partition_sizes = (
        to_sorted_pandas(counts_df.selectExpr("*", "spark_partition_id() AS task"))
        .groupby("task")["count"]
        .sum()
    )
    assert partition_sizes.sum() == 40_000 and partition_sizes.max() < 1500


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_and_null_keys_without_dropping_rows(spark, how):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS k", "-id AS partner")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = salted_join(df, lookup_df, ["k"], "id", how, small_rows=0)
        result = joined_df.selectExpr("*", "spark_partition_id() AS task").toArrow()
    assert_same_rows(
        result.drop_columns("task"), df.join(lookup_df, "k", how).toArrow()
    )
    assert result["task"].to_pandas().value_counts(normalize=True).max() < 0.25
