"""Tests that results are unchanged after an executor's shuffle output and cached blocks are lost."""

import pytest

from holdfast.plans.fusion.scores import engagement_levels
from holdfast.plans.modelling.splits import stratified_folds
from holdfast.plans.modelling.yardsticks import residual_qq_points
from tests.support.compare import assert_same_rows


def simulate_executor_loss(spark) -> int:
    """Drop the local executor's shuffle output and cached blocks, and return the number of shuffles affected."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_statuses = spark_env.mapOutputTracker().shuffleStatuses()
    tracker.removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)
    return shuffle_statuses.size()


@pytest.mark.parametrize(
    "job",
    [stratified_folds, residual_qq_points, engagement_levels],
    ids=lambda job: job.__name__,
)
def test_random_ordering_and_ranks_are_deterministic_after_executor_loss(
    spark, odd_dir, job
):
    result_df = job(spark, odd_dir)
    expected = result_df.toArrow()
    assert simulate_executor_loss(spark) > 0
    assert_same_rows(result_df.toArrow(), expected)
