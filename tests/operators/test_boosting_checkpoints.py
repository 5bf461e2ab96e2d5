from pyspark.ml.regression import GBTRegressor

from holdfast.operators.learning.boosting import BoostSettings, TrainingRows
from holdfast.operators.sampling import SEED


def test_large_partitions_checkpoint_less_often_and_produce_identical_trees(spark):
    examples_df = spark.range(80_000).selectExpr(
        "id", "sin(id) + id % 7 AS label", "array(cos(id), id % 14) AS features"
    )
    training_rows = TrainingRows.of(examples_df, 80_000, ["x", "y"])
    settings = BoostSettings(
        max_trees=12, max_depth=2, learning_rate=0.3, row_share=0.8
    )
    model = training_rows.fit(GBTRegressor, settings).trees
    assert model.getCheckpointInterval() == 10
    baseline_model = GBTRegressor(
        seed=SEED, checkpointInterval=5, **settings.parameters()
    ).fit(training_rows.table)
    assert (
        model.toDebugString.splitlines()[1:]
        == baseline_model.toDebugString.splitlines()[1:]
    )
