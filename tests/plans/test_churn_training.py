from holdfast.plans.modelling.churn import CHURN_SETTINGS, train_churn_model
from holdfast.plans.modelling.splits import Examples


def test_training_scores_each_account_once(spark, workspace, rows_scored):
    accounts_df = spark.range(100).selectExpr(
        "id AS customer_id", "int(id % 2) AS churn", "id % 2 + sin(id) / 4 AS x"
    )
    settings = CHURN_SETTINGS.limited(2)
    scored_counter = rows_scored(settings)
    metrics = train_churn_model(
        Examples.of(accounts_df, "churn", ["x"]),
        workspace.root,
        settings,
        trial_trees=2,
    )
    assert (scored_counter.value, metrics["holdout_rows"]) == (100, 20)
