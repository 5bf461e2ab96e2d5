import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast.operators.learning.boosting import Ensemble
from holdfast.plans.modelling.training import TRAINED, TrainingOptions, train_all_models
from holdfast.plans.preparation.modelling_table import get_prepared_workspace
from holdfast.session import build_session
from holdfast.sources.folders import Folder
from holdfast.sources.workspace import Workspace
from tests.support.odd_extract import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    # A time zone far from UTC exposes any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample extract of 1,000 accounts."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small extract of edge-case rows and return its path."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def trained(spark, sample_dir) -> Folder:
    """Run the full training stage in trial mode, including tuning and checks. Jobs on `sample_dir` use its models."""
    train_all_models(
        spark, sample_dir, options=TrainingOptions(search=True, trial_trees=30)
    )
    return get_prepared_workspace(spark, sample_dir).latest(TRAINED)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def rows_scored(spark, monkeypatch):
    """Return a function that starts counting the rows scored by ensembles with the given settings."""

    def start_counting(settings):
        row_count = spark.sparkContext.accumulator(0)
        predict_array = Ensemble.predict_array
        counting_udf = F.udf(
            lambda score: row_count.add(1) or score, "double"
        ).asNondeterministic()

        def predict_and_count(model, df, features, output_col):
            scores = predict_array(model, df, features, output_col)
            return (
                scores.withColumn(output_col, counting_udf(output_col))
                if model.settings == settings
                else scores
            )

        monkeypatch.setattr(Ensemble, "predict_array", predict_and_count)
        return row_count

    return start_counting
