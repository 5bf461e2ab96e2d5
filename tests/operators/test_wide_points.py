"""Check that neighbour search and oversampling avoid unnecessary work on high-dimensional points."""

import numpy as np
from pyspark.sql import functions as F

from holdfast.operators.learning.oversampling import ClassSizes, generate_smote_samples
from holdfast.operators.matrices import squared_norms
from holdfast.operators.spatial import blocks

POINTS = np.random.default_rng(3).normal(size=(700, 100))


def test_bounding_box_outside_radius_is_pruned_using_widest_axes(monkeypatch):
    dimension_counts = set()

    def spy_squared_norms(matrix):
        dimension_counts.add(matrix.shape[1])
        return squared_norms(matrix)

    monkeypatch.setattr(blocks, "squared_norms", spy_squared_norms)
    assert not list(blocks.find_pairs_within_radius(POINTS + 50, POINTS, np.ones(700)))
    assert max(dimension_counts) <= 24


def test_distances_include_narrow_axes():
    right = POINTS * [*[3] * 24, *[1] * 75, 0]
    left = right[:60] + np.outer(np.arange(60) % 2, [*[0] * 99, 1000])
    distances = np.linalg.norm(left[:, None] - right, axis=2)
    for radius in (22, 500, 1000.3, 2000):
        counts = blocks.sum_weights_within_radius(
            left, right, np.full(60, radius), np.ones(700, dtype=int)
        )
        assert counts.tolist() == (distances <= radius).sum(axis=1).tolist()


def test_smote_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def count_and_label_row(row_id):
        rows_read.add(1)
        return int(row_id < 10)

    label = count_and_label_row.asNondeterministic()("id")
    features = F.array(F.col("id").cast("double"))
    examples_df = spark.range(50, numPartitions=1).withColumns(
        {"label": label, "features": features}
    )
    assert len(generate_smote_samples(examples_df, ClassSizes(40, 10)).collect()) == 30
    assert rows_read.value == 50
