import numpy as np
import pytest

from holdfast.llm.embedding_dedup import NNDescentConfig, find_near_duplicates
from holdfast.sources.tables import create_local_table
from tests.llm.support import collect_by_id, find_connected_components, make_dirty_table

COLUMNS = "vec_id bigint, embedding array<float>, label int"


def make_clustered_vectors(seed, cluster_specs):
    """Generate shuffled vectors and labels from (cluster count, size, noise) specs, with one label per cluster."""
    rng = np.random.default_rng(seed)
    vectors = []
    labels = []
    for count, size, noise in cluster_specs:
        for _ in range(count):
            vectors.extend(
                (rng.normal(size=64) + noise * rng.normal(size=(size, 64)))
                * rng.uniform(0.1, 9)
            )
            labels.extend([int(rng.random() < 0.2)] * size)
    order = rng.permutation(len(labels))
    return np.array(vectors, np.float32)[order], np.array(labels)[order]


def brute_force_neighbours(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    return {
        i: set(np.flatnonzero(row).tolist()) - {i} for i, row in enumerate(adjacency)
    }


def make_embeddings_table(spark, vectors, labels):
    return create_local_table(
        spark, list(zip(range(len(labels)), vectors.tolist(), labels.tolist())), COLUMNS
    ).repartition(4)


def test_high_recall_and_no_false_positives_across_cluster_sizes(spark):
    cluster_specs = [
        (2500, 1, 0),
        (300, 2, 0.26),
        (20, 12, 0.24),
        (3, 40, 0),
        (1, 150, 0.27),
        (1, 700, 0.05),
    ]
    vectors, labels = make_clustered_vectors(1, cluster_specs)
    ground_truth = brute_force_neighbours(vectors, labels)
    result = find_near_duplicates(make_embeddings_table(spark, vectors, labels), 0.93)
    actual = collect_by_id(result.classes, "component_id", "n_links", "kept")
    expected = find_connected_components(ground_truth)
    assert all(b in ground_truth[a] for a, b, _ in result.links.collect())
    assert all(
        expected[actual[i][0]][0] == expected[i][0] and actual[i][1] <= expected[i][1]
        for i in ground_truth
    )
    assert all(kept == (i == component) for i, (component, _, kept) in actual.items())
    assert (
        np.mean([actual[i][:2] == expected[i] for i in ground_truth if ground_truth[i]])
        > 0.97
    )
    assert all(actual[i][1] == 699 for i in ground_truth if len(ground_truth[i]) == 699)
    assert result.recall > 0.97


def test_low_recall_is_reported_and_retries_reach_target(spark):
    vectors, labels = make_clustered_vectors(2, [(600, 2, 0.22)])
    df = make_embeddings_table(spark, vectors, labels)
    n_true_links = sum(map(len, brute_force_neighbours(vectors, labels).values())) / 2

    def measure_recall(max_attempts):
        config = NNDescentConfig(
            2,
            trees=1,
            group_size=32,
            min_gain=0.5,
            target_recall=0.9,
            max_attempts=max_attempts,
        )
        result = find_near_duplicates(df, 0.93, config)
        return result.recall, result.links.count() / n_true_links

    (initial_estimate, initial_recall), (retry_estimate, retry_recall) = measure_recall(
        1
    ), measure_recall(12)
    assert initial_estimate == initial_recall < 0.9 <= retry_estimate == retry_recall


def test_invalid_vectors_and_mismatched_labels_are_not_linked(spark):
    valid_rows = [
        ([1, 0], 1),
        ([1, 0], 1),
        ([3e38, 1e37], 1),
        ([1, 0], 2),
        ([1, 0, 0], 1),
        ([-1, 0], 1),
    ]
    invalid_rows = [
        (None, 1),
        ([], 1),
        ([0, 0], 1),
        ([1, None], 1),
        ([np.nan, 0], 1),
        ([np.inf, 0], 1),
        ([1, 0], None),
    ] * 2
    df = create_local_table(
        spark,
        [(vec_id, *row) for vec_id, row in enumerate(valid_rows + invalid_rows)],
        COLUMNS,
    )
    actual = collect_by_id(
        find_near_duplicates(make_dirty_table(df, "vec_id"), 0.93).classes,
        "component_id",
        "n_links",
    )
    assert actual == {
        vec_id: (0, 2) if vec_id < 3 else (vec_id, 0) for vec_id in range(20)
    }
    assert find_near_duplicates(df.limit(0), 0.93).classes.count() == 0


def test_counts_all_links_between_dense_clusters_in_different_leaves(spark):
    rng, vectors = np.random.default_rng(3), []
    for cosine in [0.94] * 8 + [0.93] * 10 + [0.9] * 2:
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        for centroid in (base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal):
            vectors.extend(centroid + 0.001 * rng.normal(size=(80, 64)))
    vectors = np.array(vectors + vectors[::50], np.float32)
    labels = np.zeros(len(vectors), int)
    result = find_near_duplicates(
        make_embeddings_table(spark, vectors, labels),
        0.93,
        NNDescentConfig(trees=2, group_size=160),
    )
    actual = collect_by_id(result.classes, "component_id", "n_links")
    ground_truth = brute_force_neighbours(vectors, labels)
    # Approximate search can fail to match a vector to its own cluster. The recall estimate must reflect that miss.
    missed = {i for i in ground_truth if not actual[i][1]}
    assert len(missed) <= 1
    assert actual == find_connected_components(
        {
            i: set() if i in missed else neighbours - missed
            for i, neighbours in ground_truth.items()
        }
    )
    assert result.recall == pytest.approx(
        np.mean([actual[i][1] / len(ground_truth[i]) for i in range(3200)]), abs=1e-6
    )


def test_large_dense_cluster_does_not_stop_search_early(spark):
    vectors, labels = make_clustered_vectors(
        4, [(1, 2000, 0.02), (1500, 1, 0), (80, 2, 0.22)]
    )
    pairs = {
        (a, b)
        for a, neighbours in brute_force_neighbours(vectors, labels).items()
        if len(neighbours) == 1
        for b in neighbours
        if a < b
    }
    config = NNDescentConfig(2, trees=1, group_size=64, min_gain=0.5, target_recall=0.9)
    result = find_near_duplicates(
        make_embeddings_table(spark, vectors, labels), 0.93, config
    )
    recall = len(pairs & {(a, b) for a, b, _ in result.links.collect()}) / len(pairs)
    assert 0.9 <= result.recall <= recall
