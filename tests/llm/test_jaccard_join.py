import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jaccard_join
from holdfast.llm.classes import in_tiles
from holdfast.llm.jaccard_join import jaccard_classes
from holdfast.llm.prefix_tree import PrefixTree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    find_connected_components,
    make_documents,
    apply_random_edits,
    random_words,
    make_dirty_table,
    words_of,
)


def brute_force_jaccard_clusters(texts, width, percent):
    def make_shingles(words):
        return (
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            if words
            else set()
        )

    shingle_sets = [make_shingles(words_of(ascii_lower(text))) for text in texts]
    adjacency = {
        i: {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= percent * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    }
    return {
        doc_id: (len(shingle_sets[doc_id]), *component_info)
        for doc_id, component_info in find_connected_components(adjacency).items()
    }


def make_near_duplicate_texts(seed):
    """Generate clusters near the similarity threshold, a large cluster, a transitive chain, and texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for length, n_copies, max_edits in [
        (2, 4, 1),
        (9, 6, 1),
        (40, 8, 2),
        (120, 70, 3),
        (600, 8, 16),
        (1500, 4, 30),
    ]:
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(n_copies)
        ]
    chain = random_words(rng, 400)
    passage = random_words(rng, 60)
    texts += [chain[start : start + 200] for start in range(0, 200, 9)]
    texts += [passage + random_words(rng, rng.randint(1, 30)) for _ in range(30)]
    texts += [random_words(rng, 30, vocabulary=2) for _ in range(20)]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "block"),
    [(3, 90, 1 << 18), (5, 80, 4000), (1, 45, 9000), (2, 100, 999)],
)
def test_clusters_and_link_counts_match_brute_force(spark, width, percent, block):
    texts = make_near_duplicate_texts(width)
    clusters_df = jaccard_classes(
        make_dirty_table(make_documents(spark, texts)),
        width,
        percent,
        block_shingles=block,
    )
    assert collect_by_id(
        clusters_df, "n_shingles", "component_id", "n_links"
    ) == brute_force_jaccard_clusters(texts, width, percent)


def test_clustering_without_link_counts_is_exact_and_limits_comparisons(
    spark, monkeypatch
):
    rng, tile_row_counts = random.Random(11), []
    original = random_words(rng, 150)
    texts = [
        " ".join([*original, f"variant{i}"]) for i in range(500)
    ] + make_near_duplicate_texts(5)
    texts += [
        " ".join(apply_random_edits(rng, original, n_edits))
        for n_edits in (3, 4, 5, 6)
        for _ in range(6)
    ]

    def in_tiles_spy(*args):
        tile_row_counts.append(in_tiles(*args).count())
        return in_tiles(*args)

    monkeypatch.setattr(jaccard_join, "in_tiles", in_tiles_spy)
    actual = collect_by_id(
        jaccard_classes(
            make_documents(spark, texts), count_links=False, block_shingles=3000
        ),
        "component_id",
    )
    assert actual == {
        doc_id: component
        for doc_id, (_, component, _) in brute_force_jaccard_clusters(
            texts, 5, 80
        ).items()
    }
    assert sum(tile_row_counts) < 10 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    clusters_df = jaccard_classes(
        make_documents(spark, [" ".join(words[:length]) for length in (12, 11, 10)]),
        3,
        90,
    )
    assert collect_by_id(clusters_df, "n_shingles", "component_id", "n_links") == {
        0: (10, 0, 1),
        1: (9, 0, 1),
        2: (8, 2, 0),
    }


def test_empty_input_returns_no_rows(spark):
    assert jaccard_classes(make_documents(spark, [])).count() == 0


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=12),
    st.integers(30, 100),
    st.data(),
)
def test_prefix_tree_finds_similar_sets_with_eligible_first_common_element(
    sets, percent, data
):
    eligible_mask = np.array(
        data.draw(st.lists(st.booleans(), min_size=12, max_size=12))
    )
    tree = PrefixTree(percent)
    paths = [np.array(sorted(members)) for members in sets]
    for set_id, path in enumerate(paths):
        tree.insert(set_id, path, len(path))
    matches = tree.similar(
        paths, np.array([len(path) for path in paths]), eligible_mask
    )
    assert sorted((i, j) for i, probes in matches for j in probes) == [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets)
        if 100 * len(a & b) >= percent * len(a | b) and eligible_mask[min(a & b)]
    ]
