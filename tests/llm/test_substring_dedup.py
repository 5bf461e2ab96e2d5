import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import super_kmers
from holdfast.llm.substring_dedup import remove_repeated_passages, apply_substring_dedup
from holdfast.llm.words import Words, span_hashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    random_words,
    make_dirty_table,
    words_of,
)


def brute_force_substring_dedup(texts, window):
    word_lists = [words_of(text) for text in texts]
    counts = Counter(
        tuple(words[i : i + window])
        for words in word_lists
        for i in range(len(words) - window + 1)
    )
    results = {}
    for doc_id, words in enumerate(word_lists):
        duplicate_starts = [
            i for i in range(len(words)) if counts[tuple(words[i : i + window])] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        results[doc_id] = (
            len(words),
            len(removed_positions),
            [word for pos, word in enumerate(words) if pos not in removed_positions],
        )
    return results


def make_repetitive_texts():
    rng = random.Random(1)
    passage = random_words(rng, 50)
    long_doc = random_words(rng, 3000)
    texts = [
        random_words(rng, rng.randrange(80)) + passage + random_words(rng, 40)
        for _ in range(60)
    ]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 40),
        passage[:34],
        passage[:35],
        ["again"] * 2000,
    ]
    texts += [
        2 * random_words(rng, 36),
        random_words(rng, 900, 2),
        random_words(rng, 500),
    ]
    return [" ".join(words) for words in texts] + [
        "\n\t".join(passage),
        " ".join(passage).upper(),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(35, 1 << 20), (35, 1500), (8, 2000), (1, 3000)]
)
def test_dedup_matches_brute_force_even_when_buckets_overflow(
    spark, window, bucket_bytes
):
    texts = make_repetitive_texts()
    result_df = remove_repeated_passages(
        make_dirty_table(make_documents(spark, texts)), window, bucket_bytes
    )
    actual = collect_by_id(result_df, "n_words", "n_removed", "text")
    assert {
        doc_id: (*counts, words_of(text)) for doc_id, (*counts, text) in actual.items()
    } == brute_force_substring_dedup(texts, window)


def test_dedup_preserves_whitespace_and_other_columns(spark):
    df = make_dirty_table(
        make_documents(
            spark, ["Title\n\na b c\nmiddle  part", " clean\n text ", "a b c", None]
        )
    )
    deduped_df = apply_substring_dedup(df, window=3)
    assert deduped_df.dtypes == df.dtypes
    assert collect_by_id(deduped_df, "text", "n_chars", "spans") == {
        0: ("Title\n\nmiddle  part", 19, "extra"),
        1: (" clean\n text ", 13, "extra"),
        3: (None, 0, "extra"),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).count() == 0


def test_line_shared_by_all_documents_does_not_cause_bucket_skew():
    rng = random.Random(2)
    line = random_words(rng, 20)
    texts = [
        " ".join(random_words(rng, 60) + line + random_words(rng, 60))
        for _ in range(1000)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    words = Words.of(pa.array([" ".join(line)]))
    _, starts = words.runs(5)

    def get_max_bucket_size(frequent_hashes):
        (packed_batch,) = super_kmers.SuperKmerPacker(
            35, 5, 100, frequent_hashes
        ).parcels([batch])
        return max(packed_batch["entries"].to_pylist())

    assert get_max_bucket_size(np.empty(0, np.uint64)) > 500
    assert get_max_bucket_size(span_hashes(words.hashes(), starts, starts + 5)) < 150


def test_hash_collisions_do_not_produce_false_duplicates(monkeypatch):
    batch = pa.record_batch({"doc_id": [0, 1, 2], "text": ["a b c", "x y z", "q a b"]})
    packed_batches = list(
        super_kmers.SuperKmerPacker(2, 1, 1, np.empty(0, np.uint64)).parcels([batch])
    )
    monkeypatch.setattr(
        super_kmers,
        "span_hashes",
        lambda hashes, starts, stops: np.zeros(len(starts), np.uint64),
    )
    duplicate_spans = pa.Table.from_batches(
        super_kmers.count_bucket(packed_batches, 2, 1 << 20)
    ).to_pylist()
    assert sorted(
        (row["doc_id"], row["start"], row["stop"]) for row in duplicate_spans
    ) == [(0, 0, 2), (2, 1, 3)]
