import random
import re

from holdfast.llm.corpus import get_document_texts
from holdfast.llm.decontamination import find_contamination
from holdfast.llm.positional_index import PositionalIndex
from holdfast.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_documents,
    apply_random_edits,
    random_words,
    make_dirty_table,
)

ITEM_COLUMNS = "item_id bigint, text string"


def brute_force_contamination(texts, items, ngram_size):
    def tokenise(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_tokens = [(item_id, tokenise(text)) for item_id, text in items]
    ngrams = [
        (item_id, tokens[i : i + ngram_size])
        for item_id, tokens in item_tokens
        if tokens
        for i in range(max(len(tokens) - ngram_size + 1, 1))
    ]
    results = {}
    for doc_id, words in enumerate(map(tokenise, texts)):
        hits = [
            (item_id, i, len(ngram))
            for item_id, ngram in ngrams
            for i in range(len(words))
            if words[i : i + len(ngram)] == ngram
        ]
        hit_positions = {
            start + offset for _, start, length in hits for offset in range(length)
        }
        results[doc_id] = (
            len(words),
            len(hit_positions),
            sorted({item_id for item_id, *_ in hits} - {None}),
            bool(hits),
        )
    return results


def test_contamination_matches_brute_force(spark):
    rng = random.Random(3)
    questions = [
        random_words(rng, length, vocabulary=30) for length in (2, 3, 9, 10, 11, 25, 40)
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(questions)]
    items += [
        items[4],
        (7, items[5][1]),
        (8, None),
        (9, "?!"),
        (10, "É"),
        (11, "la " * 12),
        (None, "nameless item"),
    ]
    texts = [
        ", ".join(
            random_words(rng, 15, 30)
            + apply_random_edits(rng, words, num_edits)
            + random_words(rng, 5, 30)
        ).title()
        for words in questions
        for num_edits in (0, 0, 1, 3)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "é",
        "LA-" * 500,
        "...A nameless_item",
        f"{items[3][1]}\n{items[3][1]}",
    ]
    result_df = find_contamination(
        make_dirty_table(make_documents(spark, texts)),
        create_local_table(spark, items, ITEM_COLUMNS),
    )
    assert collect_by_id(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == brute_force_contamination(texts, items, 10)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result_df = find_contamination(
        make_documents(spark, ["a b"]), create_local_table(spark, [], ITEM_COLUMNS)
    )
    assert [tuple(row) for row in result_df.collect()] == [(0, 2, 0, [], [], False)]
    assert (
        find_contamination(
            make_documents(spark, []),
            create_local_table(spark, [(1, "a b")], ITEM_COLUMNS),
        ).count()
        == 0
    )


def test_saved_index_supports_phrase_and_proximity_queries(spark, tmp_path):
    texts = [
        "so the quick brown fox",
        "the quick old brown fox",
        "the quick very old brown fox",
        "brown the quick",
    ]
    PositionalIndex.build(
        get_document_texts(make_documents(spark, texts)), str(tmp_path / "index")
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    phrases = create_local_table(
        spark,
        [(1, ["the", "quick", "brown", "fox"])],
        "phrase_id bigint, terms array<string>",
    )
    assert collect_by_id(index.lengths(), "n_words") == {0: 5, 1: 5, 2: 6, 3: 3}
    assert collect_by_id(index.search(phrases).drop("phrase_id"), "start", "stop") == {
        0: (1, 5)
    }
    assert collect_by_id(
        index.search(phrases, slack=1).drop("phrase_id"), "start", "stop"
    ) == {0: (1, 5), 1: (0, 5)}
