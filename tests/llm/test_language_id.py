import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_identified_languages,
)
from holdfast.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    collect_by_id,
    make_documents,
    generate_synthetic_text,
    make_dirty_table,
)

SYLLABLES = {
    "aa": "the on er in an re st ou",
    "bb": "der en er ein ch ü ung st",
    "cc": "ко на ст ов ни то",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    # One language has 20 times as much training text. This class imbalance must not bias predictions.
    train_df = make_documents(
        spark, [generate_synthetic_text(rng, SYLLABLES["cc"], 900), None], lang=None
    )
    for lang, count in (("aa", 200), ("bb", 10), ("cc", 10)):
        texts = [
            generate_synthetic_text(rng, SYLLABLES[lang], 100) for _ in range(count)
        ]
        train_df = train_df.union(make_documents(spark, [*texts, None, ""], lang))
    return LanguageModel.fit(
        make_dirty_table(train_df.union(make_documents(spark, ["123"], "no letters")))
    )


@settings(deadline=None, database=None)
@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abcd", max_size=20), min_size=1, max_size=5),
)
def test_phrase_counts_match_greedy_substring_search(reference, texts):
    def count_greedy_phrases(text):
        longest = max(
            length for length in range(len(text) + 1) if text[:length] in reference
        )
        return 1 + count_greedy_phrases(text[max(longest, 1) :]) if text else 0

    columns = np.array(
        [list(text.encode().ljust(20, b"\0")) for text in texts], np.uint8
    ).T
    assert SuffixAutomaton.of(reference.encode()).count_phrases(
        columns
    ).tolist() == list(map(count_greedy_phrases, texts))


def test_predicts_language_of_unseen_texts_regardless_of_label(spark, model):
    rng = random.Random(5)
    languages = list(SYLLABLES) * 40
    texts = [generate_synthetic_text(rng, SYLLABLES[lang], 8) for lang in languages]
    predictions = collect_by_id(
        identify_languages(make_documents(spark, texts, "aa"), model),
        "lang_pred",
        "score",
    )
    assert list(model.automata) == list(SYLLABLES)
    assert [predictions[doc_id][0] for doc_id in range(len(texts))] == languages
    assert all(0.5 < score <= 1 for _, score in predictions.values())


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(6)
    text = generate_synthetic_text(
        rng, SYLLABLES["aa"], 20_000
    ) + generate_synthetic_text(rng, SYLLABLES["bb"], 200_000)
    assert (
        identify_languages(make_documents(spark, [text]), model).first().lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined_and_no_rows_are_dropped(spark, model):
    predictions = identify_languages(
        make_dirty_table(
            make_documents(spark, [None, "", " 12,5 % ", "€ ½ \U0001f600"])
        ),
        model,
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("und", 0.0)] * 9
    assert identify_languages(make_documents(spark, []), model).count() == 0


def test_ties_are_broken_alphabetically(spark):
    df = make_documents(spark, ["same text"], "zz")
    prediction = identify_languages(
        df, LanguageModel.fit(df.union(df.withColumn("lang", F.lit("aa"))))
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("aa", 0.5)


def test_filter_rejects_unknown_scripts_and_leaves_retained_rows_unchanged(
    spark, model
):
    df = make_dirty_table(
        make_documents(
            spark, ["Theoner in anre stou.", "ελληνικά κείμενα", "404", None]
        )
    ).dropna(subset="doc_id")
    assert (
        filter_identified_languages(df, model).collect()
        == df.filter("doc_id = 0").collect()
    )
    empty_model = LanguageModel.fit(make_documents(spark, []))
    assert {
        row.doc_id for row in filter_identified_languages(df, empty_model).collect()
    } == {0, 1}


def test_fit_includes_rare_language_among_many_labels(spark):
    common_df = spark.range(260).selectExpr(
        "id AS doc_id", "'the other one' AS text", "string(id DIV 2) AS lang"
    )
    rare_df = make_documents(spark, ["ελληνικά κείμενα"], "rare").select(
        common_df.columns
    )
    model = LanguageModel.fit(common_df.union(rare_df))
    assert len(model.automata) == 131
    assert identify_languages(rare_df, model).first().lang_pred == "rare"
    assert filter_identified_languages(rare_df, model).count() == 1
