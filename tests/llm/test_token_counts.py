from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from holdfast.llm.token_counts import PieceCounter, count_tokens
from holdfast.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_dirty_table,
    words_of,
)

VOCABULARIES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=12)


def brute_force_wordpiece(word, initial_vocab, continuation_vocab):
    """Count tokens by naive greedy longest matching. Return 0 if the word cannot be tokenized."""
    n_pieces, start = 0, 0
    while start < len(word):
        vocab = continuation_vocab if n_pieces else initial_vocab
        stop = next(
            (
                stop
                for stop in range(start + 50, start - 1, -1)
                if word[start:stop] in vocab
            ),
            None,
        )
        if stop is None:
            return 0
        n_pieces, start = n_pieces + 1, stop
    return n_pieces


@settings(deadline=None, database=None, max_examples=400)
@given(
    VOCABULARIES,
    VOCABULARIES,
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=10),
)
def test_counts_equal_greedy_longest_matching(initial_vocab, continuation_vocab, words):
    counter = PieceCounter.from_wordpiece(
        [*initial_vocab, *(f"##{piece}" for piece in continuation_vocab)]
    )
    words += [
        first + second + third
        for first in initial_vocab
        for second in continuation_vocab
        for third in continuation_vocab
    ]
    assert [counter.count(word.encode()) for word in words] == [
        brute_force_wordpiece(w, initial_vocab, continuation_vocab) for w in words
    ]


def test_counts_document_tokens_with_sentencepiece_vocabulary(spark):
    model_path = resolve_tokenizer_path("piece_bpe_32k.model")
    pieces = SentencePieceProcessor(model_file=str(model_path)).id_to_piece(
        list(range(259, 32_000))
    )
    initial_vocab = {piece[1:].encode() for piece in pieces if piece[0] == "▁"}
    continuation_vocab = {piece.encode() for piece in pieces if piece[0] != "▁"} | {
        bytes([byte]) for byte in range(256)
    }
    texts = [
        *EDGE_CASE_TEXTS,
        "Unbelievably, tokenization works.\nStraße 東京 \U000e0041",
    ]
    counts_df = count_tokens(
        make_documents(spark, texts), PieceCounter.from_sentencepiece(model_path)
    )
    assert collect_by_id(counts_df, "n_words", "n_tokens", "n_unknown") == {
        doc_id: (
            len(words),
            sum(
                brute_force_wordpiece(word.encode(), initial_vocab, continuation_vocab)
                for word in words
            ),
            0,
        )
        for doc_id, words in enumerate(map(words_of, texts))
    }


def test_unknown_word_counts_as_one_token_and_no_rows_are_dropped(spark):
    counter = PieceCounter.from_wordpiece(["un", "##able", "##a"])
    actual = (
        count_tokens(
            make_dirty_table(make_documents(spark, ["unable unab un"])), counter
        )
        .drop("doc_id")
        .collect()
    )
    assert actual == [(3, 4, 1)] * 3
    assert count_tokens(make_documents(spark, []), counter).count() == 0
