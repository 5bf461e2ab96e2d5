import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import tokenizing
from holdfast.llm.bin_slack import best_subset_sum, generate_packing_patterns
from holdfast.llm.packing import (
    assemble_sequences,
    tokenize_and_split_documents,
    assign_pieces_to_sequences,
)
from holdfast.llm.tokenizing import TextEncoder, WordEncoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_synthetic_text,
    make_dirty_table,
)

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(0, 4), max_size=5)


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.integers(0, 60))
def test_best_subset_sum_matches_brute_force(available, capacity):
    sums = (
        np.dot(list(available), counts)
        for counts in product(*(range(n + 1) for n in available.values()))
    )
    subset = best_subset_sum(available, capacity)
    assert subset <= Counter(available)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.sampled_from([1, 7, 10**12]))
def test_patterns_respect_capacity_and_cover_all_items_at_any_scale(histogram, factor):
    histogram, packed_counts = {
        length: count * factor for length, count in histogram.items()
    }, Counter()
    for pattern, n_bins in generate_packing_patterns(histogram, 30):
        assert sum(pattern.elements()) <= 30
        packed_counts.update(
            {length: count * n_bins for length, count in pattern.items()}
        )
    assert packed_counts == Counter(histogram)


def test_minimum_bin_slack_uses_two_bins_where_first_fit_needs_three():
    assert list(generate_packing_patterns({3: 2, 2: 4}, 7)) == [
        (Counter({3: 1, 2: 2}), 2)
    ]


def test_word_encoder_matches_text_encoder(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_WORDS", 500)
    tokenizer_json = resolve_tokenizer_path("word_bpe_49k.json").read_text()
    rng = random.Random(7)
    text_encoder = TextEncoder(tokenizer_json)
    word_encoder = WordEncoder(tokenizer_json)
    parts = [
        *"aBs.,'!1İΣé中  \n\t\x00\x1c\x85 ́ \U0001f600",
        "'ll",
        "the",
        " The",
        "<|endoftext|>",
    ]
    for _ in range(10):
        texts = pa.array(
            ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(200)]
        )
        assert all(
            map(np.array_equal, text_encoder.encode(texts), word_encoder.encode(texts))
        )


@pytest.mark.parametrize(
    ("name", "encoder"),
    [("word_bpe_49k.json", WordEncoder), ("byte_bpe_50k.json", TextEncoder)],
)
def test_packing_round_trips_all_documents_with_low_padding(spark, name, encoder):
    rng = random.Random(8)
    texts = [
        generate_synthetic_text(rng, "the on er in an", rng.randrange(1, 90))
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, *["one length for many"] * 150]
    pieces_df = tokenize_and_split_documents(
        make_dirty_table(make_documents(spark, texts)),
        resolve_tokenizer_path(name),
        1,
        100,
        encoder,
    )
    sequences = assemble_sequences(
        assign_pieces_to_sequences(pieces_df, 100), 100, pad_id=7
    ).collect()

    recovered = defaultdict(dict)
    for sequence in sequences:
        token_ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            recovered[piece.doc_id][piece.start] = token_ids[
                offset : (offset := offset + piece.length)
            ]
        assert token_ids[offset:] == [7] * (
            0 if offset.bit_count() == 1 else 100 - offset
        )
        assert offset == sequence.n_tokens <= 100
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    for doc_id, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert recovered[doc_id] == {
            start: token_ids[start : start + 100]
            for start in range(0, len(token_ids), 100)
        }
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert sum(sequence.n_tokens for sequence in sequences) > 0.99 * 100 * len(
        sequences
    )


def test_empty_input_returns_no_rows_and_oversized_pieces_raise(spark):
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    assert (
        assign_pieces_to_sequences(
            tokenize_and_split_documents(
                make_documents(spark, []), tokenizer_path, 1, 8
            ),
            8,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="from 1 to 2 tokens"):
        assign_pieces_to_sequences(
            tokenize_and_split_documents(
                make_documents(spark, ["a b c"]), tokenizer_path, 1, 8
            ),
            2,
        )
