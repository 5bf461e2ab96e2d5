"""Tokenise text inside Spark tasks using a `tokenizers` definition file."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from holdfast.llm.words import Words, lengths_to_offsets, concat_ranges, to_bytes
from holdfast.operators.matrices import iter_slices

# A task clears its cache of encoded words once it exceeds this many entries.
MAX_KNOWN_WORDS = 1 << 20
WORDS_PER_CALL = 256
# Unicode composition and lowercasing preserve the length of words matching this pattern.
PLAIN_WORD = "^[!-~À-ÿ]+$"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder` (default: TOKENIZER_DIR). Executors do not need a copy."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. No special tokens are added."""
        encoded = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids = np.concatenate([np.array(token_ids, np.uint32) for token_ids in encoded])
        return ids, lengths_to_offsets(
            np.array([len(token_ids) for token_ids in encoded])
        )


class WordEncoder(TextEncoder):
    """Caches token ids per distinct word. Several times faster, but requires a tokenizer that discards whitespace."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        vocab = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        self.token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self.token_bytes[list(vocab.values())] = [
            len(token.removesuffix(suffix)) for token in vocab
        ]
        raw_ids, normalised_ids = (
            self.tokenizer.encode(text).ids for text in ("Yes, It is.", "yes , it is .")
        )
        self.ignores_spelling = raw_ids == normalised_ids
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > MAX_KNOWN_WORDS:
            self._forget()
        words = Words.of(
            _normalise_case_and_punctuation(texts) if self.ignores_spelling else texts
        )
        cache_indices = np.array(
            pc.index_in(words.vocabulary, self.known).fill_null(-1)
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.vocabulary.take(misses), PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        for indices, encode_fn in (
            (misses[is_plain], self._encode_joined),
            (misses[~is_plain], self._encode_apart),
        ):
            cache_indices[indices] = self._learn(
                words.vocabulary.take(indices), encode_fn
            )
        starts = self.bounds[cache_indices]
        lengths = self.bounds[cache_indices + 1] - self.bounds[cache_indices]
        return self.ids[
            concat_ranges(starts[words.codes], lengths[words.codes])
        ], lengths_to_offsets(words.sums(lengths))

    def _learn(self, words: pa.Array, encode_fn: Callable) -> np.ndarray:
        """Encode and cache new words, and return their cache indices."""
        start_index = len(self.known)
        ids = [self.ids]
        lengths = [np.diff(self.bounds)]
        for chunk in iter_slices(len(words), WORDS_PER_CALL):
            chunk_ids, chunk_lengths = encode_fn(
                words[chunk].to_numpy(zero_copy_only=False).tolist()
            )
            ids.append(chunk_ids)
            lengths.append(chunk_lengths)
        self.known = pa.concat_arrays([self.known, words.cast(self.known.type)])
        self.ids, self.bounds = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        return np.arange(start_index, len(self.known))

    def _encode_apart(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as pre-tokenised input. Return the token ids and the token count per word."""
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        word_ids = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, np.uint32), np.bincount(
            word_ids, minlength=len(words)
        )

    def _encode_joined(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode twice as fast by skipping offset tracking. Fall back to `_encode_apart` if byte lengths misalign."""
        joined = " ".join([*words, ""])
        ids = np.array(
            self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids,
            np.uint32,
        )
        word_ends = np.flatnonzero(
            np.frombuffer(joined.encode(), np.uint8) == ord(" ")
        ) - np.arange(len(words))
        token_ends = lengths_to_offsets(self.token_bytes[ids])
        split_indices = token_ends.searchsorted(word_ends)
        if (
            split_indices[-1] != len(ids)
            or (token_ends[split_indices] != word_ends).any()
        ):
            return self._encode_apart(words)
        return ids, np.diff(split_indices, prepend=0)

    def _forget(self) -> None:
        self.known, self.ids, self.bounds = (
            pa.array([], pa.string()),
            np.empty(0, np.uint32),
            np.zeros(1, np.int64),
        )


def _normalise_case_and_punctuation(texts: pa.Array) -> pa.Array:
    """Normalise text such as "Word," to "word ,", which reduces the number of distinct words by a third."""
    data, offsets = to_bytes(texts)
    data, is_lower = data.copy(), (data >= ord("a")) & (data <= ord("z"))
    capitals = (
        np.flatnonzero(
            (data[1:-1] >= ord("A")) & (data[1:-1] <= ord("Z")) & is_lower[2:]
        )
        + 1
    )
    data[capitals[data[capitals - 1] <= ord(" ")]] += ord("a") - ord("A")
    punctuation = (
        np.flatnonzero(
            ((data[1:] == ord(".")) | (data[1:] == ord(","))) & is_lower[:-1]
        )
        + 1
    )
    spaced = np.insert(data, punctuation, ord(" "))
    offsets = offsets + punctuation.searchsorted(offsets)
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(spaced)
    )
