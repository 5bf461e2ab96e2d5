"""Split Arrow batches of text into words and hash word n-grams inside Spark tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# Approximate amount of text a task processes at a time, regardless of Spark's input batch size.
SLICE_BYTES = 4 << 20

HASH_BASE = 0x9E3779B97F4A7C15


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty batches of about `SLICE_BYTES` of text."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in size_bounded_slices(batch[column])
            if batch.num_rows
        )


def size_bounded_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive slices whose texts start within `SLICE_BYTES` of each other. Texts must be non-null."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(
        change_mask(byte_offsets // SLICE_BYTES)
    ).tolist() or [0]
    return [slice(start, stop) for start, stop in pairwise([*slice_starts, len(texts)])]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each text's offsets into them. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. The words of text `i` are `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        values = word_lists.flatten()
        is_word = pc.binary_length(values).to_numpy() > 0
        encoded = values.dictionary_encode()
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def distinct_bytes(self) -> list[bytes]:
        return (
            self.vocabulary.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Hashes are stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct_bytes()), np.uint64
        )[self.codes]

    def runs(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and starting word index of each n-gram. N-grams never cross text boundaries."""
        ngram_counts = np.maximum(self.counts - ngram_size + 1, 0)
        return np.repeat(np.arange(len(ngram_counts)), ngram_counts), concat_ranges(
            self.bounds[:-1], ngram_counts
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which holds one value per vocabulary entry, over the words of each text."""
        return np.diff(lengths_to_offsets(word_values[self.codes])[self.bounds])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixing function with full avalanche."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each `hashes[start:stop]`. Prefix sums make the cost independent of span length."""

    def powers(base: int) -> np.ndarray:
        return np.full(len(hashes), base, np.uint64).cumprod()

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(HASH_BASE), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[stops] - prefix_sums[starts])
        * powers(pow(HASH_BASE, -1, 1 << 64))[starts]
    )
