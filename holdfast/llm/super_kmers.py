"""Pack sliding word windows into super-k-mers and detect duplicate windows within each bucket.

A window's minimiser is its lowest-ranked short n-gram, so identical windows have identical minimisers. Consecutive
windows usually share a minimiser, and each such group (a super-k-mer) is shuffled as a single string. This shuffles
about three times the input text, whereas shuffling windows individually would multiply it by the window length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from holdfast.llm.memory import releasing_memory
from holdfast.llm.words import (
    Words,
    lengths_to_offsets,
    change_mask,
    mix64,
    span_hashes,
    rebatch_by_text_size,
    to_bytes,
)

PACKED_BUCKET_SCHEMA = "bucket int, entries int, packed binary"
# A span with a null `window` is a confirmed duplicate. Otherwise it is a candidate, confirmed if that text recurs.
WINDOW_RESULT_SCHEMA = "doc_id bigint, start int, stop int, window binary"

# Source location of a super-k-mer, and whether the entire super-k-mer is already a known duplicate.
ORIGIN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("windows", "u1"), ("repeated", "?")]
)
# Periodic text can keep the same minimiser indefinitely. This cap splits it into equal pieces that are deduplicated.
MAX_WINDOWS = 240


@dataclass(frozen=True)
class SuperKmerPacker:
    """Packs documents into one compressed block of super-k-mers per bucket and input batch."""

    window: int
    minimiser: int
    buckets: int
    frequent: np.ndarray

    @releasing_memory
    def parcels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in rebatch_by_text_size(batches):
            origins, strings, keys = self._super_kmers(batch)
            if not strings:
                continue
            # Shuffle only the first copy of each string. Duplicates send just their origin, which can go to any bucket.
            codes = (
                pa.array(strings, pa.large_binary())
                .dictionary_encode()
                .indices.to_numpy()
            )
            is_first = change_mask(np.maximum.accumulate(codes))
            origins["repeated"] = np.bincount(codes)[codes] > 1
            strings = np.where(is_first, np.array(strings, object), b"")
            keys = np.where(is_first, keys, origins["doc_id"].astype(np.uint64))

            buckets = (mix64(keys) % np.uint64(self.buckets)).astype(np.int32)
            order = np.argsort(buckets, kind="stable")
            bucket_starts = np.flatnonzero(change_mask(buckets[order]))
            groups = np.split(order, bucket_starts[1:])
            packed = [
                compress(origins[group].tobytes() + b"\n".join(strings[group]))
                for group in groups
            ]
            entry_counts = pa.array([len(group) for group in groups], pa.int32())
            yield pa.record_batch(
                {
                    "bucket": buckets[order[bucket_starts]],
                    "entries": entry_counts,
                    "packed": packed,
                }
            )

    def _super_kmers(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """Return the origin, space-joined text and minimiser of each super-k-mer."""
        words = Words.of(batch["text"])
        doc_indices, starts = words.runs(self.window)
        positions = np.arange(max(len(words.codes) - self.minimiser + 1, 0))
        hashes = span_hashes(words.hashes(), positions, positions + self.minimiser)
        # Rank frequent n-grams last to avoid skew from all windows around a common line landing in one bucket.
        is_frequent = pc.is_in(pa.array(hashes), pa.array(self.frequent)).to_numpy(
            zero_copy_only=False
        )
        ranks = hashes >> np.uint64(1) | is_frequent.astype(np.uint64) << np.uint64(63)
        minimisers = _sliding_minimum(ranks, self.window - self.minimiser + 1)[starts]

        indices = np.arange(len(starts))
        run_offsets = indices - np.maximum.accumulate(
            indices * (change_mask(minimisers) | change_mask(doc_indices))
        )
        first_windows = np.flatnonzero(run_offsets % MAX_WINDOWS == 0)
        doc_indices, starts, window_counts = (
            doc_indices[first_windows],
            starts[first_windows],
            np.diff(first_windows, append=len(indices)),
        )
        origins = np.zeros(len(first_windows), ORIGIN_DTYPE)
        origins["doc_id"], origins["start"] = (
            batch["doc_id"].to_numpy()[doc_indices],
            starts - words.bounds[doc_indices],
        )
        origins["windows"] = window_counts

        padded_vocabulary = pc.binary_join_element_wise(
            words.vocabulary.cast(pa.string()), "", " "
        )
        data, offsets = to_bytes(padded_vocabulary.take(words.codes))
        text = data.tobytes()
        ends = offsets[starts + window_counts + self.window - 1] - 1
        return (
            origins,
            [text[a:b] for a, b in zip(offsets[starts].tolist(), ends.tolist())],
            minimisers[first_windows],
        )


@releasing_memory
def count_bucket(
    batches: Iterator[pa.RecordBatch], window: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows in one bucket and yield batches matching `WINDOW_RESULT_SCHEMA`.

    A bucket larger than `max_bytes` is sorted in chunks. Each chunk then also emits its distinct windows so that
    Spark can detect duplicates across chunks.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    origins = []
    texts = []
    buffered_bytes = 0
    overflowed = False
    for batch in batches:
        for n_entries, packed in zip(
            batch["entries"].to_pylist(), batch["packed"], strict=True
        ):
            if buffered_bytes > max_bytes:
                yield from _count_partition_windows(
                    origins, texts, window, hand_on=True
                )
                origins = []
                texts = []
                buffered_bytes = 0
                overflowed = True
            payload = decompress(packed.as_buffer())
            origins.append(payload[: n_entries * ORIGIN_DTYPE.itemsize])
            texts.append(payload[n_entries * ORIGIN_DTYPE.itemsize :])
            buffered_bytes += len(payload)
    yield from _count_partition_windows(origins, texts, window, hand_on=overflowed)


def _count_partition_windows(
    headers: list[bytes], texts: list[bytes], window: int, hand_on: bool
) -> Iterator[pa.RecordBatch]:
    origins = np.frombuffer(b"".join(headers), ORIGIN_DTYPE)
    words = Words.of(
        pc.split_pattern(pa.array(texts, pa.binary()), "\n").flatten().view(pa.string())
    )
    entry_indices, starts = words.runs(window)
    order, is_first = _argsort_windows(words.codes, starts, window)
    doc_ids = origins["doc_id"][entry_indices]
    positions = origins["start"][entry_indices] + starts - words.bounds[entry_indices]

    known_repeats = origins[origins["repeated"]]
    yield _build_result_batch(
        known_repeats["doc_id"],
        known_repeats["start"],
        known_repeats["start"] + known_repeats["windows"] + (window - 1),
    )

    is_repeated = np.zeros(len(starts), bool)
    is_repeated[order[~is_first]] = is_repeated[order[:-1][~is_first[1:]]] = True
    new_repeats = np.flatnonzero(is_repeated & ~origins["repeated"][entry_indices])
    run_starts = np.flatnonzero(
        change_mask(starts[new_repeats] - np.arange(len(new_repeats)))
    )
    first_windows = new_repeats[run_starts]
    run_lengths = np.diff(run_starts, append=len(new_repeats))
    yield _build_result_batch(
        doc_ids[first_windows],
        positions[first_windows],
        positions[first_windows] + run_lengths + window - 1,
    )

    if hand_on:
        distinct_indices = order[is_first]
        for start, stop in pairwise(
            [*range(0, len(distinct_indices), 1 << 14), len(distinct_indices)]
        ):
            rows = distinct_indices[start:stop]
            window_words = words.vocabulary.take(
                words.codes[starts[rows, None] + np.arange(window)].ravel()
            )
            word_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(np.full(len(rows), window)).astype(np.int32),
                window_words,
            )
            yield _build_result_batch(
                doc_ids[rows],
                positions[rows],
                positions[rows] + window,
                pc.binary_join(word_lists, " "),
            )


def _argsort_windows(
    codes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group identical windows, and a mask marking the first window of each group.

    Windows are sorted by hash, and adjacent windows with equal hashes are compared word by word. On a hash
    collision, this falls back to sorting by the words themselves.
    """
    hashes = span_hashes(
        mix64(codes.astype(np.uint64) + np.uint64(1)), starts, starts + window
    )
    order = np.argsort(hashes)
    is_first = change_mask(hashes[order])
    curr_starts = starts[order[~is_first]]
    prev_starts = starts[order[:-1][~is_first[1:]]]
    if all(
        np.array_equal(codes[offset:][curr_starts], codes[offset:][prev_starts])
        for offset in range(window)
    ):
        return order, is_first
    _, group_ids = np.unique(
        codes[starts[:, None] + np.arange(window)], axis=0, return_inverse=True
    )
    order = np.argsort(group_ids)
    return order, change_mask(group_ids[order])


def _build_result_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    windows: pa.Array | None = None,
):
    windows = (
        pa.nulls(len(doc_ids), pa.binary())
        if windows is None
        else windows.cast(pa.binary())
    )
    columns = [
        doc_ids.astype(np.int64),
        starts.astype(np.int32),
        stops.astype(np.int32),
        windows,
    ]
    return pa.record_batch(columns, names=["doc_id", "start", "stop", "window"])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of `width` values in O(log `width`) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
