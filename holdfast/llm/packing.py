"""Packing tokenised documents into training sequences with little padding."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.bin_slack import generate_packing_patterns
from holdfast.llm.corpus import get_document_texts
from holdfast.llm.memory import releasing_memory
from holdfast.llm.tokenizing import TextEncoder
from holdfast.llm.words import lengths_to_offsets, concat_ranges, rebatch_by_text_size
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.ranking import with_row_numbers
from holdfast.sources.scratch import materialise_as_parquet
from holdfast.sources.tables import create_local_table

# Token ids are stored as little-endian uint32, which `numpy.frombuffer(ids, "<u4")` reads without copying.
ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
SLOT_SCHEMA = "length bigint, first bigint, stop bigint, per_window bigint, first_sequence bigint, first_offset bigint"


def tokenize_and_split_documents(
    documents: DataFrame,
    tokenizer_path: Path,
    eos_id: int,
    capacity: int,
    encoder_cls: type[TextEncoder] = TextEncoder,
) -> DataFrame:
    """Tokenise each document, append `eos_id`, and split it only if it exceeds `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and the
    binary `ids`. A null or empty text yields only `eos_id`. Rows are deduplicated by `doc_id`, rows with a null
    `doc_id` are dropped, and other columns are ignored.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    @releasing_memory
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_cls(broadcast_tokenizer.value).encode
        for batch in rebatch_by_text_size(batches):
            ids, offsets = encode(batch["text"])
            ids, token_counts = (
                np.insert(ids, offsets[1:], eos_id).astype(ID_TYPE, copy=False),
                np.diff(offsets) + 1,
            )
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            piece_bytes = [
                piece.tobytes()
                for piece in np.split(ids, lengths_to_offsets(lengths)[1:-1])
            ]
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                token_counts[doc_indices],
                piece_bytes,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return get_document_texts(documents).mapInArrow(tokenize_batches, PIECE_SCHEMA)


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece, keyed by `doc_id` and `start`, a zero-based `sequence_id` and a contiguous `offset` within it.

    The packing plan is built from the histogram of `length`, which has at most `capacity` entries, and assigns the
    pieces of each length by rank. Ties are broken by `doc_id` and `start`, so the result is deterministic. Other
    columns, such as the token ids, are preserved, and existing `sequence_id` and `offset` columns are replaced.
    """
    pieces = materialise_as_parquet(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have from 1 to {capacity} tokens"
        )

    slots = create_local_table(
        pieces.sparkSession, list(_generate_slots(histogram, capacity)), SLOT_SCHEMA
    )
    ranked = with_row_numbers(
        pieces.select("length", "doc_id", "start"),
        ["length", "doc_id", "start"],
        "rank",
    )
    piece_slots = ranked.join(broadcast_if_small(slots), "length").filter(
        "rank >= first AND rank < stop"
    )
    assignments = piece_slots.selectExpr(
        "doc_id",
        "start",
        "first_sequence + (rank - first) DIV per_window AS sequence_id",
        "first_offset + (rank - first) % per_window * length AS offset",
    )
    return pieces.join(broadcast_if_small(assignments), ["doc_id", "start"])


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, its binary `ids`, and its `pieces` in order.

    Sequences are padded to `capacity` unless their length is a power of two, which a trainer can batch as is.
    """
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr(
            "sort_array(collect_list(struct(offset, doc_id, start, length, ids))) AS parts"
        ),
    )
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    padding_sql = f"unhex(repeat('{pad_hex}', IF(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens))))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        f"concat(aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)), {padding_sql}) AS ids",
        "transform(parts, part -> struct(part.doc_id, part.start, part.length, part.offset)) AS pieces",
    )


def _generate_slots(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield `SLOT_SCHEMA` rows assigning pieces ranked in [`first`, `stop`) to consecutive sequences, `per_window` each."""
    lengths = sorted(histogram)
    first_ranks = (
        lengths_to_offsets(np.array([histogram[length] for length in lengths])) + 1
    )
    next_rank = dict(zip(lengths, first_ranks.tolist()))
    sequence_id = 0
    for pattern, n_sequences in generate_packing_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_sequences, count, sequence_id, offset
            next_rank[length] += count * n_sequences
            offset += count * length
        sequence_id += n_sequences
