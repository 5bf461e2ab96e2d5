"""Exact substring deduplication of a corpus using super-k-mer partitioning."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from holdfast.llm.corpus import get_document_texts, deduplicate_by_id, valid_text_sql
from holdfast.llm.memory import releasing_memory
from holdfast.llm.spans import merge_spans
from holdfast.llm.super_kmers import (
    WINDOW_RESULT_SCHEMA,
    PACKED_BUCKET_SCHEMA,
    SuperKmerPacker,
    count_bucket,
)
from holdfast.llm.words import (
    Words,
    size_bounded_slices,
    span_hashes,
    rebatch_by_text_size,
)
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.partitioning import salted_join
from holdfast.operators.sampling import SEED
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import checkpoint_small_table

MINIMISER_WORDS = 5
# Target text size per bucket. Buckets up to twice this size are sorted in a single pass.
BUCKET_BYTES = 6 << 20

# N-grams that reach this frequency in a sample of this size make poor minimisers. Sampling only reduces bucket
# skew: every window is counted regardless of which n-grams are flagged, so the result is unaffected.
BALANCING_SAMPLE_BYTES = 16 << 20
MIN_SAMPLE_FREQUENCY = 16

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, and all
    occurrences are removed. The remaining text keeps its whitespace, and text without duplicates is unchanged. Null
    text is treated as empty. Rows are deduplicated by `doc_id`, null IDs are dropped, and other columns are ignored.

    Returns one row per document: `doc_id`, the remaining `text`, the input word count `n_words`, `n_removed`, and
    the removed `spans` as zero-based word positions with an exclusive stop.
    """
    texts = get_document_texts(documents)
    with_spans = texts.join(
        broadcast_if_small(
            merge_spans(find_repeated_spans(texts, window, bucket_bytes))
        ),
        "doc_id",
        "left",
    )
    return with_spans.withColumn(
        "cut", _remove_spans(F.col("text"), F.col("spans"))
    ).selectExpr(
        "doc_id",
        "cut.text",
        "cut.n_words",
        "coalesce(words, 0) AS n_removed",
        "coalesce(spans, array()) AS spans",
    )


def apply_substring_dedup(documents: DataFrame, window: int = 35) -> DataFrame:
    """Deduplicate like `remove_repeated_passages`, but keep all columns and drop documents that become empty.

    `n_chars`, if present, is recomputed for modified text. Rows without duplicates are unchanged, even with null text.
    """
    documents = deduplicate_by_id(documents, "doc_id")
    repeated_spans = broadcast_if_small(
        merge_spans(find_repeated_spans(get_document_texts(documents), window))
    )
    with_spans = documents.select("doc_id", F.struct("*").alias("row")).join(
        repeated_spans, "doc_id", "left"
    )
    cleaned = with_spans.withColumn(
        "cut",
        _remove_spans(
            F.expr(f"IF(spans IS NULL, '', {valid_text_sql('row.text')})"),
            F.col("spans"),
        ),
    )
    updates = {"text": F.col("cut.text"), "n_chars": F.length("cut.text")}

    def build_output_column(field: StructField) -> Column:
        original = F.col("row")[field.name]
        return F.when(F.col("spans").isNull(), original).otherwise(
            updates.get(field.name, original).cast(field.dataType)
        )

    remaining = cleaned.filter("spans IS NULL OR words < cut.n_words")
    return remaining.select(
        *(build_output_column(field).alias(field.name) for field in documents.schema)
    )


def find_repeated_spans(
    texts: DataFrame, window: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return possibly overlapping spans (`doc_id`, `start`, `stop`) whose union covers exactly the repeated windows."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    spark = texts.sparkSession
    minimiser_width = min(MINIMISER_WORDS, window)
    text_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0) + 1").first()[0]
    # On average, the number of consecutive windows sharing a minimiser is half its possible positions in a window.
    expansion_factor = 1 + 2 * (window - 1) / (window - minimiser_width + 2)
    frequent_hashes = _frequent_ngram_hashes(
        texts.sample(min(1.0, BALANCING_SAMPLE_BYTES / text_bytes), SEED),
        minimiser_width,
    )
    packer = SuperKmerPacker(
        window,
        minimiser_width,
        ceil(expansion_factor * text_bytes / bucket_bytes),
        frequent_hashes,
    )

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_bucket(batches, window, 2 * bucket_bytes)

    blocks = texts.mapInArrow(packer.parcels, PACKED_BUCKET_SCHEMA).repartitionById(
        get_shuffle_partitions(spark), "bucket"
    )
    results = checkpoint_small_table(
        blocks.groupBy("bucket").applyInArrow(count_windows, WINDOW_RESULT_SCHEMA),
        after_heavy_work=True,
    )
    confirmed = results.filter("window IS NULL")
    candidates = results.filter("window IS NOT NULL")
    if candidates.isEmpty():
        return confirmed.drop("window")
    duplicates = (
        candidates.groupBy("window").count().filter("count > 1").select("window")
    )
    return confirmed.unionByName(
        salted_join(candidates, duplicates, ["window"], "doc_id", "inner")
    ).drop("window")


def _frequent_ngram_hashes(sample: DataFrame, width: int) -> np.ndarray:
    """Return the hashes of frequent `width`-word n-grams. The result size is bounded by the sample size."""

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.of(batch["text"])
            _, starts = words.runs(width)
            yield pa.record_batch(
                {
                    "run": span_hashes(words.hashes(), starts, starts + width).view(
                        np.int64
                    )
                }
            )

    counts = (
        sample.select("text")
        .mapInArrow(hash_ngrams, "run bigint")
        .groupBy("run")
        .count()
    )
    return (
        counts.filter(F.col("count") >= MIN_SAMPLE_FREQUENCY)
        .toArrow()["run"]
        .to_numpy()
        .view(np.uint64)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove `spans` and return a struct of the remaining `text` and the original word count `n_words`."""

    @F.arrow_udf("text string, n_words bigint")
    @releasing_memory
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            yield pa.concat_arrays(
                [
                    _remove_spans_batch(texts[chunk], spans[chunk])
                    for chunk in size_bounded_slices(texts)
                ]
            )

    return remove_spans_udf(text, spans)


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    cleaned = [
        _remove_spans_from_text(text, doc_spans) if doc_spans else text
        for text, doc_spans in zip(raw_texts, spans.to_pylist(), strict=True)
    ]
    columns = [
        pa.array(cleaned, pa.string()),
        pa.array([len(text.split()) for text in raw_texts], pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words"])


def _remove_spans_from_text(text: bytes, spans: list[dict]) -> bytes:
    """Remove the words in `spans` and their trailing whitespace, then strip the result."""
    is_space = IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [
        0,
        *(word_starts[span[key]] for span in spans for key in ("start", "stop")),
        len(text),
    ]
    return b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    ).strip()
