"""Benchmark contamination detection for training documents, using only DataFrame functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import get_document_texts, valid_text_sql
from holdfast.llm.positional_index import PositionalIndex, extract_index_terms
from holdfast.llm.spans import merge_spans
from holdfast.operators.joins import lookup_join
from holdfast.sources.scratch import checkpoint_small_table


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Flag the words in `documents` covered by a match of any benchmark n-gram of `window` words.

    Text is tokenised on non-alphanumeric ASCII characters, with A-Z lowercased. An item shorter than `window` yields
    one n-gram, and text that is null or has no words yields none. `slop` also allows matches whose words are shifted
    by up to that many positions. Documents are deduplicated by `doc_id`, and those with a null id are dropped.
    Benchmark rows with the same `item_id` count as one item; rows with a null id still match but are not listed.

    Returns one row per document: `doc_id`, `n_words`, `n_hit`, the matched `spans` as zero-based word positions with
    an exclusive stop, the sorted matching `item_ids`, and `contaminated`. Other input columns are ignored.
    """
    ngrams = checkpoint_small_table(benchmark_windows(benchmark, window))
    phrases = checkpoint_small_table(
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    index = PositionalIndex.build(
        get_document_texts(documents),
        terms=phrases.selectExpr("explode(terms) AS term"),
    )
    matches = checkpoint_small_table(index.search(phrases, slop))

    phrase_items = lookup_join(ngrams, phrases, ["terms"], "item_id", "inner").select(
        "phrase_id", "item_id"
    )
    doc_items = (
        lookup_join(matches, phrase_items, ["phrase_id"], "doc_id", "inner")
        .select("doc_id", "item_id")
        .distinct()
    )
    items_by_doc = doc_items.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids")
    )
    joined = (
        index.lengths()
        .join(merge_spans(matches), "doc_id", "left")
        .join(items_by_doc, "doc_id", "left")
    )
    return joined.selectExpr(
        "doc_id",
        "n_words",
        "coalesce(words, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
        "words IS NOT NULL AS contaminated",
    )


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct word n-grams of each benchmark item as (`item_id`, `terms`) rows."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select(
        "item_id", extract_index_terms(F.expr(valid_text_sql("text"))).alias("words")
    )
    starts_sql = (
        f"explode(sequence(1, greatest(size(words) - {window} + 1, 1))) AS first"
    )
    ngrams = items.selectExpr("*", starts_sql).selectExpr(
        "item_id", f"slice(words, first, {window}) AS terms"
    )
    return ngrams.filter("size(terms) > 0").distinct()
