"""Cleaning pipeline stages. Each takes a Spark session, the previous stage's documents and the source directory.

All stages except packing preserve the input columns. From near-duplicate removal onward, `doc_id` is unique, as
enforced by `deduplicate_by_id`. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.corpus import deduplicate_by_id, read_corpus, exclude_ids
from holdfast.llm.decontamination import find_contamination
from holdfast.llm.jaccard_join import jaccard_classes
from holdfast.llm.language_id import LanguageModel, filter_identified_languages
from holdfast.llm.packing import assign_pieces_to_sequences
from holdfast.llm.queries import SEQUENCE_TOKENS, token_pieces
from holdfast.llm.substring_dedup import apply_substring_dedup


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents, then drop documents with no identified language or with null or empty text."""
    return filter_identified_languages(docs, LanguageModel.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` per cluster (80% Jaccard, five-word shingles) and all documents with no words."""
    docs = deduplicate_by_id(docs, "doc_id")
    clusters = jaccard_classes(docs, width=5, percent=80, count_links=False)
    return exclude_ids(docs, clusters.filter("doc_id != component_id"), "doc_id")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 35 words, and drop documents that become empty as a result."""
    return apply_substring_dedup(docs, window=35)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the source directory's `benchmark` table."""
    docs = deduplicate_by_id(docs, "doc_id")
    contamination = find_contamination(
        docs, read_corpus(spark, sf_dir, "benchmark"), window=10
    )
    return exclude_ids(docs, contamination.filter("contaminated"), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each a sequence position. `assemble_sequences` concatenates them."""
    return assign_pieces_to_sequences(
        token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )
