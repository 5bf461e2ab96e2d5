"""Corpus jobs. Each applies one operator with production settings to a table in the source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.corpus import read_corpus
from holdfast.llm.decontamination import find_contamination
from holdfast.llm.embedding_dedup import find_near_duplicates
from holdfast.llm.html_extraction import extract_main_text
from holdfast.llm.jaccard_join import jaccard_classes
from holdfast.llm.language_id import LanguageModel, identify_languages
from holdfast.llm.packing import (
    tokenize_and_split_documents,
    assign_pieces_to_sequences,
)
from holdfast.llm.substring_dedup import remove_repeated_passages
from holdfast.llm.token_counts import PieceCounter, count_tokens
from holdfast.llm.tokenizing import WordEncoder, resolve_tokenizer_path
from holdfast.llm.warc import RECORD_ID, read_archives, write_archives
from holdfast.llm.words import WORD
from holdfast.sources.scratch import create_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from each row of `pages`."""
    return extract_main_text(
        read_corpus(spark, sf_dir, "pages").select("page_id", "url", "html")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. One third are excluded from training (`held_out`) to measure accuracy."""
    documents = read_corpus(spark, sf_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    predictions = identify_languages(
        documents, LanguageModel.fit(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "phrase_bytes"
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component and link count at 90% Jaccard similarity of three-word shingles."""
    return jaccard_classes(read_corpus(spark, sf_dir, "documents"), width=3, percent=90)


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split the token IDs into pieces that fit in a training sequence."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return tokenize_and_split_documents(
        documents, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS, WordEncoder
    )


def packing_plan(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document pieces to 2,048-token sequences, replacing each piece's token IDs with a checksum."""
    pieces = token_pieces(read_corpus(spark, sf_dir, "documents"), tokenizer_dir)
    with_checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_pieces_to_sequences(with_checksums, SEQUENCE_TOKENS)


def archived_pages(
    spark: SparkSession, sf_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write `pages` as WARC archives to a new directory, read them back, and return each record's metadata."""
    archive_dir = archive_dir or create_scratch_folder(spark, "archives").path
    page_id_pattern = RECORD_ID.format("(.+)")
    write_archives(read_corpus(spark, sf_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        F.regexp_extract("record_id", page_id_pattern, 1)
        .cast("bigint")
        .alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", page_id_pattern, 1)
        .cast("bigint")
        .alias("refers_to"),
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's cluster and link count at 0.93 cosine similarity within its label, plus audited recall."""
    result = find_near_duplicates(
        read_corpus(spark, sf_dir, "embeddings"), threshold=0.93
    )
    return result.classes.withColumn("audited_recall", F.lit(result.recall))


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedy longest-match subword tokens in each document."""
    counter = PieceCounter.from_sentencepiece(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read_corpus(spark, sf_dir, "documents"), counter)


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words removed from each document by 35-word substring deduplication, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus(spark, sf_dir, "documents"), window=35
    )
    normalized_text = F.array_join(F.regexp_extract_all("text", F.lit(WORD), 0), " ")
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word passages from `benchmark`, and hash the matched item IDs."""
    documents, benchmark = (
        read_corpus(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )
