"""Tests for the corpus jobs and pipeline, using the sample tables and a corpus with injected data quality issues."""

import random
import re
import zlib
from html import unescape

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from holdfast.llm import queries, sql
from holdfast.llm.corpus import deduplicate_by_id, read_corpus
from holdfast.llm.tokenizing import resolve_tokenizer_path
from holdfast.sources.tables import create_local_table
from tests.llm.support import (
    collect_by_id,
    make_documents,
    generate_synthetic_text,
    make_dirty_table,
)
from tests.support.compare import assert_same_rows
from tests.test_lost_work import simulate_executor_loss


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.similar_documents, sql.SIMILAR_DOCUMENTS_SQL),
        (queries.archived_pages, sql.ARCHIVED_PAGES_SQL),
        (queries.repeated_passage_report, sql.REPEATED_PASSAGE_REPORT_SQL),
        (queries.contamination_report, sql.CONTAMINATION_REPORT_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        assert_same_rows(
            job(spark, sample_dir).toArrow(),
            pa.table(connection.sql(statement).arrow()),
        )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "documents"), "doc_id"
    )
    rows = predictions_df.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.95


def test_extracted_text_matches_article_element_on_sample_pages(spark, sample_dir):
    def extract_article_text(html):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = collect_by_id(read_corpus(spark, sample_dir, "pages"), "html")
    assert collect_by_id(queries.page_main_texts(spark, sample_dir), "text") == {
        page_id: extract_article_text(pages[page_id]) for page_id in pages
    }


def test_packing_plan_checksums_match_tokenizer_output(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    texts = collect_by_id(read_corpus(spark, sample_dir, "documents"), "text")
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id in texts
    }
    plan = queries.packing_plan(spark, sample_dir).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in plan
    )
    assert sum(row.length for row in plan) == sum(map(len, token_ids.values()))
    assert sum(row.length for row in plan) > 0.99 * 2048 * len(
        {row.sequence_id for row in plan}
    )


@pytest.mark.parametrize(
    "job",
    [queries.similar_documents, queries.packing_plan],
    ids=lambda job: job.__name__,
)
def test_result_is_unchanged_after_executor_loss(spark, sample_dir, job):
    result_df = job(spark, sample_dir)
    before = result_df.toArrow()
    assert simulate_executor_loss(spark) > 0
    assert_same_rows(result_df.toArrow(), before)


def test_deduplicate_by_id_keeps_max_row(spark):
    df = create_local_table(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")],
        "doc_id bigint, text string",
    )
    assert collect_by_id(deduplicate_by_id(df, "doc_id"), "text") == {1: "b", 2: None}


def test_each_pipeline_stage_removes_its_injected_bad_data(spark, tmp_path, workspace):
    rng = random.Random(10)
    *clean, passage, question = [
        generate_synthetic_text(rng, "the on er in an re st ou", n)
        for n in [300] * 8 + [60, 20]
    ]
    texts = [
        *clean[:5],
        f"{clean[5]}\n{passage}",
        f"{passage}\n{clean[6]}",
        f"{clean[7]} {question.upper()}",
    ]
    texts += [clean[0], clean[1].replace(" ", " extra ", 2), passage, "12345", None, ""]
    make_dirty_table(make_documents(spark, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_local_table(
        spark, [(1, question)], "item_id int, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    packed_df = corpus_pipeline.run(spark, str(tmp_path), workspace.root.path)
    outputs = [
        workspace.latest(name).read_table("rows")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.dtypes == make_dirty_table(make_documents(spark, [])).dtypes
        for output in outputs
    )
    remaining_ids = [
        {row.doc_id for row in output.collect()} - {None}
        for output in [*outputs, packed_df]
    ]
    assert remaining_ids == [
        {*range(11)},
        {*range(8), 10},
        {*range(8)},
        {*range(7)},
        {*range(7)},
    ]
    assert collect_by_id(outputs[-1], "text", "n_chars") == {
        doc_id: (clean[doc_id], len(clean[doc_id])) for doc_id in range(7)
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_nulls_in_all_columns(spark, sample_dir, name, stage):
    df = create_local_table(
        spark, [(1, *[None] * 4), (None,) * 5], make_documents(spark, []).schema.toDDL()
    )
    assert stage(spark, df, sample_dir).collect() == (
        [] if name == "language_id" else [(1, *[None] * 4)]
    )
