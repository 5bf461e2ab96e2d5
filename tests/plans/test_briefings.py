"""Briefing audit, prompt and publishing tests. The profiles and briefing texts are synthetic."""

import json
import re
from itertools import product

import pandas as pd
import pytest

from holdfast.plans.briefings.audit import with_audit
from holdfast.plans.briefings.prompts import briefing_prompts
from holdfast.plans.briefings.publishing import (
    render_briefing_sections,
    with_sections,
    write_briefings,
)
from holdfast.plans.briefings.stored_profiles import load_stored_profiles, with_profile
from holdfast.sources.folders import Folder
from holdfast.sources.tables import read_table, create_local_table
from tests.support.results import JobResults, to_sorted_pandas


def make_briefings(spark, profile_text_pairs):
    rows = [
        (index, 7, json.dumps(profile), text)
        for index, (profile, text) in enumerate(profile_text_pairs)
    ]
    schema = (
        "briefing_id int, customer_id int, profile_json string, briefing_text string"
    )
    return with_profile(create_local_table(spark, rows, schema))


@pytest.mark.parametrize(
    ("text", "quoted", "untraced"),
    [
        ("$1,200.50 and $1200.5", 1, []),
        ("$4.8k a year, $400 a month, $900 for three quarters", 3, []),
        ("$1,212 is just within 1%, $1,213 is not", 2, [1213.0]),
        ("$40kg reads as four", 1, [4.0]),
        ("$3m, $2M and $,", 2, [2e6, 3e6]),
        ("$1 is no boolean and $55,555 no string", 2, [1.0, 55555.0]),
        ("USD 5,400", 0, []),
    ],
)
def test_audit_matches_quoted_amounts_to_figures_derived_from_profile(
    spark, text, quoted, untraced
):
    profile = {"deep": [{"credit": -1200}], "flag": True, "label": "55555"}
    row = with_audit(make_briefings(spark, [(profile, text)])).drop("profile").first()
    assert (row.currency_figures_quoted, row.figures_requiring_review) == (
        quoted,
        untraced,
    )
    assert row.fully_traceable == (not untraced)


def test_cells_round_exact_values_half_to_even(spark):
    probabilities = [step / 10000 for step in (*range(0, 10001, 5), 1, 4, 6, 9)]
    amounts = [
        sign * (whole + fraction)
        for sign, whole, fraction in product(
            (1, -1), (0, 1, 2, 999, 14555), (0.3, 0.5, 0.51)
        )
    ]
    cases = [
        (p, amounts[index % len(amounts)]) for index, p in enumerate(probabilities)
    ]
    profiles = [
        {
            "churn_prediction": {"probability": p},
            "revenue_forecast": {"revenue_at_risk_usd": r},
        }
        for p, r in cases
    ]
    result = to_sorted_pandas(
        with_sections(
            make_briefings(spark, [(profile, "Text") for profile in profiles])
        ).drop("profile")
    )
    assert result["churn_cell"].tolist() == [f"{p:.1%} (None risk)" for p, _ in cases]
    assert result["at_risk_cell"].tolist() == [f"${r:,.0f}" for _, r in cases]
    assert set(result["plan_cell"]) == {"None / None"} and result[
        ["forecast_cell", "segment_cell"]
    ].isna().all(axis=None)


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir"])
def test_prompts_and_sections_include_full_text(request, spark, source):
    jobs = (load_stored_profiles, briefing_prompts, render_briefing_sections)
    results = JobResults(spark, request.getfixturevalue(source), jobs)
    stored_briefings = results[load_stored_profiles].merge(
        pd.read_parquet(f"{results.source_dir}/briefings.parquet")
    )
    prompts = results[briefing_prompts]
    assert prompts["profile_block"].tolist() == [
        f"```json\n{profile}\n```" for profile in stored_briefings["profile_json"]
    ]
    assert (
        len(
            {
                row.prompt.replace(row.profile_block, "", 1)
                for row in prompts.itertuples()
            }
        )
        == 1
    )

    sections = stored_briefings.dropna(subset="briefing_text").merge(
        results[render_briefing_sections], how="outer"
    )
    for row in sections.itertuples():
        cells = filter(
            None,
            (
                row.plan_cell,
                row.churn_cell,
                row.forecast_cell,
                row.at_risk_cell,
                row.segment_cell,
            ),
        )
        header = [
            f"## Customer {row.customer_id}\n",
            *(f"| {cell} |" for cell in (row.industry, row.country, *cells)),
        ]
        assert re.match(
            ".*".join(map(re.escape, header)), row.section_markdown, re.DOTALL
        )
        assert row.section_markdown.endswith("\n\n" + row.briefing_text.strip())


def test_publishing_writes_report_prompts_and_audit(spark, sample_dir, tmp_path):
    folder = Folder(spark, str(tmp_path))
    published = to_sorted_pandas(
        write_briefings(read_table(spark, sample_dir, "briefings"), folder)
    )
    report = folder.read_text("executive_briefings.md")
    audit = folder.read_document("audit")
    assert (
        list(map(int, re.findall(r"^## Customer (\d+)", report, re.MULTILINE)))
        == published["customer_id"].tolist()
    )
    assert f"${published['revenue_at_risk_usd'].sum():,.0f}" in report
    assert audit["currency_figures_quoted"] == sum(
        entry["currency_figures_quoted"] for entry in audit["briefings"]
    )
    assert (
        spark.read.json(str(tmp_path / "prompts")).count()
        == audit["briefings_audited"]
        == 5
    )


def test_duplicate_json_keys_keep_last_value(spark):
    df = create_local_table(
        spark, [('{"a": 1, "b": {"c": 2, "c": 3}, "a": 4}',)], "profile_json string"
    )
    assert (
        with_profile(df).selectExpr("to_json(profile)").first()[0]
        == '{"a":4,"b":{"c":3}}'
    )
