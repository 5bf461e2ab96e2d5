"""Render briefings as Markdown and publish the report on the accounts with the most revenue at risk."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql_text import aliased_columns, text
from holdfast.operators.dedupe import first_per_key
from holdfast.operators.ranking import top_n_rows
from holdfast.plans.briefings.audit import (
    AUDIT_AGGREGATES,
    IS_AUDITABLE,
    PERIOD_FACTORS,
    TOLERANCE,
    IS_TRUNCATED,
    with_audit,
)
from holdfast.plans.briefings.prompts import build_prompts
from holdfast.plans.briefings.stored_profiles import field, read_briefings, with_profile
from holdfast.plans.fusion.scores import REVENUE_AT_RISK, PRIORITY_ACCOUNTS
from holdfast.plans.preparation.accounts import KEY
from holdfast.session import run_concurrently
from holdfast.sources.folders import Folder
from holdfast.sources.schemas import BRIEFINGS
from holdfast.sources.scratch import resolve_output_workspace, checkpoint_table
from holdfast.sources.tables import read_table

TRIMMED_TEXT = f"btrim(briefing_text, {text(' \t\r\n')})"
AUDIT_COLUMNS = (
    "currency_figures_quoted",
    "figures_requiring_review",
    "fully_traceable",
)


def _format_text_sql(field_name: str) -> str:
    return f"coalesce({field(field_name)}, 'None')"


def _format_usd_sql(field_name: str) -> str:
    return f"concat('$', format_number({field(field_name)}, 0))"


# (column name, label, SQL expression) for each header table cell. A cell is null if its numeric value is missing.
HEADER_CELLS = (
    (
        "plan_cell",
        "Plan and tier",
        f"concat({_format_text_sql('plan_type')}, ' / ', {_format_text_sql('account_tier')})",
    ),
    (
        "churn_cell",
        "Churn probability",
        f"concat(format_number(100 * {field('probability')}, '0.0'), '% (', {_format_text_sql('risk_level')}, ' risk)')",
    ),
    (
        "forecast_cell",
        "Next quarter's forecast",
        _format_usd_sql("predicted_next_quarter_usd"),
    ),
    ("at_risk_cell", "Revenue at risk", _format_usd_sql(REVENUE_AT_RISK)),
    (
        "segment_cell",
        "Segment",
        f"concat({_format_text_sql('cluster_label')}, ' (cluster ', {field('cluster_id')}, ')')",
    ),
)


def with_sections(briefings: DataFrame) -> DataFrame:
    """Add the five header cells and `section_markdown`: a heading, the header table and the briefing text."""
    header_rows = {
        "Industry": _format_text_sql("industry"),
        "Country": _format_text_sql("country"),
    }
    header_rows |= {label: column for column, label, _ in HEADER_CELLS}
    line_exprs = [
        f"concat('## Customer ', {KEY})",
        text("\n| Item | Value |\n| --- | --- |"),
        *(
            f"concat({text(f'| {label} | ')}, {expr}, ' |')"
            for label, expr in header_rows.items()
        ),
        "''",
        TRIMMED_TEXT,
    ]
    with_cells = briefings.select(
        "*", *aliased_columns({column: expr for column, _, expr in HEADER_CELLS})
    )
    return with_cells.withColumn(
        "section_markdown", F.concat_ws("\n", *map(F.expr, line_exprs))
    )


def select_top_risk_briefings(briefings: DataFrame, num_accounts: int) -> DataFrame:
    """Return the latest auditable briefing for each top customer by revenue at risk, without shuffling the large text columns."""
    auditable = with_profile(briefings).filter(IS_AUDITABLE)
    auditable = auditable.selectExpr(
        "briefing_id",
        KEY,
        "written_at",
        f"{field(REVENUE_AT_RISK)} AS {REVENUE_AT_RISK}",
    ).dropna()
    latest = first_per_key(
        auditable, [KEY], [F.desc("written_at"), F.desc("briefing_id")]
    )
    top_briefings = top_n_rows(
        latest, [-F.col(REVENUE_AT_RISK), F.col(KEY)], num_accounts, "briefing_rank"
    ).drop(KEY, "written_at")
    return briefings.join(F.broadcast(top_briefings), "briefing_id")


def write_briefings(
    briefings: DataFrame, folder: Folder, num_accounts: int = PRIORITY_ACCOUNTS
) -> DataFrame:
    """Write the prompts, one Markdown report and the audit for the top `num_accounts` accounts by revenue at risk."""
    top_briefings = checkpoint_table(
        with_sections(
            with_audit(with_profile(select_top_risk_briefings(briefings, num_accounts)))
        ).drop("profile")
    )
    rows, audit_totals, _ = run_concurrently(
        folder.spark,
        lambda: top_briefings.orderBy("briefing_rank").take(num_accounts),
        lambda: top_briefings.agg(*aliased_columns(AUDIT_AGGREGATES)).first().asDict(),
        lambda: folder.write_json_lines(
            "prompts",
            build_prompts(top_briefings, "briefing_id", KEY).drop("profile_block"),
        ),
    )
    total_revenue_at_risk = float(sum(row[REVENUE_AT_RISK] for row in rows))
    folder.write_text(
        "executive_briefings.md", _render_report(rows, total_revenue_at_risk)
    )
    audit_entries = [
        {
            column: row[column]
            for column in ("briefing_id", KEY, "model_name", *AUDIT_COLUMNS)
        }
        for row in rows
    ]
    audit_config = {"tolerance": TOLERANCE, "period_factors": PERIOD_FACTORS}
    folder.write_document(
        "audit", {**audit_totals, **audit_config, "briefings": audit_entries}
    )
    return top_briefings.select(
        "briefing_rank",
        "briefing_id",
        KEY,
        REVENUE_AT_RISK,
        F.lit(total_revenue_at_risk).alias(f"combined_{REVENUE_AT_RISK}"),
        *aliased_columns({"briefing_text": TRIMMED_TEXT, "truncated": IS_TRUNCATED}),
        *AUDIT_COLUMNS,
    )


def render_briefing_sections(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every auditable briefing as a Markdown section and return the sections with their header cells."""
    sections = with_sections(read_briefings(spark, source_dir).filter(IS_AUDITABLE))
    sections = checkpoint_table(
        sections.select(
            "briefing_id",
            *(column for column, _, _ in HEADER_CELLS),
            "section_markdown",
        )
    )
    with resolve_output_workspace(spark, output_dir).publish(
        "briefing_sections"
    ) as folder:
        sections.select(F.concat("section_markdown", F.lit("\n"))).write.text(
            (folder / "sections.md").path
        )
    return sections


def publish_executive_briefings(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and audit the latest briefings on the five customers with the most revenue at risk."""
    with resolve_output_workspace(spark, output_dir).publish(
        "executive_briefings"
    ) as folder:
        return write_briefings(read_table(spark, source_dir, BRIEFINGS), folder)


def _render_report(rows: list[Row], total_revenue_at_risk: float) -> str:
    summary_lines = [
        f"- Accounts: {len(rows)}",
        f"- Their revenue at risk: ${total_revenue_at_risk:,.0f}",
        f"- Written by: {', '.join(sorted({row.model_name for row in rows}))}",
    ]
    return (
        "\n\n".join(
            [
                "# Executive briefings",
                "\n".join(summary_lines),
                *(row.section_markdown for row in rows),
            ]
        )
        + "\n"
    )
