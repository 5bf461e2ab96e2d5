"""Validate the dollar amounts in each briefing against its source profile.

An unmatched amount needs review but is not necessarily hallucinated: the model may have combined two figures. Each
briefing is checked within its own row, so the audit needs no shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.json_values import absolute_numbers_sql
from holdfast.functions.sql_text import array, aliased_columns, text
from holdfast.plans.briefings.stored_profiles import HAS_PARSED_PROFILE, read_briefings
from holdfast.plans.preparation.accounts import KEY
from holdfast.sources.scratch import resolve_output_workspace

# Pattern for a dollar amount with an optional suffix, and the multiplier for each suffix.
AMOUNT_PATTERN = r"\$([0-9,]+(?:\.[0-9]+)?)([kKmM])?(?![A-Za-z])"
SUFFIX_VALUES = {"k": 1_000, "m": 1_000_000}
# A figure may be restated per month, quarter or year: multiplied by one of these factors and divided by another.
PERIOD_FACTORS = (1, 3, 4, 12)
# Briefings round for readability, so allow this relative difference or one dollar, whichever is greater.
TOLERANCE = 0.01

IS_AUDITABLE = f"{HAS_PARSED_PROFILE} AND briefing_text IS NOT NULL"
IS_TRUNCATED = "NOT finish_reason <=> 'STOP'"

AUDIT_AGGREGATES = {
    "briefings_audited": "count(fully_traceable)",
    "briefings_fully_traceable": "count_if(fully_traceable)",
    "briefings_truncated": f"count_if(fully_traceable IS NOT NULL AND {IS_TRUNCATED})",
    "currency_figures_quoted": "coalesce(sum(currency_figures_quoted), 0)",
    "figures_requiring_review": "coalesce(sum(array_size(figures_requiring_review)), 0)",
}


def with_audit(briefings: DataFrame) -> DataFrame:
    """Add quoted and matched amount counts, the unmatched amounts and a pass/fail flag; all null if not auditable."""
    period_variants_sql = array(
        f"figure * {multiplier} / {divisor}"
        for multiplier in PERIOD_FACTORS
        for divisor in PERIOD_FACTORS
    )
    reference_values_sql = f"flatten(transform({absolute_numbers_sql('profile_json')}, figure -> {period_variants_sql}))"
    within_tolerance_sql = f"abs(amount - ground) <= greatest(1, {TOLERANCE}D * ground)"
    unmatched_sql = f"sort_array(filter(_quoted, amount -> NOT exists(_grounds, ground -> {within_tolerance_sql})))"
    # Single-row generators force Spark to evaluate the arrays once instead of inlining them at every use.
    arrays_sql = f"inline_outer(IF({IS_AUDITABLE}, array(struct({_quoted_amounts_sql()}, {reference_values_sql})), NULL)) AS (_quoted, _grounds)"
    audited = briefings.selectExpr("*", arrays_sql).selectExpr(
        "*", f"explode(array({unmatched_sql})) AS _untraced"
    )
    return audited.selectExpr(
        *briefings.columns,
        "array_size(_quoted) AS currency_figures_quoted",
        "array_size(_quoted) - array_size(_untraced) AS figures_traced_to_profile",
        "_untraced AS figures_requiring_review",
        "array_size(_untraced) = 0 AS fully_traceable",
    )


def collect_profile_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and distinct absolute values of the numbers in each parseable profile, at any nesting depth."""
    profiles = read_briefings(spark, source_dir).filter(HAS_PARSED_PROFILE)
    return profiles.selectExpr(
        "briefing_id", f"{absolute_numbers_sql('profile_json')} AS numbers"
    ).selectExpr(
        "briefing_id",
        "size(numbers) AS numbers_found",
        "sort_array(array_distinct(numbers)) AS figures",
    )


def audit_briefing_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each auditable briefing, count the dollar amounts that match its profile and list those that do not."""
    audit_cols = (
        "currency_figures_quoted",
        "figures_traced_to_profile",
        "figures_requiring_review",
        "fully_traceable",
    )
    return with_audit(read_briefings(spark, source_dir).filter(IS_AUDITABLE)).select(
        "briefing_id", KEY, *audit_cols
    )


def briefing_audit_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the audit results by language model, write them as JSON and return them."""
    aggregates = aliased_columns(
        {"briefings_skipped": "count_if(fully_traceable IS NULL)", **AUDIT_AGGREGATES}
    )
    summary = (
        with_audit(read_briefings(spark, source_dir))
        .groupBy("model_name")
        .agg(*aggregates)
    )
    with resolve_output_workspace(spark, output_dir).publish(
        "briefing_audit"
    ) as folder:
        return folder.write_json_lines("summary", summary)


def _quoted_amounts_sql() -> str:
    """Build SQL to extract the distinct dollar amounts from the full text, ignoring matches without digits such as `$,`."""
    suffix_cases_sql = " ".join(
        f"WHEN '{suffix}' THEN {multiplier}"
        for suffix, multiplier in SUFFIX_VALUES.items()
    )
    digits_sql = f"translate(match, {text('$,kKmM')}, '')"
    amount_sql = f"try_cast({digits_sql} AS double) * CASE lower(right(match, 1)) {suffix_cases_sql} ELSE 1 END"
    matches_sql = f"regexp_extract_all(briefing_text, {text(AMOUNT_PATTERN)}, 0)"
    return f"array_distinct(array_compact(transform({matches_sql}, match -> {amount_sql})))"
