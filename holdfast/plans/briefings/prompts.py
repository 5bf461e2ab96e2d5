"""Build the LLM prompts that request an executive briefing for each account profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.json_values import variant_member_sql
from holdfast.operators.ranking import top_n_rows
from holdfast.plans.briefings.stored_profiles import (
    HAS_PARSED_PROFILE,
    field,
    read_briefings,
    with_profile,
)
from holdfast.plans.fusion.profiles import FUSED, fused_workspace
from holdfast.plans.fusion.scores import REVENUE_AT_RISK, PRIORITY_ACCOUNTS
from holdfast.plans.preparation.accounts import KEY
from holdfast.sources.scratch import resolve_output_workspace
from holdfast.sources.workspace import Workspace

PROMPT_PREFIX = """\
You advise the leadership of a subscription software business. This is all that is known about one of its accounts:

"""

PROMPT_SUFFIX = """

Write an executive briefing of under 450 words about it, in five Markdown sections, in this order:

1. **Risk level**: how likely the account is to leave, and which of the listed factors weigh most, in plain words.
2. **Revenue impact**: what next quarter should bring, how much of that is in danger, and where the account stands.
3. **Segment interpretation**: what kind of customers it is grouped with, and how it differs from them.
4. **Recommendations**: three or four actions, the most urgent first, each with a responsible role and a deadline.
5. **Renewal or upsell offer**: what to propose to the customer, and which figures speak for it.

Every amount will be checked against the profile. Quote no figure, date, person or event that is not in it."""


def build_prompts(profiles: DataFrame, *id_cols: str) -> DataFrame:
    """Return `id_cols`, the verbatim `profile_json` in a fenced code block, and the full prompt containing it."""
    profile_block = F.concat(F.lit("```json\n"), "profile_json", F.lit("\n```"))
    prompt = F.concat(F.lit(PROMPT_PREFIX), profile_block, F.lit(PROMPT_SUFFIX))
    return profiles.select(
        *id_cols, profile_block.alias("profile_block"), prompt.alias("prompt")
    )


def briefing_prompts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one prompt per parseable stored profile, ready for batch submission."""
    prompts = build_prompts(
        read_briefings(spark, source_dir).filter(HAS_PARSED_PROFILE), "briefing_id", KEY
    )
    with resolve_output_workspace(spark, output_dir).publish("prompts") as folder:
        return folder.write_table("prompts", prompts)


def write_priority_prompts(
    workspace: Workspace, num_accounts: int = PRIORITY_ACCOUNTS
) -> DataFrame:
    """Write prompts for the accounts with the most revenue at risk, using the JSON profiles from the fusion job."""
    json_lines = workspace.spark.read.text(
        (workspace.latest(FUSED) / "profiles_json").path
    ).toDF("profile_json")
    revenue_at_risk_sql = f"{field(REVENUE_AT_RISK)} AS {REVENUE_AT_RISK}"
    profiles = with_profile(json_lines).selectExpr(
        f"bigint({variant_member_sql('profile', KEY)}) AS {KEY}",
        revenue_at_risk_sql,
        "profile_json",
    )
    top_profiles = top_n_rows(
        profiles, [-F.col(REVENUE_AT_RISK), F.col(KEY)], num_accounts, "priority_rank"
    )
    with workspace.publish("priority_prompts") as folder:
        return folder.write_table(
            "prompts",
            build_prompts(top_profiles, "priority_rank", KEY, REVENUE_AT_RISK),
        )


def priority_account_prompts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return prompts for the five accounts with the most revenue at risk according to the trained models."""
    return write_priority_prompts(fused_workspace(spark, source_dir, output_dir))
