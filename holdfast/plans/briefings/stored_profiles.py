"""Parse and validate account profiles stored as JSON strings."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.json_values import (
    has_members_sql,
    variant_member_sql,
    typed_value_sql,
    with_json_object,
)
from holdfast.functions.sql_text import array, aliased_columns
from holdfast.operators.partitioning import repartition_if_small
from holdfast.plans.fusion.profile_schema import OBJECT_BLOCKS, PROFILE_BLOCKS, flatten
from holdfast.plans.fusion.profiles import exposure_follows
from holdfast.plans.preparation.accounts import KEY
from holdfast.session import run_concurrently
from holdfast.sources.schemas import BRIEFINGS
from holdfast.sources.scratch import resolve_output_workspace
from holdfast.sources.tables import read_table

HAS_PARSED_PROFILE = "profile IS NOT NULL"


def with_profile(briefings: DataFrame) -> DataFrame:
    """Parse `profile_json` into a `profile` column, which is null unless the string is a single valid JSON object."""
    return with_json_object(briefings, "profile_json", "profile")


def read_briefings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the briefings table and add the parsed `profile` column."""
    return with_profile(
        repartition_if_small(read_table(spark, source_dir, BRIEFINGS), "briefing_id")
    )


def field(name: str) -> str:
    """Return SQL that extracts a typed field from the `profile` block that contains it."""
    block = next(
        block for block, schema in OBJECT_BLOCKS.items() if name in schema.names
    )
    return typed_value_sql(
        variant_member_sql("profile", block, name), OBJECT_BLOCKS[block][name].dataType
    )


def to_typed_profiles(briefings: DataFrame) -> DataFrame:
    """Cast the successfully parsed profiles to the nested profile schema."""
    block_exprs = {
        name: typed_value_sql(variant_member_sql("profile", name), data_type)
        for name, data_type in PROFILE_BLOCKS.items()
    }
    return briefings.filter(HAS_PARSED_PROFILE).select(
        "briefing_id", KEY, *aliased_columns(block_exprs)
    )


def check_profiles(briefings: DataFrame) -> DataFrame:
    """Check each profile for missing or empty blocks, and its revenue at risk against its probability and forecast."""
    missing_blocks_sql = array(
        f"IF({has_members_sql(variant_member_sql('profile', block))}, NULL, '{block}')"
        for block in PROFILE_BLOCKS
    )
    is_consistent_sql = exposure_follows(
        *map(
            field, ("probability", "predicted_next_quarter_usd", "revenue_at_risk_usd")
        )
    )
    return briefings.selectExpr(
        "briefing_id",
        f"{HAS_PARSED_PROFILE} AS readable",
        f"array_compact({missing_blocks_sql}) AS missing_blocks",
        "size(missing_blocks) = 0 AS complete",
        f"{is_consistent_sql} AS exposure_consistent",
    )


def load_stored_profiles(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write parsed profiles with the nested schema and quarantine the rest. Return the parsed profiles, flattened."""
    briefings = read_briefings(spark, source_dir)
    reason_sql = "IF(profile_json IS NULL, 'missing', 'unreadable') AS reason"
    rejected = briefings.filter(f"NOT {HAS_PARSED_PROFILE}").selectExpr(
        "briefing_id", KEY, "profile_json", reason_sql
    )
    with resolve_output_workspace(spark, output_dir).publish(
        "stored_profiles"
    ) as folder:
        profiles, _ = run_concurrently(
            spark,
            lambda: folder.write_table("profiles", to_typed_profiles(briefings)),
            lambda: folder.write_table("quarantine", rejected),
        )
    return flatten(profiles, "briefing_id", KEY)


def validate_stored_profiles(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the validation results for each stored profile, and write a report of the pass rates."""
    pass_rate_exprs = {
        f"{name}_share": f"avg(int({name}))"
        for name in ("readable", "complete", "exposure_consistent")
    }
    with resolve_output_workspace(spark, output_dir).publish(
        "profile_checks"
    ) as folder:
        checks = folder.write_table(
            "checks", check_profiles(read_briefings(spark, source_dir))
        )
        folder.write_document(
            "report",
            checks.agg(*aliased_columns({"profiles": "count(*)", **pass_rate_exprs}))
            .first()
            .asDict(),
        )
    return checks
