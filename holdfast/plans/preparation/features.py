"""Derive twenty features covering tenure, usage intensity, support load and revenue ratios.

Inputs are imputed before features are computed. A feature that is still null, because of a zero divisor or an
unparseable date, is imputed with its median over the other accounts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.calendar import parse_strict_date
from holdfast.functions.sql_text import referenced_columns, quoted
from holdfast.operators.imputation import FillValues, fill_nulls, fit_fill_values
from holdfast.operators.quantiles import medians
from holdfast.plans.preparation import activity
from holdfast.plans.preparation.accounts import KEY
from holdfast.plans.preparation.customer_table import select_account_columns
from holdfast.session import run_concurrently
from holdfast.sources.schemas import ACCOUNT_MEASURES
from holdfast.sources.tables import Source

# `as_of` is the latest contract end date across accounts, so the features do not depend on the run date.
TENURE_FEATURES = {
    "contract_duration_days": "datediff(contract_end, contract_start)",
    "tenure_days": "datediff(as_of, contract_start)",
    "tenure_years": "tenure_months / 12",
    "days_to_contract_end": "datediff(contract_end, as_of)",
}
USAGE_FEATURES = {
    "usage_intensity_score": "try_divide(usage_mean_sessions_total, usage_mean_mau) * usage_mean_session_minutes",
    "dau_mau_ratio": "try_divide(usage_mean_dau, usage_mean_mau)",
    "api_calls_per_license": "try_divide(usage_mean_api_calls, licenses_purchased)",
    "active_user_per_license": "try_divide(daily_active_users, licenses_purchased)",
    "automation_density": "try_divide(usage_mean_automations, usage_mean_mau)",
    "error_rate_per_session": "try_divide(usage_mean_errors, usage_mean_sessions_total)",
}
ENGAGEMENT_FEATURES = {
    "events_per_tenure_month": "try_divide(eng_event_count, tenure_months)",
    "tickets_per_tenure_month": "try_divide(support_tickets, tenure_months)",
    "escalated_ticket_ratio": "try_divide(escalated_tickets, support_tickets)",
    "support_dependency_score": "try_divide(support_tickets, usage_mean_mau)",
    "engagement_quality_score": "eng_positive_sentiment_rate - eng_negative_sentiment_rate",
}
REVENUE_FEATURES = {
    "avg_monthly_revenue_usd": "try_divide(lifetime_revenue_usd, tenure_months)",
    "revenue_per_license_usd": "try_divide(acv_usd, licenses_purchased)",
    "addon_revenue_share": "try_divide(add_on_revenue_usd, acv_usd)",
    "payment_reliability_score": "1 / (1 + IF(payment_delay_days < 0, 0, payment_delay_days))",
    "clv_approximation_usd": "try_divide(lifetime_revenue_usd, tenure_months) * tenure_months",
}
DERIVED_FEATURES = (
    TENURE_FEATURES | USAGE_FEATURES | ENGAGEMENT_FEATURES | REVENUE_FEATURES
)

NUMERIC_INPUTS = (
    *ACCOUNT_MEASURES,
    *activity.USAGE_MEANS,
    *activity.ENGAGEMENT_AGGREGATES,
)
DATE_INPUTS = {
    "contract_start": "contract_start_date",
    "contract_end": "contract_end_date",
}


@dataclass(frozen=True)
class InputStatistics:
    """Dataset-level statistics needed to derive per-account features."""

    fill_values: FillValues
    as_of: str | None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "InputStatistics":
        """Compute fill values for `columns` and the latest contract end date, if any, from a materialised DataFrame."""
        return cls(
            *run_concurrently(
                df.sparkSession,
                lambda: fit_fill_values(df, columns),
                lambda: _get_max_contract_end_date(df),
            )
        )

    def dated_by(self, df: DataFrame) -> "InputStatistics":
        """Return a copy with `as_of` set to the latest contract end date in `df`."""
        return InputStatistics(self.fill_values, _get_max_contract_end_date(df))

    def derive(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Impute the inputs and add `features`, leaving undefined values null."""
        imputed_df = fill_nulls(df, self.fill_values)
        if _has_date_columns(df):
            parsed_dates = {
                name: parse_strict_date(F.col(column))
                for name, column in DATE_INPUTS.items()
            }
            imputed_df = imputed_df.withColumns(
                {**parsed_dates, "as_of": F.lit(self.as_of).cast("date")}
            )
        expressions = (
            f"double({DERIVED_FEATURES[name]}) AS {name}" for name in features
        )
        return imputed_df.selectExpr(*map(quoted, df.columns), *expressions)


def build_feature_table(
    source: Source, features: Sequence[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the key, the requested numeric features and unmodified `passthrough_columns` from the account record.

    Feature values match the full modelling table, but only the required inputs are read and aggregated.
    """
    derived_features = [name for name in features if name in DERIVED_FEATURES]
    expressions = [DERIVED_FEATURES[name] for name in derived_features]
    base_features = [name for name in features if name not in DERIVED_FEATURES]
    input_columns = list(
        dict.fromkeys(
            [*base_features, *referenced_columns(NUMERIC_INPUTS, expressions)]
        )
    )
    date_columns = (
        DATE_INPUTS.values() if referenced_columns(DATE_INPUTS, expressions) else ()
    )
    df = select_account_columns(
        source, [*input_columns, *date_columns, *passthrough_columns]
    )
    df = InputStatistics.fit(df, input_columns).derive(df, derived_features)
    return fill_nulls(df, medians(df, derived_features)).selectExpr(
        KEY, *features, *passthrough_columns
    )


def tenure_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute contract duration, tenure and days to contract end, tolerating malformed date strings."""
    return build_feature_table(Source(spark, source_dir), list(TENURE_FEATURES))


def usage_intensity_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute six product usage intensity ratios for each account."""
    return build_feature_table(Source(spark, source_dir), list(USAGE_FEATURES))


def engagement_ratio_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute five features covering each account's contact rate, support load and sentiment."""
    return build_feature_table(Source(spark, source_dir), list(ENGAGEMENT_FEATURES))


def revenue_ratio_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly and per-licence revenue, add-on share, payment reliability and approximate lifetime value."""
    return build_feature_table(Source(spark, source_dir), list(REVENUE_FEATURES))


def _has_date_columns(df: DataFrame) -> bool:
    return set(DATE_INPUTS.values()) <= set(df.columns)


def _get_max_contract_end_date(df: DataFrame) -> str | None:
    if not _has_date_columns(df):
        return None
    return df.agg(
        F.max(parse_strict_date(F.col("contract_end_date"))).cast("string")
    ).first()[0]
