"""Per-customer aggregates of the three large tables: transactions, usage snapshots and engagement events.

Each aggregation tolerates customer skew: deduplication uses the whole row, and every later step aggregates or selects
rows map-side first. `aggregate_per_customer` avoids the shuffles between steps for non-skewed customers.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.calendar import quarter_key
from holdfast.functions.sql_text import referenced_columns, aliased_columns
from holdfast.operators.dedupe import top_n_per_key
from holdfast.operators.partitioning import summarise_by_key
from holdfast.plans.preparation.accounts import KEY
from holdfast.sources.schemas import (
    EVENTS,
    TABLES_WITH_ROW_ID,
    TABLE_KEYS,
    TRANSACTIONS,
    USAGE,
)
from holdfast.sources.tables import read_table

# Null-safe row predicates. A payment with an unknown status counts as failed.
IS_RENEWAL = "transaction_type <=> 'Renewal'"
IS_FAILED_PAYMENT = "NOT payment_status <=> 'Paid'"
EVENT_RATES = {
    "eng_negative_sentiment_rate": "sentiment <=> 'Negative'",
    "eng_positive_sentiment_rate": "sentiment <=> 'Positive'",
    "eng_sla_breach_rate": "sla_breached <=> 'Yes'",
    "eng_escalation_rate": "escalated_to_manager <=> 'Yes'",
    "eng_follow_up_rate": "follow_up_required <=> 'Yes'",
    "eng_unresolved_rate": "resolution_status <=> 'Open'",
}

# Months and event types have low cardinality per customer. collect_set runs alongside the other aggregates, whereas
# count(DISTINCT) would put all of them through two extra aggregation steps, with about as many groups as rows.
DISTINCT_COUNT_TEMPLATE = "bigint(size(collect_set({})))"

TRANSACTION_AGGREGATES = {
    "txn_count": "count(*)",
    "txn_total_revenue_usd": "coalesce(sum(net_revenue_usd), 0)",
    "txn_mean_revenue_usd": "avg(net_revenue_usd)",
    "txn_total_billed_usd": "coalesce(sum(total_billed_usd), 0)",
    "txn_addon_revenue_usd": "coalesce(sum(add_on_revenue_usd), 0)",
    "txn_mean_discount_pct": "avg(discount_pct)",
    "txn_mean_payment_delay_days": "avg(payment_delay_days)",
    "txn_max_payment_delay_days": "max(payment_delay_days)",
    "txn_renewal_count": f"count_if({IS_RENEWAL})",
    "txn_auto_renewal_rate": "avg(int(auto_renewal <=> 'Yes'))",
    "txn_failed_payment_rate": f"avg(int({IS_FAILED_PAYMENT}))",
}

QUARTERLY_AGGREGATES = {
    "quarterly_revenue_mean": "avg(revenue)",
    "quarterly_revenue_std": "stddev_samp(revenue)",
    "quarterly_revenue_max": "max(revenue)",
    "quarterly_revenue_min": "min(revenue)",
    "active_quarters": "count(revenue)",
    "quarterly_revenue_last": "max_by(revenue, quarter_key)",
    "quarterly_revenue_growth_ratio": "try_divide(max_by(revenue, quarter_key), avg(revenue))",
}

# Maps each output column to the usage column it averages.
USAGE_MEANS = {
    "usage_mean_dau": "daily_active_users",
    "usage_mean_mau": "monthly_active_users",
    "usage_mean_feature_adoption_pct": "feature_adoption_pct",
    "usage_mean_api_calls": "api_calls_monthly",
    "usage_mean_license_utilization_pct": "license_utilization_pct",
    "usage_mean_sessions_total": "sessions_total",
    "usage_mean_session_minutes": "avg_session_min",
    "usage_mean_mobile_sessions_pct": "mobile_sessions_pct",
    "usage_mean_integrations_active": "integrations_active",
    "usage_mean_automations": "automations_triggered",
    "usage_mean_reports": "reports_generated",
    "usage_mean_storage_gb": "storage_used_gb",
    "usage_mean_errors": "errors_logged",
    "usage_mean_uptime_pct": "uptime_pct",
}
USAGE_AGGREGATES = {
    "usage_months_observed": DISTINCT_COUNT_TEMPLATE.format("snapshot_month"),
    **{name: f"avg({measure})" for name, measure in USAGE_MEANS.items()},
}

ENGAGEMENT_AGGREGATES = {
    "eng_event_count": "count(*)",
    "eng_mean_score": "avg(score)",
    "eng_mean_resolution_days": "avg(resolution_days)",
    **{name: f"avg(int({condition}))" for name, condition in EVENT_RATES.items()},
    "eng_distinct_event_types": DISTINCT_COUNT_TEMPLATE.format("event_type"),
}

RECENT_SNAPSHOTS = 3
TREND_RATIO = "try_divide(usage_recent_mau, usage_mean_mau) AS usage_trend_ratio"


def aggregate_per_customer(
    df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate_fn` to the rows with a non-null customer ID."""
    return summarise_by_key(df, KEY, aggregate_fn)


def deduplicate_activity(
    df: DataFrame, table_name: str, columns: Iterable[str]
) -> DataFrame:
    """Deduplicate an activity table, keeping at least the customer ID and `columns`.

    If the table's ID identifies a row, only that ID and those columns are read. A transaction ID can repeat with
    different values, so transactions are compared on all columns.
    """
    return (
        df.selectExpr(TABLE_KEYS[table_name], KEY, *columns)
        if table_name in TABLES_WITH_ROW_ID
        else df
    ).distinct()


def deduplicate_and_aggregate(
    df: DataFrame, table_name: str, aggregates: Mapping[str, str]
) -> DataFrame:
    """Drop duplicate rows, then aggregate per customer."""
    return (
        deduplicate_activity(
            df, table_name, referenced_columns(df.columns, aggregates.values())
        )
        .groupBy(KEY)
        .agg(*aliased_columns(aggregates))
    )


def summarise_transactions(transactions: DataFrame) -> DataFrame:
    """Compute totals, means and rates over all of each customer's transactions."""
    return deduplicate_and_aggregate(transactions, TRANSACTIONS, TRANSACTION_AGGREGATES)


def summarise_quarters(transactions: DataFrame) -> DataFrame:
    """Compute quarterly revenue statistics per customer. Quarters without transactions are excluded, not counted as 0."""
    # Null out undated revenue rather than filtering, so the scan and shuffle are shared with `summarise_transactions`.
    deduplicated = transactions.distinct().withColumn(
        "quarter_key", quarter_key(F.col("fiscal_quarter"))
    )
    revenue = F.expr(
        "IF(quarter_key IS NULL, NULL, coalesce(sum(net_revenue_usd), 0)) AS revenue"
    )
    quarterly_revenue = deduplicated.groupBy(KEY, "quarter_key").agg(revenue)
    return (
        quarterly_revenue.groupBy(KEY)
        .agg(*aliased_columns(QUARTERLY_AGGREGATES))
        .filter("active_quarters > 0")
    )


def summarise_revenue(transactions: DataFrame) -> DataFrame:
    """Join each customer's transaction aggregates and quarterly revenue statistics."""
    return summarise_transactions(transactions).join(
        summarise_quarters(transactions), KEY, "left"
    )


def summarise_usage(
    usage: DataFrame, measures: Sequence[str] = tuple(USAGE_AGGREGATES)
) -> DataFrame:
    """Compute the selected usage aggregates. Rows are weighted equally, even when a month has several."""
    return deduplicate_and_aggregate(
        usage, USAGE, {name: USAGE_AGGREGATES[name] for name in measures}
    )


def summarise_usage_and_trend(
    usage: DataFrame, measures: Sequence[str] = tuple(USAGE_AGGREGATES)
) -> DataFrame:
    """Compute usage aggregates, recent MAU and the trend ratio. `measures` must include `usage_mean_mau`."""
    latest_snapshots = get_latest_snapshots(
        deduplicate_activity(usage, USAGE, ["snapshot_month", "monthly_active_users"])
    )
    recent_mau = latest_snapshots.groupBy(KEY).agg(
        F.avg("monthly_active_users").alias("usage_recent_mau")
    )
    return (
        summarise_usage(usage, measures)
        .join(recent_mau, KEY)
        .selectExpr("*", TREND_RATIO)
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each customer's latest three snapshots by month and ID. `rank` 1 is the latest; null months rank first."""
    return top_n_per_key(
        snapshots,
        [KEY],
        [F.desc_nulls_first("snapshot_month"), F.desc("usage_id")],
        RECENT_SNAPSHOTS,
    )


def summarise_engagement(
    events: DataFrame, measures: Sequence[str] = tuple(ENGAGEMENT_AGGREGATES)
) -> DataFrame:
    """Compute the selected engagement aggregates. Nulls never match a rate's predicate but count in its denominator."""
    return deduplicate_and_aggregate(
        events, EVENTS, {name: ENGAGEMENT_AGGREGATES[name] for name in measures}
    )


def transaction_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue, discounts, payment delays, renewals and failed payments per customer."""
    return aggregate_per_customer(
        read_table(spark, source_dir, TRANSACTIONS), summarise_transactions
    )


def quarterly_revenue_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the level, spread and latest growth of each customer's revenue over valid fiscal quarters."""
    return aggregate_per_customer(
        read_table(spark, source_dir, TRANSACTIONS), summarise_quarters
    )


def usage_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count observed months and average every usage measure per customer."""
    return aggregate_per_customer(read_table(spark, source_dir, USAGE), summarise_usage)


def usage_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each customer's mean MAU over the latest three snapshots with the all-time mean."""
    usage = read_table(spark, source_dir, USAGE)
    return aggregate_per_customer(
        usage, partial(summarise_usage_and_trend, measures=["usage_mean_mau"])
    )


def engagement_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate engagement events per customer: volume, scores, sentiment, SLA breaches, escalations and open cases."""
    return aggregate_per_customer(
        read_table(spark, source_dir, EVENTS), summarise_engagement
    )
