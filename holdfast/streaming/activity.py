"""Streaming aggregations of per-customer revenue, usage trend and engagement.

Late rows are always included and duplicates are dropped, so results do not depend on arrival order or batch boundaries.
Deduplication state is keyed by row rather than by customer, and customers are partially aggregated on the map side,
so a very large customer does not cause skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.calendar import quarter_key, utc_month
from holdfast.functions.sql_text import referenced_columns, aliased_columns
from holdfast.plans.preparation import activity
from holdfast.plans.preparation.accounts import KEY
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import EVENTS, TRANSACTIONS, USAGE
from holdfast.sources.scratch import resolve_output_workspace, checkpoint_table
from holdfast.sources.workspace import Workspace
from holdfast.streaming.feeds import Feed, deduplicate_stream

HAS_CUSTOMER = f"{KEY} IS NOT NULL"

QUARTERLY_AGGREGATIONS = {
    "transactions": "count(*)",
    "net_revenue_usd": "coalesce(sum(net_revenue_usd), 0)",
    "total_billed_usd": "coalesce(sum(total_billed_usd), 0)",
    "renewals": f"count_if({activity.IS_RENEWAL})",
    "failed_payments": f"count_if({activity.IS_FAILED_PAYMENT})",
}
MONTHLY_RATE_COLUMNS = (
    "eng_negative_sentiment_rate",
    "eng_sla_breach_rate",
    "eng_escalation_rate",
)
MONTHLY_AGGREGATIONS = {
    **{
        name: activity.ENGAGEMENT_AGGREGATES[name]
        for name in ("eng_event_count", "eng_mean_score", *MONTHLY_RATE_COLUMNS)
    },
    # Streaming does not support exact distinct counts. The set is bounded by the number of event types, not events.
    "eng_distinct_event_types": "bigint(size(collect_set(event_type)))",
}
SNAPSHOT_FIELDS = ("usage_id", "snapshot_month", "monthly_active_users")
USAGE_AGGREGATIONS = {
    "snapshots": "count(*)",
    "mau_sum": "sum(monthly_active_users)",
    "mau_count": "count(monthly_active_users)",
}
TREND_COLUMNS = ("usage_mean_mau", "usage_recent_mau", "usage_trend_ratio")


def follow_quarterly_revenue(feed: Feed, workspace: Workspace) -> DataFrame:
    """Incrementally update revenue per customer and fiscal quarter from a transaction feed."""
    quarter = quarter_key(F.col("fiscal_quarter"))
    transactions = deduplicate_stream(
        feed.stream().filter(HAS_CUSTOMER).filter(quarter.isNotNull())
    )
    totals = transactions.groupBy(KEY, quarter.alias("quarter_key")).agg(
        *aliased_columns(QUARTERLY_AGGREGATIONS)
    )
    return feed.keep_current(
        KeyedTable(workspace, "quarterly_revenue", [KEY, "quarter_key"]), totals
    )


def follow_monthly_engagement(feed: Feed, workspace: Workspace) -> DataFrame:
    """Incrementally update engagement metrics per customer and UTC month from an event feed."""
    events = feed.stream().filter(HAS_CUSTOMER)
    events = events.select(
        "engagement_event_id",
        KEY,
        "event_at",
        *referenced_columns(events.columns, MONTHLY_AGGREGATIONS.values()),
    )
    events = deduplicate_stream(events, "engagement_event_id")
    totals = events.groupBy(KEY, utc_month(F.col("event_at")).alias("event_month")).agg(
        *aliased_columns(MONTHLY_AGGREGATIONS)
    )
    return feed.keep_current(
        KeyedTable(workspace, "monthly_engagement", [KEY, "event_month"]), totals
    )


def follow_usage_trend(feed: Feed, workspace: Workspace) -> DataFrame:
    """Incrementally update each customer's three latest snapshots and usage trend from a snapshot feed.

    The output table is also the state: three totals and three snapshots per customer, merged with each batch.
    """
    table = KeyedTable(workspace, "usage_trend", [KEY])

    def merge_with_state(batch_df: DataFrame) -> DataFrame:
        snapshots = checkpoint_table(batch_df)
        totals = snapshots.groupBy(KEY).agg(*aliased_columns(USAGE_AGGREGATIONS))
        if table.exists():
            state_df = table.lookup(snapshots)
            totals = totals.union(state_df.select(KEY, *USAGE_AGGREGATIONS))
            totals = totals.groupBy(KEY).agg(
                *aliased_columns({name: f"sum({name})" for name in USAGE_AGGREGATIONS})
            )
            snapshots = snapshots.unionByName(
                state_df.selectExpr(KEY, "inline(recent)").drop("rank")
            )
        oldest_first = F.sort_array(
            F.collect_list(F.struct("rank", *SNAPSHOT_FIELDS)), asc=False
        )
        recent = activity.get_latest_snapshots(snapshots).groupBy(KEY)
        recent = recent.agg(
            oldest_first.alias("recent"),
            F.avg("monthly_active_users").alias("usage_recent_mau"),
        )
        mean_expr = "try_divide(mau_sum, mau_count) AS usage_mean_mau"
        return totals.join(recent, KEY).selectExpr("*", mean_expr, activity.TREND_RATIO)

    deduplicated_df = deduplicate_stream(
        feed.stream().filter(HAS_CUSTOMER).select(KEY, *SNAPSHOT_FIELDS), "usage_id"
    )
    trends = feed.keep_current(table, deduplicated_df, merge_with_state).withColumn(
        "recent_usage_ids", F.col("recent.usage_id")
    )
    return trends.select(KEY, "snapshots", "recent_usage_ids", *TREND_COLUMNS)


def stream_quarterly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all transactions and return each customer's revenue, renewals and failed payments per fiscal quarter."""
    return follow_quarterly_revenue(
        Feed.replay(spark, source_dir, TRANSACTIONS), resolve_output_workspace(spark)
    )


def stream_usage_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all usage snapshots and return each customer's three latest snapshots and usage trend."""
    return follow_usage_trend(
        Feed.replay(spark, source_dir, USAGE), resolve_output_workspace(spark)
    )


def stream_monthly_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all events and return each customer's monthly event counts, sentiment, SLA breaches and escalations."""
    return follow_monthly_engagement(
        Feed.replay(spark, source_dir, EVENTS), resolve_output_workspace(spark)
    )
