"""Incrementally refresh a stored per-customer summary without reprocessing earlier loads.

Duplicate rows share the same `loaded_at`, so they always arrive in the same load and can be deduplicated within it.
The table stores mergeable partial aggregates, such as a sum and a count instead of a mean.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.calendar import utc_midnight, utc_month
from holdfast.functions.sql_text import aliased_columns
from holdfast.plans.preparation.accounts import KEY
from holdfast.plans.preparation.activity import (
    deduplicate_and_aggregate,
    aggregate_per_customer,
)
from holdfast.session import map_concurrently
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import ACTIVITY_TABLES, EVENTS, TRANSACTIONS, USAGE
from holdfast.sources.scratch import resolve_output_workspace, checkpoint_table
from holdfast.sources.tables import Source
from holdfast.sources.workspace import Workspace

FIRST_INCREMENTAL_MONTH = date(2025, 11, 1)

# Per-customer partial aggregates for one load of each table. The two sets hold distinct months and event types,
# so they stay small regardless of a customer's row count.
LOAD_AGGREGATIONS = {
    TRANSACTIONS: {
        "txn_count": "count(*)",
        "txn_total_revenue_usd": "sum(net_revenue_usd)",
        "txn_max_payment_delay_days": "max(payment_delay_days)",
    },
    USAGE: {
        "months": "collect_set(snapshot_month)",
        "mau_sum": "sum(monthly_active_users)",
        "mau_count": "count(monthly_active_users)",
    },
    EVENTS: {"eng_event_count": "count(*)", "event_types": "collect_set(event_type)"},
}
# Merge the partial aggregates with the stored row: at most four input rows per customer.
MERGE_AGGREGATIONS = {
    "txn_count": "sum(txn_count)",
    "txn_total_revenue_usd": "sum(txn_total_revenue_usd)",
    "txn_max_payment_delay_days": "max(txn_max_payment_delay_days)",
    "months": "array_distinct(flatten(collect_list(months)))",
    "mau_sum": "sum(mau_sum)",
    "mau_count": "sum(mau_count)",
    "eng_event_count": "sum(eng_event_count)",
    "event_types": "array_distinct(flatten(collect_list(event_types)))",
    "last_loaded_at": "max(last_loaded_at)",
}


class CustomerSummary:
    """Customer aggregates with a `loaded_at` watermark per source table, since a load's tables arrive separately."""

    def __init__(self, workspace: Workspace):
        self.table = KeyedTable(workspace, "customer_summary", [KEY])

    def refresh(
        self, source: Source, first_month: date = FIRST_INCREMENTAL_MONTH
    ) -> None:
        """Apply rows loaded since the last run: one batch for those before `first_month`, then one batch per month."""
        fact_tables = {name: source.table(name) for name in ACTIVITY_TABLES}
        pending_dfs = (
            df.select(F.lit(name).alias("name"), "loaded_at")
            for name, df in self._unapplied(fact_tables).items()
        )
        month = F.when(
            F.col("loaded_at") >= utc_midnight(first_month),
            utc_month(F.col("loaded_at")),
        ).alias("month")
        batches = (
            reduce(DataFrame.union, pending_dfs)
            .groupBy(month)
            .pivot("name", list(fact_tables))
        )
        for _, *max_timestamps in (
            batches.agg(F.unix_micros(F.max("loaded_at"))).orderBy("month").collect()
        ):
            self.apply(
                fact_tables,
                {
                    name: ts
                    for name, ts in zip(fact_tables, max_timestamps, strict=True)
                    if ts is not None
                },
            )
        if not self.table.exists():
            self.apply(fact_tables, {})

    def apply(self, fact_tables: dict[str, DataFrame], through: dict[str, int]) -> None:
        """Merge new rows into the summary. `through` maps tables to inclusive `loaded_at` cutoffs in microseconds."""

        def build_batch_filter(name: str) -> Column:
            return (
                F.col("loaded_at") <= F.timestamp_micros(F.lit(through[name]))
                if name in through
                else F.lit(False)
            )

        aggregates_df = _aggregate_by_customer(
            {
                name: df.filter(build_batch_filter(name))
                for name, df in self._unapplied(fact_tables).items()
            }
        )
        if self.table.exists():
            aggregates_df = checkpoint_table(aggregates_df)
            aggregates_df = aggregates_df.unionByName(self.table.lookup(aggregates_df))
        watermarks = self.table.progress() or {}
        watermarks |= {
            name: max(ts, watermarks.get(name, ts)) for name, ts in through.items()
        }
        self.table.upsert(
            aggregates_df.groupBy(KEY).agg(*aliased_columns(MERGE_AGGREGATIONS)),
            progress=watermarks,
        )

    def read(self) -> DataFrame:
        """Return the summary as of the last applied load, deriving counts and means from the partial aggregates."""
        return self.table.read().selectExpr(
            KEY,
            "coalesce(txn_count, 0) AS txn_count",
            "coalesce(txn_total_revenue_usd, 0) AS txn_total_revenue_usd",
            "txn_max_payment_delay_days",
            "bigint(size(months)) AS usage_months_observed",
            "try_divide(mau_sum, mau_count) AS usage_mean_mau",
            "coalesce(eng_event_count, 0) AS eng_event_count",
            "bigint(size(event_types)) AS eng_distinct_event_types",
            "last_loaded_at",
        )

    def _unapplied(self, fact_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        watermarks = {
            name: F.timestamp_micros(F.lit(ts))
            for name, ts in (self.table.progress() or {}).items()
        }
        return fact_tables | {
            name: fact_tables[name].filter(F.col("loaded_at") > watermark)
            for name, watermark in watermarks.items()
        }


def refresh_customer_aggregates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the customer summary after an initial build and monthly upserts. The result matches a full rebuild."""
    summary = CustomerSummary(resolve_output_workspace(spark, output_dir))
    summary.refresh(Source(spark, source_dir))
    return summary.read()


def _aggregate_by_customer(fact_tables: dict[str, DataFrame]) -> DataFrame:
    """Aggregate each fact table by customer and union the results, giving up to three rows per customer."""

    def aggregate_table(name: str) -> DataFrame:
        agg_exprs = LOAD_AGGREGATIONS[name] | {"last_loaded_at": "max(loaded_at)"}
        return aggregate_per_customer(
            fact_tables[name], lambda df: deduplicate_and_aggregate(df, name, agg_exprs)
        )

    aggregate_dfs = map_concurrently(
        fact_tables[USAGE].sparkSession, aggregate_table, fact_tables
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aggregate_dfs,
    )
