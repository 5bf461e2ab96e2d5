"""Monitor usage measures for drift that requires retraining, using the population stability index (PSI)."""

from math import log

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql_text import array, aliased_columns, number
from holdfast.operators.quantiles import order_statistics
from holdfast.sources.schemas import USAGE, USAGE_MEASURES
from holdfast.sources.scratch import checkpoint_table
from holdfast.sources.tables import read_table, create_local_table

NUM_BINS = 10
# Lower bound on bin proportions, so the logarithm is defined for empty bins.
MIN_BIN_PROPORTION = 0.0001
PSI_RETRAIN_THRESHOLD = 0.2


def compute_stability_indices(df: DataFrame, measures: list[str]) -> DataFrame:
    """Compute each measure's PSI between the `is_baseline` rows and the rest, binned by exact baseline deciles."""
    df = checkpoint_table(df.select("is_baseline", *measures))
    deciles = order_statistics(
        df.filter("is_baseline"), measures, _get_decile_positions
    )

    def build_bin_expr(measure: str) -> str:
        edges = sorted(set(deciles[measure].at.values())) or [0.0]
        return " + ".join(f"int({measure} > {number(edge)})" for edge in edges)

    binned_df = df.selectExpr(
        "is_baseline",
        f"posexplode({array(map(build_bin_expr, measures))}) AS (measure, bin)",
    ).dropna()
    count_columns = aliased_columns(
        {"before": "count_if(is_baseline)", "now": "count_if(NOT is_baseline)"}
    )
    bin_counts = sorted(
        binned_df.groupBy("measure", "bin").agg(*count_columns).collect()
    )

    def build_result_row(index: int) -> tuple:
        baseline, current = (
            [row[period] for row in bin_counts if row.measure == index]
            for period in ("before", "now")
        )
        psi = (
            _compute_psi(baseline, current) if any(baseline) and any(current) else None
        )
        return (
            measures[index],
            sum(baseline),
            sum(current),
            psi,
            None if psi is None else psi >= PSI_RETRAIN_THRESHOLD,
        )

    schema = "measure string, baseline_values bigint, current_values bigint, psi double, retrain boolean"
    return create_local_table(
        df.sparkSession,
        [build_result_row(index) for index in range(len(measures))],
        schema,
    )


def usage_drift_monitor(
    spark: SparkSession, source_dir: str, baseline_year: int = 2024, year: int = 2025
) -> DataFrame:
    """Compute each usage measure's PSI between two years and flag drift that requires retraining."""
    baseline_filter, current_filter = (
        f"snapshot_month LIKE '{value}-%'" for value in (baseline_year, year)
    )
    usage_df = read_table(spark, source_dir, USAGE).filter(
        f"{baseline_filter} OR {current_filter}"
    )
    snapshots_df = usage_df.selectExpr(
        "usage_id", f"{baseline_filter} AS is_baseline", *USAGE_MEASURES
    ).distinct()
    return compute_stability_indices(snapshots_df, list(USAGE_MEASURES))


def _get_decile_positions(count: int) -> list[int]:
    """Return the zero-based positions of the nine decile boundaries among `count` sorted values."""
    return [(decile * count - 1) // NUM_BINS for decile in range(1, NUM_BINS)]


def _compute_psi(baseline_counts: list[int], current_counts: list[int]) -> float:
    expected, observed = (
        [max(count / sum(counts), MIN_BIN_PROPORTION) for count in counts]
        for counts in (baseline_counts, current_counts)
    )
    return sum((o - e) * log(o / e) for e, o in zip(expected, observed, strict=True))
