"""Derive risk bands, revenue at risk and percentile scores from a churn probability and a revenue forecast.

The transformations are model-agnostic. The jobs in this module apply them to the CRM's own estimates, which gives a
view of the portfolio before any model is trained.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql_text import aliased_columns
from holdfast.operators.learning.metrics import spearman
from holdfast.operators.ranking import top_n_rows, with_average_ranks
from holdfast.plans.modelling.yardsticks import CRM_CHURN_ESTIMATE, RUN_RATE_FORECAST
from holdfast.plans.preparation.accounts import (
    KEY,
    get_accounts,
    read_accounts,
    with_dimensions,
)
from holdfast.plans.preparation.features import build_feature_table
from holdfast.session import run_concurrently
from holdfast.sources.scratch import resolve_output_workspace, checkpoint_table
from holdfast.sources.tables import Source, create_local_table

PROBABILITY = "churn_probability"
FORECAST = "predicted_next_quarter_revenue_usd"
REVENUE_AT_RISK = "revenue_at_risk_usd"
ADOPTION = "usage_mean_feature_adoption_pct"
RISK_COLUMNS = (PROBABILITY, "risk_level", FORECAST, REVENUE_AT_RISK)

# Inclusive lower bounds (churn probability and adoption percentile) for each band above "Low".
RISK_BANDS = {"High": 0.6, "Medium": 0.3}
ENGAGEMENT_BANDS = {"High": 0.66, "Moderate": 0.33}
PRIORITY_ACCOUNTS = 5

# Maps each percentile score column to the SQL expression it ranks.
PERCENTILE_SCORES = {
    "risk_score": PROBABILITY,
    "revenue_potential_score": f"greatest({FORECAST}, 0)",
    "priority_score": REVENUE_AT_RISK,
}

RISK_AGGREGATES = {
    "accounts": "count(*)",
    "high_risk_accounts": "count_if(risk_level = 'High')",
    "medium_risk_accounts": "count_if(risk_level = 'Medium')",
    "low_risk_accounts": "count_if(risk_level = 'Low')",
    "mean_churn_probability": f"avg({PROBABILITY})",
    "total_revenue_at_risk_usd": f"coalesce(sum({REVENUE_AT_RISK}), 0)",
}
HIGH_RISK_SHARES = {
    "high_risk_share_of_accounts": "coalesce(avg(int(risk_level = 'High')), 0)",
    "high_risk_share_of_revenue_at_risk": (
        f"coalesce(try_divide(sum({REVENUE_AT_RISK}) FILTER (WHERE risk_level = 'High'), sum({REVENUE_AT_RISK})), 0)"
    ),
}


def band_sql(value_sql: str, bands: Mapping[str, float]) -> str:
    """Return a CASE expression that selects the first band whose lower bound is met, defaulting to Low."""
    cases = " ".join(
        f"WHEN {value_sql} >= {lower_bound}D THEN '{name}'"
        for name, lower_bound in bands.items()
    )
    return f"CASE {cases} ELSE 'Low' END"


def with_risk(scores: DataFrame) -> DataFrame:
    """Add the risk band and the revenue at risk. Negative forecasts count as zero revenue at risk."""
    revenue_at_risk_sql = (
        f"greatest({FORECAST}, 0) * {PROBABILITY} AS {REVENUE_AT_RISK}"
    )
    return scores.selectExpr(
        "*", f"{band_sql(PROBABILITY, RISK_BANDS)} AS risk_level", revenue_at_risk_sql
    )


def with_percentile_scores(scores: DataFrame, exact: bool = True) -> DataFrame:
    """Add the 0-100 percentile scores to a checkpointed table. Exact scores are rounded half-even to one decimal."""
    rank_inputs = scores.select(
        "*",
        *aliased_columns(
            {f"_{name}": expr for name, expr in PERCENTILE_SCORES.items()}
        ),
    )
    ranked, account_count = with_average_ranks(
        rank_inputs, KEY, {name: f"_{name}" for name in PERCENTILE_SCORES}, exact
    )
    score_template = (
        "rint(1000 * {rank} / {n}) / 10 AS {rank}"
        if exact
        else "100 * {rank} / {n} AS {rank}"
    )
    return ranked.selectExpr(
        *scores.columns,
        *(
            score_template.format(rank=name, n=account_count)
            for name in PERCENTILE_SCORES
        ),
    )


def with_engagement_level(accounts: DataFrame) -> DataFrame:
    """Add the feature adoption percentile and its band to a checkpointed table. Means equal to 9 decimals are tied."""
    rank_inputs = accounts.selectExpr(
        "*", f"round(coalesce({ADOPTION}, 0), 9) AS _adoption"
    )
    ranked, account_count = with_average_ranks(rank_inputs, KEY, {"_rank": "_adoption"})
    ranked = ranked.selectExpr(
        *accounts.columns, f"_rank / {account_count} AS adoption_percentile"
    )
    return ranked.selectExpr(
        "*", f"{band_sql('adoption_percentile', ENGAGEMENT_BANDS)} AS engagement_level"
    )


def crm_scores(accounts: DataFrame) -> DataFrame:
    """Score accounts using the CRM's churn and revenue estimates, dropping accounts that are missing either."""
    estimates = accounts.selectExpr(
        "*",
        f"{CRM_CHURN_ESTIMATE} AS {PROBABILITY}",
        f"{RUN_RATE_FORECAST} AS {FORECAST}",
    )
    return with_risk(estimates.dropna(subset=[PROBABILITY, FORECAST]))


def summarise_portfolio(scores: DataFrame) -> DataFrame:
    """Aggregate account scores into a single row of portfolio KPIs."""
    top_five_total = (
        scores.orderBy(F.desc(REVENUE_AT_RISK))
        .limit(PRIORITY_ACCOUNTS)
        .selectExpr(f"coalesce(sum({REVENUE_AT_RISK}), 0)")
    )
    totals = scores.agg(*aliased_columns(RISK_AGGREGATES | HIGH_RISK_SHARES))
    return totals.select(
        *RISK_AGGREGATES,
        top_five_total.scalar().alias("top_five_revenue_at_risk_usd"),
        *HIGH_RISK_SHARES,
    )


def fuse_account_scores(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each account's risk band, revenue at risk and three exact percentile scores."""
    scores = checkpoint_table(
        crm_scores(read_accounts(spark, source_dir)).select(KEY, *RISK_COLUMNS)
    )
    with resolve_output_workspace(spark, output_dir).publish(
        "account_scores"
    ) as folder:
        return folder.write_table("summary", with_percentile_scores(scores))


def approx_percentile_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate the three percentile scores to within 0.3 points, using a quantile sketch to avoid a sort."""
    scores = checkpoint_table(
        crm_scores(read_accounts(spark, source_dir)).select(KEY, *RISK_COLUMNS)
    )
    return with_percentile_scores(scores, exact=False).select(
        KEY, REVENUE_AT_RISK, *PERCENTILE_SCORES
    )


def engagement_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each account's engagement as High, Moderate or Low by its feature adoption percentile."""
    return with_engagement_level(
        build_feature_table(Source(spark, source_dir), [ADOPTION])
    )


def priority_accounts(
    spark: SparkSession, source_dir: str, count: int = PRIORITY_ACCOUNTS
) -> DataFrame:
    """Return the top accounts by revenue at risk (compared to the cent), joined to their dimension attributes."""
    source = Source(spark, source_dir)
    scores = crm_scores(get_accounts(source))
    scores = scores.select(
        KEY,
        "source_row",
        *RISK_COLUMNS,
        "account_tier",
        "geo_id",
        "industry_id",
        "product_id",
    )
    top_accounts = top_n_rows(
        scores,
        [-F.round(REVENUE_AT_RISK, 2), F.col("source_row")],
        count,
        "priority_rank",
    )
    context_columns = ("account_tier", "industry", "country", "plan_type")
    return with_dimensions(top_accounts, source).select(
        "priority_rank", KEY, *RISK_COLUMNS, *context_columns
    )


def portfolio_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return account counts by risk band, total revenue at risk, and the high-risk band's share of each."""
    return summarise_portfolio(crm_scores(read_accounts(spark, source_dir)))


def risk_health_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether the CRM's churn estimate has a negative Spearman correlation with account health."""
    accounts = read_accounts(spark, source_dir).selectExpr(
        KEY, f"{CRM_CHURN_ESTIMATE} AS estimate", "health_score"
    )
    account_count, (correlation, compared_count) = run_concurrently(
        spark,
        accounts.count,
        lambda: spearman(accounts, KEY, "estimate", "health_score"),
    )
    row = (
        account_count,
        compared_count,
        correlation,
        None if correlation is None else correlation < 0,
    )
    return create_local_table(
        spark,
        [row],
        "accounts bigint, accounts_compared bigint, spearman double, aligned boolean",
    )
