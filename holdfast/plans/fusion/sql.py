"""Independent DuckDB reference queries used to test the deterministic fusion jobs."""

from holdfast.plans.preparation.sql import (
    ACCOUNTS,
    DIMENSION_JOINS,
    IMPUTED_NUMERIC_VALUES,
)


def average_rank(value_sql: str) -> str:
    return f"(rank() OVER (ORDER BY {value_sql}) + (count(*) OVER (PARTITION BY {value_sql}) - 1) / 2)"


def _percentile_score(value_sql: str) -> str:
    return f"round_even(1000 * {average_rank(value_sql)} / count(*) OVER (), 0) / 10"


CRM_SCORES = f"""(
    SELECT *, 1 - renewal_probability AS churn_probability,
        CASE WHEN churn_probability >= 0.6 THEN 'High' WHEN churn_probability >= 0.3 THEN 'Medium' ELSE 'Low' END
            AS risk_level,
        3 * last_invoice_amount_usd AS predicted_next_quarter_revenue_usd,
        greatest(predicted_next_quarter_revenue_usd, 0) * churn_probability AS revenue_at_risk_usd
    FROM {ACCOUNTS} WHERE renewal_probability IS NOT NULL AND last_invoice_amount_usd IS NOT NULL
)"""
RISK = "customer_id, churn_probability, risk_level, predicted_next_quarter_revenue_usd, revenue_at_risk_usd"

FUSE_ACCOUNT_SCORES_SQL = f"""
SELECT {RISK},
    {_percentile_score("churn_probability")} AS risk_score,
    {_percentile_score("greatest(predicted_next_quarter_revenue_usd, 0)")} AS revenue_potential_score,
    {_percentile_score("revenue_at_risk_usd")} AS priority_score
FROM {CRM_SCORES}
"""

ENGAGEMENT_LEVELS_SQL = f"""
SELECT customer_id, usage_mean_feature_adoption_pct,
    {average_rank("round(usage_mean_feature_adoption_pct, 9)")} / count(*) OVER () AS adoption_percentile,
    CASE WHEN adoption_percentile >= 0.66 THEN 'High' WHEN adoption_percentile >= 0.33 THEN 'Moderate' ELSE 'Low' END
        AS engagement_level
FROM {IMPUTED_NUMERIC_VALUES}
"""

PRIORITY_ACCOUNTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY round(revenue_at_risk_usd, 2) DESC, source_row))::INT AS priority_rank,
    {RISK}, account_tier, industry, country, plan_type
FROM {CRM_SCORES} {DIMENSION_JOINS} QUALIFY priority_rank <= 5
"""

PORTFOLIO_KPIS_SQL = f"""
SELECT count(*) AS accounts,
    count(*) FILTER (risk_level = 'High') AS high_risk_accounts,
    count(*) FILTER (risk_level = 'Medium') AS medium_risk_accounts,
    count(*) FILTER (risk_level = 'Low') AS low_risk_accounts,
    avg(churn_probability) AS mean_churn_probability,
    coalesce(sum(revenue_at_risk_usd), 0) AS total_revenue_at_risk_usd,
    coalesce(list_sum(max(revenue_at_risk_usd, 5)), 0) AS top_five_revenue_at_risk_usd,
    coalesce(high_risk_accounts / nullif(accounts, 0), 0) AS high_risk_share_of_accounts,
    coalesce(sum(revenue_at_risk_usd) FILTER (risk_level = 'High') / nullif(total_revenue_at_risk_usd, 0), 0)
        AS high_risk_share_of_revenue_at_risk
FROM {CRM_SCORES}
"""

RISK_HEALTH_ALIGNMENT_SQL = f"""
SELECT (SELECT count(*) FROM {ACCOUNTS}) AS accounts, count(*) AS accounts_compared,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS spearman, spearman < 0 AS aligned
FROM (
    SELECT {average_rank("1 - renewal_probability")} AS x, {average_rank("health_score")} AS y
    FROM {ACCOUNTS} WHERE renewal_probability IS NOT NULL AND health_score IS NOT NULL
)
"""
