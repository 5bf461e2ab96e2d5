"""Independent DuckDB reference queries used to test the deterministic exploration jobs."""

from holdfast.plans.preparation.sql import (
    ACCOUNTS,
    BUILD_MODELLING_TABLE_SQL,
    IS_QUARTER,
    NUMERIC_FEATURES,
    QUARTER_KEY,
    unpivot_sql,
)
from holdfast.sources.schemas import EXTRACT_TABLES, FACT_TABLES, SCHEMAS, STRING


def _unpivot_features(features: str) -> str:
    return unpivot_sql(
        f"SELECT customer_id, {features} FROM {NUMERIC_FEATURES}", "feature", "value"
    )


def _overview_sql(table: str) -> str:
    columns = SCHEMAS[table].names
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count, {len(columns)} AS column_count,
            {"count(DISTINCT customer_id)" if table in FACT_TABLES else "NULL"} AS unique_customers,
            row_count * column_count - {" - ".join(f"count({column})" for column in columns)} AS missing_cells
        FROM {table}"""


def build_inventory_sql(string_template: str) -> str:
    """Build the column inventory query, wrapping string columns in a template such as `trim({column})`."""

    def build_column_stats_sql(table: str, column: str, is_string: bool) -> str:
        value_sql = string_template.format(column=column) if is_string else column
        return f"""
            SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                count(*) - count({value_sql}) AS null_count, count(DISTINCT {value_sql}) AS distinct_count,
                {f"coalesce(sum(length({value_sql})), 0)" if is_string else "NULL"}::BIGINT AS total_chars
            FROM {table}"""

    return " UNION ALL ".join(
        build_column_stats_sql(t, c.name, c.dataType == STRING)
        for t in EXTRACT_TABLES
        for c in SCHEMAS[t]
    )


COLUMN_INVENTORY_SQL = build_inventory_sql("{column}")

TABLE_OVERVIEW_SQL = " UNION ALL ".join(map(_overview_sql, EXTRACT_TABLES))

DESCRIBE_KEY_COLUMNS_SQL = f"""
SELECT feature AS column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM {_unpivot_features("tenure_months, health_score, acv_usd, churn, next_quarter_revenue_usd")} GROUP BY feature
"""

CHURN_CLASS_BALANCE_SQL = f"""
SELECT churn, count(*) AS accounts, accounts / sum(accounts) OVER () AS share,
    (sum(accounts) OVER () - accounts) / accounts AS others_per_account
FROM {ACCOUNTS} GROUP BY churn
"""

PLOTTED_VALUES = _unpivot_features("""
    tenure_months, health_score, support_tickets, next_quarter_revenue_usd, usage_mean_feature_adoption_pct,
    avg_monthly_revenue_usd
""")

FEATURE_HISTOGRAMS_SQL = f"""
WITH cells AS (FROM {PLOTTED_VALUES} WHERE value IS NOT NULL),
bins AS (
    SELECT feature, (min(value) = max(value))::INT / 2 AS margin, min(value) - margin AS lo, max(value) + margin AS hi,
        unnest(range(40))::INT AS bin_no
    FROM cells GROUP BY feature
)
SELECT feature, bin_no, lo + bin_no * (hi - lo) / 40 AS lower_edge, lo + (bin_no + 1) * (hi - lo) / 40 AS upper_edge,
    count(*) FILTER (least(39, floor(40 * (value - lo) / (hi - lo))) = bin_no) AS accounts
FROM bins JOIN cells USING (feature) GROUP BY feature, bin_no, lo, hi
"""

COMPARED_VALUES = _unpivot_features("""
    health_score, tenure_months, usage_mean_feature_adoption_pct, engagement_quality_score, support_dependency_score,
    support_tickets
""")

CHURN_BOX_STATISTICS_SQL = f"""
WITH cells AS (
    SELECT feature, churn, value, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.75) OVER box AS q3,
        value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM {COMPARED_VALUES} JOIN {ACCOUNTS} USING (customer_id) WHERE value IS NOT NULL
    WINDOW box AS (PARTITION BY feature, churn)
)
SELECT feature, churn, count(*) AS accounts, avg(value) AS mean_value, q1, median(value) AS median_value, q3,
    least(q1, min(value) FILTER (inside)) AS whisker_low, greatest(q3, max(value) FILTER (inside)) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM cells GROUP BY feature, churn, q1, q3
"""

CORRELATION = "CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1 THEN corr(a.value, b.value) END"
CORRELATED_VALUES = _unpivot_features("""
    churn, next_quarter_revenue_usd, health_score, tenure_months, usage_mean_feature_adoption_pct, usage_mean_mau,
    usage_intensity_score, support_tickets, escalated_ticket_ratio, engagement_quality_score, acv_usd,
    avg_monthly_revenue_usd, quarterly_revenue_mean, payment_reliability_score, renewal_probability
""")

CORRELATION_MATRIX_SQL = f"""
WITH cells AS {CORRELATED_VALUES}
SELECT a.feature AS feature_a, b.feature AS feature_b, {CORRELATION} AS correlation
FROM cells a JOIN cells b USING (customer_id) GROUP BY ALL
"""

TOP_CHURN_CORRELATIONS_SQL = f"""
WITH cells AS ({BUILD_MODELLING_TABLE_SQL}),
pairs AS (
    SELECT a.feature, {CORRELATION} AS correlation FROM cells a JOIN cells b USING (customer_id)
    WHERE a.feature != 'churn' AND b.feature = 'churn' GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, feature))::INT AS correlation_rank, *
FROM pairs WHERE correlation IS NOT NULL QUALIFY correlation_rank <= 15
"""

QUARTERLY_REVENUE_TREND_SQL = f"""
SELECT {QUARTER_KEY} AS quarter_key, fiscal_quarter, coalesce(sum(net_revenue_usd), 0) AS total_revenue_usd,
    avg(net_revenue_usd) AS mean_revenue_usd, count(net_revenue_usd) AS transactions
FROM (SELECT DISTINCT * FROM fact_transactions) WHERE {IS_QUARTER} GROUP BY fiscal_quarter
"""
