"""Independent DuckDB reference queries for the preparation jobs. Tests compare each job's output with its query."""


def _deduplicate_sql(table: str, key: str) -> str:
    return (
        f"(FROM {table} QUALIFY source_row = min(source_row) OVER (PARTITION BY {key}))"
    )


def impute_median_sql(query: str) -> str:
    """Build SQL that casts every column except customer_id to double and imputes nulls with the column median."""
    value_expr = "COLUMNS(* EXCLUDE (customer_id))::DOUBLE"
    return f"(SELECT customer_id, coalesce({value_expr}, median({value_expr}) OVER ()) FROM ({query}))"


def unpivot_sql(
    query: str, name_column: str, value_column: str, dtype: str = "DOUBLE"
) -> str:
    """Build SQL that unpivots every column except customer_id, keeping nulls."""
    cast_query = (
        f"SELECT customer_id, COLUMNS(* EXCLUDE (customer_id))::{dtype} FROM ({query})"
    )
    return f"(FROM ({cast_query}) UNPIVOT INCLUDE NULLS ({value_column} FOR {name_column} IN (COLUMNS(* EXCLUDE (customer_id)))))"


def share(condition: str) -> str:
    return f"count(*) FILTER ({condition}) / count(*)"


ACCOUNTS = _deduplicate_sql("fact_customers", "customer_id")
DIMENSION_JOINS = f"""
    LEFT JOIN (SELECT * EXCLUDE (source_row, currency) FROM {_deduplicate_sql("dim_geography", "geo_id")}) USING (geo_id)
    LEFT JOIN (SELECT * EXCLUDE (source_row) FROM {_deduplicate_sql("dim_industry", "industry_id")}) USING (industry_id)
    LEFT JOIN (SELECT * EXCLUDE (source_row) FROM {_deduplicate_sql("dim_product", "product_id")}) USING (product_id)
"""
DISTINCT_TRANSACTIONS = (
    "(SELECT DISTINCT * FROM fact_transactions WHERE customer_id IS NOT NULL)"
)
DISTINCT_SNAPSHOTS = (
    "(SELECT DISTINCT * FROM fact_usage_monthly WHERE customer_id IS NOT NULL)"
)
DISTINCT_EVENTS = (
    "(SELECT DISTINCT * FROM fact_engagement_events WHERE customer_id IS NOT NULL)"
)
IS_QUARTER = "regexp_full_match(fiscal_quarter, 'Q[1-4]-[0-9]{4}')"
QUARTER_KEY = "TRY_CAST(fiscal_quarter[4:] || '0' || fiscal_quarter[2] AS INT)"

IDENTIFIERS = "csm_name, contract_start_date, contract_end_date, city, iso2"
CATEGORY_COLUMNS = """
    account_tier, company_size, contract_type, currency, legal_entity_type, price_sensitivity, renewal_risk_flag,
    executive_sponsor, competitor_mentioned, onboarding_completed, cluster_label
"""
ALL_CATEGORY_COLUMNS = f"""
    {CATEGORY_COLUMNS}, continent, subregion, country, market_tier, saas_maturity, industry, domain, business_model,
    regulatory_complexity, sector, relative_churn_risk, sku, plan_type, module, support_level, ai_features_included
"""


def _duplicate_checks_sql(table: str, key: str, columns: str) -> str:
    return f"""
        SELECT '{table}', 'identical_rows', count(*) - (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table}))
        FROM {table}
        UNION ALL SELECT '{table}', 'repeated_keys', count(*) - count(DISTINCT {key}) FROM {table}"""


def _foreign_key_checks_sql(table: str, key: str, parent_table: str) -> str:
    return f"""
        SELECT '{table}', 'null_{key}', count(*) FROM {table} WHERE {key} IS NULL
        UNION ALL SELECT '{table}', 'unmatched_{key}', count({key}) FROM {table} ANTI JOIN {parent_table} USING ({key})"""


AUDIT_EXTRACT_KEYS_SQL = f"""
SELECT * FROM (
    {_duplicate_checks_sql("fact_customers", "customer_id", "* EXCLUDE (source_row)")}
    UNION ALL {_duplicate_checks_sql("fact_transactions", "transaction_id", "*")}
    UNION ALL {_duplicate_checks_sql("fact_usage_monthly", "usage_id", "*")}
    UNION ALL {_duplicate_checks_sql("fact_engagement_events", "engagement_event_id", "*")}
    UNION ALL {_duplicate_checks_sql("dim_geography", "geo_id", "* EXCLUDE (source_row)")}
    UNION ALL {_duplicate_checks_sql("dim_industry", "industry_id", "* EXCLUDE (source_row)")}
    UNION ALL {_duplicate_checks_sql("dim_product", "product_id", "* EXCLUDE (source_row)")}
    UNION ALL {_foreign_key_checks_sql("fact_transactions", "customer_id", "fact_customers")}
    UNION ALL {_foreign_key_checks_sql("fact_usage_monthly", "customer_id", "fact_customers")}
    UNION ALL {_foreign_key_checks_sql("fact_engagement_events", "customer_id", "fact_customers")}
    UNION ALL {_foreign_key_checks_sql("fact_customers", "geo_id", "dim_geography")}
    UNION ALL {_foreign_key_checks_sql("fact_customers", "industry_id", "dim_industry")}
    UNION ALL {_foreign_key_checks_sql("fact_customers", "product_id", "dim_product")}
) checks(table_name, check_name, row_count)
"""

DEDUPE_CUSTOMERS_SQL = f"""
WITH records AS (SELECT * EXCLUDE (source_row) FROM fact_customers),
kept AS (SELECT * EXCLUDE (source_row) FROM {ACCOUNTS}),
dropped AS (
    SELECT customer_id, count(*) - 1 AS dropped_rows, count(*) FILTER (r IS DISTINCT FROM k) AS conflicting_rows
    FROM records r JOIN kept k USING (customer_id) GROUP BY customer_id
)
SELECT customer_id, * EXCLUDE (customer_id) FROM {ACCOUNTS} JOIN dropped USING (customer_id)
"""

TRANSACTION_AGGREGATES_SQL = f"""
SELECT customer_id,
    count(*) AS txn_count,
    coalesce(sum(net_revenue_usd), 0) AS txn_total_revenue_usd,
    avg(net_revenue_usd) AS txn_mean_revenue_usd,
    coalesce(sum(total_billed_usd), 0) AS txn_total_billed_usd,
    coalesce(sum(add_on_revenue_usd), 0) AS txn_addon_revenue_usd,
    avg(discount_pct) AS txn_mean_discount_pct,
    avg(payment_delay_days) AS txn_mean_payment_delay_days,
    max(payment_delay_days) AS txn_max_payment_delay_days,
    count(*) FILTER (transaction_type = 'Renewal') AS txn_renewal_count,
    {share("auto_renewal = 'Yes'")} AS txn_auto_renewal_rate,
    {share("payment_status IS DISTINCT FROM 'Paid'")} AS txn_failed_payment_rate
FROM {DISTINCT_TRANSACTIONS} GROUP BY customer_id
"""

QUARTERLY_REVENUE_PROFILE_SQL = f"""
SELECT customer_id,
    avg(revenue) AS quarterly_revenue_mean,
    stddev_samp(revenue) AS quarterly_revenue_std,
    max(revenue) AS quarterly_revenue_max,
    min(revenue) AS quarterly_revenue_min,
    count(*) AS active_quarters,
    last(revenue ORDER BY quarter_key) AS quarterly_revenue_last,
    quarterly_revenue_last / nullif(quarterly_revenue_mean, 0) AS quarterly_revenue_growth_ratio
FROM (
    SELECT customer_id, {QUARTER_KEY} AS quarter_key, coalesce(sum(net_revenue_usd), 0) AS revenue
    FROM {DISTINCT_TRANSACTIONS} WHERE {IS_QUARTER} GROUP BY ALL
) GROUP BY customer_id
"""

USAGE_AGGREGATES_SQL = f"""
SELECT customer_id,
    count(DISTINCT snapshot_month) AS usage_months_observed,
    avg(daily_active_users) AS usage_mean_dau,
    avg(monthly_active_users) AS usage_mean_mau,
    avg(feature_adoption_pct) AS usage_mean_feature_adoption_pct,
    avg(api_calls_monthly) AS usage_mean_api_calls,
    avg(license_utilization_pct) AS usage_mean_license_utilization_pct,
    avg(sessions_total) AS usage_mean_sessions_total,
    avg(avg_session_min) AS usage_mean_session_minutes,
    avg(mobile_sessions_pct) AS usage_mean_mobile_sessions_pct,
    avg(integrations_active) AS usage_mean_integrations_active,
    avg(automations_triggered) AS usage_mean_automations,
    avg(reports_generated) AS usage_mean_reports,
    avg(storage_used_gb) AS usage_mean_storage_gb,
    avg(errors_logged) AS usage_mean_errors,
    avg(uptime_pct) AS usage_mean_uptime_pct
FROM {DISTINCT_SNAPSHOTS} GROUP BY customer_id
"""

RANKED_SNAPSHOTS = f"""(
    SELECT *,
        row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_month DESC NULLS FIRST, usage_id DESC) AS age
    FROM {DISTINCT_SNAPSHOTS}
)"""
TREND_COLUMNS = """
    avg(monthly_active_users) AS usage_mean_mau,
    avg(monthly_active_users) FILTER (age <= 3) AS usage_recent_mau,
    usage_recent_mau / nullif(usage_mean_mau, 0) AS usage_trend_ratio
"""
USAGE_TREND_SQL = (
    f"SELECT customer_id, {TREND_COLUMNS} FROM {RANKED_SNAPSHOTS} GROUP BY customer_id"
)

ENGAGEMENT_AGGREGATES_SQL = f"""
SELECT customer_id,
    count(*) AS eng_event_count,
    avg(score) AS eng_mean_score,
    avg(resolution_days) AS eng_mean_resolution_days,
    {share("sentiment = 'Negative'")} AS eng_negative_sentiment_rate,
    {share("sentiment = 'Positive'")} AS eng_positive_sentiment_rate,
    {share("sla_breached = 'Yes'")} AS eng_sla_breach_rate,
    {share("escalated_to_manager = 'Yes'")} AS eng_escalation_rate,
    {share("follow_up_required = 'Yes'")} AS eng_follow_up_rate,
    {share("resolution_status = 'Open'")} AS eng_unresolved_rate,
    count(DISTINCT event_type) AS eng_distinct_event_types
FROM {DISTINCT_EVENTS} GROUP BY customer_id
"""

WIDE_TABLE = f"""(
    SELECT * EXCLUDE (source_row) FROM {ACCOUNTS}
    LEFT JOIN ({TRANSACTION_AGGREGATES_SQL}) USING (customer_id)
    LEFT JOIN ({QUARTERLY_REVENUE_PROFILE_SQL}) USING (customer_id)
    LEFT JOIN ({USAGE_AGGREGATES_SQL}) USING (customer_id)
    LEFT JOIN (SELECT * EXCLUDE (usage_mean_mau) FROM ({USAGE_TREND_SQL})) USING (customer_id)
    LEFT JOIN ({ENGAGEMENT_AGGREGATES_SQL}) USING (customer_id)
    {DIMENSION_JOINS}
)"""
NUMERIC_VALUES = (
    f"SELECT * EXCLUDE ({IDENTIFIERS}, {ALL_CATEGORY_COLUMNS}) FROM {WIDE_TABLE}"
)
IMPUTED_NUMERIC_VALUES = impute_median_sql(NUMERIC_VALUES)


def _unpivot_categories_sql(columns: str) -> str:
    return unpivot_sql(
        f"SELECT customer_id, {columns} FROM {ACCOUNTS} {DIMENSION_JOINS}",
        "name",
        "category",
        "VARCHAR",
    )


def _modes_sql(unpivot_query: str) -> str:
    return f"""(
        SELECT name, coalesce(first(category ORDER BY category IS NULL, n DESC, category), 'Unknown') AS mode
        FROM (SELECT name, category, count(*) AS n FROM {unpivot_query} GROUP BY ALL) GROUP BY name
    )"""


ENCODED_CATEGORIES = f"""(
    SELECT customer_id, name AS source_column, filled AS category,
        (dense_rank() OVER (PARTITION BY name ORDER BY filled) - 1)::INT AS code,
        count(DISTINCT filled) OVER (PARTITION BY name) AS cardinality
    FROM (
        SELECT *, coalesce(category, mode) AS filled
        FROM {_unpivot_categories_sql(ALL_CATEGORY_COLUMNS)} JOIN {_modes_sql(_unpivot_categories_sql(ALL_CATEGORY_COLUMNS))} USING (name)
    )
)"""

JOIN_CUSTOMER_TABLE_SQL = f"""
SELECT *, NULL::VARCHAR AS value_text FROM {unpivot_sql(NUMERIC_VALUES, "column_name", "value_number")}
UNION ALL SELECT customer_id, name, NULL, category FROM {_unpivot_categories_sql(f"{IDENTIFIERS}, {ALL_CATEGORY_COLUMNS}")}
"""

CLEAN_CUSTOMER_TABLE_SQL = f"""
SELECT *, NULL::VARCHAR AS value_text FROM {unpivot_sql(IMPUTED_NUMERIC_VALUES, "column_name", "value_number")}
UNION ALL SELECT customer_id, source_column, NULL, category FROM {ENCODED_CATEGORIES}
"""

BUSINESS_CONTEXT_SQL = f"""
SELECT customer_id, account_tier, company_size, contract_type, tenure_months, health_score, acv_usd,
    lifetime_revenue_usd, support_tickets, csat_score, nps_score, renewal_probability, industry, business_model,
    country, continent, market_tier, sku, plan_type, module, support_level
FROM {ACCOUNTS} {DIMENSION_JOINS}
"""

ACCOUNT_NUMERIC_VALUES = f"""
SELECT * EXCLUDE (source_row, churn, csm_name, contract_start_date, contract_end_date, {CATEGORY_COLUMNS})
FROM {ACCOUNTS}
"""
IMPUTATION_VALUES_SQL = f"""
SELECT column_name, count(*) - count(value) AS missing_cells, median(value) AS fill_number, NULL::VARCHAR AS fill_text
FROM {unpivot_sql(ACCOUNT_NUMERIC_VALUES, "column_name", "value")} GROUP BY column_name
UNION ALL
SELECT name, count(*) - count(category), NULL, mode
FROM {_unpivot_categories_sql(CATEGORY_COLUMNS)} JOIN {_modes_sql(_unpivot_categories_sql(CATEGORY_COLUMNS))} USING (name) GROUP BY name, mode
"""


def parse_date_sql(date_expr: str) -> str:
    is_well_formed = f"regexp_full_match({date_expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {date_expr} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({date_expr} AS DATE) END"


def _imputed_features_sql(
    columns: str, input_query: str = IMPUTED_NUMERIC_VALUES
) -> str:
    return f"SELECT * FROM {impute_median_sql(f'SELECT customer_id, {columns} FROM {input_query}')}"


TENURE_FEATURES_SQL = _imputed_features_sql(
    """ends - starts AS contract_duration_days,
    max(ends) OVER () - starts AS tenure_days,
    coalesce(tenure_months, median(tenure_months::DOUBLE) OVER ()) / 12 AS tenure_years,
    ends - max(ends) OVER () AS days_to_contract_end""",
    f"""(
        SELECT *, {parse_date_sql("contract_start_date")} AS starts, {parse_date_sql("contract_end_date")} AS ends FROM {ACCOUNTS}
    )""",
)

USAGE_INTENSITY_FEATURES_SQL = _imputed_features_sql("""
    usage_mean_sessions_total / nullif(usage_mean_mau, 0) * usage_mean_session_minutes AS usage_intensity_score,
    usage_mean_dau / nullif(usage_mean_mau, 0) AS dau_mau_ratio,
    usage_mean_api_calls / nullif(licenses_purchased, 0) AS api_calls_per_license,
    daily_active_users / nullif(licenses_purchased, 0) AS active_user_per_license,
    usage_mean_automations / nullif(usage_mean_mau, 0) AS automation_density,
    usage_mean_errors / nullif(usage_mean_sessions_total, 0) AS error_rate_per_session
""")

ENGAGEMENT_RATIO_FEATURES_SQL = _imputed_features_sql("""
    eng_event_count / nullif(tenure_months, 0) AS events_per_tenure_month,
    support_tickets / nullif(tenure_months, 0) AS tickets_per_tenure_month,
    escalated_tickets / nullif(support_tickets, 0) AS escalated_ticket_ratio,
    support_tickets / nullif(usage_mean_mau, 0) AS support_dependency_score,
    eng_positive_sentiment_rate - eng_negative_sentiment_rate AS engagement_quality_score
""")

REVENUE_RATIO_FEATURES_SQL = _imputed_features_sql("""
    lifetime_revenue_usd / nullif(tenure_months, 0) AS avg_monthly_revenue_usd,
    acv_usd / nullif(licenses_purchased, 0) AS revenue_per_license_usd,
    add_on_revenue_usd / nullif(acv_usd, 0) AS addon_revenue_share,
    1 / (1 + (payment_delay_days + abs(payment_delay_days)) / 2) AS payment_reliability_score,
    lifetime_revenue_usd / nullif(tenure_months, 0) * tenure_months AS clv_approximation_usd
""")

CATEGORICAL_ENCODING_PLAN_SQL = rf"""
WITH categories AS (SELECT DISTINCT * EXCLUDE (customer_id) FROM {ENCODED_CATEGORIES}),
indicators AS (
    SELECT *, regexp_replace(source_column || '_' || category, '[\[\]<>]', '', 'g') AS unbracketed,
        trim(regexp_replace(unbracketed, '\W+', '_', 'g'), '_') AS name
    FROM categories WHERE cardinality BETWEEN 3 AND 12 AND code > 0
)
SELECT concat_ws('_', name, nullif(row_number() OVER (PARTITION BY lower(name) ORDER BY category), 1)) AS feature,
    source_column, 'one_hot' AS encoding, category, cardinality
FROM indicators
UNION ALL
SELECT DISTINCT source_column, source_column, 'label', NULL, cardinality
FROM categories WHERE cardinality NOT BETWEEN 3 AND 12
"""

LABEL_ENCODE_COLUMNS_SQL = f"""
SELECT customer_id, source_column, category, code FROM {ENCODED_CATEGORIES} WHERE cardinality NOT BETWEEN 3 AND 12
"""

ONE_HOT_ENCODE_COLUMNS_SQL = f"""
SELECT customer_id, source_column, category, [(place = code)::INT FOR place IN range(1, cardinality)] AS indicators
FROM {ENCODED_CATEGORIES} WHERE cardinality BETWEEN 3 AND 12
"""

NUMERIC_FEATURES = f"""(
    FROM {IMPUTED_NUMERIC_VALUES}
    JOIN ({TENURE_FEATURES_SQL}) USING (customer_id)
    JOIN ({USAGE_INTENSITY_FEATURES_SQL}) USING (customer_id)
    JOIN ({ENGAGEMENT_RATIO_FEATURES_SQL}) USING (customer_id)
    JOIN ({REVENUE_RATIO_FEATURES_SQL}) USING (customer_id)
)"""

BUILD_MODELLING_TABLE_SQL = f"""
SELECT * FROM {unpivot_sql(NUMERIC_FEATURES, "feature", "value")}
UNION ALL
SELECT customer_id, feature, CASE encoding WHEN 'label' THEN code ELSE (cell.category = plan.category)::INT END
FROM {ENCODED_CATEGORIES} cell JOIN ({CATEGORICAL_ENCODING_PLAN_SQL}) plan USING (source_column)
"""
