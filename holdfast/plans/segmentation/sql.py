"""Independent DuckDB reference queries for testing the deterministic segmentation jobs."""

from holdfast.plans.preparation.sql import ACCOUNTS, NUMERIC_FEATURES, unpivot_sql

BEHAVIOUR_FEATURES_SQL = f"""
SELECT customer_id, usage_mean_mau, usage_mean_feature_adoption_pct, usage_intensity_score,
    usage_mean_license_utilization_pct, engagement_quality_score, events_per_tenure_month, support_dependency_score,
    avg_monthly_revenue_usd, tenure_months, health_score
FROM {NUMERIC_FEATURES}
"""

ALL_FEATURE_COLUMNS = "COLUMNS(* EXCLUDE (customer_id))"
STANDARDISE_BEHAVIOUR_SQL = f"""
SELECT customer_id, CASE WHEN min({ALL_FEATURE_COLUMNS}) OVER () < max({ALL_FEATURE_COLUMNS}) OVER ()
    THEN ({ALL_FEATURE_COLUMNS} - avg({ALL_FEATURE_COLUMNS}) OVER ()) / stddev_pop({ALL_FEATURE_COLUMNS}) OVER () ELSE 0 END
FROM (
    SELECT * REPLACE (
        ln(1 + greatest(usage_mean_mau, 0)) AS usage_mean_mau,
        ln(1 + greatest(usage_intensity_score, 0)) AS usage_intensity_score,
        ln(1 + greatest(events_per_tenure_month, 0)) AS events_per_tenure_month,
        ln(1 + greatest(support_dependency_score, 0)) AS support_dependency_score,
        ln(1 + greatest(avg_monthly_revenue_usd, 0)) AS avg_monthly_revenue_usd
    ) FROM ({BEHAVIOUR_FEATURES_SQL})
)
"""

SEGMENT_LABELS_SQL = f"(SELECT customer_id, cluster_label AS segment, churn FROM {ACCOUNTS} WHERE cluster_label IS NOT NULL)"

SEGMENT_PROFILES_SQL = f"""
SELECT *,
    (mean_value - min(mean_value) OVER f) / nullif(max(mean_value) OVER f - min(mean_value) OVER f, 0) AS scaled_mean
FROM (
    SELECT segment, feature, count(*) AS accounts, avg(churn) AS churn_rate,
        CASE WHEN count(DISTINCT value) = 1 THEN min(value) ELSE avg(value) END AS mean_value
    FROM {unpivot_sql(BEHAVIOUR_FEATURES_SQL, "feature", "value")} JOIN {SEGMENT_LABELS_SQL} USING (customer_id) GROUP BY ALL
) WINDOW f AS (PARTITION BY feature)
"""

NAME_SEGMENTS_SQL = f"""
WITH figures AS (
    SELECT segment, count(*) AS size, avg(churn) AS churn, avg(avg_monthly_revenue_usd) AS revenue,
        avg(usage_mean_feature_adoption_pct) AS adoption
    FROM ({BEHAVIOUR_FEATURES_SQL}) JOIN {SEGMENT_LABELS_SQL} USING (customer_id) GROUP BY segment
),
traits AS (
    SELECT *, churn >= median(churn) OVER () AS risky, revenue >= median(revenue) OVER () AS valuable,
        adoption >= median(adoption) OVER () AS engaged
    FROM figures
)
SELECT segment,
    CASE
        WHEN engaged AND valuable AND NOT risky THEN 'Loyal High-Value Accounts'
        WHEN risky AND NOT engaged THEN 'Disengaged At-Risk Accounts'
        WHEN engaged AND NOT valuable THEN 'Growth-Potential Accounts'
        WHEN valuable AND risky THEN 'High-Value At-Risk Accounts'
        ELSE 'Cost-Sensitive Steady Accounts'
    END AS business_name,
    size AS cluster_size, churn AS cluster_churn_rate, revenue AS cluster_mean_monthly_revenue_usd,
    adoption AS cluster_mean_feature_adoption_pct
FROM traits
"""
