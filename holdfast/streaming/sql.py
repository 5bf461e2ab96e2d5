"""Batch equivalents of the streaming jobs in DuckDB SQL, used as reference queries in tests."""

from holdfast.plans.preparation.sql import (
    RANKED_SNAPSHOTS,
    DISTINCT_EVENTS,
    IS_QUARTER,
    DISTINCT_TRANSACTIONS,
    QUARTER_KEY,
    TREND_COLUMNS,
    share,
)

STREAM_QUARTERLY_REVENUE_SQL = f"""
SELECT customer_id, {QUARTER_KEY} AS quarter_key, count(*) AS transactions,
    coalesce(sum(net_revenue_usd), 0) AS net_revenue_usd, coalesce(sum(total_billed_usd), 0) AS total_billed_usd,
    count(*) FILTER (transaction_type = 'Renewal') AS renewals,
    count(*) FILTER (payment_status IS DISTINCT FROM 'Paid') AS failed_payments
FROM {DISTINCT_TRANSACTIONS} WHERE {IS_QUARTER} GROUP BY customer_id, fiscal_quarter
"""

STREAM_USAGE_TREND_SQL = f"""
SELECT customer_id, count(*) AS snapshots, list(usage_id ORDER BY age DESC) FILTER (age <= 3) AS recent_usage_ids,
    {TREND_COLUMNS}
FROM {RANKED_SNAPSHOTS} GROUP BY customer_id
"""

STREAM_MONTHLY_ENGAGEMENT_SQL = f"""
SELECT customer_id, strftime(make_timestamp(epoch_us(event_at)), '%Y-%m') AS event_month,
    count(*) AS eng_event_count, avg(score) AS eng_mean_score,
    {share("sentiment = 'Negative'")} AS eng_negative_sentiment_rate,
    {share("sla_breached = 'Yes'")} AS eng_sla_breach_rate,
    {share("escalated_to_manager = 'Yes'")} AS eng_escalation_rate,
    count(DISTINCT event_type) AS eng_distinct_event_types
FROM {DISTINCT_EVENTS} GROUP BY customer_id, event_month
"""
