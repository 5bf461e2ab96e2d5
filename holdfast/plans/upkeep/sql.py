"""Independent DuckDB reference queries for testing the maintenance jobs."""

from holdfast.plans.preparation.sql import (
    DISTINCT_EVENTS,
    DISTINCT_TRANSACTIONS,
    DISTINCT_SNAPSHOTS,
    parse_date_sql,
    share,
)

CSV_FIELD_PATTERN = """("([^"]|"")*"|[^",]*),"""

PARSE_TRANSACTION_CSV_SQL = rf"""
WITH lines AS (
    SELECT line_id, regexp_replace(regexp_replace(raw_line, '^\x{{FEFF}}', ''), '\r$', '') AS line
    FROM transaction_csv_lines WHERE line != '' AND NOT starts_with(line, 'transaction_id,')
),
split AS (
    SELECT line_id, regexp_full_match(line || ',', '({CSV_FIELD_PATTERN}){{12}}') AS shaped, [
        nullif(CASE WHEN part[1] = '"' THEN replace(part[2:-2], '""', '"') ELSE part END, '')
        FOR part IN regexp_extract_all(line || ',', '{CSV_FIELD_PATTERN}', 1)
    ] AS parts
    FROM lines
),
checked AS (
    SELECT line_id, CASE
        WHEN NOT shaped THEN 'bad_shape'
        WHEN parts[1] IS NULL OR (parts[3] IS NOT NULL AND {parse_date_sql("parts[3]")} IS NULL)
            OR list_bool_or([NOT regexp_full_match(part, '[0-9]{{1,18}}') FOR part IN parts[1:2]])
            OR list_bool_or([NOT regexp_full_match(part, '-?[0-9]+(\.[0-9]+)?') FOR part IN parts[6:10]])
        THEN 'bad_value' ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN parts END AS f
    FROM split
)
SELECT line_id, status, f[1]::BIGINT AS transaction_id, f[2]::BIGINT AS customer_id, f[3]::DATE AS transaction_date,
    f[4] AS fiscal_quarter, f[5] AS transaction_type, f[6]::DOUBLE AS net_revenue_usd, f[7]::DOUBLE AS total_billed_usd,
    f[8]::DOUBLE AS add_on_revenue_usd, f[9]::DOUBLE AS discount_pct, f[10]::DOUBLE AS payment_delay_days,
    f[11] AS auto_renewal, f[12] AS payment_status
FROM checked
"""

MERGE_TRANSACTION_CORRECTIONS_SQL = f"""
WITH changes AS (
    SELECT parsed.* EXCLUDE (line_id, status), received_at AS loaded_at
    FROM ({PARSE_TRANSACTION_CSV_SQL}) parsed JOIN transaction_csv_lines USING (line_id) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT DISTINCT *, 'kept' AS merge_action FROM fact_transactions ANTI JOIN changes USING (transaction_id)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN fact_transactions USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN fact_transactions USING (transaction_id)
"""

REFRESH_CUSTOMER_AGGREGATES_SQL = f"""
SELECT customer_id, count(transaction_id) AS txn_count, coalesce(sum(net_revenue_usd), 0) AS txn_total_revenue_usd,
    max(payment_delay_days) AS txn_max_payment_delay_days, count(DISTINCT snapshot_month) AS usage_months_observed,
    avg(monthly_active_users) AS usage_mean_mau, count(engagement_event_id) AS eng_event_count,
    count(DISTINCT event_type) AS eng_distinct_event_types, max(loaded_at) AS last_loaded_at
FROM ({DISTINCT_TRANSACTIONS} UNION ALL BY NAME {DISTINCT_SNAPSHOTS} UNION ALL BY NAME {DISTINCT_EVENTS}) GROUP BY customer_id
"""

USAGE_DRIFT_MONITOR_SQL = """
WITH cells AS (
    SELECT measure, snapshot_month[:5] AS period, value FROM (SELECT DISTINCT * FROM fact_usage_monthly)
    UNPIVOT INCLUDE NULLS (
        value FOR measure IN (COLUMNS(* EXCLUDE (usage_id, customer_id, workspace_no, snapshot_month, loaded_at)))
    )
),
baselines AS (
    SELECT measure, list(value ORDER BY value) FILTER (period = '2024-' AND value IS NOT NULL) AS sorted
    FROM cells GROUP BY measure
),
cuts AS (
    SELECT measure, list_distinct([sorted[ceil(j * len(sorted) / 10)::BIGINT] FOR j IN range(1, 10)]) AS edges
    FROM baselines
),
bins AS (
    SELECT measure, len([edge FOR edge IN edges IF edge < value]) AS bin,
        count(value) FILTER (period = '2024-') AS earlier, count(value) FILTER (period = '2025-') AS later
    FROM cells JOIN cuts USING (measure) GROUP BY ALL
),
shares AS (
    SELECT *, greatest(earlier / nullif(sum(earlier) OVER m, 0), 0.0001) AS b,
        greatest(later / nullif(sum(later) OVER m, 0), 0.0001) AS c
    FROM bins WINDOW m AS (PARTITION BY measure)
)
SELECT measure, sum(earlier)::BIGINT AS baseline_values, sum(later)::BIGINT AS current_values,
    CASE WHEN baseline_values > 0 AND current_values > 0 THEN sum((c - b) * ln(c / b)) END AS psi, psi >= 0.2 AS retrain
FROM shares GROUP BY measure
"""


def _build_point_in_time_join(relation: str, event_time_expr: str) -> str:
    return f"""
        FROM {relation} JOIN cutoffs ON {event_time_expr} >= cutoff_date - INTERVAL 12 MONTH AND {event_time_expr} < cutoff_date
            AND make_timestamp(epoch_us(loaded_at)) < cutoff_date
        GROUP BY customer_id, cutoff_date"""


POINT_IN_TIME_FEATURES_SQL = f"""
WITH cutoffs AS (SELECT make_date(2025, unnest([1, 4, 7, 10]), 1) AS cutoff_date),
postings AS (
    SELECT customer_id, cutoff_date, count(*) AS n, sum(net_revenue_usd) AS revenue,
        {share("payment_status IS DISTINCT FROM 'Paid'")} AS failed
    {_build_point_in_time_join(DISTINCT_TRANSACTIONS, "transaction_date")}
),
snapshots AS (
    SELECT customer_id, cutoff_date, count(DISTINCT snapshot_month) AS n, avg(monthly_active_users) AS mau
    {_build_point_in_time_join(DISTINCT_SNAPSHOTS, parse_date_sql("(snapshot_month || '-01')"))}
),
contacts AS (
    SELECT customer_id, cutoff_date, count(*) AS n, {share("sentiment = 'Negative'")} AS negative
    {_build_point_in_time_join(DISTINCT_EVENTS, "make_timestamp(epoch_us(event_at))")}
)
SELECT customer_id, cutoff_date, coalesce(postings.n, 0) AS txn_count, coalesce(revenue, 0) AS txn_total_revenue_usd,
    failed AS txn_failed_payment_rate, coalesce(snapshots.n, 0) AS usage_months_observed, mau AS usage_mean_mau,
    coalesce(contacts.n, 0) AS eng_event_count, negative AS eng_negative_sentiment_rate
FROM (SELECT DISTINCT customer_id, cutoff_date FROM fact_customers, cutoffs)
LEFT JOIN postings USING (customer_id, cutoff_date)
LEFT JOIN snapshots USING (customer_id, cutoff_date)
LEFT JOIN contacts USING (customer_id, cutoff_date)
"""
