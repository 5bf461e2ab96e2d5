"""Independent DuckDB reference queries used to test the deterministic modelling jobs."""

from holdfast.plans.preparation.sql import ACCOUNTS, BUILD_MODELLING_TABLE_SQL

CHURN_SCORES = f"(SELECT churn, 1 - renewal_probability AS score FROM {ACCOUNTS} WHERE score IS NOT NULL)"

CHURN_SCORE_METRICS_SQL = f"""
WITH tallies AS (SELECT score, churn, count(*) AS n FROM {CHURN_SCORES} GROUP BY ALL)
SELECT count(*) AS accounts,
    (
        SELECT sum(gone.n * kept.n * (sign(gone.score - kept.score) + 1) / 2) / sum(gone.n * kept.n)
        FROM tallies gone, tallies kept WHERE gone.churn = 1 AND kept.churn = 0
    ) AS roc_auc,
    count(*) FILTER (score > 0.5 AND churn = 1) AS true_positives,
    count(*) FILTER (score > 0.5 AND churn = 0) AS false_positives,
    count(*) FILTER (score <= 0.5 AND churn = 1) AS false_negatives,
    count(*) FILTER (score <= 0.5 AND churn = 0) AS true_negatives,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS precision_score,
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall_score,
    coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
    coalesce((true_positives + true_negatives) / nullif(accounts, 0), 0) AS accuracy
FROM {CHURN_SCORES}
"""

ROC_THRESHOLD_CURVE_SQL = f"""
WITH points AS (
    SELECT DISTINCT dense_rank() OVER falling AS point_no, score AS threshold,
        (sum(churn) OVER falling)::BIGINT AS true_positives,
        (sum(1 - churn) OVER falling)::BIGINT AS false_positives,
        true_positives / nullif(sum(churn) OVER (), 0) AS true_positive_rate,
        false_positives / nullif(sum(1 - churn) OVER (), 0) AS false_positive_rate,
        true_positives / count(*) OVER falling AS precision_score,
        2 * true_positives / (count(*) OVER falling + sum(churn) OVER ()) AS f1_score
    FROM {CHURN_SCORES} WINDOW falling AS (ORDER BY score DESC)
)
SELECT *, row_number() OVER (ORDER BY f1_score DESC, threshold DESC) = 1 AS best_f1 FROM points
"""

FORECAST_ERROR_METRICS_SQL = f"""
WITH errors AS (
    SELECT next_quarter_revenue_usd AS actual, actual - 3 * last_invoice_amount_usd AS residual,
        actual - avg(actual) OVER () AS deviation
    FROM {ACCOUNTS} WHERE residual IS NOT NULL
)
SELECT count(*) AS accounts, sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae,
    avg(residual) AS mean_residual,
    CASE WHEN count(DISTINCT actual) > 1 THEN 1 - sum(residual ** 2) / sum(deviation ** 2) END AS r2,
    CASE WHEN accounts > 2 THEN 1 - (1 - r2) * (accounts - 1) / (accounts - 2) END AS adjusted_r2
FROM errors
"""

BUILD_TRAINING_SETS_SQL = f"""
WITH classes AS (
    SELECT churn, round(count(*) / 5)::BIGINT AS held, count(*) - held AS trained FROM {ACCOUNTS} GROUP BY churn
),
balanced AS (
    SELECT *, CASE WHEN min(trained) OVER () >= 2 THEN max(trained) OVER () ELSE trained END AS written,
        (SELECT count(DISTINCT feature)::INT FROM ({BUILD_MODELLING_TABLE_SQL})) AS width
    FROM classes
)
SELECT 'train_balanced' AS dataset, churn, written AS row_count, written - trained AS synthetic_rows,
    width AS column_count
FROM balanced
UNION ALL SELECT 'test_holdout', churn, held, 0, width + 1 FROM balanced WHERE held > 0
"""
