import pytest
from holdfast.sources.schemas import EVENTS, TRANSACTIONS, USAGE
from holdfast.streaming import activity, sql
from tests.support.compare import assert_same_rows, run_sql

STREAMS = {
    TRANSACTIONS: (
        activity.stream_quarterly_revenue,
        activity.follow_quarterly_revenue,
        sql.STREAM_QUARTERLY_REVENUE_SQL,
    ),
    USAGE: (
        activity.stream_usage_trend,
        activity.follow_usage_trend,
        sql.STREAM_USAGE_TREND_SQL,
    ),
    EVENTS: (
        activity.stream_monthly_engagement,
        activity.follow_monthly_engagement,
        sql.STREAM_MONTHLY_ENGAGEMENT_SQL,
    ),
}


@pytest.mark.parametrize("table", STREAMS)
def test_stream_replay_matches_batch_result(spark, sample_dir, table):
    job, _, batch_sql = STREAMS[table]
    original_conf = spark.conf.getAll
    assert_same_rows(job(spark, sample_dir).toArrow(), run_sql(sample_dir, batch_sql))
    assert spark.conf.getAll == original_conf
