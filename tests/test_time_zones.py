"""Day and hour buckets are UTC whatever the session time zone."""

from helpers import assert_same, data_dir
from tidemark.plans import history, summary, topic


def test_daily_and_hourly_jobs_ignore_the_session_time_zone(spark):
    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(topic.capture_lag_summary(spark, root), root, topic.CAPTURE_LAG_SUMMARY_SQL)
        assert_same(history.daily_change_counts(spark, root), root, history.DAILY_CHANGE_COUNTS_SQL)
        assert_same(
            summary.daily_department_summary(spark, root), root, summary.DAILY_DEPARTMENT_SUMMARY_SQL
        )
        assert_same(topic.rejects_daily_summary(spark, root), root, topic.REJECTS_DAILY_SUMMARY_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
