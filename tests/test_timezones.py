"""Calendar days and hours are taken in UTC whatever the session's time zone."""

import pytest

from scoremart import jobs
from scoremart.operators import catalog, quality
from scoremart.plans import incremental
from scoremart.streaming import jobs as stream_jobs
from tests.helpers import matches_sql

CASES = {
    "daily_submission_volume": quality.DAILY_SUBMISSION_VOLUME_SQL,
    "late_submission_rates": catalog.LATE_SUBMISSION_RATES_SQL,
    "weekly_engagement": catalog.WEEKLY_ENGAGEMENT_SQL,
    "partitioned_submission_store": incremental.PARTITION_ROW_COUNTS_SQL,
    "stream_hourly_activity": stream_jobs.HOURLY_ACTIVITY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_utc_days_in_other_zone(spark, data_root, name):
    tables_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        matches_sql(getattr(jobs, name)(spark, tables_dir), tables_dir, CASES[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
