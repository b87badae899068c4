"""Campaign and creative series agree with the reports, and small made-up logs give hand-worked rows."""

import pytest
from pyspark.sql import functions as F

from adtide.operators import web
from adtide.plans import jobs
from helpers import data_dir

QUARTER = "metric_date BETWEEN '2025-10-01' AND '2025-12-31'"


def sums(rows, name):
    return {(r.account_id, r[name]): (round(float(r.spend), 4), r.clicks, r.impressions) for r in rows.collect()}


def test_campaign_days_add_up_to_the_reports(spark):
    root = data_dir("sf0.001")
    days = jobs.campaign_daily_series(spark, root)
    assert days.count() == days.select("platform", "account_id", "campaign_id", "metric_date").distinct().count() > 0
    total = [F.sum(c).alias(c) for c in ("spend", "clicks", "impressions")]
    for platform, report in (("meta", jobs.meta_campaign_report), ("linkedin", jobs.linkedin_campaign_report)):
        found = days.where(QUARTER).where(F.col("platform") == platform).groupBy("account_id", "campaign_id").agg(*total)
        assert sums(found, "campaign_id") == sums(report(spark, root), "id")


def test_creative_days_add_up_to_the_report(spark):
    root = data_dir("sf0.001")
    found = jobs.creative_daily_series(spark, root).where(QUARTER).groupBy("account_id", "creative_id").agg(
        *[F.sum(c).alias(c) for c in ("spend", "clicks", "impressions")])
    assert sums(found, "creative_id") == sums(jobs.linkedin_creative_report(spark, root), "id")


def test_unknown_ranges_are_refused(spark):
    with pytest.raises(ValueError):
        jobs.campaign_range_report(spark, data_dir("sf0.001"), ["LAST_8_DAYS"])


def test_sessions_count_for_the_tags_of_their_first_url(spark):
    # Made-up events: a tie in time, a later URL with other tags, and a row without a user.
    rows = [("properties/1", 5, "purchase", "u", 1, "https://a.example/?utm_source=late"),
            ("analytics_1", 2, "page_view", "u", 1, "https://b.example/?x=1&utm_source=Ads&utm_source=no&utm_medium=#utm_campaign=no"),
            ("properties/1", 2, "page_view", "u", 1, "https://c.example/?utm_source=tie"),
            ("properties/1", 1, "page_view", None, 1, "https://a.example/?utm_source=none"),
            ("properties/1", 1, "sign_up ", "v", 1, None)]
    events = spark.createDataFrame(rows, "account_id string, event_timestamp long, event_name string, user_pseudo_id string, "
                                         "session_id long, page_location string")
    found = {tuple(r) for r in web.web_campaign_attribution(events).collect()}
    assert found == {("1", "Ads", "", "", 1, 1), ("1", "", "", "", 1, 0)}
