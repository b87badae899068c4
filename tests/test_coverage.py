"""Missing days, sync summary and dated snapshots on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from adtide.operators import coverage as CO
from adtide.plans import jobs
from adtide.plans import warehouse as W
from adtide.sources.tables import Landing
from helpers import d, google_row, landing, meta_row, pull

WINDOW = ("2025-12-01", "2025-12-10")


def accounts(spark, *rows):
    return spark.createDataFrame(rows, "source string, account_id string")


def test_backfill_plan_lists_runs_and_failed_pulls(spark):
    root = landing(spark, pulls=[
        pull("g1", "google", "123-456", "campaign", "2025-11-20", "2025-12-02", "2025-12-03 10:00:00"),
        pull("g2", "google", "123456", "account", "2025-12-05", "2025-12-05", "2025-12-06 10:00:00"),
        pull("g3", "google", "123456", "account", "2025-12-03", "2025-12-06", "2025-12-07 10:00:00", status="error"),
        pull("g3", "google", "123456", "account", "2025-12-03", "2025-12-06", "2025-12-07 10:00:00", status="error", page_no=1),
        pull("g4", "google", "123456", "account", "2025-12-09", "2025-12-08", "2025-12-09 10:00:00", status="error"),
        # a malformed spend spoils the pull; a campaign-level pull is no part of the account's series
        pull("m1", "meta", "act_42", "account", "2025-12-01", "2025-12-10", "2025-12-11 10:00:00"),
        pull("m2", "meta", "act_42", "campaign", "2025-12-01", "2025-12-10", "2025-12-11 10:00:00", status="error"),
        pull("x1", "google", "999", "account", "2025-12-01", "2025-12-10", "2025-12-11 10:00:00", status="error"),
    ], google_rows=[google_row("g1", 0, "2025-12-01", clicks="3")], meta_insights=[meta_row("m1", 0, "2025-12-01", spend="n/a")])
    registered = accounts(spark, ("google", "123456"), ("google", "123456"), ("meta", "42"), ("linkedin", "7"))
    plan = CO.backfill_plan(Landing(spark, root), registered, WINDOW).collect()
    assert sorted(map(tuple, plan)) == [
        ("google", "123456", d("2025-12-03"), d("2025-12-04"), 2, 1), ("google", "123456", d("2025-12-06"), d("2025-12-10"), 5, 1),
        ("linkedin", "7", d("2025-12-01"), d("2025-12-10"), 10, 0), ("meta", "42", d("2025-12-01"), d("2025-12-10"), 10, 1)]


@pytest.mark.parametrize("days", [[], [1], [10], [1, 10], [5], list(range(1, 11)), [0, 11], [2, 3, 7]])
def test_missing_and_stored_days_add_up(spark, days):
    stored = spark.createDataFrame([("meta", "1", dt.date(2025, 11, 30) + dt.timedelta(n)) for n in days] + [("meta", "2", d("2025-12-01"))],
                                   "source string, account_id string, metric_date date")
    runs = CO.missing_runs(accounts(spark, ("meta", "1")), stored, WINDOW).collect()
    missing = {r.start_date + dt.timedelta(i) for r in runs for i in range(r.days)}
    assert all(r.end_date == r.start_date + dt.timedelta(r.days - 1) for r in runs)
    assert missing == {dt.date(2025, 12, n) for n in range(1, 11) if n not in days}
    assert all(r.start_date - dt.timedelta(1) not in missing and r.end_date + dt.timedelta(1) not in missing for r in runs)


def test_sync_summary_counts_range_and_coverage(spark):
    event = lambda name: ("analytics_5", "20251210", "20251210", 1, name, None, None, "https://example.com/", None, "WEB")
    root = landing(spark, pulls=[
        pull("g1", "google", "1-2", "account", "2025-11-29", "2025-12-03", "2025-12-04 10:00:00"),
        pull("g0", "Google ", "12", "account", "2025-11-29", "2025-12-03", "2025-12-01 10:00:00"),
        pull("l1", "linkedin", "urn:li:sponsoredAccount:7", "account", "2025-12-01", "2025-12-02", "2025-12-04 10:00:00", status="error"),
        pull("u1", "tv", "3", "account", "2025-12-01", "2025-12-02", "2025-12-04 10:00:00")],
        google_rows=[google_row("g1", 0, "2025-12-03", clicks="3")], web_events=[event("session_start")])
    start, end = d("2025-12-02"), d("2025-12-31")
    assert sorted(map(tuple, jobs.sync_summary(spark, root).collect())) == [
        ("ga4", "5", start, end, 30, start, end, 30), ("google", "12", start, end, 2, d("2025-11-29"), d("2025-12-03"), 5),
        ("linkedin", "7", start, end, 0, None, None, 0)]
    with pytest.raises(ValueError, match="unknown date range"):
        jobs.sync_summary(spark, root, preset="LAST_5_DAYS")


def test_snapshot_replaces_only_its_own_date(spark, tmp_path):
    path = str(tmp_path / "videos")
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "video_id string")
    W.write_snapshot(spark, path, rows("a", "b"), "2025-12-30")
    W.write_snapshot(spark, path, rows("a", "c"), "2025-12-31")
    again = W.write_snapshot(spark, path, rows("d"), "2025-12-31")
    assert [tuple(r) for r in again.collect()] == [(d("2025-12-31"), "d")]
    assert sorted((str(r.snapshot_date), r.video_id) for r in spark.read.parquet(path).collect()) == [("2025-12-30", "a"), ("2025-12-30", "b"), ("2025-12-31", "d")]


def test_thumbnail_snapshot_has_one_row_per_ad_and_video(spark, root):
    videos = jobs.video_thumbnail_snapshot(spark, root)
    key = ["platform", "account_id", "campaign_id", "ad_id", "video_id"]
    assert videos.count() == videos.select(key).distinct().count() > 0
    assert {r.platform for r in videos.select("platform").distinct().collect()} == {"google", "meta", "linkedin"}
    for platform in ("google", "linkedin"):
        one = videos.where(f"campaign_id <> '' and platform = '{platform}'").first().campaign_id
        of_one = jobs.video_thumbnail_snapshot(spark, root, campaign_id=f" {one} ")
        assert sorted(map(tuple, of_one.collect())) == sorted(map(tuple, videos.where(videos.campaign_id == one).collect()))
