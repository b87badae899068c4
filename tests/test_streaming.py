"""Streaming jobs on small made-up landing folders: late events, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from adtide.operators import daily as D
from adtide.plans import warehouse as W
from adtide.schemas import LANDED
from adtide.sources.tables import Landing
from adtide.streaming import incremental, pull_health, web_daily
from helpers import google_row, landing, pull


def _event(prop, shard, day, name):
    return (prop, shard, day, 0, name, "u1", 1, "https://x.example/", None, "WEB")


def _land_events(spark, folder, rows):
    spark.createDataFrame(rows, LANDED["web_events"]).write.mode("append").partitionBy("shard").parquet(folder)


def test_web_stream_counts_late_events_and_resumes(spark):
    base = tempfile.mkdtemp()
    land, table, ck = (os.path.join(base, x) for x in ("landing", "table", "ck"))
    _land_events(spark, land, [_event("analytics_1", "20240101", "20240101", "session_start"),
                               _event("analytics_1", "20240101", "20240101", "page_view")])
    web_daily.start_web_daily_stream(spark, land, table, ck).awaitTermination()
    # a late event of Jan 1 arrives in Jan 2's shard, with a new day's events; the stream resumes
    _land_events(spark, land, [_event("properties/1", "20240102", "20240101", "sign_up"),
                               _event("analytics_1", "20240102", "20240102", "session_start")])
    web_daily.start_web_daily_stream(spark, land, table, ck).awaitTermination()
    got = {(r["account_id"], r["metric_date"].day): (r["clicks"], r["impressions"], r["conversions"])
           for r in web_daily.read_web_counts(spark, table).collect()}
    assert got == {("1", 1): (1, 1, 1), ("1", 2): (1, 0, 0)}


def test_incremental_sync_keeps_the_newest_pull_whatever_the_landing_order(spark):
    newer = pull("b", "google", "1", "campaign", "2024-01-02", "2024-01-03", "2024-01-04 00:00:00")
    older = pull("a", "google", "1", "campaign", "2024-01-01", "2024-01-02", "2024-01-03 00:00:00",
                 landed_at="2024-01-05 00:00:00")
    root = landing(spark, pulls=[newer, older],
                   google_rows=[google_row("a", 0, "2024-01-01", clicks="1"), google_row("a", 1, "2024-01-02", clicks="2"),
                                google_row("b", 0, "2024-01-02", clicks="20"), google_row("b", 1, "2024-01-03", clicks="30")])
    base = tempfile.mkdtemp()
    land, table, ck = (os.path.join(base, x) for x in ("landing", "table", "ck"))
    pulls = Landing(spark, root).pulls
    # the newer pull lands first; the older one lands later and must not overwrite Jan 2
    pulls.where("pull_id = 'b'").write.mode("append").parquet(land)
    incremental.start_incremental_sync(spark, land, root, table, ck).awaitTermination()
    pulls.where("pull_id = 'a'").write.mode("append").parquet(land)
    pulls.where("pull_id = 'b'").write.mode("append").parquet(land)   # a replayed landing
    incremental.start_incremental_sync(spark, land, root, table, ck).awaitTermination()
    got = {r["metric_date"].day: r["clicks"] for r in W.read_metrics_daily(spark, table).collect()}
    want = {r["metric_date"].day: r["clicks"] for r in D.platform_daily(Landing(spark, root), "google").collect()}
    assert got == want == {1: 1, 2: 20, 3: 30}


def test_pull_health_counts_pulls_on_their_first_landing_day(spark):
    rows = [pull("p1", " Google ", "1", "campaign", "2024-01-01", "2024-01-01", "2024-01-01 10:00:00",
                 landed_at="2024-01-01 23:00:00"),
            pull("p1", " Google ", "1", "campaign", "2024-01-01", "2024-01-01", "2024-01-01 10:00:00",
                 landed_at="2024-01-02 01:00:00", page_no=1),
            pull("p2", "bing", "1", "campaign", "2024-01-01", "2024-01-01", "2024-01-01 10:00:00",
                 status="error", landed_at="2024-01-02 02:00:00")]
    base = tempfile.mkdtemp()
    land = os.path.join(base, "landing")
    df = spark.createDataFrame(rows, LANDED["pulls"])
    df.write.parquet(land)
    df.limit(1).write.mode("append").parquet(land)      # a page landed twice
    pull_health.start_pull_health_stream(spark, land, os.path.join(base, "summary"),
                                         os.path.join(base, "ck")).awaitTermination()
    got = {(r["source"], r["landed_date"]): (r["ok_pulls"], r["error_pulls"], r["pages"])
           for r in pull_health.read_summary(spark, os.path.join(base, "summary")).collect()}
    assert got == {("google", dt.date(2024, 1, 1)): (1, 0, 1), ("google", dt.date(2024, 1, 2)): (0, 0, 1),
                   ("bing", dt.date(2024, 1, 2)): (0, 1, 1)}
