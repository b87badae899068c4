"""Golden cases of the daily series on small made-up pulls."""

from __future__ import annotations

import json
from decimal import Decimal

from adtide.operators import daily as D
from adtide.sources.tables import Landing
from helpers import d, google_row, landing, li_element, meta_row, pull


def _by_day(df):
    return {r["metric_date"].isoformat(): r for r in df.collect()}


def test_google_sums_rows_of_a_day_and_zero_fills(spark):
    root = landing(spark,
                   pulls=[pull("g1", " Google ", "123-456-7890", "campaign", "2024-01-01", "2024-01-03",
                               "2024-01-04 10:00:00")],
                   google_rows=[google_row("g1", 0, "2024-01-02", clicks="3", cost_micros="1500000"),
                                google_row("g1", 1, "2024-01-02", clicks="4", cost_micros="500000"),
                                google_row("g1", 2, "2024-01-09", clicks="9"),
                                google_row("g1", 2, "2024-01-09", clicks="9"),
                                google_row("g1", 3, None, clicks="5")])
    rows = _by_day(D.platform_daily(Landing(spark, root), "google"))
    assert sorted(rows) == ["2024-01-01", "2024-01-02", "2024-01-03"]
    assert rows["2024-01-02"]["clicks"] == 7
    assert rows["2024-01-02"]["spend"] == Decimal("2.000000")
    assert rows["2024-01-01"]["clicks"] == 0 and rows["2024-01-03"]["clicks"] == 0
    assert {r["account_id"] for r in rows.values()} == {"1234567890"}


def test_newest_pull_decides_each_day_and_failed_pulls_write_nothing(spark):
    root = landing(spark,
                   pulls=[pull("a", "google", "1", "campaign", "2024-01-01", "2024-01-02", "2024-01-03 00:00:00"),
                          pull("b", "google", "1", "campaign", "2024-01-02", "2024-01-03", "2024-01-04 00:00:00"),
                          pull("c", "google", "1", "campaign", "2024-01-01", "2024-01-03", "2024-01-05 00:00:00",
                               status="error")],
                   google_rows=[google_row("a", 0, "2024-01-01", clicks="1"),
                                google_row("a", 1, "2024-01-02", clicks="2"),
                                google_row("b", 0, "2024-01-02", clicks="20")])
    rows = _by_day(D.platform_daily(Landing(spark, root), "google"))
    assert {k: v["clicks"] for k, v in rows.items()} == {"2024-01-01": 1, "2024-01-02": 20, "2024-01-03": 0}


def test_meta_last_row_of_a_day_wins_and_clicks_truncate(spark):
    acts = [("purchase", "2"), ("omni_purchase", "2"), ("LEAD", "1"), ("link_click", "9"),
            ("onsite_conversion.post_like", "4")]
    root = landing(spark,
                   pulls=[pull("m", "meta", " ACT_42 ", "account", "2024-01-01", "2024-01-01", "2024-01-02 00:00:00")],
                   meta_insights=[meta_row("m", 0, "2024-01-01", clicks="3", spend="1.5"),
                                  meta_row("m", 1, "2024-01-01", clicks="12.7", spend="2.25", actions=acts)])
    (r,) = D.platform_daily(Landing(spark, root), "meta").collect()
    assert r["account_id"] == "42" and r["clicks"] == 12 and r["spend"] == Decimal("2.250000")
    assert r["conversions"] == Decimal("5.000000")


def test_meta_pull_with_a_malformed_measure_fails_alone(spark):
    root = landing(spark,
                   pulls=[pull("bad", "meta", "1", "account", "2024-01-01", "2024-01-01", "2024-01-02 00:00:00"),
                          pull("good", "meta", "2", "account", "2024-01-01", "2024-01-01", "2024-01-02 00:00:00")],
                   meta_insights=[meta_row("bad", 0, "2024-01-01", spend="n/a", account="1"),
                                  meta_row("good", 0, "2024-01-01", spend="4", account="2")])
    rows = D.platform_daily(Landing(spark, root), "meta").collect()
    assert [(r["account_id"], r["spend"]) for r in rows] == [("2", Decimal("4.000000"))]


def test_linkedin_truthy_fallbacks_dates_and_conversion_grant(spark):
    def el(**kw):
        base = {"pivotValues": ["urn:li:sponsoredAccount:7"],
                "dateRange": {"start": {"year": 2024, "month": 1, "day": 1}}}
        base.update(kw)
        return json.dumps(base)
    root = landing(spark,
                   pulls=[pull("ok", "linkedin", "urn:li:sponsoredAccount:7", "account", "2024-01-01", "2024-01-02",
                               "2024-01-03 00:00:00", conversions_ok=True),
                          pull("no", "linkedin", "8", "account", "2024-01-01", "2024-01-01",
                               "2024-01-03 00:00:00", conversions_ok=False)],
                   linkedin_analytics=[
                       li_element("ok", 0, el(costInUsd="0", costInLocalCurrency=5, clicks=3, conversions=1, opens=2)),
                       li_element("ok", 1, el(costInUsd=0, costInLocalCurrency=5, clicks=4)),
                       li_element("ok", 2, el(dateRange={"start": {"year": "2024", "month": "2", "day": "30"}})),
                       li_element("ok", 3, json.dumps({"dateRange": {"year": 2024, "month": 1, "day": 2},
                                                       "spend": "1.5"})),
                       li_element("ok", 4, "not json"),
                       li_element("no", 0, el(conversions=1, opens=2, costInUsd="2"))])
    rows = {(r["account_id"], r["metric_date"].isoformat()): r
            for r in D.platform_daily(Landing(spark, root), "linkedin").collect()}
    day1 = rows[("7", "2024-01-01")]
    assert day1["spend"] == Decimal("5.000000")        # "0" is truthy (0), then 0 is not (5)
    assert day1["clicks"] == 7 and day1["conversions"] == Decimal("3.000000")
    assert rows[("7", "2024-01-02")]["spend"] == Decimal("1.500000")
    assert rows[("8", "2024-01-01")]["conversions"] == Decimal("0.000000")


def test_web_counts_are_exact_and_quiet_days_are_zero(spark):
    ev = [("analytics_1", "20240102", "20240102", 0, n, "u", 1, "https://x", None, "WEB")
          for n in ("form_submit", "sign_up", "scroll", "sign_up ", "Purchase", "session_start", "page_view")]
    root = landing(spark, web_events=ev)
    rows = _by_day(D.web_daily(Landing(spark, root).web_events, "2024-01-01", "2024-01-03", "2024-01-04T00:00:00Z"))
    assert sorted(rows) == ["2024-01-01", "2024-01-02", "2024-01-03"]
    r = rows["2024-01-02"]
    assert (r["clicks"], r["impressions"], r["conversions"]) == (1, 1, Decimal("2.000000"))
    assert d("2024-01-01") == rows["2024-01-01"]["metric_date"]


def test_superseded_facts_are_dropped_before_json_is_parsed(spark, root):
    """Without broadcasts, as for a large pull log, Spark filters the scan by the ids of the deciding pulls."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        daily = D.platform_daily(Landing(spark, root), "linkedin")
        plan = daily._jdf.queryExecution().optimizedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
    lines = plan.splitlines()
    semi = next(i for i, line in enumerate(lines) if "Join LeftSemi" in line)
    assert any("might_contain" in line for line in lines[semi:])
    assert max(i for i, line in enumerate(lines) if "ariant" in line) < semi
