"""Report rules on small made-up pulls: totals, rollups, pivot types and page copies."""

from __future__ import annotations

import json
from decimal import Decimal

from adtide.operators import reports as R
from adtide.sources.tables import Landing
from helpers import landing, li_element, meta_row, pull

Q = ("2024-01-01", "2024-01-31")


def _meta(spark):
    return landing(spark, pulls=[
        pull("acc", "meta", "act_1", "account", "2024-01-01", "2024-01-01", "2024-01-02 00:00:00"),
        pull("cmp", "meta", "act_1", "campaign", "2024-01-01", "2024-01-01", "2024-01-02 00:00:00"),
        pull("cmp", "meta", "act_1", "campaign", "2024-01-01", "2024-01-01", "2024-01-02 00:00:00"),
        pull("set", "meta", "act_1", "adset", "2024-01-01", "2024-01-01", "2024-01-02 00:00:00"),
    ], meta_insights=[
        meta_row("acc", 0, "2024-01-01", spend="100", account="1"),
        meta_row("cmp", 0, "2024-01-01", spend="60", account="1", campaign=("c1", "Camp One")),
        meta_row("cmp", 1, "2024-01-01", spend="30", account="1", campaign=("c2", "")),
        # the first page landed twice: its rows are copies and count once
        meta_row("cmp", 0, "2024-01-01", spend="60", account="1", campaign=("c1", "Camp One")),
        meta_row("set", 0, "2024-01-01", spend="60", account="1", campaign=("c1", "Camp One"), adset=("s1", "S")),
        meta_row("set", 1, "2024-01-01", spend="30", account="1", campaign=("c2", None), adset=("s2", "T")),
    ])


def test_meta_reports_and_their_totals(spark):
    L = Landing(spark, _meta(spark))
    camp = {r["id"]: r for r in R.meta_campaign_report(L, *Q).collect()}
    assert camp["c1"]["spend"] == Decimal("60.000000") and camp["c2"]["name"] == ""
    sets = {r["id"]: r for r in R.meta_adset_report(L, *Q).collect()}
    assert (sets["s2"]["campaign_id"], sets["s2"]["campaign_name"]) == ("c2", "")
    assert [r["id"] for r in R.meta_adset_report(L, *Q, campaign_id="c1").collect()] == ["s1"]
    totals = {r["report"]: r for r in R.report_totals(L, *Q).collect() if r["account_id"] == "1"}
    assert totals["meta_campaign"]["spend"] == Decimal("100.000000")   # account-level row
    assert totals["meta_adset"]["spend"] == Decimal("90.000000")       # sum of listed rows
    assert totals["meta_campaign"]["entities"] == 2


def _li(pivots, day=1, **m):
    return json.dumps({"pivotValues": pivots, "dateRange": {"start": {"year": 2024, "month": 1, "day": day}}, **m})


def test_linkedin_campaign_rows_rollup_and_pivot_types(spark):
    c = "urn:li:sponsoredCampaign:"
    root = landing(spark, pulls=[
        pull("p", "linkedin", "9", "campaign", "2024-01-01", "2024-01-01", "2024-01-02 00:00:00", conversions_ok=True),
    ], linkedin_analytics=[
        li_element("p", 0, _li([c + "1", "urn:li:sponsoredCampaignGroup:2"], costInUsd="1")),
        li_element("p", 1, _li([c + "2"], costInUsd="2")),
        li_element("p", 2, _li([c + "3", c], costInUsd="4")),
    ], listings=[
        ("l", "linkedin", "adCampaigns", None, c + "1", None, "ok", json.dumps({"name": "A", "campaignGroup": "urn:li:sponsoredCampaignGroup:7"})),
        ("l", "linkedin", "adCampaigns", None, c + "2", None, "ok", json.dumps({"name": "B", "campaignGroupUrn": "urn:li:sponsoredCampaignGroup:7"})),
        ("l", "linkedin", "adCampaigns", None, c + "3", None, "ok", json.dumps({"name": "C", "status": "ACTIVE"})),
    ])
    L = Landing(spark, root)
    rows = {r["id"]: r for r in R.linkedin_campaign_report(L, *Q).collect()}
    assert sorted(rows) == ["1", "2", "3"]          # the group URN is not a campaign
    assert rows["1"]["campaign_group_id"] == "7" and rows["3"]["campaign_group_id"] == ""
    rolled = {r["id"]: r for r in R.rollup_campaigns_to_groups(R.linkedin_campaign_report(L, *Q)).collect()}
    assert {k: (v["spend"], v["campaigns"]) for k, v in rolled.items()} == \
        {"7": (Decimal("3.000000"), 2), "3": (Decimal("4.000000"), 1)}
    groups = {r["id"]: r for r in R.linkedin_group_report(L, *Q).collect()}
    assert (groups["3"]["name"], groups["3"]["status"]) == ("C", "ACTIVE")   # its own group
