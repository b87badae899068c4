"""Dashboard rows agree with the reports of each level, and small made-up pulls give hand-worked rows."""

import json

from pyspark.sql import functions as F

from adtide.plans import jobs
from adtide.sources import registry as REG
from adtide.sources.tables import Landing
from helpers import data_dir, landing, li_element, meta_row, pull, ts

ALL_DAYS = ("2025-01-01", "2026-12-31")


def sums(rows):
    return {(r.account_id, r.id): (round(float(r.spend), 4), r.clicks, r.impressions, r.name) for r in rows.collect()}


def test_levels_add_up_to_their_reports(spark):
    root = data_dir("sf0.001")
    rows = jobs.client_dashboard_daily(spark, root).persist()
    key = ["client_key", "platform", "entity_level", "account_id", "id", "metric_date"]
    assert rows.count() == rows.select(*key).distinct().count() > 0
    owned = REG.client_accounts(REG.load_sync_clients(Landing(spark, root).registry_entries))
    reports = {("meta", "campaign"): jobs.meta_campaign_report, ("meta", "adset"): jobs.meta_adset_report,
               ("linkedin", "campaign"): jobs.linkedin_campaign_report, ("linkedin", "campaign_group"): jobs.linkedin_group_report,
               ("linkedin", "creative"): jobs.linkedin_creative_report}
    for (platform, level), report in reports.items():
        found = rows.where((F.col("platform") == platform) & (F.col("entity_level") == level))
        # Clients share no account here, so summing over clients counts no row twice.
        total = found.groupBy("account_id", "id").agg(F.max("name").alias("name"), *[F.sum(c).alias(c) for c in ("spend", "clicks", "impressions")])
        wanted = report(spark, root, ALL_DAYS).join(owned.where(F.col("source") == platform).select("account_id").distinct(), "account_id", "left_semi")
        assert sums(total) == sums(wanted), (platform, level)
    rows.unpersist()


def test_clients_get_their_accounts_and_groups_without_pulls_come_from_campaigns(spark):
    def client(key, pos, **ids):
        return "sync_clients", pos, json.dumps({"client_key": key, "project": f"project-{key}", **ids})

    def element(kind, entity, cost):
        start = {"year": 2025, "month": 12, "day": 1}
        return json.dumps({"pivotValues": [f"urn:li:{kind}:{entity}"], "dateRange": {"start": start}, "costInUsd": cost, "clicks": 1})

    def body(endpoint, ref, **fields):
        return "l", "linkedin", endpoint, None, ref, ts("2025-12-02"), "ok", json.dumps(fields)
    day = ("2025-12-01", "2025-12-01", "2025-12-02")
    root = landing(
        spark,
        registry_entries=[client("a", 0, linkedin_account_id="5", meta_account_id="act_42"), client("b", 1, linkedin_account_id="5"),
                          client("c", 2, linkedin_account_id="6")],
        pulls=[pull("c5", "linkedin", "5", "campaign", *day), pull("c6", "linkedin", "6", "campaign", *day),
               pull("g6", "linkedin", "6", "campaign_group", *day), pull("c7", "linkedin", "7", "campaign", *day),
               pull("s", "meta", "act_42", "adset", *day)],
        linkedin_analytics=[li_element("c5", 0, element("sponsoredCampaign", 1, 2)), li_element("c5", 1, element("sponsoredCampaign", 2, 3)),
                            li_element("c5", 2, element("sponsoredCampaign", 3, 4)), li_element("c6", 0, element("sponsoredCampaign", 1, 9)),
                            li_element("g6", 0, element("sponsoredCampaignGroup", 8, 10)), li_element("c7", 0, element("sponsoredCampaign", 1, 1))],
        meta_insights=[meta_row("s", 0, "2025-12-01", spend="1", campaign=("10", "x"), adset=("20", "first")),
                       meta_row("s", 1, "2025-12-01", spend="2", campaign=("11", "x"), adset=("20", "")),
                       meta_row("s", 1, "2025-12-01", spend="2", campaign=("11", "x"), adset=("20", ""))],
        listings=[body("adCampaigns", "1", name="one", campaignGroup="urn:li:sponsoredCampaignGroup:8"),
                  body("adCampaigns", "2", name="two", campaignGroup="urn:li:sponsoredCampaignGroup:8"),
                  body("adCampaigns", "3", name="three"), body("adCampaignGroups", "8", name="group")])
    rows = jobs.client_dashboard_daily(spark, root)
    found = {(r.client_key, r.entity_level, r.id, r.name, r.campaign_id, r.spend) for r in rows.collect()}
    shared = {("campaign", "1", "one", "1", 2.0), ("campaign", "2", "two", "2", 3.0), ("campaign", "3", "three", "3", 4.0),
              ("campaign_group", "8", "group", "", 5.0), ("campaign_group", "3", "three", "", 4.0)}
    assert found == {(client, *row) for client in "ab" for row in shared} | {
        ("a", "adset", "20", "first", "11", 3.0), ("c", "campaign", "1", "one", "1", 9.0), ("c", "campaign_group", "8", "group", "", 10.0)}
