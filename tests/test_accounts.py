"""Directory, monthly statement, missing lookups and sessions on small hand-worked tables (all rows are made up)."""

import datetime as dt
import json
from decimal import Decimal

from adtide.operators import accounts as AC
from adtide.operators import web
from adtide.plans import jobs
from helpers import landing, li_element, ts

NAMES = "source string, account_id string, name string, currency string"
REGISTERED = "client_key string, source string, account_id string"
DAILY = ("source string, account_id string, metric_date date, spend decimal(18,6), clicks long, impressions long, "
         "conversions decimal(18,6), conversion_value decimal(18,6)")


def day(source, account, date, spend):
    return source, account, dt.date.fromisoformat(date), Decimal(spend), 1, 2, Decimal(0), Decimal(0)


def test_directory_holds_accounts_known_from_any_side(spark):
    names = spark.createDataFrame([("meta", "1", "Shop", "EUR")], NAMES)
    registered = spark.createDataFrame([("b", "google", "1"), ("a", "google", "1")], REGISTERED)
    pulled = spark.createDataFrame([("linkedin", "7"), ("linkedin", "7"), ("google", "1")], "source string, account_id string")
    daily = spark.createDataFrame([day("google", "1", "2025-12-02", "1.5"), day("google", "1", "2025-12-03", "2")], DAILY)
    found = {tuple(r) for r in AC.account_directory(names, registered, pulled, daily).collect()}
    assert found == {("meta", "1", "Shop", "EUR", True, False, 0, None, Decimal(0)),
                     ("google", "1", "", "", False, True, 2, "a", Decimal("3.5")),
                     ("linkedin", "7", "", "", False, True, 0, None, Decimal(0))}


def test_statement_keeps_currencies_apart_and_compares_only_with_the_month_before(spark):
    names = spark.createDataFrame([("google", "1", "", "EUR"), ("meta", "2", "", "EUR"), ("linkedin", "3", "", "USD")], NAMES)
    registered = spark.createDataFrame([("c", "google", "1"), ("c", "meta", "2"), ("c", "linkedin", "3"), ("d", "google", "1")], REGISTERED)
    daily = spark.createDataFrame([
        day("google", "1", "2025-08-31", "10"), day("google", "1", "2025-09-01", "15"), day("google", "1", "2025-11-30", "7"),
        day("meta", "2", "2025-09-30", "0"), day("meta", "2", "2025-10-01", "4"), day("linkedin", "3", "2025-09-09", "100")], DAILY)
    rows = AC.monthly_statement(registered, names, daily).where("client_key = 'c'").collect()
    found = {(r.month.month, r.currency, r.platform): (int(r.spend), r.previous_spend, r.spend_change) for r in rows}
    assert found == {
        (8, "EUR", "google"): (10, None, None), (9, "EUR", "google"): (15, 10, 0.5), (11, "EUR", "google"): (7, None, None),
        (9, "EUR", "meta"): (0, None, None), (10, "EUR", "meta"): (4, 0, None),
        (8, "EUR", "all"): (10, None, None), (9, "EUR", "all"): (15, 10, 0.5), (10, "EUR", "all"): (4, 15, -11 / 15),
        (11, "EUR", "all"): (7, 4, 0.75),
        (9, "USD", "linkedin"): (100, None, None), (9, "USD", "all"): (100, None, None)}


def listing(pull, source, endpoint, ref, fetched, status="ok", body=None):
    return pull, source, endpoint, None, ref, ts(fetched), status, None if body is None else json.dumps(body)


def test_lookups_are_missing_until_one_succeeds(spark):
    campaign, group = "urn:li:sponsoredCampaign:", "urn:li:sponsoredCampaignGroup:"
    root = landing(
        spark,
        linkedin_analytics=[li_element("p", 0, json.dumps({"pivotValues": [campaign + "1", campaign + "2", campaign, group + "8"]})),
                            li_element("p", 1, "no json")],
        linkedin_creatives=[("l", "urn:li:sponsoredAccount:5", "urn:li:sponsoredCreative:3", "", "", "", campaign + "4",
                             json.dumps({"reference": "urn:li:ugcPost:6"}), None),
                            ("l", "urn:li:sponsoredAccount:5", "urn:li:sponsoredCreative:9", "", "", "", None,
                             json.dumps({"reference": "urn:li:share:7"}), None)],
        listings=[
            listing("a", "linkedin", "adCampaigns", campaign + "1", "2025-12-01", body={"campaignGroup": group + "11"}),
            listing("b", "linkedin", "adCampaigns", "1", "2025-12-09", "error"),  # the older success suffices
            listing("c", "linkedin", "adCampaigns", "2", "2025-12-02", "error"),
            listing("d", "linkedin", "adCampaigns", "2", "2025-12-03", "error"),
            listing("e", "linkedin", "ugcPosts", "urn:li:ugcPost:6", "2025-12-03", body={}),
            listing("f", "linkedin", "ugcPosts", "urn:li:share:7", "2025-12-03", body={}),  # answers for user posts only
            listing("g", "google", "listAccessibleCustomers", "customers/12", "2025-12-03", body={})])
    found = {(r.source, r.endpoint, r.id, r.last_tried and r.last_tried.day) for r in jobs.missing_lookups(spark, root).collect()}
    assert found == {("linkedin", "adCampaigns", "2", 3), ("linkedin", "adCampaigns", "4", None), ("linkedin", "adCampaignGroups", "8", None),
                     ("linkedin", "adCampaignGroups", "11", None), ("linkedin", "posts", "7", None), ("google", "customer", "12", None)}


def test_sessions_span_midnight_and_agree_with_attribution(spark):
    rows = [("properties/1", 1_000_000, "page_view", "u", 1, "https://b.example/", 5), ("analytics_1", 1_000_000, "page_view", "u", 1, "https://a.example/", None),
            ("properties/1", 90_000_000_000, "purchase", "u", 1, "https://c.example/", 7), ("properties/1", 90_000_000_000, "purchase", "u", 1, "https://c.example/", 7),
            ("properties/1", 5, "sign_up ", "u", None, "https://a.example/", 1), ("properties/1", 5, "sign_up ", "v", 1, "https://a.example/", None)]
    events = spark.createDataFrame(rows, "account_id string, event_timestamp long, event_name string, user_pseudo_id string, "
                                         "session_id long, page_location string, engagement_time_msec long")
    found = web.web_sessions(events)
    assert {(r.user_pseudo_id, r.landing_page[8], r.exit_page[8], r.events, r.page_views, r.conversions, r.engagement_msec)
            for r in found.collect()} == {("u", "a", "c", 4, 2, 2, 19), ("v", "a", "a", 1, 0, 0, 0)}
    tagged = web.web_campaign_attribution(events).collect()
    assert [(r.sessions, r.conversions) for r in tagged] == [(found.count(), 2)]
