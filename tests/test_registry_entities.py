"""Registries, account listings and the B2B hierarchy on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from adtide.operators import entities as E
from adtide.sources import registry as REG
from adtide.sources.tables import Landing
from helpers import landing

T = dt.datetime(2025, 1, 1)


def _entries(spark, rows):
    return spark.createDataFrame([(reg, i, json.dumps(e) if not isinstance(e, str) else e)
                                  for i, (reg, e) in enumerate(rows)], "registry string, pos int, entry string")


def test_sync_clients_normalise_and_last_entry_wins(spark):
    ent = _entries(spark, [
        ("sync_clients", {"client_key": " Acme ", "bq_project_id": "'p1'", "meta_account_id": "act_9"}),
        ("sync_clients", '"not-an-object"'),
        ("sync_clients", {"client_key": "ACME", "project": ' "p2" ', "google_ads_customer_id": "1-2-3",
                          "linkedin_account_id": "urn:li:sponsoredAccount:7", "label": "  "}),
        ("sync_clients", {"client_key": "acme", "label": "no project"}),
        ("sync_clients", {"client_key": "solo", "bq_project_id": "p3", "meta_account_id": " "}),
    ])
    rows = {r["client_key"]: r for r in REG.load_sync_clients(ent).collect()}
    assert sorted(rows) == ["acme", "solo"]
    a = rows["acme"]
    assert (a["project"], a["label"], a["google_id"], a["meta_id"], a["linkedin_id"]) == \
        ("p2", "acme", "123", None, "7")
    assert a["dataset_google"] == "warehouse_google_ads"
    assert rows["solo"]["meta_id"] is None
    v = {r["pos"]: r["outcome"] for r in REG.registry_validation(ent).collect()}
    assert v == {0: "overridden", 1: "not_object", 2: "kept", 3: "no_project", 4: "kept"}


def test_web_properties_need_project_and_dataset(spark):
    ent = _entries(spark, [
        ("web_properties", {"client_key": "a", "bq_project_id": "p", "dataset": "analytics_55"}),
        ("web_properties", {"client_key": "b", "bq_project_id": "p"}),
        ("web_properties", {"client_key": "c", "project": "p", "bq_dataset_id": "d", "account_id": "77"}),
    ])
    rows = {r["client_key"]: r for r in REG.load_web_properties(ent).collect()}
    assert sorted(rows) == ["a", "c"]
    assert rows["a"]["account_id"] == "55" and rows["c"]["account_id"] == "77"


def _listing(pull_id, source, endpoint, ref, body, status="ok", at=T, scope=None):
    return (pull_id, source, endpoint, scope, ref, at, status, json.dumps(body) if body is not None else None)


def test_meta_accounts_client_listing_wins_and_labels_status(spark):
    root = landing(spark, listings=[
        _listing("1", "meta", "me/adaccounts", "act_5", {"id": "act_5", "name": "", "business_name": "Biz",
                                                         "account_status": 1, "currency": "USD"},
                 at=T.replace(day=9)),
        _listing("2", "meta", "business/client_ad_accounts", "act_5",
                 {"id": "act_5", "account_id": "5", "name": "Client", "account_status": 999}),
        _listing("3", "meta", "me/adaccounts", "act_6", {"id": "ACT_6", "account_status": "2"}),
        _listing("4", "meta", "me/adaccounts", None, {"id": "  ", "name": "blank"}),
    ])
    rows = {r["account_id"]: r for r in E.meta_accounts(Landing(spark, root).listings).collect()}
    assert sorted(rows) == ["5", "6"]
    assert (rows["5"]["ownership"], rows["5"]["status"], rows["5"]["name"]) == ("client", "999", "Client")
    assert (rows["6"]["status"], rows["6"]["name"], rows["6"]["currency"]) == ("DISABLED", "", "")


def test_google_accounts_lookup_outcomes(spark):
    root = landing(spark, listings=[
        _listing("1", "google", "listAccessibleCustomers", "customers/1", {}),
        _listing("1", "google", "listAccessibleCustomers", "customers/2", {}),
        _listing("1", "google", "listAccessibleCustomers", "customers/3", {}),
        _listing("2", "google", "customer", "1", {"descriptive_name": "One", "currency_code": "EUR"}),
        _listing("3", "google", "customer", "2", None, status="error"),
    ])
    rows = {r["account_id"]: r for r in E.google_accounts(Landing(spark, root).listings).collect()}
    assert (rows["1"]["name"], rows["1"]["currency"], rows["1"]["time_zone"], rows["1"]["status"]) == \
        ("One", "EUR", None, "ok")
    assert rows["2"]["status"] == "error" and rows["3"]["status"] is None


def test_hierarchy_keeps_creatives_whose_lookups_miss(spark):
    cr = [("c1", "urn:li:sponsoredAccount:1", "urn:li:sponsoredCreative:10", "n", "ACTIVE", None,
           "urn:li:sponsoredCampaign:100", None, None),
          ("c1", "urn:li:sponsoredAccount:1", "urn:li:sponsoredCreative:11", "n", "ACTIVE", None,
           "urn:li:sponsoredCampaign:999", None, None)]
    root = landing(spark, linkedin_creatives=cr, listings=[
        _listing("1", "linkedin", "adCampaigns", "urn:li:sponsoredCampaign:100",
                 {"id": 100, "name": "Camp", "associatedCampaignGroup": "urn:li:sponsoredCampaignGroup:7"}),
        _listing("2", "linkedin", "adCampaignGroups", "urn:li:sponsoredCampaignGroup:7", {"id": 7, "name": "G"}),
    ])
    L = Landing(spark, root)
    rows = {r["creative_id"]: tuple(r) for r in E.linkedin_hierarchy(L.linkedin_creatives, L.listings).collect()}
    assert rows == {"10": ("10", "100", "Camp", "7", "G"), "11": ("11", "999", "", "", "")}
