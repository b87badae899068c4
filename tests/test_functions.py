"""Golden cases of the column helpers (keys, presets, dates, video ids, media URNs)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from adtide.functions import dates, keys, media
from adtide.sources import listings as LS


def _one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(col(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("source,raw,want", [
    ("google", "123-456-7890", "1234567890"), ("google", " 1234567890 ", "1234567890"),
    ("meta", " ACT_42 ", "42"), ("meta", "42", "42"), ("meta", "act_urn:x:5", "5"),
    ("linkedin", "urn:li:sponsoredAccount:7", "7"), ("linkedin", "7", "7"),
])
def test_canonical_accounts(spark, source, raw, want):
    got = _one(spark, lambda c: keys.canonical_account(F.lit(source), c), raw)
    assert got == want
    # canonicalising a canonical id changes nothing
    assert _one(spark, lambda c: keys.canonical_account(F.lit(source), c), got) == got


def test_unknown_source_is_rejected(spark):
    src = _one(spark, keys.canonical_source, " Google_Ads ")
    assert src == "google_ads"
    assert _one(spark, lambda c: keys.canonical_account(keys.canonical_source(F.lit("google_ads")), c), "1") is None


@pytest.mark.parametrize("preset,start,end,fallback", [
    ("last-7-days", "2024-03-25", "2024-03-31", False), ("LAST_MONTH", "2024-02-01", "2024-02-29", False),
    ("bogus", "2024-03-02", "2024-03-31", True), (None, "2024-03-02", "2024-03-31", False),
    ("this-month", "2024-03-01", "2024-03-31", False), (" Last-180-Days", "2023-10-04", "2024-03-31", False),
])
def test_presets(spark, preset, start, end, fallback):
    key = dates.preset_key(F.lit(preset).cast("string"))
    resolved, fb, s, e = dates.resolve_preset(key, F.to_date(F.lit("2024-03-31")))
    r = spark.range(1).select(fb.alias("fb"), s.alias("s"), e.alias("e")).first()
    assert (r["s"].isoformat(), r["e"].isoformat(), r["fb"]) == (start, end, fallback)


def test_dates_from_parts_and_schedules(spark):
    assert _one(spark, lambda c: dates.date_from_parts(F.lit(2024), F.lit(2), F.lit(30)), 1, "int") is None
    bodies = [json.dumps({"runSchedule": {"start": 1704153599999, "end": 0}}),
              json.dumps({"runSchedule": {"start": {"year": 2025, "month": 9, "day": 7}, "end": None}})]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(
        LS.schedule_date("body", "$.runSchedule.start").alias("s"),
        LS.schedule_date("body", "$.runSchedule.end").alias("e")).collect()
    assert [(r["s"], r["e"]) for r in rows] == [("2024-01-01", ""), ("2025-09-07", "")]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30)
    assert _one(spark, dates.utc_date, ts, "timestamp") == dt.date(2024, 1, 1)


@pytest.mark.parametrize("raw,want", [
    ("youtu.be/abcdefghijk", "abcdefghijk"), ("https://youtu.be/abcdefghijk?t=3", "abcdefghijk"),
    ("youtube.com/watch?v=AAAAAAAAAAA&rev=BBBBBBBBBBB", "BBBBBBBBBBB"),
    ("https://www.youtube.com/embed/CCCCCCCCCCC?rel=0", "CCCCCCCCCCC"),
    ("https://www.youtube.com/shorts/DDDDDDDDDDDxyz", "DDDDDDDDDDD"), (" EEEEEEEEEEE ", "EEEEEEEEEEE"),
    ("short", None), ("", None), ("https://vimeo.com/12345678901", None),
])
def test_video_ids(spark, raw, want):
    assert _one(spark, media.video_id, raw) == want


def test_media_urns_are_whole_string_values_at_any_depth(spark):
    doc = json.dumps({"a": [" urn:li:video:1", {"urn:li:image:K": "urn:li:image:2"}], "t": "see urn:li:video:9",
                      "deep": {"x": [{"y": "urn:li:digitalmediaAsset:3"}]}, "other": "urn:li:share:5"})
    urns = _one(spark, media.media_urns, doc)
    assert sorted(urns) == ["urn:li:digitalmediaAsset:3", "urn:li:image:2", "urn:li:share:5", "urn:li:video:1"]
    kinds = spark.createDataFrame([(u,) for u in urns], "u string").select(
        "u", media.urn_kind(F.col("u")).alias("k")).collect()
    assert {r["u"]: r["k"] for r in kinds}["urn:li:digitalmediaAsset:3"] == "image"
    assert {r["u"]: r["k"] for r in kinds}["urn:li:share:5"] is None
    assert _one(spark, media.media_urns, "not json") == []


def test_urn_type_matches_the_whole_segment(spark):
    assert _one(spark, media.urn_type, "urn:li:sponsoredCampaignGroup:2") == "sponsoredCampaignGroup"
    assert _one(spark, media.urn_type, "urn:li:sponsoredCampaign:1") == "sponsoredCampaign"
