"""Explicit schemas of the landed tables and of the warehouse tables.

Landed measures stay text: platforms send numbers both bare and quoted, and
casting is done afterwards with ``try_cast`` so one bad value never fails a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def _strings(*names: str) -> T.StructType:
    return _struct(*[(n, _S) for n in names])


_ACTIONS = T.ArrayType(_strings("action_type", "value"))

LANDED: dict[str, T.StructType] = {
    "pulls": _struct(
        ("pull_id", _S), ("page_no", _I), ("source", _S), ("endpoint", _S), ("account_id", _S),
        ("level", _S), ("granularity", _S), ("preset", _S), ("range_start", _D), ("range_end", _D),
        ("pulled_at", _TS), ("landed_at", _TS), ("status", _S), ("error", _S),
        ("conversions_ok", T.BooleanType())),
    "google_rows": _struct(
        ("pull_id", _S), ("page_no", _I), ("pos", _I),
        ("customer", _strings("id", "resource_name", "descriptive_name", "currency_code", "time_zone")),
        ("campaign", _strings("id", "name", "status", "resource_name")),
        ("segments", _strings("date")),
        ("metrics", _strings("impressions", "clicks", "conversions", "conversions_value", "cost_micros"))),
    "meta_insights": _struct(
        ("pull_id", _S), ("page_no", _I), ("pos", _I), ("account_id", _S), ("date_start", _S),
        ("date_stop", _S), ("campaign_id", _S), ("campaign_name", _S), ("adset_id", _S),
        ("adset_name", _S), ("spend", _S), ("clicks", _S), ("impressions", _S),
        ("actions", _ACTIONS), ("action_values", _ACTIONS)),
    "linkedin_analytics": _struct(("pull_id", _S), ("page_no", _I), ("pos", _I), ("element", _S)),
    "web_events": _struct(
        ("account_id", _S), ("shard", _S), ("event_date", _S), ("event_timestamp", _L),
        ("event_name", _S), ("user_pseudo_id", _S), ("session_id", _L), ("page_location", _S),
        ("engagement_time_msec", _L), ("platform", _S)),
    "google_videos": _struct(
        ("pull_id", _S), ("query", _S), ("pos", _I), ("customer_id", _S),
        ("campaign", _strings("id", "name")), ("ad_group", _strings("id", "name")),
        ("ad_group_ad", _struct(
            ("status", _S),
            ("ad", _struct(("id", _S), ("name", _S), ("type", _S),
                           ("video_ad", _struct(("video", _strings("asset")))))))),
        ("ad_group_ad_asset_view", _strings("field_type")),
        ("asset", _struct(("id", _S), ("name", _S), ("resource_name", _S), ("type", _S),
                          ("youtube_video_asset", _strings("youtube_video_id", "youtube_video_title")))),
        ("segments", _strings("date")),
        ("metrics", _strings("impressions", "clicks", "cost_micros", "conversions"))),
    "meta_ads": _struct(
        ("pull_id", _S), ("account_id", _S), ("id", _S), ("name", _S), ("status", _S),
        ("effective_status", _S), ("campaign", _strings("id", "name")), ("adset", _strings("id", "name")),
        ("creative", _struct(
            ("id", _S), ("name", _S), ("thumbnail_url", _S), ("image_url", _S), ("video_id", _S),
            ("object_story_spec", _struct(
                ("video_data", _strings("video_id", "image_url")),
                ("link_data", _struct(("child_attachments", T.ArrayType(_strings("video_id", "name"))))))),
            ("asset_feed_spec", _struct(("videos", T.ArrayType(_strings("video_id")))))))),
    "linkedin_creatives": _strings(
        "pull_id", "account_id", "id", "name", "intendedStatus", "status", "campaign", "content",
        "inlineContent"),
    "listings": _struct(
        ("pull_id", _S), ("source", _S), ("endpoint", _S), ("scope", _S), ("ref", _S),
        ("fetched_at", _TS), ("status", _S), ("body", _S)),
    "registry_entries": _struct(("registry", _S), ("pos", _I), ("entry", _S)),
}

MONEY = T.DecimalType(18, 6)

METRICS_DAILY = _struct(
    ("source", _S), ("account_id", _S), ("metric_date", _D), ("spend", MONEY), ("clicks", _L),
    ("impressions", _L), ("conversions", MONEY), ("conversion_value", MONEY), ("synced_at", _TS))

METRICS_COLUMNS = [f.name for f in METRICS_DAILY.fields]
MEASURES = ["spend", "clicks", "impressions", "conversions", "conversion_value"]

ACCOUNT_DAILY = _struct(
    ("account_id", _S), ("metric_date", _D), ("spend", T.DoubleType()), ("clicks", _L),
    ("impressions", _L), ("conversions", T.DoubleType()), ("conversion_value", T.DoubleType()),
    ("synced_at", _TS))

CAMPAIGN_DAILY = _struct(
    ("account_id", _S), ("campaign_id", _S), ("campaign_name", _S), ("metric_date", _D),
    ("spend", T.DoubleType()), ("clicks", _L), ("impressions", _L), ("conversions", T.DoubleType()),
    ("conversion_value", T.DoubleType()), ("synced_at", _TS))
