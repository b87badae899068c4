"""Gap-free daily series per account: the five additive measures per day.

Plan shape, the same for every platform:

1. usable pulls -> one row per (pull, window day)  (small: pulls x window length)
2. newest pull per (account, day)                 (one shuffle of that small set)
3. fact rows of those pulls only, without copies, summed per (pull, day) (one shuffle of the needed columns by row key)
4. join 2 and 3 on (pull_id, metric_date); a covered day with no rows is zeros.

Days that no usable pull covers have no row.  Money and conversions are exact
decimals, so results never depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions import dates, keys, measures
from adtide.functions.measures import (LINKEDIN_CONVERSION_FIELDS, LINKEDIN_SPEND_FIELDS,
                                      LINKEDIN_VALUE_FIELDS, META_CONVERSION_EXCLUSIONS,
                                      META_CONVERSION_HINTS, WIDE)
from adtide.operators import pulls as P
from adtide.schemas import MEASURES, METRICS_COLUMNS, MONEY
from adtide.session import run_dir
from adtide.sources.tables import Landing

def _zero() -> Column:
    return F.lit(0).cast(WIDE)


def _dec0(c: Column) -> Column:
    return F.coalesce(c, _zero())


def _long0(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("bigint"))


# --- per-row measures -----------------------------------------------------------------

def google_row_measures(rows: DataFrame) -> DataFrame:
    """Typed search-platform rows: one per landed row, copies of a page removed."""
    m = F.col("metrics")
    return (rows.dropDuplicates(["pull_id", "page_no", "pos"])
            .select("pull_id", "page_no", "pos",
                    F.col("campaign.id").alias("campaign_id"),
                    F.col("campaign.name").alias("campaign_name"),
                    F.col("customer.descriptive_name").alias("descriptive_name"),
                    dates.iso_date(F.col("segments.date")).alias("metric_date"),
                    measures.to_long(m["impressions"]).alias("impressions"),
                    measures.to_long(m["clicks"]).alias("clicks"),
                    measures.to_long(m["cost_micros"]).alias("cost_micros"),
                    measures.to_decimal(m["conversions"]).alias("conversions"),
                    measures.to_decimal(m["conversions_value"]).alias("conversions_value")))


def meta_row_measures(rows: DataFrame) -> DataFrame:
    """Typed social-platform insight rows (copies are identical, so kept as landed)."""
    bad = (measures.is_bad_number("spend") | measures.is_bad_number("clicks")
           | measures.is_bad_number("impressions"))
    return rows.select(
        "pull_id", "page_no", "pos", "account_id", "campaign_id", "campaign_name", "adset_id",
        "adset_name", dates.iso_date("date_start").alias("metric_date"),
        _dec0(measures.to_decimal("spend")).alias("spend"),
        _long0(measures.truncated_long("clicks")).alias("clicks"),
        _long0(measures.truncated_long("impressions")).alias("impressions"),
        measures.scored_actions(F.col("actions")).alias("conversions"),
        measures.scored_actions(F.col("action_values")).alias("conversion_value"),
        (~bad).alias("valid"))


def linkedin_element_measures(elements: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed B2B analytics elements: date, measures and pivot URNs from the JSON text.

    Each element is parsed once (to a variant); every field is then read from it.  With
    ``dedup`` copies of a landed element are removed first (the staging view needs that;
    aggregating callers remove copies on the narrow typed columns instead).
    """
    src = elements.dropDuplicates(["pull_id", "page_no", "pos"]) if dedup else elements
    parsed = src.select("pull_id", "page_no", "pos", F.try_parse_json("element").alias("v"))
    v = F.col("v")
    start = F.try_variant_get(v, "$.dateRange.start", "variant")
    has_start = start.isNotNull() & ~F.coalesce(F.is_variant_null(start), F.lit(False))

    def part(name: str) -> Column:
        return F.when(has_start, F.try_variant_get(v, f"$.dateRange.start.{name}", "int")) \
                .otherwise(F.try_variant_get(v, f"$.dateRange.{name}", "int"))
    spend = measures.first_truthy_decimal(v, measures.LINKEDIN_SPEND_FIELDS)
    value = measures.first_truthy_decimal(v, measures.LINKEDIN_VALUE_FIELDS)
    return parsed.select(
        "pull_id", "page_no", "pos",
        F.try_variant_get(v, "$.pivotValues", "array<string>").alias("pivots"),
        dates.date_from_parts(part("year"), part("month"), part("day")).alias("metric_date"),
        _dec0(spend).alias("spend"),
        _long0(F.try_variant_get(v, "$.clicks", "bigint")).alias("clicks"),
        _long0(F.try_variant_get(v, "$.impressions", "bigint")).alias("impressions"),
        measures.sum_fields_decimal(v, measures.LINKEDIN_CONVERSION_FIELDS).alias("conversions"),
        _dec0(value).alias("conversion_value"),
        v.isNotNull().alias("parsed"))


# --- facts per (pull, day) ---------------------------------------------------------------

def dedup_numeric(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Remove copies of landed rows (equal in ``pull_id, page_no, pos``).

    Copies are identical, so grouping on the row key plus any columns the row determines
    and taking ``max`` of the numeric values is exact, and it stays a hash aggregation on
    narrow typed columns (no sort of wide text rows before the shuffle).
    """
    return df.groupBy("pull_id", "page_no", "pos", *keys).agg(*[F.max(c).alias(c) for c in values])


def google_values(rows: DataFrame) -> DataFrame:
    m = F.col("metrics")
    return rows.select(
        "pull_id", "page_no", "pos", dates.iso_date(F.col("segments.date")).alias("metric_date"),
        F.col("campaign.id").alias("campaign_id"), F.col("campaign.name").alias("campaign_name"),
        _long0(measures.to_long(m["cost_micros"])).alias("cost_micros"),
        _long0(measures.to_long(m["clicks"])).alias("clicks"),
        _long0(measures.to_long(m["impressions"])).alias("impressions"),
        _dec0(measures.to_decimal(m["conversions"])).alias("conversions"),
        _dec0(measures.to_decimal(m["conversions_value"])).alias("conversion_value"),
    ).where(F.col("metric_date").isNotNull())


def google_facts(rows: DataFrame) -> DataFrame:
    vals = ["cost_micros", "clicks", "impressions", "conversions", "conversion_value"]
    r = dedup_numeric(google_values(rows), ["metric_date"], vals)
    return r.groupBy("pull_id", "metric_date").agg(*[F.sum(c).alias(c) for c in vals]).select(
        "pull_id", "metric_date",
        (F.col("cost_micros").cast("decimal(38,0)") / F.lit(1_000_000)).cast(WIDE).alias("spend"),
        "clicks", "impressions", "conversions", "conversion_value")


def row_order() -> Column:
    """A row's landing order within its pull as one number: page first, then position."""
    return F.col("page_no").cast("bigint") * F.lit(1 << 32) + F.col("pos").cast("bigint")


def meta_facts(rows: DataFrame) -> DataFrame:
    """The last row of a day (by page and position) decides that day; rows are not summed.
    Copies share their order key and values, so they need no removal."""
    r = meta_row_measures(rows).where(F.col("metric_date").isNotNull()).withColumn("ord", row_order())
    return r.groupBy("pull_id", "metric_date").agg(
        *[F.max_by(c, "ord").alias(c) for c in MEASURES])


def linkedin_facts(elements: DataFrame) -> DataFrame:
    # The date is an aggregated value of the copy removal, not a grouping key: a filter on it
    # then stays above the aggregation instead of being pushed down into the JSON parsing
    # (where the optimizer would inline the parse once per date part).
    r = dedup_numeric(linkedin_element_measures(elements, dedup=False), [], ["metric_date", *MEASURES])
    r = r.where(F.col("metric_date").isNotNull())
    return r.groupBy("pull_id", "metric_date").agg(*[F.sum(c).alias(c) for c in MEASURES])


# --- platforms --------------------------------------------------------------------------

@dataclass(frozen=True)
class Platform:
    name: str
    level: str | None                        # pull level the account-daily series reads
    table: str                               # landed fact table
    facts: Callable[[DataFrame], DataFrame]  # its rows per (pull_id, metric_date)


PLATFORMS: dict[str, Platform] = {
    "google": Platform("google", None, "google_rows", google_facts),
    "meta": Platform("meta", "account", "meta_insights", meta_facts),
    "linkedin": Platform("linkedin", "account", "linkedin_analytics", linkedin_facts),
}


def platform_usable(L: Landing, platform: str, level: str | None = "default",
                    **limits) -> DataFrame:
    """Usable pulls of the level that the platform's daily series reads, or another; ``limits`` as in ``usable_pulls``."""
    p = PLATFORMS[platform]
    lvl = p.level if level == "default" else level
    return P.usable_pulls(L.pulls, platform, lvl,
                          meta_insights=L.meta_insights if platform == "meta" else None, **limits)


def written_once(L: Landing, rows: DataFrame, name: str) -> DataFrame:
    """A small table that several parts of a plan use, written to the shared folder and read back."""
    path = run_dir(L.spark, name)
    rows.write.parquet(path)
    return L.spark.read.schema(rows.schema).parquet(path)


def winning_pulls(L: Landing, platform: str, level: str | None = "default", window: tuple[str, str] | None = None,
                  **limits) -> DataFrame:
    """The newest usable pull per account and day; of the days in ``window`` (inclusive), if given.

    This small table is written once: it both selects the facts to read and is joined to their
    sums, and its size on disk tells Spark whether to send it to the scan or to filter the scan by a Bloom filter of it.
    """
    days = P.pull_days(platform_usable(L, platform, level, window=window, **limits))
    if window is not None:
        days = days.where(F.col("metric_date").between(*[F.to_date(F.lit(d)) for d in window]))
    return written_once(L, P.newest_pull_per_day(days), "deciding_pulls").where(F.col("source") == platform)


def facts_of(L: Landing, platform: str, pulls: DataFrame) -> DataFrame:
    """Landed fact rows of the given pulls, before anything is parsed: most rows belong to superseded pulls."""
    return P.rows_of(getattr(L, PLATFORMS[platform].table), pulls)


def _finish(joined: DataFrame, platform: str, extra: list[str]) -> DataFrame:
    """Zero-fill missing measures, apply the B2B conversion grant, fix the output types."""
    conv_ok = F.coalesce(F.col("conversions_ok"), F.lit(False))
    conv = _dec0(F.col("conversions"))
    val = _dec0(F.col("conversion_value"))
    if platform == "linkedin":
        conv = F.when(conv_ok, conv).otherwise(_zero())
        val = F.when(conv_ok, val).otherwise(_zero())
    return joined.select(
        F.lit(platform).alias("source"), "account_id", "metric_date",
        _dec0(F.col("spend")).cast(MONEY).alias("spend"),
        _long0(F.col("clicks")).alias("clicks"),
        _long0(F.col("impressions")).alias("impressions"),
        conv.cast(MONEY).alias("conversions"),
        val.cast(MONEY).alias("conversion_value"),
        F.col("pulled_at").alias("synced_at"), *extra)


def platform_daily(L: Landing, platform: str, with_pull: bool = False, **limits) -> DataFrame:
    """The platform's daily series: for each account and covered day, the newest usable
    pull decides; a covered day without rows is zeros.  ``limits`` as in ``winning_pulls``."""
    winners = winning_pulls(L, platform, **limits)
    facts = PLATFORMS[platform].facts(facts_of(L, platform, winners))
    joined = winners.join(facts, ["pull_id", "metric_date"], "left")
    return _finish(joined, platform, ["pull_id"] if with_pull else [])


def platform_pull_daily(L: Landing, platform: str, pulled_before: str | None = None) -> DataFrame:
    """Daily rows each usable pull yields on its own (every window day, zeros where empty),
    with the pull's id, time and first landing time.  Nearly all facts belong to usable pulls, so all are read."""
    usable = platform_usable(L, platform, pulled_before=pulled_before)
    days = usable.select(
        "source", "account_id", "pull_id", "pulled_at", "conversions_ok", "landed_at",
        F.explode(dates.window_days(F.col("range_start"), F.col("range_end"))).alias("metric_date"))
    facts = PLATFORMS[platform].facts(getattr(L, PLATFORMS[platform].table))
    joined = days.join(facts, ["pull_id", "metric_date"], "left")
    return _finish(joined, platform, ["pull_id", "landed_at"])


def all_pull_daily(L: Landing, pulled_before: str | None = None) -> DataFrame:
    """``platform_pull_daily`` of the three ad platforms."""
    out = None
    for name in PLATFORMS:
        d = platform_pull_daily(L, name, pulled_before=pulled_before)
        out = d if out is None else out.unionByName(d)
    return out


def newest_per_day(pull_daily: DataFrame) -> DataFrame:
    """Reduce per-pull daily rows to the daily series: the newest pull decides each
    (source, account, day).  Over any subset of pulls this equals the daily series built
    from that subset alone."""
    version = F.struct("synced_at", "pull_id")
    return (pull_daily.groupBy("source", "account_id", "metric_date")
            .agg(F.max_by(F.struct(*MEASURES, "synced_at", "pull_id"), version).alias("r"))
            .select("source", "account_id", "metric_date", "r.*"))


def paid_daily(L: Landing, with_pull: bool = False, **limits) -> DataFrame:
    """Union of the three ad platforms' daily series; ``limits`` as in ``winning_pulls``."""
    out = None
    for name in PLATFORMS:
        d = platform_daily(L, name, with_pull, **limits)
        out = d if out is None else out.unionByName(d)
    return out


# --- web analytics ----------------------------------------------------------------------

# Event names counted as web conversions (exact, case- and blank-sensitive).
WEB_CONVERSION_EVENTS = ("purchase", "generate_lead", "sign_up", "form_submit")
WEB_SESSION_EVENT = "session_start"
WEB_PAGE_VIEW_EVENT = "page_view"


def web_counts(events: DataFrame) -> DataFrame:
    """Sessions, page views and conversion events per property and event day."""
    name = F.col("event_name")
    return (events.select(keys.property_id("account_id").alias("account_id"),
                          dates.compact_date("event_date").alias("metric_date"), "event_name")
            .groupBy("account_id", "metric_date")
            .agg(F.count_if(name == WEB_SESSION_EVENT).alias("clicks"),
                 F.count_if(name == WEB_PAGE_VIEW_EVENT).alias("impressions"),
                 F.count_if(name.isin(*WEB_CONVERSION_EVENTS)).alias("conversions")))


def shard_range(events: DataFrame, start: str, end: str) -> DataFrame:
    """Events of the export shards dated start..end (``yyyy-MM-dd``) inclusive; a filter on
    the shard column, so a shard-partitioned export is pruned to those shards."""
    s, e = start.replace("-", ""), end.replace("-", "")
    return events.where((F.col("shard") >= s) & (F.col("shard") <= e))


def web_daily(events: DataFrame, start: str, end: str, synced_at: str) -> DataFrame:
    """The web series as ``ga4`` rows: every property and every day start..end, quiet days
    zero; only shards in range are read and only event days in range count."""
    props = events.select(keys.property_id("account_id").alias("account_id")).distinct()
    spine = props.select("account_id", F.explode(
        F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("metric_date"))
    counts = web_counts(shard_range(events, start, end)).where(
        F.col("metric_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    j = spine.join(counts, ["account_id", "metric_date"], "left")
    zero = F.lit(0).cast(MONEY)
    return j.select(
        F.lit("ga4").alias("source"), "account_id", "metric_date", zero.alias("spend"),
        _long0(F.col("clicks")).alias("clicks"), _long0(F.col("impressions")).alias("impressions"),
        _long0(F.col("conversions")).cast(MONEY).alias("conversions"), zero.alias("conversion_value"),
        F.lit(synced_at).cast("timestamp").alias("synced_at"))


def metrics_columns(df: DataFrame) -> DataFrame:
    return df.select(*METRICS_COLUMNS)


# --- independent SQL (DuckDB) of the daily series, used to test the plans above -----------

_PULL_INDEX_SQL = """
pidx AS (
  SELECT pull_id,
         arg_min(source, page_no) AS source_raw, arg_min(account_id, page_no) AS account_raw,
         arg_min(level, page_no) AS level, arg_min(status, page_no) AS status,
         arg_min(range_start, page_no) AS range_start, arg_min(range_end, page_no) AS range_end,
         arg_min(pulled_at, page_no) AS pulled_at, bool_or(conversions_ok) AS conversions_ok,
         arg_min(error, page_no) AS error
  FROM pulls GROUP BY pull_id),
pcan AS (
  SELECT *, lower(regexp_replace(source_raw, '^\\s+|\\s+$', '', 'g')) AS source FROM pidx)"""

_WINNERS_SQL = """
days AS (
  SELECT account_id, pull_id, pulled_at, conversions_ok,
         unnest(generate_series(range_start::TIMESTAMP, range_end::TIMESTAMP, INTERVAL 1 DAY))::DATE AS metric_date
  FROM usable WHERE range_start <= range_end),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, metric_date
                                 ORDER BY pulled_at DESC, pull_id DESC) AS rn FROM days) WHERE rn = 1)"""

SYNC_GOOGLE_DAILY_SQL = f"""
WITH {_PULL_INDEX_SQL},
usable AS (
  SELECT pull_id, regexp_replace(account_raw, '[-\\s]', '', 'g') AS account_id, range_start, range_end,
         pulled_at, conversions_ok
  FROM pcan WHERE source = 'google' AND status = 'ok'),
{_WINNERS_SQL},
rows AS (SELECT DISTINCT ON (pull_id, page_no, pos) * FROM google_rows),
facts AS (
  SELECT pull_id, try_strptime(segments.date, '%Y-%m-%d')::DATE AS metric_date,
         sum(coalesce(TRY_CAST(metrics.cost_micros AS BIGINT), 0)) AS cost_micros,
         sum(coalesce(TRY_CAST(metrics.clicks AS BIGINT), 0)) AS clicks,
         sum(coalesce(TRY_CAST(metrics.impressions AS BIGINT), 0)) AS impressions,
         sum(coalesce(TRY_CAST(metrics.conversions AS DECIMAL(38,6)), 0)) AS conversions,
         sum(coalesce(TRY_CAST(metrics.conversions_value AS DECIMAL(38,6)), 0)) AS conversion_value
  FROM rows GROUP BY ALL)
SELECT 'google' AS source, w.account_id, w.metric_date,
       coalesce(CAST(f.cost_micros AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)), 0)::DECIMAL(18,6) AS spend,
       coalesce(f.clicks, 0)::BIGINT AS clicks, coalesce(f.impressions, 0)::BIGINT AS impressions,
       coalesce(f.conversions, 0)::DECIMAL(18,6) AS conversions,
       coalesce(f.conversion_value, 0)::DECIMAL(18,6) AS conversion_value, w.pulled_at AS synced_at
FROM winners w LEFT JOIN facts f ON f.pull_id = w.pull_id AND f.metric_date = w.metric_date
"""

_META_SCORED_SQL = """
scored AS (
  SELECT pull_id, page_no, pos, campaign_id, campaign_name, adset_id, adset_name,
         try_strptime(date_start, '%Y-%m-%d')::DATE AS metric_date,
         coalesce(TRY_CAST(spend AS DECIMAL(38,6)), 0) AS spend,
         coalesce(trunc(TRY_CAST(clicks AS DECIMAL(38,6))), 0)::BIGINT AS clicks,
         coalesce(trunc(TRY_CAST(impressions AS DECIMAL(38,6))), 0)::BIGINT AS impressions,
         coalesce(list_sum(list_transform(list_filter(actions, lambda a:
             regexp_matches(lower(a.action_type), '{hints}')
             AND NOT regexp_matches(lower(a.action_type), '{exclusions}')),
             lambda a: coalesce(TRY_CAST(a.value AS DECIMAL(38,6)), 0))), 0) AS conversions,
         coalesce(list_sum(list_transform(list_filter(action_values, lambda a:
             regexp_matches(lower(a.action_type), '{hints}')
             AND NOT regexp_matches(lower(a.action_type), '{exclusions}')),
             lambda a: coalesce(TRY_CAST(a.value AS DECIMAL(38,6)), 0))), 0) AS conversion_value
  FROM meta_insights)
""".replace("{hints}", "|".join(META_CONVERSION_HINTS)).replace(
    "{exclusions}", "|".join(META_CONVERSION_EXCLUSIONS))

SYNC_META_DAILY_SQL = f"""
WITH {_PULL_INDEX_SQL},
bad AS (
  SELECT DISTINCT pull_id FROM meta_insights
  WHERE (spend IS NOT NULL AND TRY_CAST(spend AS DECIMAL(38,6)) IS NULL)
     OR (clicks IS NOT NULL AND TRY_CAST(clicks AS DECIMAL(38,6)) IS NULL)
     OR (impressions IS NOT NULL AND TRY_CAST(impressions AS DECIMAL(38,6)) IS NULL)),
usable AS (
  SELECT pull_id,
         string_split(regexp_replace(trim(account_raw), '^act_', '', 'i'), ':')[-1] AS account_id,
         range_start, range_end, pulled_at, conversions_ok
  FROM pcan WHERE source = 'meta' AND level = 'account' AND status = 'ok'
    AND pull_id NOT IN (SELECT pull_id FROM bad)),
{_WINNERS_SQL},
{_META_SCORED_SQL},
facts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pull_id, metric_date ORDER BY page_no DESC, pos DESC) AS rn
    FROM scored WHERE metric_date IS NOT NULL) WHERE rn = 1)
SELECT 'meta' AS source, w.account_id, w.metric_date,
       coalesce(f.spend, 0)::DECIMAL(18,6) AS spend, coalesce(f.clicks, 0)::BIGINT AS clicks,
       coalesce(f.impressions, 0)::BIGINT AS impressions,
       coalesce(f.conversions, 0)::DECIMAL(18,6) AS conversions,
       coalesce(f.conversion_value, 0)::DECIMAL(18,6) AS conversion_value, w.pulled_at AS synced_at
FROM winners w LEFT JOIN facts f ON f.pull_id = w.pull_id AND f.metric_date = w.metric_date
""".replace("{hints}", "|".join(META_CONVERSION_HINTS)).replace("{exclusions}", "|".join(META_CONVERSION_EXCLUSIONS))

SYNC_WEB_DAILY_SQL = """
WITH props AS (
  SELECT DISTINCT regexp_replace(account_id, '^(analytics_|properties/)', '') AS account_id FROM web_events),
cal AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-12-02', TIMESTAMP '2025-12-31', INTERVAL 1 DAY))::DATE AS metric_date),
counts AS (
  SELECT regexp_replace(account_id, '^(analytics_|properties/)', '') AS account_id,
         strptime(event_date, '%Y%m%d')::DATE AS metric_date,
         count(*) FILTER (WHERE event_name = 'session_start') AS clicks,
         count(*) FILTER (WHERE event_name = 'page_view') AS impressions,
         count(*) FILTER (WHERE event_name IN ('purchase', 'generate_lead', 'sign_up', 'form_submit')) AS conversions
  FROM web_events WHERE shard BETWEEN '20251202' AND '20251231' GROUP BY ALL)
SELECT 'ga4' AS source, p.account_id, c0.metric_date, 0::DECIMAL(18,6) AS spend,
       coalesce(c.clicks, 0)::BIGINT AS clicks, coalesce(c.impressions, 0)::BIGINT AS impressions,
       coalesce(c.conversions, 0)::DECIMAL(18,6) AS conversions, 0::DECIMAL(18,6) AS conversion_value,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS synced_at
FROM props p CROSS JOIN cal c0
LEFT JOIN counts c ON c.account_id = p.account_id AND c.metric_date = c0.metric_date
"""


def _duck_truthy(field: str) -> str:
    path = f"'$.{field}'"
    return (f"(CASE json_type(j, {path}) WHEN 'VARCHAR' THEN length(json_extract_string(j, {path})) > 0 "
            f"WHEN 'NULL' THEN false WHEN 'OBJECT' THEN false WHEN 'ARRAY' THEN false "
            f"WHEN 'BOOLEAN' THEN false "
            f"ELSE coalesce(TRY_CAST(json_extract_string(j, {path}) AS DOUBLE) <> 0, false) END)")


def _duck_first_truthy(fields: tuple[str, ...]) -> str:
    whens = " ".join(f"WHEN {_duck_truthy(f)} THEN TRY_CAST(json_extract_string(j, '$.{f}') AS DECIMAL(38,6))"
                     for f in fields)
    return f"(CASE {whens} END)"


_LI_TYPED_SQL = f"""
el AS (
  SELECT pull_id, page_no, pos, CASE WHEN json_valid(element) THEN element::JSON END AS j
  FROM (SELECT DISTINCT ON (pull_id, page_no, pos) * FROM linkedin_analytics)),
parts AS (
  SELECT *, coalesce(json_type(j, '$.dateRange.start'), 'NULL') <> 'NULL' AS has_start FROM el),
typed AS (
  SELECT pull_id, page_no, pos,
         CAST(json_extract(j, '$.pivotValues') AS VARCHAR[]) AS pivots,
         try_strptime(concat_ws('-',
             TRY_CAST(json_extract_string(j, CASE WHEN has_start THEN '$.dateRange.start.year' ELSE '$.dateRange.year' END) AS INTEGER),
             TRY_CAST(json_extract_string(j, CASE WHEN has_start THEN '$.dateRange.start.month' ELSE '$.dateRange.month' END) AS INTEGER),
             TRY_CAST(json_extract_string(j, CASE WHEN has_start THEN '$.dateRange.start.day' ELSE '$.dateRange.day' END) AS INTEGER)),
             '%Y-%m-%d')::DATE AS metric_date,
         coalesce({_duck_first_truthy(LINKEDIN_SPEND_FIELDS)}, 0) AS spend,
         coalesce(TRY_CAST(json_extract_string(j, '$.clicks') AS BIGINT), 0) AS clicks,
         coalesce(TRY_CAST(json_extract_string(j, '$.impressions') AS BIGINT), 0) AS impressions,
         {" + ".join(f"coalesce(TRY_CAST(json_extract_string(j, '$.{f}') AS DECIMAL(38,6)), 0)"
                     for f in LINKEDIN_CONVERSION_FIELDS)} AS conversions,
         coalesce({_duck_first_truthy(LINKEDIN_VALUE_FIELDS)}, 0) AS conversion_value
  FROM parts)
"""

SYNC_LINKEDIN_DAILY_SQL = f"""
WITH {_PULL_INDEX_SQL},
usable AS (
  SELECT pull_id, string_split(trim(account_raw), ':')[-1] AS account_id, range_start, range_end,
         pulled_at, conversions_ok
  FROM pcan WHERE source = 'linkedin' AND level = 'account' AND status = 'ok'),
{_WINNERS_SQL},
{_LI_TYPED_SQL},
facts AS (
  SELECT pull_id, metric_date, sum(spend) AS spend, sum(clicks) AS clicks, sum(impressions) AS impressions,
         sum(conversions) AS conversions, sum(conversion_value) AS conversion_value
  FROM typed WHERE metric_date IS NOT NULL GROUP BY ALL)
SELECT 'linkedin' AS source, w.account_id, w.metric_date,
       coalesce(f.spend, 0)::DECIMAL(18,6) AS spend, coalesce(f.clicks, 0)::BIGINT AS clicks,
       coalesce(f.impressions, 0)::BIGINT AS impressions,
       (CASE WHEN w.conversions_ok THEN coalesce(f.conversions, 0) ELSE 0 END)::DECIMAL(18,6) AS conversions,
       (CASE WHEN w.conversions_ok THEN coalesce(f.conversion_value, 0) ELSE 0 END)::DECIMAL(18,6) AS conversion_value,
       w.pulled_at AS synced_at
FROM winners w LEFT JOIN facts f ON f.pull_id = w.pull_id AND f.metric_date = w.metric_date
"""
