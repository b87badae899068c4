"""The pull log: one row per landed response page of a metrics request.

Every metrics job starts here.  A pull is usable when its source is a known
platform, it succeeded and (for the social platform) none of its measures is
malformed.  "Newest" always means the greatest ``(pulled_at, pull_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions import dates, keys, measures

PULL_ATTRS = ["source_raw", "account_raw", "endpoint", "level", "granularity", "preset",
              "range_start", "range_end", "pulled_at", "status", "error", "conversions_ok"]


def pull_index(pulls: DataFrame) -> DataFrame:
    """One row per pull: its request attributes (from its first page), canonical source
    and account, page count and first landing time."""
    first = F.min_by(
        F.struct(F.col("source").alias("source_raw"), F.col("account_id").alias("account_raw"),
                 *[F.col(c) for c in PULL_ATTRS[2:]]),
        F.col("page_no"))
    p = (pulls.groupBy("pull_id")
         .agg(first.alias("p"), F.min("landed_at").alias("landed_at"),
              F.count_distinct("page_no").alias("pages"))
         .select("pull_id", "p.*", "landed_at", "pages"))
    src = keys.canonical_source("source_raw")
    return (p.withColumn("source", src)
             .withColumn("valid_source", keys.is_platform(F.col("source")))
             .withColumn("account_id", keys.canonical_account(F.col("source"), F.col("account_raw"))))


def rows_of(facts: DataFrame, pulls: DataFrame) -> DataFrame:
    """Landed rows of the given pulls; a plain semi-join, so Spark picks the join and its runtime filter."""
    return facts.join(pulls.select("pull_id"), "pull_id", "left_semi")


def meta_bad_pulls(meta_insights: DataFrame) -> DataFrame:
    """Pull ids holding a present spend, clicks or impressions that is not a number."""
    bad = (measures.is_bad_number("spend") | measures.is_bad_number("clicks")
           | measures.is_bad_number("impressions"))
    return meta_insights.where(bad).select("pull_id").distinct()


def usable_pulls(pulls: DataFrame, platform: str, level: str | None = None,
                 meta_insights: DataFrame | None = None,
                 pulled_before: str | None = None, pulled_from: str | None = None,
                 window: tuple[str, str] | None = None, accounts: DataFrame | None = None) -> DataFrame:
    """Successful pulls of one platform (optionally one level).

    ``pulled_before`` (exclusive) and ``pulled_from`` (inclusive) bound ``pulled_at``: a
    scheduled run sees only what had been pulled by its cut-off.  ``window`` (inclusive) keeps
    pulls that cover one of its days, ``accounts`` those of its (source, account_id) pairs.

    The social platform also needs its insight rows: a pull with a malformed
    measure counts as failed.  Only rows of pulls that pass everything else are checked.
    """
    idx = pull_index(pulls).where((F.col("source") == platform) & (F.col("status") == "ok"))
    if level is not None:
        idx = idx.where(F.col("level") == level)
    if pulled_before is not None:
        idx = idx.where(F.col("pulled_at") < F.lit(pulled_before).cast("timestamp"))
    if pulled_from is not None:
        idx = idx.where(F.col("pulled_at") >= F.lit(pulled_from).cast("timestamp"))
    if window is not None:
        start, end = (F.to_date(F.lit(d)) for d in window)
        idx = idx.where((F.col("range_start") <= end) & (F.col("range_end") >= start))
    if accounts is not None:
        idx = idx.join(accounts, ["source", "account_id"], "left_semi")
    if platform == "meta":
        if meta_insights is None:
            raise ValueError("social-platform pulls need their insight rows to be validated")
        idx = idx.join(meta_bad_pulls(rows_of(meta_insights, idx)), "pull_id", "left_anti")
    return idx


def pull_days(usable: DataFrame) -> DataFrame:
    """Every (pull, day) of each usable pull's inclusive window."""
    return usable.select(
        "source", "account_id", "pull_id", "pulled_at", "conversions_ok",
        F.explode(dates.window_days(F.col("range_start"), F.col("range_end"))).alias("metric_date"))


def newest_key() -> Column:
    return F.struct("pulled_at", "pull_id")


def newest_pull_per_day(days: DataFrame) -> DataFrame:
    """For each account and day, the newest pull whose window covers it."""
    return (days.groupBy("source", "account_id", "metric_date")
            .agg(F.max_by(F.struct("pull_id", "pulled_at", "conversions_ok"), newest_key()).alias("w"))
            .select("source", "account_id", "metric_date", "w.*"))


# --- pull-log reports -----------------------------------------------------------------

def canonicalize_keys(pulls: DataFrame) -> DataFrame:
    """Every distinct raw (source, account id) of the pull log with its canonical form."""
    raw = pulls.select(F.col("source").alias("raw_source"),
                       F.col("account_id").alias("raw_account_id")).distinct()
    src = keys.canonical_source("raw_source")
    valid = keys.is_platform(src)
    return raw.select(
        "raw_source", "raw_account_id", src.alias("source"), valid.alias("valid"),
        F.when(valid, keys.canonical_account(src, F.col("raw_account_id"))).alias("account_id"))


def latest_pulls(pulls: DataFrame) -> DataFrame:
    """Pages of the newest successful pull of each distinct request."""
    idx = pull_index(pulls).where(F.col("valid_source") & (F.col("status") == "ok"))
    request = ["source", "account_id", "endpoint", "level", "granularity", "range_start", "range_end"]
    chosen = (idx.groupBy(*request)
              .agg(F.max_by(F.struct("pull_id", "pulled_at"), newest_key()).alias("w"))
              .select(*request, "w.*"))
    pages = pulls.select("pull_id", "page_no").distinct()
    return chosen.join(pages, "pull_id").select(*request, "pull_id", "page_no", "pulled_at")


def request_refresh(pulls: DataFrame, as_of: str, fresh_seconds: int = 3600) -> DataFrame:
    """For every request sent by ``as_of``: its newest answer, and whether that may be reused or must be fetched again."""
    now = F.lit(as_of).cast("timestamp")
    idx = pull_index(pulls).where(F.col("valid_source") & (F.col("pulled_at") <= now))
    request = ["source", "account_id", "endpoint", "level", "granularity", "range_start", "range_end"]
    answer = F.max_by(F.struct("pull_id", "pulled_at"), F.when(F.col("status") == "ok", newest_key()))
    newest = idx.groupBy(*request).agg(answer.alias("w")).select(*request, "w.*")
    expires = F.col("pulled_at") + F.make_dt_interval(secs=F.lit(fresh_seconds))
    return newest.withColumn("expires_at", expires).withColumn(
        "action", F.when(F.col("expires_at") > now, "reuse").otherwise("fetch"))


def quarantine_bad_pulls(pulls: DataFrame, meta_insights: DataFrame,
                         linkedin_analytics: DataFrame) -> DataFrame:
    """Pulls that must not be written, each with its first failing check."""
    idx = pull_index(pulls)
    meta_bad = meta_bad_pulls(meta_insights).withColumn("meta_bad", F.lit(True))
    not_object = ~F.coalesce(
        F.schema_of_variant(F.try_parse_json("element")).startswith("OBJECT"), F.lit(False))
    li_bad = (linkedin_analytics.where(not_object).select("pull_id").distinct()
              .withColumn("li_bad", F.lit(True)))
    j = idx.join(meta_bad, "pull_id", "left").join(li_bad, "pull_id", "left")
    bad_measure = ((F.col("source") == "meta") & F.col("meta_bad").isNotNull()) | \
                  ((F.col("source") == "linkedin") & F.col("li_bad").isNotNull())
    reason = (F.when(~F.col("valid_source"), "unknown_source")
              .when(F.col("status") != "ok", "error_status")
              .when(F.col("range_start") > F.col("range_end"), "bad_window")
              .when(bad_measure, "bad_measure"))
    return (j.select("pull_id", F.col("source_raw").alias("source"),
                     F.col("account_raw").alias("account_id"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def resolve_date_ranges(pulls: DataFrame) -> DataFrame:
    """Each pull's named preset resolved as of its pull date, checked against its window."""
    idx = pull_index(pulls)
    as_of = dates.utc_date("pulled_at")
    key = dates.preset_key("preset")
    resolved, fallback, start, end = dates.resolve_preset(key, as_of)
    out = idx.select("pull_id", "range_start", "range_end", resolved.alias("resolved_key"),
                     fallback.alias("is_fallback"), start.alias("start_date"), end.alias("end_date"))
    match = ((F.col("start_date") == F.col("range_start")) & (F.col("end_date") == F.col("range_end")))
    return out.select("pull_id", "resolved_key", "is_fallback", "start_date", "end_date",
                      F.coalesce(match, F.lit(False)).alias("matches_window"))


# --- independent SQL (DuckDB), used to test the plans above ------------------------------

CANONICALIZE_KEYS_SQL = """
WITH raw AS (SELECT DISTINCT source AS raw_source, account_id AS raw_account_id FROM pulls),
c AS (SELECT *, lower(regexp_replace(raw_source, '^\\s+|\\s+$', '', 'g')) AS source FROM raw)
SELECT raw_source, raw_account_id, source, source IN ('google', 'meta', 'linkedin') AS valid,
       CASE source
         WHEN 'google' THEN regexp_replace(raw_account_id, '[-\\s]', '', 'g')
         WHEN 'meta' THEN string_split(regexp_replace(regexp_replace(raw_account_id, '^\\s+|\\s+$', '', 'g'),
                                                      '^act_', '', 'i'), ':')[-1]
         WHEN 'linkedin' THEN string_split(regexp_replace(raw_account_id, '^\\s+|\\s+$', '', 'g'), ':')[-1]
       END AS account_id
FROM c
"""

RESOLVE_DATE_RANGES_SQL = """
WITH p AS (
  SELECT pull_id, arg_min(preset, page_no) AS preset, arg_min(pulled_at, page_no) AS pulled_at,
         arg_min(range_start, page_no) AS range_start, arg_min(range_end, page_no) AS range_end
  FROM pulls GROUP BY pull_id),
k AS (
  SELECT *, CAST(timezone('UTC', pulled_at) AS DATE) AS as_of,
         coalesce(nullif(upper(replace(regexp_replace(coalesce(preset, ''), '^\\s+|\\s+$', '', 'g'), '-', '_')), ''),
                  'LAST_30_DAYS') AS key
  FROM p),
r AS (
  SELECT *, CASE WHEN key IN ('LAST_7_DAYS', 'LAST_30_DAYS', 'LAST_90_DAYS', 'LAST_180_DAYS',
                              'THIS_MONTH', 'LAST_MONTH') THEN key ELSE 'LAST_30_DAYS' END AS resolved_key
  FROM k),
s AS (
  SELECT *, CASE resolved_key
      WHEN 'LAST_7_DAYS' THEN as_of - 6 WHEN 'LAST_30_DAYS' THEN as_of - 29
      WHEN 'LAST_90_DAYS' THEN as_of - 89 WHEN 'LAST_180_DAYS' THEN as_of - 179
      WHEN 'THIS_MONTH' THEN date_trunc('month', as_of)::DATE
      WHEN 'LAST_MONTH' THEN date_trunc('month', as_of - INTERVAL 1 MONTH)::DATE END AS start_date,
    CASE resolved_key WHEN 'LAST_MONTH' THEN (date_trunc('month', as_of) - INTERVAL 1 DAY)::DATE
                      ELSE as_of END AS end_date
  FROM r)
SELECT pull_id, resolved_key, resolved_key <> key AS is_fallback, start_date, end_date,
       coalesce(start_date = range_start AND end_date = range_end, false) AS matches_window
FROM s
"""

LATEST_PULLS_SQL = """
WITH p AS (
  SELECT pull_id, arg_min(source, page_no) AS source_raw, arg_min(account_id, page_no) AS account_raw,
         arg_min(endpoint, page_no) AS endpoint, arg_min(level, page_no) AS level,
         arg_min(granularity, page_no) AS granularity, arg_min(range_start, page_no) AS range_start,
         arg_min(range_end, page_no) AS range_end, arg_min(pulled_at, page_no) AS pulled_at,
         arg_min(status, page_no) AS status
  FROM pulls GROUP BY pull_id),
c AS (SELECT *, lower(regexp_replace(source_raw, '^\\s+|\\s+$', '', 'g')) AS source FROM p),
k AS (
  SELECT *, CASE source
         WHEN 'google' THEN regexp_replace(account_raw, '[-\\s]', '', 'g')
         WHEN 'meta' THEN string_split(regexp_replace(regexp_replace(account_raw, '^\\s+|\\s+$', '', 'g'),
                                                      '^act_', '', 'i'), ':')[-1]
         WHEN 'linkedin' THEN string_split(regexp_replace(account_raw, '^\\s+|\\s+$', '', 'g'), ':')[-1]
       END AS account_id
  FROM c WHERE source IN ('google', 'meta', 'linkedin') AND status = 'ok'),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source, account_id, endpoint, level, granularity,
                                              range_start, range_end
                                 ORDER BY pulled_at DESC, pull_id DESC) AS rn FROM k) WHERE rn = 1)
SELECT DISTINCT c.source, c.account_id, c.endpoint, c.level, c.granularity, c.range_start, c.range_end,
       c.pull_id, pg.page_no, c.pulled_at
FROM chosen c JOIN pulls pg ON pg.pull_id = c.pull_id
"""

QUARANTINE_BAD_PULLS_SQL = """
WITH p AS (
  SELECT pull_id, arg_min(source, page_no) AS source, arg_min(account_id, page_no) AS account_id,
         arg_min(status, page_no) AS status, arg_min(range_start, page_no) AS range_start,
         arg_min(range_end, page_no) AS range_end
  FROM pulls GROUP BY pull_id),
c AS (SELECT *, lower(regexp_replace(source, '^\\s+|\\s+$', '', 'g')) AS src FROM p),
meta_bad AS (
  SELECT DISTINCT pull_id FROM meta_insights
  WHERE (spend IS NOT NULL AND TRY_CAST(spend AS DECIMAL(38,6)) IS NULL)
     OR (clicks IS NOT NULL AND TRY_CAST(clicks AS DECIMAL(38,6)) IS NULL)
     OR (impressions IS NOT NULL AND TRY_CAST(impressions AS DECIMAL(38,6)) IS NULL)),
li_bad AS (
  SELECT DISTINCT pull_id FROM linkedin_analytics
  WHERE NOT json_valid(element) OR json_type(element::JSON) <> 'OBJECT'),
r AS (
  SELECT pull_id, source, account_id,
         CASE WHEN src NOT IN ('google', 'meta', 'linkedin') THEN 'unknown_source'
              WHEN status <> 'ok' THEN 'error_status'
              WHEN range_start > range_end THEN 'bad_window'
              WHEN (src = 'meta' AND pull_id IN (SELECT pull_id FROM meta_bad))
                OR (src = 'linkedin' AND pull_id IN (SELECT pull_id FROM li_bad)) THEN 'bad_measure' END AS reason
  FROM c)
SELECT * FROM r WHERE reason IS NOT NULL
"""

ACCOUNT_FRESHNESS_SQL = """
WITH p AS (
  SELECT pull_id, arg_min(source, page_no) AS source_raw, arg_min(account_id, page_no) AS account_raw,
         arg_min(status, page_no) AS status, arg_min(range_end, page_no) AS range_end,
         arg_min(pulled_at, page_no) AS pulled_at
  FROM pulls GROUP BY pull_id),
c AS (SELECT *, lower(regexp_replace(source_raw, '^\\s+|\\s+$', '', 'g')) AS source FROM p),
meta_bad AS (
  SELECT DISTINCT pull_id FROM meta_insights
  WHERE (spend IS NOT NULL AND TRY_CAST(spend AS DECIMAL(38,6)) IS NULL)
     OR (clicks IS NOT NULL AND TRY_CAST(clicks AS DECIMAL(38,6)) IS NULL)
     OR (impressions IS NOT NULL AND TRY_CAST(impressions AS DECIMAL(38,6)) IS NULL)),
k AS (
  SELECT pull_id, source, pulled_at, range_end,
         status = 'ok' AND NOT (source = 'meta' AND pull_id IN (SELECT pull_id FROM meta_bad)) AS usable,
         CASE source WHEN 'google' THEN regexp_replace(account_raw, '[-\\s]', '', 'g')
                     WHEN 'meta' THEN string_split(regexp_replace(regexp_replace(account_raw, '^\\s+|\\s+$', '', 'g'),
                                                                  '^act_', '', 'i'), ':')[-1]
                     ELSE string_split(regexp_replace(account_raw, '^\\s+|\\s+$', '', 'g'), ':')[-1] END AS account_id
  FROM c WHERE source IN ('google', 'meta', 'linkedin')),
a AS (
  SELECT source, account_id, max(pulled_at) AS last_pulled_at,
         max(pulled_at) FILTER (WHERE usable) AS last_ok_at, max(range_end) FILTER (WHERE usable) AS covered_to
  FROM k GROUP BY 1, 2)
SELECT a.source, a.account_id, a.last_pulled_at, a.last_ok_at, a.covered_to,
       (SELECT count(*) FROM k WHERE k.source = a.source AND k.account_id = a.account_id AND NOT k.usable
          AND (a.last_ok_at IS NULL OR k.pulled_at > a.last_ok_at))::BIGINT AS failures_since_ok,
       a.covered_to IS NULL OR a.covered_to < DATE '2025-12-29' AS stale
FROM a
"""
