"""The scheduled sync: every registered client's platform accounts over a trailing
window, written to per-location account-daily tables, with one outcome row per
client and platform.

The client loop of a service becomes a join: clients x platforms is unpivoted and
joined to the daily series, so one plan syncs every client, and a failed account is
an outcome row, never an exception that stops the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions import dates
from adtide.operators import daily as D
from adtide.operators import pulls as P
from adtide.plans import warehouse as W
from adtide.sources import registry as REG
from adtide.sources.tables import Landing

ERROR_TEXT_LIMIT = 500


def client_targets(clients: DataFrame) -> DataFrame:
    """One row per client and platform (null account ids kept), with the warehouse
    location (project and dataset) of the platform's account-daily table."""
    items = [F.struct(F.lit(p).alias("platform"), F.col(f"{p}_id").alias("account_id"),
                      F.col(f"dataset_{p}").alias("dataset")) for p in ("google", "meta", "linkedin")]
    return clients.select("client_key", "project", F.explode(F.array(*items)).alias("t")) \
                  .select("client_key", "project", "t.*")


def sync_outcomes(L: Landing, clients: DataFrame, window_start: str, window_end: str,
                  pulled_before: str) -> DataFrame:
    """Synced, skipped or failed per client and platform, with days written."""
    ws, we = F.to_date(F.lit(window_start)), F.to_date(F.lit(window_end))
    idx = P.pull_index(L.pulls).where(
        F.col("valid_source") & (F.col("pulled_at") < F.lit(pulled_before).cast("timestamp")))
    level_ok = (F.col("source") == "google") | (F.col("level") == "account")
    idx = idx.where(level_ok & (F.col("range_start") <= we) & (F.col("range_end") >= ws))
    bad = P.meta_bad_pulls(P.rows_of(L.meta_insights, idx)).withColumn("bad", F.lit(True))
    cand = (idx.join(bad, "pull_id", "left")
            .withColumn("bad", F.coalesce(F.col("bad") & (F.col("source") == "meta"), F.lit(False)))
            .withColumn("usable", (F.col("status") == "ok") & ~F.col("bad")))
    newest = cand.groupBy(F.col("source").alias("platform"), "account_id").agg(
        F.max_by(F.struct("usable", "status", "error", "bad"), P.newest_key()).alias("n"))
    covered = (cand.where("usable")
               .select(F.col("source").alias("platform"), "account_id", F.explode(dates.window_days(
                   F.greatest("range_start", ws), F.least("range_end", we))).alias("d"))
               .groupBy("platform", "account_id").agg(F.count_distinct("d").alias("days")))
    t = client_targets(clients).join(newest, ["platform", "account_id"], "left") \
        .join(covered, ["platform", "account_id"], "left")
    status = (F.when(F.col("account_id").isNull(), "skipped")
              .when(F.col("n").isNull() | ~F.col("n.usable"), "failed").otherwise("synced"))
    error = (F.when(status != "failed", F.lit(None).cast("string"))
             .when(F.col("n").isNull(), "no data landed")
             .when((F.col("n.status") == "ok") & F.col("n.bad"), "invalid measure")
             .otherwise(F.substring(F.col("n.error"), 1, ERROR_TEXT_LIMIT)))
    return t.select("client_key", "platform", "account_id", status.alias("status"),
                    F.when(F.col("account_id").isNull(), F.lit(0))
                     .otherwise(F.coalesce(F.col("days"), F.lit(0))).cast("bigint").alias("days_synced"),
                    error.alias("error"))


def sync_batch(L: Landing, clients: DataFrame, window_start: str, window_end: str,
               pulled_before: str) -> DataFrame:
    """Account-daily rows of every registered client account for the window, tagged with
    the warehouse location they are written to."""
    targets = client_targets(clients).where(F.col("account_id").isNotNull()) \
        .select("platform", "account_id", "project", "dataset").distinct()
    paid = D.paid_daily(L, pulled_before=pulled_before, window=(window_start, window_end),
                        accounts=targets.withColumnRenamed("platform", "source"))
    return W.as_account_daily(paid).join(targets, ["platform", "account_id"])


def sync_all(spark: SparkSession, L: Landing, table_path: str, outcomes_path: str, as_of: str,
             preset: str = "LAST_7_DAYS") -> DataFrame:
    """Run the scheduled sync: resolve the window, merge every client account's rows into
    the account-daily tables at ``table_path`` and record the outcomes at
    ``outcomes_path``.  Returns the synced rows, one per (platform, account, day)."""
    clients = REG.load_sync_clients(L.registry_entries)
    start, end = resolve_window(spark, preset, as_of)
    cutoff = next_day_instant(as_of)
    W.ensure_table(spark, table_path, W.ACCOUNT_DAILY_TABLE)
    W.upsert(spark, table_path, sync_batch(L, clients, start, end, cutoff), W.ACCOUNT_DAILY_TABLE)
    sync_outcomes(L, clients, start, end, cutoff).write.mode("overwrite").parquet(outcomes_path)
    stored = W.read_stored(spark, table_path, W.ACCOUNT_DAILY_TABLE)
    return stored.where(F.col("metric_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))) \
        .select("platform", "account_id", "metric_date", "spend", "clicks", "impressions", "conversions",
                "conversion_value", "synced_at").distinct()


def resolve_window(spark: SparkSession, preset: str, as_of: str) -> tuple[str, str]:
    """(start, end) of a named preset as of a date, as ``yyyy-MM-dd`` text."""
    key = dates.preset_key(F.lit(preset))
    _, _, s, e = dates.resolve_preset(key, F.to_date(F.lit(as_of)))
    row = spark.range(1).select(F.date_format(s, "yyyy-MM-dd"), F.date_format(e, "yyyy-MM-dd")).first()
    return row[0], row[1]


def named_window(spark: SparkSession, preset: str, as_of: str) -> tuple[str, str]:
    """As ``resolve_window``, but an unknown name is an error."""
    name = preset.strip().upper().replace("-", "_")
    if name not in (*dates.DAY_PRESETS, *dates.MONTH_PRESETS):
        raise ValueError(f"unknown date range: {preset!r}")
    return resolve_window(spark, name, as_of)


def next_day_instant(as_of: str) -> str:
    """Start of the day after ``as_of`` in UTC: pulls before it were pulled by then."""
    from datetime import date, timedelta
    d = date.fromisoformat(as_of) + timedelta(days=1)
    return f"{d.isoformat()}T00:00:00Z"


# --- independent SQL (DuckDB), used to test the outcome report above ------------------------

def _sync_outcomes_sql() -> str:
    from adtide.operators.daily import _PULL_INDEX_SQL
    from adtide.sources.registry import LOAD_SYNC_CLIENTS_SQL
    return f"""
WITH clients AS ({LOAD_SYNC_CLIENTS_SQL}),
targets AS (
  SELECT client_key, 'google' AS platform, google_id AS account_id FROM clients
  UNION ALL SELECT client_key, 'meta', meta_id FROM clients
  UNION ALL SELECT client_key, 'linkedin', linkedin_id FROM clients),
{_PULL_INDEX_SQL},
bad AS (
  SELECT DISTINCT pull_id FROM meta_insights
  WHERE (spend IS NOT NULL AND TRY_CAST(spend AS DECIMAL(38,6)) IS NULL)
     OR (clicks IS NOT NULL AND TRY_CAST(clicks AS DECIMAL(38,6)) IS NULL)
     OR (impressions IS NOT NULL AND TRY_CAST(impressions AS DECIMAL(38,6)) IS NULL)),
cand AS (
  SELECT pull_id, source AS platform, pulled_at, status, error, range_start, range_end,
         CASE source WHEN 'google' THEN regexp_replace(account_raw, '[-\\s]', '', 'g')
                     WHEN 'meta' THEN string_split(regexp_replace(regexp_replace(account_raw, '^\\s+|\\s+$', '', 'g'),
                                                                  '^act_', '', 'i'), ':')[-1]
                     ELSE string_split(regexp_replace(account_raw, '^\\s+|\\s+$', '', 'g'), ':')[-1] END AS account_id,
         source = 'meta' AND pull_id IN (SELECT pull_id FROM bad) AS is_bad
  FROM pcan
  WHERE source IN ('google', 'meta', 'linkedin') AND pulled_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND (source = 'google' OR level = 'account')
    AND range_start <= DATE '2025-12-31' AND range_end >= DATE '2025-12-25'),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY platform, account_id
                                              ORDER BY pulled_at DESC, pull_id DESC) AS rn FROM cand)
  WHERE rn = 1),
covered AS (
  SELECT platform, account_id, count(DISTINCT d) AS n FROM (
    SELECT platform, account_id,
           unnest(generate_series(greatest(range_start, DATE '2025-12-25')::TIMESTAMP,
                                  least(range_end, DATE '2025-12-31')::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d
    FROM cand WHERE status = 'ok' AND NOT is_bad AND range_start <= range_end) GROUP BY ALL)
SELECT t.client_key, t.platform, t.account_id,
       CASE WHEN t.account_id IS NULL THEN 'skipped'
            WHEN n.pull_id IS NULL OR n.status <> 'ok' OR n.is_bad THEN 'failed' ELSE 'synced' END AS status,
       (CASE WHEN t.account_id IS NULL THEN 0 ELSE coalesce(c.n, 0) END)::BIGINT AS days_synced,
       CASE WHEN t.account_id IS NULL THEN NULL
            WHEN n.pull_id IS NULL THEN 'no data landed'
            WHEN n.status = 'ok' AND n.is_bad THEN 'invalid measure'
            WHEN n.status <> 'ok' THEN left(n.error, {ERROR_TEXT_LIMIT}) END AS error
FROM targets t
LEFT JOIN newest n ON n.platform = t.platform AND n.account_id = t.account_id
LEFT JOIN covered c ON c.platform = t.platform AND c.account_id = t.account_id
"""


SYNC_OUTCOMES_SQL = _sync_outcomes_sql()


def _synced_tables_sql() -> dict[str, str]:
    from adtide.operators.analytics import _clients_sql, _paid_sql
    doubles = ("source AS platform, account_id, metric_date, spend::DOUBLE AS spend, clicks, impressions, "
               "conversions::DOUBLE AS conversions, conversion_value::DOUBLE AS conversion_value, synced_at")
    # Pulls pulled after the cut-off are excluded by filtering the pull log itself.
    cut_paid = _paid_sql().replace("FROM pulls GROUP BY pull_id",
                                   "FROM pulls WHERE pulled_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' "
                                   "GROUP BY pull_id")
    return {
        "union": f"SELECT * FROM {_paid_sql()}",
        "merge_account_daily": f"SELECT {doubles} FROM {_paid_sql()}",
        "sync_all": f"""
WITH {_clients_sql()}
SELECT DISTINCT {doubles} FROM {cut_paid} p
WHERE metric_date BETWEEN DATE '2025-12-25' AND DATE '2025-12-31'
  AND (source, account_id) IN (SELECT (source, account_id) FROM accts)""",
    }


_SYNCED = _synced_tables_sql()
INCREMENTAL_SYNC_SQL = _SYNCED["union"]
UPSERT_METRICS_DAILY_SQL = _SYNCED["union"]
MERGE_ACCOUNT_DAILY_SQL = _SYNCED["merge_account_daily"]
SYNC_ALL_SQL = _SYNCED["sync_all"]

STREAM_WEB_DAILY_SQL = """
SELECT regexp_replace(account_id, '^(analytics_|properties/)', '') AS account_id,
       strptime(event_date, '%Y%m%d')::DATE AS metric_date,
       count(*) FILTER (WHERE event_name = 'session_start') AS clicks,
       count(*) FILTER (WHERE event_name = 'page_view') AS impressions,
       count(*) FILTER (WHERE event_name IN ('purchase', 'generate_lead', 'sign_up', 'form_submit')) AS conversions
FROM web_events GROUP BY 1, 2
"""

PULL_HEALTH_STREAM_SQL = """
WITH p AS (SELECT DISTINCT pull_id, page_no, source, status, landed_at FROM pulls),
pages AS (
  SELECT pull_id, page_no, arg_min(lower(regexp_replace(source, '^\\s+|\\s+$', '', 'g')), landed_at) AS source,
         arg_min(status, landed_at) AS status, min(landed_at) AS landed_at
  FROM p GROUP BY 1, 2),
firsts AS (
  SELECT pull_id, arg_min(source, landed_at) AS source, arg_min(status, landed_at) AS status,
         CAST(timezone('UTC', min(landed_at)) AS DATE) AS landed_date
  FROM pages GROUP BY 1),
pc AS (SELECT source, CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, count(*) AS pages FROM pages GROUP BY 1, 2),
fc AS (SELECT source, landed_date, count(*) FILTER (WHERE status = 'ok') AS ok_pulls,
              count(*) FILTER (WHERE status IS DISTINCT FROM 'ok') AS error_pulls FROM firsts GROUP BY 1, 2)
SELECT coalesce(pc.source, fc.source) AS source, coalesce(pc.landed_date, fc.landed_date) AS landed_date,
       coalesce(fc.ok_pulls, 0)::BIGINT AS ok_pulls, coalesce(fc.error_pulls, 0)::BIGINT AS error_pulls,
       coalesce(pc.pages, 0)::BIGINT AS pages
FROM pc FULL JOIN fc ON fc.source = pc.source AND fc.landed_date = pc.landed_date
"""
