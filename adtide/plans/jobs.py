"""Runnable jobs: one function per report or pipeline, each taking a session and the
folder of landed tables and returning a DataFrame.

Reporting parameters default to the reporting calendar below; every function also
accepts them explicitly.  Jobs that write put their tables in a fresh folder below
the cluster-shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtide.functions import dates, keys
from adtide.operators import accounts as AC
from adtide.operators import analytics as AN
from adtide.operators import campaigns as C
from adtide.operators import coverage as CO
from adtide.operators import daily as D
from adtide.operators import dashboards as DB
from adtide.operators import entities as E
from adtide.operators import linkedin_listing as LL
from adtide.operators import lookups as LU
from adtide.operators import media as ME
from adtide.operators import pulls as P
from adtide.operators import reports as R
from adtide.operators import staging as ST
from adtide.operators import web as WEB
from adtide.plans import adhoc as Q
from adtide.plans import scheduled as S
from adtide.plans import warehouse as W
from adtide.schemas import MEASURES, METRICS_COLUMNS
from adtide.session import run_dir
from adtide.sources import registry as REG
from adtide.sources.tables import Landing

# Reporting calendar: the date the landed tables were cut, the reporting quarter and
# the look-back windows derived from the named presets.
AS_OF = "2025-12-31"
QUARTER = ("2025-10-01", "2025-12-31")
MONTH = ("2025-12-01", "2025-12-31")


def last_days(n: int, as_of: str = AS_OF) -> tuple[str, str]:
    """The n days ending on ``as_of`` inclusive."""
    end = date.fromisoformat(as_of)
    return (end - timedelta(days=n - 1)).isoformat(), end.isoformat()


LOOKBACK_180 = last_days(180)
LAST_30_DAYS = last_days(30)
WEB_WINDOW = LAST_30_DAYS
WEB_SYNCED_AT = "2026-01-01T00:00:00Z"
MERGE_CUTOFF = "2025-10-01T00:00:00Z"


def _L(spark: SparkSession, root: str) -> Landing:
    return Landing(spark, root)


# --- pull log ---------------------------------------------------------------------------

def canonicalize_keys(spark, root):
    return P.canonicalize_keys(_L(spark, root).pulls)


def latest_pulls(spark, root):
    return P.latest_pulls(_L(spark, root).pulls)


def quarantine_bad_pulls(spark, root):
    """Write the pulls that must not be used to a quarantine table and return them."""
    L = _L(spark, root)
    bad = P.quarantine_bad_pulls(L.pulls, L.meta_insights, L.linkedin_analytics)
    return _stage(spark, bad, "quarantined_pulls")


def resolve_date_ranges(spark, root):
    return P.resolve_date_ranges(_L(spark, root).pulls)


def request_refresh(spark, root, as_of=f"{AS_OF}T12:00:00Z"):
    return P.request_refresh(_L(spark, root).pulls, as_of)


# --- campaigns and creatives per day ---------------------------------------------------------

def campaign_daily_series(spark, root):
    """Write the campaign-daily table of each platform and read the rows back."""
    path = f"{run_dir(spark, 'campaign_daily')}/metrics_campaign_daily"
    loc = F.create_map(*[F.lit(x) for kv in REG.DEFAULT_DATASETS.items() for x in kv])
    rows = C.as_doubles(C.campaign_days(_L(spark, root)))
    rows = rows.withColumn("project", F.lit("warehouse")).withColumn("dataset", F.element_at(loc, F.col("platform")))
    W.upsert(spark, path, rows, W.CAMPAIGN_DAILY_TABLE)
    return W.read_stored(spark, path, W.CAMPAIGN_DAILY_TABLE).select(
        "platform", "account_id", "campaign_id", "campaign_name", "metric_date", "spend", "clicks", "impressions",
        "conversions", "conversion_value", "synced_at")


def campaign_range_report(spark, root, presets=(*dates.DAY_PRESETS, *dates.MONTH_PRESETS), as_of=AS_OF):
    """Every campaign's sums over named date ranges; an unknown name is an error."""
    ranges = {p.strip().upper().replace("-", "_"): S.named_window(spark, p, as_of) for p in presets}
    if not ranges:
        raise ValueError("no date range given")
    whole = min(start for start, _ in ranges.values()), max(end for _, end in ranges.values())
    return C.campaign_ranges(C.campaign_days(_L(spark, root), whole), ranges)


def creative_daily_series(spark, root):
    return C.creative_days(_L(spark, root))


def sync_window_check(spark, root):
    return C.completeness_by_age(D.all_pull_daily(_L(spark, root)))


# --- staging ---------------------------------------------------------------------------------

def _stored(df: DataFrame, path: str) -> DataFrame:
    """The rows written to a new folder and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return _stored(df, f"{run_dir(spark, name)}/{name}")


def stage_google_rows(spark, root):
    L = _L(spark, root)
    return _stage(spark, ST.stage_google_rows(L.pulls, L.google_rows), "stage_google_rows")


def stage_meta_insights(spark, root):
    L = _L(spark, root)
    return _stage(spark, ST.stage_meta_insights(L.pulls, L.meta_insights), "stage_meta_insights")


def stage_linkedin_elements(spark, root):
    L = _L(spark, root)
    return _stage(spark, ST.stage_linkedin_elements(L.pulls, L.linkedin_analytics), "stage_linkedin_elements")


# --- registries ---------------------------------------------------------------------------

def load_sync_clients(spark, root):
    return REG.load_sync_clients(_L(spark, root).registry_entries)


def load_web_properties(spark, root):
    return REG.load_web_properties(_L(spark, root).registry_entries)


def registry_validation(spark, root):
    """Check all registry entries; dropped ones go to a quarantine table with their reason."""
    run = run_dir(spark, "registry_validation")
    checked = _stored(REG.registry_validation(_L(spark, root).registry_entries), f"{run}/entries")
    checked.where(~F.col("outcome").isin("kept", "overridden")).write.parquet(f"{run}/quarantined_entries")
    return checked


# --- daily series and the warehouse -------------------------------------------------------

def _write_and_read(spark: SparkSession, daily: DataFrame, name: str) -> DataFrame:
    path = f"{run_dir(spark, name)}/metrics_daily"
    W.write_metrics_daily(spark, path, daily)
    return W.read_metrics_daily(spark, path)


def google_daily(spark, root):
    """The search-platform daily series (no write)."""
    return D.platform_daily(_L(spark, root), "google")


def meta_daily(spark, root):
    """The social-platform daily series from account-level pulls (no write)."""
    return D.platform_daily(_L(spark, root), "meta")


def linkedin_daily(spark, root):
    """The B2B-platform daily series from account-level pulls (no write)."""
    return D.platform_daily(_L(spark, root), "linkedin")


def sync_google_daily(spark, root):
    return _write_and_read(spark, D.platform_daily(_L(spark, root), "google", with_pull=True), "sync_google")


def sync_meta_daily(spark, root):
    return _write_and_read(spark, D.platform_daily(_L(spark, root), "meta", with_pull=True), "sync_meta")


def sync_linkedin_daily(spark, root):
    return _write_and_read(spark, D.platform_daily(_L(spark, root), "linkedin", with_pull=True), "sync_linkedin")


def web_daily(spark, root, window=WEB_WINDOW, synced_at=WEB_SYNCED_AT):
    return D.web_daily(_L(spark, root).web_events, window[0], window[1], synced_at)


def sync_web_daily(spark, root):
    return _write_and_read(spark, web_daily(spark, root), "sync_web")


def metrics_table(spark, root) -> DataFrame:
    """The shared daily table: the three ad platforms plus the web series."""
    L = _L(spark, root)
    return D.paid_daily(L).unionByName(web_daily(spark, root))


def query_metrics(spark, root, from_date=MONTH[0], to_date=MONTH[1], source=None, account_id=None,
                  limit=W.DEFAULT_LIMIT):
    daily = D.paid_daily(_L(spark, root), window=(from_date, to_date))
    return W.query_metrics(daily, from_date, to_date, source, account_id, limit)


def source_row_counts(spark, root):
    return W.source_row_counts(metrics_table(spark, root))


def platform_status(spark, root):
    L = _L(spark, root)
    return W.platform_status({p: D.platform_daily(L, p) for p in D.PLATFORMS})


def date_coverage(spark, root):
    L = _L(spark, root)
    accounts = REG.client_accounts(REG.load_sync_clients(L.registry_entries))
    return W.date_coverage(accounts, D.paid_daily(L))


def backfill_plan(spark, root, window=LOOKBACK_180):
    """The days that registered ad accounts lack, as date ranges to pull again."""
    L = _L(spark, root)
    return CO.backfill_plan(L, REG.client_accounts(REG.load_sync_clients(L.registry_entries)), window)


def sync_summary(spark, root, preset="LAST_30_DAYS", as_of=AS_OF):
    """Sync a named range of all accounts into the shared table and report what each then has.

    The table holds the other days already, as earlier syncs left them.
    """
    L = _L(spark, root)
    window = S.named_window(spark, preset, as_of)
    run = run_dir(spark, "sync_summary")
    web = D.web_daily(L.web_events, *WEB_WINDOW, WEB_SYNCED_AT)
    daily = _stored(D.paid_daily(L, with_pull=True).unionByName(web, allowMissingColumns=True), f"{run}/daily")
    in_range = F.col("metric_date").between(*[F.to_date(F.lit(d)) for d in window])
    for rows in (daily.where(~in_range), daily.where(in_range)):
        W.write_metrics_daily(spark, f"{run}/metrics_daily", rows)
    pulled = P.canonicalize_keys(L.pulls).where("valid").select("source", "account_id")
    properties = L.web_events.select(F.lit("ga4").alias("source"), keys.property_id("account_id").alias("account_id")).distinct()
    return CO.sync_summary(pulled.unionByName(properties), W.read_metrics_daily(spark, f"{run}/metrics_daily"), window)


def merge_account_daily(spark, root, cutoff=MERGE_CUTOFF):
    """Store the series known before ``cutoff``, then merge the later pulls' rows into it.

    Each pull's daily rows are computed once; the stored table and the batch are the
    newest-pull reductions of the pulls before and after the cut-off.
    """
    from pyspark import StorageLevel
    L = _L(spark, root)
    path = f"{run_dir(spark, 'merge_account_daily')}/metrics_account_daily"
    loc = F.create_map(*[F.lit(x) for kv in REG.DEFAULT_DATASETS.items() for x in kv])

    def shaped(df: DataFrame) -> DataFrame:
        return W.as_account_daily(df).withColumn("project", F.lit("warehouse")) \
                .withColumn("dataset", F.element_at(loc, F.col("platform")))
    per_pull = D.all_pull_daily(L).persist(StorageLevel.MEMORY_AND_DISK)
    cut = F.lit(cutoff).cast("timestamp")
    try:
        W.ensure_table(spark, path, W.ACCOUNT_DAILY_TABLE)
        W.upsert(spark, path, shaped(D.newest_per_day(per_pull.where(F.col("synced_at") < cut))),
                 W.ACCOUNT_DAILY_TABLE)
        W.upsert(spark, path, shaped(D.newest_per_day(per_pull.where(F.col("synced_at") >= cut))),
                 W.ACCOUNT_DAILY_TABLE)
    finally:
        per_pull.unpersist()
    return W.read_stored(spark, path, W.ACCOUNT_DAILY_TABLE).select(
        "platform", "account_id", "metric_date", "spend", "clicks", "impressions", "conversions",
        "conversion_value", "synced_at")


def landing_batches(L: Landing) -> DataFrame:
    """Daily rows of each landing day's (UTC) usable pulls; of equal keys in a batch the newest pull's row stays."""
    rows = D.all_pull_daily(L).withColumn("batch_day", dates.utc_date("landed_at"))
    version = F.struct("synced_at", "pull_id")
    return (rows.groupBy("batch_day", "source", "account_id", "metric_date")
            .agg(F.max_by(F.struct(*MEASURES, "synced_at", "pull_id"), version).alias("r"))
            .select("batch_day", "source", "account_id", "metric_date", "r.*"))


def batch_key_counts(batches: DataFrame) -> DataFrame:
    """Keys that each batch writes when batches are applied by landing day.

    A batch writes a key unless an earlier batch holds a newer pull for it.
    """
    earlier = Window.partitionBy("source", "account_id", "metric_date").orderBy("batch_day").rowsBetween(Window.unboundedPreceding, -1)
    version = F.struct("synced_at", "pull_id")
    stored = F.max(version).over(earlier)
    written = batches.select("batch_day", (stored.isNull() | (version >= stored)).alias("written"))
    return written.groupBy("batch_day").agg(F.count_if("written").alias("keys_written"))


def upsert_metrics_daily(spark, root):
    """Apply every landing-day batch to an empty ``metrics_daily`` table.

    A row replaces a stored row only if its pull is not older.  That merge keeps the
    maximum version per key, so it is associative and commutative: folding the batches in
    landing order equals one merge of all of them, which is what is written (one job
    instead of one per day).  The keys that each batch writes are counted beside the table.
    """
    run = run_dir(spark, "upsert_metrics_daily")
    batches = _stored(landing_batches(_L(spark, root)), f"{run}/batches")
    batch_key_counts(batches).write.parquet(f"{run}/batch_key_counts")
    W.write_metrics_daily(spark, f"{run}/metrics_daily", batches.select(*METRICS_COLUMNS, "pull_id"),
                          versioned=True)
    return W.read_metrics_daily(spark, f"{run}/metrics_daily")


# --- scheduled sync -------------------------------------------------------------------------

def sync_all(spark, root, as_of=AS_OF, preset="LAST_7_DAYS"):
    run = run_dir(spark, "sync_all")
    return S.sync_all(spark, _L(spark, root), f"{run}/metrics_account_daily", f"{run}/sync_outcomes",
                      as_of, preset)


def sync_outcomes(spark, root, as_of=AS_OF):
    L = _L(spark, root)
    start, end = last_days(7, as_of)
    clients = REG.load_sync_clients(L.registry_entries)
    return S.sync_outcomes(L, clients, start, end, S.next_day_instant(as_of))


def scope_to_client(spark, root, client_key="flagship"):
    L = _L(spark, root)
    key = client_key.strip().lower()
    clients = REG.load_sync_clients(L.registry_entries).where(F.col("client_key") == key)
    props = REG.load_web_properties(L.registry_entries).where(F.col("client_key") == key)
    wanted = REG.client_accounts(clients).select("source", "account_id").unionByName(
        props.select(F.lit("ga4").alias("source"), "account_id")).distinct()
    web = web_daily(spark, root).join(F.broadcast(wanted), ["source", "account_id"], "left_semi")
    return D.paid_daily(L, accounts=wanted).unionByName(web)


def query_accounts(spark, root):
    """Landed row counts and success of the newest search-platform pull per registered account."""
    L = _L(spark, root)
    wanted = REG.load_sync_clients(L.registry_entries).where(F.col("google_id").isNotNull()) \
        .select(F.col("google_id").alias("account_id")).distinct()
    idx = P.pull_index(L.pulls).where(F.col("source") == "google")
    newest = idx.groupBy("account_id").agg(
        F.max_by(F.struct("pull_id", "status", "error"), P.newest_key()).alias("n")).select("account_id", "n.*")
    rows = D.facts_of(L, "google", wanted.join(newest, "account_id")).select("pull_id", "page_no", "pos").distinct().groupBy("pull_id") \
        .agg(F.count("*").alias("rows"))
    j = wanted.join(newest, "account_id", "left").join(rows, "pull_id", "left")
    ok = F.col("status") == "ok"
    return j.select("account_id", "pull_id",
                    F.when(F.coalesce(ok, F.lit(False)), "ok").otherwise("error").alias("status"),
                    F.when(F.coalesce(ok, F.lit(False)), F.coalesce(F.col("rows"), F.lit(0)))
                     .otherwise(F.lit(0)).cast("bigint").alias("row_count"),
                    F.when(F.col("pull_id").isNull(), F.lit("no data landed"))
                     .when(F.coalesce(ok, F.lit(False)), F.lit(None).cast("string"))
                     .otherwise(F.col("error")).alias("error"))


def _query_accounts_sql() -> str:
    from adtide.sources.registry import LOAD_SYNC_CLIENTS_SQL
    return f"""
WITH clients AS ({LOAD_SYNC_CLIENTS_SQL}),
wanted AS (SELECT DISTINCT google_id AS account_id FROM clients WHERE google_id IS NOT NULL),
p AS (
  SELECT pull_id, arg_min(source, page_no) AS source, arg_min(account_id, page_no) AS account_raw,
         arg_min(status, page_no) AS status, arg_min(error, page_no) AS error, arg_min(pulled_at, page_no) AS pulled_at
  FROM pulls GROUP BY pull_id),
g AS (
  SELECT *, regexp_replace(account_raw, '[-\\s]', '', 'g') AS account_id FROM p
  WHERE lower(regexp_replace(source, '^\\s+|\\s+$', '', 'g')) = 'google'),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY pulled_at DESC, pull_id DESC) AS rn
                 FROM g) WHERE rn = 1),
rc AS (SELECT pull_id, count(*) AS n FROM (SELECT DISTINCT pull_id, page_no, pos FROM google_rows) GROUP BY 1)
SELECT w.account_id, n.pull_id, CASE WHEN n.status = 'ok' THEN 'ok' ELSE 'error' END AS status,
       (CASE WHEN n.status = 'ok' THEN coalesce(rc.n, 0) ELSE 0 END)::BIGINT AS row_count,
       CASE WHEN n.pull_id IS NULL THEN 'no data landed' WHEN n.status = 'ok' THEN NULL ELSE n.error END AS error
FROM wanted w LEFT JOIN newest n ON n.account_id = w.account_id LEFT JOIN rc ON rc.pull_id = n.pull_id
"""


QUERY_ACCOUNTS_SQL = _query_accounts_sql()


# --- ad-hoc SQL -------------------------------------------------------------------------------

def run_sql(spark, root, sql="SELECT account_id, shard, count(*) AS events FROM events GROUP BY account_id, shard",
            args=None, max_rows=None):
    Q.register_views(_L(spark, root))
    return Q.run_sql(spark, sql, args, max_rows)


def sql_last_30_days(spark, root, today=AS_OF, max_rows=None):
    Q.register_views(_L(spark, root))
    return Q.run_sql(spark, Q.LAST_30_DAYS_SQL, {"today": date.fromisoformat(today)}, max_rows)


def sql_account_history(spark, root, account_id="999000000000001", max_rows=None):
    Q.register_views(_L(spark, root))
    return Q.run_sql(spark, Q.ACCOUNT_HISTORY_SQL, {"account_id": account_id}, max_rows)


def sql_sessions_per_day(spark, root, property_id="999999001", today=AS_OF, max_rows=None):
    Q.register_views(_L(spark, root))
    return Q.run_sql(spark, Q.SESSIONS_PER_DAY_SQL,
                     {"property": property_id, "today": date.fromisoformat(today)}, max_rows)


# --- web analytics ------------------------------------------------------------------------------

def web_event_counts(spark, root):
    return WEB.web_event_counts(_L(spark, root).web_events)


def web_campaign_attribution(spark, root):
    return WEB.web_campaign_attribution(_L(spark, root).web_events)


def web_sessions(spark, root):
    """Write the sessions table of the event export and return it."""
    return _stage(spark, WEB.web_sessions(_L(spark, root).web_events), "web_sessions")


def web_data_quality(spark, root):
    return WEB.web_data_quality(_L(spark, root).web_events)


def approx_daily_users(spark, root):
    return WEB.approx_daily_users(_L(spark, root).web_events)


def approx_property_reach(spark, root):
    return WEB.approx_property_reach(_L(spark, root).web_events)


def resolve_property_targets(spark, root):
    L = _L(spark, root)
    return WEB.resolve_property_targets(L.web_events, REG.load_web_properties(L.registry_entries))


# --- entities -----------------------------------------------------------------------------------

def google_accounts(spark, root):
    return E.google_accounts(_L(spark, root).listings)


def meta_accounts(spark, root):
    return E.meta_accounts(_L(spark, root).listings)


def linkedin_accounts(spark, root):
    return E.linkedin_accounts(_L(spark, root).listings)


def account_directory(spark, root, window=LAST_30_DAYS):
    """All known ad accounts with their clients and recent spend: shows accounts nobody syncs and wrong registrations."""
    L = _L(spark, root)
    registered = REG.client_accounts(REG.load_sync_clients(L.registry_entries))
    return AC.account_directory(AC.account_names(L.listings), registered, P.canonicalize_keys(L.pulls).where("valid"),
                                D.paid_daily(L, window=window))


def missing_lookups(spark, root, window=LOOKBACK_180):
    """Accounts, campaigns, groups, posts, videos and images whose details must still be fetched."""
    return LU.missing_lookups(_L(spark, root), *window)


def linkedin_hierarchy(spark, root):
    L = _L(spark, root)
    return E.linkedin_hierarchy(L.linkedin_creatives, L.listings)


def discover_group_ids(spark, root, window=LOOKBACK_180):
    return LL.discover_group_ids(_L(spark, root), *window)


def linkedin_groups(spark, root, window=LOOKBACK_180):
    return LL.linkedin_groups(_L(spark, root), *window)


def linkedin_creative_listing(spark, root, window=LOOKBACK_180):
    return LL.linkedin_creative_listing(_L(spark, root), *window)


# --- reports ----------------------------------------------------------------------------------

def meta_campaign_report(spark, root, window=QUARTER):
    return R.meta_campaign_report(_L(spark, root), *window)


def meta_adset_report(spark, root, window=QUARTER, campaign_id=None):
    return R.meta_adset_report(_L(spark, root), *window, campaign_id=campaign_id)


def linkedin_campaign_report(spark, root, window=QUARTER):
    return R.linkedin_campaign_report(_L(spark, root), *window)


def linkedin_group_report(spark, root, window=QUARTER):
    return R.linkedin_group_report(_L(spark, root), *window)


def rollup_campaigns_to_groups(spark, root, window=QUARTER):
    rows = R.rollup_campaigns_to_groups(R.linkedin_campaign_report(_L(spark, root), *window))
    return rows.select("account_id", "id", F.col("campaigns").cast("bigint"),
                       *[F.col(c).cast(t) for c, t in (("spend", "decimal(18,6)"), ("clicks", "bigint"),
                                                       ("impressions", "bigint"),
                                                       ("conversions", "decimal(18,6)"))])


def linkedin_creative_report(spark, root, window=QUARTER, campaign_id=None):
    return R.linkedin_creative_report(_L(spark, root), *window, campaign_id=campaign_id)


def report_totals(spark, root, window=QUARTER):
    return R.report_totals(_L(spark, root), *window)


def reconcile_report_totals(spark, root, window=QUARTER):
    return R.reconcile_report_totals(_L(spark, root), *window)


def google_account_summary(spark, root, window=QUARTER):
    return R.google_account_summary(_L(spark, root), *window)


def google_summary_all(spark, root, window=QUARTER):
    return R.google_summary_all(_L(spark, root), *window)


# --- media -------------------------------------------------------------------------------------

def youtube_catalog(spark, root):
    return ME.youtube_catalog(_L(spark, root).google_videos)


def youtube_catalog_metrics(spark, root, window=("2025-07-01", "2025-12-31")):
    return ME.youtube_catalog_metrics(_L(spark, root).google_videos, *window)


def extract_youtube_links(spark, root):
    return ME.extract_youtube_links(_L(spark, root).google_videos)


def meta_media_catalog(spark, root):
    L = _L(spark, root)
    return ME.meta_media_catalog(L.meta_ads, L.listings)


def linkedin_media_catalog(spark, root, window=LOOKBACK_180):
    return ME.linkedin_media_catalog(_L(spark, root), *window)


def linkedin_image_catalog(spark, root, window=LOOKBACK_180):
    return ME.linkedin_image_catalog(_L(spark, root), *window)


def video_thumbnail_snapshot(spark, root, snapshot_date=AS_OF, campaign_id=None, window=LOOKBACK_180):
    """Store all ad videos of the three platforms under their snapshot date and return that snapshot."""
    path = f"{run_dir(spark, 'video_thumbnails')}/video_thumbnails"
    videos = ME.video_thumbnails(_L(spark, root), *window, campaign_id=campaign_id)
    return W.write_snapshot(spark, path, videos, snapshot_date)


def collect_media_urns(spark, root):
    L = _L(spark, root)
    return ME.collect_media_urns(L.linkedin_creatives, L.listings)


def linkedin_video_performance(spark, root, window=QUARTER, listing_window=LOOKBACK_180):
    return ME.linkedin_video_performance(_L(spark, root), *window, *listing_window)


# --- analytics ---------------------------------------------------------------------------------

def client_daily_blend(spark, root, window=MONTH):
    L = _L(spark, root)
    return AN.client_daily_blend(REG.load_sync_clients(L.registry_entries), D.paid_daily(L, window=window), *window)


def client_dashboard_daily(spark, root):
    """Write the daily dashboard rows of every client, apart from other clients' rows, and read them back."""
    L = _L(spark, root)
    run = run_dir(spark, "client_dashboard")
    path, spec = f"{run}/client_dashboard_daily", W.CLIENT_DASHBOARD_TABLE
    clients = REG.load_sync_clients(L.registry_entries)
    owners = REG.client_accounts(clients).join(clients.select("client_key", "project"), "client_key")
    for level in DB.client_levels(L, owners):
        level.withColumn("client", F.col("client_key")).select(*spec.schema.names).write.mode("append").parquet(f"{run}/rows")
    W.ensure_table(spark, path, spec)
    W.replace_dates(spark, path, f"{run}/rows", spec)
    return W.read_stored(spark, path, spec).select(*spec.key, "name", "campaign_id", *MEASURES)


def client_monthly_report(spark, root):
    """Monthly statement per client, currency and platform over all stored days."""
    L = _L(spark, root)
    registered = REG.client_accounts(REG.load_sync_clients(L.registry_entries))
    daily = D.paid_daily(L, accounts=registered.select("source", "account_id").distinct())
    return AC.monthly_statement(registered, AC.account_names(L.listings), daily)


def client_platform_totals(spark, root, window=QUARTER):
    L = _L(spark, root)
    return AN.client_platform_totals(REG.load_sync_clients(L.registry_entries), D.paid_daily(L, window=window), *window)


def web_vs_paid_daily(spark, root, window=WEB_WINDOW):
    L = _L(spark, root)
    return AN.web_vs_paid_daily(REG.load_sync_clients(L.registry_entries),
                                REG.load_web_properties(L.registry_entries), D.paid_daily(L, window=window),
                                web_daily(spark, root, window), *window)


def restatement_audit(spark, root):
    return AN.restatement_audit(_L(spark, root))


def account_freshness(spark, root, as_of=AS_OF):
    return AN.account_freshness(_L(spark, root), as_of)


def spend_anomalies(spark, root):
    return AN.spend_anomalies(D.paid_daily(_L(spark, root)))


def approx_spend_quantiles(spark, root):
    return AN.approx_spend_quantiles(D.paid_daily(_L(spark, root)))


def forecast_account_spend(spark, root):
    return AN.forecast_account_spend(D.paid_daily(_L(spark, root)))
