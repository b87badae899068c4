"""Cross-platform analytics on the daily series: client blends, totals, audits,
freshness, anomalies, quantiles and a spend forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.operators import daily as D
from adtide.operators import pulls as P
from adtide.schemas import MEASURES, MONEY
from adtide.sources import registry as REG
from adtide.sources.tables import Landing


def _d(s: str) -> Column:
    return F.to_date(F.lit(s))


def _days(start: str, end: str) -> Column:
    return F.explode(F.sequence(_d(start), _d(end)))


def _sum0(c: str, t: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)


def _measures_out() -> list[Column]:
    return [_sum0("spend", MONEY), _sum0("clicks", "bigint"), _sum0("impressions", "bigint"),
            _sum0("conversions", MONEY), _sum0("conversion_value", MONEY)]


def client_daily_blend(clients: DataFrame, paid: DataFrame, start: str, end: str) -> DataFrame:
    """Paid delivery per client and day, summed over its platform accounts."""
    accts = REG.client_accounts(clients)
    spine = accts.select("client_key").distinct().select("client_key", _days(start, end).alias("metric_date"))
    rows = paid.where(F.col("metric_date").between(_d(start), _d(end)))
    per = (accts.join(rows, ["source", "account_id"])
           .groupBy("client_key", "metric_date")
           .agg(F.count_distinct("source").alias("platforms"), *[F.sum(c).alias(c) for c in MEASURES]))
    j = spine.join(per, ["client_key", "metric_date"], "left")
    return j.select("client_key", "metric_date", F.coalesce(F.col("platforms"), F.lit(0)).cast("int").alias("platforms"),
                    *_measures_out())


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def client_platform_totals(clients: DataFrame, paid: DataFrame, start: str, end: str) -> DataFrame:
    """Per client and platform: range totals with CTR, cost per click and per conversion."""
    accts = REG.client_accounts(clients)
    rows = paid.where(F.col("metric_date").between(_d(start), _d(end)))
    sums = rows.groupBy("source", "account_id").agg(F.count("*").alias("days"),
                                                    *[F.sum(c).alias(c) for c in MEASURES])
    j = accts.join(sums, ["source", "account_id"], "left").select(
        "client_key", F.col("source").alias("platform"), "account_id",
        F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"), *_measures_out())
    return j.select("*", _ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
                    _ratio(F.col("spend"), F.col("clicks")).alias("cpc"),
                    _ratio(F.col("spend"), F.col("conversions")).alias("cost_per_conversion"))


def web_vs_paid_daily(clients: DataFrame, properties: DataFrame, paid: DataFrame, web: DataFrame,
                      start: str, end: str) -> DataFrame:
    """Paid clicks next to web sessions and conversions per client and day."""
    both = clients.select("client_key").join(properties.select("client_key", "account_id"), "client_key")
    blend = client_daily_blend(clients, paid, start, end).select(
        "client_key", "metric_date", F.col("clicks").alias("paid_clicks"), F.col("spend").alias("paid_spend"))
    w = web.select("account_id", "metric_date", F.col("clicks").alias("sessions"),
                   F.col("conversions").alias("web_conversions"))
    spine = both.select("client_key", "account_id", _days(start, end).alias("metric_date"))
    j = spine.join(blend, ["client_key", "metric_date"], "left").join(w, ["account_id", "metric_date"], "left")
    sessions = F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint")
    clicks = F.coalesce(F.col("paid_clicks"), F.lit(0)).cast("bigint")
    return j.select("client_key", "metric_date", clicks.alias("paid_clicks"),
                    F.coalesce(F.col("paid_spend"), F.lit(0)).cast(MONEY).alias("paid_spend"),
                    sessions.alias("sessions"),
                    F.coalesce(F.col("web_conversions"), F.lit(0)).cast(MONEY).alias("web_conversions"),
                    _ratio(clicks, sessions).alias("clicks_per_session"))


def restatement_audit(L: Landing) -> DataFrame:
    """Per account-day: how many pulls covered it, and the first against the final values."""
    out = None
    for platform in D.PLATFORMS:
        pd = D.platform_pull_daily(L, platform)
        version = F.struct("synced_at", "pull_id")
        vals = F.struct("spend", "conversions")
        t = pd.groupBy("source", "account_id", "metric_date").agg(
            F.count_distinct("pull_id").alias("pulls"),
            F.min_by(vals, version).alias("first"), F.max_by(vals, version).alias("final"))
        t = t.select("source", "account_id", "metric_date", F.col("pulls").cast("bigint"),
                     F.col("first.spend").alias("first_spend"), F.col("final.spend").alias("final_spend"),
                     F.col("first.conversions").alias("first_conversions"),
                     F.col("final.conversions").alias("final_conversions"))
        out = t if out is None else out.unionByName(t)
    return out


def account_freshness(L: Landing, as_of: str, stale_after_days: int = 2) -> DataFrame:
    """Per platform account: last pull, last usable pull, covered-to date, failures since."""
    idx = P.pull_index(L.pulls).where(F.col("valid_source"))
    bad_meta = P.meta_bad_pulls(L.meta_insights).withColumn("bad", F.lit(True))
    idx = idx.join(bad_meta, "pull_id", "left")
    usable = (F.col("status") == "ok") & ~((F.col("source") == "meta") & F.col("bad").isNotNull())
    idx = idx.withColumn("usable", usable)
    acc = idx.groupBy("source", "account_id").agg(
        F.max("pulled_at").alias("last_pulled_at"),
        F.max(F.when(F.col("usable"), F.col("pulled_at"))).alias("last_ok_at"),
        F.max(F.when(F.col("usable"), F.col("range_end"))).alias("covered_to"))
    j = idx.select("source", "account_id", "pulled_at", "usable").join(acc, ["source", "account_id"])
    after = F.col("last_ok_at").isNull() | (F.col("pulled_at") > F.col("last_ok_at"))
    fails = j.groupBy("source", "account_id").agg(F.count_if(after & ~F.col("usable")).alias("failures_since_ok"))
    threshold = F.date_sub(_d(as_of), stale_after_days)
    out = acc.join(fails, ["source", "account_id"])
    return out.select("source", "account_id", "last_pulled_at", "last_ok_at", "covered_to",
                      F.col("failures_since_ok").cast("bigint"),
                      (F.col("covered_to").isNull() | (F.col("covered_to") < threshold)).alias("stale"))


def spend_anomalies(paid: DataFrame, lookback_days: int = 28, min_days: int = 14,
                    threshold: float = 3.0) -> DataFrame:
    """Account-days whose spend departs from the account's preceding weeks by more than
    ``threshold`` sample standard deviations.  The window is per account over its daily
    rows, so its size is bounded by the calendar."""
    d = paid.select("source", "account_id", "metric_date", F.col("spend").cast("double").alias("spend"),
                    F.unix_date("metric_date").alias("day_no"))
    w = Window.partitionBy("source", "account_id").orderBy("day_no").rangeBetween(-lookback_days, -1)
    s = d.select("*", F.count("spend").over(w).alias("n"), F.avg("spend").over(w).alias("baseline_mean"),
                 F.stddev_samp("spend").over(w).alias("baseline_std"))
    s = s.where((F.col("n") >= min_days) & (F.col("baseline_std") > 0)
                & (F.abs(F.col("spend") - F.col("baseline_mean")) > threshold * F.col("baseline_std")))
    return s.select("source", "account_id", "metric_date", "spend", "baseline_mean", "baseline_std",
                    ((F.col("spend") - F.col("baseline_mean")) / F.col("baseline_std")).alias("z"))


def approx_spend_quantiles(paid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of daily spend per account (relative rank error
    1/accuracy), with the exact day count."""
    q = F.percentile_approx(F.col("spend").cast("double"), [0.5, 0.9], accuracy)
    return paid.groupBy("source", "account_id").agg(F.count("*").alias("days"), q.alias("q")).select(
        "source", "account_id", F.col("days").cast("bigint"), F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"))


def forecast_account_spend(paid: DataFrame, horizon_days: int = 14, half_life_days: int = 14) -> DataFrame:
    """Next ``horizon_days`` of spend per account after its last stored day.

    Seasonal average: each future day takes the mean spend of the same weekday over the
    account's whole history, or the mean of all days if the weekday has none.  A day's weight
    halves with every ``half_life_days`` of age, so recent weeks lead.
    """
    d = paid.select("source", "account_id", "metric_date", F.col("spend").cast("double").alias("spend"))
    last = d.groupBy("source", "account_id").agg(F.max("metric_date").alias("last_date"))
    age = F.date_diff("last_date", "metric_date")
    hist = d.join(last, ["source", "account_id"]).withColumn("weight", F.pow(F.lit(0.5), age / half_life_days))
    mean = F.sum(F.col("spend") * F.col("weight")) / F.sum("weight")
    by_dow = hist.groupBy("source", "account_id", F.dayofweek("metric_date").alias("dow")).agg(mean.alias("dow_mean"))
    overall = hist.groupBy("source", "account_id").agg(mean.alias("mean"), F.count("*").alias("history"))
    future = last.select("source", "account_id", F.explode(F.sequence(
        F.date_add("last_date", 1), F.date_add("last_date", horizon_days))).alias("forecast_date"))
    future = future.withColumn("dow", F.dayofweek("forecast_date"))
    j = future.join(by_dow, ["source", "account_id", "dow"], "left").join(overall, ["source", "account_id"])
    return j.select("source", "account_id", "forecast_date",
                    F.coalesce(F.col("dow_mean"), F.col("mean")).alias("spend_forecast"),
                    F.col("history").cast("bigint").alias("history_days"),
                    F.when(F.col("dow_mean").isNotNull(), "weekday_mean").otherwise("trailing_mean").alias("method"))


# --- independent SQL (DuckDB), used to test the compositions above --------------------------

def _paid_sql() -> str:
    from adtide.operators.daily import SYNC_GOOGLE_DAILY_SQL, SYNC_LINKEDIN_DAILY_SQL, SYNC_META_DAILY_SQL
    return (f"(SELECT * FROM ({SYNC_GOOGLE_DAILY_SQL}) UNION ALL SELECT * FROM ({SYNC_META_DAILY_SQL}) "
            f"UNION ALL SELECT * FROM ({SYNC_LINKEDIN_DAILY_SQL}))")


def _clients_sql() -> str:
    from adtide.sources.registry import LOAD_SYNC_CLIENTS_SQL
    return f"""clients AS ({LOAD_SYNC_CLIENTS_SQL}),
accts AS (
  SELECT client_key, 'google' AS source, google_id AS account_id FROM clients WHERE google_id IS NOT NULL
  UNION ALL SELECT client_key, 'meta', meta_id FROM clients WHERE meta_id IS NOT NULL
  UNION ALL SELECT client_key, 'linkedin', linkedin_id FROM clients WHERE linkedin_id IS NOT NULL)"""


CLIENT_DAILY_BLEND_SQL = f"""
WITH paid AS {_paid_sql()},
{_clients_sql()},
cal AS (SELECT unnest(generate_series(TIMESTAMP '2025-12-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY))::DATE AS metric_date),
per AS (
  SELECT a.client_key, p.metric_date, count(DISTINCT p.source) AS platforms, sum(p.spend) AS spend,
         sum(p.clicks) AS clicks, sum(p.impressions) AS impressions, sum(p.conversions) AS conversions,
         sum(p.conversion_value) AS conversion_value
  FROM accts a JOIN paid p ON p.source = a.source AND p.account_id = a.account_id GROUP BY 1, 2)
SELECT c.client_key, cal.metric_date, coalesce(per.platforms, 0)::INT AS platforms,
       coalesce(per.spend, 0)::DECIMAL(18,6) AS spend, coalesce(per.clicks, 0)::BIGINT AS clicks,
       coalesce(per.impressions, 0)::BIGINT AS impressions, coalesce(per.conversions, 0)::DECIMAL(18,6) AS conversions,
       coalesce(per.conversion_value, 0)::DECIMAL(18,6) AS conversion_value
FROM (SELECT DISTINCT client_key FROM accts) c CROSS JOIN cal
LEFT JOIN per ON per.client_key = c.client_key AND per.metric_date = cal.metric_date
"""

CLIENT_PLATFORM_TOTALS_SQL = f"""
WITH paid AS {_paid_sql()},
{_clients_sql()},
sums AS (
  SELECT source, account_id, count(*) AS days, sum(spend) AS spend, sum(clicks) AS clicks,
         sum(impressions) AS impressions, sum(conversions) AS conversions, sum(conversion_value) AS conversion_value
  FROM paid WHERE metric_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY 1, 2),
t AS (
  SELECT a.client_key, a.source AS platform, a.account_id, coalesce(s.days, 0)::BIGINT AS days,
         coalesce(s.spend, 0)::DECIMAL(18,6) AS spend, coalesce(s.clicks, 0)::BIGINT AS clicks,
         coalesce(s.impressions, 0)::BIGINT AS impressions, coalesce(s.conversions, 0)::DECIMAL(18,6) AS conversions,
         coalesce(s.conversion_value, 0)::DECIMAL(18,6) AS conversion_value
  FROM accts a LEFT JOIN sums s ON s.source = a.source AND s.account_id = a.account_id)
SELECT *, CASE WHEN impressions <> 0 THEN clicks::DOUBLE / impressions::DOUBLE END AS ctr,
       CASE WHEN clicks <> 0 THEN spend::DOUBLE / clicks::DOUBLE END AS cpc,
       CASE WHEN conversions <> 0 THEN spend::DOUBLE / conversions::DOUBLE END AS cost_per_conversion
FROM t
"""

DATE_COVERAGE_SQL = f"""
WITH paid AS {_paid_sql()},
{_clients_sql()}
SELECT a.source, a.account_id, min(p.metric_date) AS min_date, max(p.metric_date) AS max_date,
       count(p.metric_date)::BIGINT AS day_count
FROM (SELECT DISTINCT source, account_id FROM accts) a
LEFT JOIN paid p ON p.source = a.source AND p.account_id = a.account_id
GROUP BY 1, 2
"""

PLATFORM_STATUS_SQL = f"""
WITH paid AS {_paid_sql()}
SELECT x.platform, count(p.metric_date)::BIGINT AS row_count, min(p.metric_date) AS min_date,
       max(p.metric_date) AS max_date
FROM (VALUES ('google'), ('meta'), ('linkedin')) x(platform) LEFT JOIN paid p ON p.source = x.platform
GROUP BY 1
"""


def _source_row_counts_sql() -> str:
    from adtide.operators.daily import SYNC_WEB_DAILY_SQL
    return f"""
WITH m AS (SELECT source FROM {_paid_sql()} UNION ALL SELECT source FROM ({SYNC_WEB_DAILY_SQL}))
SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE source = 'google')::BIGINT AS google_rows,
       count(*) FILTER (WHERE source = 'meta')::BIGINT AS meta_rows,
       count(*) FILTER (WHERE source = 'linkedin')::BIGINT AS linkedin_rows,
       count(*) FILTER (WHERE source = 'ga4')::BIGINT AS ga4_rows
FROM m
"""


SOURCE_ROW_COUNTS_SQL = _source_row_counts_sql()

QUERY_METRICS_SQL = f"""
SELECT * FROM {_paid_sql()}
WHERE metric_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
ORDER BY metric_date, source, account_id LIMIT 5000
"""


def _scope_to_client_sql() -> str:
    from adtide.operators.daily import SYNC_WEB_DAILY_SQL
    from adtide.sources.registry import LOAD_WEB_PROPERTIES_SQL
    return f"""
WITH {_clients_sql()},
props AS ({LOAD_WEB_PROPERTIES_SQL}),
wanted AS (
  SELECT source, account_id FROM accts WHERE client_key = 'flagship'
  UNION SELECT 'ga4', account_id FROM props WHERE client_key = 'flagship'),
m AS (SELECT * FROM {_paid_sql()} UNION ALL SELECT * FROM ({SYNC_WEB_DAILY_SQL}))
SELECT m.* FROM m WHERE (source, account_id) IN (SELECT (source, account_id) FROM wanted)
"""


SCOPE_TO_CLIENT_SQL = _scope_to_client_sql()

SPEND_ANOMALIES_SQL = f"""
WITH d AS (SELECT source, account_id, metric_date, spend::DOUBLE AS spend FROM {_paid_sql()}),
w AS (
  SELECT *,
         count(spend) OVER win AS n, avg(spend) OVER win AS baseline_mean, stddev_samp(spend) OVER win AS baseline_std
  FROM d
  WINDOW win AS (PARTITION BY source, account_id ORDER BY metric_date
                 RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT source, account_id, metric_date, spend, baseline_mean, baseline_std,
       (spend - baseline_mean) / baseline_std AS z
FROM w WHERE n >= 14 AND baseline_std > 0 AND abs(spend - baseline_mean) > 3 * baseline_std
"""


def _web_vs_paid_sql() -> str:
    from adtide.operators.daily import SYNC_WEB_DAILY_SQL
    from adtide.sources.registry import LOAD_WEB_PROPERTIES_SQL
    blend = CLIENT_DAILY_BLEND_SQL.replace("TIMESTAMP '2025-12-01'", "TIMESTAMP '2025-12-02'")
    return f"""
WITH {_clients_sql()},
props AS ({LOAD_WEB_PROPERTIES_SQL}),
both_reg AS (SELECT c.client_key, p.account_id FROM clients c JOIN props p ON p.client_key = c.client_key),
cal AS (SELECT unnest(generate_series(TIMESTAMP '2025-12-02', TIMESTAMP '2025-12-31', INTERVAL 1 DAY))::DATE AS metric_date),
blend AS ({blend}),
web AS ({SYNC_WEB_DAILY_SQL})
SELECT b.client_key, cal.metric_date, coalesce(bl.clicks, 0)::BIGINT AS paid_clicks,
       coalesce(bl.spend, 0)::DECIMAL(18,6) AS paid_spend, coalesce(w.clicks, 0)::BIGINT AS sessions,
       coalesce(w.conversions, 0)::DECIMAL(18,6) AS web_conversions,
       CASE WHEN coalesce(w.clicks, 0) <> 0 THEN coalesce(bl.clicks, 0)::DOUBLE / w.clicks::DOUBLE END
         AS clicks_per_session
FROM both_reg b CROSS JOIN cal
LEFT JOIN blend bl ON bl.client_key = b.client_key AND bl.metric_date = cal.metric_date
LEFT JOIN web w ON w.account_id = b.account_id AND w.metric_date = cal.metric_date
"""


WEB_VS_PAID_DAILY_SQL = _web_vs_paid_sql()


def _restatement_audit_sql() -> str:
    from adtide.operators import daily as D
    parts = []
    for sql in (D.SYNC_GOOGLE_DAILY_SQL, D.SYNC_META_DAILY_SQL, D.SYNC_LINKEDIN_DAILY_SQL):
        # every usable pull's own rows for its window days: the winners step without the choice
        per_pull = sql.replace("WHERE rn = 1)", "WHERE rn >= 1)").replace(
            "w.pulled_at AS synced_at", "w.pulled_at AS synced_at, w.pull_id AS pull_id")
        parts.append(f"""
SELECT source, account_id, metric_date, count(DISTINCT pull_id)::BIGINT AS pulls,
       arg_min(spend, (synced_at, pull_id)) AS first_spend, arg_max(spend, (synced_at, pull_id)) AS final_spend,
       arg_min(conversions, (synced_at, pull_id)) AS first_conversions,
       arg_max(conversions, (synced_at, pull_id)) AS final_conversions
FROM ({per_pull}) GROUP BY 1, 2, 3""")
    return " UNION ALL ".join(parts)


RESTATEMENT_AUDIT_SQL = _restatement_audit_sql()
