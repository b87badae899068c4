"""Which days the warehouse holds per account, and which it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtide.operators import daily as D
from adtide.operators import pulls as P
from adtide.sources.tables import Landing

ACCOUNT = ["source", "account_id"]


def stored_days(L: Landing, accounts: DataFrame, window: tuple[str, str]) -> DataFrame:
    """The days in the window (inclusive) on which the accounts' daily series have a row.

    A usable pull decides every day that it covers, with zeros where it has no facts, so the
    pull log alone tells them; no fact is read but for the check of the social platform's pulls.
    """
    out = None
    for platform in D.PLATFORMS:
        days = D.winning_pulls(L, platform, window=window, accounts=accounts).select(*ACCOUNT, "metric_date")
        out = days if out is None else out.unionByName(days)
    return out


def missing_runs(accounts: DataFrame, stored: DataFrame, window: tuple[str, str]) -> DataFrame:
    """The longest runs of days in the window (inclusive) that each account lacks in ``stored``.

    Each run lies between two stored days that follow each other, so only stored days are sorted, and an
    account without any has one run.  The day before the window and the day after it count as stored.
    """
    start, end = (F.to_date(F.lit(d)) for d in window)
    known = accounts.select(*ACCOUNT).distinct()
    inside = stored.where(F.col("metric_date").between(start, end)).join(known, ACCOUNT, "left_semi")
    edges = known.select(*ACCOUNT, F.explode(F.array(F.date_sub(start, 1), F.date_add(end, 1))).alias("metric_date"))
    following = F.lead("metric_date").over(Window.partitionBy(*ACCOUNT).orderBy("metric_date"))
    gaps = inside.select(*ACCOUNT, "metric_date").unionByName(edges).withColumn("next", following)
    runs = gaps.where(F.datediff("next", "metric_date") > 1)
    return runs.select(*ACCOUNT, F.date_add("metric_date", 1).alias("start_date"), F.date_sub("next", 1).alias("end_date"),
                       (F.datediff("next", "metric_date") - 1).cast("bigint").alias("days"))


def failed_windows(L: Landing, accounts: DataFrame, window: tuple[str, str]) -> DataFrame:
    """Per account and requested window: pulls for the daily series that can't be used."""
    start, end = (F.to_date(F.lit(d)) for d in window)
    level = F.lit(False)
    for name, platform in D.PLATFORMS.items():
        level |= (F.col("source") == name) & (F.lit(platform.level is None) | (F.col("level") == platform.level))
    asked = P.pull_index(L.pulls).where(level & (F.col("range_start") <= end) & (F.col("range_end") >= start)
                                        & (F.col("range_start") <= F.col("range_end"))).join(accounts, ACCOUNT, "left_semi")
    malformed = P.meta_bad_pulls(P.rows_of(L.meta_insights, asked.where("source = 'meta' and status = 'ok'"))).withColumn("malformed", F.lit(True))
    failed = asked.join(malformed, "pull_id", "left").where((F.col("source") == "meta") & F.col("malformed") | ~F.col("status").eqNullSafe("ok"))
    return failed.groupBy(*ACCOUNT, "range_start", "range_end").agg(F.count("*").alias("pulls"))


def backfill_plan(L: Landing, accounts: DataFrame, window: tuple[str, str]) -> DataFrame:
    """The date ranges to pull again per account, with the number of pulls that asked for one of their days in vain.

    Failed pulls are counted per requested window before they meet the runs, so an account with very
    many pulls brings no more rows than there are windows.
    """
    wanted = accounts.select(*ACCOUNT).distinct()
    runs = missing_runs(wanted, stored_days(L, wanted, window), window)
    overlaps = (F.col("range_start") <= F.col("end_date")) & (F.col("range_end") >= F.col("start_date"))
    failed = failed_windows(L, wanted, window)
    tried = runs.join(failed, ACCOUNT).where(overlaps).groupBy(*ACCOUNT, "start_date").agg(F.sum("pulls").alias("failed_pulls"))
    return runs.join(tried, [*ACCOUNT, "start_date"], "left").select(
        *ACCOUNT, "start_date", "end_date", "days", F.coalesce("failed_pulls", F.lit(0)).cast("bigint").alias("failed_pulls"))


def sync_summary(accounts: DataFrame, stored: DataFrame, window: tuple[str, str]) -> DataFrame:
    """Per account: its stored rows in the window (inclusive) and the span and number of all its stored days."""
    start, end = (F.to_date(F.lit(d)) for d in window)
    days = stored.groupBy(*ACCOUNT).agg(
        F.count_if(F.col("metric_date").between(start, end)).alias("days_synced"), F.min("metric_date").alias("min_date"),
        F.max("metric_date").alias("max_date"), F.count("*").alias("day_count"))
    found = accounts.select(*ACCOUNT).distinct().join(days, ACCOUNT, "left").fillna(0, ["days_synced", "day_count"])
    return found.select(*ACCOUNT, start.alias("start_date"), end.alias("end_date"), "days_synced", "min_date", "max_date", "day_count")


# --- independent SQL (DuckDB), used to test the plan above --------------------------------------

def _backfill_plan_sql(start: str = "2025-07-05", end: str = "2025-12-31") -> str:
    from adtide.operators.analytics import _clients_sql, _paid_sql
    return f"""
WITH {_clients_sql()},
{D._PULL_INDEX_SQL},
named AS (
  SELECT *, CASE source WHEN 'google' THEN regexp_replace(account_raw, '[-\\s]', '', 'g')
              WHEN 'meta' THEN string_split(regexp_replace(regexp_replace(account_raw, '^\\s+|\\s+$', '', 'g'), '^act_', '', 'i'), ':')[-1]
              ELSE string_split(regexp_replace(account_raw, '^\\s+|\\s+$', '', 'g'), ':')[-1] END AS account_id
  FROM pcan WHERE source = 'google' OR level = 'account'),
bad AS (SELECT DISTINCT pull_id FROM meta_insights
        WHERE (spend IS NOT NULL AND TRY_CAST(spend AS DECIMAL(38,6)) IS NULL)
           OR (clicks IS NOT NULL AND TRY_CAST(clicks AS DECIMAL(38,6)) IS NULL)
           OR (impressions IS NOT NULL AND TRY_CAST(impressions AS DECIMAL(38,6)) IS NULL)),
failed AS (SELECT * FROM named WHERE status IS DISTINCT FROM 'ok' OR (source = 'meta' AND pull_id IN (SELECT pull_id FROM bad))),
spine AS (SELECT DISTINCT a.source, a.account_id, d::DATE AS d
          FROM accts a, generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 DAY) AS s(d)),
missing AS (SELECT * FROM spine s WHERE NOT EXISTS (
  SELECT 1 FROM {_paid_sql()} p WHERE p.source = s.source AND p.account_id = s.account_id AND p.metric_date = s.d)),
runs AS (SELECT source, account_id, min(d) AS start_date, max(d) AS end_date, count(*) AS days
         FROM (SELECT *, d - row_number() OVER (PARTITION BY source, account_id ORDER BY d)::INTEGER AS island FROM missing)
         GROUP BY source, account_id, island)
SELECT r.*, (SELECT count(DISTINCT f.pull_id) FROM failed f WHERE f.source = r.source AND f.account_id = r.account_id
               AND f.range_start <= f.range_end AND f.range_start <= r.end_date AND f.range_end >= r.start_date) AS failed_pulls
FROM runs r
"""


BACKFILL_PLAN_SQL = _backfill_plan_sql()
