"""Ad accounts across platforms: a directory of all known accounts and monthly statements per client."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtide.functions import keys
from adtide.operators import entities as E
from adtide.operators.analytics import _paid_sql
from adtide.schemas import MEASURES, MONEY
from adtide.sources.registry import LOAD_SYNC_CLIENTS_SQL


def account_names(listings: DataFrame) -> DataFrame:
    """Name and currency of every listed ad account of the three platforms, blank if unknown."""
    listed = {"google": E.google_accounts(listings), "meta": E.meta_accounts(listings),
              "linkedin": E.linkedin_accounts(listings).withColumnRenamed("id", "account_id")}
    out = None
    for source, accounts in listed.items():
        named = accounts.select(F.lit(source).alias("source"), "account_id", keys.null_to_blank("name").alias("name"),
                                keys.null_to_blank("currency").alias("currency"))
        out = named if out is None else out.unionByName(named)
    return out


def account_directory(names: DataFrame, registered: DataFrame, pulled: DataFrame, daily: DataFrame) -> DataFrame:
    """Every account that is listed, registered or pulled, with its clients and its spend in ``daily``.

    ``registered`` has one row per client and account.  The inputs are stacked, so one aggregation
    finds what is known of an account; none of them has to hold it.
    """
    found = (names.withColumn("listed", F.lit(True))
             .unionByName(registered.select("source", "account_id", "client_key"), allowMissingColumns=True)
             .unionByName(pulled.select("source", "account_id", F.lit(True).alias("pulled")), allowMissingColumns=True)
             .unionByName(daily.select("source", "account_id", "spend"), allowMissingColumns=True))
    return found.groupBy("source", "account_id").agg(
        keys.null_to_blank(F.max("name")).alias("name"), keys.null_to_blank(F.max("currency")).alias("currency"),
        *[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("listed", "pulled")],
        F.count("client_key").alias("clients"), F.min("client_key").alias("client_key"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend"))


def monthly_statement(registered: DataFrame, names: DataFrame, daily: DataFrame) -> DataFrame:
    """Delivery per client, month, currency and platform, and of all its platforms, with the change in spend.

    Amounts of different currencies are never added.  Days are first summed per account and month,
    so that clients, currencies and totals only multiply those few rows.
    """
    month = F.trunc("metric_date", "month").alias("month")
    months = daily.groupBy("source", "account_id", month).agg(*[F.sum(c).alias(c) for c in MEASURES])
    rows = (months.join(names.select("source", "account_id", "currency"), ["source", "account_id"], "left")
            .join(registered, ["source", "account_id"])
            .withColumn("currency", keys.null_to_blank("currency"))
            .withColumn("platform", F.explode(F.array("source", F.lit("all")))))
    statement = ["client_key", "currency", "platform"]
    sums = rows.groupBy("month", *statement).agg(
        *[F.sum(c).cast("bigint" if c in ("clicks", "impressions") else MONEY).alias(c) for c in MEASURES])
    before = F.lag(F.struct("month", "spend")).over(Window.partitionBy(*statement).orderBy("month"))
    sums = sums.withColumn("before", before).withColumn(
        "previous_spend", F.when(F.col("before.month") == F.add_months("month", -1), F.col("before.spend")))
    change = (F.col("spend") - F.col("previous_spend")).cast("double") / F.col("previous_spend").cast("double")
    return sums.select("client_key", "month", "currency", "platform", *MEASURES, "previous_spend",
                       F.when(F.col("previous_spend") != 0, change).alias("spend_change"))


# --- independent SQL (DuckDB), used to test the plans above -----------------------------------

_ACCOUNTS_SQL = f"""
listed AS (
  SELECT 'google' AS source, account_id, name, currency FROM ({E.GOOGLE_ACCOUNTS_SQL})
  UNION ALL SELECT 'meta', account_id, name, currency FROM ({E.META_ACCOUNTS_SQL})
  UNION ALL SELECT 'linkedin', id, name, currency FROM ({E.LINKEDIN_ACCOUNTS_SQL})),
clients AS ({LOAD_SYNC_CLIENTS_SQL}),
registered AS (
  SELECT 'google' AS source, google_id AS account_id, client_key FROM clients WHERE google_id IS NOT NULL
  UNION ALL SELECT 'meta', meta_id, client_key FROM clients WHERE meta_id IS NOT NULL
  UNION ALL SELECT 'linkedin', linkedin_id, client_key FROM clients WHERE linkedin_id IS NOT NULL),
daily AS (SELECT * FROM ({_paid_sql()}))"""


def _account_directory_sql(start: str = "2025-12-02", end: str = "2025-12-31") -> str:
    from adtide.operators.pulls import CANONICALIZE_KEYS_SQL
    return f"""
WITH {_ACCOUNTS_SQL},
pulled AS (SELECT DISTINCT source, account_id FROM ({CANONICALIZE_KEYS_SQL}) WHERE valid),
every_one AS (SELECT source, account_id FROM listed UNION SELECT source, account_id FROM registered UNION FROM pulled)
SELECT e.source, e.account_id, coalesce(l.name, '') AS name, coalesce(l.currency, '') AS currency,
       l.source IS NOT NULL AS listed, p.source IS NOT NULL AS pulled,
       (SELECT count(*) FROM registered r WHERE r.source = e.source AND r.account_id = e.account_id) AS clients,
       (SELECT min(client_key) FROM registered r WHERE r.source = e.source AND r.account_id = e.account_id) AS client_key,
       coalesce((SELECT sum(spend) FROM daily d WHERE d.source = e.source AND d.account_id = e.account_id
                 AND metric_date BETWEEN '{start}' AND '{end}'), 0)::DECIMAL(18,6) AS spend
FROM every_one e LEFT JOIN listed l USING (source, account_id) LEFT JOIN pulled p USING (source, account_id)
"""


ACCOUNT_DIRECTORY_SQL = _account_directory_sql()

MONTHLY_STATEMENT_SQL = f"""
WITH {_ACCOUNTS_SQL},
d AS (
  SELECT r.client_key, date_trunc('month', metric_date)::DATE AS month, coalesce(l.currency, '') AS currency, d.*
  FROM daily d JOIN registered r USING (source, account_id) LEFT JOIN listed l USING (source, account_id)),
s AS (
  SELECT client_key, month, currency, coalesce(source, 'all') AS platform, sum(spend)::DECIMAL(18,6) AS spend,
         sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
         sum(conversions)::DECIMAL(18,6) AS conversions, sum(conversion_value)::DECIMAL(18,6) AS conversion_value
  FROM d GROUP BY GROUPING SETS ((client_key, month, currency, source), (client_key, month, currency)))
SELECT s.*, b.spend AS previous_spend,
       CASE WHEN b.spend <> 0 THEN (s.spend - b.spend)::DOUBLE / b.spend::DOUBLE END AS spend_change
FROM s LEFT JOIN s b ON b.client_key = s.client_key AND b.currency = s.currency AND b.platform = s.platform
  AND b.month = (s.month - INTERVAL 1 MONTH)::DATE
"""
