"""Ad-hoc, read-only SQL over the web events and the warehouse tables.

Tables are exposed as temporary views.  The caller's text is first parsed on its own
as a query, so neither DDL nor inserts can run.  Named parameters (``:name``) are bound by Spark, never spliced in.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from adtide.operators import daily as D
from adtide.plans import warehouse as W
from adtide.sources.tables import Landing

# Documented example queries: the search-platform table for the last 30 days, one social
# account's daily history (newest first) and sessions per day of one web property.
LAST_30_DAYS_SQL = """
SELECT * FROM google_account_daily
WHERE metric_date >= date_sub(:today, 30)
ORDER BY metric_date
"""

ACCOUNT_HISTORY_SQL = """
SELECT * FROM meta_account_daily
WHERE account_id = :account_id
ORDER BY metric_date DESC
"""

SESSIONS_PER_DAY_SQL = """
SELECT event_date, count_if(event_name = 'session_start') AS sessions
FROM events
WHERE account_id IN (concat('analytics_', :property), concat('properties/', :property))
  AND shard BETWEEN date_format(date_sub(:today, 7), 'yyyyMMdd') AND date_format(:today, 'yyyyMMdd')
GROUP BY event_date
ORDER BY event_date
"""


def register_views(L: Landing) -> dict[str, DataFrame]:
    """Expose the event export and the warehouse tables under their SQL names."""
    views: dict[str, DataFrame] = {"events": L.web_events}
    for platform in D.PLATFORMS:
        daily = D.platform_daily(L, platform)
        views[f"{platform}_account_daily"] = W.as_account_daily(daily).drop("platform")
    views["metrics_daily"] = D.paid_daily(L)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def run_sql(spark: SparkSession, sql: str, args: dict[str, Any] | None = None, max_rows: int | None = None) -> DataFrame:
    """Run caller SQL, which must be a single query; with ``max_rows``, its first rows in its own order."""
    text = sql.strip().rstrip(";")
    # Statements that change something do not parse as a query, so they are refused before they run.
    spark._jsparkSession.sessionState().sqlParser().parseQuery(text)
    found = spark.sql(text, args=args or {})
    return found if max_rows is None else found.limit(max(1, int(max_rows)))


# --- independent SQL (DuckDB) of the documented queries, used to test them ---------------------

def _documented_sql() -> dict[str, str]:
    from adtide.operators.daily import SYNC_GOOGLE_DAILY_SQL, SYNC_META_DAILY_SQL

    def account_daily(sql: str) -> str:
        return (f"SELECT account_id, metric_date, spend::DOUBLE AS spend, clicks, impressions, "
                f"conversions::DOUBLE AS conversions, conversion_value::DOUBLE AS conversion_value, synced_at "
                f"FROM ({sql})")
    return {
        "sql_last_30_days": f"SELECT * FROM ({account_daily(SYNC_GOOGLE_DAILY_SQL)}) "
                            f"WHERE metric_date >= DATE '2025-12-01' ORDER BY metric_date",
        "sql_account_history": f"SELECT * FROM ({account_daily(SYNC_META_DAILY_SQL)}) "
                               f"WHERE account_id = '999000000000001' ORDER BY metric_date DESC",
        "sql_sessions_per_day": """
SELECT event_date, count(*) FILTER (WHERE event_name = 'session_start') AS sessions
FROM web_events
WHERE account_id IN ('analytics_999999001', 'properties/999999001') AND shard BETWEEN '20251224' AND '20251231'
GROUP BY event_date ORDER BY event_date""",
    }


DOCUMENTED_SQL = _documented_sql()
