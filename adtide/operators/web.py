"""Web-analytics event export: counts, data quality, reach and property resolution.

The export is the largest table and one property may hold a large share of it.
Every aggregate here combines map-side (partial aggregation or mergeable sketches),
so a hot property never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions import dates, keys
from adtide.operators.daily import WEB_CONVERSION_EVENTS, WEB_PAGE_VIEW_EVENT

# log2 of the sketch size of the mergeable distinct-user sketches: about 0.8% standard error
# at large counts, while small counts stay exact (the sketch keeps hash coupons until full).
USERS_LG_K = 14
REACH_LG_K = USERS_LG_K


def _prop_day(events: DataFrame) -> DataFrame:
    return events.withColumn("property_id", keys.property_id("account_id")) \
                 .withColumn("day", dates.compact_date("event_date"))


def web_event_counts(events: DataFrame) -> DataFrame:
    """Events, users and sessions per property, event day and event name.

    Events are counted per session, then per user, then per name.  Each step is a small
    aggregation of the one before; two distinct counts in one step would copy every event instead.
    """
    e = _prop_day(events)
    name = [F.col("property_id").alias("account_id"), F.col("day").alias("event_date"), "event_name"]
    sessions = e.groupBy(*name, "user_pseudo_id", "session_id").agg(F.count("*").alias("events"))
    users = sessions.groupBy("account_id", "event_date", "event_name", "user_pseudo_id").agg(
        F.sum("events").alias("events"), F.count("session_id").alias("sessions"))
    known = F.col("user_pseudo_id").isNotNull()
    return users.groupBy("account_id", "event_date", "event_name").agg(
        F.sum("events").alias("events"), F.count_if(known).alias("users"),
        F.coalesce(F.sum(F.when(known, F.col("sessions"))), F.lit(0)).alias("sessions"))


def url_parameter(url: Column, name: str) -> Column:
    """Value of the first parameter of that name in a URL, as written; empty if there is none."""
    whole = F.substring_index(url, "#", 1)
    query = F.when(F.instr(whole, "?") > 0, F.substr(whole, F.instr(whole, "?") + 1))
    first = F.get(F.filter(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1) == name), F.lit(0))
    return F.coalesce(F.substr(first, F.lit(len(name) + 2)), F.lit(""))


def _first_event(time: Column, url: Column) -> Column:
    """The earliest event's time and URL; events without a time or URL begin a session only if no other does."""
    return F.min(F.struct(time.isNull().alias("timeless"), time, url.isNull().alias("blank"), url))


def web_campaign_attribution(events: DataFrame) -> DataFrame:
    """Sessions and their conversions by the campaign tags of the URL on which each session began."""
    time, url = F.col("event_timestamp"), F.col("page_location")
    known = events.where(F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull())
    landing = _first_event(time, url)
    sessions = known.groupBy(keys.property_id("account_id").alias("account_id"), "user_pseudo_id", "session_id").agg(
        landing["page_location"].alias("url"), F.count_if(F.col("event_name").isin(*WEB_CONVERSION_EVENTS)).alias("conversions"))
    tags = [url_parameter(F.col("url"), tag).alias(tag) for tag in ("utm_source", "utm_medium", "utm_campaign")]
    return sessions.groupBy("account_id", *tags).agg(F.count("*").alias("sessions"), F.sum("conversions").alias("conversions"))


def web_sessions(events: DataFrame) -> DataFrame:
    """One row per session: when and where it began and ended, and what happened in it.

    A session is one property, user and session number over all days and shards.  Every column is
    a running minimum, maximum or count, so events are combined before they are shuffled.
    """
    time, url, name = F.col("event_timestamp"), F.col("page_location"), F.col("event_name")
    known = events.where(F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull())
    return known.groupBy(keys.property_id("account_id").alias("account_id"), "user_pseudo_id", "session_id").agg(
        F.timestamp_micros(F.min(time)).alias("started_at"), F.timestamp_micros(F.max(time)).alias("ended_at"),
        _first_event(time, url)["page_location"].alias("landing_page"), F.max(F.struct(time, url))["page_location"].alias("exit_page"),
        F.count("*").alias("events"), F.count_if(name == WEB_PAGE_VIEW_EVENT).alias("page_views"),
        F.count_if(name.isin(*WEB_CONVERSION_EVENTS)).alias("conversions"),
        F.coalesce(F.sum("engagement_time_msec"), F.lit(0)).alias("engagement_msec"))


def _row_digest(columns: list[str]) -> Column:
    """128 bits of the SHA-256 of a row.  Each text follows its length, so neither nulls nor neighbours are mixed up."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.left(F.sha2(F.concat(*parts), 256), F.lit(32)))


def web_data_quality(events: DataFrame) -> DataFrame:
    """Per property and event day: rows, exact duplicates, late arrivals, missing ids.

    Copies are rare, so a task holds nearly one group per event.  A group therefore keeps a digest
    of all columns instead of the row, and its three flags as bits of one number.
    """
    flags = {"late_rows": F.col("shard") > F.col("event_date"), "no_user_rows": F.col("user_pseudo_id").isNull(),
             "no_session_rows": F.col("session_id").isNull()}
    bits = {name: 1 << i for i, name in enumerate(flags)}
    marks = sum((F.when(flag, bits[name]).otherwise(0) for name, flag in flags.items()), F.lit(0))
    copies = _prop_day(events.withColumns({"digest": _row_digest(events.columns), "marks": marks})).groupBy(
        F.col("property_id").alias("account_id"), F.col("day").alias("event_date"), "marks", "digest").agg(
        F.count("*").alias("n"))
    return copies.groupBy("account_id", "event_date").agg(
        F.sum("n").alias("rows"), (F.sum("n") - F.count("*")).alias("duplicate_rows"),
        *[F.sum(F.when(F.col("marks").bitwiseAND(bit) > 0, F.col("n")).otherwise(0)).alias(name)
          for name, bit in bits.items()])


def approx_daily_users(events: DataFrame, lg_k: int = USERS_LG_K) -> DataFrame:
    """Approximate distinct users per property and event day (mergeable HLL sketches,
    combined map-side, so a hot property never meets in one task)."""
    e = _prop_day(events)
    return e.groupBy(F.col("property_id").alias("account_id"), F.col("day").alias("event_date")) \
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_pseudo_id"), lg_k)).cast("bigint").alias("users"))


def approx_property_reach(events: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    """Approximate distinct users per property for the whole period and per month.

    One scan builds a mergeable sketch per (property, month); the whole-period figure
    is the union of the month sketches, so users active in several months count once.
    """
    e = _prop_day(events).withColumn("period", F.date_format("day", "yyyy-MM"))
    months = e.groupBy(F.col("property_id").alias("account_id"), "period").agg(
        F.hll_sketch_agg(F.col("user_pseudo_id"), lg_k).alias("sk"))
    per_month = months.where(F.col("period").isNotNull()).select(
        "account_id", "period", F.hll_sketch_estimate("sk").alias("users"))
    overall = months.groupBy("account_id").agg(F.hll_union_agg("sk").alias("sk")).select(
        "account_id", F.lit("all").alias("period"), F.hll_sketch_estimate("sk").alias("users"))
    return per_month.unionByName(overall).select("account_id", "period", F.col("users").cast("bigint"))


def resolve_property_targets(events: DataFrame, properties: DataFrame) -> DataFrame:
    """Every property of the export with its registered client, project and dataset."""
    seen = events.select(keys.property_id("account_id").alias("account_id")).distinct()
    reg = (properties.groupBy("account_id")
           .agg(F.min_by(F.struct("client_key", "project", "dataset"), F.col("client_key")).alias("r"))
           .select("account_id", "r.*"))
    j = seen.join(reg, "account_id", "left")
    return j.select("account_id", "client_key", "project", "dataset",
                    F.when(F.col("client_key").isNotNull(), "registry").otherwise("unregistered").alias("resolved"))


# --- independent SQL (DuckDB), used to test the plans above ------------------------------

WEB_EVENT_COUNTS_SQL = """
SELECT regexp_replace(account_id, '^(analytics_|properties/)', '') AS account_id,
       strptime(event_date, '%Y%m%d')::DATE AS event_date, event_name,
       count(*) AS events, count(DISTINCT user_pseudo_id) AS users,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
                           THEN (user_pseudo_id, session_id) END) AS sessions
FROM web_events GROUP BY ALL
"""

WEB_DATA_QUALITY_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM web_events GROUP BY ALL)
SELECT regexp_replace(account_id, '^(analytics_|properties/)', '') AS account_id,
       strptime(event_date, '%Y%m%d')::DATE AS event_date,
       sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS duplicate_rows,
       sum(CASE WHEN shard > event_date THEN n ELSE 0 END)::BIGINT AS late_rows,
       sum(CASE WHEN user_pseudo_id IS NULL THEN n ELSE 0 END)::BIGINT AS no_user_rows,
       sum(CASE WHEN session_id IS NULL THEN n ELSE 0 END)::BIGINT AS no_session_rows
FROM d GROUP BY 1, 2
"""

WEB_SESSIONS_SQL = """
SELECT regexp_replace(account_id, '^(analytics_|properties/)', '') AS account_id, user_pseudo_id, session_id,
       make_timestamp(min(event_timestamp)) AS started_at, make_timestamp(max(event_timestamp)) AS ended_at,
       arg_min(page_location, (event_timestamp, page_location)) AS landing_page,
       arg_max(page_location, (event_timestamp, page_location)) AS exit_page, count(*) AS events,
       count(*) FILTER (event_name = 'page_view') AS page_views,
       count(*) FILTER (event_name IN ('purchase', 'generate_lead', 'sign_up', 'form_submit')) AS conversions,
       coalesce(sum(engagement_time_msec), 0)::BIGINT AS engagement_msec
FROM web_events WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL GROUP BY 1, 2, 3
"""


def _resolve_property_targets_sql() -> str:
    from adtide.sources.registry import LOAD_WEB_PROPERTIES_SQL
    return f"""
WITH props AS ({LOAD_WEB_PROPERTIES_SQL}),
reg AS (SELECT account_id, arg_min(client_key, client_key) AS client_key FROM props GROUP BY 1),
seen AS (SELECT DISTINCT regexp_replace(account_id, '^(analytics_|properties/)', '') AS account_id FROM web_events)
SELECT s.account_id, r.client_key, p.project, p.dataset,
       CASE WHEN r.client_key IS NULL THEN 'unregistered' ELSE 'registry' END AS resolved
FROM seen s LEFT JOIN reg r USING (account_id) LEFT JOIN props p ON p.client_key = r.client_key
"""


RESOLVE_PROPERTY_TARGETS_SQL = _resolve_property_targets_sql()
