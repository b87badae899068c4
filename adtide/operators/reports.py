"""Performance reports per campaign, ad set, campaign group and creative.

Entity rows of a day come from the newest usable pull of the report's level that
covers the day (the same rule as the daily series), so re-pulled days are never
summed twice.  Only facts of those pulls are parsed; they are aggregated per (pull, day, entity)
before they meet the small winners table, and only then summed per entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions import dates, keys, media
from adtide.functions.measures import WIDE
from adtide.operators import daily as D
from adtide.operators import entities as E
from adtide.operators import pulls as P
from adtide.schemas import MONEY
from adtide.sources.tables import Landing

M4 = ["spend", "clicks", "impressions", "conversions"]


def range_winners(L: Landing, platform: str, level: str | None, start: str, end: str) -> DataFrame:
    """Newest usable pull of a level per (account, day), for days in the range."""
    return D.winning_pulls(L, platform, level, (start, end))


def _money(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c)


def _count(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def last_non_empty(c: str, order: Column) -> Column:
    ok = F.col(c).isNotNull() & (F.col(c) != "")
    return F.max_by(F.when(ok, F.col(c)), F.when(ok, order))


# --- social platform ------------------------------------------------------------------

def meta_entity_rows(L: Landing, level: str, start: str, end: str) -> DataFrame:
    """Insight rows of the winning pull of each (account, day) in range, copies removed."""
    winners = range_winners(L, "meta", level, start, end).select(
        "pull_id", "metric_date", "account_id", "pulled_at")
    rows = D.meta_row_measures(D.facts_of(L, "meta", winners)).drop("account_id")
    return rows.join(winners, ["pull_id", "metric_date"])


def _meta_sums(rows: DataFrame, idcol: str) -> DataFrame:
    """Summed measures per (account, entity) over distinct landed rows."""
    deduped = D.dedup_numeric(rows, ["account_id", "metric_date", idcol], list(D.MEASURES))
    return deduped.groupBy("account_id", F.col(idcol).alias("id")).agg(
        *[F.sum(c).alias(c) for c in D.MEASURES])


def meta_campaign_report(L: Landing, start: str, end: str) -> DataFrame:
    r = meta_entity_rows(L, "campaign", start, end).where(F.col("campaign_id").isNotNull())
    order = F.struct("pulled_at", "pull_id", "page_no", "pos")
    names = (r.groupBy("account_id", F.col("campaign_id").alias("id"))
             .agg(last_non_empty("campaign_name", order).alias("name")))
    out = _meta_sums(r, "campaign_id").join(names, ["account_id", "id"])
    return out.select(
        "account_id", "id", F.lit("campaign").alias("entity_level"),
        keys.null_to_blank("name").alias("name"), F.lit("").alias("status"),
        _money("spend"), _count("clicks"), _count("impressions"), _money("conversions"),
        _money("conversion_value")).orderBy(F.col("spend").desc(), "id", "account_id")


def meta_adset_report(L: Landing, start: str, end: str, campaign_id: str | None = None) -> DataFrame:
    r = meta_entity_rows(L, "adset", start, end).where(F.col("adset_id").isNotNull())
    order = F.struct("pulled_at", "pull_id", "page_no", "pos")
    names = (r.groupBy("account_id", F.col("adset_id").alias("id"))
             .agg(last_non_empty("adset_name", order).alias("name"),
                  F.max_by(F.struct("campaign_id", "campaign_name"), order).alias("parent")))
    out = _meta_sums(r, "adset_id").join(names, ["account_id", "id"])
    out = out.select(
        "account_id", "id", F.lit("adset").alias("entity_level"),
        keys.null_to_blank("name").alias("name"), F.lit("").alias("status"),
        keys.null_to_blank("parent.campaign_id").alias("campaign_id"),
        keys.null_to_blank("parent.campaign_name").alias("campaign_name"),
        _money("spend"), _count("clicks"), _count("impressions"), _money("conversions"),
        _money("conversion_value"))
    if campaign_id is not None and campaign_id.strip():
        out = out.where(F.col("campaign_id") == campaign_id.strip())
    return out.orderBy(F.col("spend").desc(), "account_id", "id")


# --- B2B platform -------------------------------------------------------------------------

def linkedin_entity_rows(L: Landing, level: str, urn_type: str, start: str, end: str) -> DataFrame:
    """Per (account, entity): summed measures of the winning pulls' elements in range."""
    days = linkedin_entity_days(L, level, urn_type, (start, end))
    return days.groupBy("account_id", "id").agg(*[F.sum(c).alias(c) for c in D.MEASURES])


def linkedin_entity_days(L: Landing, level: str, urn_type: str, window: tuple[str, str] | None = None, **limits) -> DataFrame:
    """Per (account, entity, day): summed measures of the winning pull's elements.

    An element counts in full for every pivot URN of exactly the wanted type with a
    non-empty id.  Conversions count only from pulls that were granted them.  ``limits`` as in ``usable_pulls``.
    """
    winners = D.winning_pulls(L, "linkedin", level, window, **limits)
    el = D.linkedin_element_measures(D.facts_of(L, "linkedin", winners), dedup=False)
    wanted = F.filter("pivots", lambda u: (media.urn_type(u) == urn_type)
                      & (F.substring_index(u, ":", -1) != ""))
    per_urn = el.select("pull_id", "page_no", "pos", "metric_date", *D.MEASURES,
                        F.posexplode(wanted).alias("k", "urn"))
    # Copies of an element are removed on (row key, pivot position): narrow, hash-aggregated.
    deduped = D.dedup_numeric(per_urn.withColumn("id", F.substring_index("urn", ":", -1)),
                              ["k", "id"], ["metric_date", *D.MEASURES])
    per_pull = (deduped.where(F.col("metric_date").isNotNull()).groupBy("pull_id", "metric_date", "id")
                .agg(*[F.sum(c).alias(c) for c in D.MEASURES]))
    j = per_pull.join(winners, ["pull_id", "metric_date"])
    ok = F.coalesce(F.col("conversions_ok"), F.lit(False))
    return j.withColumn("conversions", F.when(ok, F.col("conversions")).otherwise(F.lit(0).cast(WIDE))) \
            .withColumn("conversion_value", F.when(ok, F.col("conversion_value")).otherwise(F.lit(0).cast(WIDE)))


def _m4() -> list[Column]:
    return [_money("spend"), _count("clicks"), _count("impressions"), _money("conversions")]


def linkedin_campaign_report(L: Landing, start: str, end: str) -> DataFrame:
    rows = linkedin_entity_rows(L, "campaign", "sponsoredCampaign", start, end)
    ctx = E.campaign_context(L.listings).withColumnRenamed("campaign_id", "id")
    j = rows.join(ctx, "id", "left")
    b = keys.null_to_blank
    return j.select("account_id", "id", F.lit("campaign").alias("entity_level"),
                    b("campaign_name").alias("name"), b("campaign_status").alias("status"),
                    b("campaign_group_id").alias("campaign_group_id"),
                    b("campaign_group_name").alias("campaign_group_name"),
                    *_m4()).orderBy("id", "account_id")


def rollup_campaigns_to_groups(campaign_rows: DataFrame) -> DataFrame:
    """Campaign rows regrouped by parent group; a campaign without one is its own group."""
    own = F.coalesce(F.col("campaign_group_id"), F.lit("")) == ""
    gid = F.when(own, F.col("id")).otherwise(F.col("campaign_group_id"))
    return (campaign_rows.groupBy("account_id", gid.alias("id"))
            .agg(F.count("*").alias("campaigns"), *[F.sum(c).alias(c) for c in M4],
                 F.max(F.when(own, F.struct("name", "status"))).alias("own")))


def linkedin_group_report(L: Landing, start: str, end: str) -> DataFrame:
    native = linkedin_entity_rows(L, "campaign_group", "sponsoredCampaignGroup", start, end)
    native_accounts = range_winners(L, "linkedin", "campaign_group", start, end) \
        .select("account_id").distinct()
    rolled = (rollup_campaigns_to_groups(linkedin_campaign_report(L, start, end))
              .join(native_accounts, "account_id", "left_anti"))
    groups = E.linkedin_group_meta(L.listings).select(
        F.col("group_id").alias("id"), "group_name", "group_status")
    both = (native.select("account_id", "id", *M4, F.lit(None).alias("own"))
            .unionByName(rolled.select("account_id", "id", *M4, "own")))
    j = both.join(groups, "id", "left")
    name = F.coalesce(F.col("group_name"), F.col("own.name"), F.lit(""))
    status = F.coalesce(F.col("group_status"), F.col("own.status"), F.lit(""))
    return j.select("account_id", "id", F.lit("campaign_group").alias("entity_level"),
                    name.alias("name"), status.alias("status"), *_m4()).orderBy("id", "account_id")


def linkedin_creative_report(L: Landing, start: str, end: str, campaign_id: str | None = None) -> DataFrame:
    rows = linkedin_entity_rows(L, "creative", "sponsoredCreative", start, end)
    cr = E.creative_names(L.linkedin_creatives).withColumnRenamed("creative_id", "id")
    ctx = E.campaign_context(L.listings)
    j = rows.join(cr, "id", "left").join(ctx, "campaign_id", "left")
    b = keys.null_to_blank
    out = j.select("account_id", "id", F.lit("creative").alias("entity_level"),
                   b("name").alias("name"), b("status").alias("status"),
                   b("campaign_id").alias("campaign_id"), b("campaign_name").alias("campaign_name"),
                   b("campaign_group_id").alias("campaign_group_id"),
                   b("campaign_group_name").alias("campaign_group_name"), *_m4())
    if campaign_id is not None and campaign_id.strip():
        out = out.where(F.col("campaign_id") == campaign_id.strip())
    return out.orderBy("id", "account_id")


# --- totals -------------------------------------------------------------------------------

def _range_daily_totals(L: Landing, platform: str, start: str, end: str) -> DataFrame:
    d = D.platform_daily(L, platform, window=(start, end))
    return d.groupBy("account_id").agg(*[F.sum(c).alias(c) for c in D.MEASURES])


def _platform_accounts(L: Landing, platform: str) -> DataFrame:
    """Accounts with at least one usable pull of the platform (any level)."""
    return D.platform_usable(L, platform, level=None).select("account_id").distinct()


#: The URN type that the elements of a pull level are listed by.
LINKEDIN_LEVELS = {"campaign_group": "sponsoredCampaignGroup", "campaign": "sponsoredCampaign", "creative": "sponsoredCreative"}


def level_winners(L: Landing, platform: str, window: tuple[str, str]) -> DataFrame:
    """Newest usable pull per level, account and day in the window (inclusive)."""
    days = D.platform_usable(L, platform, None, window=window).select(
        "level", "account_id", "pull_id", "pulled_at", "conversions_ok",
        F.explode(dates.window_days(F.col("range_start"), F.col("range_end"))).alias("metric_date"))
    newest = (days.where(F.col("metric_date").between(*[F.to_date(F.lit(d)) for d in window]))
              .groupBy("level", "account_id", "metric_date")
              .agg(F.max_by(F.struct("pull_id", "conversions_ok"), P.newest_key()).alias("w"))
              .select("level", "account_id", "metric_date", "w.*"))
    return D.written_once(L, newest, "deciding_pulls")


def _meta_level_sums(L: Landing, winners: DataFrame) -> DataFrame:
    rows = D.meta_row_measures(D.facts_of(L, "meta", winners)).drop("account_id").join(winners, ["pull_id", "metric_date"])
    level = F.col("level")
    rows = rows.withColumn("id", F.when(level == "account", "").when(level == "campaign", F.col("campaign_id")).when(level == "adset", F.col("adset_id")))
    single = D.dedup_numeric(rows.where(F.col("id").isNotNull()), ["level", "account_id", "metric_date", "id"], D.MEASURES)
    # An account's day is decided by its last row; the rows of a campaign or ad set add up.
    days = single.groupBy("level", "account_id", "metric_date", "id").agg(
        *[F.when(level == "account", F.max_by(c, D.row_order())).otherwise(F.sum(c)).alias(c) for c in D.MEASURES])
    return days.groupBy("level", "account_id", "id").agg(*[F.sum(c).alias(c) for c in D.MEASURES])


def _linkedin_level_sums(L: Landing, winners: DataFrame) -> DataFrame:
    elements = D.linkedin_element_measures(D.facts_of(L, "linkedin", winners), dedup=False)
    listed = F.filter("pivots", lambda u: media.urn_type(u).isin(*LINKEDIN_LEVELS.values()) & (F.substring_index(u, ":", -1) != ""))
    # Each element counts once for its account, at place 0, and for every listed entity.
    every = F.concat(F.array(F.lit("")), F.coalesce(listed, F.array().cast("array<string>")))
    per_urn = elements.select("pull_id", "page_no", "pos", "metric_date", *D.MEASURES, F.posexplode(every).alias("k", "urn"))
    kind = F.lit("account")
    for level, urn_type in LINKEDIN_LEVELS.items():
        kind = F.when(media.urn_type("urn") == urn_type, level).otherwise(kind)
    named = per_urn.withColumn("level", F.when(F.col("k") == 0, "account").otherwise(kind)).withColumn("id", F.substring_index("urn", ":", -1))
    single = D.dedup_numeric(named, ["k", "level", "id"], ["metric_date", *D.MEASURES])
    days = (single.where(F.col("metric_date").isNotNull()).groupBy("pull_id", "metric_date", "level", "id")
            .agg(*[F.sum(c).alias(c) for c in D.MEASURES]))
    granted = F.coalesce(F.col("conversions_ok"), F.lit(False))
    days = days.join(winners, ["pull_id", "metric_date", "level"])
    return days.groupBy("level", "account_id", "id").agg(
        *[F.sum(c).alias(c) for c in D.MEASURES[:3]],
        *[F.sum(F.when(granted, F.col(c)).otherwise(F.lit(0).cast(WIDE))).alias(c) for c in D.MEASURES[3:]])


def level_sums(L: Landing, platform: str, winners: DataFrame) -> DataFrame:
    """Sums of every account (level ``account``, blank id) and listed entity, from one scan of the platform's facts."""
    return D.written_once(L, {"meta": _meta_level_sums, "linkedin": _linkedin_level_sums}[platform](L, winners), "level_sums")


def _group_counts(L: Landing, sums: DataFrame, winners: DataFrame) -> DataFrame:
    """Campaign groups that the group report lists per account: its own, or those of its campaigns if none was pulled."""
    native = winners.where("level = 'campaign_group'").select("account_id").distinct()
    parents = E.linkedin_campaign_meta(L.listings).select(F.col("campaign_id").alias("id"), F.nullif("campaign_group_id", F.lit("")).alias("parent"))
    rolled = sums.where("level = 'campaign'").join(native, "account_id", "left_anti").join(parents, "id", "left").select(
        "account_id", F.coalesce("parent", "id").alias("id")).distinct()
    own = sums.where("level = 'campaign_group'").select("account_id", "id")
    return own.unionByName(rolled).groupBy("account_id").agg(F.count("*").alias("entities"))


#: Each report's platform and level, and whether its totals are those of the account or of the listed rows.
REPORTS = {"meta_campaign": ("meta", "campaign", "account"), "meta_adset": ("meta", "adset", "listed"),
           "linkedin_campaign": ("linkedin", "campaign", "account"), "linkedin_group": ("linkedin", "campaign_group", "account"),
           "linkedin_creative": ("linkedin", "creative", "listed")}


def report_totals(L: Landing, start: str, end: str) -> DataFrame:
    """The totals block of each report per account with a usable pull of its platform.

    All reports of a platform share one aggregate of its facts.
    """
    winners = {p: level_winners(L, p, (start, end)) for p in ("meta", "linkedin")}
    sums = {p: level_sums(L, p, w) for p, w in winners.items()}
    accounts = {p: _platform_accounts(L, p) for p in winners}
    out = None
    for name, (platform, level, kind) in REPORTS.items():
        listed = sums[platform].where(F.col("level") == level)
        counts = (_group_counts(L, sums[platform], winners[platform]) if level == "campaign_group"
                  else listed.groupBy("account_id").agg(F.count("*").alias("entities")))
        measured = sums[platform].where("level = 'account'") if kind == "account" else listed
        totals = measured.groupBy("account_id").agg(*[F.sum(c).alias(c) for c in D.MEASURES])
        value = _money("conversion_value") if name != "linkedin_creative" else F.lit(None).cast(MONEY).alias("conversion_value")
        t = accounts[platform].join(counts, "account_id", "left").join(totals, "account_id", "left").select(
            F.lit(name).alias("report"), "account_id", _count("entities"), *_m4(), value)
        out = t if out is None else out.unionByName(t)
    return out


def reconcile_report_totals(L: Landing, start: str, end: str) -> DataFrame:
    """Account-level totals against the sum of campaign rows, per platform account."""
    out = None
    for platform in ("meta", "linkedin"):
        sums = level_sums(L, platform, level_winners(L, platform, (start, end)))
        at = lambda level, c: F.sum(F.when(F.col("level") == level, F.col(c)))
        both = sums.groupBy("account_id").agg(*[at(level, c).alias(f"{level}_{c}") for level in ("account", "campaign") for c in ("spend", "clicks")])
        j = _platform_accounts(L, platform).join(both, "account_id", "left")
        t = j.select(F.lit(platform).alias("platform"), "account_id", _money("account_spend"), _money("campaign_spend"),
                     _count("account_clicks"), _count("campaign_clicks"))
        t = t.select("platform", "account_id", "account_spend", "campaign_spend",
                     (F.col("account_spend") - F.col("campaign_spend")).cast(MONEY).alias("gap"), "account_clicks", "campaign_clicks")
        out = t if out is None else out.unionByName(t)
    return out


# --- search platform ----------------------------------------------------------------------

def google_account_summary(L: Landing, start: str, end: str) -> DataFrame:
    """Per search-platform account: summed delivery over the range, spend, CTR and name."""
    idx = P.pull_index(L.pulls).where(F.col("source") == "google")
    accounts = idx.select("account_id").distinct()
    d = _range_daily_totals(L, "google", start, end)
    usable = D.platform_usable(L, "google").select("pull_id", "account_id", "pulled_at")
    # Copies of a row can't change which name is the last.
    rows = L.google_rows.select("pull_id", "page_no", "pos", "customer.descriptive_name")
    order = F.struct("pulled_at", "pull_id", "page_no", "pos")
    names = (rows.join(usable, "pull_id").groupBy("account_id")
             .agg(last_non_empty("descriptive_name", order).alias("name")))
    j = accounts.join(d, "account_id", "left").join(names, "account_id", "left")
    spend = F.coalesce(F.col("spend"), F.lit(0)).cast(MONEY)
    clicks = F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint")
    impressions = F.coalesce(F.col("impressions"), F.lit(0)).cast("bigint")
    return j.select(
        "account_id", "name", impressions.alias("impressions"), clicks.alias("clicks"),
        F.coalesce(F.col("conversions"), F.lit(0)).cast(MONEY).alias("conversions"),
        (spend * F.lit(1_000_000)).cast("bigint").alias("cost_micros"), spend.alias("spend"),
        F.when(impressions == 0, F.lit(0.0))
         .otherwise(clicks.cast("double") / impressions.cast("double")).alias("ctr"))


def google_summary_all(L: Landing, start: str, end: str) -> DataFrame:
    """One summary over all search-platform accounts; totals over those that succeeded."""
    summary = google_account_summary(L, start, end)
    usable = D.platform_usable(L, "google")
    covering = (usable.where((F.col("range_start") <= F.to_date(F.lit(end)))
                             & (F.col("range_end") >= F.to_date(F.lit(start)))
                             & (F.col("range_start") <= F.col("range_end")))
                .select("account_id").distinct().withColumn("ok", F.lit(True)))
    j = summary.join(covering, "account_id", "left")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    agg = j.agg(
        F.count("*").alias("accounts"), F.count_if(ok).alias("succeeded"),
        F.count_if(~ok).alias("failed"),
        F.sum(F.when(ok, F.col("impressions"))).alias("impressions"),
        F.sum(F.when(ok, F.col("clicks"))).alias("clicks"),
        F.sum(F.when(ok, F.col("conversions"))).alias("conversions"),
        F.sum(F.when(ok, F.col("spend"))).alias("spend"))
    imp = F.coalesce(F.col("impressions"), F.lit(0)).cast("bigint")
    clk = F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint")
    return agg.select(
        F.col("accounts").cast("bigint"), F.col("succeeded").cast("bigint"),
        F.col("failed").cast("bigint"), imp.alias("impressions"), clk.alias("clicks"),
        F.coalesce(F.col("conversions"), F.lit(0)).cast(MONEY).alias("conversions"),
        F.coalesce(F.col("spend"), F.lit(0)).cast(MONEY).alias("spend"),
        F.when(imp == 0, F.lit(0.0)).otherwise(clk.cast("double") / imp.cast("double")).alias("ctr"))


# --- independent SQL (DuckDB), used to test the plans above --------------------------------

def _newest_ok_body_sql(name: str, endpoint: str) -> str:
    return f"""
{name} AS (
  SELECT id, body FROM (
    SELECT string_split(regexp_replace(ref, '^\\s+|\\s+$', '', 'g'), ':')[-1] AS id, body,
           row_number() OVER (PARTITION BY string_split(regexp_replace(ref, '^\\s+|\\s+$', '', 'g'), ':')[-1]
                              ORDER BY fetched_at DESC, pull_id DESC) AS rn
    FROM listings
    WHERE lower(regexp_replace(source, '^\\s+|\\s+$', '', 'g')) = 'linkedin' AND endpoint = '{endpoint}'
      AND status = 'ok' AND ref IS NOT NULL AND body IS NOT NULL) WHERE rn = 1)"""


LINKEDIN_CAMPAIGN_REPORT_SQL = f"""
WITH {D._PULL_INDEX_SQL},
usable AS (
  SELECT pull_id, string_split(trim(account_raw), ':')[-1] AS account_id, range_start, range_end,
         pulled_at, conversions_ok
  FROM pcan WHERE source = 'linkedin' AND level = 'campaign' AND status = 'ok'),
{D._WINNERS_SQL},
{D._LI_TYPED_SQL},
ent AS (
  SELECT w.account_id, string_split(u, ':')[-1] AS id, t.spend, t.clicks, t.impressions,
         CASE WHEN w.conversions_ok THEN t.conversions ELSE 0 END AS conversions
  FROM winners w JOIN typed t ON t.pull_id = w.pull_id AND t.metric_date = w.metric_date,
       unnest(t.pivots) AS p(u)
  WHERE w.metric_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
    AND regexp_extract(u, '^urn:li:(.*):[^:]*$', 1) = 'sponsoredCampaign'
    AND string_split(u, ':')[-1] <> ''),
{_newest_ok_body_sql("camp", "adCampaigns")},
{_newest_ok_body_sql("grp", "adCampaignGroups")},
meta AS (
  SELECT id, json_extract_string(body, '$.name') AS name, json_extract_string(body, '$.status') AS status,
         string_split(coalesce(nullif(json_extract_string(body, '$.campaignGroup'), ''),
                               nullif(json_extract_string(body, '$.associatedCampaignGroup'), ''),
                               nullif(json_extract_string(body, '$.campaignGroupUrn'), '')), ':')[-1] AS gid
  FROM camp)
SELECT e.account_id, e.id, 'campaign' AS entity_level, coalesce(m.name, '') AS name,
       coalesce(m.status, '') AS status, coalesce(m.gid, '') AS campaign_group_id,
       coalesce(json_extract_string(g.body, '$.name'), '') AS campaign_group_name,
       sum(e.spend)::DECIMAL(18,6) AS spend, sum(e.clicks)::BIGINT AS clicks,
       sum(e.impressions)::BIGINT AS impressions, sum(e.conversions)::DECIMAL(18,6) AS conversions
FROM ent e LEFT JOIN meta m ON m.id = e.id LEFT JOIN grp g ON g.id = m.gid
GROUP BY e.account_id, e.id, m.name, m.status, m.gid, g.body
"""

META_CAMPAIGN_REPORT_SQL = f"""
WITH {D._PULL_INDEX_SQL},
bad AS (
  SELECT DISTINCT pull_id FROM meta_insights
  WHERE (spend IS NOT NULL AND TRY_CAST(spend AS DECIMAL(38,6)) IS NULL)
     OR (clicks IS NOT NULL AND TRY_CAST(clicks AS DECIMAL(38,6)) IS NULL)
     OR (impressions IS NOT NULL AND TRY_CAST(impressions AS DECIMAL(38,6)) IS NULL)),
usable AS (
  SELECT pull_id, string_split(regexp_replace(trim(account_raw), '^act_', '', 'i'), ':')[-1] AS account_id,
         range_start, range_end, pulled_at, conversions_ok
  FROM pcan WHERE source = 'meta' AND level = 'campaign' AND status = 'ok'
    AND pull_id NOT IN (SELECT pull_id FROM bad)),
{D._WINNERS_SQL},
{D._META_SCORED_SQL},
rows AS (
  SELECT w.account_id, w.pulled_at, s.*
  FROM winners w JOIN (SELECT DISTINCT ON (pull_id, page_no, pos) * FROM scored) s
    ON s.pull_id = w.pull_id AND s.metric_date = w.metric_date
  WHERE w.metric_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' AND s.campaign_id IS NOT NULL),
names AS (
  SELECT account_id, campaign_id,
         arg_max(campaign_name, (pulled_at, pull_id, page_no, pos)) FILTER (WHERE campaign_name <> '') AS name
  FROM rows GROUP BY ALL)
SELECT r.account_id, r.campaign_id AS id, 'campaign' AS entity_level, coalesce(any_value(n.name), '') AS name,
       '' AS status, sum(spend)::DECIMAL(18,6) AS spend, sum(clicks)::BIGINT AS clicks,
       sum(impressions)::BIGINT AS impressions, sum(conversions)::DECIMAL(18,6) AS conversions,
       sum(conversion_value)::DECIMAL(18,6) AS conversion_value
FROM rows r LEFT JOIN names n ON n.account_id = r.account_id AND n.campaign_id = r.campaign_id
GROUP BY r.account_id, r.campaign_id
"""

GOOGLE_ACCOUNT_SUMMARY_SQL = f"""
WITH daily AS ({D.SYNC_GOOGLE_DAILY_SQL}),
{D._PULL_INDEX_SQL},
accounts AS (SELECT DISTINCT regexp_replace(account_raw, '[-\\s]', '', 'g') AS account_id FROM pcan WHERE source = 'google'),
usable AS (
  SELECT pull_id, regexp_replace(account_raw, '[-\\s]', '', 'g') AS account_id, pulled_at
  FROM pcan WHERE source = 'google' AND status = 'ok'),
names AS (
  SELECT u.account_id, arg_max(r.customer.descriptive_name, (u.pulled_at, r.pull_id, r.page_no, r.pos))
           FILTER (WHERE r.customer.descriptive_name <> '') AS name
  FROM google_rows r JOIN usable u ON u.pull_id = r.pull_id GROUP BY 1),
sums AS (
  SELECT account_id, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(conversions) AS conversions,
         sum(spend) AS spend
  FROM daily WHERE metric_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY 1)
SELECT a.account_id, n.name, coalesce(s.impressions, 0)::BIGINT AS impressions,
       coalesce(s.clicks, 0)::BIGINT AS clicks, coalesce(s.conversions, 0)::DECIMAL(18,6) AS conversions,
       (coalesce(s.spend, 0) * 1000000)::BIGINT AS cost_micros, coalesce(s.spend, 0)::DECIMAL(18,6) AS spend,
       CASE WHEN coalesce(s.impressions, 0) = 0 THEN 0.0
            ELSE s.clicks::DOUBLE / s.impressions::DOUBLE END AS ctr
FROM accounts a LEFT JOIN sums s USING (account_id) LEFT JOIN names n USING (account_id)
"""


def _li_entity_sum_sql(level: str, urn_type: str, start: str = "2025-10-01", end: str = "2025-12-31") -> str:
    """DuckDB SQL: per (account, entity) sums of the winning pulls' elements in a range."""
    return f"""
WITH {D._PULL_INDEX_SQL},
usable AS (
  SELECT pull_id, string_split(trim(account_raw), ':')[-1] AS account_id, range_start, range_end,
         pulled_at, conversions_ok
  FROM pcan WHERE source = 'linkedin' AND level = '{level}' AND status = 'ok'),
{D._WINNERS_SQL},
{D._LI_TYPED_SQL}
SELECT w.account_id, string_split(u, ':')[-1] AS id, sum(t.spend) AS spend, sum(t.clicks) AS clicks,
       sum(t.impressions) AS impressions,
       sum(CASE WHEN w.conversions_ok THEN t.conversions ELSE 0 END) AS conversions
FROM winners w JOIN typed t ON t.pull_id = w.pull_id AND t.metric_date = w.metric_date, unnest(t.pivots) AS p(u)
WHERE w.metric_date BETWEEN DATE '{start}' AND DATE '{end}'
  AND regexp_extract(u, '^urn:li:(.*):[^:]*$', 1) = '{urn_type}' AND string_split(u, ':')[-1] <> ''
GROUP BY 1, 2"""


LINKEDIN_GROUP_REPORT_SQL = f"""
WITH native AS ({_li_entity_sum_sql("campaign_group", "sponsoredCampaignGroup")}),
native_accounts AS (
  WITH {D._PULL_INDEX_SQL},
  usable AS (
    SELECT pull_id, string_split(trim(account_raw), ':')[-1] AS account_id, range_start, range_end,
           pulled_at, conversions_ok
    FROM pcan WHERE source = 'linkedin' AND level = 'campaign_group' AND status = 'ok'),
  {D._WINNERS_SQL}
  SELECT DISTINCT account_id FROM winners WHERE metric_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'),
campaigns AS ({LINKEDIN_CAMPAIGN_REPORT_SQL}),
rolled AS (
  SELECT account_id, CASE WHEN campaign_group_id = '' THEN id ELSE campaign_group_id END AS id,
         sum(spend) AS spend, sum(clicks) AS clicks, sum(impressions) AS impressions, sum(conversions) AS conversions,
         max(CASE WHEN campaign_group_id = '' THEN name END) AS own_name,
         max(CASE WHEN campaign_group_id = '' THEN status END) AS own_status
  FROM campaigns WHERE account_id NOT IN (SELECT account_id FROM native_accounts) GROUP BY 1, 2),
both_rows AS (
  SELECT account_id, id, spend, clicks, impressions, conversions, NULL AS own_name, NULL AS own_status FROM native
  UNION ALL SELECT * FROM rolled),
{_newest_ok_body_sql("grp", "adCampaignGroups").lstrip()}
SELECT b.account_id, b.id, 'campaign_group' AS entity_level,
       coalesce(json_extract_string(g.body, '$.name'), b.own_name, '') AS name,
       coalesce(json_extract_string(g.body, '$.status'), b.own_status, '') AS status,
       b.spend::DECIMAL(18,6) AS spend, b.clicks::BIGINT AS clicks, b.impressions::BIGINT AS impressions,
       b.conversions::DECIMAL(18,6) AS conversions
FROM both_rows b LEFT JOIN grp g ON g.id = b.id
"""


LINKEDIN_CREATIVE_REPORT_SQL = f"""
WITH ent AS ({_li_entity_sum_sql("creative", "sponsoredCreative")}),
cr AS (
  SELECT * FROM (
    SELECT string_split(trim(id), ':')[-1] AS cid, name, intendedStatus, status, campaign,
           row_number() OVER (PARTITION BY string_split(trim(id), ':')[-1] ORDER BY pull_id DESC) AS rn
    FROM linkedin_creatives WHERE id IS NOT NULL) WHERE rn = 1),
{_newest_ok_body_sql("camp", "adCampaigns").lstrip()},
{_newest_ok_body_sql("grp", "adCampaignGroups").lstrip()},
cmeta AS (
  SELECT id, json_extract_string(body, '$.name') AS name,
         string_split(coalesce(nullif(json_extract_string(body, '$.campaignGroup'), ''),
                               nullif(json_extract_string(body, '$.associatedCampaignGroup'), ''),
                               nullif(json_extract_string(body, '$.campaignGroupUrn'), '')), ':')[-1] AS gid
  FROM camp)
SELECT e.account_id, e.id, 'creative' AS entity_level,
       coalesce(nullif(cr.name, ''), nullif(cr.intendedStatus, ''), '') AS name,
       coalesce(nullif(cr.intendedStatus, ''), nullif(cr.status, ''), '') AS status,
       coalesce(string_split(trim(cr.campaign), ':')[-1], '') AS campaign_id,
       coalesce(cm.name, '') AS campaign_name, coalesce(cm.gid, '') AS campaign_group_id,
       coalesce(json_extract_string(g.body, '$.name'), '') AS campaign_group_name,
       e.spend::DECIMAL(18,6) AS spend, e.clicks::BIGINT AS clicks, e.impressions::BIGINT AS impressions,
       e.conversions::DECIMAL(18,6) AS conversions
FROM ent e LEFT JOIN cr ON cr.cid = e.id
LEFT JOIN cmeta cm ON cm.id = string_split(trim(cr.campaign), ':')[-1]
LEFT JOIN grp g ON g.id = cm.gid
"""

META_ADSET_REPORT_SQL = META_CAMPAIGN_REPORT_SQL.split("rows AS (")[0] + """rows AS (
  SELECT w.account_id, w.pulled_at, s.*
  FROM winners w JOIN (SELECT DISTINCT ON (pull_id, page_no, pos) * FROM scored) s
    ON s.pull_id = w.pull_id AND s.metric_date = w.metric_date
  WHERE w.metric_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' AND s.adset_id IS NOT NULL),
names AS (
  SELECT account_id, adset_id,
         arg_max(adset_name, (pulled_at, pull_id, page_no, pos)) FILTER (WHERE adset_name <> '') AS name,
         arg_max_null(campaign_id, (pulled_at, pull_id, page_no, pos)) AS campaign_id,
         arg_max_null(campaign_name, (pulled_at, pull_id, page_no, pos)) AS campaign_name
  FROM rows GROUP BY ALL)
SELECT r.account_id, r.adset_id AS id, 'adset' AS entity_level, coalesce(any_value(n.name), '') AS name,
       '' AS status, coalesce(any_value(n.campaign_id), '') AS campaign_id,
       coalesce(any_value(n.campaign_name), '') AS campaign_name,
       sum(spend)::DECIMAL(18,6) AS spend, sum(clicks)::BIGINT AS clicks,
       sum(impressions)::BIGINT AS impressions, sum(conversions)::DECIMAL(18,6) AS conversions,
       sum(conversion_value)::DECIMAL(18,6) AS conversion_value
FROM rows r LEFT JOIN names n ON n.account_id = r.account_id AND n.adset_id = r.adset_id
GROUP BY r.account_id, r.adset_id
"""
META_ADSET_REPORT_SQL = META_ADSET_REPORT_SQL.replace("level = 'campaign' AND", "level = 'adset' AND")


def _report_totals_sql() -> str:
    return f"""
WITH {D._PULL_INDEX_SQL},
bad AS (
  SELECT DISTINCT pull_id FROM meta_insights
  WHERE (spend IS NOT NULL AND TRY_CAST(spend AS DECIMAL(38,6)) IS NULL)
     OR (clicks IS NOT NULL AND TRY_CAST(clicks AS DECIMAL(38,6)) IS NULL)
     OR (impressions IS NOT NULL AND TRY_CAST(impressions AS DECIMAL(38,6)) IS NULL)),
acc AS (
  SELECT DISTINCT 'meta' AS platform,
         string_split(regexp_replace(trim(account_raw), '^act_', '', 'i'), ':')[-1] AS account_id
  FROM pcan WHERE source = 'meta' AND status = 'ok' AND pull_id NOT IN (SELECT pull_id FROM bad)
  UNION SELECT DISTINCT 'linkedin', string_split(trim(account_raw), ':')[-1]
  FROM pcan WHERE source = 'linkedin' AND status = 'ok'),
daily AS (
  SELECT * FROM ({D.SYNC_META_DAILY_SQL}) UNION ALL SELECT * FROM ({D.SYNC_LINKEDIN_DAILY_SQL})),
dsum AS (
  SELECT source AS platform, account_id, sum(spend) AS spend, sum(clicks) AS clicks, sum(impressions) AS impressions,
         sum(conversions) AS conversions, sum(conversion_value) AS conversion_value
  FROM daily WHERE metric_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY 1, 2),
mc AS ({META_CAMPAIGN_REPORT_SQL}),
ma AS ({META_ADSET_REPORT_SQL}),
lc AS ({LINKEDIN_CAMPAIGN_REPORT_SQL}),
lg AS ({LINKEDIN_GROUP_REPORT_SQL}),
lcr AS ({LINKEDIN_CREATIVE_REPORT_SQL}),
listed AS (
  SELECT 'meta_campaign' AS report, 'meta' AS platform, account_id, count(*) AS n, sum(spend) AS spend,
         sum(clicks) AS clicks, sum(impressions) AS impressions, sum(conversions) AS conversions,
         sum(conversion_value) AS conversion_value FROM mc GROUP BY account_id
  UNION ALL SELECT 'meta_adset', 'meta', account_id, count(*), sum(spend), sum(clicks), sum(impressions),
         sum(conversions), sum(conversion_value) FROM ma GROUP BY account_id
  UNION ALL SELECT 'linkedin_campaign', 'linkedin', account_id, count(*), sum(spend), sum(clicks),
         sum(impressions), sum(conversions), NULL FROM lc GROUP BY account_id
  UNION ALL SELECT 'linkedin_group', 'linkedin', account_id, count(*), sum(spend), sum(clicks),
         sum(impressions), sum(conversions), NULL FROM lg GROUP BY account_id
  UNION ALL SELECT 'linkedin_creative', 'linkedin', account_id, count(*), sum(spend), sum(clicks),
         sum(impressions), sum(conversions), NULL FROM lcr GROUP BY account_id),
reports AS (
  SELECT * FROM (VALUES ('meta_campaign', 'meta', true), ('meta_adset', 'meta', false),
                        ('linkedin_campaign', 'linkedin', true), ('linkedin_group', 'linkedin', true),
                        ('linkedin_creative', 'linkedin', false)) t(report, platform, account_level))
SELECT r.report, a.account_id, coalesce(l.n, 0)::BIGINT AS entities,
       coalesce(CASE WHEN r.account_level THEN d.spend ELSE l.spend END, 0)::DECIMAL(18,6) AS spend,
       coalesce(CASE WHEN r.account_level THEN d.clicks ELSE l.clicks END, 0)::BIGINT AS clicks,
       coalesce(CASE WHEN r.account_level THEN d.impressions ELSE l.impressions END, 0)::BIGINT AS impressions,
       coalesce(CASE WHEN r.account_level THEN d.conversions ELSE l.conversions END, 0)::DECIMAL(18,6) AS conversions,
       CASE WHEN r.report = 'linkedin_creative' THEN NULL
            ELSE coalesce(CASE WHEN r.account_level THEN d.conversion_value ELSE l.conversion_value END, 0)
       END::DECIMAL(18,6) AS conversion_value
FROM reports r JOIN acc a ON a.platform = r.platform
LEFT JOIN listed l ON l.report = r.report AND l.account_id = a.account_id
LEFT JOIN dsum d ON d.platform = r.platform AND d.account_id = a.account_id
"""


REPORT_TOTALS_SQL = _report_totals_sql()

RECONCILE_REPORT_TOTALS_SQL = REPORT_TOTALS_SQL.split("SELECT r.report, a.account_id")[0] + """
SELECT a.platform, a.account_id, coalesce(d.spend, 0)::DECIMAL(18,6) AS account_spend,
       coalesce(l.spend, 0)::DECIMAL(18,6) AS campaign_spend,
       (coalesce(d.spend, 0) - coalesce(l.spend, 0))::DECIMAL(18,6) AS gap,
       coalesce(d.clicks, 0)::BIGINT AS account_clicks, coalesce(l.clicks, 0)::BIGINT AS campaign_clicks
FROM acc a
LEFT JOIN dsum d ON d.platform = a.platform AND d.account_id = a.account_id
LEFT JOIN listed l ON l.account_id = a.account_id
  AND l.report = CASE a.platform WHEN 'meta' THEN 'meta_campaign' ELSE 'linkedin_campaign' END
"""

GOOGLE_SUMMARY_ALL_SQL = f"""
WITH s AS ({GOOGLE_ACCOUNT_SUMMARY_SQL}),
{D._PULL_INDEX_SQL},
ok AS (
  SELECT DISTINCT regexp_replace(account_raw, '[-\\s]', '', 'g') AS account_id FROM pcan
  WHERE source = 'google' AND status = 'ok' AND range_start <= range_end
    AND range_start <= DATE '2025-12-31' AND range_end >= DATE '2025-10-01'),
j AS (SELECT s.*, s.account_id IN (SELECT account_id FROM ok) AS succeeded FROM s)
SELECT count(*)::BIGINT AS accounts, count(*) FILTER (WHERE succeeded)::BIGINT AS succeeded,
       count(*) FILTER (WHERE NOT succeeded)::BIGINT AS failed,
       coalesce(sum(impressions) FILTER (WHERE succeeded), 0)::BIGINT AS impressions,
       coalesce(sum(clicks) FILTER (WHERE succeeded), 0)::BIGINT AS clicks,
       coalesce(sum(conversions) FILTER (WHERE succeeded), 0)::DECIMAL(18,6) AS conversions,
       coalesce(sum(spend) FILTER (WHERE succeeded), 0)::DECIMAL(18,6) AS spend,
       CASE WHEN coalesce(sum(impressions) FILTER (WHERE succeeded), 0) = 0 THEN 0.0
            ELSE (sum(clicks) FILTER (WHERE succeeded))::DOUBLE / (sum(impressions) FILTER (WHERE succeeded))::DOUBLE
       END AS ctr
FROM j
"""

ROLLUP_CAMPAIGNS_TO_GROUPS_SQL = f"""
SELECT account_id, CASE WHEN campaign_group_id = '' THEN id ELSE campaign_group_id END AS id,
       count(*)::BIGINT AS campaigns, sum(spend)::DECIMAL(18,6) AS spend, sum(clicks)::BIGINT AS clicks,
       sum(impressions)::BIGINT AS impressions, sum(conversions)::DECIMAL(18,6) AS conversions
FROM ({LINKEDIN_CAMPAIGN_REPORT_SQL}) GROUP BY 1, 2
"""


def _discover_group_ids_sql(start: str = "2025-07-05", end: str = "2025-12-31") -> str:
    return f"""
WITH direct AS ({_li_entity_sum_sql("campaign_group", "sponsoredCampaignGroup", start, end)}),
camps AS ({_li_entity_sum_sql("campaign", "sponsoredCampaign", start, end)}),
{_newest_ok_body_sql("camp", "adCampaigns").lstrip()},
parent AS (
  SELECT id, string_split(coalesce(nullif(json_extract_string(body, '$.campaignGroup'), ''),
                                   nullif(json_extract_string(body, '$.associatedCampaignGroup'), ''),
                                   nullif(json_extract_string(body, '$.campaignGroupUrn'), '')), ':')[-1] AS gid
  FROM camp),
u AS (
  SELECT account_id, id AS group_id, 1 AS rnk FROM direct
  UNION ALL SELECT c.account_id, p.gid, 2 FROM camps c JOIN parent p ON p.id = c.id WHERE coalesce(p.gid, '') <> '')
SELECT account_id, group_id, CASE WHEN min(rnk) = 1 THEN 'group' ELSE 'campaign' END AS found_by
FROM u GROUP BY 1, 2
"""


DISCOVER_GROUP_IDS_SQL = _discover_group_ids_sql()
