"""Entity dimensions: ad accounts, campaigns, campaign groups and creatives.

Metadata always comes from the newest successful listing body of an id; a lookup
miss keeps the row with blank text.  Dimensions are small relative to the facts,
so their joins are planned by adaptive execution (broadcast when it measures them small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.functions import keys
from adtide.sources import listings as LS

# Labels of the social platform's numeric account status codes.
META_ACCOUNT_STATUS = {
    "1": "ACTIVE", "2": "DISABLED", "3": "UNSETTLED", "7": "PENDING_RISK_REVIEW",
    "8": "PENDING_SETTLEMENT", "9": "IN_GRACE_PERIOD", "100": "PENDING_CLOSURE", "101": "CLOSED",
}

# Campaign-group statuses a group listing may return.
LISTABLE_GROUP_STATUSES = ("ACTIVE", "DRAFT", "PAUSED", "ARCHIVED", "CANCELED")

# Spellings of a campaign's parent-group field, in order of preference.
PARENT_GROUP_FIELDS = ("campaignGroup", "associatedCampaignGroup", "campaignGroupUrn")

_B = LS.body_text


def _blank(c):
    return keys.null_to_blank(c)


def google_accounts(listings: DataFrame) -> DataFrame:
    """Accessible search-platform customers with the newest metadata lookup of each."""
    listed = LS.listing_rows(listings, "google", "listAccessibleCustomers").where(
        (F.col("status") == "ok") & F.col("ref").contains("customers/"))
    ids = listed.select(F.substring_index("ref", "customers/", -1).alias("account_id")).distinct()
    lookups = (LS.listing_rows(listings, "google", "customer").where(F.col("ref").isNotNull())
               .groupBy(F.col("ref").alias("account_id"))
               .agg(F.max_by(F.struct("status", "body"), F.struct("fetched_at", "pull_id")).alias("m")))
    ok = F.col("m.status") == "ok"
    j = ids.join(lookups, "account_id", "left")
    return j.select(
        "account_id",
        F.when(ok, _B("descriptive_name", "m.body")).alias("name"),
        F.when(ok, _B("currency_code", "m.body")).alias("currency"),
        F.when(ok, _B("time_zone", "m.body")).alias("time_zone"),
        F.when(F.col("m.status").isNull(), F.lit(None).cast("string"))
         .when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
    ).orderBy("account_id")


def meta_status_label(raw):
    mapping = F.create_map(*[F.lit(x) for kv in META_ACCOUNT_STATUS.items() for x in kv])
    return F.coalesce(F.element_at(mapping, raw), raw, F.lit(""))


def meta_accounts(listings: DataFrame) -> DataFrame:
    """Owned and client ad accounts, one row per account: a client listing wins, else
    the newest row."""
    rows = LS.listing_rows(listings, "meta", "me/adaccounts", "business/client_ad_accounts") \
        .where((F.col("status") == "ok") & F.col("body").isNotNull())
    ownership = F.when(F.col("endpoint") == "business/client_ad_accounts", "client").otherwise("owned")
    acct = F.coalesce(LS.non_empty(_B("account_id")),
                      F.regexp_replace(_B("id"), r"(?i)^act_", ""))
    r = rows.select(acct.alias("account_id"), ownership.alias("ownership"), "fetched_at", "pull_id",
                    _B("name").alias("name"), _B("business_name").alias("business_name"),
                    _B("account_status").alias("account_status"), _B("currency").alias("currency"))
    r = r.where(F.col("account_id").isNotNull() & (keys.strip(F.col("account_id")) != ""))
    rank = F.struct((F.col("ownership") == "client").alias("is_client"), "fetched_at", "pull_id")
    best = (r.groupBy("account_id")
            .agg(F.max_by(F.struct("ownership", "name", "business_name", "account_status", "currency"),
                          rank).alias("a"))
            .select("account_id", "a.*"))
    return best.select(
        "account_id",
        F.coalesce(LS.non_empty(F.col("name")), LS.non_empty(F.col("business_name")), F.lit("")).alias("name"),
        meta_status_label(F.col("account_status")).alias("status"),
        _blank(F.col("currency")).alias("currency"),
        "ownership").orderBy("name", "account_id")


def linkedin_accounts(listings: DataFrame) -> DataFrame:
    """B2B ad accounts from the newest listing row of each id."""
    rows = LS.listing_rows(listings, "linkedin", "adAccounts").where(
        (F.col("status") == "ok") & F.col("body").isNotNull())
    r = rows.select(_B("id").alias("id"), "fetched_at", "pull_id", "body").where(F.col("id").isNotNull())
    best = (r.groupBy("id").agg(F.max_by("body", F.struct("fetched_at", "pull_id")).alias("body")))
    return best.select(
        "id",
        F.coalesce(LS.non_empty(_B("name")), LS.non_empty(_B("reference")), F.lit("")).alias("name"),
        _blank(_B("status")).alias("status"),
        _blank(_B("currency")).alias("currency"),
        _blank(_B("type")).alias("type"))


def linkedin_campaign_meta(listings: DataFrame) -> DataFrame:
    """Campaign id -> name, status and parent group id (blank on a miss)."""
    c = LS.newest_ok_body(listings, "linkedin", "adCampaigns")
    parent = F.coalesce(*[LS.non_empty(_B(f)) for f in PARENT_GROUP_FIELDS])
    return c.select(F.col("key").alias("campaign_id"),
                    _blank(_B("name")).alias("campaign_name"),
                    _blank(_B("status")).alias("campaign_status"),
                    _blank(F.substring_index(parent, ":", -1)).alias("campaign_group_id"))


def linkedin_group_meta(listings: DataFrame) -> DataFrame:
    """Campaign-group id -> name, status, owning account and run schedule."""
    g = LS.newest_ok_body(listings, "linkedin", "adCampaignGroups")
    return g.select(F.col("key").alias("group_id"),
                    _blank(_B("name")).alias("group_name"),
                    _blank(_B("status")).alias("group_status"),
                    keys.urn_tail(_B("account")).alias("group_account"),
                    LS.schedule_date("body", "$.runSchedule.start").alias("run_schedule_start"),
                    LS.schedule_date("body", "$.runSchedule.end").alias("run_schedule_end"))


def campaign_context(listings: DataFrame) -> DataFrame:
    """Campaign id -> name, status, group id and group name, all blank on a miss."""
    c = linkedin_campaign_meta(listings)
    g = linkedin_group_meta(listings).select(
        F.col("group_id").alias("campaign_group_id"), F.col("group_name").alias("campaign_group_name"))
    return (c.join(g, "campaign_group_id", "left")
            .select("campaign_id", "campaign_name", "campaign_status", "campaign_group_id",
                    _blank(F.col("campaign_group_name")).alias("campaign_group_name")))


def latest_creatives(creatives: DataFrame) -> DataFrame:
    """One row per creative id tail, from its greatest pull_id snapshot row."""
    c = creatives.where(F.col("id").isNotNull()).withColumn("creative_id", keys.urn_tail("id"))
    cols = ["pull_id", "account_id", "name", "intendedStatus", "status", "campaign", "content",
            "inlineContent"]
    return (c.groupBy("creative_id").agg(F.max_by(F.struct(*cols), F.col("pull_id")).alias("c"))
            .select("creative_id", "c.*"))


def creative_names(creatives: DataFrame) -> DataFrame:
    """Name, status and campaign of every creative, blank if unknown; one without a name shows its status."""
    name, intended, status = (F.when(F.col(c) != "", F.col(c)) for c in ("name", "intendedStatus", "status"))
    return latest_creatives(creatives).select(
        "creative_id", F.coalesce(name, intended, F.lit("")).alias("name"), F.coalesce(intended, status, F.lit("")).alias("status"),
        _blank(keys.urn_tail("campaign")).alias("campaign_id"))


def linkedin_hierarchy(creatives: DataFrame, listings: DataFrame) -> DataFrame:
    """Every creative with its campaign and campaign group; misses keep the row blank."""
    cr = latest_creatives(creatives).select(
        "creative_id", _blank(keys.urn_tail("campaign")).alias("campaign_id"))
    ctx = campaign_context(listings)
    j = cr.join(ctx, "campaign_id", "left")
    return j.select("creative_id", "campaign_id", _blank(F.col("campaign_name")).alias("campaign_name"),
                    _blank(F.col("campaign_group_id")).alias("campaign_group_id"),
                    _blank(F.col("campaign_group_name")).alias("campaign_group_name"))


# --- independent SQL (DuckDB), used to test the listings above --------------------------------

def _newest(endpoint_filter: str, key: str) -> str:
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC, pull_id DESC)"
            f" AS rn FROM listings WHERE {endpoint_filter}) WHERE rn = 1")


GOOGLE_ACCOUNTS_SQL = f"""
WITH ids AS (
  SELECT DISTINCT string_split(ref, 'customers/')[-1] AS account_id FROM listings
  WHERE lower(trim(source)) = 'google' AND endpoint = 'listAccessibleCustomers' AND status = 'ok'
    AND ref LIKE '%customers/%'),
m AS ({_newest("lower(trim(source)) = 'google' AND endpoint = 'customer' AND ref IS NOT NULL", "ref")})
SELECT i.account_id,
       CASE WHEN m.status = 'ok' THEN json_extract_string(m.body, '$.descriptive_name') END AS name,
       CASE WHEN m.status = 'ok' THEN json_extract_string(m.body, '$.currency_code') END AS currency,
       CASE WHEN m.status = 'ok' THEN json_extract_string(m.body, '$.time_zone') END AS time_zone,
       CASE WHEN m.status IS NULL THEN NULL WHEN m.status = 'ok' THEN 'ok' ELSE 'error' END AS status
FROM ids i LEFT JOIN m ON m.ref = i.account_id
"""

LINKEDIN_ACCOUNTS_SQL = f"""
WITH r AS (
  SELECT *, json_extract_string(body, '$.id') AS aid FROM listings
  WHERE lower(trim(source)) = 'linkedin' AND endpoint = 'adAccounts' AND status = 'ok' AND body IS NOT NULL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY aid ORDER BY fetched_at DESC, pull_id DESC) AS rn2
                     FROM r WHERE aid IS NOT NULL) WHERE rn2 = 1)
SELECT aid AS id,
       coalesce(nullif(json_extract_string(body, '$.name'), ''), nullif(json_extract_string(body, '$.reference'), ''), '')
         AS name,
       coalesce(json_extract_string(body, '$.status'), '') AS status,
       coalesce(json_extract_string(body, '$.currency'), '') AS currency,
       coalesce(json_extract_string(body, '$.type'), '') AS type
FROM b
"""

META_ACCOUNTS_SQL = """
WITH r AS (
  SELECT CASE WHEN endpoint = 'business/client_ad_accounts' THEN 'client' ELSE 'owned' END AS ownership,
         coalesce(nullif(json_extract_string(body, '$.account_id'), ''),
                  regexp_replace(json_extract_string(body, '$.id'), '^act_', '', 'i')) AS account_id,
         json_extract_string(body, '$.name') AS name, json_extract_string(body, '$.business_name') AS business_name,
         json_extract_string(body, '$.account_status') AS account_status,
         json_extract_string(body, '$.currency') AS currency, fetched_at, pull_id
  FROM listings
  WHERE lower(trim(source)) = 'meta' AND endpoint IN ('me/adaccounts', 'business/client_ad_accounts')
    AND status = 'ok' AND body IS NOT NULL),
b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ownership = 'client' DESC,
                                                   fetched_at DESC, pull_id DESC) AS rn
                 FROM r WHERE account_id IS NOT NULL AND trim(account_id) <> '') WHERE rn = 1)
SELECT account_id, coalesce(nullif(name, ''), nullif(business_name, ''), '') AS name,
       coalesce(CASE account_status WHEN '1' THEN 'ACTIVE' WHEN '2' THEN 'DISABLED' WHEN '3' THEN 'UNSETTLED'
                  WHEN '7' THEN 'PENDING_RISK_REVIEW' WHEN '8' THEN 'PENDING_SETTLEMENT' WHEN '9' THEN 'IN_GRACE_PERIOD'
                  WHEN '100' THEN 'PENDING_CLOSURE' WHEN '101' THEN 'CLOSED' ELSE account_status END, '') AS status,
       coalesce(currency, '') AS currency, ownership
FROM b
"""

LINKEDIN_HIERARCHY_SQL = """
WITH cr AS (
  SELECT * FROM (
    SELECT string_split(trim(id), ':')[-1] AS creative_id, campaign,
           row_number() OVER (PARTITION BY string_split(trim(id), ':')[-1] ORDER BY pull_id DESC) AS rn
    FROM linkedin_creatives WHERE id IS NOT NULL) WHERE rn = 1),
camp AS (
  SELECT * FROM (
    SELECT string_split(trim(ref), ':')[-1] AS id, body,
           row_number() OVER (PARTITION BY string_split(trim(ref), ':')[-1] ORDER BY fetched_at DESC, pull_id DESC) AS rn
    FROM listings WHERE lower(trim(source)) = 'linkedin' AND endpoint = 'adCampaigns' AND status = 'ok'
      AND ref IS NOT NULL AND body IS NOT NULL) WHERE rn = 1),
grp AS (
  SELECT * FROM (
    SELECT string_split(trim(ref), ':')[-1] AS id, body,
           row_number() OVER (PARTITION BY string_split(trim(ref), ':')[-1] ORDER BY fetched_at DESC, pull_id DESC) AS rn
    FROM listings WHERE lower(trim(source)) = 'linkedin' AND endpoint = 'adCampaignGroups' AND status = 'ok'
      AND ref IS NOT NULL AND body IS NOT NULL) WHERE rn = 1),
cm AS (
  SELECT id, json_extract_string(body, '$.name') AS name,
         string_split(coalesce(nullif(json_extract_string(body, '$.campaignGroup'), ''),
                               nullif(json_extract_string(body, '$.associatedCampaignGroup'), ''),
                               nullif(json_extract_string(body, '$.campaignGroupUrn'), '')), ':')[-1] AS gid
  FROM camp)
SELECT cr.creative_id, coalesce(string_split(trim(cr.campaign), ':')[-1], '') AS campaign_id,
       coalesce(cm.name, '') AS campaign_name, coalesce(cm.gid, '') AS campaign_group_id,
       coalesce(json_extract_string(g.body, '$.name'), '') AS campaign_group_name
FROM cr LEFT JOIN cm ON cm.id = string_split(trim(cr.campaign), ':')[-1] LEFT JOIN grp g ON g.id = cm.gid
"""
