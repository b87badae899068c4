"""Entities that reports and catalogs refer to, but whose details never landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions import keys
from adtide.functions import media as MF
from adtide.operators import daily as D
from adtide.operators import entities as E
from adtide.operators import media as ME
from adtide.sources.tables import Landing

#: The lookup that answers for each URN type of the B2B platform's analytics.
ENTITY_LOOKUPS = {"sponsoredCampaign": "adCampaigns", "sponsoredCampaignGroup": "adCampaignGroups"}


def _id(c: Column | str) -> Column:
    return keys.strip(keys.urn_tail(c))


def _needed(rows: DataFrame, source: str, endpoint: str, ref: str) -> DataFrame:
    return rows.select(F.lit(source).alias("source"), F.lit(endpoint).alias("endpoint"), _id(ref).alias("id"))


def delivering_entities(L: Landing) -> DataFrame:
    """Every campaign and campaign group in the B2B analytics elements, by the lookup that describes it."""
    pivots = D.linkedin_element_measures(L.linkedin_analytics, dedup=False).select(F.explode("pivots").alias("urn"))
    lookup = F.create_map(*[F.lit(x) for kv in ENTITY_LOOKUPS.items() for x in kv])
    found = pivots.select(F.lit("linkedin").alias("source"), F.element_at(lookup, MF.urn_type(F.col("urn"))).alias("endpoint"),
                          _id("urn").alias("id"))
    # Few ids come from many elements, which are parsed once for both kinds.
    return D.written_once(L, found.where(F.col("endpoint").isNotNull()).distinct(), "delivering_entities")


def needed_lookups(L: Landing, start: str, end: str) -> DataFrame:
    """Ids whose details are needed, each with the endpoints that may answer (``asked``).

    Posts are needed for creatives listed over the given days that carry no media themselves.
    """
    delivered = delivering_entities(L)
    campaigns = delivered.where(F.col("endpoint") == "adCampaigns").unionByName(
        _needed(L.linkedin_creatives, "linkedin", "adCampaigns", "campaign")).distinct()
    parents = campaigns.join(E.linkedin_campaign_meta(L.listings), F.col("id") == F.col("campaign_id"))
    urns = ME.collect_media_urns(L.linkedin_creatives, L.listings)
    posts = ME.referenced_posts(L, start, end)
    asked = F.array("endpoint")
    found = (campaigns.unionByName(delivered.where(F.col("endpoint") == "adCampaignGroups"))
             .unionByName(_needed(parents, "linkedin", "adCampaignGroups", "campaign_group_id"))
             .unionByName(_needed(urns.where(F.col("kind") == "video"), "linkedin", "videos", "urn"))
             .unionByName(_needed(urns.where(F.col("kind") == "image"), "linkedin", "images", "urn"))
             .unionByName(_needed(E.google_accounts(L.listings), "google", "customer", "account_id"))
             .unionByName(_needed(ME.meta_media_catalog(L.meta_ads, L.listings, videos_only=True), "meta", "videos", "video_id"))
             .withColumn("asked", asked))
    user_posts = F.when(F.col("reference").contains("ugcPost"), F.array(F.lit("posts"), F.lit("ugcPosts")))
    posts = posts.select(F.lit("linkedin").alias("source"), F.lit("posts").alias("endpoint"), _id("reference").alias("id"),
                         F.coalesce(user_posts, F.array(F.lit("posts"))).alias("asked"))
    return found.unionByName(posts).where(F.col("id") != "").distinct()


def missing_lookups(L: Landing, start: str, end: str) -> DataFrame:
    """Needed ids without any successful answer, and when each was last asked for."""
    answered = (F.col("status") == "ok") & F.col("body").isNotNull()
    answers = (L.listings.select(keys.canonical_source("source").alias("source"), F.col("endpoint").alias("asked"), _id("ref").alias("id"),
                                 "fetched_at", F.coalesce(answered, F.lit(False)).alias("answered"))
               .groupBy("source", "asked", "id").agg(F.max("fetched_at").alias("fetched_at"), F.bool_or("answered").alias("answered")))
    needed = needed_lookups(L, start, end).withColumn("asked", F.explode("asked"))
    tried = needed.join(answers, ["source", "asked", "id"], "left").groupBy("source", "endpoint", "id").agg(
        F.max("fetched_at").alias("last_tried"), F.coalesce(F.bool_or("answered"), F.lit(False)).alias("answered"))
    return tried.where(~F.col("answered")).select("source", "endpoint", "id", "last_tried")


# --- independent SQL (DuckDB), used to test the plan above ------------------------------------

def _missing_lookups_sql() -> str:
    from adtide.operators.linkedin_listing import LINKEDIN_CREATIVE_LISTING_SQL
    from adtide.operators.staging import STAGE_LINKEDIN_ELEMENTS_SQL
    return f"""
WITH staged AS MATERIALIZED (SELECT DISTINCT urn_type, entity_id FROM ({STAGE_LINKEDIN_ELEMENTS_SQL})),
camp AS (
  SELECT entity_id AS ref FROM staged WHERE urn_type = 'sponsoredCampaign'
  UNION SELECT campaign FROM linkedin_creatives),
parent AS (SELECT arg_max(coalesce(nullif(json_extract_string(body, '$.campaignGroup'), ''),
                                   nullif(json_extract_string(body, '$.associatedCampaignGroup'), ''),
                                   nullif(json_extract_string(body, '$.campaignGroupUrn'), ''), ''), (fetched_at, pull_id)) AS ref
           FROM listings WHERE lower(trim(source)) = 'linkedin' AND endpoint = 'adCampaigns' AND status = 'ok' AND body IS NOT NULL
             AND trim(string_split(ref, ':')[-1]) IN (SELECT trim(string_split(ref, ':')[-1]) FROM camp WHERE ref IS NOT NULL)
           GROUP BY trim(string_split(ref, ':')[-1])),
urns AS MATERIALIZED ({ME.COLLECT_MEDIA_URNS_SQL}),
newest AS (SELECT string_split(trim(id), ':')[-1] AS cid, max(pull_id) AS pull_id FROM linkedin_creatives WHERE id IS NOT NULL GROUP BY 1),
doc AS (SELECT n.cid, c.id, c.content, c.inlineContent FROM linkedin_creatives c
        JOIN newest n ON n.pull_id = c.pull_id AND n.cid = string_split(trim(c.id), ':')[-1]),
post AS (SELECT json_extract_string(content, '$.reference') AS ref FROM doc
         WHERE cid IN (SELECT id FROM ({LINKEDIN_CREATIVE_LISTING_SQL}))
           AND NOT regexp_matches(coalesce(content, '') || coalesce(inlineContent, ''),
                                  '(?i)[:\\[,]\\s*"\\s*urn:li:[^"]*(video|image|digitalmediaasset):[^"]*"\\s*[,}}\\]]')),
need AS (
  SELECT 'google' AS source, 'customer' AS endpoint, account_id AS ref FROM ({E.GOOGLE_ACCOUNTS_SQL})
  UNION ALL SELECT 'meta', 'videos', video_id FROM ({ME.META_MEDIA_CATALOG_SQL}) WHERE media_type = 'video'
  UNION ALL SELECT 'linkedin', 'adCampaigns', ref FROM camp
  UNION ALL SELECT 'linkedin', 'adCampaignGroups', entity_id FROM staged WHERE urn_type = 'sponsoredCampaignGroup'
  UNION ALL SELECT 'linkedin', 'adCampaignGroups', ref FROM parent
  UNION ALL SELECT 'linkedin', kind || 's', urn FROM urns
  UNION ALL SELECT 'linkedin', 'posts', ref FROM post),
wanted AS (SELECT source, endpoint, trim(string_split(ref, ':')[-1]) AS id, bool_or(endpoint = 'posts' AND ref LIKE '%ugcPost%') AS ugc
           FROM need WHERE ref IS NOT NULL GROUP BY ALL),
tried AS (SELECT lower(trim(source)) AS source, endpoint, trim(string_split(ref, ':')[-1]) AS id, fetched_at,
                 status = 'ok' AND body IS NOT NULL AS answered FROM listings)
SELECT w.source, w.endpoint, w.id, max(t.fetched_at) AS last_tried
FROM wanted w LEFT JOIN tried t ON t.source = w.source AND t.id = w.id
  AND (t.endpoint = w.endpoint OR (w.ugc AND t.endpoint = 'ugcPosts'))
WHERE w.id <> '' GROUP BY ALL HAVING NOT coalesce(bool_or(t.answered), false)
"""


MISSING_LOOKUPS_SQL = _missing_lookups_sql()
