"""Daily dashboard rows: delivery of each client's own accounts at every level of the ad hierarchy.

Each level reads the pulls of that level, of registered accounts only.  The rows of an account are
computed once and then given to every client that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions import keys
from adtide.operators import accounts as AC
from adtide.operators import campaigns as C
from adtide.operators import daily as D
from adtide.operators import entities as E
from adtide.operators import reports as R
from adtide.schemas import MEASURES
from adtide.sources.tables import Landing


def _level(rows: DataFrame, platform: str | Column, level: str, entity: str, name: str | None = None, campaign: str | None = None) -> DataFrame:
    """Rows in the shape of the dashboard; missing names and campaigns are blank."""
    def text(c: str | None) -> Column:
        return F.lit("") if c is None else keys.null_to_blank(c)
    return rows.select(
        (F.lit(platform) if isinstance(platform, str) else platform).alias("platform"), F.lit(level).alias("entity_level"), "account_id",
        F.col(entity).alias("id"), "metric_date", text(name).alias("name"), text(campaign).alias("campaign_id"),
        *[F.col(c).cast("bigint" if c in ("clicks", "impressions") else "double").alias(c) for c in MEASURES])


def account_level(L: Landing, accounts: DataFrame) -> DataFrame:
    names = AC.account_names(L.listings).select("source", "account_id", "name")
    rows = D.paid_daily(L, accounts=accounts).join(names, ["source", "account_id"], "left")
    return _level(rows, F.col("source"), "account", "account_id", "name")


def adset_level(L: Landing, accounts: DataFrame) -> DataFrame:
    winners = D.winning_pulls(L, "meta", "adset", accounts=accounts)
    rows = D.meta_row_measures(D.facts_of(L, "meta", winners)).drop("account_id")
    return _level(C.entity_days(rows, winners, "adset", last=("campaign_id",)), "meta", "adset", "adset_id", "adset_name", "campaign_id")


def group_level(L: Landing, accounts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """B2B campaign groups; accounts without pulls of groups get them from their ``campaigns`` per day."""
    native = R.linkedin_entity_days(L, "campaign_group", "sponsoredCampaignGroup", accounts=accounts)
    served = D.platform_usable(L, "linkedin", "campaign_group", accounts=accounts).select("account_id").distinct()
    parents = E.linkedin_campaign_meta(L.listings).select("campaign_id", "campaign_group_id")
    rest = (campaigns.where(F.col("platform") == "linkedin").join(served, "account_id", "left_anti")
            .join(parents, "campaign_id", "left"))
    own = keys.null_to_blank("campaign_group_id") == ""
    rolled = rest.groupBy("account_id", "metric_date", F.when(own, F.col("campaign_id")).otherwise(F.col("campaign_group_id")).alias("id")).agg(
        F.max(F.when(own, F.col("campaign_name"))).alias("own_name"), *[F.sum(c).alias(c) for c in MEASURES])
    groups = E.linkedin_group_meta(L.listings).select(F.col("group_id").alias("id"), "group_name")
    rows = (native.select("account_id", "metric_date", "id", *MEASURES).unionByName(rolled, allowMissingColumns=True)
            .join(groups, "id", "left").withColumn("name", F.coalesce("group_name", "own_name")))
    return _level(rows, "linkedin", "campaign_group", "id", "name")


def creative_level(L: Landing, accounts: DataFrame) -> DataFrame:
    names = E.creative_names(L.linkedin_creatives).select(F.col("creative_id").alias("id"), "name", "campaign_id")
    rows = R.linkedin_entity_days(L, "creative", "sponsoredCreative", accounts=accounts).join(names, "id", "left")
    return _level(rows, "linkedin", "creative", "id", "name", "campaign_id")


def client_levels(L: Landing, owners: DataFrame) -> Iterator[DataFrame]:
    """One row per client, entity and day; a DataFrame for each level in turn.

    ``owners`` has one row per client and account: ``source``, ``account_id`` and the client's columns,
    which the result keeps.  Store each level before asking for the next: one plan of all levels would
    be too large for the driver.
    """
    owners = D.written_once(L, owners.withColumnRenamed("source", "platform"), "owners")
    accounts = owners.select(F.col("platform").alias("source"), "account_id").distinct()

    def owned(rows: DataFrame) -> DataFrame:
        return rows.join(owners, ["platform", "account_id"])
    yield owned(account_level(L, accounts))
    # Campaign days serve two levels; they are few next to the facts that they come from.
    campaigns = D.written_once(L, C.campaign_days(L, accounts=accounts), "campaign_days")
    yield owned(_level(campaigns, F.col("platform"), "campaign", "campaign_id", "campaign_name", "campaign_id"))
    yield owned(adset_level(L, accounts))
    yield owned(group_level(L, accounts, campaigns))
    yield owned(creative_level(L, accounts))
