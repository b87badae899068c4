"""Daily series of campaigns and creatives, and sums of them over named date ranges.

The newest usable pull of the entity's level decides each account's day, as for reports.  Days
without rows are not filled, and an entity that only an older pull shows has no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtide.functions import dates, keys
from adtide.operators import daily as D
from adtide.operators import entities as E
from adtide.operators import reports as R
from adtide.schemas import MEASURES, MONEY
from adtide.sources.tables import Landing


def entity_days(rows: DataFrame, winners: DataFrame, entity: str = "campaign", last: tuple[str, ...] = ()) -> DataFrame:
    """Sums of an entity's rows per deciding pull and day, with the day's last non-empty name.

    Columns in ``last`` keep the value of the day's last row.
    """
    key, name = f"{entity}_id", f"{entity}_name"
    rows = rows.where(keys.strip(key) != "")
    single = D.dedup_numeric(rows, ["metric_date", key], [*last, name, *MEASURES])
    days = single.groupBy("pull_id", "metric_date", key).agg(
        R.last_non_empty(name, D.row_order()).alias(name), *[F.max_by(c, D.row_order()).alias(c) for c in last],
        *[F.sum(c).alias(c) for c in MEASURES])
    return days.join(winners, ["pull_id", "metric_date"])


def campaign_days(L: Landing, window: tuple[str, str] | None = None, **limits) -> DataFrame:
    """One row per campaign and day of the three ad platforms, with exact sums; ``limits`` as in ``usable_pulls``."""
    google, meta = D.winning_pulls(L, "google", window=window, **limits), D.winning_pulls(L, "meta", "campaign", window, **limits)
    micros = F.col("cost_micros").cast("decimal(38,0)") / F.lit(1_000_000)
    linkedin = R.linkedin_entity_days(L, "campaign", "sponsoredCampaign", window, **limits).withColumnRenamed("id", "campaign_id")
    names = E.campaign_context(L.listings).select("campaign_id", "campaign_name")
    found = {
        "google": entity_days(D.google_values(D.facts_of(L, "google", google)).withColumn("spend", micros), google),
        "meta": entity_days(D.meta_row_measures(D.facts_of(L, "meta", meta)).drop("account_id"), meta),
        "linkedin": linkedin.join(names, "campaign_id", "left"),
    }
    out = None
    for platform, rows in found.items():
        rows = rows.select(
            F.lit(platform).alias("platform"), "account_id", "campaign_id", keys.null_to_blank("campaign_name").alias("campaign_name"),
            "metric_date", *[F.col(c).cast("bigint" if c in ("clicks", "impressions") else MONEY).alias(c) for c in MEASURES],
            F.col("pulled_at").alias("synced_at"))
        out = rows if out is None else out.unionByName(rows)
    return out


def creative_days(L: Landing, window: tuple[str, str] | None = None) -> DataFrame:
    """Spend, clicks and impressions per B2B creative and day."""
    days = R.linkedin_entity_days(L, "creative", "sponsoredCreative", window)
    return days.select("account_id", F.col("id").alias("creative_id"), "metric_date", F.col("spend").cast(MONEY).alias("spend"),
                       F.col("clicks").cast("bigint").alias("clicks"), F.col("impressions").cast("bigint").alias("impressions"))


def as_doubles(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: F.col(c).cast("double") for c in ("spend", "conversions", "conversion_value")})


def campaign_ranges(days: DataFrame, ranges: dict[str, tuple[str, str]]) -> DataFrame:
    """Sums per campaign and named range (inclusive); the name is that of the range's latest day with one."""
    known = F.array(*[F.struct(F.lit(name).alias("date_range"), F.to_date(F.lit(start)).alias("start_date"),
                               F.to_date(F.lit(end)).alias("end_date")) for name, (start, end) in ranges.items()])
    held = F.filter(known, lambda r: F.col("metric_date").between(r["start_date"], r["end_date"]))
    rows = days.withColumn("range", F.explode(held)).select("*", "range.*")
    key = ["date_range", "start_date", "end_date", "platform", "account_id", "campaign_id"]
    sums = rows.groupBy(*key).agg(R.last_non_empty("campaign_name", F.col("metric_date")).alias("campaign_name"),
                                  *[F.sum(c).alias(c) for c in MEASURES])
    return as_doubles(sums.withColumn("campaign_name", keys.null_to_blank("campaign_name")))


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole).cast("double"))


def completeness_by_age(pull_daily: DataFrame) -> DataFrame:
    """How much of a day's final spend and conversions earlier or other pulls showed, by the day's age when pulled.

    ``pull_daily`` has the rows that each usable pull gives alone; the newest pull's are final.
    """
    day = Window.partitionBy("source", "account_id", "metric_date")
    final = F.max(F.struct("synced_at", "pull_id", "spend", "conversions")).over(day)
    others = pull_daily.withColumn("final", final).where(F.col("pull_id") != F.col("final.pull_id"))
    age = F.datediff(dates.utc_date("synced_at"), "metric_date").alias("age_days")
    sums = others.groupBy("source", age).agg(
        F.count("*").alias("observations"),
        *[F.sum(c).cast(MONEY).alias(name) for c, name in (
            ("spend", "reported_spend"), ("final.spend", "final_spend"),
            ("conversions", "reported_conversions"), ("final.conversions", "final_conversions"))])
    return sums.select("source", "age_days", "observations", "reported_spend", "final_spend",
                       _ratio("reported_spend", "final_spend").alias("spend_ratio"), "reported_conversions", "final_conversions",
                       _ratio("reported_conversions", "final_conversions").alias("conversion_ratio"))
