"""Conforming arbitrary daily rows to the warehouse shape, and zero-filling a calendar.

``conform_daily_rows`` accepts rows from any producer (camelCase aliases, text dates,
missing measures) and yields typed metrics rows ready for an upsert.
``fill_date_gaps`` turns sparse daily rows into exactly one row per account and day of a
range.  Both are plain column expressions and one left join, with no per-account loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions import keys
from adtide.schemas import MEASURES, MONEY

# Alternative spellings producers use for the daily fields.
FIELD_ALIASES = {"metric_date": ("metric_date", "metricDate"),
                 "conversion_value": ("conversion_value", "conversionValue")}


def _first_present(df: DataFrame, names: tuple[str, ...]) -> Column:
    present = [F.col(n) for n in names if n in df.columns]
    return F.coalesce(*present) if present else F.lit(None)


def conform_daily_rows(rows: DataFrame, source: str, account_id: str | Column, synced_at: str) -> DataFrame:
    """Typed daily rows for one source and account: the date is the first 10 characters of
    ``metric_date`` (or ``metricDate``); undated rows are dropped; missing measures are 0;
    every row gets the batch's ``synced_at``."""
    src = source.strip().lower()
    if src not in keys.PLATFORMS + ("ga4",):
        raise ValueError(f"unknown source {source!r}")
    day = F.try_to_date(F.substring(_first_present(rows, FIELD_ALIASES["metric_date"]).cast("string"), 1, 10),
                        "yyyy-MM-dd")
    acct = account_id if isinstance(account_id, Column) else F.lit(account_id)
    if src != "ga4":
        acct = keys.canonical_account(F.lit(src), acct)

    def measure(name: str, dtype: str) -> Column:
        raw = _first_present(rows, FIELD_ALIASES.get(name, (name,)))
        return F.coalesce(raw.cast("string").try_cast(dtype), F.lit(0).cast(dtype)).alias(name)

    out = rows.select(
        F.lit(src).alias("source"), acct.alias("account_id"), day.alias("metric_date"),
        measure("spend", MONEY.simpleString()), measure("clicks", "bigint"), measure("impressions", "bigint"),
        measure("conversions", MONEY.simpleString()), measure("conversion_value", MONEY.simpleString()),
        F.lit(synced_at).cast("timestamp").alias("synced_at"))
    return out.where(F.col("metric_date").isNotNull())


def fill_date_gaps(rows: DataFrame, accounts: DataFrame, start: str, end: str,
                   key: tuple[str, ...] = ("source", "account_id")) -> DataFrame:
    """Exactly one row per account and day of ``start..end``: days without a row are zeros,
    rows outside the range are dropped, and the last duplicate of a day wins (by
    ``synced_at``)."""
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    spine = accounts.select(*key).distinct().select(*key, F.explode(F.sequence(lo, hi)).alias("metric_date"))
    last = (rows.where(F.col("metric_date").between(lo, hi))
            .groupBy(*key, "metric_date")
            .agg(F.max_by(F.struct(*MEASURES), F.col("synced_at")).alias("m"))
            .select(*key, "metric_date", "m.*"))
    j = spine.join(last, [*key, "metric_date"], "left")
    zero = {"spend": MONEY, "clicks": "bigint", "impressions": "bigint", "conversions": MONEY,
            "conversion_value": MONEY}
    return j.select(*key, "metric_date",
                    *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in zero.items()])
