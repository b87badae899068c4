"""Entity listing and lookup responses: newest successful body per returned id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions import dates, keys


def listing_rows(listings: DataFrame, source: str, *endpoints: str) -> DataFrame:
    return listings.where((keys.canonical_source("source") == source)
                          & F.col("endpoint").isin(*endpoints))


def newest_ok_body(listings: DataFrame, source: str, endpoint: str, key: Column | None = None) -> DataFrame:
    """The newest (fetched_at, pull_id) successful body per key (default: the returned
    ref's id tail).  Columns: ``key``, ``body``."""
    k = keys.urn_tail("ref") if key is None else key
    rows = listing_rows(listings, source, endpoint).where(
        (F.col("status") == "ok") & F.col("ref").isNotNull() & F.col("body").isNotNull())
    return (rows.select(k.alias("key"), "body", "fetched_at", "pull_id")
            .groupBy("key").agg(F.max_by("body", F.struct("fetched_at", "pull_id")).alias("body")))


def body_text(field: str, body: str = "body") -> Column:
    """A top-level body field as text (numbers as their digits), null if absent."""
    return F.try_variant_get(F.try_parse_json(body), f"$.{field}", "string")


def non_empty(c: Column) -> Column:
    return F.when(c != "", c)


def schedule_date(body: str, path: str) -> Column:
    """A run-schedule bound as ``yyyy-MM-dd``: date parts, or positive epoch milliseconds
    read as a UTC date; anything else is ``''``."""
    v = F.try_variant_get(F.try_parse_json(body), path, "variant")
    t = F.schema_of_variant(v)
    from_parts = dates.date_from_parts(F.try_variant_get(v, "$.year", "int"),
                                       F.try_variant_get(v, "$.month", "int"),
                                       F.try_variant_get(v, "$.day", "int"))
    ms = F.try_variant_get(v, "$", "bigint")
    numeric = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    from_ms = F.when(numeric & (ms > 0), F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int")))
    d = F.when(t.startswith("OBJECT"), from_parts).otherwise(from_ms)
    return F.coalesce(F.date_format(d, "yyyy-MM-dd"), F.lit(""))
