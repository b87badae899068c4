"""Builders of small landed tables (all rows are made up) and comparison with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
from pyspark.sql import SparkSession

from adtide.schemas import LANDED

TABLES = ("pulls", "google_rows", "meta_insights", "linkedin_analytics", "web_events", "google_videos",
          "meta_ads", "linkedin_creatives", "listings", "registry_entries")


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def pull(pull_id, source, account, level, start, end, pulled_at, status="ok", page_no=0, conversions_ok=None,
         endpoint="ep", preset=None, landed_at=None, error=None):
    return (pull_id, page_no, source, endpoint, account, level, "daily", preset, d(start), d(end),
            ts(pulled_at), ts(landed_at or pulled_at), status, error, conversions_ok)


def landing(spark: SparkSession, **tables) -> str:
    """Write the given rows as landed tables in a fresh folder; missing tables are empty."""
    root = tempfile.mkdtemp(prefix="landing-")
    for name, schema in LANDED.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def google_row(pull_id, pos, date, clicks="0", impressions="0", cost_micros="0", conversions="0",
               value="0", page_no=0, campaign=("1", "c"), name=None):
    return (pull_id, page_no, pos, ("1", "customers/1", name, "USD", "UTC"),
            (campaign[0], campaign[1], "ENABLED", "r"), (date,),
            (impressions, clicks, conversions, value, cost_micros))


def meta_row(pull_id, pos, date, spend="0", clicks="0", impressions="0", actions=None, values=None,
             page_no=0, account="42", campaign=(None, None), adset=(None, None)):
    return (pull_id, page_no, pos, account, date, date, campaign[0], campaign[1], adset[0], adset[1],
            spend, clicks, impressions, actions, values)


def li_element(pull_id, pos, element: str, page_no=0):
    return (pull_id, page_no, pos, element)


# --- comparison with SQL over the same tables ------------------------------------------------

def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.000001"))
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(spark_df, con, sql: str) -> None:
    got, want = rows_of_spark(spark_df), rows_of_duck(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[0]}"
