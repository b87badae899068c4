"""Approximate and model-based queries against exact brute force and held-out data."""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import functions as F

from adtide.operators import analytics as AN
from adtide.operators import daily as D
from adtide.operators import web as WEB
from adtide.schemas import LANDED
from adtide.sources.tables import Landing


def test_approx_daily_users_within_five_percent(spark, root):
    ev = Landing(spark, root).web_events
    approx = {(r[0], r[1]): r[2] for r in WEB.approx_daily_users(ev).collect()}
    e = ev.select(F.regexp_replace("account_id", "^(analytics_|properties/)", "").alias("a"),
                  F.to_date("event_date", "yyyyMMdd").alias("d"), "user_pseudo_id") \
          .groupBy("a", "d").agg(F.count_distinct("user_pseudo_id").alias("n")).collect()
    exact = {(r["a"], r["d"]): r["n"] for r in e}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_property_reach_within_five_percent(spark, root):
    ev = Landing(spark, root).web_events
    got = {(r[0], r[1]): r[2] for r in WEB.approx_property_reach(ev).collect()}
    base = ev.select(F.regexp_replace("account_id", "^(analytics_|properties/)", "").alias("a"),
                     F.date_format(F.to_date("event_date", "yyyyMMdd"), "yyyy-MM").alias("p"), "user_pseudo_id")
    exact = {(r[0], r[1]): r[2] for r in base.groupBy("a", "p").agg(F.count_distinct("user_pseudo_id")).collect()}
    exact.update({(r[0], "all"): r[1] for r in base.groupBy("a").agg(F.count_distinct("user_pseudo_id")).collect()})
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_spend_quantiles_rank_error_within_one_percent(spark, root):
    paid = D.paid_daily(Landing(spark, root))
    q = {(r["source"], r["account_id"]): r for r in AN.approx_spend_quantiles(paid).collect()}
    df = paid.select("source", "account_id", F.col("spend").cast("double").alias("spend")).toPandas()
    for (src, acct), g in df.groupby(["source", "account_id"]):
        vals = sorted(g["spend"])
        n = len(vals)
        row = q[(src, acct)]
        assert row["days"] == n
        for p, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = p * n
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol


def test_spend_anomalies_match_brute_force(spark, root):
    paid = D.paid_daily(Landing(spark, root))
    got = {(r["source"], r["account_id"], r["metric_date"]): r["z"] for r in AN.spend_anomalies(paid).collect()}
    df = paid.select("source", "account_id", "metric_date", F.col("spend").cast("double").alias("spend")).toPandas()
    want = {}
    for (src, acct), g in df.groupby(["source", "account_id"]):
        by_day = dict(zip(g["metric_date"], g["spend"]))
        for day, spend in by_day.items():
            base = [by_day[d] for d in by_day if 1 <= (day - d).days <= 28]
            if len(base) < 14:
                continue
            s = pd.Series(base)
            mean, std = s.mean(), s.std(ddof=1)
            if std > 0 and abs(spend - mean) > 3 * std:
                want[(src, acct, day)] = (spend - mean) / std
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-6) for k in want)


def test_forecast_beats_nothing_on_held_out_days(spark, root):
    """Fit on all but the last 14 stored days of each account; the forecast must be
    closer to the held-out spend than a forecast of zero, in total."""
    paid = D.paid_daily(Landing(spark, root))
    last = paid.groupBy("source", "account_id").agg(F.max("metric_date").alias("last"))
    hist = paid.join(last, ["source", "account_id"]).where(F.col("metric_date") <= F.date_sub("last", 14)) \
               .drop("last")
    held = paid.join(last, ["source", "account_id"]).where(F.col("metric_date") > F.date_sub("last", 14)) \
               .select("source", "account_id", F.col("metric_date").alias("forecast_date"),
                       F.col("spend").cast("double").alias("actual"))
    fc = AN.forecast_account_spend(hist)
    j = fc.join(held, ["source", "account_id", "forecast_date"]).toPandas()
    assert len(j) > 0
    assert (j["spend_forecast"] >= 0).all()
    err = (j["spend_forecast"] - j["actual"]).abs().sum()
    assert err < j["actual"].abs().sum()


def test_exact_web_counts_do_not_copy_events(spark, root):
    counts = WEB.web_event_counts(Landing(spark, root).web_events)
    assert "Expand" not in counts._jdf.queryExecution().executedPlan().toString()


def test_web_data_quality_keeps_digests_and_tells_similar_rows_apart(spark):
    """All rows are made up: one copy, and rows whose joined texts are equal or differ in a null only."""
    day = "20250702"
    rows = [("properties/1", day, day, 1, "view", "u", 1, "https://a.example/", None, "WEB"),
            ("properties/1", day, day, 1, "view", "u", 1, "https://a.example/", None, "WEB"),
            ("analytics_1", day, day, 1, "view", "u", 1, "https://a.example/", None, "WEB"),
            ("properties/1", day, day, 1, "vie", "wu", 1, "https://a.example/", None, "WEB"),
            ("properties/1", "20250703", day, 1, "view", None, None, "https://a.example/", 1, "WEB"),
            ("properties/1", "20250703", day, 1, "view", "", None, "https://a.example/", 1, "WEB"),
            ("properties/1", "20250703", day, 1, "view", "-", 1, "https://a.example/", None, "WEB")]
    found = WEB.web_data_quality(spark.createDataFrame(rows, LANDED["web_events"]))
    assert [tuple(r)[2:] for r in found.collect()] == [(7, 1, 3, 1, 2)]
    grouped = re.findall(r"Aggregate\(keys=\[(.*?)\]", found._jdf.queryExecution().executedPlan().toString())
    assert grouped and not any("page_location" in keys for keys in grouped)
