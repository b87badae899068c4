"""Conforming loose daily rows and zero-filling a calendar (made-up rows)."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from adtide.operators.conform import conform_daily_rows, fill_date_gaps
from adtide.plans import warehouse as W


def test_conform_accepts_aliases_and_drops_undated_rows(spark):
    rows = spark.createDataFrame(
        [("2024-01-02T00:00:00", "1.5", "3", None, "120.5"), (None, "9", "9", "9", "9"), ("2024-01-03", None, None, None, None)],
        "metricDate string, spend string, clicks string, impressions string, conversionValue string")
    out = {r["metric_date"].isoformat(): r for r in
           conform_daily_rows(rows, " Meta ", "act_7", "2024-01-04T00:00:00Z").collect()}
    assert sorted(out) == ["2024-01-02", "2024-01-03"]
    r = out["2024-01-02"]
    assert (r["account_id"], r["spend"], r["clicks"], r["impressions"], r["conversion_value"]) == \
        ("7", Decimal("1.500000"), 3, 0, Decimal("120.500000"))
    with pytest.raises(ValueError):
        conform_daily_rows(rows, "google_ads", "1", "2024-01-04T00:00:00Z")


def test_fill_date_gaps_gives_one_row_per_day(spark):
    rows = conform_daily_rows(
        spark.createDataFrame([("2024-01-02", "5"), ("2024-01-09", "7")], "metric_date string, clicks string"),
        "google", "1", "2024-01-10T00:00:00Z")
    out = fill_date_gaps(rows, rows.select("source", "account_id"), "2024-01-01", "2024-01-03").collect()
    assert [(r["metric_date"].day, r["clicks"]) for r in sorted(out, key=lambda r: r["metric_date"])] == \
        [(1, 0), (2, 5), (3, 0)]


def test_ensure_tables_is_idempotent(spark):
    root = tempfile.mkdtemp()
    paths = W.ensure_tables(spark, root)
    assert W.ensure_tables(spark, root) == paths
    assert sorted(os.listdir(root)) == ["metrics_account_daily", "metrics_campaign_daily", "metrics_daily"]
    assert W.read_stored(spark, paths["metrics_daily"], W.METRICS_DAILY_TABLE).count() == 0
