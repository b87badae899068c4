"""Warehouse upserts: replace matched keys, keep others, idempotent, version-safe."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.plans import warehouse as W
from adtide.schemas import METRICS_DAILY

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _rows(spark, rows):
    full = [("meta", a, d, Decimal(s), 0, 0, Decimal(0), Decimal(0), dt.datetime(2024, 1, 3, h), p)
            for a, d, s, h, p in rows]
    schema = T.StructType(METRICS_DAILY.fields + [T.StructField("pull_id", T.StringType())])
    return spark.createDataFrame(full, schema)


def _table(spark, path):
    return {(r["account_id"], r["metric_date"]): r["spend"] for r in W.read_metrics_daily(spark, path).collect()}


def test_upsert_replaces_inserts_and_keeps_other_accounts(spark):
    path = os.path.join(tempfile.mkdtemp(), "metrics_daily")
    assert W.write_metrics_daily(spark, path, _rows(spark, [("A", D1, 1, 1, "p1"), ("B", D1, 2, 1, "p1"),
                                                            ("B", D2, 5, 1, "p1")])) == 3
    assert W.write_metrics_daily(spark, path, _rows(spark, [("A", D1, 9, 2, "p2")])) == 1
    assert _table(spark, path) == {("A", D1): Decimal("9.000000"), ("B", D1): Decimal("2.000000"),
                                   ("B", D2): Decimal("5.000000")}
    # replaying the same batch changes nothing
    W.write_metrics_daily(spark, path, _rows(spark, [("A", D1, 9, 2, "p2")]))
    assert _table(spark, path)[("A", D1)] == Decimal("9.000000")
    # an older pull never replaces a newer row; duplicate batch keys resolve to the newest pull
    assert W.write_metrics_daily(spark, path, _rows(spark, [("A", D1, 7, 1, "p0")])) == 0
    W.write_metrics_daily(spark, path, _rows(spark, [("B", D2, 6, 3, "p3"), ("B", D2, 8, 4, "p4")]))
    t = _table(spark, path)
    assert t[("A", D1)] == Decimal("9.000000") and t[("B", D2)] == Decimal("8.000000")


def test_empty_batch_writes_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(), "metrics_daily")
    assert W.write_metrics_daily(spark, path, _rows(spark, []).where(F.lit(False))) == 0
    assert _table(spark, path) == {}


def test_stop_while_dates_are_replaced_loses_no_row(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(), "metrics_daily")
    W.write_metrics_daily(spark, path, _rows(spark, [("A", D1, 1, 1, "p1"), ("B", D1, 2, 1, "p1"), ("B", D2, 5, 1, "p1")]))

    def stopped(*args):
        """The old files of one date are gone, the new ones not yet in place."""
        shutil.rmtree(f"{path}/metric_date={D1}")
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(W, "replace_dates", stopped)
        W.write_metrics_daily(spark, path, _rows(spark, [("A", D1, 9, 2, "p2"), ("A", D2, 3, 2, "p2")]))
    whole = {("A", D1): Decimal(9), ("B", D1): Decimal(2), ("A", D2): Decimal(3), ("B", D2): Decimal(5)}
    W.ensure_table(spark, path, W.METRICS_DAILY_TABLE)
    assert _table(spark, path) == whole
    # a finished merge is not put in place again over later rows
    assert W.write_metrics_daily(spark, path, _rows(spark, [("B", D1, 4, 3, "p3")])) == 1
    W.ensure_table(spark, path, W.METRICS_DAILY_TABLE)
    assert _table(spark, path) == whole | {("B", D1): Decimal(4)}


def test_query_metrics_clamps_and_orders(spark):
    df = _rows(spark, [("B", D1, 1, 1, "p"), ("A", D1, 1, 1, "p"), ("A", D2, 1, 1, "p")]).drop("pull_id")
    assert [r["account_id"] for r in W.query_metrics(df, "2024-01-01", "2024-01-31", limit=0).collect()] == ["A"]
    assert W.query_metrics(df, "2024-01-01", "2024-01-31", limit=99999).count() == 3
    assert W.query_metrics(df, "2024-01-31", "2024-01-01").count() == 0
    assert [r["account_id"] for r in W.query_metrics(df, "2024-01-01", "2024-01-01").collect()] == ["A", "B"]
