"""Job-level behaviours on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from adtide.operators import daily as D
from adtide.plans import jobs
from adtide.sources.tables import Landing


def test_unknown_client_scopes_to_nothing(spark, root):
    assert jobs.scope_to_client(spark, root, client_key="  Nobody ").count() == 0
    flagship = jobs.scope_to_client(spark, root, client_key=" FLAGSHIP ")
    assert flagship.count() > 0
    assert {r["source"] for r in flagship.select("source").distinct().collect()} <= {"google", "meta", "linkedin", "ga4"}


def test_query_metrics_filters_by_source_and_account(spark, root):
    rows = jobs.query_metrics(spark, root, source=" Google ").collect()
    assert rows and {r["source"] for r in rows} == {"google"}
    acct = rows[0]["account_id"]
    one = jobs.query_metrics(spark, root, source="google", account_id=acct).collect()
    assert {r["account_id"] for r in one} == {acct}
    assert [r["metric_date"] for r in one] == sorted(r["metric_date"] for r in one)


def test_landing_batches_cover_the_daily_series(spark, root):
    L = Landing(spark, root)
    batches = jobs.landing_batches(L)
    counts = jobs.batch_key_counts(batches)
    assert counts.agg(F.min("keys_written")).first()[0] > 0
    keys = batches.select("source", "account_id", "metric_date").distinct()
    assert keys.count() == D.paid_daily(L).count()


def test_sync_outcomes_report_every_client_and_platform(spark, root):
    out = jobs.sync_outcomes(spark, root).collect()
    clients = {r["client_key"] for r in jobs.load_sync_clients(spark, root).collect()}
    assert {(r["client_key"], r["platform"]) for r in out} == {(c, p) for c in clients
                                                               for p in ("google", "meta", "linkedin")}
    for r in out:
        assert (r["status"] == "skipped") == (r["account_id"] is None)
        assert (r["error"] is None) == (r["status"] != "failed")
        assert r["error"] is None or len(r["error"]) <= 500
