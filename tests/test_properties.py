"""Properties of the key and preset rules over generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtide.functions import dates, keys

IDS = st.text(alphabet="0123456789-: \tabc", min_size=0, max_size=14)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(IDS, min_size=1, max_size=40))
def test_canonical_google_and_linkedin_ids_are_idempotent(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    for src in ("google", "linkedin"):
        once = df.select(keys.canonical_account(F.lit(src), F.col("raw")).alias("c"))
        twice = once.select("c", keys.canonical_account(F.lit(src), F.col("c")).alias("cc")).collect()
        assert all(r["c"] == r["cc"] for r in twice)


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["last-7-days", "LAST_30_DAYS", "last_90_days", " Last-180-Days",
                                           "this_month", "LAST-MONTH", "", None, "yesterday"]),
                          st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2030, 12, 31))),
                min_size=1, max_size=60))
def test_presets_give_windows_ending_on_or_before_as_of(spark, cases):
    df = spark.createDataFrame(cases, "preset string, as_of date")
    resolved, fallback, start, end = dates.resolve_preset(dates.preset_key("preset"), F.col("as_of"))
    rows = df.select("preset", "as_of", resolved.alias("k"), fallback.alias("fb"), start.alias("s"),
                     end.alias("e")).collect()
    for r in rows:
        assert r["s"] <= r["e"] <= r["as_of"]
        assert r["fb"] == (r["preset"] == "yesterday")
        if r["k"] == "LAST_7_DAYS":
            assert (r["e"] - r["s"]).days == 6
