"""Ad-hoc SQL runs whole queries and nothing else."""

from __future__ import annotations

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from adtide.functions import keys, media
from adtide.plans.adhoc import run_sql


def test_rows_are_capped_only_on_request(spark):
    assert run_sql(spark, "SELECT * FROM range(5000) -- all of them").count() == 5000
    assert [r.id for r in run_sql(spark, "SELECT * FROM range(50) WHERE id < :top ORDER BY id DESC;", {"top": 9}, 2).collect()] == [8, 7]


@pytest.mark.parametrize("sql", ["SELECT * FROM range(9)) AS q --", "DROP VIEW IF EXISTS x", "INSERT INTO x VALUES (1)"])
def test_other_statements_are_refused(spark, sql):
    with pytest.raises(ParseException):
        run_sql(spark, sql, None, 10)


def test_media_urns_with_escapes_are_found(spark):
    body = r'{"a": "\n urn:li:video:1", "urn:li:video:2": "say \"urn:li:video:3\"", "b": ["\turn:li:image:4 ", {"c": "see urn:li:video:5"}]}'
    df = spark.createDataFrame([(body,), ("{bad",), (None,)], "body string")
    assert [r[0] for r in df.select(media.media_urns(F.col("body"))).collect()] == [["urn:li:video:1", "urn:li:image:4"], [], []]


def test_repeated_prefixes_leave_canonical_social_ids(spark):
    df = spark.createDataFrame([("act_act_5",), (" ACT_ 42 ",), ("urn: 7",), ("x:act_8",)], "raw string")
    assert [r[0] for r in df.select(keys.meta_account("raw")).collect()] == ["5", "42", "7", "8"]
