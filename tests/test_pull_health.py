"""The pull-health table is the same however the landings are cut into batches."""

from __future__ import annotations

import datetime as dt

import pytest

from adtide.schemas import LANDED
from adtide.streaming import pull_health as H
from helpers import pull


def at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2025, 7, day, hour, tzinfo=dt.timezone.utc)


# Made-up landings: pages of one day, a page replayed a day later, and a late first page of an older pull.
LANDINGS = [("a", 1, " Google", "ok", at(1, 5)), ("b", 1, "meta", "error", at(1, 6)), ("a", 2, "google", "ok", at(1, 7)),
            ("a", 1, "google", "ok", at(2, 5)), ("c", 2, "google", "ok", at(3, 1)), ("c", 1, "google", "ok", at(2, 23))]
WANT = {("google", dt.date(2025, 7, 1), 1, 0, 2), ("meta", dt.date(2025, 7, 1), 0, 1, 1),
        ("google", dt.date(2025, 7, 2), 1, 0, 1), ("google", dt.date(2025, 7, 3), 0, 0, 1)}


@pytest.mark.parametrize("cuts", [[], [1], [2, 3], [1, 2, 3, 4, 5]])
@pytest.mark.parametrize("reverse", [False, True])
def test_all_batch_splits_agree(spark, tmp_path, cuts, reverse):
    landing, summary, checkpoint = (str(tmp_path / name) for name in ("landing", "summary", "checkpoint"))
    landings = LANDINGS[::-1] if reverse else LANDINGS
    parts = [landings[a:b] for a, b in zip([0, *cuts], [*cuts, len(landings)])]

    def land(part):
        rows = [pull(pull_id, source, "1", "account", "2025-07-01", "2025-07-01", "2025-07-01", status=status, page_no=page, landed_at=landed.isoformat())
                for pull_id, page, source, status, landed in part]
        spark.createDataFrame(rows, LANDED["pulls"]).coalesce(1).write.mode("append").parquet(landing)

    def run():
        H.start_pull_health_stream(spark, landing, summary, checkpoint, files_per_batch=1).awaitTermination()
        return {tuple(r) for r in H.read_summary(spark, summary).collect()}

    for part in parts:
        land(part)
    assert run() == WANT
    land(parts[-1])  # the last pages land again after a stop
    assert run() == WANT
