"""Pull-health monitor: per platform and landing day, pulls that succeeded or failed
and pages landed.

The stream keeps a small state per pull: the earliest landing of the pull and of each of its
pages.  Of a page that landed repeatedly only the earliest landing counts, and a pull counts on the
day its first page landed, which may move when an earlier page of it arrives later.  A micro-batch
therefore reads only its own pages and the state of their pulls, and puts out by how much counts change.

The changes of each micro-batch are one small file set, named by the batch, so a repeated batch
replaces its own changes.  The summary is their sum.  A summary folder belongs to one checkpoint.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from datetime import date, datetime, timezone
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from adtide.functions import keys
from adtide.schemas import LANDED

#: Where Spark keeps keyed state; Python processors need this store.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNTS = ("ok_pulls", "error_pulls", "pages")
CHANGES = f"source string, landed_date date, {', '.join(f'{c} long' for c in COUNTS)}"
LANDING = "landed long, source string, status string"


class Landed(NamedTuple):
    """When a page landed (microseconds since 1970, UTC), and its source and status."""

    landed: int
    source: str
    status: str

    def day(self) -> date:
        return datetime.fromtimestamp(self.landed // 1_000_000, timezone.utc).date()

    def pull_count(self) -> str:
        return "ok_pulls" if self.status == "ok" else "error_pulls"


def moved(changes: Counter, old: Landed | None, new: Landed, old_count: str | None, new_count: str) -> None:
    """Count something on its new day and no longer on its old one."""
    if old is not None:
        changes[old.source, old.day(), old_count] -= 1
    changes[new.source, new.day(), new_count] += 1


class PullState(StatefulProcessor):
    """Turns the landings of one pull into changes of the counts."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", LANDING)
        self.pages = handle.getMapState("pages", "page_no int", LANDING)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        changes: Counter = Counter()
        first = Landed(*self.first.get()) if self.first.exists() else None
        earliest: dict[int, Landed] = {}
        for row in rows:
            new = Landed(row.landed, row.source or "", row.status or "")
            if row.page_no not in earliest or new < earliest[row.page_no]:
                earliest[row.page_no] = new
        for page_no, new in earliest.items():
            page = (page_no,)
            old = Landed(*self.pages.getValue(page)) if self.pages.containsKey(page) else None
            if old is None or new < old:
                self.pages.updateValue(page, tuple(new))
                moved(changes, old, new, "pages", "pages")
        new = min(earliest.values())
        if first is None or new < first:
            self.first.update(tuple(new))
            moved(changes, first, new, first and first.pull_count(), new.pull_count())
        for source, day in {place[:2] for place, n in changes.items() if n}:
            yield Row(source=source, landed_date=day, **{c: changes[source, day, c] for c in COUNTS})

    def close(self) -> None:
        pass


def count_changes(landings: DataFrame) -> DataFrame:
    """Changes of the counts from a stream of landed pages."""
    pages = landings.select("pull_id", "page_no", F.unix_micros("landed_at").alias("landed"), keys.canonical_source("source").alias("source"), "status")
    return pages.groupBy("pull_id").transformWithState(PullState(), CHANGES, "Append", "None")


def start_pull_health_stream(spark: SparkSession, pulls_landing: str, summary_path: str, checkpoint: str,
                             files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the monitor over the landed pull log at ``pulls_landing``."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(LANDED["pulls"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def apply(changes: DataFrame, batch_id: int) -> None:
        sums = changes.groupBy("source", "landed_date").agg(*[F.sum(c).alias(c) for c in COUNTS])
        sums.write.mode("overwrite").parquet(f"{summary_path}/batch={batch_id}")

    changes = count_changes(reader.parquet(pulls_landing))
    writer = changes.writeStream.outputMode("append").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The counts so far; days that lost their last page to an earlier landing have no row."""
    changes = spark.read.schema(f"{CHANGES}, batch long").parquet(summary_path)
    sums = changes.groupBy("source", "landed_date").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return sums.where(F.col("pages") > 0)
