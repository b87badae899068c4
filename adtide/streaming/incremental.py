"""Incremental sync: merge each newly landed pull into ``metrics_daily``.

The pull log is read as a file stream; every micro-batch computes the daily rows of
its usable pulls from the fact tables (re-read per batch, so newly landed facts are
visible), deduplicates them to the newest pull per key and upserts them with the
version rule (a row never replaces one written from a newer pull).  The merge keeps
the maximum version per key, so replays, restarts and out-of-order landings all end
in the same table as the batch sync.  No watermark: restated days may arrive
arbitrarily late and must still replace older values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtide.operators import daily as D
from adtide.operators.pulls import rows_of
from adtide.plans import warehouse as W
from adtide.schemas import LANDED, METRICS_COLUMNS
from adtide.sources.tables import Landing


class _BatchLanding(Landing):
    """One micro-batch of the pull log and the facts of its pulls.

    The batch's least and greatest pull id are pushed down to the scan: facts land in files by
    pull, so Parquet skips the files and row groups of all other pulls.
    """

    def __init__(self, spark: SparkSession, root: str, pulls: DataFrame):
        super().__init__(spark, root)
        self._pulls = pulls
        self._span = tuple(pulls.agg(F.min("pull_id"), F.max("pull_id")).first())

    def __getattr__(self, name: str) -> DataFrame:
        if name == "pulls":
            return self._pulls
        return rows_of(super().__getattr__(name).where(F.col("pull_id").between(*self._span)), self._pulls)


def merge_pulls(spark: SparkSession, root: str, table_path: str, pulls: DataFrame) -> int:
    """Merge the daily rows of a set of landed pulls into ``metrics_daily``."""
    L = _BatchLanding(spark, root, pulls)
    return W.write_metrics_daily(spark, table_path, D.all_pull_daily(L).select(*METRICS_COLUMNS, "pull_id"), versioned=True)


def start_incremental_sync(spark: SparkSession, pulls_landing: str, facts_root: str, table_path: str,
                           checkpoint: str, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream over the landed pull log at ``pulls_landing``."""
    reader = spark.readStream.schema(LANDED["pulls"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(pulls_landing)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                merge_pulls(batch.sparkSession, facts_root, table_path, batch)
        finally:
            batch.unpersist()

    W.ensure_table(spark, table_path, W.METRICS_DAILY_TABLE)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
