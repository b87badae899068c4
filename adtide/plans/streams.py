"""Streaming jobs over a folder of landed tables, run until all of it is processed.

A stream reads a folder that files arrive in.  Each job first lays the landed table out as such a
folder, by export shard or landing day, and then returns the stream's output table.
``files_per_batch`` cuts the stream into micro-batches; without it, one takes all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtide.functions import dates
from adtide.plans import warehouse as W
from adtide.session import run_dir
from adtide.sources.tables import read_table
from adtide.streaming import incremental, pull_health, web_daily

def land_web_events(spark: SparkSession, root: str, target: str) -> None:
    """Lay the export out as one folder per shard."""
    ev = read_table(spark, root, "web_events")
    ev.hint("rebalance", "shard").write.mode("overwrite").partitionBy("shard").parquet(target)


def land_pulls(spark: SparkSession, root: str, target: str) -> None:
    """Lay the pull log out as one folder per landing day."""
    p = read_table(spark, root, "pulls").withColumn("landed_day", dates.utc_date("landed_at"))
    p.hint("rebalance", "landed_day").write.mode("overwrite").partitionBy("landed_day").parquet(target)


def stream_web_daily(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    run = run_dir(spark, "stream_web_daily")
    land_web_events(spark, root, f"{run}/landing")
    q = web_daily.start_web_daily_stream(spark, f"{run}/landing", f"{run}/web_daily", f"{run}/checkpoint",
                                         files_per_batch=files_per_batch)
    q.awaitTermination()
    return web_daily.read_web_counts(spark, f"{run}/web_daily")


def pull_health_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    run = run_dir(spark, "pull_health_stream")
    land_pulls(spark, root, f"{run}/landing")
    q = pull_health.start_pull_health_stream(spark, f"{run}/landing", f"{run}/summary", f"{run}/checkpoint", files_per_batch=files_per_batch)
    q.awaitTermination()
    return pull_health.read_summary(spark, f"{run}/summary")


def incremental_sync(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    run = run_dir(spark, "incremental_sync")
    land_pulls(spark, root, f"{run}/landing")
    q = incremental.start_incremental_sync(spark, f"{run}/landing", root, f"{run}/metrics_daily",
                                           f"{run}/checkpoint", files_per_batch=files_per_batch)
    q.awaitTermination()
    return W.read_metrics_daily(spark, f"{run}/metrics_daily")

