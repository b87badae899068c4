"""Live web counts: sessions, page views and conversion events per property and event
day, kept current as export shards arrive.

A stateful streaming aggregation (keyed by property and event day, no watermark, so a
late event still updates its own day) emits the changed totals of each micro-batch;
they replace the stored rows by key, which makes a replayed batch harmless.  The
aggregation combines map-side, so a hot property is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adtide.functions import dates, keys
from adtide.operators.daily import WEB_CONVERSION_EVENTS, WEB_PAGE_VIEW_EVENT, WEB_SESSION_EVENT
from adtide.plans import warehouse as W
from adtide.schemas import LANDED

WEB_COUNTS_TABLE = W.TableSpec(
    T.StructType([T.StructField("account_id", T.StringType()), T.StructField("metric_date", T.DateType()),
                  T.StructField("clicks", T.LongType()), T.StructField("impressions", T.LongType()),
                  T.StructField("conversions", T.LongType()),
                  T.StructField("synced_at", T.TimestampType())]),
    ("account_id", "metric_date"), ("metric_date",))


def web_counts_stream(events: DataFrame) -> DataFrame:
    name = F.col("event_name")
    return (events.select(keys.property_id("account_id").alias("account_id"),
                          dates.compact_date("event_date").alias("metric_date"), "event_name")
            .groupBy("account_id", "metric_date")
            .agg(F.count_if(name == WEB_SESSION_EVENT).alias("clicks"),
                 F.count_if(name == WEB_PAGE_VIEW_EVENT).alias("impressions"),
                 F.count_if(name.isin(*WEB_CONVERSION_EVENTS)).alias("conversions")))


def start_web_daily_stream(spark: SparkSession, events_landing: str, table_path: str, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the landed export shards at ``events_landing``."""
    schema = T.StructType([f for f in LANDED["web_events"].fields if f.name != "shard"]
                          + [T.StructField("shard", T.StringType())])
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = web_counts_stream(reader.parquet(events_landing))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("synced_at", F.current_timestamp()).persist()
        try:
            W.upsert(batch.sparkSession, table_path, batch, WEB_COUNTS_TABLE)
        finally:
            batch.unpersist()

    W.ensure_table(spark, table_path, WEB_COUNTS_TABLE)
    writer = counts.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_web_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return W.read_stored(spark, table_path, WEB_COUNTS_TABLE).select(
        "account_id", "metric_date", "clicks", "impressions", "conversions")
