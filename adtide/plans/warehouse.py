"""Warehouse tables on Parquet: creation, upserts and the read/status routes.

Tables are folders of Parquet files partitioned by date.  An upsert reads only
the partitions the batch touches, lets the winning row of each key survive, writes
the result beside the table and then overwrites exactly those partitions (dynamic
partition overwrite).  Other accounts' rows on the same dates are kept, other dates are
never rewritten, and a stop at any point loses nothing.
Writes go by path; the folder is cluster-shared storage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.schemas import ACCOUNT_DAILY, CAMPAIGN_DAILY, MEASURES, METRICS_COLUMNS, METRICS_DAILY

# Rows that one writer puts in a date's file at most, about.
ROWS_PER_FILE = 2_000_000

_LINEAGE = [T.StructField("pull_id", T.StringType())]


@dataclass(frozen=True)
class TableSpec:
    schema: T.StructType
    key: tuple[str, ...]
    partitions: tuple[str, ...]  # the last one is the date partition


METRICS_DAILY_TABLE = TableSpec(
    T.StructType(METRICS_DAILY.fields + _LINEAGE), ("source", "account_id", "metric_date"),
    ("metric_date",))

ACCOUNT_DAILY_TABLE = TableSpec(
    T.StructType([T.StructField("platform", T.StringType())] + ACCOUNT_DAILY.fields
                 + [T.StructField("project", T.StringType()), T.StructField("dataset", T.StringType())]),
    ("project", "dataset", "platform", "account_id", "metric_date"),
    ("project", "dataset", "metric_date"))


def _fs(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def has_partitions(spark: SparkSession, path: str) -> bool:
    """True when the table folder holds at least one partition (a cheap top-level listing)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return False
    return any(st.isDirectory() and "=" in st.getPath().getName() for st in fs.listStatus(hpath))


def ensure_table(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Make the table at ``path`` ready for a writer: create it empty if none exists, or finish
    an upsert that was stopped half-way (idempotent)."""
    hpath, fs = _fs(spark, path)
    if fs.exists(hpath):
        finish_upserts(spark, path, spec)
        return
    spark.createDataFrame([], spec.schema).write.mode("ignore") \
        .partitionBy(*spec.partitions).parquet(path)


CAMPAIGN_DAILY_TABLE = TableSpec(
    T.StructType([T.StructField("platform", T.StringType())] + CAMPAIGN_DAILY.fields
                 + [T.StructField("project", T.StringType()), T.StructField("dataset", T.StringType())]),
    ("project", "dataset", "platform", "account_id", "campaign_id", "metric_date"),
    ("project", "dataset", "metric_date"))

# Dashboard rows lie apart per project and client.  ``client`` names the folder; the key itself stays in the rows,
# because a folder name cannot tell an empty key from a missing one.
CLIENT_DASHBOARD_TABLE = TableSpec(
    T.StructType([T.StructField(c, T.StringType()) for c in ("client_key", "platform", "entity_level", "account_id", "id")]
                 + [T.StructField("metric_date", T.DateType())]
                 + [T.StructField(c, T.StringType()) for c in ("name", "campaign_id")]
                 + [f for f in ACCOUNT_DAILY.fields if f.name in MEASURES]
                 + [T.StructField(c, T.StringType()) for c in ("project", "client")]),
    ("client_key", "platform", "entity_level", "account_id", "id", "metric_date"),
    ("project", "client", "metric_date"))

WAREHOUSE_TABLES = {"metrics_daily": METRICS_DAILY_TABLE, "metrics_account_daily": ACCOUNT_DAILY_TABLE,
                    "metrics_campaign_daily": CAMPAIGN_DAILY_TABLE}


def ensure_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Create the three fact tables below ``root`` if missing (idempotent); returns their
    paths.  All are partitioned by date."""
    paths = {}
    for name, spec in WAREHOUSE_TABLES.items():
        paths[name] = f"{root.rstrip('/')}/{name}"
        ensure_table(spark, paths[name], spec)
    return paths


def read_stored(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(path)


# A merge is first written whole below this folder (hidden from readers of the table), then put in place.
PENDING = "_pending"
DONE = "_DONE"


def finish_upserts(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Put merges in place that were written whole but whose run stopped before their dates were all replaced."""
    folder, fs = _fs(spark, f"{path}/{PENDING}")
    if not fs.exists(folder):
        return
    for merge in sorted(st.getPath().toString() for st in fs.listStatus(folder)):
        whole, done = (_fs(spark, f"{merge}/{name}")[0] for name in ("_SUCCESS", DONE))
        if fs.exists(whole) and not fs.exists(done):
            replace_dates(spark, path, merge, spec)
            fs.create(done).close()


def replace_dates(spark: SparkSession, path: str, merge: str, spec: TableSpec) -> None:
    """Overwrite exactly the dates that a written merge holds; doing it again changes nothing."""
    merged = spark.read.schema(spec.schema).parquet(merge)
    rows = merged.groupBy(spec.partitions[-1]).count().agg(F.count("*"), F.max("count")).first()
    # An explicit writer count writes dates in parallel (adaptive execution would put small ones
    # in one serial writer); the largest date decides into how many slices each is split.
    slices = 1 + (rows[1] or 0) // ROWS_PER_FILE
    writers = max(1, min(rows[0] * slices, spark.sparkContext.defaultParallelism * 4))
    slice_ = F.pmod(F.xxhash64(*spec.key), F.lit(slices))
    (merged.repartition(writers, *spec.partitions, slice_)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*spec.partitions).parquet(path))


def upsert(spark: SparkSession, path: str, batch: DataFrame, spec: TableSpec,
           versioned: bool = False) -> int:
    """Merge ``batch`` into the table at ``path``; returns the number of keys written.

    Duplicate batch keys resolve to the newest ``(synced_at, pull_id)``.  Matched keys
    take the batch row, new keys are inserted and nothing is deleted.  With
    ``versioned`` a batch row replaces a stored row only if it is not older.

    The merged rows of all touched dates are written beside the table before any date is
    replaced.  If a run stops in between, the next writer finishes the job first, so no stored row
    is ever lost.  One writer at a time may change a table.
    """
    ensure_table(spark, path, spec)
    cols = [f.name for f in spec.schema.fields]
    pull = F.coalesce(F.col("pull_id"), F.lit("")) if "pull_id" in cols else F.lit("")
    version = F.struct(F.col("synced_at"), pull)
    values = [c for c in cols if c not in spec.key]
    merged = b = (batch.select(*cols).groupBy(*spec.key)
                  .agg(F.max_by(F.struct(*values), version).alias("r"))
                  .select(*spec.key, "r.*", F.lit(1).alias("_from_batch")))
    merge, fs = _fs(spark, f"{path}/{PENDING}/{uuid.uuid4().hex}")
    counted = Observation()
    try:
        if has_partitions(spark, path):
            # The batch is computed once: it names the touched dates and is merged into them.
            b = b.persist(StorageLevel.MEMORY_AND_DISK)
            touched = b.select(*spec.partitions).distinct()
            day = spec.partitions[-1]
            # Partition values are bounded by the calendar (and the warehouse locations), so the
            # touched days are collected to prune the stored table's scan statically.
            days = [r[0] for r in b.select(day).distinct().collect()]
            stored = (spark.read.schema(spec.schema).parquet(path).where(F.col(day).isin(days))
                      .join(touched, list(spec.partitions), "left_semi"))
            order = F.struct(version, F.col("_from_batch")) if versioned else F.col("_from_batch")
            merged = (stored.select(*cols, F.lit(0).alias("_from_batch")).unionByName(b)
                      .groupBy(*spec.key)
                      .agg(F.max_by(F.struct(*values, "_from_batch"), order).alias("r"))
                      .select(*spec.key, "r.*"))
        merged = merged.observe(counted, F.sum("_from_batch").alias("written"))
        merged.select(*cols).write.parquet(merge.toString())
    finally:
        b.unpersist()
    written = counted.get["written"] or 0
    if written:
        replace_dates(spark, path, merge.toString(), spec)
    fs.delete(merge, True)
    return written


def write_snapshot(spark: SparkSession, path: str, rows: DataFrame, snapshot_date: str) -> DataFrame:
    """Store ``rows`` as the snapshot of a date, in place of an earlier one of the same date; returns it as stored."""
    day = F.to_date(F.lit(snapshot_date))
    dated = rows.select(day.alias("snapshot_date"), "*")
    # Only this date's folder is written, whole, also when the snapshot is empty.
    rows.write.mode("overwrite").parquet(f"{path}/snapshot_date={snapshot_date}")
    return spark.read.schema(dated.schema).option("basePath", path).parquet(path).where(F.col("snapshot_date") == day).select(*dated.columns)


# --- metrics_daily routes -------------------------------------------------------------------

def write_metrics_daily(spark: SparkSession, path: str, daily: DataFrame, versioned: bool = True) -> int:
    """Upsert daily rows (with their ``pull_id`` lineage if known) into ``metrics_daily``."""
    if "pull_id" not in daily.columns:
        daily = daily.withColumn("pull_id", F.lit(None).cast("string"))
    return upsert(spark, path, daily, METRICS_DAILY_TABLE, versioned=versioned)


def read_metrics_daily(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, METRICS_DAILY_TABLE).select(*METRICS_COLUMNS)


MAX_LIMIT = 20_000
DEFAULT_LIMIT = 5_000


def query_metrics(metrics: DataFrame, from_date: str, to_date: str, source: str | None = None,
                  account_id: str | None = None, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Rows of an inclusive date range, optional source and account, ordered by date,
    source and account; the limit is clamped to 1..20000.  A reversed range is an error
    and gives no rows."""
    n = max(1, min(int(limit), MAX_LIMIT))
    lo, hi = F.to_date(F.lit(from_date)), F.to_date(F.lit(to_date))
    out = metrics.where(F.col("metric_date").between(lo, hi) & (lo <= hi))
    if source:
        out = out.where(F.col("source") == source.strip().lower())
    if account_id:
        out = out.where(F.col("account_id") == account_id)
    return out.orderBy("metric_date", "source", "account_id").limit(n)


def source_row_counts(metrics: DataFrame) -> DataFrame:
    """Total rows and rows per source of the metrics table, as one row (one pass)."""
    s = F.col("source")
    return metrics.agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(s == name).alias(f"{name}_rows") for name in ("google", "meta", "linkedin", "ga4")])


def platform_status(platform_tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and date span per platform table; an empty or missing table still gets
    a row (0, null, null)."""
    out = None
    for name, df in platform_tables.items():
        t = df.agg(F.count("*").alias("row_count"), F.min("metric_date").alias("min_date"),
                   F.max("metric_date").alias("max_date")).select(F.lit(name).alias("platform"), "*")
        out = t if out is None else out.unionByName(t)
    return out


def date_coverage(accounts: DataFrame, metrics: DataFrame) -> DataFrame:
    """First and last stored day and stored day count per (source, account) pair."""
    cov = metrics.groupBy("source", "account_id").agg(
        F.min("metric_date").alias("min_date"), F.max("metric_date").alias("max_date"),
        F.count("*").alias("day_count"))
    j = accounts.select("source", "account_id").distinct().join(cov, ["source", "account_id"], "left")
    return j.select("source", "account_id", "min_date", "max_date",
                    F.coalesce(F.col("day_count"), F.lit(0)).cast("bigint").alias("day_count"))


def as_account_daily(daily: DataFrame) -> DataFrame:
    """Metrics rows in the per-platform account-daily shape: doubles, ``platform``."""
    return daily.select(
        F.col("source").alias("platform"), "account_id", "metric_date",
        F.col("spend").cast("double").alias("spend"), "clicks", "impressions",
        F.col("conversions").cast("double").alias("conversions"),
        F.col("conversion_value").cast("double").alias("conversion_value"), "synced_at")
