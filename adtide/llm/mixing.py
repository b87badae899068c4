"""Mix sources to target weights by weighted fair queueing.

A source's target is its weighted share of all words, but at most ``most_repeats`` times its own
words; what it can't use is shared again among the others.  Each source queues its shuffled
documents, again and again where its target is above its size.  An entry's virtual finish time is
the source's words up to its end, divided by the source's target.  The mix is the queue of all
sources in order of finish time, cut where the total budget is used up.

Only DataFrame operations are used.  Running totals are taken within slices of the order and then
over the slices' sums, so that neither a large source nor the whole queue is sorted in one task.

Null texts have size 0 and a null source is one of its own, after all others.  Documents of size 0
are never taken.  Repeated ids are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtide.session import run_dir

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of maximal runs without white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(rows: DataFrame, keys: list[str], slice_: str, order: list[str], value: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` up to and with each row, by ``keys``, in order of ``slice_`` and then ``order``."""
    inside = F.sum(value).over(Window.partitionBy(*keys, slice_).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    sums = rows.groupBy(*keys, slice_).agg(F.sum(value).alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(*keys).orderBy(slice_)) - F.col("_sum")
    sums = sums.select(*[F.col(k).alias(f"_{k}") for k in [*keys, slice_]], before.alias("_before"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, slice_]]
    joined = rows.withColumn("_inside", inside).join(sums, same)
    return joined.select(*rows.columns, (F.col("_inside") + F.col("_before")).alias("total"))


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Add target to (source, source_size); weights repeat over the sources by code point.

    Sources reach their limit in order of limit per weight.  The level at which all targets add
    up to all words is the first one that is not above its source's own, and the highest such one.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), place))
    weighed = weighed.withColumn("limit", F.col("source_size") * float(most)).withColumn("level", F.col("limit") / F.col("weight"))
    order = Window.orderBy("level", F.col("source").isNull(), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    shared = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = weighed.withColumn("shared", shared)
    water = F.max(F.when(F.col("shared") <= F.col("level"), F.col("shared"))).over(everything)
    return levels.select("source", "source_size", F.least("limit", F.col("weight") * F.coalesce(water, F.lit(0.0))).alias("target"))


def mix(spark: SparkSession, documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS,
        seed: int = 0) -> DataFrame:
    """doc_id, size, source_size, target and taken, the words that the mix takes of the document."""
    path = run_dir(spark, "sizes")
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("draw")).write.parquet(path)
    sized = spark.read.parquet(path)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = sized.agg(F.sum("size")).first()[0] or 0
    goals = targets(sizes, weights, most).withColumnRenamed("source", "_source")

    sliced = sized.withColumn("part", F.shiftright("draw", 52))
    queue = Window.partitionBy("source", "part").orderBy("draw", "doc_id")
    queued = running_total(sliced.withColumn("number", F.row_number().over(queue)), ["source"], "part", ["number"], "size")
    queued = queued.join(goals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # A document comes round once in each pass over its source, until a pass begins after the target.
    passes = F.greatest(F.lit(1), F.least(F.lit(most), F.ceil(F.col("target") / F.nullif("source_size", F.lit(0))))).cast("int")
    finish = (F.col("turn") * F.col("source_size") + F.col("total")) / F.nullif("target", F.lit(0.0))
    entries = queued.withColumn("turn", F.explode(F.sequence(F.lit(0), passes - 1))).withColumn("finish", F.coalesce(finish, F.lit(0.0)))
    # Up to finish time 1, where targets are reached, each slice holds an equal share of the mix; later ones grow slowly.
    late = SLICES + F.floor(F.log2("finish") * SLICES)
    ordered = entries.withColumn("range", F.when(F.col("finish") < 1, F.floor(F.col("finish") * SLICES)).otherwise(late))
    ordered = running_total(ordered.withColumnRenamed("total", "queued"), [], "range", ["finish", "draw", "doc_id", "turn"], "size")
    taken = F.sum(F.when(F.col("total") <= budget, F.col("size")).otherwise(0))
    return (ordered.groupBy("source", "part", "number", "doc_id", "size", "source_size", "target").agg(taken.alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def mixed_documents(spark: SparkSession, documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it.  Rows with one id share its turns evenly."""
    turns = mix(spark, documents, weights, most).where("taken > 0").groupBy(F.col("doc_id").alias("_doc_id"))
    turns = turns.agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_turns")).where("_turns > 0")
    joined = documents.join(turns, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    return joined.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_turns")))).select(documents.columns)
