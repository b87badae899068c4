"""Exact top-k inner products in three phases with a uniform threshold.

The dimensions of all vectors are split into lists; a candidate's score is the sum of its parts.
First, each block of candidates returns the exact scores of the best entries of each list.  The
k-th best of these per query is a safe cutoff: a candidate that beats it must reach the cutoff divided by
the number of lists in at least one list.  Second, the cutoffs are sent to all blocks, which collect
the entries that reach it.  Third, only those are scored over all dimensions and ranked.

Vectors that are null, or hold a null or non-finite component, take no part; shorter vectors
count as followed by zeros.  A query's own id is no candidate.  Equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.session import run_dir

SCALE = 256
LISTS = 4
BLOCK = 4096
QUERY_BLOCK = 1024
#: Above this, sums of products could leave the whole numbers that a double holds exactly.
EXACT = 2.0 ** 53


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the components times SCALE, rounded down, of every usable vector."""
    parts = F.col("embedding").cast("array<double>")
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(parts, lambda x: F.floor(x * SCALE))
    return vectors.where(F.col("embedding").isNotNull() & usable).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Whole inner products: in floating point where that is exact, otherwise in integers."""
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * max(1, queries.shape[1])
    if largest < EXACT:
        return (queries @ candidates.T).astype(np.int64)
    return queries.astype(np.int64) @ candidates.astype(np.int64).T


def best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows of each query."""
    order = np.lexsort([vec_id, -score, query])
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    keep = order[rank < k]
    return pd.DataFrame({"query_id": query[rank < k], "vec_id": vec_id[keep], "score": score[keep]})


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int, lists: int) -> pd.DataFrame:
    """One block of queries against one block of candidates; with cutoffs if the queries carry them."""
    width = max(queries["vector"].map(len).max(), candidates["other"].map(len).max(), lists)
    q, c = matrix(queries["vector"], width), matrix(candidates["other"], width)
    ids, others = queries["vec_id"].to_numpy(), candidates["other_id"].to_numpy()
    parts = np.array_split(np.arange(width), lists)
    chosen = np.zeros((len(q), len(c)), bool)
    cutoff = queries["cutoff"].to_numpy() if "cutoff" in queries else None
    for part in parts:
        score = products(q[:, part], c[:, part])
        if cutoff is None:
            top = np.argpartition(-score, min(k, len(c) - 1), axis=1)[:, :k + 1]
            np.put_along_axis(chosen, top, True, axis=1)
        else:
            # Without a cutoff fewer than k candidates are known, so all are collected.
            chosen |= score * float(lists) >= np.where(np.isnan(cutoff), -np.inf, cutoff)[:, None]
    chosen &= ids[:, None] != others[None, :]
    row, column = np.nonzero(chosen)
    total = products(q, c)[row, column] if len(row) * 8 > chosen.size else np.concatenate(
        [np.einsum("ij,ij->i", q[a].astype(np.int64), c[b].astype(np.int64)) for a, b in
         zip(np.array_split(row, len(row) // BLOCK + 1), np.array_split(column, len(row) // BLOCK + 1))])
    if cutoff is not None:
        keep = ~(total < cutoff[row])
        row, column, total = row[keep], column[keep], total[keep]
    return best(ids[row], others[column], total, k)


def top_scores(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5, lists: int = LISTS) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best other vectors.

    ``is_query`` is a condition on vec_id.  Each block of queries meets each block of candidates
    in a task of its own, so neither side is ever held whole.
    """
    path = run_dir(spark, "vectors")
    whole_vectors(vectors).write.parquet(path)
    whole = spark.read.schema("vec_id long, vector array<long>").parquet(path)
    queries = whole.where(is_query)
    blocks = max(1, -(-whole.count() // BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("query_block")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    candidates = whole.select(F.col("vec_id").alias("other_id"), F.col("vector").alias("other"), block.alias("other_block"), everywhere.alias("for_block"))

    def search(queries: DataFrame) -> DataFrame:
        spread = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

        def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            return search_block(left, right, k, lists) if len(left) and len(right) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

        found = (spread.groupBy("query_block", "block").cogroup(candidates.groupBy("for_block", "other_block"))
                 .applyInPandas(run, "query_id long, vec_id long, score long"))
        ranked = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))), 1, k)
        return found.groupBy("query_id").agg(ranked.alias("best"))

    first = search(queries.select("vec_id", "vector", query_block))
    cutoffs = first.select(F.col("query_id").alias("vec_id"), F.when(F.size("best") >= k, -F.get("best", F.lit(k - 1))["low"]).cast("double").alias("cutoff"))
    exact = search(queries.join(cutoffs, "vec_id", "left").select("vec_id", "vector", "cutoff", query_block))
    return exact.select("query_id", F.posexplode("best").alias("place", "entry")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "entry.vec_id", (-F.col("entry.low")).alias("score"))
