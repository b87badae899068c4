"""Bounded samples of labelled documents, from which classifiers are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of longer documents only passages are learned from, so that a sample's bytes are bounded.
MOST_CHARS = 20_000
PASSAGES = 10
#: More values than this are no labels of a classifier.
MOST_LABELS = 100


def excerpt(text: str, doc_id: str) -> Column:
    """The text, or if it is longer than MOST_CHARS, one passage from each of PASSAGES equal parts, placed by the hash of the id."""
    size = MOST_CHARS // PASSAGES
    part = F.floor(F.length(text) / PASSAGES)
    start = lambda i: part * i + F.pmod(F.xxhash64(doc_id, F.lit(i)), part - size + 1) + 1
    passages = [F.substring(F.col(text), start(i).cast("int"), F.lit(size)) for i in range(PASSAGES)]
    return F.when(F.length(text) <= MOST_CHARS, F.col(text)).otherwise(F.concat_ws("\n", *passages))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int) -> list[tuple[str, int]]:
    """About ``size`` (text, label) rows of each label value, and never over a few more.

    Documents are chosen by the hash of id and text, so reruns agree.  Null labels and texts and labels
    of unknown documents are left out; a document with several labels counts once for each.  A column of more
    than ``MOST_LABELS`` values is an error.
    """
    marks = labels.where(F.col(label).isNotNull()).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    share = marks.groupBy("label").agg((F.lit(float(size)) / F.count("*")).alias("share"))
    if share.limit(MOST_LABELS + 1).count() > MOST_LABELS:
        raise ValueError(f"column {label} holds over {MOST_LABELS} values")
    draw = F.pmod(F.xxhash64(F.lit(label), "_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = marks.join(F.broadcast(share), "label").where(draw < F.col("share")).select("_id", "label")
    rows = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    found = rows.join(F.broadcast(chosen), rows.doc_id == F.col("_id")).select(excerpt("text", "_id").alias("text"), "label")
    return sorted((r.text, r.label) for r in found.collect())
