"""Ranked lexical search: every query against every document, term at a time with limited accumulators.

Documents are indexed in blocks, one row of postings each.  Within a block a query's terms are taken
from the rarest to the most frequent, and each document that a term reaches gets an accumulator.  Once the
terms that remain cannot lift a new document to the k-th best partial score, no accumulator is created any
more; those that exist are still updated exactly.  The k best documents of each block are then ranked together.

A term is a maximal run of digits, letters and non-ASCII characters, with A-Z in lower case.  With N documents
that have a term, L terms in all of them, n terms in the document, df documents with the term and tf its count in the document::

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    m      = 75 + (25 * n * N) div L
    score  = sum over the query's terms, repeats included, of weight * ((1000000000 * tf) div (1000 * tf + 12 * m))

Null and empty texts have no term: such documents are never found and such queries find nothing.  Every document
row is ranked on its own, also when ids repeat; equal scores go to the smaller id, null ids last.  Equal query rows count
once, and queries that share an id but not their text are ranked apart.  Other columns are ignored.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtide.llm import words
from adtide.session import run_dir

#: A block of documents ends with the text that brings it to this many documents or postings.
BLOCK_DOCUMENTS = 1 << 15
BLOCK_POSTINGS = 1 << 20
#: Characters of queries that are searched together; longer sets of queries are searched in several passes.
QUERY_CHARACTERS = 8 << 20
TF_WEIGHT = 75

#: Keeps bytes of terms, with A-Z in lower case, and makes all others a space.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

BLOCKS = ("documents long, terms long, doc_id array<long>, length array<long>, "
          "term array<int>, docs array<int>, doc array<int>, tf array<int>")
_LONGS, _INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
_BLOCK_COLUMNS = pa.schema([("documents", pa.int64()), ("terms", pa.int64()), ("doc_id", _LONGS), ("length", _LONGS),
                            ("term", _INTS), ("docs", _INTS), ("doc", _INTS), ("tf", _INTS)])
_FOUND = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms(text: str | bytes | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    text = text.encode() if isinstance(text, str) else text or b""
    return text.translate(_TERM_BYTES).split()


class Postings:
    """Postings of the wanted terms in one block of documents, while it is built."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.vocabulary = vocabulary
        self.ids: list[int | None] = []
        self.lengths: list[int] = []
        self.documents = self.terms = 0
        self.term, self.doc, self.tf = array("i"), array("i"), array("i")

    def add(self, doc_id: int | None, text: bytes | None) -> None:
        own = terms(text)
        self.documents += bool(own)
        self.terms += len(own)
        counts = Counter(filter(None, map(self.vocabulary.get, own)))
        if counts:
            self.term.extend(counts.keys())
            self.tf.extend(counts.values())
            self.doc.extend([len(self.ids)] * len(counts))
            self.ids.append(doc_id)
            self.lengths.append(len(own))

    def full(self) -> bool:
        return len(self.ids) >= BLOCK_DOCUMENTS or len(self.term) >= BLOCK_POSTINGS

    def row(self) -> pa.RecordBatch:
        order = np.argsort(np.asarray(self.term), kind="stable")
        term, docs = np.unique(np.asarray(self.term), return_counts=True)
        doc, tf = np.asarray(self.doc)[order], np.asarray(self.tf)[order]
        values = [[self.documents], [self.terms], [self.ids], [self.lengths], [term], [docs.astype(np.int32)], [doc], [tf]]
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, _BLOCK_COLUMNS)], schema=_BLOCK_COLUMNS)


def index(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Blocks of all documents; postings only of the terms in ``vocabulary``, which numbers them from 1."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Postings(shared.value)
        for batch in words.chunks(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                block.add(doc_id, text)
                if block.full():
                    yield block.row()
                    block = Postings(shared.value)
        yield block.row()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(run, BLOCKS)


class Query(NamedTuple):
    """A query's terms by rarity, and how often it holds each."""

    term: np.ndarray
    repeats: np.ndarray


class Best(NamedTuple):
    """Documents by falling score, then id; ``unknown`` marks null ids."""

    score: np.ndarray
    unknown: np.ndarray
    doc_id: np.ndarray


NONE = Best(np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))


def best(found: list[Best], k: int) -> Best:
    """The k best of several lists."""
    score, unknown, ids = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort([ids, unknown, -score])[:k]
    return Best(score[order], unknown[order], ids[order])


def search_block(queries: list[Query], impact: np.ndarray, doc: np.ndarray, first: dict[int, tuple[int, int]], documents: int,
                 k: int, known: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the documents of one block that may be among its k best, and their exact scores.

    ``first`` gives each term's slice of ``doc`` and ``impact``; ``known`` each query's k-th best score elsewhere.
    """
    most = {term: int(impact[a:b].max()) for term, (a, b) in first.items()}
    score = np.zeros(documents, np.int64)
    for query, least in zip(queries, known):
        own = [(*first[t], r, most[t] * r) for t, r in zip(query.term.tolist(), query.repeats.tolist()) if t in first]
        bound = sum(x[3] for x in own)
        score[:] = 0
        creating = True
        for a, b, repeats, top in own:
            # A document without accumulator can still reach `bound`; an equal score may win by its id.
            if creating and bound < least:
                creating = False
            if creating:
                score[doc[a:b]] += impact[a:b] * repeats
                if np.count_nonzero(score) >= k:
                    least = max(least, int(np.partition(score, -k)[-k]))
            else:
                reached = doc[a:b]
                held = score[reached] > 0
                score[reached[held]] += impact[a:b][held] * repeats
            bound -= top
        found = np.flatnonzero(score >= max(least, 1))
        yield found, score[found]


def search(blocks: DataFrame, queries: list[Query], weight: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """query, doc_id and score: at least the k best documents of each query, from every task."""
    shared = blocks.sparkSession.sparkContext.broadcast((queries, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = shared.value
        top = [NONE] * len(queries)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, lengths, term, docs, doc, tf = (batch.column(c)[i].values for c in ("doc_id", "length", "term", "docs", "doc", "tf"))
                if not len(term):
                    continue
                unknown, ids = ids.is_null().to_numpy(False), ids.fill_null(0).to_numpy()
                term, docs, doc, tf = term.to_numpy(), docs.to_numpy(), doc.to_numpy(), tf.to_numpy().astype(np.int64)
                m = TF_WEIGHT + 25 * lengths.to_numpy() * documents // length
                impact = np.repeat(weight[term], docs) * (1_000_000_000 * tf // (1000 * tf + 12 * m[doc]))
                ends = np.cumsum(docs).tolist()
                first = dict(zip(term.tolist(), zip([0, *ends], ends)))
                known = [int(b.score[k - 1]) if len(b.score) == k else 0 for b in top]
                for q, (found, score) in enumerate(search_block(queries, impact, doc, first, len(ids), k, known)):
                    if len(found):
                        top[q] = best([top[q], Best(score, unknown[found], ids[found])], k)
        for q, b in enumerate(top):
            if len(b.score):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(b.score), q, np.int32)), pa.array(b.doc_id, mask=b.unknown), pa.array(b.score)], schema=_FOUND)

    return blocks.select("doc_id", "length", "term", "docs", "doc", "tf").mapInArrow(run, "query int, doc_id long, score long")


def rank_block(spark: SparkSession, documents: DataFrame, queries: list[tuple[int, str]], k: int) -> DataFrame:
    """Search one bounded set of queries."""
    counts = [Counter(terms(text)) for _, text in queries]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counts)), 1)}
    path = run_dir(spark, "postings")
    index(documents, vocabulary).write.parquet(path)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    size, length = blocks.agg(F.sum("documents"), F.sum("terms")).first()
    df = np.zeros(len(vocabulary) + 1, np.int64)
    held = blocks.select(F.explode(F.arrays_zip("term", "docs")).alias("t")).groupBy("t.term").agg(F.sum("t.docs"))
    for term, n in held.collect():
        df[term] = n
    weight = np.array([floor(1000 * log((2 * (size or 0) + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    ordered = []
    for own in counts:
        term = np.array([vocabulary[t] for t in own], np.int64)
        order = np.lexsort([term, df[term]])
        ordered.append(Query(term[order], np.array(list(own.values()), np.int64)[order]))
    found = search(blocks, ordered, weight, size or 0, length or 1, k)
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))).where(F.col("rank") <= k)
    ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], "query int, item_id long")
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(spark: SparkSession, documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score: the k best documents (doc_id, text) of each query (item_id, text).

    Queries are searched in sets of about ``QUERY_CHARACTERS``; each set reads the documents once.
    """
    wanted = queries.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    characters = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    sets = 1 + characters // QUERY_CHARACTERS
    found = None
    for i in range(sets):
        own = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == i).collect()
        ranked = rank_block(spark, documents, sorted(map(tuple, own), key=repr), k)
        found = ranked if found is None else found.unionByName(ranked)
    return found
