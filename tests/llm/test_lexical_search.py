"""Ranked lexical search against scores worked out for every pair of query and document."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import pytest

from adtide.llm import lexical_search
from adtide.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, rank int, score double"


def found_terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(documents, items, k):
    docs = [(i, Counter(found_terms(t))) for i, t in documents]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    size, length = len(docs), sum(n for _, _, n in docs)
    df = Counter(t for _, c, _ in docs for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c, n in docs:
            m = 75 + 25 * n * size // length
            score = sum(floor(1000 * log((2 * size + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in found_terms(text) if t in c)
            if score:
                scores.append((-score, i is None, i))
        rows += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:k], 1)]
    return rows


def ranked(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("k", [1, 20])
@pytest.mark.parametrize("block", [lexical_search.BLOCK_DOCUMENTS, 7])
def test_equals_brute_force(spark, documents, rows, k, block, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    items = [(1, "the of and is der"), (2, "für DIE the the the, frome that3"), (3, None), (4, ""), (5, "unseen Words"), (6, rows[1][1]), (7, "two-words 123 more")]
    got = ranked(rank_documents(spark, documents, spark.createDataFrame([(*i, 1, 0.5) for i in items], ITEMS), k))
    assert got == brute_force([r[:2] for r in rows], [i for i in items if i[1]], k)


def test_ties_null_ids_and_repeated_rows(spark):
    documents = spark.createDataFrame([(9, "alpha beta"), (3, "Alpha beta"), (None, "alpha beta"), (3, "alpha beta"), (4, "gamma"), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "alpha"), (1, "alpha"), (None, "gamma")], "item_id long, text string")
    got = rank_documents(spark, documents, items, 3).collect()
    assert sorted((r.rank, r.doc_id) for r in got if r.item_id == 1) == [(1, 3), (2, 3), (3, 9)]
    assert [(r.rank, r.doc_id) for r in got if r.item_id is None] == [(1, 4)]


def test_several_sets_of_queries_give_the_same(spark, documents, monkeypatch):
    items = spark.createDataFrame([(i, f"the of word{i} und") for i in range(12)], "item_id long, text string")
    whole = ranked(rank_documents(spark, documents, items))
    monkeypatch.setattr(lexical_search, "QUERY_CHARACTERS", 50)
    assert ranked(rank_documents(spark, documents, items)) == whole


def test_empty_tables(spark, no_documents):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert rank_documents(spark, no_documents, items).collect() == []
    assert rank_documents(spark, items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []
