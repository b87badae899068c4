"""The corpus pipeline as a whole, on made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, documents, tmp_path):
    leak = " ".join(f"word{i}" for i in range(30))
    more = spark.createDataFrame([(500, leak + " of the and to in is that", "en", "s0", 0, 1, "x", 2)], documents.schema)
    documents.union(more).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = {r[0] for r in docs.select("doc_id").collect()}
        assert name == "token_ids" or docs.columns == documents.columns
    assert not kept["language"] & {300, 301, 302, 303} and set(range(160)) <= kept["language"]
    assert {1, 200} <= kept["near_copies"] and not kept["near_copies"] & {201, 202, 400, 401}
    assert kept["near_copies"] - kept["benchmark"] == {500}
    assert kept["mixing"] == kept["token_ids"] <= kept["benchmark"]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_stages_choose_rows_not_ids(spark, tmp_path):
    """Null and repeated ids: copies and leaks go, other texts with the same id stay."""
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    rows = [(3, text("long")), (5, text("long")), (5, text("clean")), (None, text("long")), (None, text("other")), (None, text("leak")), (7, text("leak") + " end"), (7, text("seven"))]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, text("leak", 50))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    single = stages["near_copies"](spark, docs.union(docs), str(tmp_path))
    kept = lambda df: sorted(((r.doc_id, r.text.split()[0]) for r in df.collect()), key=repr)
    assert [k for k in kept(single) if k[1] != "leak0"] == [(3, "long0"), (5, "clean0"), (7, "seven0"), (None, "other0")]
    assert kept(stages["benchmark"](spark, docs, str(tmp_path))) == [(3, "long0"), (5, "clean0"), (5, "long0"), (7, "seven0"), (None, "long0"), (None, "other0")]
    assert stages["language"](spark, docs, str(tmp_path)).count() == len(rows)


def test_empty_documents(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "some text")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
