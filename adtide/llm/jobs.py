"""Runnable jobs over a folder of tables: each takes a session and the folder, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm import decontamination, language, lexical_search, mixing, near_copies, page_text, pitman_yor, quality, sampling, token_files, top_scores, toxicity

TOKENIZER = "byte_bpe_50k.json"
#: Documents whose id's checksum leaves this remainder are never learned from, so they can test a model.
HELD_OUT = 2
HELD_OUT_OF = 4
GOOD_QUALITY = 0.7


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(parts: int = HELD_OUT_OF, remainder: int = HELD_OUT) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files and return each document's place, length and checksum in them."""
    return token_files.tokenized_documents(spark, table(spark, root, "documents"), tokenizer_path())


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model learned from four fifths of them."""
    scored = pitman_yor.score_texts(spark, table(spark, root, "documents"), ~held_out(5, 1))
    return scored.select("doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Chance of good quality of every document."""
    documents = table(spark, root, "documents")
    known = table(spark, root, "labels").where(~held_out())
    net = quality.fit(sampling.labelled_sample(documents, known, "quality", quality.SAMPLE_DOCUMENTS))
    scored = quality.score_quality(spark, documents, net)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by target weights takes of every document."""
    return mixing.mix(spark, table(spark, root, "documents"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return near_copies.near_copy_groups(spark, table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from labelled documents that are not held out."""
    documents = table(spark, root, "documents")
    models = language.fit(language.sample(documents.where(~held_out())))
    found = language.identify(spark, documents, models)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return top_scores.top_scores(spark, table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents graded as toxic, with their expected severity."""
    documents = table(spark, root, "documents")
    grader = toxicity.fit(sampling.labelled_sample(documents, table(spark, root, "labels"), "toxic", toxicity.SAMPLE_DOCUMENTS))
    return toxicity.grade(spark, documents, grader).where("toxic")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, also one with other numbers, names or units."""
    return decontamination.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def benchmark_searches(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that rank highest for every benchmark item."""
    return lexical_search.rank_documents(spark, table(spark, root, "documents"), table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    found = page_text.extract_text(spark, table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
