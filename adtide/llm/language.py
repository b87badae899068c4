"""Language identification by character models, one interpolated Kneser-Ney model per language.

The models are fitted on a bounded sample of labelled documents.  All models share sorted hash
arrays: for each order, the hashes of its character sequences and one column of log
probabilities per language.  A text gets the language with the lowest cross-entropy per
character.  It is rejected if it has no letter, or if its cross-entropy, and that of most of its passages, is above
what the language's own documents show.

Null and empty texts have no letter, so their language is ``und`` with score 0.  Columns other than
doc_id and text are ignored when languages are predicted.  Without any labelled row, all are ``und``.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm.sampling import excerpt
from adtide.llm.words import MULTIPLIER, chunks, hash_spans, words

UNKNOWN = "und"
ORDER = 4
#: Documents per language from which the models are fitted.
SAMPLE_DOCUMENTS = 400
#: Characters after which a text is as sure as a longer one, and standard errors allowed to short texts.
SURE_CHARS = 60
ERRORS_ALLOWED = 6.0
#: Share of the calibration texts that set the limit of rejection; the oddest ones, such as texts in two languages, do not.
CALIBRATED = 0.95
#: Words of the passages by which a text in several languages is told from one in an unknown language.
PASSAGE_WORDS = 40


class Models(NamedTuple):
    """``keys[n]``: sorted hashes of n+1 characters; ``logs[n]``: their log probabilities; ``back[n]``: log weight of going from contexts ``contexts[n]`` to the next lower order."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    back: list[np.ndarray]
    unseen: float
    limit: np.ndarray


@functools.cache
def letters() -> np.ndarray:
    """Each code point's lower-case letter; a blank for what is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)], np.uint32)


def characters(words_: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words, each after enough blanks to forget the word before it.

    Also the positions that count (letters, and the blank that ends a run of them), and each
    word's first one among these.
    """
    gap = " " * ORDER
    codes = letters()[np.frombuffer("".join([gap + w for w in words_] + [gap]).encode("utf-32-le", "replace"), np.uint32)]
    letter = codes != 32
    scored = letter.copy()
    scored[1:] |= letter[:-1]
    at = np.flatnonzero(scored)
    # A word's closing blank is the first one of the next gap.
    return codes, at, np.searchsorted(at, np.cumsum([0, *(len(w) + ORDER for w in words_)]) + 1)


def hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each position; characters before the start count as blanks."""
    padded = np.concatenate([np.full(order - 1, 32, np.uint32), codes]).astype(np.uint64)
    h = np.full(len(codes), order, np.uint64)
    for i in range(order):
        h = (h ^ padded[i:len(padded) - order + 1 + i]) * MULTIPLIER
        h ^= h >> np.uint64(29)
    return h


def fit(rows: list[tuple[str, str]]) -> Models:
    """Fit a model for each language of (language, text) rows; a fifth of them, chosen by hash, only sets the limits of rejection.

    A language whose texts hold no letters says nothing about its words and gets no model.
    """
    languages = sorted({language for language, _ in rows})
    texts = {l: sorted((t for language, t in rows if language == l), key=lambda t: zlib.crc32(t.encode())) for l in languages}
    codes = {l: characters(" ".join(t[len(t) // 5:]).split())[:2] for l, t in texts.items()}
    codes = {l: (c, at) for l, (c, at) in codes.items() if (c[at] != 32).any()}
    languages, texts = list(codes), {l: texts[l] for l in codes}
    alphabet = len(np.unique(np.concatenate([c for c, _ in codes.values()]))) + 1 if codes else 1
    grams = {l: [sequences(c, at, n) for n in range(1, ORDER + 1)] for l, (c, at) in codes.items()}
    keys = [np.unique(np.concatenate([g[n][0][0] for g in grams.values()] or [np.zeros(0, np.uint64)])) for n in range(ORDER)]
    contexts = [np.unique(np.concatenate([g[n][0][1] for g in grams.values()] or [np.zeros(0, np.uint64)])) for n in range(ORDER)]
    logs = [np.zeros((len(k), len(languages)), np.float32) for k in keys]
    back = [np.zeros((len(k), len(languages)), np.float32) for k in contexts]
    for column, gram in enumerate(grams.values()):
        # The lower-order sequence and its continuation count: the number of characters seen before it.
        lower = [np.full(len(k), 1 / alphabet) for k in keys]
        for n in range(ORDER):
            (key, context, suffix), count = gram[n]
            if n < ORDER - 1:
                longer = gram[n + 1][0][2]
                count = np.bincount(np.searchsorted(key, longer), minlength=len(key))[:len(key)]
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            place = np.searchsorted(contexts[n], context)
            total, kinds = np.bincount(place, count, len(contexts[n])), np.bincount(place, count > 0, len(contexts[n]))
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            own = np.zeros(len(keys[n]))
            own[np.searchsorted(keys[n], key)] = np.maximum(count - discount, 0) / np.maximum(total[place], 1)
            # Sequences seen in another language only fall back, so that one look-up serves all languages.
            at, below = union_links(grams, keys, contexts, n)
            base = lower[n - 1][below] if n else np.full(len(keys[n]), 1 / alphabet)
            lower[n] = own + weight[at] * base
            logs[n][:, column], back[n][:, column] = np.log(lower[n]), np.log(weight)
    models = Models(languages, keys, logs, contexts, back, float(np.log(1 / alphabet)), np.full(len(languages), np.inf))
    for column, own in enumerate(texts.values()):
        entropy, letters_ = cross_entropy(models, pa.array(own[:max(1, len(own) // 5)]))
        known = entropy[letters_ > 0, column]
        models.limit[column] = np.quantile(known, CALIBRATED) * 1.25 if len(own) >= 50 and len(known) else np.inf
    return models


def sequences(codes: np.ndarray, at: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct sequences of ``order`` characters, of their contexts and of their suffixes; and their counts."""
    key, index, count = np.unique(hashes(codes, order)[at], return_index=True, return_counts=True)
    index, blank = at[index], np.zeros(len(codes), np.uint64)
    context = np.append(np.uint64(0), hashes(codes, order - 1)[:-1]) if order > 1 else blank
    suffix = hashes(codes, order - 1) if order > 1 else blank
    return np.stack([key, context[index], suffix[index]]), count


def union_links(grams: dict, keys: list, contexts: list, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each sequence of any language: the place of its context, and of the sequence without its first character."""
    rows = np.concatenate([g[n][0] for g in grams.values()], axis=1)
    _, index = np.unique(rows[0], return_index=True)
    return np.searchsorted(contexts[n], rows[1][index]), np.searchsorted(keys[n - 1], rows[2][index]) if n else index


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted key, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return place, sorted_keys[place] == wanted


def cross_entropy(models: Models, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per character of each text under each model, and each text's number of letters.

    A word's probability does not depend on other words, so each distinct word is scored once.
    """
    found = words(texts)
    _, index, inverse = np.unique(hash_spans(found.data, found.start, found.end), return_index=True, return_inverse=True)
    codes, at, first = characters([found.data[a:b].tobytes().decode() for a, b in zip(found.start[index].tolist(), found.end[index].tolist())])
    logs = np.zeros((len(at) + 1, len(models.languages) + 2))
    logs[:-1, -2], logs[:-1, -1] = 1, codes[at] != 32
    left = np.arange(len(at))
    for n in reversed(range(ORDER)):
        place, seen = find(models.keys[n], hashes(codes, n + 1)[at[left]])
        logs[left[seen], :-2] += models.logs[n][place[seen]]
        left = left[~seen]
        if n and len(left):
            place, seen = find(models.contexts[n], hashes(codes, n)[at[left] - 1])
            logs[left[seen], :-2] += models.back[n][place[seen]]
    logs[left, :-2] += models.unseen
    by_word = sums(logs, first)
    by_text = sums(np.append(by_word[inverse], np.zeros((1, logs.shape[1])), axis=0), found.first)
    return -by_text[:, :-2] / np.maximum(by_text[:, -2:-1], 1), by_text[:, -1]


def sums(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of rows from each ``first`` to the next; the last row is spare."""
    return np.where((np.diff(first) > 0)[:, None], np.add.reduceat(rows, first[:-1], axis=0), 0) if len(first) > 1 else rows[:0]


def sample(documents: DataFrame, size: int = SAMPLE_DOCUMENTS) -> list[tuple[str, str]]:
    """About ``size`` documents of each language, and never over twice as many, chosen by the hash of their ids; passages of long ones."""
    rows = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = rows.select("lang", "doc_id", "text", (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)).alias("draw"))
    share = rows.groupBy("lang").agg((F.lit(size) / F.count("*")).alias("share"))
    # The models hold a column per language, so the list of languages is small; a join by language would put each in one task.
    found = rows.join(F.broadcast(share), "lang").where("draw < share").select("lang", excerpt("text", "doc_id").alias("text")).collect()
    return sorted((r.lang, r.text) for r in found)


def unlike(models: Models, entropy: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Whether texts of such cross-entropies and numbers of letters are unlike their best language."""
    return entropy.min(1) > models.limit[entropy.argmin(1)] + ERRORS_ALLOWED / np.sqrt(np.maximum(count, 1))


def mostly_unlike(models: Models, texts: pa.Array) -> np.ndarray:
    """Whether at least half of each text's letters are in passages unlike every language."""
    passages, owner = [], []
    for i, text in enumerate(texts.to_pylist()):
        own = text.split()
        passages += [" ".join(own[a:a + PASSAGE_WORDS]) for a in range(0, len(own), PASSAGE_WORDS)]
        owner += [i] * (len(passages) - len(owner))
    if not passages:
        return np.zeros(0, bool)
    entropy, count = cross_entropy(models, pa.array(passages))
    return 2 * np.bincount(owner, count * unlike(models, entropy, count), len(texts)) >= np.bincount(owner, count, len(texts))


def judge(models: Models, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's language, the score of it (0 to 1), and whether it is rejected."""
    names = np.array([*models.languages, UNKNOWN], object)
    entropy, count = cross_entropy(models, texts)
    if not models.languages:
        # Nothing tells languages apart, so only texts without letters can be rejected.
        return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), count == 0
    best, low = entropy.argmin(1), entropy.min(1)
    score = 1 / np.exp((low[:, None] - entropy) * np.minimum(count, SURE_CHARS)[:, None]).sum(1)
    odd = unlike(models, entropy, count)
    again = np.flatnonzero(odd & (count > 0))
    odd[again] = mostly_unlike(models, texts.take(pa.array(again)))
    return names[np.where(count > 0, best, -1)], np.where(count > 0, score, 0), odd | (count == 0)


def identify(spark: SparkSession, documents: DataFrame, models: Models) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and rejected for every whole text."""
    shared = spark.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found, score, rejected = judge(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(found, pa.string()),
                                              "score": pa.array(score), "rejected": pa.array(rejected)})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")


def with_known_language(spark: SparkSession, documents: DataFrame, models: Models) -> DataFrame:
    """The documents that are not rejected, with all their columns."""
    shared = spark.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield batch.filter(pa.array(~judge(shared.value, batch.column("text"))[2]))

    return documents.mapInArrow(run, documents.schema)
