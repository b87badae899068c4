"""Document quality by attention-based multiple-instance learning.

Labels are known for documents, but what makes a document bad may stand in one of its passages.
Each passage of PASSAGE_WORDS words is encoded from the shapes of its words.  A gated attention
network weighs the passages, and the weighted mean of their encodings gives the chance of good quality.

A null or empty text is one passage without words.  Only the text decides a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm.words import chunks, hash_spans, words

#: Labelled documents of each kind to learn from.
SAMPLE_DOCUMENTS = 3000
PASSAGE_WORDS = 50
HIDDEN = 24
GATES = 12
EPOCHS = 60
BATCH = 256
RATE = 0.01
DECAY = 1e-4

FIRST, LAST, LENGTH, SHAPES = 0, 128, 256, 256 + 24
FEATURES = SHAPES + 4

Network = dict[str, np.ndarray]


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of word-shape shares for each passage, and each text's first passage."""
    found = words(texts, lower=False)
    count = np.diff(found.first)
    pieces = np.maximum(1, -(-count // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(pieces)])
    text = np.repeat(np.arange(len(count)), count)
    passage = first[text] + (np.arange(len(text)) - found.first[text]) // PASSAGE_WORDS
    rows = np.zeros((first[-1], FEATURES))
    size = np.maximum(np.bincount(passage, minlength=len(rows)), 1)
    if len(text):
        h = hash_spans(found.data, found.start, found.end)
        length = found.end - found.start
        flat = rows.reshape(-1)
        for value in (FIRST + np.minimum(found.data[found.start], 127), LAST + np.minimum(found.data[found.end - 1], 127),
                      LENGTH + np.minimum(length, 23)):
            np.add.at(flat, passage * FEATURES + value, 1.0)
        again = np.zeros(len(h))
        again[1:] = (h[1:] == h[:-1]) & (passage[1:] == passage[:-1])
        own = np.sort((passage.astype(np.uint64) << np.uint64(40)) | (h >> np.uint64(24)))
        known = (own[1:][own[1:] == own[:-1]] >> np.uint64(40)).astype(np.int64)
        rows[:, SHAPES] = np.bincount(passage, again, len(rows))
        rows[:, SHAPES + 1] = np.bincount(known, minlength=len(rows))
        rows[:, SHAPES + 2] = np.bincount(passage, np.minimum(length, 100) / 10, len(rows))
    rows /= size[:, None]
    rows[:, SHAPES + 3] = size / PASSAGE_WORDS
    return np.sqrt(rows), first


def forward(net: Network, rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Chances of good quality, with the values that learning needs."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    hidden = np.tanh(rows @ net["encode"] + net["encode_0"])
    content, gate = np.tanh(hidden @ net["content"]), 1 / (1 + np.exp(-hidden @ net["gate"]))
    energy = (content * gate) @ net["attend"]
    energy = np.exp(energy - np.maximum.reduceat(energy, first[:-1])[text])
    share = energy / np.add.reduceat(energy, first[:-1])[text]
    mean = np.add.reduceat(share[:, None] * hidden, first[:-1], axis=0)
    score = 1 / (1 + np.exp(-np.clip(mean @ net["judge"] + net["judge_0"], -30, 30)))
    return {"text": text, "hidden": hidden, "content": content, "gate": gate, "share": share, "mean": mean, "score": score}


def gradients(net: Network, rows: np.ndarray, first: np.ndarray, label: np.ndarray) -> Network:
    v = forward(net, rows, first)
    text, hidden, share = v["text"], v["hidden"], v["share"]
    miss = (v["score"] - label) / len(label)
    by_mean = miss[:, None] * net["judge"]
    by_share = (by_mean[text] * hidden).sum(1)
    by_energy = share * (by_share - np.add.reduceat(share * by_share, first[:-1])[text])
    by_content = by_energy[:, None] * net["attend"] * v["gate"] * (1 - v["content"] ** 2)
    by_gate = by_energy[:, None] * net["attend"] * v["content"] * v["gate"] * (1 - v["gate"])
    by_hidden = share[:, None] * by_mean[text] + by_content @ net["content"].T + by_gate @ net["gate"].T
    by_hidden *= 1 - hidden ** 2
    return {"encode": rows.T @ by_hidden, "encode_0": by_hidden.sum(0), "content": hidden.T @ by_content, "gate": hidden.T @ by_gate,
            "attend": (v["content"] * v["gate"]).T @ by_energy, "judge": v["mean"].T @ miss, "judge_0": miss.sum(keepdims=True)}


def fit(labelled: list[tuple[str, int]], seed: int = 0) -> Network:
    """Train on (text, quality) rows in small batches; both labels weigh as in the rows."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    net = {"encode": draw(FEATURES, HIDDEN) * 4, "encode_0": np.zeros(HIDDEN), "content": draw(HIDDEN, GATES), "gate": draw(HIDDEN, GATES),
           "attend": draw(GATES), "judge": draw(HIDDEN), "judge_0": np.zeros(1)}
    if not labelled:
        return net
    rows, first = passages(pa.array([t for t, _ in labelled]))
    label = np.array([y for _, y in labelled], float)
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    step = 0
    for epoch in range(EPOCHS):
        for part in np.array_split(rng.permutation(len(label)), -(-len(label) // BATCH)):
            sizes = np.diff(first)[part]
            stops = np.concatenate([[0], np.cumsum(sizes)])
            index = np.arange(stops[-1]) + np.repeat(first[part] - stops[:-1], sizes)
            step += 1
            for k, g in gradients(net, rows[index], stops, label[part]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                change = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
                net[k] = net[k] - RATE * (1 - epoch / EPOCHS) * (change + DECAY * net[k])
    return net


def score_quality(spark: SparkSession, documents: DataFrame, net: Network) -> DataFrame:
    """doc_id and score, the chance of good quality, of every whole text."""
    shared = spark.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            score = forward(shared.value, *passages(batch.column("text")))["score"]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(score)})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
