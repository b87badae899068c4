"""Score texts with a hierarchical Pitman-Yor model of words.

A word depends on the whole word before it: each previous word has a restaurant of its own, in which customers are
words and tables serve one word each.  A new table's word comes from the restaurant of the previous word's class, one of
CONTEXTS classes of endings.  Its new tables in turn come from a restaurant that all classes share, whose own base is
uniform over the training words and one unknown word.

In a previous word's restaurant each word has one table, as in interpolated Kneser-Ney smoothing.  Seatings of the other
restaurants are sampled by Gibbs moves, and a word's probability is averaged over the samples.

The work runs in these steps, so that neither a common word nor the vocabulary meets in one task:

1. Texts are cut into chunks.  Each chunk keeps its tokens as places in its list of distinct (word, class) pairs, and
   sends its distinct word pairs, with counts, to shards by their hash.
2. Each of these shards adds up its word pairs, and names one chunk for each that counts it as a new one.
3. Each chunk sends its (word, class) pairs to shards by the word's hash, with the numbers of new word pairs.
4. Each shard merges its lists and seats its words.  Only the totals of each class, a fixed number of values, are
   exchanged between sweeps.  A sweep draws from a seed of its own, so a lost task repeats the same draws.
5. Each shard answers every chunk's list with probabilities; each chunk joins them with its word pairs and adds them up by text.

Null texts are empty; each text ends with an end token.  Repeated or null ids keep their rows.  Words are told
apart by 56 bits of their hash, word pairs by PAIR_BITS bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm.words import MULTIPLIER, chunks, hash_spans, words
from adtide.session import run_dir

CONTEXTS = 256
CHUNK_BYTES = 12 << 20
SWEEPS = 4
#: The first sweeps, before seatings have settled, are left out of the averages.
BURN_IN = 1
MOVES = 6
STRENGTH = 20.0
#: The same for the restaurants of previous words, most of which have few customers.
WORD_STRENGTH = 2.0
PAIR_BITS = 48
END = np.uint64(0x9E3779B97F4A7C00)
TEXTS = -1

INDEX = "chunk long, shard int, keys binary, counts binary, tokens binary, lengths binary, doc_ids array<long>"
WORD_PAIRS = "chunk long, shard int, found binary, once long, twice long"
LISTS = "chunk long, shard int, keys binary, counts binary, kinds binary, followers binary"
SHARDS = "shard int, keys binary, counts binary, kinds binary, followers binary, chunks array<long>, places array<binary>, facts array<long>"


def pack(values: np.ndarray) -> bytes:
    """Compress an array byte by byte of its values, so that bytes of equal weight stand together."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    flat = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The (word, context) pair of every token, in the upper and lower bits, and each text's number of tokens."""
    found = words(texts)
    h = hash_spans(found.data, found.start, found.end)
    ending = hash_spans(found.data, np.maximum(found.start, found.end - 2), found.end) >> np.uint64(56)
    low = np.uint64(CONTEXTS - 1)
    h = np.insert(h & ~low, found.first[1:], END)
    ending = np.insert(ending, found.first[1:], 0)
    return h | np.append(np.uint64(0), ending[:-1]) & low, np.diff(found.first) + 1


def word_pairs(pairs: np.ndarray) -> np.ndarray:
    """Hash of each token's word and the word before it.  The end token of a text stands before the next text."""
    word = pairs >> np.uint64(8)
    h = (word * MULTIPLIER ^ np.roll(word, 1)) * MULTIPLIER
    return ((h ^ h >> np.uint64(32)) * MULTIPLIER) >> np.uint64(64 - PAIR_BITS)


def by_shard(keys: np.ndarray, bits: int, shard_bits: int) -> Iterator[tuple[int, int, int]]:
    """Shard, start and end of each run of sorted keys with the same upper bits."""
    shard = (keys >> np.uint64(bits - shard_bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(shard, prepend=-1))
    yield from zip(shard[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)])


def chunk_index(texts: pa.RecordBatch, chunk: int, shard_bits: int) -> pa.RecordBatch:
    """A chunk's tokens and (word, class) pairs, and its word pairs by shard, with counts in texts to learn from."""
    # Tokens do not depend on other texts, so a few texts at a time save memory.
    pairs, lengths = (np.concatenate(p) for p in zip(*(tokens(part.column("text")) for part in chunks([texts], size=CHUNK_BYTES // 4))))
    learned = np.repeat(np.asarray(texts.column("learn").fill_null(False).cast(pa.int8())), lengths)

    def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, place = np.unique(values, return_inverse=True)
        return found, np.bincount(place, learned, len(found)).astype(np.int64), place.astype(np.uint32)
    keys, counts, place = distinct(pairs)
    rows = [(chunk, TEXTS, pack_sorted(keys), pack(counts), pack(place), pack(lengths.astype(np.uint32)), texts.column("doc_id").to_pylist())]
    both, counts, _ = distinct(word_pairs(pairs))
    for shard, a, b in by_shard(both, PAIR_BITS, shard_bits):
        rows.append((chunk, shard, pack_sorted(both[a:b]), pack(counts[a:b]), None, None, None))
    kinds = (pa.int64(), pa.int32(), *[pa.binary()] * 4, pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [f.split()[0] for f in INDEX.split(", ")])


def write_index(documents: DataFrame, learn: Column, path: str, shard_bits: int) -> None:
    """Write the index of every chunk of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, texts in enumerate(chunks(batches, size=CHUNK_BYTES)):
            yield chunk_index(texts, first + i, shard_bits)

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", learn.alias("learn"))
    columns.mapInArrow(run, INDEX).write.option("compression", "uncompressed").parquet(path)


def merge_word_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """For each chunk, twice the total count of each of its word pairs, plus one where this chunk counts it as a new one."""
    rows = rows.sort_values("chunk")
    parts = [unpack_sorted(k) for k in rows["keys"]]
    keys, place = np.unique(np.concatenate(parts), return_inverse=True)
    own = np.concatenate([unpack(c, np.int64) for c in rows["counts"]])
    total = np.bincount(place, own, len(keys)).astype(np.int64)
    found, learned = 2 * total[place], np.flatnonzero(own)
    found[learned[np.unique(place[learned], return_index=True)[1]]] += 1
    facts = np.zeros((2, len(rows)), np.int64)
    facts[:, 0] = (total == 1).sum(), (total == 2).sum()
    return pd.DataFrame({"chunk": rows["chunk"].to_numpy(), "shard": rows["shard"].to_numpy(), "once": facts[0], "twice": facts[1],
                         "found": [pack(f) for f in np.split(found, np.cumsum([len(p) for p in parts])[:-1])]})[[f.split()[0] for f in WORD_PAIRS.split(", ")]]


def token_places(texts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's (word, class) pairs, and each token's place among these and among the chunk's word pairs."""
    keys, token = unpack_sorted(texts["keys"].iloc[0]), unpack(texts["tokens"].iloc[0], np.uint32)
    return keys, token, np.unique(word_pairs(keys[token]), return_inverse=True)[1]


def pair_lists(shard_bits: int):
    """A chunk's (word, class) pairs by shard: counts, new word pairs of each, and new word pairs that its word begins."""
    def run(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        new = np.concatenate([unpack(x, np.int64) for x in found.sort_values("shard")["found"]]) & 1
        keys, token, both = token_places(texts)
        counts = unpack(texts["counts"].iloc[0], np.int64)
        at = np.zeros(len(new), np.int64)
        at[both] = np.arange(len(both))
        at = at[new > 0]
        kinds, followers = np.bincount(token[at], minlength=len(keys)), np.bincount(token[at - 1], minlength=len(keys))
        rows = [(texts["chunk"].iloc[0], shard, pack_sorted(keys[a:b]), *(pack(x[a:b]) for x in (counts, kinds, followers)))
                for shard, a, b in by_shard(keys, 64, shard_bits)]
        return pd.DataFrame(rows, columns=[f.split()[0] for f in LISTS.split(", ")])
    return run


def merge_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with a shard's distinct (word, class) pairs and their numbers, and where each chunk's pairs are among them.

    Facts are the tokens and distinct words learned from, then how many words were seen in one and two classes, and how
    many pairs after one and two different words.
    """
    rows = rows.sort_values("chunk")
    parts = [unpack_sorted(k) for k in rows["keys"]]
    keys, place = np.unique(np.concatenate(parts), return_inverse=True)
    counts, kinds, followers = (np.bincount(place, np.concatenate([unpack(c, np.int64) for c in rows[name]]), len(keys)).astype(np.int64)
                                for name in ("counts", "kinds", "followers"))
    _, word = np.unique(keys >> np.uint64(8), return_inverse=True)
    classes = np.bincount(word, counts > 0)
    facts = [counts.sum(), (classes > 0).sum(), (classes == 1).sum(), (classes == 2).sum(), (kinds == 1).sum(), (kinds == 2).sum()]
    places = [pack(p.astype(np.uint32)) for p in np.split(place, np.cumsum([len(p) for p in parts])[:-1])]
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "keys": [pack_sorted(keys)], "counts": [pack(counts)], "kinds": [pack(kinds)],
                         "followers": [pack(followers)], "chunks": [rows["chunk"].tolist()], "places": [places], "facts": [[int(x) for x in facts]]})


class Totals(NamedTuple):
    """What all shards share in one sweep: customers and tables by context, then customers and tables of the parent."""

    customers: np.ndarray
    tables: np.ndarray
    parent_customers: float
    parent_tables: float


class Model(NamedTuple):
    tokens: int
    words: int
    parent_discount: float
    discount: float
    history: list[Totals]
    word_discount: float = 0.5


def alone(customers: np.ndarray, tables: np.ndarray, discount: float) -> np.ndarray:
    """Chance that a random customer sits alone, given the numbers of customers and tables.

    Exact for up to EXACT customers, by the recursion of generalised Stirling numbers; beyond these the
    share of tables with one customer is close to the discount.
    """
    chances = stirling_ratios(discount)
    small = customers < len(chances)
    exact = chances[np.where(small, customers, 0), np.where(small, tables, 0)]
    return np.where(small, exact, discount * tables / customers)


EXACT = 64
_RATIOS: dict[float, np.ndarray] = {}


def stirling_ratios(discount: float) -> np.ndarray:
    """S(n-1, t-1) / S(n, t) for n customers at t tables."""
    if discount not in _RATIOS:
        logs = np.full((EXACT + 1, EXACT + 1), -np.inf)
        ratio, logs[0, 0] = np.zeros_like(logs), 0.0
        for n in range(1, EXACT + 1):
            t = np.arange(1, n + 1)
            opened = logs[n - 1, t - 1]
            joined = logs[n - 1, t] + np.log(np.maximum(n - 1 - discount * t, 1e-300))
            logs[n, t] = np.logaddexp(opened, joined)
            ratio[n, t] = np.exp(opened - logs[n, t])
        _RATIOS[discount] = ratio
    return _RATIOS[discount]


def seat(customers: np.ndarray, open_: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Sample the number of tables at which the customers of each word sit.

    ``open_`` is the weight of a new table.  Customers come in one by one, from the ninth on in
    groups of an eighth of those seated; then Gibbs moves take one away and seat it again.
    """
    tables = (customers > 0).astype(np.int64)
    many = left = np.flatnonzero(customers > 1)
    seated = np.ones(len(left), np.int64)
    while len(left):
        group = np.minimum(np.maximum(seated // 8, 1), customers[left] - seated)
        tables[left] += rng.binomial(group, open_[left] / (open_[left] + seated - discount * tables[left]))
        seated += group
        more = seated < customers[left]
        left, seated = left[more], seated[more]
    n, t, weight = customers[many], tables[many], open_[many]
    for _ in range(MOVES):
        t = t - ((rng.random(len(t)) < alone(n, t, discount)) & (t > 1))
        t = t + (rng.random(len(t)) < weight / (weight + np.maximum(n - 1 - discount * t, 0)))
        t = np.minimum(t, n)
    tables[many] = t
    return tables


def sweeps(keys: np.ndarray, counts: np.ndarray, shard: int, model: Model) -> Iterator[tuple[np.ndarray, ...]]:
    """Tables, parent customers and parent tables after each sweep in the history, and every pair's probability then."""
    context = (keys & np.uint64(CONTEXTS - 1)).astype(np.int64)
    _, word = np.unique(keys >> np.uint64(8), return_inverse=True)
    size = word.max(initial=-1) + 1
    parent = np.full(size, 1 / (model.words + 1))
    for sweep, total in enumerate(model.history):
        rng = np.random.default_rng([sweep, shard])
        new = STRENGTH + model.discount * total.tables
        tables = seat(counts, new[context] * parent[word], model.discount, rng)
        customers = np.bincount(word, tables, size).astype(np.int64)
        base = (STRENGTH + model.parent_discount * total.parent_tables) / (model.words + 1)
        parent_tables = seat(customers, np.full(size, base), model.parent_discount, rng)
        parent = (customers - model.parent_discount * parent_tables + base) / (STRENGTH + total.parent_customers)
        chance = (counts - model.discount * tables + new[context] * parent[word]) / (STRENGTH + total.customers)[context]
        yield tables, customers, parent_tables, chance


def shard_totals(model: Model):
    """One row per task: this sweep's totals over the task's shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * CONTEXTS + 2)
        for shard, keys, counts in shard_rows(batches):
            context = (keys & np.uint64(CONTEXTS - 1)).astype(np.int64)
            for tables, customers, parent_tables, _ in sweeps(keys, counts, shard, model):
                pass
            sums += np.concatenate([np.bincount(context, counts, CONTEXTS), np.bincount(context, tables, CONTEXTS), [customers.sum(), parent_tables.sum()]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)], ["place", "value"])
    return run


def shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each shard's (word, class) pairs and their customers, which are the different words before them."""
    for batch in batches:
        for shard, keys, kinds in zip(*(batch.column(c) for c in ("shard", "keys", "kinds"))):
            yield shard.as_py(), unpack_sorted(keys.as_py()), unpack(kinds.as_py(), np.int64)


def fit(shards: DataFrame, found: DataFrame) -> Model:
    """Sample seatings of all shards; only restaurant totals pass through the driver."""
    facts = shards.select([F.sum(F.get("facts", F.lit(i))).alias(str(i)) for i in range(6)]).first()
    n, v, word_once, word_twice, once, twice = (x or 0 for x in facts)
    discount = lambda a, b: min(0.95, max(0.05, a / (a + 2 * b))) if a else 0.5
    model = Model(n, v, discount(word_once, word_twice), discount(once, twice), [],
                  discount(*(x or 0 for x in found.agg(F.sum("once"), F.sum("twice")).first())))
    # Before the first sweep each pair is taken to have one table.
    start = shards.mapInArrow(shard_counts, "place int, value double")
    sums = start
    for sweep in range(SWEEPS + 1):
        found = {r.place: r.value for r in sums.groupBy("place").agg(F.sum("value").alias("value")).collect()}
        value = np.array([found.get(i, 0.0) for i in range(2 * CONTEXTS + 2)])
        model.history.append(Totals(value[:CONTEXTS], value[CONTEXTS:-2], value[-2], value[-1]))
        if sweep < SWEEPS:
            sums = shards.mapInArrow(shard_totals(model), "place int, value double")
    return model


def shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(2 * CONTEXTS + 2)
    for _, keys, counts in shard_rows(batches):
        context = (keys & np.uint64(CONTEXTS - 1)).astype(np.int64)
        pairs = np.bincount(context, counts > 0, CONTEXTS)
        sums += np.concatenate([np.bincount(context, counts, CONTEXTS), pairs, [pairs.sum(), len(np.unique(keys[counts > 0] >> np.uint64(8)))]])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)], ["place", "value"])


def answers(shards: DataFrame, model: Model) -> DataFrame:
    """For each of a chunk's pairs: its averaged probability in the class, and the count and different followers of its word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                (shard, keys, kinds), = shard_rows([one])
                kept = [chance for *_, chance in sweeps(keys, kinds, shard, model)][BURN_IN:]
                _, word = np.unique(keys >> np.uint64(8), return_inverse=True)
                by_word = lambda name: np.bincount(word, unpack(one.column(name)[0].as_py(), np.int64))[word].astype(np.int64)
                values = {"chance": np.mean(kept, axis=0).astype(np.float32), "seen": by_word("counts"), "followers": by_word("followers")}
                for chunk, place in zip(one.column("chunks")[0].as_py(), one.column("places")[0]):
                    place = unpack(place.as_py(), np.uint32)
                    yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk]), "shard": pa.array([shard], pa.int32()),
                                                      **{name: pa.array([pack(v[place])]) for name, v in values.items()}})

    return shards.mapInArrow(run, "chunk long, shard int, chance binary, seen binary, followers binary")


def score_chunk(model: Model):
    def run(texts: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard")
        column = lambda name, kind: np.concatenate([unpack(x, kind) for x in rows[name].dropna()])
        chance, seen, followers = column("chance", np.float32).astype(float), column("seen", np.int64), column("followers", np.int64)
        _, token, both = token_places(texts)
        count, before = (column("found", np.int64) >> 1)[both], np.roll(token, 1)
        new = WORD_STRENGTH + model.word_discount * followers[before]
        logs = np.log10((count - model.word_discount * (count > 0) + new * chance[token]) / (WORD_STRENGTH + seen[before]))
        base = np.log10((seen + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
        length = unpack(texts["lengths"].iloc[0], np.uint32).astype(np.int64)
        total = lambda values: np.add.reduceat(values, np.cumsum(length) - length)
        return pd.DataFrame({"doc_id": pd.array(list(texts["doc_ids"].iloc[0]), "Int64"), "n_tokens": length, "n_known": total((seen > 0).astype(np.int64)[token]),
                             "train_tokens": model.tokens, "base_score": total(base[token]), "score": total(logs)})
    return run


def score_texts(spark: SparkSession, documents: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every whole text, learned from the documents where ``learn`` holds.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (of
    smoothed word counts) and score (of the model).  Perplexity is 10 ** (-score / n_tokens).
    """
    path = run_dir(spark, "language-model")
    parts = documents.select("doc_id").rdd.getNumPartitions()
    shard_bits = max(4, (2 * parts - 1).bit_length())
    write_index(documents, learn, f"{path}/index", shard_bits)
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    save = lambda rows, name: rows.write.option("compression", "uncompressed").parquet(f"{path}/{name}")
    lists = index.where(F.col("shard") != TEXTS).select("chunk", "shard", "keys", "counts")
    save(lists.groupBy("shard").applyInPandas(merge_word_pairs, WORD_PAIRS), "word-pairs")
    found = spark.read.schema(WORD_PAIRS).parquet(f"{path}/word-pairs")
    texts = index.where(F.col("shard") == TEXTS)
    lists = texts.select("chunk", "keys", "counts", "tokens").groupBy("chunk").cogroup(
        found.select("chunk", "shard", "found").groupBy("chunk")).applyInPandas(pair_lists(shard_bits), LISTS)
    save(lists.groupBy("shard").applyInPandas(merge_shard, SHARDS), "shards")
    shards = spark.read.schema(SHARDS).parquet(f"{path}/shards")
    model = fit(shards, found)
    rows = answers(shards, model).unionByName(found.select("chunk", "shard", "found"), allowMissingColumns=True)
    return texts.select("chunk", "keys", "tokens", "lengths", "doc_ids").groupBy("chunk").cogroup(rows.groupBy("chunk")).applyInPandas(
        score_chunk(model), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
