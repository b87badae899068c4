"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, units after numbers and names inside sentences are replaced by typed slots;
other words are kept in lower case without punctuation.  Windows of WINDOW template words are
joined by hash.  A window with more than MOST_SLOTS slots says too little as a template, so it must keep its words, unless the
item has no other window: then templates of at least LEAST_PLAIN kept words are looked for too, as in "What is 12 + 7 * 3?".  An item
shorter than a window is one window of its own length; it must keep its words if it has under LEAST_SHORT words.  A document holds an item
if at least SHARE of the item's windows occur in it, and if each slot value of the item always stands for one value of the document; two
values may become the same one.  An item's first word may be plain or a slot in the document, as that depends on what stands before it there.

Texts without words match nothing.  An item or document
id that is null or repeated stands for the windows of all its texts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtide.llm.words import LOWER, MULTIPLIER, chunks, hash_spans, trim, words
from adtide.session import run_dir

WINDOW = 5
SHARE = 0.8
#: A window of more slots than this says too little to be looked for with other values.
MOST_SLOTS = 2
#: Kept words that a template needs if its item has no window of few slots, and words that a short item needs to be a template.
LEAST_PLAIN = 2
LEAST_SHORT = 4
#: Added to the length of windows that must keep their words, so that their hashes differ from those of templates.
EXACT = 16
#: Slots of a window hash in the filter that documents are held against before the join.
FILTER_SIZE = 1 << 23
UNITS = ("mm cm m km in ft yd mi inches feet yards miles meters metres kilometers kilometres mg g kg lb lbs oz grams kilograms "
         "pounds ounces ml l liters litres gallons s sec min h hr seconds minutes hours days weeks months years usd eur gbp "
         "dollars euros cents percent degrees kmh mph w kw v hz").split()
NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))

#: Whether the character of each code point up to U+FFFF is a capital letter.
CAPITAL = np.array([chr(i).isupper() for i in range(1 << 16)])

SCHEMA = "id long, place int, window long, slots array<long>"


def capitals(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the UTF-8 character at each place is a capital letter, and the place of the next one."""
    byte = lambda i: data[np.minimum(at + i, len(data) - 1)].astype(np.uint32)
    head = byte(0)
    two, three = (head & 31) << 6 | byte(1) & 63, (head & 15) << 12 | (byte(1) & 63) << 6 | byte(2) & 63
    size = np.select([head < 0x80, head < 0xE0, head < 0xF0], [1, 2, 3], 4)
    return CAPITAL[np.select([size == 1, size == 2, size == 3], [head, two, three], 0)], at + size


def template(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template word hashes of all texts, the hash of each slot's value (0: no slot), and each text's first word."""
    raw = words(texts, lower=False)
    inner = trim(raw)
    solid = inner.end > inner.start
    lower = inner.data.copy()
    lower[:] = LOWER[lower]
    value = hash_spans(lower, inner.start, inner.end)
    head = inner.data[inner.start]
    number = solid & (head >= 48) & (head <= 57)
    before = np.zeros(len(value), bool)
    before[1:] = number[:-1]
    unit = before & np.isin(value, unit_hashes())
    # A capital letter is a name's unless it begins a sentence or a line, or the whole word is in capitals.
    opened = np.ones(len(value), bool)
    last = raw.data[raw.end[:-1] - 1] if len(value) else raw.data[:0]
    opened[1:] = np.isin(last, list(b".!?:")) | np.isin(raw.data[raw.end[:-1]], list(b"\n\r"))
    opened[raw.first[:-1][raw.first[:-1] < len(value)]] = True
    capital, after = capitals(inner.data, inner.start)
    name = solid & ~opened & capital & ~((after < inner.end) & capitals(inner.data, after)[0])
    kind = np.select([number, unit, name], [NUMBER, UNIT, NAME], np.uint64(0))
    keep = solid
    first = np.concatenate([[0], np.cumsum(keep)])[raw.first]
    return np.where(kind > 0, kind, value)[keep], np.where(kind > 0, value, 0)[keep], first


def unit_hashes() -> np.ndarray:
    found = words(pa.array(UNITS))
    return hash_spans(found.data, found.start, found.end)


def runs(shape: np.ndarray, first: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``length`` words within a text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    start = np.arange(max(0, len(shape) - length + 1))
    start = start[text[start] == text[start + length - 1]]
    h = np.full(len(start), seed, np.uint64)
    for i in range(length):
        h = (h ^ shape[start + i]) * MULTIPLIER
        h ^= h >> np.uint64(31)
    return start, h


def values_at(values: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """The values of each run, filled up to WINDOW with zeros."""
    found = np.zeros((len(start), WINDOW), np.uint64)
    for i in range(length):
        found[:, i] = values[start + i]
    return found


def item_windows(texts: pa.Array) -> list[tuple[np.ndarray, ...]]:
    """Parts of (text number, place, hash, slot values, kind of window).

    The kind is 0 for templates, the length of a window that must keep its words, or minus the length of a shorter template.
    """
    shape, slots, first = template(texts)
    value, size = np.where(slots > 0, slots, shape), np.diff(first)
    text = np.repeat(np.arange(len(texts)), size)
    part = lambda start, h, length, exact: (text[start], start - first[text[start]], h, values_at(slots, start, length), np.full(len(start), exact))
    start, h = runs(shape, first, WINDOW, WINDOW)
    filled = (values_at(slots, start, WINDOW) != 0).sum(1)
    usable = np.bincount(text[start], filled <= MOST_SLOTS, len(texts)) > 0
    plain = np.where(usable[text[start]], filled <= MOST_SLOTS, filled <= WINDOW - LEAST_PLAIN)
    parts = [part(start[plain], h[plain], WINDOW, 0)]
    # Inside a sentence an item's first word looks like a name, and after a number it may look like a unit ("12) In ...").
    opens = plain & (start == first[text[start]]) & (slots[start] == 0)
    for kind, fits in ((NAME, opens), (UNIT, opens & np.isin(value[start], unit_hashes()))):
        other, filled = shape.copy(), slots.copy()
        other[start[fits]], filled[start[fits]] = kind, value[start[fits]]
        h = runs(other, first, WINDOW, WINDOW)[1]
        parts.append((text[start[fits]], np.zeros(fits.sum(), int), h[fits], values_at(filled, start[fits], WINDOW), np.zeros(fits.sum(), int)))
    for length in range(1, WINDOW + 1):
        start, h = runs(value, first, length, EXACT + length)
        own = ~(plain & usable[text[start]]) if length == WINDOW else size[text[start]] == length
        parts.append(part(start[own], h[own], length, length))
        if LEAST_SHORT <= length < WINDOW:
            h = runs(shape, first, length, length)[1]
            own &= (values_at(slots, start, length) != 0).sum(1) <= length - LEAST_PLAIN
            parts.append(part(start[own], h[own], length, -length))
    return parts


def text_windows(texts: pa.Array, kinds: list[int]) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, place, hash and slot values of all windows: as templates, then for each other kind of window in ``kinds``."""
    shape, slots, first = template(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    value = np.where(slots > 0, slots, shape)
    for length, exact in [(WINDOW, False), *((abs(n), n > 0) for n in kinds)]:
        start, h = runs(value if exact else shape, first, length, EXACT + length if exact else length)
        yield text, first, start, h, value if exact else slots, length


def record_batch(ids: pa.Array, text: np.ndarray, place: np.ndarray, h: np.ndarray, slots: np.ndarray, *more: np.ndarray) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(h) * WINDOW + 1, WINDOW), pa.int32()), pa.array(slots.reshape(-1).view(np.int64)))
    columns = [ids.take(pa.array(text)), pa.array(place, pa.int32()), pa.array(h.view(np.int64)), lists, *(pa.array(m, pa.int32()) for m in more)]
    return pa.RecordBatch.from_arrays(columns, ["id", "place", "window", "slots", "exact"][:len(columns)])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            for part in item_windows(batch.column("text")):
                yield record_batch(batch.column("id"), *part)

    return benchmark.select(F.col("item_id").cast("long").alias("id"), "text").mapInArrow(run, f"{SCHEMA}, exact int")


def document_windows(documents: DataFrame, known: np.ndarray, kinds: list[int]) -> DataFrame:
    """The windows of all documents whose hash is in the filter ``known``."""
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            for text, first, start, h, values, length in text_windows(batch.column("text"), kinds):
                hit = np.flatnonzero(shared.value[h % np.uint64(FILTER_SIZE)])
                start, h = start[hit], h[hit]
                yield record_batch(batch.column("id"), text[start], start - first[text[start]], h, values_at(values, start, length))

    return documents.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(run, SCHEMA)


def ranked_windows(benchmark: DataFrame, share: float) -> DataFrame:
    """The windows of all items, each item's numbers of places, and whether a window is telling.

    A document that holds ``share`` of an item's places misses few of them, so it holds at least one of any larger set of
    places.  Telling windows are such a set, made of the places whose windows the fewest items share.
    """
    items = benchmark_windows(benchmark).select(
        F.col("id").alias("item_id"), F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots"), "exact")
    # Windows that must keep their words are missing from a copy with other values, so the others also count by themselves.
    items = items.withColumn("free", F.col("exact") <= 0)
    item, rarest = Window.partitionBy("item_id"), ("common", "item_place")
    ranked = items.join(items.groupBy("window").agg(F.count("*").alias("holders")), "window").withColumn(
        "common", F.max("holders").over(Window.partitionBy("item_id", "item_place"))).withColumns({
            "rank": F.dense_rank().over(item.orderBy(*rarest)),
            "free_rank": F.when(F.col("free"), F.dense_rank().over(Window.partitionBy("item_id", "free").orderBy(*rarest)))}).withColumns({
                "n_windows": F.max("rank").over(item), "n_free": F.max("free_rank").over(item)})
    # The small number keeps rounding from making the set too small.
    within = lambda rank, size: F.coalesce(F.col(rank) <= F.col(size) - F.ceil(F.col(size) * share - 1e-6) + 1, F.lit(False))
    return ranked.withColumn("telling", within("rank", "n_windows") | within("free_rank", "n_free")).drop("holders", "common", "rank", "free_rank")


def contaminated(documents: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """doc_id, item_id, share of the item's windows found, and changed: whether slot values differ from the item's.

    Telling windows name the items that a document may hold, and only these are compared in full.  A phrase that many
    items and many documents share thus does not join them all.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "benchmark-leaks")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}")

    items = stored(ranked_windows(benchmark, share), "items")
    # The filter has a fixed size, whatever the size of the benchmark; a fuller one only lets more windows into the join.
    known = np.zeros(FILTER_SIZE, bool)
    marks = items.select(F.expr(f"cast(window & {FILTER_SIZE - 1} as int)").alias("mark"), "exact").distinct().toArrow()
    known[np.asarray(marks.column("mark"), dtype=np.int64)] = True
    kinds = sorted(set(marks.column("exact").to_pylist()) - {0})
    windows = stored(document_windows(documents, known, kinds), "documents")

    possible = windows.select("id", "window").join(items.where("telling").select("window", "item_id"), "window").select(
        F.col("id").alias("doc_id"), F.col("item_id").alias("held")).distinct()
    wanted = possible.join(items, F.col("held").eqNullSafe(F.col("item_id"))).withColumnRenamed("window", "item_window")
    found = wanted.join(windows, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("item_window") == F.col("window")))
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda x: x["item_slots"] != 0)
    sizes = [F.first(name).alias(name) for name in ("n_windows", "n_free")]
    passages = found.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set("item_place").alias("places"), F.collect_set(F.when(F.col("free"), F.col("item_place"))).alias("free"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"), *sizes)
    consistent = F.size(F.array_distinct("pairs.item_slots")) == F.size("pairs")
    count = lambda places: F.size(F.array_distinct(F.flatten(F.collect_list(places))))
    matched = passages.where(consistent).groupBy("doc_id", "item_id").agg(
        count("places").alias("matched"), count("free").alias("matched_free"),
        F.max(F.exists("pairs", lambda x: x["item_slots"] != x["slots"])).alias("changed"), *sizes)
    share_found = F.greatest(F.col("matched") / F.col("n_windows"), F.col("matched_free") / F.col("n_free"))
    return matched.withColumn("share", share_found).where(F.col("share") >= share).select("doc_id", "item_id", "share", "changed")
