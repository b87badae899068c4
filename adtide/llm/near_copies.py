"""Near copies by SimHash: exact search of all fingerprints within a few bits, tile against tile.

Distinct fingerprints are tiled by the number of ones in each 16-bit quarter.  Two tiles are
compared only if these population counts can belong to fingerprints within the radius; numpy
then takes exclusive-or and bit counts of every pair.  A tile pair returns a spanning forest of its links,
so a large group of copies gives as many rows as it has members, not all pairs.

Texts without words have fingerprint zero, and so has a null text.  Equal ids and null ids are
allowed; a group's id is its smallest non-null id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm.words import chunks, words
from adtide.session import run_dir

SEED = 42
SHINGLE_WORDS = 3
RADIUS = 3
TILE = 4096
STRIP = 1 << 21


def text_fingerprints(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text: the majority of each bit over the hashes of its word shingles."""
    found = words(texts)
    solid = np.zeros(len(found.data) + 1, np.int8)
    np.add.at(solid, found.start, 1)
    np.add.at(solid, found.end, -1)
    # Keep words and one blank after each; a word that touches the next text's first word has none.
    keep = np.cumsum(solid[:-1], dtype=np.int8) > 0
    after = found.end[(found.end < len(keep)) & ~keep[np.minimum(found.end, len(keep) - 1)]]
    keep[after] = True
    data = found.data.copy()
    data[after] = 0x20
    place = np.cumsum(keep)
    joined, start, end = data[keep].tobytes(), place[found.start] - 1, place[found.end - 1]
    count = np.diff(found.first)
    shingles = np.where(count > 0, np.maximum(count - shingle + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), shingles)
    at = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + found.first[text]
    last = np.minimum(at + shingle, found.first[text + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(start[at].tolist(), end[last].tolist())), np.uint64, len(at))
    result = np.zeros(len(count), np.uint64)
    some = np.flatnonzero(shingles)
    if len(some):
        # Each bit becomes a byte, so eight bits are added at once; up to 255 hashes fit in a byte.
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        begin = np.cumsum(shingles) - shingles
        blocks = np.flatnonzero((np.arange(len(at)) - np.repeat(begin, shingles)) % 255 == 0)
        sums = np.add.reduceat(bits, blocks, axis=0).view(np.uint8).reshape(-1, 64)
        ones = np.add.reduceat(sums, np.searchsorted(blocks, begin[some]), axis=0, dtype=np.int64)
        result[some] = np.packbits(2 * ones > shingles[some, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return result


MARKED = "doc_id long, row long, fingerprint long"


def row_key() -> Column:
    """A number for a row of documents, by its id and text: ids may be null or repeated."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, row_key and fingerprint (the 64 bits as a signed long) of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=2 << 20):
            values = text_fingerprints(batch.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), pa.array(values)], ["doc_id", "row", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row"), "text").mapInArrow(run, MARKED)


def forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``size`` nodes reaches over the links a-b."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new[new] != new).any():
            new = new[new]
        new = new[label]
        if (new == label).all():
            return label
        label = new


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what all pairs within the radius connect, at most one per fingerprint."""
    nodes, rows = np.concatenate([left, right]), max(1, STRIP // max(1, len(right)))
    label = np.arange(len(nodes))
    for i in range(0, len(left), rows):
        a, b = np.nonzero(np.bitwise_count(left[i:i + rows, None] ^ right[None, :]) <= radius)
        a, b = label[a + i], label[b + len(left)]
        if (a != b).any():
            label = forest(len(nodes), a, b)[label]
    linked = np.flatnonzero(nodes[label] != nodes)
    return nodes[linked], nodes[label[linked]]


def near_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints within ``radius`` bits."""
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    cells = distinct.select("fingerprint", F.array(*quarters).alias("ones"))
    sizes = cells.groupBy("ones").agg(F.ceil(F.count("*") / TILE).alias("slices"))
    slices = F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    tiles = (cells.join(sizes, "ones").groupBy("ones", slices.alias("slice"))
             .agg(F.collect_list("fingerprint").alias("tile")))
    steps = [(a, b, c, d) for a in range(-radius, radius + 1) for b in range(-radius, radius + 1) for c in range(-radius, radius + 1)
             for d in range(-radius, radius + 1) if abs(a) + abs(b) + abs(c) + abs(d) <= radius and (a, b, c, d) >= (0, 0, 0, 0)]
    near = F.explode(F.array(*[F.array(*[F.lit(x) for x in step]) for step in steps]))
    # A step only leads to a partner where that cell has fingerprints, so partners are looked up before tiles are copied.
    pairs = sizes.select("ones", near.alias("step")).select("ones", F.zip_with("ones", "step", lambda x, y: x + y).alias("other"))
    pairs = pairs.join(sizes.select(F.col("ones").alias("other")), "other", "left_semi")
    right = tiles.select(F.col("ones").alias("other"), F.col("slice").alias("other_slice"), F.col("tile").alias("other_tile"))
    work = (tiles.join(pairs, "ones").join(right, "other")
            .where((F.col("ones") != F.col("other")) | (F.col("slice") <= F.col("other_slice"))).select("tile", "other_tile"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tile_links(*(np.asarray(side[i].values).view(np.uint64) for side in batch.columns), radius)
                     for i in range(batch.num_rows)]
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return work.mapInArrow(compare, "a long, b long").distinct()


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node reaches.

    Every round hangs the neighbours of a node on its smallest neighbour, first the larger ones,
    then the smaller ones, until all links point to a root.
    """
    path = run_dir(spark, "components")
    links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{path}/0")
    before, step = None, 0
    while True:
        links = spark.read.schema("a long, b long").parquet(f"{path}/{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, step = state, step + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        hung = links.join(least, "a").select(F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("x"))
        hung.select(F.col("x.b").alias("a"), F.col("x.low").alias("b")).where("a <> b").distinct().write.parquet(f"{path}/{step}")


def marked_groups(spark: SparkSession, documents: DataFrame, shingle: int, radius: int) -> DataFrame:
    """doc_id, row, fingerprint, the root of its group and component_id, the smallest doc_id in the group."""
    path = run_dir(spark, "fingerprints")
    fingerprints(documents, shingle).write.parquet(path)
    marked = spark.read.schema(MARKED).parquet(path)
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    roots = connected(spark, near_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return marked.join(rooted.join(lowest, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_copy_groups(spark: SparkSession, documents: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Each document's fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id it reaches."""
    return marked_groups(spark, documents, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_copies(spark: SparkSession, documents: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each group: that of the smallest id, null only if there is no other.

    Rows are told apart by id and text, so neither a null nor a repeated id keeps a copy or drops another text.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row"))["row"]
    kept = marked_groups(spark, documents, shingle, radius).groupBy("root").agg(first.alias("_kept")).select("_kept")
    # Only equal rows can share a key, and they lie together after the join.
    return documents.join(kept.hint("shuffle_hash"), row_key() == F.col("_kept")).dropDuplicates(["_kept"]).drop("_kept")
