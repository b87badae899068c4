"""Token-id files: whole texts as entropy-coded token ids, in document order.

Documents are range-sorted by id and tokenized.  Each row of the written Parquet table is one
segment: a run of whole documents, one static frequency table, and the blocks it codes.  Blocks
are coded by an asymmetric numeral system with interleaved lanes and are independent of each
other.  Each holds checkpoints, from which decoding can start, and a checksum of its ids.

A null text is an empty one, so it holds the end id only.  Documents with equal ids each keep
their row, and a null id sorts first.  Other columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from adtide.llm.words import MULTIPLIER, chunks, hash_spans, text_bytes
from adtide.session import run_dir

END_ID = 0
SEGMENT_TOKENS = 4 << 20
LANES = 2048
BLOCK_TOKENS = LANES * 512
CHECKPOINT_STEPS = 256
SCALE_BITS = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
#: Pieces that a tokenizer remembers, and the most ids of one.
SLOTS = 1 << 22
SLOT_IDS = 8
MARK_FACTOR = np.uint64(0xD6E8FEB86659FD93)

FILE_SCHEMA = ("segment long, doc_ids binary, lengths binary, symbols binary, frequencies binary, "
               "blocks array<struct<n_tokens: int, crc32: long, states: binary, offsets: binary, words: binary>>")


# ---- ids of texts

def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that byte-level BPE gives the same ids for the parts as for the whole.

    That is before a single blank between two characters that are surely no white space.
    """
    visible = (data > 0x20) & (data < 0x7F)
    letter = (data >= 0xC3) & (data < 0xE0)
    cut = np.zeros(len(data), bool)
    if len(data) > 3:
        before = visible[1:-2] | (letter[:-3] & (data[1:-2] >= 0x80))
        cut[2:-1] = (data[2:-1] == 0x20) & before & (visible[3:] | letter[3:])
    starts = offsets[:-1]
    cut[starts[starts < offsets[1:]]] = True
    return np.flatnonzero(cut)


def piece_marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A second, 32-bit hash of each piece, from its length and last eight bytes; ``data`` must end in eight spare bytes."""
    length = ends - starts
    eight = np.ndarray((len(data) - 7,), np.uint64, data, strides=(1,))
    last = eight[np.where(length > 8, ends - 8, starts)] & (~np.uint64(0) >> (8 * (8 - np.clip(length, 1, 8))).astype(np.uint64))
    return ((last ^ length.astype(np.uint64) * MULTIPLIER) * MARK_FACTOR >> np.uint64(32)).astype(np.uint32)


class PieceTokenizer:
    """Ids of whole texts; a piece of text seen before is mostly remembered.

    Memory is fixed: a piece's hash names its only slot, which the first piece keeps, as common ones come early.
    Pieces of more than SLOT_IDS ids are not remembered.  Pieces are the same if their hashes and marks are.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.keys, self.marks, self.count = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.uint32), np.zeros(SLOTS, np.uint8)
        self.ids = np.zeros((SLOTS, SLOT_IDS), np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, each text closed by the end id, and the number of ids of each text."""
        data, offsets = text_bytes(texts)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        padded = np.append(data, np.zeros(8, np.uint8))
        by_piece, marks = hash_spans(padded, starts, ends), piece_marks(padded, starts, ends)
        hashes, index, inverse = np.unique(by_piece, return_index=True, return_inverse=True)
        if (other := marks[index][inverse] != marks).any():
            # Different pieces with one hash get hashes of their own.
            by_piece[other] ^= marks[other] * MULTIPLIER
            hashes, index, inverse = np.unique(by_piece, return_index=True, return_inverse=True)
        marks, slot = marks[index], (hashes >> np.uint64(20)).astype(np.int64) % SLOTS
        known = (self.keys[slot] == hashes) & (self.marks[slot] == marks) & (self.count[slot] > 0)
        count = self.count[slot].astype(np.int64)
        new, old = np.flatnonzero(~known), np.flatnonzero(known)
        found, count[new] = self.tokenize(data, starts[index[new]], ends[index[new]])
        remembered = self.ids[slot[old]][np.arange(SLOT_IDS) < count[old, None]]
        at = np.empty(len(hashes), np.int64)
        order = np.concatenate([old, new])
        at[order] = np.cumsum(count[order]) - count[order]
        pool = np.concatenate([remembered, found])

        short = new[(count[new] <= SLOT_IDS) & (count[new] > 0) & (self.count[slot[new]] == 0)]
        self.keys[slot[short]], self.marks[slot[short]], self.count[slot[short]] = hashes[short], marks[short], count[short]
        self.ids[slot[short]] = np.append(pool, np.zeros(SLOT_IDS, np.uint32))[at[short, None] + np.arange(SLOT_IDS)]

        count = count[inverse]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = pool[np.repeat(at[inverse] - total[:-1], count) + np.arange(total[-1])]
        stops = total[np.searchsorted(starts, offsets[1:])]
        return np.insert(ids, stops, END_ID), np.diff(stops, prepend=0) + 1

    def tokenize(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of ``data`` and each piece's number of them; pieces that can stand together share a text."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        visible = (data > 0x20) & (data < 0x7F)
        joined = (ends - starts > 1) & (data[starts] == 0x20) & visible[np.minimum(starts + 1, len(data) - 1)] & visible[ends - 1]
        order = np.argsort(~joined, kind="stable")
        pieces = [data[a:b].tobytes() for a, b in zip(starts[order].tolist(), ends[order].tolist())]
        together = int(joined.sum())
        texts = [b"".join(pieces[i:min(i + 32, together)]) for i in range(0, together, 32)] + pieces[together:]
        found = np.fromiter(chain.from_iterable(
            e.ids for i in range(0, len(texts), 256)
            for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts[i:i + 256]], add_special_tokens=False)), np.uint32)
        stops = np.searchsorted(np.cumsum(self.bytes[found]), np.cumsum((ends - starts)[order]), side="right")
        size = np.diff(stops, prepend=0)
        count = np.empty(len(order), np.int64)
        count[order] = size
        # Back from the order of tokenizing to that of the pieces.
        first = (stops - size)[np.argsort(order)]
        return found[np.repeat(first - (np.cumsum(count) - count), count) + np.arange(len(found))], count


# ---- entropy coding

def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that add up to 2^SCALE_BITS."""
    room = (1 << SCALE_BITS) - len(counts)
    shares = counts * room // max(1, counts.sum())
    shares[np.argmax(counts)] += room - shares.sum()
    return shares + 1


def encode_block(codes: np.ndarray, frequencies: np.ndarray) -> dict:
    """Code symbols in LANES lanes, the last step first, so that decoding runs forwards."""
    size, below = frequencies.astype(np.uint64), np.cumsum(frequencies, dtype=np.uint64) - frequencies.astype(np.uint64)
    state, groups, states, offsets, written = np.full(LANES, LOW), [], [], [], 0
    for step in reversed(range(-(-len(codes) // LANES))):
        symbols = codes[step * LANES:(step + 1) * LANES]
        f, x = size[symbols], state[:len(symbols)]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        groups.append(x[full].astype(np.uint32))
        written += len(groups[-1])
        x = np.where(full, x >> WORD, x)
        share = x // f
        state[:len(symbols)] = (share << np.uint64(SCALE_BITS)) + (x - share * f) + below[symbols]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
            offsets.append(written)
    return {"states": np.concatenate(states[::-1]).tobytes(), "words": np.concatenate(groups[::-1]).tobytes(),
            "offsets": (written - np.array(offsets[::-1])).astype(np.uint32).tobytes()}


def decode_block(block: dict, frequencies: np.ndarray, slots: np.ndarray, checkpoint: int) -> np.ndarray:
    """The symbols from one checkpoint to the next; ``slots`` maps each slot of the scale to its symbol."""
    size, below = frequencies.astype(np.uint64), np.cumsum(frequencies, dtype=np.uint64) - frequencies.astype(np.uint64)
    words, at = np.frombuffer(block["words"], np.uint32), int(np.frombuffer(block["offsets"], np.uint32)[checkpoint])
    state = np.frombuffer(block["states"], np.uint64)[checkpoint * LANES:(checkpoint + 1) * LANES].copy()
    first = checkpoint * CHECKPOINT_STEPS * LANES
    out = np.empty(min(block["n_tokens"] - first, CHECKPOINT_STEPS * LANES), np.int64)
    for i in range(0, len(out), LANES):
        x = state[:len(out) - i]
        slot = x & np.uint64((1 << SCALE_BITS) - 1)
        symbols = slots[slot]
        out[i:i + LANES] = symbols
        x = size[symbols] * (x >> np.uint64(SCALE_BITS)) + slot - below[symbols]
        low = np.flatnonzero(x < LOW)
        if at + len(low) > len(words):
            raise ValueError("a block is damaged: its words end early")
        x[low] = (x[low] << WORD) | words[at:at + len(low)]
        at += len(low)
        state[:len(x)] = x
    return out


def segment_row(segment: int, doc_ids: list, ids: np.ndarray, lengths: np.ndarray) -> dict:
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    codes, counts = (np.cumsum(counts > 0) - 1)[ids], counts[symbols]
    frequencies = scaled(counts)
    blocks = []
    for i in range(0, len(ids), BLOCK_TOKENS):
        part = ids[i:i + BLOCK_TOKENS]
        blocks.append({"n_tokens": len(part), "crc32": zlib.crc32(part.astype("<u4").tobytes())}
                      | encode_block(codes[i:i + BLOCK_TOKENS], frequencies))
    return {"segment": segment, "doc_ids": pa.array(doc_ids, pa.int64()), "lengths": lengths.astype("<u4").tobytes(),
            "symbols": symbols.astype("<u4").tobytes(), "frequencies": frequencies.astype("<u4").tobytes(), "blocks": blocks}


def segment_ids(row: dict) -> np.ndarray:
    """Decode all blocks of a segment and check them."""
    frequencies = np.frombuffer(row["frequencies"], "<u4").astype(np.int64)
    slots = np.repeat(np.arange(len(frequencies)), frequencies)
    symbols, out = np.frombuffer(row["symbols"], "<u4"), []
    for block in row["blocks"]:
        ids = np.concatenate([symbols[decode_block(block, frequencies, slots, k)] for k in range(len(block["offsets"]) // 4)])
        if zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError(f"segment {row['segment']} is damaged: its checksum does not match")
        out.append(ids)
    return np.concatenate(out)


# ---- Spark jobs

def write_token_files(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Write the token-id table of ``documents`` (doc_id, text) to ``path``."""
    kept: dict[str, PieceTokenizer] = _TOKENIZERS

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept.get(tokenizer) or kept.setdefault(tokenizer, PieceTokenizer(tokenizer))
        number = TaskContext.get().partitionId() << 32
        doc_ids, ids, lengths, size = [], [], [], 0
        for batch in chunks(batches):
            more, counts = encoder.encode(batch.column("text"))
            doc_ids += batch.column("doc_id").to_pylist()
            ids.append(more)
            lengths.append(counts)
            size += len(more)
            if size >= SEGMENT_TOKENS:
                yield _batch(segment_row(number, doc_ids, np.concatenate(ids), np.concatenate(lengths)))
                number, doc_ids, ids, lengths, size = number + 1, [], [], [], 0
        if doc_ids:
            yield _batch(segment_row(number, doc_ids, np.concatenate(ids), np.concatenate(lengths)))

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").orderBy("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(segments, FILE_SCHEMA).write.option("compression", "uncompressed").parquet(path)


_TOKENIZERS: dict[str, PieceTokenizer] = {}


def _batch(row: dict) -> pa.RecordBatch:
    blocks = pa.list_(pa.struct([("n_tokens", pa.int32()), ("crc32", pa.int64()), ("states", pa.binary()),
                                 ("offsets", pa.binary()), ("words", pa.binary())]))
    doc_ids = row["doc_ids"]
    # Nulls come first in the order of ids, so their number is enough to restore them.
    packed = np.append(doc_ids.null_count, np.asarray(doc_ids.drop_null(), dtype=np.int64)).astype("<i8").tobytes()
    kinds = {"segment": pa.int64(), "doc_ids": pa.binary(), "blocks": blocks}
    return pa.RecordBatch.from_pydict({k: pa.array([packed if k == "doc_ids" else v], kinds.get(k, pa.binary()))
                                       for k, v in row.items()})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the table: one row per document with its place, length and checksum.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            ids = memoryview(segment_ids(row).astype("<u4")).cast("B")
            lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
            stops = np.cumsum(lengths)
            nulls, *doc_ids = np.frombuffer(row["doc_ids"], "<i8").tolist()
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array(np.full(len(lengths), row["segment"])), "doc_id": pa.array([None] * nulls + doc_ids, pa.int64()),
                "before": pa.array(stops - lengths), "n_tokens": pa.array(lengths),
                "ids_crc32": pa.array([zlib.crc32(ids[4 * (b - n):4 * b]) for b, n in zip(stops.tolist(), lengths.tolist())], pa.int64())})

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    decoded = files.mapInArrow(decode, "segment long, doc_id long, before long, n_tokens long, ids_crc32 long")
    sizes = files.select("segment", F.expr("aggregate(blocks.n_tokens, 0L, (n, x) -> n + x)").alias("size"))
    starts = segment_starts(sizes)
    return decoded.join(starts, "segment").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def segment_starts(sizes: DataFrame) -> DataFrame:
    """Ids before each segment; one small row per segment, summed by written part and then over parts."""
    sizes = sizes.withColumn("part", F.shiftright("segment", 32))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    parts = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("first"))
    inside = F.sum("size").over(Window.partitionBy("part").orderBy("segment")) - F.col("size")
    return sizes.withColumn("inside", inside).join(parts, "part").select("segment", (F.col("first") + F.col("inside")).alias("first"))


def tokenized_documents(spark: SparkSession, documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write the documents' token-id files below the shared folder and read them back."""
    path = run_dir(spark, "token-files")
    write_token_files(documents, path, tokenizer)
    return read_token_files(spark, path)
