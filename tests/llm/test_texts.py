"""Words, token files, fingerprints, language, likelihood and mixing against plain versions of each."""

from __future__ import annotations

import collections
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtide.llm import language, mixing, near_copies, pitman_yor, token_files
from adtide.llm.jobs import tokenizer_path
from adtide.llm.words import hash_spans, trim, words


def plain_words(text: str | None) -> list[bytes]:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()


def test_words_match_a_plain_split(rows):
    texts = [r[1] for r in rows] + ["A b", "C", "", "é É!"]
    found = words(pa.array(texts))
    spans = [found.data[a:b].tobytes() for a, b in zip(found.start, found.end)]
    assert [spans[a:b] for a, b in zip(found.first, found.first[1:])] == [plain_words(t) for t in texts]
    h = hash_spans(found.data, found.start, found.end)
    assert len(set(h.tolist())) == len(set(spans))
    inner = trim(found)
    assert {inner.data[a:b].tobytes() for a, b in zip(inner.start, inner.end)} == {s.strip(b"!?.,") for s in spans}


def test_token_files_hold_exactly_the_tokenizer_ids(spark, documents, no_documents, rows):
    tokenizer, start = Tokenizer.from_file(tokenizer_path()), 0
    got = {r.doc_id: r for r in token_files.tokenized_documents(spark, documents, tokenizer_path()).collect()}
    for doc_id, text, *_ in sorted(rows):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(got[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(got) == len(rows)
    assert token_files.tokenized_documents(spark, no_documents, tokenizer_path()).count() == 0


def test_pieces_with_equal_hashes_keep_their_own_ids(monkeypatch, rows):
    plain = token_files.hash_spans
    monkeypatch.setattr(token_files, "hash_spans", lambda *spans: plain(*spans) & np.uint64(3 << 20))
    encoder = token_files.PieceTokenizer(tokenizer_path())
    for part in (rows[:90], rows[90:], rows[:90]):
        texts = [r[1] or "" for r in part]
        wanted = [encoder.tokenizer.encode(t, add_special_tokens=False).ids + [token_files.END_ID] for t in texts]
        ids, lengths = encoder.encode(pa.array(texts))
        assert lengths.tolist() == [len(w) for w in wanted] and ids.tolist() == [i for w in wanted for i in w]


@pytest.mark.parametrize("size", [1, 2047, 2048, 2049, token_files.CHECKPOINT_STEPS * token_files.LANES + 5])
def test_entropy_coding_round_trip_and_damage(size):
    ids = (np.random.default_rng(size).zipf(1.3, size) % 50_000).astype(np.uint32)
    row = token_files.segment_row(0, [1], ids, np.array([size]))
    assert (token_files.segment_ids(row) == ids).all()
    if size > 2048:
        damaged = bytearray(row["blocks"][0]["states"])
        damaged[2] ^= 1
        row["blocks"][0]["states"] = bytes(damaged)
        with pytest.raises(ValueError, match="damaged"):
            token_files.segment_ids(row)


def fingerprint(text: str | None) -> int:
    own = plain_words(text)
    hashes = [xxhash.xxh64_intdigest(b" ".join(own[i:i + 3]), 42) for i in range(max(1, len(own) - 2))] if own else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copy_groups_match_all_pairs(spark, documents, no_documents, rows):
    prints = {r[0]: fingerprint(r[1]) for r in rows}
    group = {d: d for d in prints}
    for _ in prints:
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
        if new == group:
            break
        group = new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copies.near_copy_groups(spark, documents).collect()}
    assert got == {d: (f"{prints[d]:016x}", group[d]) for d in prints}
    kept = near_copies.without_copies(spark, documents.union(documents))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == documents.columns
    assert near_copies.near_copy_groups(spark, no_documents).count() == 0


def test_tiles_keep_every_connection():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    own = np.unique(np.concatenate([seeds, seeds ^ np.uint64(5), seeds ^ np.uint64(1 << 40)]))
    a, b = near_copies.tile_links(own, own, 3)
    label = {x: x for x in own.tolist()}
    for x, y in sorted(zip(a.tolist(), b.tolist()), key=lambda p: p[::-1]):
        label[x] = label[y] = min(label[x], label[y])
    assert len(set(label.values())) == 40 and len(set(zip(a.tolist(), b.tolist()))) <= 80


def test_chains_of_links_are_joined(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in near_copies.connected(spark, links).collect()} == {(i, 0) for i in range(1, 31)} | {(50, 40)}


def test_languages_of_held_out_texts(spark, documents, no_documents, rows):
    models = language.fit(language.sample(documents.where("doc_id % 2 = 0")))
    got = {r.doc_id: r for r in language.identify(spark, documents, models).collect()}
    tested = [r for r in rows if r[2] and r[0] % 2 and len(r[1]) > 20 and "x" * 20 not in r[1]]
    assert sum(got[r[0]].lang_pred == r[2] for r in tested) >= 0.98 * len(tested) > 50
    assert all(got[i].lang_pred == "und" and got[i].score == 0 and got[i].rejected for i in (300, 301, 302, 303))
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = language.with_known_language(spark, documents, models)
    assert kept.columns == documents.columns and kept.count() == sum(not r.rejected for r in got.values())
    assert language.identify(spark, no_documents, models).count() == 0
    assert {r.lang_pred for r in language.identify(spark, documents, language.fit([])).collect()} == {"und"}


def test_languages_of_long_texts_only_are_learned(spark, documents, rows):
    models = language.fit(language.sample(documents.where("lang = 'en' or doc_id = 305")))
    assert models.languages == ["de", "en"]
    german = [r[1] for r in rows if r[2] == "de" and len(r[1]) > 60]
    assert (language.judge(models, pa.array(german))[0] == "de").all()


def test_languages_known_only_from_texts_without_letters_get_no_model():
    texts = pa.array(["hello world", "123", None])
    for labelled in ([("en", ""), ("en", "123")], [("en", "1 2 3")] * 9 + [("de", "hallo welt, wie geht es dir")] * 9, []):
        found, _, rejected = language.judge(language.fit(labelled), texts)
        assert "en" not in found and rejected.tolist()[1:] == [True, True]
        assert labelled and "de" in dict(labelled) or not rejected[0]


def test_one_odd_text_does_not_switch_rejection_off(rows):
    german, english = ([r[1] for r in rows[:160] if r[2] == l] for l in ("de", "en"))
    german = [t for t in german if len(t) > 100]
    foreign = ["zxq vrrk wqpt jjxz kkvq " * 30, "qqxv zzkj wvrx pxqz " * 30]
    models = language.fit(sorted([("de", t) for t in german * 2] + [("en", t) for t in english] + [("de", "! " + foreign[0])]))
    assert language.judge(models, pa.array(foreign[1:]))[2].all()
    mixed = [f"{a} {b}" for a, b in zip(german, english)]
    assert not language.judge(models, pa.array(german + english + mixed))[2].any()


def test_likelihood_beats_word_counts_on_held_out_texts(spark, documents, no_documents, rows):
    got = {r.doc_id: r for r in pitman_yor.score_texts(spark, documents, F.col("doc_id") % 4 != 1).collect()}
    tokens = {r[0]: [*plain_words(r[1]), None] for r in rows}
    seen = collections.Counter(t for d, own in tokens.items() if d % 4 != 1 for t in own)
    total = seen.total() + 0.5 * (len(seen) + 1)
    for d, own in tokens.items():
        assert (got[d].n_tokens, got[d].n_known, got[d].train_tokens) == (len(own), sum(t in seen for t in own), seen.total())
        assert got[d].base_score == pytest.approx(sum(math.log10((seen[t] + 0.5) / total) for t in own))
    held = [r for r in got.values() if r.doc_id % 4 == 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert pitman_yor.score_texts(spark, no_documents, F.lit(True)).count() == 0
    assert pitman_yor.score_texts(spark, documents, F.lit(False)).count() == len(rows)


def test_whole_previous_words_tell_texts_apart(spark):
    # "the", "he" and "she" end alike, but other words follow them.
    follower = {"the": "dog", "he": "ran", "she": "sang"}
    learned = [(i, " ".join(f"{w} {follower[w]}" for w in ("the", "he", "she"))) for i in range(40)]
    asked = [(100, "the dog"), (101, "the ran"), (102, "she sang"), (103, "she dog")]
    got = {r.doc_id: r.score for r in pitman_yor.score_texts(spark, spark.createDataFrame(learned + asked, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert got[100] > got[101] + 0.5 and got[102] > got[103] + 0.5


def test_restaurant_probabilities_add_up_to_one():
    rng = np.random.default_rng(3)
    words_, contexts = np.arange(1, 41, dtype=np.uint64) << np.uint64(8), np.arange(3, dtype=np.uint64)
    keys = (words_[:, None] | contexts).reshape(-1)
    counts = rng.poisson(3, len(keys))
    own = lambda v: np.bincount((keys & np.uint64(255)).astype(int), v, pitman_yor.CONTEXTS)
    known = len(np.unique(keys[counts > 0] >> np.uint64(8)))
    model = pitman_yor.Model(counts.sum(), known, 0.5, 0.6, [pitman_yor.Totals(own(counts), own(counts > 0), (counts > 0).sum(), known)])
    for _ in range(3):
        *_, (tables, customers, parent_tables, chance) = pitman_yor.sweeps(keys, counts, 0, model)
        assert (tables <= counts).all() and ((tables > 0) == (counts > 0)).all()
        model.history.append(pitman_yor.Totals(own(counts), own(tables), customers.sum(), parent_tables.sum()))
    # The unknown word takes what the known ones leave; totals lag a sweep, so the sum is only close to one.
    assert own(chance)[:3] == pytest.approx(1, abs=0.08)


def test_mix_matches_plain_fair_queueing(spark, documents, no_documents, rows):
    got = {r.doc_id: r for r in mixing.mix(spark, documents).collect()}
    size = {r[0]: len(plain_words(r[1])) for r in rows}
    source = collections.Counter()
    for r in rows:
        source[r[3]] += size[r[0]]
    order = sorted(source, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), sum(source.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * source[s]}
        for s in full or open_:
            target[s] = 3 * source[s] if full else level * weight[s]
        left, open_ = left - sum(target[s] for s in full), open_ - full if full else set()
    taken = collections.Counter()
    for d, _, _, s in rows:
        assert (got[d].size, got[d].source_size) == (size[d], source[s]) and got[d].target == pytest.approx(target[s])
        assert got[d].taken <= 3 * size[d] and got[d].taken % max(1, size[d]) == 0
        taken[s] += got[d].taken
    largest = {s: max(size[r[0]] for r in rows if r[3] == s) for s in order}
    assert all(abs(taken[s] - target[s]) <= max(largest.values()) for s in order) and sum(taken.values()) <= sum(size.values())
    assert {tuple(r) for r in mixing.mix(spark, documents).collect()} == {tuple(r) for r in got.values()}
    mixed = mixing.mixed_documents(spark, documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(r.taken // r.size for r in got.values() if r.size)
    assert mixing.mix(spark, no_documents).count() == 0
