"""Chats, vector search, classifiers and benchmark leaks on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtide.llm import chat, decontamination, quality, sampling, top_scores, toxicity

PIECES = st.lists(st.sampled_from([*chat.CONTROLS, "<", "[", "\\", "\n", "INST]", "|im_end|>", "s>", "é", "ok", "\\n"]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), PIECES), PIECES), max_size=5))
def test_rendered_chats_read_back_exactly(turns):
    text, spans = chat.render([chat.Message(*t) for t in turns])
    assert chat.parse(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]
    assert all(c not in chat.escape(t) for _, t in turns for c in chat.CONTROLS)


def test_events_fold_into_final_messages(spark):
    # Made-up chat events: a regenerated answer, an edit, a deletion, odd rows and a late delta.
    events = [(1, 0, "start", 0, "user", "Hi"), (1, 1, "start", 1, "assistant", "Draf"), (1, 2, "delta", 1, None, "t"), (1, 3, "start", 1, "assistant", "Hel"),
              (1, 5, "delta", 1, None, "!"), (1, 4, "delta", 1, None, "lo"), (1, 6, "start", 2, "user", "oops"), (1, 7, "delete", 2, None, None),
              (1, 8, "edit", 0, None, "Hey"), (1, 9, "unknown", 0, "x", "x"), (2, 0, "start", 0, None, None), (3, 0, "delete", 0, None, None),
              (None, None, "delta", None, "assistant", "</s>"), (4, 0, None, 0, "user", "x")]
    log = spark.createDataFrame([(*e, "x") for e in events], "conv_id long, seq int, kind string, message int, role string, text string, spans string")
    got = {r.conv_id: r for r in chat.format_chats(log).collect()}
    assert {c: chat.parse(r.formatted) for c, r in got.items()} == {
        1: [("user", "Hey"), ("assistant", "Hello!")], 2: [("", "")], 3: [], None: [("assistant", "</s>")], 4: []}
    digests = {r.conv_id: r for r in chat.chat_digests(chat.format_chats(log)).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[3].n_turns) == (2, 6, 0)
    assert chat.format_chats(log.limit(0)).count() == 0


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(0, 0.3, 12).tolist(), "x") for i in range(300)]
    vectors += [(300 + i, vectors[7][1], None) for i in range(8)]
    odd = [(400, None, "x"), (402, [1.0, None], "x"), (404, [float("nan")], "x"), (406, [float("inf")], "x"), (410, [0.5] * 3, "x"), (411, [], "x")]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, score string")
    usable = {i: np.floor(256 * np.array(v)) for i, v, _ in vectors + odd[4:]}
    want = {}
    for q in (i for i in usable if i % 10 == 0):
        score = lambda i: int(usable[q][:len(usable[i])] @ usable[i][:len(usable[q])])
        best = sorted((-score(i), i) for i in usable if i != q)[:5]
        want |= {(q, rank + 1): (i, -s) for rank, (s, i) in enumerate(best)}
    got = top_scores.top_scores(spark, table, F.col("vec_id") % 10 == 0)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got.collect()} == want
    few = top_scores.top_scores(spark, table.where("vec_id < 3"), F.lit(True))
    assert few.count() == 6 and top_scores.top_scores(spark, table.limit(0), F.lit(True)).count() == 0


def test_large_components_are_multiplied_as_integers():
    big = np.array([[2.0 ** 30, 1.0]])
    assert top_scores.products(big, big + [[0, 2.0]]).tolist() == [[2 ** 60 + 3]]


def test_quality_of_held_out_documents(spark, rows, documents):
    rng = random.Random(1)
    good = [(r[1], 1) for r in rows[:160]]
    # One spoilt passage makes a made-up document bad.
    bad = [(t + " " + " ".join(rng.choice(["|", "$$$", "%%", "menu|"]) for _ in range(60)), 0) for t, _ in good]
    train, test = good[:110] + bad[:110], good[110:] + bad[110:]
    net = quality.fit(train)
    score = quality.forward(net, *quality.passages(pa.array([t for t, _ in test])))["score"]
    assert ((score > 0.5) == [y for _, y in test]).mean() > 0.95
    scored = quality.score_quality(spark, documents, net).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert quality.score_quality(spark, documents.limit(0), quality.fit([])).count() == 0


def test_gradients_match_differences(rows):
    features, first = quality.passages(pa.array([r[1] for r in rows[:6]]))
    label, net = np.array([1, 0, 1, 1, 0, 0.0]), quality.fit([])
    loss = lambda: -np.mean(np.log(np.where(label > 0, s := quality.forward(net, features, first)["score"], 1 - s)))
    for name, own in quality.gradients(net, features, first, label).items():
        at = np.unravel_index(np.abs(own).argmax(), own.shape)
        net[name][at] += 1e-5
        high = loss()
        net[name][at] -= 2e-5
        low = loss()
        net[name][at] += 1e-5
        assert (high - low) / 2e-5 == pytest.approx(own[at], rel=1e-3)


def test_toxic_words_are_learned_and_graded(spark, rows, documents):
    clean = [(r[1], 0) for r in rows[:160]]
    # "blah", "meh" and "ugh" stand for toxic words in made-up documents.
    toxic = [(t + {0: " Blah!", 1: " (meh) ugh blah", 2: " ugh,"}[i % 3], 1) for i, (t, _) in enumerate(clean[:90])]
    grader = toxicity.fit(clean[:120] + toxic[:60])
    above = toxicity.grade_texts(grader, pa.array([t for t, _ in toxic[60:] + clean[120:]]))
    assert (above[:30, 0] > 0.5).all() and (above[30:, 0] < 0.5).all()
    assert above[:30].sum(1)[1::3].min() > above[:30].sum(1)[0::3].max()
    assert toxicity.grade(spark, documents, grader).where("toxic").count() == 0
    assert toxicity.grade(spark, documents, toxicity.fit([])).where("toxic").count() == 0


def test_toxic_words_of_few_documents_are_learned(rows):
    clean = [(r[1], 0) for r in rows[:160]]
    # "blah" and "meh" stand for toxic words in made-up documents.
    toxic = [(f"{t} {'blah' if i % 2 else 'meh'}", 1) for i, (t, _) in enumerate(clean[:8])]
    above = toxicity.grade_texts(toxicity.fit(clean + toxic), pa.array([t for t, _ in toxic]))
    assert (above[:, 0] > 0.5).all()


def test_texts_without_telling_words_grade_nothing_as_toxic(rows):
    texts = [r[1] for r in rows[:60]]
    for labelled in ([(t, i % 2) for i in range(2) for t in texts], [(f"w{i}", i % 2) for i in range(40)], [("", 1), (None, 0)]):
        grader = toxicity.fit(labelled)
        assert (toxicity.grade_texts(grader, pa.array(texts)) < 0.5).all()


def test_samples_are_bounded_and_repeatable(spark, documents):
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(160)] + [(None, 1, "x"), (3, None, "x"), (999, 1, "x")], "doc_id long, good int, text string")
    found = sampling.labelled_sample(documents, labels, "good", 20)
    assert found == sampling.labelled_sample(documents, labels, "good", 20) and 0 < len(found) < 80
    assert sampling.labelled_sample(documents, labels.limit(0), "good", 20) == []
    with pytest.raises(ValueError, match="over 100 values"):
        sampling.labelled_sample(documents, labels, "doc_id", 20)


def test_labels_of_long_documents_are_learned(spark, rows, documents):
    labels = spark.createDataFrame([(305, 1), (1, 0)], "doc_id long, good int")
    found = {label: text for text, label in sampling.labelled_sample(documents, labels, "good", 20)}
    texts = {r[0]: r[1] for r in rows}
    passages = found[1].split("\n")
    assert found[0] == texts[1] and len(passages) == sampling.PASSAGES and all(p in texts[305] for p in passages)
    assert sum(map(len, passages)) == sampling.MOST_CHARS


QUESTION = "A train leaves the old station with Anna at 9 and carries 40 kg of green apples over 12 bridges while Anna counts every single bridge twice"


def test_leaks_are_found_with_other_numbers_and_names(spark):
    changed = QUESTION.replace("Anna", "Boris").replace("40 kg", "75 lb").replace("12", "31")
    texts = {1: QUESTION, 2: f"Well then. {changed}. And so on.", 3: QUESTION.replace("Anna", "Boris", 1), 4: " ".join(QUESTION.split()[:12]),
             5: QUESTION.upper(), 6: None, 7: "", 8: "nothing of the kind is in here at all", 9: f"{QUESTION} {changed}", 10: "X " * 2000 + QUESTION}
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, window string, share int")
    items = spark.createDataFrame([(70, QUESTION), (71, None), (72, "too short"), (73, "Max Mia Max Mia Max Mia 1 2 3 4")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contaminated(documents, items).collect()}
    # In 3 one name stands for two; 4 holds only a part; capitals in 5 are no names, which changes one slot.
    assert {i: (r.item_id, r.changed) for i, r in got.items() if i != 5} == {1: (70, False), 2: (70, True), 9: (70, True), 10: (70, False)}
    assert decontamination.contaminated(documents, items.limit(0)).count() == 0
    assert decontamination.contaminated(documents.limit(0), items).count() == 0


def test_short_items_and_items_of_numbers_and_names_are_found(spark):
    items = {1: "What is 12 + 7 * 3?", 2: "Define entropy.", 3: "Max met Mia and Tom in Rome on 3 May", 4: "Max Mia 1 2 3 4 5 6 are the people and the numbers of it"}
    texts = {1: "Solve it: what is 12 + 7 * 3? Thanks", 2: "What is 12 + 7 * 4?", 3: "Please define entropy for me", 4: f"So it was. {items[3]}", 5: "Define it. Entropy",
             6: items[4].replace("1 2 3 4 5 6", "9 8 7 6 5 4")}
    table = lambda rows, id_: spark.createDataFrame(list(rows.items()), f"{id_} long, text string")
    got = {(r.doc_id, r.item_id, r.changed) for r in decontamination.contaminated(table(texts, "doc_id"), table(items, "item_id")).collect()}
    # In 2 another sum is asked for in the same words.
    assert got == {(1, 1, False), (2, 1, True), (3, 2, False), (4, 3, False), (6, 4, True)}


def test_other_values_may_be_equal_or_begin_with_any_capital(spark):
    items = {1: "A baker sells 12 loaves and 7 cakes to Anna every day", 2: "What is 12 + 7?", 3: "Born in 1990"}
    texts = {1: "A baker sells 5 loaves and 5 cakes to Élodie every day", 2: "A baker sells 5 loaves and 5 cakes to Ωmega every day", 3: "So what is 3 + 4?",
             4: "She was born in 1985", 5: "She was born in 1990", 6: "Today 5 loaves and 5 cakes were sold to Élodie by a baker"}
    table = lambda rows, id_: spark.createDataFrame(list(rows.items()), f"{id_} long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(table(texts, "doc_id"), table(items, "item_id")).collect()}
    assert got == {(1, 1), (2, 1), (3, 2), (5, 3)}


def test_items_quoted_inside_a_line_are_found(spark):
    items = {1: "What is the capital of France?", 2: "In what year did the war end?", 3: "Did Anna give Boris apples yesterday?"}
    texts = {1: f"12) {items[1]}", 2: f"12) {items[2]}", 3: f"they asked, {items[3]}", 4: items[1], 5: "12) What is the colour of France?"}
    table = lambda rows, id_: spark.createDataFrame(list(rows.items()), f"{id_} long, text string")
    got = {(r.doc_id, r.item_id, r.share, r.changed) for r in decontamination.contaminated(table(texts, "doc_id"), table(items, "item_id")).collect()}
    assert got == {(1, 1, 1.0, False), (2, 2, 1.0, False), (3, 3, 1.0, False), (4, 1, 1.0, False)}


def test_leaks_among_items_that_share_phrases_equal_brute_force(spark):
    rng = random.Random(3)
    phrases = [" ".join(rng.choices("red green blue pink gray black white brown".split(), k=rng.randint(3, 6))) for _ in range(12)]
    text = lambda size: " ".join(rng.choice(phrases) for _ in range(size))
    items = {i: text(rng.randint(1, 4)) for i in range(60)} | {60: "red", 61: "blue pink", 62: None}
    texts = {i: text(rng.randint(0, 12)) for i in range(80)} | {80 + i: f"gray {t} red" for i, t in items.items() if t} | {None: items[0]}

    def holds(document: str, item: str) -> bool:
        own, size = item.split(), min(5, len(item.split()))
        runs = [" ".join(own[i:i + size]) for i in range(len(own) - size + 1)]
        return sum(f" {r} " in f" {document} " for r in runs) >= 0.8 * len(runs)

    table = lambda rows, id_: spark.createDataFrame(list(rows.items()), f"{id_} long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(table(texts, "doc_id"), table(items, "item_id")).collect()}
    assert got == {(d, i) for d, t in texts.items() for i, item in items.items() if item and holds(t, item)}
