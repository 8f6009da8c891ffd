"""The subword classifier, against plain Python and on held-out texts.  All texts and labels are made up for the test."""

import random
import re

import numpy as np

from rsvpflow.llm import subwords

SYLLABLES = "ka lo mi ren tu sha vel or ta ni que so".split()


def made_up(n, seed):
    """Sentences (label 1), and texts that shout, stutter or are strewn with symbols (label 0)."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(draw.randint(15, 60))]
        spoiled = [" ".join(w.upper() + "!!" for w in words), " ".join(w for w in words for _ in range(6)), "$$ ".join(words)]
        rows.append((" ".join(words) + ".", 1) if i % 3 else (spoiled[i // 3 % 3], 0))
    return rows


def plain_pieces(text):
    """Words and runs spelled out, a word equal to the one before as a repeat mark."""
    t = " " + re.sub(r"[\x20\x09-\x0D]", " ", text) + " "
    runs = [t[i : i + n] for n in (3, 4) for i in range(len(t) - n + 1) if " " not in t[i + 1 : i + n - 1]]
    words = t.split(" ")
    words = [w for w in words if w]
    return runs, ["=" if i and w == words[i - 1] else "w:" + w for i, w in enumerate(words)]


def test_words_and_runs_are_those_spelled_out():
    texts = ["", " ", "a", "ab  ab\tab é", "the cat sat on the cat cat", "x\n\nyy zzz", "\U0001f600 ok ok"]
    rows, owner = subwords.hashed(texts)
    spelled = [(i, x) for i, t in enumerate(texts) for x in sum(plain_pieces(t), [])]
    for i, t in enumerate(texts):
        want = sum(plain_pieces(t), [])
        got = rows[owner == i]
        assert len(got) == len(want) and len(set(got.tolist())) == len(set(want))
    assert len(set(rows.tolist())) == len({x for _, x in spelled})


def test_long_texts_are_read_to_their_end(monkeypatch):
    text = " ".join(t for t, _ in made_up(30, 5)) + " " + "x" * 700
    whole = subwords.counted(text)
    model = np.random.default_rng(1).normal(size=subwords.ROWS + 1).astype(np.float32)
    want = subwords.scores([text, "", "a b"], model)
    monkeypatch.setattr(subwords, "CHUNK", 800)
    rows, part = subwords.counted(text)
    assert set(rows) == set(whole[0]) and np.allclose(part, whole[1], atol=1e-3)
    assert np.allclose(subwords.scores([text, "", "a b"], model), want, atol=1e-2)


def test_held_out_texts_get_their_labels(spark):
    rows = [(i, t, y, "own") for i, (t, y) in enumerate(made_up(600, 3))]
    data = spark.createDataFrame(rows, "doc_id long, text string, y int, score string")
    model = subwords.train(data.drop("y"), data.where("doc_id % 5 != 0").select("doc_id", "y"), "y")
    found = subwords.score(data, model)
    assert found.columns == data.columns
    held = [r for r in found.collect() if r.doc_id % 5 == 0]
    assert sum((r.score >= 0.5) == r.y for r in held) / len(held) > 0.97


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, y int")
    assert [r.score for r in subwords.score(docs, subwords.train(docs, none, "y")).collect()] == [0.5] * 6
    odd = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 7), (None, 0), (9, 0)], "doc_id long, y int")
    one_sided = {round(r.score, 6) for r in subwords.score(docs, subwords.train(docs, odd, "y")).collect()}
    assert one_sided == {0.75}
    both = spark.createDataFrame([(1, 0), (3, 1)], "doc_id long, y int")
    found = subwords.score(docs, subwords.train(docs, both, "y")).collect()
    assert found[0].score == found[1].score == found[2].score and found[3].score == found[4].score == found[5].score
    assert subwords.score(docs.limit(0), subwords.train(docs.limit(0), both, "y")).count() == 0


def test_equal_tables_give_equal_models(spark):
    rows = [(i, t, y) for i, (t, y) in enumerate(made_up(60, 4))]
    data = spark.createDataFrame(rows, "doc_id long, text string, y int")
    models = [subwords.train(d.drop("y"), d.select("doc_id", "y"), "y", most=40) for d in (data, data.repartition(5))]
    assert (models[0] == models[1]).all()
