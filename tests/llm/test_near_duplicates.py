"""Near-duplicates against a comparison of all pairs.  All texts are made up for the test."""

import os
import random
from difflib import SequenceMatcher
from itertools import combinations
from urllib.parse import urlparse

from rsvpflow.llm import neardup


def shingled(text):
    """Five-word shingles in order, each with the number of its earlier copies."""
    words, seen, out = text.split(), {}, []
    for i in range(max(1, len(words) - 4)):
        s = tuple(words[i : i + 5])
        seen[s] = seen.get(s, -1) + 1
        out.append((s, seen[s]))
    return out


def alike(a, b):
    """Whether an alignment matches at least 0.8 of all shingles."""
    total, shared = len(a) + len(b), len(set(a) & set(b))
    if shared < 0.8 * (total - shared):
        return False
    matched = sum(m.size for m in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks())
    return matched >= 0.8 * (total - matched)


def edited(rng, words):
    """``words`` with some changed, dropped or added."""
    out = list(words)
    for _ in range(rng.randrange(1, 6)):
        at = rng.randrange(len(out))
        out[at : at + rng.randrange(2)] = [f"e{rng.randrange(10**6)}" for _ in range(rng.randrange(2))]
    return out


def test_links_equal_those_of_all_pairs(spark):
    """Families of edited copies, most of them behind one of three templates; some rows recur."""
    rng, texts = random.Random(5), [None, "", "one two", "one two", "one two three four five six"]
    templates = [[f"t{k}-{i}" for i in range(90)] for k in range(3)] + [[]]
    for family in range(40):
        words = templates[family % 4] + [f"f{family}-{i}" for i in range(rng.randrange(15, 90))]
        for _ in range(rng.randrange(1, 7)):
            texts.append(" ".join(words))
            words = edited(rng, words)
    rows = [(i, t) for i, t in enumerate(texts)]
    found = neardup.classes(spark.createDataFrame(rows + rows[-3:], "doc_id long, text string")).collect()
    assert len(found) == len(rows) + 3
    of = {r.doc_id: r.class_id for r in found}

    least = {i: i for i, _ in rows}
    split = [shingled(t) if t else [] for t in texts]
    for i, j in combinations(range(len(texts)), 2):
        if (texts[i] or "") == (texts[j] or "") or (split[i] and split[j] and alike(split[i], split[j])):
            a, b = sorted((least[i], least[j]))
            least = {k: a if v == b else v for k, v in least.items()}
    assert len(set(least.values())) > 40 and of == least


def test_a_long_text_does_not_hide_its_parts(spark):
    """Two similar texts are both contained in one much longer."""
    words = [f"w{i}" for i in range(400)]
    rows = [(0, " ".join(words)), (1, " ".join(words[:100])), (2, " ".join(words[:95])), (3, " ".join(words[200:]))]
    found = neardup.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {0: 0, 1: 1, 2: 1, 3: 3}


def test_texts_without_partners_leave_little_on_disk(spark):
    """Neither long texts nor their shingles are written when nothing is similar to them."""

    def written():
        root = urlparse(spark.sparkContext.getCheckpointDir()).path
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(root) for f in files)

    rng = random.Random(3)
    rows = [(i, " ".join(f"{rng.randrange(10**8)}" for _ in range(3000))) for i in range(200)]
    docs, before = spark.createDataFrame(rows, "doc_id long, text string"), written()
    assert {r.doc_id: r.class_id for r in neardup.classes(docs).collect()} == {i: i for i, _ in rows}
    assert 0 < written() - before < sum(len(t) for _, t in rows) / 20


def test_the_filter_for_texts_keeps_all_wanted_and_few_others(spark):
    keyed = spark.range(20_000).selectExpr("md5(cast(id as string)) as key", "id as text")
    wanted = keyed.where("text % 10 = 0").select("key")
    kept = {r.text for r in neardup._likely(keyed, wanted).collect()}
    assert kept >= set(range(0, 20_000, 10)) and len(kept) < 3000
