"""Hard negatives, against a search through all rows.  All vectors are made up for the test."""

import itertools
import math
import random

import numpy as np
import pytest

from rsvpflow.llm import negatives


def plain(rows, anchor, positives=5, hardest=3):
    """The same search, row by row: ``rows`` are (id, vector, label)."""
    sound = [
        (i, [math.floor(256 * x) for x in v], y)
        for i, v, y in rows
        if None not in (i, v, y) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for a, x, y in sound:
        if anchor(a):
            scored = sorted((-sum(map(int.__mul__, x, v)), i, label) for i, v, label in sound)
            near = [(-s, i) for s, i, label in scored if label == y and i != a][:positives]
            for top, p in near:
                fit = [(-s, i) for s, i, label in scored if label != y and 50 * top <= -100 * s <= 95 * top]
                out |= {(a, p, n, i, top, s) for n, (s, i) in enumerate(fit[:hardest], 1)}
    return out


def test_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        keys = [k.tobytes() for k in negatives.curve_keys(cells, bits)]
        assert len(set(keys)) == len(cells)
        walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


@pytest.fixture(scope="module")
def rows():
    """Clusters whose labels are mixed, with copies, ties, and rows that take no part."""
    draw = random.Random(2)
    centres = [[draw.gauss(0, 0.4) for _ in range(6)] for _ in range(8)]
    rows = [(i, [c + draw.gauss(0, 0.05) for c in centres[i % 8]], draw.choice([i % 8 % 3, draw.randrange(3)])) for i in range(900)]
    rows += [(1000 + i, rows[5][1], i % 3) for i in range(60)]
    rows += [(2000, None, 1), (2001, rows[0][1], None), (2002, [float("nan")] * 6, 1), (2003, [None] * 6, 1), (2005, [float("inf")] * 6, 0)]
    return rows + [(2010, [0.0] * 6, 0), (2015, [-0.3] * 6, 7), (None, rows[0][1], 1)]


def test_mined_rows_are_those_of_a_full_search(spark, rows, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    monkeypatch.setattr(negatives, "BLOCK", 2000)
    data = spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, embedding array<float>, label int, id string")
    held = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], y) for i, v, y in rows]
    found = negatives.mine(data, "vec_id % 5 = 0").collect()
    want = plain(held, lambda i: i % 5 == 0)
    assert len(found) == len(want) > 500 and {tuple(r) for r in found} == want


def test_far_blocks_are_not_read(spark, rows, monkeypatch):
    """With tight clusters the bounds must spare most blocks."""
    reads = []
    folder = negatives.new_run_folder(spark, "test-negatives")
    monkeypatch.setattr(negatives, "BLOCK", 2000)
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(1)
    size = negatives.write_candidates(data, folder, "vec_id % 5 = 0")
    blocks = negatives._Blocks(folder, size, keep=1)
    everything = sum(len(names) for names, _, _ in blocks.bounds())
    read = blocks.read
    monkeypatch.setattr(blocks, "read", lambda name: reads.append(name) or read(name))
    x = np.floor(256 * np.array([rows[0][1]]))
    negatives._search(blocks, np.array([0]), np.array([rows[0][2]]), x, 5, 3, 50, 95)
    assert everything >= 8 and len(reads) < 1.5 * everything


def test_nothing_to_mine(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.mine(none, "true").count() == 0
    alone = spark.createDataFrame([(1, [1.0, 0.5], 1), (2, None, 2)], none.schema)
    assert negatives.mine(alone, "true").count() == 0
