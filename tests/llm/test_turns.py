"""Repair of conversations, against a search through all ways.  All turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from rsvpflow.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string, at int"


def cheapest(rows):
    """Dijkstra over (cost, audit): the first of the cheapest ways in alphabetical order."""
    seen, todo = set(), [(0, "", 0, "", ())]
    while todo:
        cost, audit, i, roles, out = heapq.heappop(todo)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out
        state = (i, roles[-1:])
        if state in seen:
            continue
        seen.add(state)

        def go(price, letter, i, role=None, text=""):
            new = roles + (role[:1] if role is not None else "")
            if role is None or role[:1] and re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(todo, (cost + price, audit + letter, i, new, out + ((f"{role}:{text}",) if role is not None else ())))

        for role in ("user", "assistant"):
            go(5, "I", i, role)
        if i < len(rows):
            role, text, fault = rows[i]
            go(2, "D", i + 1)
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                go(more, "K", i + 1, role, text)
                for new in ("user", "assistant"):
                    go(1 + more, "R", i + 1, new, text)


def plain(rows):
    """The report of one conversation, from its (turn, role, text) rows."""
    rows = sorted((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows)
    seen, faults = set(), []
    for _, _, r, x in rows:
        solid = x.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not solid else "duplicate" if (r, x) in seen else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((r, x))
    nums = [t for known, t, _, _ in rows if known]
    gaps = max(nums) - min(nums) + 1 - len(set(nums)) if nums else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, out = cheapest([(r, x, f) for (_, _, r, x), f in zip(rows, faults)])
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


@pytest.fixture(scope="module")
def talks():
    draw, rows = random.Random(11), []
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Fine.\n", "é."] + [f"Text {i}." for i in range(12)]
    roles = ["user"] * 6 + ["assistant"] * 6 + ["system", "tool", "", None, "User"]
    for c in range(150):
        regular = c % 3 == 0
        for i in range(draw.randint(1, 14)):
            role = ("user", "assistant")[i % 2] if regular and draw.random() < 0.8 else draw.choice(roles)
            rows.append((None if c == 149 else c, draw.choice([i, i, i, i + 3, None]), role, draw.choice(texts), "own", 1))
            if draw.random() < 0.1:
                rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("long", [2000, 3])
def test_repair_is_the_cheapest_and_first(spark, talks, long):
    lists, longer = turns.repaired(spark.createDataFrame(talks, SCHEMA), long=long)
    assert (longer is None) == (long == 2000)
    found = turns.report(lists, longer).collect()
    by_conv = {}
    for c, *row in talks:
        by_conv.setdefault(c, []).append(row[:3])
    assert len(found) == len(by_conv)
    for r in found:
        assert tuple(r)[1:] == plain(by_conv[r.conv_id])


def test_hot_rows_and_nothing(spark):
    rows = [(1, i // 2, ("user", "assistant")[i // 2 % 2], "Same." if i % 4 else f"T{i}.", "", 0) for i in range(300)]
    rows += [(1, 7, "user", "Again.", "", 0)] * 100
    data = spark.createDataFrame(rows, SCHEMA)
    one, = turns.report(*turns.repaired(data, long=10)).collect()
    assert tuple(one)[1:] == plain([r[1:4] for r in rows])
    assert turns.report(*turns.repaired(data.limit(0))).count() == 0
