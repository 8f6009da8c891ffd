"""Repair of the turn structure of conversations, at the least cost.

A sound conversation is an optional system turn, then user and assistant in
turns, the assistant last; or nothing at all.  A row may be kept, given the
role of user or assistant, or deleted, and empty turns may be put in.  Rows
that are blank or repeat an earlier row have to go.

A conversation being read is in one of four states: nothing yet, after the
system turn, after a user, after an assistant.  A row leads from state to
state, at a cost and with the letters of its edits.  The least cost from
every row to the end comes first, by dynamic programming.  Of the edits that
are on some cheapest way, the first in alphabetical order should win: ways of
1, 2, 4, 8... rows are ranked by their letters, each length by the ranks of
its two halves, and pointers to where a way leads are doubled along.  The
ranks choose among the ends, the pointers give the way.

A conversation of more than ``LONG`` rows is cut into stretches.  A stretch
again leads from state to state at a cost, so it takes part like a row, and
stretches of stretches too: no task reads more than ``LONG`` of them at once.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.llm.common import small
from rsvpflow.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows, or stretches of rows, that one task holds of a conversation.
LONG = 2000

#: What edits cost, and what a kept row without an end mark costs on top.
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5

_NEVER = 1 << 40
_START, _SYSTEM, _USER, _ASSISTANT = range(4)

#: Kinds of row: twice the place of its role's initial here (3: another one), plus 1 if unfinished; or one that has to go.
_INITIALS, _GOES = "sua", 8

#: What may follow each state, by empty turns or new roles.
_FOLLOWS = (_USER, _USER, _ASSISTANT, _USER)

#: Cost of ending in each state: after a user the answer is missing, after the system turn both.
_ENDING = np.array([0, 2 * INSERT, INSERT, 0])


def _arcs() -> tuple[np.ndarray, np.ndarray, list[str]]:
    """What rows can do: cost and edit by kind, state before and state after, and the edits in alphabetical order.

    An edit is an I for each empty turn put in before the row, then D, K, or
    U or A for a new role.  Audits show both U and A as R.
    """
    edits = sorted(("I" * n + x for n in range(3) for x in "DKUA"), key=lambda e: (_audited(e), e))
    cost, edit = np.full((9, 4, 4), _NEVER), np.zeros((9, 4, 4), np.int64)
    for kind in range(9):
        for before in range(4):
            ways, state, unfinished = [(DELETE, "D", before)], before, UNFINISHED * (kind % 2)
            for n in range(3 if kind != _GOES else 0):
                after = _FOLLOWS[state]
                ways.append((n * INSERT + REROLE + unfinished, "I" * n + ("U" if after == _USER else "A"), after))
                if kind // 2 + 1 == after:
                    ways.append((n * INSERT + unfinished, "I" * n + "K", after))
                if kind // 2 + 1 == _SYSTEM and state == _START:
                    ways.append((unfinished, "K", _SYSTEM))
                state = after
            for price, name, after in sorted(ways, key=lambda w: (w[0], edits.index(w[1])), reverse=True):
                cost[kind, before, after], edit[kind, before, after] = price, edits.index(name)
    return cost, edit, edits


def _audited(edit: str) -> str:
    return edit.replace("U", "R").replace("A", "R")


_COST, _EDIT, _EDITS = _arcs()


class _Ways:
    """Cheapest ways through lists of rows or stretches, each given by its costs and edits between states.

    Nodes are a place in a list (before each row, and the end), the state
    there, and the state in which the list is to end.
    """

    def __init__(self, cost: np.ndarray, edit: np.ndarray, sizes: np.ndarray):
        first = np.r_[0, np.cumsum(sizes + 1)]
        self.first, self.sizes, places = first[:-1], sizes, first[-1]
        ends = first[1:] - 1
        place = np.delete(np.arange(places), ends)
        # The least cost from every node to the end, row by row from the back.
        self.left = np.full((places, 4, 4), _NEVER)
        self.left[ends] = np.where(np.eye(4, dtype=bool), 0, _NEVER)
        longest = np.argsort(-sizes, kind="stable")
        row_ends = np.cumsum(sizes)
        for back in range(1, int(sizes.max(initial=0)) + 1):
            some = longest[: np.searchsorted(-sizes[longest], -back, "right")]
            at = ends[some] - back
            ways = cost[row_ends[some] - back][:, :, :, None] + self.left[at + 1][:, None]
            self.left[at] = np.minimum(ways.min(2), _NEVER)
        # From every node, the first edit in alphabetical order among those on a cheapest way.
        ways = cost[:, :, :, None] + self.left[place + 1][:, None]
        best = (ways == self.left[place][:, :, None]) & (ways < _NEVER)
        named = np.where(best, edit[:, :, :, None], _NEVER)
        to, name = named.argmin(2), named.min(2)
        rank = np.zeros((places, 4, 4), np.int64)
        rank[place] = np.minimum(name, edit.max(initial=0) + 1) + 1
        pointer = np.arange(places * 16).reshape(places, 4, 4)
        there = (place[:, None, None] + 1) * 16 + to * 4 + np.arange(4)
        pointer[place] = np.where(name < _NEVER, there, pointer[place])
        # Ranks of ways of 1, 2, 4... rows, and where these ways lead.
        rank, pointer = rank.ravel(), pointer.ravel()
        self.pointers, reach = [pointer], 1
        while reach < sizes.max(initial=0):
            _, rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)
            pointer, reach = pointer[pointer], reach * 2
            self.pointers.append(pointer)
        self.rank = rank.reshape(places, 4, 4)

    def folded(self) -> np.ndarray:
        """For each list, its costs between states and the order of its edits, as for one row."""
        both = np.stack([self.left[self.first], self.rank[self.first]], 1)
        return both.reshape(-1, 32)

    def states(self, entry: np.ndarray, leave: np.ndarray) -> np.ndarray:
        """The states before every row and at the end.  ``leave`` is the state to end in, or -1 for the best one."""
        lists = np.arange(len(self.sizes))
        total = self.left[self.first, entry] + _ENDING
        rank = np.where(total == total.min(1)[:, None], self.rank[self.first, entry], _NEVER)
        leave = np.where(leave < 0, rank.argmin(1), leave)
        node = np.zeros(len(self.left), np.int64)
        node[self.first] = self.first * 16 + entry * 4 + leave
        offset = np.arange(len(node)) - np.repeat(self.first[lists], self.sizes + 1)
        for k in reversed(range(len(self.pointers))):
            at = np.flatnonzero(offset % (2 << k) == 1 << k)
            node[at] = self.pointers[k][node[at - (1 << k)]]
        return node // 4 % 4


#: Places in lists looked at together.
_TOGETHER = 50_000


def _in_parts(lists: pd.Series, rows: bool) -> Iterator[tuple[slice, _Ways]]:
    """The ways through ``lists`` of row kinds, or of folded stretches (32 numbers each), some lists at a time."""
    width = 1 if rows else 32
    sizes = np.array([len(x) // width for x in lists], np.int64)
    part = np.cumsum(sizes + 1) // _TOGETHER
    for p in np.unique(part):
        some = slice(*np.searchsorted(part, [p, p + 1]))
        flat = np.concatenate([np.asarray(x, np.int64) for x in lists.iloc[some]])
        if rows:
            yield some, _Ways(_COST[flat], _EDIT[flat], sizes[some])
        else:
            both = flat.reshape(-1, 2, 4, 4)
            yield some, _Ways(both[:, 0], both[:, 1], sizes[some])


def _folded(lists: Column, rows: bool) -> Column:
    @F.pandas_udf("array<long>")
    def fold(x: pd.Series) -> pd.Series:
        return pd.Series([m for _, ways in _in_parts(x, rows) for m in ways.folded()], dtype=object)

    return fold(lists)


def _states(lists: Column, entry: Column, leave: Column, rows: bool) -> Column:
    @F.pandas_udf("array<int>")
    def walk(x: pd.Series, entry: pd.Series, leave: pd.Series) -> pd.Series:
        out = []
        for some, ways in _in_parts(x, rows):
            found = ways.states(entry.iloc[some].to_numpy(), leave.iloc[some].to_numpy())
            out += np.split(found.astype(np.int32), ways.first[1:])
        return pd.Series(out, dtype=object)

    return walk(lists, entry.cast("int"), leave.cast("int"))


def _grouped(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per list: its ``rows`` in order, with the first fault of each, and their ``kinds``."""
    fields = ("turn", "role", "text", "copies", "again", "mark")
    marked = rows.withColumn("mark", F.xxhash64("role", "text"))
    lists = marked.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("rows"))

    def checked(r: Column, i: Column) -> Column:
        solid = F.rtrim(r["text"], F.lit(" \t\n\x0b\x0c\r"))
        repeated = r["again"] | (F.array_position(F.col("rows.mark"), r["mark"]) <= i)
        fault = F.when(solid == "", "blank").when(repeated, "duplicate")
        fault = fault.when(~F.substring(solid, -1, 1).isin(".", "!", "?"), "truncated")
        return F.struct(r["turn"].alias("turn"), r["role"].alias("role"), r["text"].alias("text"), r["copies"].alias("copies"), fault.alias("fault"))

    def kind(r: Column) -> Column:
        first = F.substring(r["role"], 1, 1)
        place = F.when(first == "s", 0).when(first == "u", 2).when(first == "a", 4).otherwise(6)
        unfinished = F.coalesce(r["fault"] == "truncated", F.lit(False))
        return F.when(r["fault"].isin("blank", "duplicate"), _GOES).otherwise(place + unfinished.cast("int"))

    lists = lists.withColumn("rows", F.transform("rows", checked))
    return lists.withColumn("kinds", F.transform("rows", kind))


def _edited(lists: DataFrame) -> DataFrame:
    """From lists with ``states`` and ``last``: the repaired ``turns``, the ``audit`` of edits, and their ``cost``."""
    names, prices = F.array(*map(F.lit, (_EDITS[e] for e in _EDIT.ravel()))), F.array(*(F.lit(int(c)) for c in _COST.ravel()))
    end = F.when(F.col("last"), F.element_at("states", -1)).otherwise(_START)
    no_turn, added = F.lit(None).cast(lists.schema["rows"].dataType.elementType["turn"].dataType), {}
    for role in ("user", "assistant"):
        added[role] = F.struct(no_turn.alias("turn"), F.lit(role).alias("role"), F.lit("").alias("text"), F.lit("I").alias("edit"))
    u, a, none = added["user"], added["assistant"], F.slice(F.array(added["user"]), 1, 0)

    def arc(i: Column) -> Column:
        return F.get("kinds", i) * 16 + F.get("states", i) * 4 + F.get("states", i + 1)

    def turns(r: Column, i: Column) -> Column:
        edit, user = F.get("edits", i), F.get("states", i + 1) == _USER
        role = F.when(edit.endswith("U"), "user").when(edit.endswith("A"), "assistant").otherwise(r["role"])
        own = F.struct(r["turn"].alias("turn"), role.alias("role"), r["text"].alias("text"), F.translate(F.right(edit, F.lit(1)), "UA", "RR").alias("edit"))
        put_in = F.when(edit.startswith("II"), F.when(user, F.array(u, a)).otherwise(F.array(a, u)))
        put_in = put_in.when(edit.startswith("I"), F.when(user, F.array(a)).otherwise(F.array(u))).otherwise(none)
        return F.when(edit == "D", none).otherwise(F.concat(put_in, F.array(own)))

    def total(of: Column) -> Column:
        return F.aggregate(of, F.lit(0).cast("long"), lambda x, y: x + y)

    copies = F.transform("rows", lambda r: r["copies"] - 1)
    lists = lists.withColumn("edits", F.transform("rows", lambda r, i: F.get(names, arc(i))))
    letters = F.transform("edits", lambda e, i: F.concat(F.translate(e, "UA", "RR"), F.repeat(F.lit("D"), F.get("rows", i)["copies"].cast("int") - 1)))
    return lists.withColumns(
        {
            "turns": F.concat(
                F.flatten(F.transform("rows", turns)),
                F.when(end == _USER, F.array(a)).when(end == _SYSTEM, F.array(u, a)).otherwise(none),
            ),
            "audit": F.concat(F.array_join(letters, ""), F.get(F.array(*map(F.lit, ("", "II", "I", ""))), end)),
            "cost": total(F.transform("rows", lambda r, i: F.get(prices, arc(i)).cast("long")))
            + DELETE * total(copies)
            + F.get(F.array(*(F.lit(int(c)) for c in _ENDING)), end),
        }
    )


def _walked(rows: DataFrame, long: int) -> DataFrame:
    """Lists of rows for long conversations, one for each stretch, with the ``states`` of the cheapest way through all."""
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    rows = materialize(rows)
    rows = rows.repartitionByRange(-(-rows.count() // long) or 1, "conv_id", "turn", "role", "text")
    rows = materialize(rows.withColumn("at", F.spark_partition_id().cast("long")))
    same = F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text"))
    rows = rows.withColumn("same", same)
    # Only the first of equal rows in a stretch can be the first of all.
    firsts = rows.groupBy("conv_id", "same", "at").agg(F.min(F.struct("turn")).alias("first"))
    earliest = firsts.groupBy("conv_id", "same").agg(F.min("at").alias("in"))
    seen = F.col("in") < F.col("at")
    told = firsts.alias("f").join(earliest.alias("e"), F.expr("f.conv_id <=> e.conv_id and f.same = e.same"))
    told = told.select("f.conv_id", "f.same", "f.at", seen.alias("again"))
    on = F.expr("r.conv_id <=> t.conv_id and r.same = t.same and r.at = t.at")
    rows = rows.alias("r").join(told.alias("t"), on).select("r.conv_id", "r.at", "turn", "role", "text", "copies", "again")
    lists = materialize(_grouped(rows, "conv_id", "at"))

    levels = [materialize(lists.select("conv_id", "at", _folded(F.col("kinds"), rows=True).alias("ways")))]

    def gathered(level: DataFrame, group: Column) -> DataFrame:
        lists = level.groupBy("conv_id", group.alias("group")).agg(F.sort_array(F.collect_list(F.struct("at", "ways"))).alias("x"))
        return lists.select("conv_id", "group", "x.at", F.flatten("x.ways").alias("ways"))

    upper = (F.col("at") / long).cast("long")
    while levels[-1].groupBy("conv_id").count().where(F.col("count") > long).limit(1).count():
        up = gathered(levels[-1], upper)
        levels.append(materialize(up.select("conv_id", F.col("group").alias("at"), _folded(F.col("ways"), rows=False).alias("ways"))))
    ends = None
    for level in reversed(levels):
        up = gathered(level, upper if ends is not None else F.lit(0).cast("long"))
        if ends is None:
            up = up.withColumns({"entry": F.lit(_START), "leave": F.lit(-1), "last": F.lit(True)})
        else:
            up = up.alias("u").join(ends.alias("e"), F.expr("u.conv_id <=> e.conv_id and u.group = e.at"))
            up = up.select("u.conv_id", "u.at", "u.ways", "entry", "leave", "last")
        up = up.withColumn("states", _states(F.col("ways"), F.col("entry"), F.col("leave"), rows=False))
        one = F.transform("at", lambda at, i: F.struct(
            at.alias("at"), F.get("states", i).alias("entry"), F.get("states", i + 1).alias("leave"),
            (F.col("last") & (i == F.size("at") - 1)).alias("last"),
        ))
        ends = materialize(up.select("conv_id", F.inline(one)))
    lists = lists.alias("l").join(ends.alias("e"), F.expr("l.conv_id <=> e.conv_id and l.at = e.at"))
    lists = lists.select("l.*", "entry", "leave", "last")
    return lists.withColumn("states", _states(F.col("kinds"), F.col("entry"), F.col("leave"), rows=True)).drop("entry", "leave")


def repaired(
    convs: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", long: int = LONG
) -> tuple[DataFrame, DataFrame | None]:
    """Repair every conversation: one row for each, and for the long ones (or None) one row for each stretch.

    Columns: ``conv_id``; ``at``, the place of the stretch; ``rows`` as found,
    in order of turn (nulls first), role and text, with their first ``fault``:
    blank, duplicate (of an earlier row's role and text) or truncated (no
    ``.``, ``!`` or ``?`` at the end); ``turns`` after repair, each with its
    ``edit`` (K kept, R new role, I put in); the ``audit`` of all edits in
    order, D for deleted rows; and their ``cost``.  A null role or text counts
    as one space, rows without a conversation id form one of their own.
    """
    rows = convs.select(
        F.col(conv).alias("conv_id"), F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text")))
    )
    crowded = materialize(rows.groupBy("conv_id").count().where(F.col("count") > long).select("conv_id"))
    longer = None
    if crowded.limit(1).count():
        some, on = small(crowded).alias("c"), F.expr("r.conv_id <=> c.conv_id")
        longer = _edited(_walked(rows.alias("r").join(some, on, "left_semi"), long))
        rows = rows.alias("r").join(some, on, "left_anti")
    rows = rows.withColumns({"copies": F.lit(1).cast("long"), "again": F.lit(False)})
    lists = _grouped(rows, "conv_id").withColumns({"at": F.lit(0).cast("long"), "last": F.lit(True)})
    lists = lists.withColumn("states", _states(F.col("kinds"), F.lit(_START), F.lit(-1), rows=True))
    return _edited(lists), longer


def _measured(lists: DataFrame) -> DataFrame:
    """What a report tells of each list, and what it takes to add up neighbours."""
    r = F.col("rows")

    def having(*faults: str) -> Column:
        found = F.filter(r, lambda x: x["fault"].isin(*faults))
        return F.aggregate(found, F.lit(0).cast("long"), lambda n, x: n + x["copies"])

    extra = F.aggregate(r, F.lit(0).cast("long"), lambda n, x: n + x["copies"] - 1)
    extra_gone = F.aggregate(
        F.filter(r, lambda x: x["fault"].isin("blank", "duplicate")), F.lit(0).cast("long"), lambda n, x: n + x["copies"] - 1
    )
    initials = F.transform(r, lambda x: F.substring(x["role"], 1, 1))
    pairs = F.transform(r, lambda x, i: F.concat(F.substring(x["role"], 1, 1), F.substring(F.get(r, i + 1)["role"], 1, 1)))
    turns = F.array_distinct(F.filter("rows.turn", lambda t: t.isNotNull()))
    return lists.select(
        "conv_id",
        "at",
        F.array_min(turns).alias("low"),
        F.array_max(turns).alias("high"),
        F.size(turns).cast("long").alias("n_turns"),
        having("blank").alias("blank"),
        (having("duplicate") + extra - extra_gone).alias("duplicate"),
        F.size(F.filter(r, lambda x: x["fault"] == "truncated")).cast("long").alias("truncated"),
        (F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))) + extra).cast("long").alias("illegal"),
        F.element_at(initials, 1).alias("opens"),
        F.element_at(initials, -1).alias("closes"),
        "cost",
        "audit",
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n").alias("body"),
        (F.size("turns") > 0).alias("has_body"),
    )


_REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def report(lists: DataFrame, longer: DataFrame | None = None) -> DataFrame:
    """Faults and repair of each conversation that ``repaired`` gives.

    ``gaps`` are turn numbers missing between the first and the last,
    ``illegal`` neighbours whose roles don't follow each other, and
    ``repaired_sha256`` the checksum of the repaired ``role:text`` lines.
    """
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("n_turns"), F.lit(0)).cast("long").alias("gaps")
    found = _measured(lists).withColumn("repaired_sha256", F.sha2("body", 256)).select("conv_id", gaps, *_REPORT[1:])
    if longer is None:
        return found
    parts = materialize(_measured(longer))
    before = Window.partitionBy("conv_id").orderBy("at")
    border = F.concat(F.lag("closes").over(before), F.col("opens"))
    # A turn on both sides of a border is counted twice; nulls come first and take no part.
    met = (F.max("high").over(before.rowsBetween(Window.unboundedPreceding, -1)) == F.col("low")).cast("long")
    sums = parts.drop("body").withColumns({"illegal": F.col("illegal") + F.coalesce((~border.isin("su", "ua", "au")).cast("long"), F.lit(0)), "n_turns": F.col("n_turns") - F.coalesce(met, F.lit(0))})
    sums = sums.groupBy("conv_id").agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        *(F.sum(c).alias(c) for c in ("n_turns", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.array_join(F.sort_array(F.collect_list(F.struct("at", "audit")))["audit"], "").alias("audit"),
    )

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, begun = None, None, False
        for b in batches:
            for i, body, has in zip(b.column(0), b.column(1), b.column(2)):
                if state is None or i != key:
                    if state:
                        yield pa.record_batch([pa.array([key.as_py()], b.schema[0].type), [state.hexdigest()]], ["conv_id", "repaired_sha256"])
                    key, state, begun = i, hashlib.sha256(), False
                if has.as_py():
                    state.update((b"\n" if begun else b"") + body.as_py().encode())
                    begun = True
        if state:
            yield pa.record_batch([pa.array([key.as_py()], key.type), [state.hexdigest()]], ["conv_id", "repaired_sha256"])

    # A checksum runs through its text from front to back: one task reads a conversation, a stretch at a time.
    ordered = parts.select("conv_id", "body", "has_body", "at").repartition("conv_id").sortWithinPartitions("conv_id", "at")
    kind = parts.schema["conv_id"].dataType.simpleString()
    sums = sums.alias("s").join(ordered.mapInArrow(checksums, f"conv_id {kind}, repaired_sha256 string").alias("c"), F.expr("s.conv_id <=> c.conv_id"))
    return found.union(sums.select("s.conv_id", gaps, *_REPORT[1:]))
