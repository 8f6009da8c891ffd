"""Packing documents into sequences of equal length by cutting stock.

A document's ids are cut into full sequences and a rest.  How the rests share
sequences is a cutting-stock problem over the histogram of their lengths,
counted in steps of a few ids: a linear program over patterns (which lengths
fill one sequence), whose columns a knapsack over the current prices supplies.
The histogram stays as small however many documents there are.  All pieces are
ranked by length; a piece's rank alone tells its sequence and offset.
"""

from __future__ import annotations

import sys
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.llm.common import small, tidy
from rsvpflow.llm.files import stored
from rsvpflow.llm.tokens import common_units, encoder, stretches
from rsvpflow.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Pattern = tuple[tuple[int, int], ...]


def knapsack(lengths: np.ndarray, prices: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The most that ``size`` places can earn, and how often each length is taken for it."""
    best, last = np.zeros(size + 1), np.full(size + 1, -1)
    for c in range(1, size + 1):
        n = np.searchsorted(lengths, c, side="right")
        best[c], last[c] = best[c - 1], -1
        if n:
            worth = best[c - lengths[:n]] + prices[:n]
            i = int(worth.argmax())
            if worth[i] > best[c]:
                best[c], last[c] = worth[i], i
    take, c = np.zeros(len(lengths)), size
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            take[last[c]] += 1
            c -= lengths[last[c]]
    return float(best[size]), take


def patterns(counts: dict[int, int], size: int, slack: float = 0.001, pivots: int = 3000) -> list[tuple[Pattern, int]]:
    """How to fill sequences of ``size`` places with ``counts[length]`` pieces: (pattern, how often).

    The linear program is solved by column generation until its value is
    within ``slack`` of the least possible, or for ``pivots`` columns (any
    state is a valid packing), each pattern is used a whole number of times,
    and the few pieces left over go where they fit best.
    """
    lengths = np.array(sorted(k for k, n in counts.items() if n), dtype=int)
    if not len(lengths):
        return []
    need = np.array([counts[k] for k in lengths.tolist()], dtype=float)
    base = np.diag(size // lengths).astype(float)
    inverse, use = np.diag(1 / np.diag(base)), need / np.diag(base)
    floor = lengths @ need / size
    for _ in range(pivots):
        if use.sum() <= floor * (1 + slack):
            break
        prices = inverse.sum(0)
        worth, column = knapsack(lengths, prices, size)
        floor = max(floor, prices @ need / worth)
        if worth <= 1 + 1e-9:
            break
        step = inverse @ column
        up = step > 1e-9
        ratio = np.where(up, use / np.where(up, step, 1), np.inf)
        out = int(ratio.argmin())
        use -= ratio[out] * step
        use[out] = ratio[out]
        base[:, out] = column
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    whole = np.floor(np.maximum(use, 0) + 1e-9)
    left = need - base @ whole
    for p in np.flatnonzero((base.T @ (left < -0.5)) * whole):  # rounding errors can't overdraw a length
        while whole[p] and (left[base[:, p] > 0] < -0.5).any():
            whole[p] -= 1
            left += base[:, p]
    found = Counter()
    for p in np.flatnonzero(whole):
        found[tuple((int(lengths[i]), int(base[i, p])) for i in np.flatnonzero(base[:, p]))] += int(whole[p])
    # What is left goes, longest first, where it fits most closely.
    room: dict[int, list[Counter]] = {}
    for i in range(len(lengths) - 1, -1, -1):
        k = int(lengths[i])
        for _ in range(round(left[i])):
            r = min((x for x in room if x >= k and room[x]), default=size)
            bin_ = room[r].pop() if room.get(r) else Counter()
            bin_[k] += 1
            room.setdefault(r - k, []).append(bin_)
    for bins in room.values():
        for b in bins:
            found[tuple(sorted(b.items()))] += 1
    return list(found.items())


class Plan:
    """Where each piece goes, by its rank among all pieces in order of length."""

    def __init__(self, counts: dict[int, int], size: int, step: int):
        self.lengths = np.array(sorted(counts), dtype=np.int64)
        self.ends = np.cumsum([counts[k] for k in self.lengths.tolist()], dtype=np.int64)
        steps = Counter()
        for k, n in counts.items():
            steps[-(-k // step)] += n
        found = patterns(steps, size // step)
        free, at = {}, 0  # the next rank of each length in steps
        for k in sorted(steps):
            free[k], at = at, at + steps[k]
        slots, rows, sequence = max((sum(n for _, n in p) for p, _ in found), default=0), [], 0
        self.first, self.each = (np.zeros((len(found), slots), np.int64) for _ in range(2))
        for i, (pattern, times) in enumerate(found):
            slot = 0
            for k, n in pattern:
                rows.append((free[k], i, slot, n, sequence))
                self.first[i, slot : slot + n] = free[k] + np.arange(n)
                self.each[i, slot : slot + n] = n
                free[k] += n * times
                slot += n
            sequence += times
        self.runs = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)

    def place(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these ranks."""
        first, pattern, slot, each, sequence = self.runs[np.searchsorted(self.runs[:, 0], ranks, side="right") - 1].T
        copy, nth = np.divmod(ranks - first, each)
        slot, offset = slot + nth, np.zeros(len(ranks), np.int64)
        for j in range(int(slot.max(initial=0))):
            on = slot > j
            before = self.first[pattern[on], j] + copy[on] * self.each[pattern[on], j]
            offset[on] += self.lengths[np.searchsorted(self.ends, before, side="right")]
        return sequence + copy, offset


def pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int, id_col: str, text: str) -> DataFrame:
    """Every document's ids in pieces of ``size`` and a rest, written once; ``rank`` numbers a task's pieces of one length."""
    d = docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("text"))
    kind = d.schema["doc_id"].dataType.simpleString()
    common = common_units(d, tokenizer)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, enc, seen = TaskContext.get().partitionId(), encoder(tokenizer, common), [0] * (size + 1)
        width = enc.dtype.itemsize
        end = np.array([end_id], enc.dtype).tobytes()
        for b in batches:
            for together in stretches(b["text"]):
                some, out = b.iloc[together], []
                for doc, ids in zip(some["doc_id"], enc.encode([x or "" for x in some["text"]])):
                    ids += end
                    total = len(ids) // width
                    for s in range(0, total, size):
                        n = min(size, total - s)
                        out.append((doc, s, n, ids[s * width : (s + n) * width], total, width, part, seen[n]))
                        seen[n] += 1
                cols = ["doc_id", "start", "length", "ids", "doc_tokens", "id_bytes", "part", "rank"]
                yield pd.DataFrame(out, columns=cols)

    schema = f"doc_id {kind}, start long, length int, ids binary, doc_tokens long, id_bytes int, part int, rank long"
    return stored(d.mapInPandas(tidy(rows), schema), "pieces")


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, step: int = 8, end_id: int = 0, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Place the ids of all documents in sequences of at most ``size``: one row per piece.

    Columns: doc_id, start (ids of the document before the piece), length,
    ids (binary, ``id_bytes`` each), doc_tokens, sequence_id and offset.  Each
    document ends with ``end_id``; a null text counts as empty.
    """
    cut = pieces(docs, tokenizer, size, end_id, id_col, text)
    counts = materialize(cut.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = Plan(histogram, size, step)
    upto = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("before"))
    # One row for each task that cut documents: how many pieces of each length the tasks before it have.
    before = before.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("m"))
    before = before.select("part", F.transform(F.sequence(F.lit(0), F.lit(size)), lambda i: F.col("m")[i]).alias("before"))
    shorter, total = [], 0
    for k in range(size + 1):
        shorter.append(total)
        total += histogram.get(k, 0)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(ranks: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(ranks.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    below = F.get(F.lit(shorter).cast("array<long>"), F.col("length"))
    rank = below + F.get("before", F.col("length")) + F.col("rank")
    at = cut.join(small(materialize(before), 10_000), "part").withColumn("at", placed(rank))
    columns = ["doc_id", "start", F.col("length").cast("long").alias("length"), "ids", "id_bytes", "doc_tokens"]
    return at.select(*columns, "at.sequence_id", "at.offset")


def summary(packed: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids: CRC-32 of the ids at 4 bytes each."""

    @F.pandas_udf("long")
    def checksum(ids: pd.Series, width: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.frombuffer(x, f"<u{w}").astype("<u4").tobytes()) for x, w in zip(ids, width)], dtype="int64")

    columns = ["doc_id", "start", "length", checksum("ids", "id_bytes").alias("ids_crc32")]
    return packed.select(*columns, "doc_tokens", "sequence_id", "offset")
