"""Hard negatives: for an anchor and a positive, rows of other labels that are nearly as similar.

Similarity is the inner product of vectors whose components are rounded down
to whole 256ths, so scores are exact whole numbers (up to 2**53) on every machine.

Candidates are written once as Parquet, a column for each dimension, in order
of a Hilbert curve through all dimensions: neighbours on the curve are
neighbours in space, so each block of rows (a Parquet row group) spans little
of it.  The footers' minima and maxima of every column bound the score that an
anchor can reach in a block, by interval arithmetic.  An anchor reads only the
blocks that may hold one of its nearest positives, then those that may hold a
score inside one of its windows, best bound first, until no bound can improve
what it has.  Tasks take some hundred anchors each, neighbours on the curve,
and read blocks one by one from shared storage: nothing is broadcast, and no
pairs are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.files import located
from rsvpflow.session import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bits of each dimension that take part in the curve.
BITS = 3

#: Anchors searched together, and bytes of a block before compression.
ANCHORS, BLOCK = 128, 1 << 21


def curve_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve for rows of cells (0 to 2**bits - 1 in each dimension), as sortable bytes.

    Follows J. Skilling, "Programming the Hilbert curve" (2004).
    """
    x = cells.astype(np.uint32).T.copy()
    for level in range(bits - 1, 0, -1):
        low = np.uint32((1 << level) - 1)
        for d in range(len(x)):
            up = (x[d] >> np.uint32(level)) & 1 == 1
            swap = np.where(up, 0, (x[0] ^ x[d]) & low).astype(np.uint32)
            x[0] ^= np.where(up, low, swap).astype(np.uint32)
            x[d] ^= swap if d else np.uint32(0)
    for d in range(1, len(x)):
        x[d] ^= x[d - 1]
    flip = np.zeros(x.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint32(level)) & 1 == 1, (1 << level) - 1, 0).astype(np.uint32)
    x ^= flip
    planes = np.stack([(x >> np.uint32(b)) & 1 for b in range(bits - 1, -1, -1)])
    return np.packbits(planes.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)


def write_candidates(rows: DataFrame, folder: str, anchor: str, id_col: str = "vec_id", vector: str = "embedding", label: str = "label") -> int:
    """Write ``rows`` to ``folder`` in curve order, with their blocks' bounds beside them; return how many dimensions there are.

    Left out are rows without an id, a label or a vector, and those with a
    null or infinite component or one that isn't a number.  A vector shorter
    than others counts as having zeros at its end.  ``anchor`` is an SQL
    condition on the rows that are to be anchors.
    """
    number = F.col(vector).cast("array<double>")
    sound = F.forall(number, lambda x: x.isNotNull() & (x - x == 0))
    rows = rows.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.coalesce(F.expr(anchor), F.lit(False)).alias("anchor"),
        F.transform(number, lambda x: F.floor(256 * x).cast("double")).alias("x"),
    )
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    dims = [f"d{i}" for i in range(size)]
    flat = rows.select("id", "label", "anchor", *(F.coalesce(F.get("x", F.lit(i)), F.lit(0.0)).alias(d) for i, d in enumerate(dims)))
    spread = flat.agg(*(f(d) for f in (F.avg, F.stddev_pop) for d in dims)).first() if dims else ()
    middle, width = (np.array([x or 0.0 for x in part]) for part in (spread[:size], spread[size:]))

    @F.pandas_udf("binary")
    def place(x: pd.DataFrame) -> pd.Series:
        steps = (x.to_numpy() - middle) / np.where(width > 0, width / 2, 1)
        cells = np.clip(np.floor(steps) + (1 << BITS - 1), 0, (1 << BITS) - 1)
        return pd.Series([k.tobytes() for k in curve_keys(cells)], dtype=object)

    flat = flat.withColumn("place", place(F.struct(*dims)) if dims else F.lit(b""))
    ordered = flat.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    ordered.write.option("parquet.block.size", BLOCK).parquet(f"{folder}/rows")

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = located(f"{folder}/rows")
        for name in (n for b in batches for n in b["file"]):
            with store.open_input_file(f"{root}/{name}") as source:
                footer = pq.ParquetFile(source).metadata
            at = {footer.row_group(0).column(c).path_in_schema: c for c in range(footer.num_columns)} if footer.num_row_groups else {}
            found = []
            for g in range(footer.num_row_groups):
                known = [footer.row_group(g).column(at[d]).statistics for d in dims]
                found.append((name, g, [s.min for s in known], [s.max for s in known]))
            yield pd.DataFrame(found, columns=["file", "block", "low", "high"])

    spark = rows.sparkSession
    names = spark.read.parquet(f"{folder}/rows").select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file")).distinct()
    names.mapInPandas(bounds, "file string, block int, low array<double>, high array<double>").write.parquet(f"{folder}/bounds")
    return size


class _Best:
    """The ``k`` best (score, id) of each of ``n`` searches: higher scores first, then smaller ids."""

    def __init__(self, n: int, k: int):
        self.k, self.least = k, np.full(n, -np.inf)
        self.of, self.score, self.id = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def offer(self, of: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a block: ``scores`` has a column for each search in ``of``, -inf where a row doesn't count."""
        bar = self.least[of]
        if len(scores) > self.k:
            bar = np.maximum(bar, np.partition(scores, -self.k, axis=0)[-self.k])
        row, col = np.nonzero((scores >= bar) & (scores > -np.inf))
        if not len(row):
            return
        of, score, ids = np.r_[self.of, of[col]], np.r_[self.score, scores[row, col]], np.r_[self.id, ids[row]]
        order = np.lexsort((ids, -score, of))
        of, score, ids = of[order], score[order], ids[order]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        keep = place < self.k
        self.of, self.score, self.id = of[keep], score[keep], ids[keep]
        full = place == self.k - 1
        self.least[of[full]] = score[full]


class _Blocks:
    """The candidate blocks of ``folder``, with a few of the last ones read kept at hand."""

    def __init__(self, folder: str, size: int, keep: int = 24):
        self.store, self.root = located(folder)
        self.dims, self.keep, self.held = [f"d{i}" for i in range(size)], keep, {}

    def bounds(self) -> Iterator[tuple[list[tuple[str, int]], np.ndarray, np.ndarray]]:
        """Names of blocks with the least and greatest value in each dimension, some thousand blocks at a time."""
        for info in self.store.get_file_info(pa.fs.FileSelector(f"{self.root}/bounds")):
            if info.base_name.endswith(".parquet"):
                with self.store.open_input_file(info.path) as source:
                    for b in pq.ParquetFile(source).iter_batches(4096):
                        low, high = (b[c].flatten().to_numpy().reshape(len(b), -1) for c in ("low", "high"))
                        yield list(zip(b["file"].to_pylist(), b["block"].to_pylist())), low, high

    def read(self, name: tuple[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, labels and vectors (a row for each) of a block."""
        if name not in self.held:
            with self.store.open_input_file(f"{self.root}/rows/{name[0]}") as source:
                t = pq.ParquetFile(source).read_row_group(name[1], ["id", "label", *self.dims])
            if len(self.held) >= self.keep:
                self.held.pop(next(iter(self.held)))
            self.held[name] = (t["id"].to_numpy(), t["label"].to_numpy(), np.stack([t[d].to_numpy() for d in self.dims], 1))
        return self.held[name]


def _search(blocks: _Blocks, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, positives: int, negatives: int, low: int, high: int) -> pd.DataFrame:
    up, down = np.maximum(x, 0), np.minimum(x, 0)
    near = _Best(len(ids), positives)
    for names, least, most in blocks.bounds():
        reach = up @ most.T + down @ least.T
        for b in np.argsort(-reach.max(0), kind="stable"):
            who = np.flatnonzero(reach[:, b] >= near.least)
            if len(who):
                its, kinds, rows = blocks.read(names[b])
                same = (kinds[:, None] == labels[who]) & (its[:, None] != ids[who])
                near.offer(who, np.where(same, rows @ x[who].T, -np.inf), its)
    # One window of scores for each anchor and positive, in whole numbers.
    score = near.score.astype(np.int64)
    floor, ceiling = -(-low * score // 100), high * score // 100
    hard = _Best(len(score), negatives)
    for names, least, most in blocks.bounds():
        reach, start = up @ most.T + down @ least.T, up @ least.T + down @ most.T
        for b in np.argsort(-reach.max(0), kind="stable"):
            top = reach[near.of, b]
            windows = np.flatnonzero((top >= floor) & (start[near.of, b] <= ceiling) & (top >= hard.least) & (floor <= ceiling))
            if len(windows):
                its, kinds, rows = blocks.read(names[b])
                who, column = np.unique(near.of[windows], return_inverse=True)
                found = np.where(kinds[:, None] != labels[who], rows @ x[who].T, -np.inf)[:, column]
                hard.offer(windows, np.where((found >= floor[windows]) & (found <= ceiling[windows]), found, -np.inf), its)
    rank = np.arange(len(hard.of)) - np.searchsorted(hard.of, hard.of) + 1
    return pd.DataFrame(
        {
            "anchor_id": ids[near.of[hard.of]],
            "positive_id": near.id[hard.of],
            "rank": rank,
            "negative_id": hard.id,
            "positive_score": score[hard.of],
            "negative_score": hard.score.astype(np.int64),
        }
    )


def mine(
    rows: DataFrame, anchor: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, the hardest rows of other labels.

    A negative scores at least ``low`` and at most ``high`` percent of the
    positive.  Higher scores come first, ties by smaller id.  An anchor is
    never its own positive, nor is another row with its id; other repeated
    rows count one by one.  ``write_candidates`` says which rows take part.
    """
    folder = new_run_folder(rows.sparkSession, "hard-negatives")
    size = write_candidates(rows, folder, anchor, id_col, vector, label)
    anchors = rows.sparkSession.read.parquet(f"{folder}/rows").where("anchor").drop("anchor")
    dims = [f"d{i}" for i in range(size)]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = _Blocks(folder, size)
        for b in batches:
            for i in range(0, len(b), ANCHORS):
                some = b.iloc[i : i + ANCHORS]
                x = some[dims].to_numpy(np.float64)
                yield _search(blocks, some["id"].to_numpy(), some["label"].to_numpy(), x, positives, negatives, low, high)

    groups = max(1, -(-anchors.count() // ANCHORS))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return anchors.repartitionByRange(groups, "place", "id").mapInPandas(search, schema)
