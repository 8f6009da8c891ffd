"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The six ASCII white-space characters; words are what stands between them.
SPACES = "[\\x20\\x09-\\x0D]+"

#: Rows up to which a table counts as small enough to send to every executor.
MAX_BROADCAST_ROWS = 100_000

#: What ``mapInPandas`` takes.
BatchFunction = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def words(text: Column) -> Column:
    """The words of ``text``: its stretches without ASCII white space."""
    return F.array_remove(F.split(text, SPACES), "")


def tidy(rows: BatchFunction) -> BatchFunction:
    """``rows`` for ``mapInPandas``, which gives freed memory back to the system once a task is over.

    Python workers outlive their tasks.  What their allocators keep would
    count against the executor in all later stages.
    """

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from rows(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return task


def scratch_name(df: DataFrame, *taken: str) -> str:
    """A column name that ``df`` does not have yet."""
    used = {c.lower() for c in [*df.columns, *taken]}
    name, n = "_work", 0
    while any(c.startswith(name) for c in used):
        n += 1
        name = f"_work{n}"
    return name


def small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark the written table ``df`` for broadcasting if it has at most ``max_rows`` rows.

    A larger table is returned as it is, and Spark shuffles the join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def numbered(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str, buckets: int = 256) -> DataFrame:
    """Number the rows of each group from 0 without gaps, as column ``name``.

    A group is dealt over ``buckets`` hash buckets of its ``order`` columns,
    so a group holding most rows is never sorted in one task: rows are
    numbered within their bucket, on top of the sizes of the buckets before.
    ``df`` is read twice and should be a written table.
    """
    b = scratch_name(df, name)
    keyed = df.withColumn(b, F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = f"{b}_before"
    sizes = keyed.groupBy(*group, b).agg(F.count(F.lit(1)).alias(before))
    upto = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn(before, F.coalesce(F.sum(before).over(upto), F.lit(0)))
    inner = Window.partitionBy(*group, b).orderBy(*order)
    ranked = keyed.withColumn(name, F.row_number().over(inner).cast("long") - 1)
    return ranked.join(sizes, [*group, b]).withColumn(name, F.col(name) + F.col(before)).drop(b, before)
