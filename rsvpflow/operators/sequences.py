"""Ordered scans per key that stay parallel when one key holds much of the data.

A plain window partitioned by key sorts all of a key's rows in one task.
These helpers cut each key's sequence into blocks (for example the minute
of a timestamp, or a range of offsets), run the window inside each block,
and carry the state across blocks through a small table with one row per
key and block.  The result equals the plain window for any block function
that is non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "__block"


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` with null equal to null, keeping one copy of the key columns."""
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in cols]
    joined = left.join(renamed, on=cond, how=how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        keys = [F.coalesce(left[c], renamed[f"__r_{c}"]).alias(c) for c in cols]
        rest = [F.col(c) for c in joined.columns if c not in cols and not c.startswith("__r_")]
        return joined.select(*keys, *rest)
    return joined.drop(*[f"__r_{c}" for c in cols])


def _join_carry(d: DataFrame, carry: DataFrame, cols: Sequence[str], null_safe: bool) -> DataFrame:
    if null_safe:
        return null_safe_join(d, carry, cols)
    # A plain equi-join on (keys, block) keeps the window's partitioning, so
    # only the small carry table moves.
    return d.join(carry, list(cols))


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    values: Sequence[str],
    name: str = "prev",
    null_safe: bool = True,
) -> DataFrame:
    """Add ``name``: a struct of the previous row's ``values`` within the key, null for the first row.

    Set ``null_safe=False`` when no key column is ever null; the join then
    reuses the window's partitioning.
    """
    vals = F.struct(*[F.col(c) for c in values])
    d = df.withColumn(_BLOCK, block)
    inside = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    d = d.withColumn("__prev_in", F.lag(vals).over(inside)).withColumn(
        "__last_in_block", F.lead(F.lit(1)).over(inside).isNull()
    )
    # One row per key and block, taken from the windowed rows themselves, so
    # the input is read once and its shuffle is reused.
    last = d.where(F.col("__last_in_block")).select(*keys, _BLOCK, vals.alias("__last"))
    across = Window.partitionBy(*keys).orderBy(_BLOCK)
    carry = last.select(*keys, _BLOCK, F.lag("__last").over(across).alias("__prev_blk"))
    out = _join_carry(d, carry, [*keys, _BLOCK], null_safe)
    return out.withColumn(
        name, F.when(F.col("__prev_in").isNull(), F.col("__prev_blk")).otherwise(F.col("__prev_in"))
    ).drop("__prev_in", "__prev_blk", "__last_in_block", _BLOCK)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: str,
    name: str,
    how: str = "sum",
    inclusive: bool = True,
    null_safe: bool = True,
) -> DataFrame:
    """Add ``name``: the running ``sum`` or ``max`` of ``value`` within the key in ``order``.

    ``inclusive=False`` covers only the rows before the current one (null
    when there are none).  Set ``null_safe=False`` when no key column is
    ever null.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    d = df.withColumn(_BLOCK, block)
    ordered = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("__incl", agg(value).over(upto)).withColumn(
        "__last_in_block", F.lead(F.lit(1)).over(ordered).isNull()
    )
    if not inclusive:
        d = d.withColumn("__in", agg(value).over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
    else:
        d = d.withColumn("__in", F.col("__incl"))
    # The running value at a block's last row is the block's total.
    totals = d.where(F.col("__last_in_block")).select(*keys, _BLOCK, F.col("__incl").alias("__tot"))
    before = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, _BLOCK, agg("__tot").over(before).alias("__before"))
    out = _join_carry(d, carry, [*keys, _BLOCK], null_safe)
    if how == "sum":
        combined = F.coalesce(F.col("__in"), F.lit(0)) + F.coalesce(F.col("__before"), F.lit(0))
        if not inclusive:
            combined = F.when(F.col("__in").isNull() & F.col("__before").isNull(), None).otherwise(combined)
    else:
        combined = F.greatest(F.col("__in"), F.col("__before"))
    return out.withColumn(name, combined).drop("__in", "__incl", "__before", "__last_in_block", _BLOCK)


def earlier_sums(df: DataFrame, key: str, time: str, values: dict[str, Column], block_seconds: int = 3600) -> DataFrame:
    """Per ``key`` and ``time``, sums over the key's rows with a strictly earlier time (0 where there are none).

    ``values`` names the sums.  Rows of one time are added up before anything
    is ordered, and each key's times are ordered in blocks, so a key with much
    of the data is spread over many tasks.  Rows with a null key are left out.
    """
    rows = df.where(F.col(key).isNotNull()).withColumn(_BLOCK, F.floor(F.unix_seconds(time) / F.lit(block_seconds)))
    moments = rows.groupBy(key, _BLOCK, time).agg(*(F.sum(v).alias(n) for n, v in values.items()))
    blocks = moments.groupBy(key, _BLOCK).agg(*(F.sum(n).alias(f"__{n}") for n in values))

    def before(n: str, *by: str, order: str) -> Column:
        w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(n).over(w), F.lit(0))

    blocks = blocks.select(key, _BLOCK, *(before(f"__{n}", key, order=_BLOCK).alias(f"__{n}") for n in values))
    moments = moments.select(key, _BLOCK, time, *(before(n, key, _BLOCK, order=time).alias(n) for n in values))
    return moments.join(blocks, [key, _BLOCK]).select(key, time, *((F.col(n) + F.col(f"__{n}")).cast("bigint").alias(n) for n in values))
