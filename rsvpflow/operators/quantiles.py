"""Exact nearest-rank percentiles of integer values per group, without sorting a group in one task.

Pass 1 builds a coarse histogram (value div ``width``) per group and finds
the bucket that holds each wanted rank; pass 2 counts exact values only in
those buckets.  Every window runs over histogram rows, at most ``width``
distinct values per target bucket, never over the raw rows, so a group
holding a third of the data is as cheap as any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.operators.sequences import null_safe_join


def nearest_rank_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    width: int = 60_000,
) -> DataFrame:
    """Per key, for each name -> q: the least value with at least q of the key's values at or below it.

    Values must be integral and non-null.  Returns ``keys`` plus one column
    per quantile name.
    """
    keys = list(keys)
    v = F.col(value)
    bucketed = df.select(*keys, v.alias("__v"), F.floor(v / F.lit(width)).alias("__b"))
    hist = bucketed.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("__cum", F.sum("__n").over(w)).withColumn(
        "__total", F.sum("__n").over(Window.partitionBy(*keys))
    )
    targets = []
    for name, q in quantiles.items():
        rank = F.greatest(F.ceil(F.col("__total") * F.lit(q)), F.lit(1))
        t = (
            hist.withColumn("__rank", rank)
            .where((F.col("__cum") >= F.col("__rank")) & (F.col("__cum") - F.col("__n") < F.col("__rank")))
            .select(*keys, "__b", (F.col("__rank") - (F.col("__cum") - F.col("__n"))).alias("__r"), F.lit(name).alias("__q"))
        )
        targets.append(t)
    target = targets[0]
    for t in targets[1:]:
        target = target.unionByName(t)
    # At most one target bucket per key and quantile.
    wanted_buckets = target.select(*keys, "__b").distinct()
    exact = null_safe_join(bucketed, wanted_buckets, [*keys, "__b"]).groupBy(*keys, "__b", "__v").agg(
        F.count(F.lit(1)).alias("__n")
    )
    within = Window.partitionBy(*keys, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exact = exact.withColumn("__cum", F.sum("__n").over(within))
    picked = (
        null_safe_join(exact, target, [*keys, "__b"])
        .where((F.col("__cum") >= F.col("__r")) & (F.col("__cum") - F.col("__n") < F.col("__r")))
        .groupBy(*keys)
        .pivot("__q", list(quantiles))
        .agg(F.first("__v"))
    )
    return picked
