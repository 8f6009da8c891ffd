"""Mixing sources to target weights: capped water-filling, then seeded repetitions.

Each source gets a target amount of words in proportion to its weight, never
more than a number of epochs over its own words; what a capped source cannot
take is shared out again among the others by weight.  Documents are then
repeated a whole number of times, and a seeded choice of them once more, so
that each source meets its target to within half a document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.llm.common import scratch_name, small, words
from rsvpflow.session import materialize

#: Weights given to the sources in their order, over and over.
WEIGHTS = (5, 2, 1)

#: The documents of a source are dealt over so many slices of their seeded order.
SLICES = 4096


def water_fill(sources: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight), one row per source.

    The targets sum to ``share`` times all sizes, follow the weights, and stop
    at ``max_epochs`` times a source's size.  In the order of size over
    weight, a source is capped exactly when its cap lies below its share of
    what the sources before it have left, which is where clamping and sharing
    out again come to rest.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    s = sources.withColumns({"_cap": cap, "_fills_at": F.try_divide(cap, F.col("weight"))})
    order = Window.orderBy(F.col("_fills_at").asc_nulls_last(), "source")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    left = total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    s = s.withColumn("_level", F.try_divide(left, F.sum("weight").over(onward)))
    # The first source whose cap lies above its share sets the level for itself and all after it.
    place = F.struct(F.col("_fills_at").isNull(), "_fills_at", "source")
    open_at = F.when(F.coalesce(F.col("_fills_at") > F.col("_level"), F.lit(True)), place)
    level = F.min_by("_level", open_at).over(Window.partitionBy())
    return s.withColumn("target", F.coalesce(F.least("_cap", F.col("weight") * level), "_cap")).drop(
        "_cap", "_fills_at", "_level"
    )


def weighted(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Give the sources, in code-point order with null last, the ``weights`` over and over."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn(
        "weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(place, F.lit(len(weights))))
    )


def draw(id_col: Column, seed: int) -> Column:
    """A document's place in the seeded order: a number from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 1)


def plan_repeats(
    sized: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """For each source: source_size, target, ``whole`` repetitions of all, and ``last`` of the draws taken once more.

    ``sized`` has one row per document (source, size, draw) and is a written
    table.  No source is ever gathered in one task: sums over slices of the
    draw find the slice in which the target is met, and only that slice is
    looked at document by document.
    """
    slice_of = F.shiftright("draw", 63 - SLICES.bit_length() + 1).alias("slice")
    slices = materialize(sized.groupBy("source", slice_of).agg(F.sum("size").alias("slice_size")))
    sources = weighted(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights)
    epochs = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    sources = water_fill(sources, share, max_epochs).withColumn("whole", F.floor(epochs).cast("int"))
    sources = materialize(sources.withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size")))
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    marks = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(upto), F.lit(0)))
    extra = sources.select(F.col("source").alias("_source"), "extra")
    marks = marks.join(small(extra), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    marks = materialize(
        marks.where((F.col("before") < F.col("extra")) & (F.col("extra") <= F.col("before") + F.col("slice_size")))
    )
    edge = marks.select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), "before", "extra")
    docs = sized.withColumn("slice", slice_of).join(
        small(edge), F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice"))
    )
    order = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(order) - F.col("size") / 2
    inside = docs.withColumn("middle", middle).where(F.col("middle") <= F.col("extra"))
    inside = inside.groupBy("source").agg(F.max("draw").alias("inside"))
    # Without a document inside the slice, the draws before the slice are taken.
    first = marks.select("source", (F.shiftleft("slice", 63 - SLICES.bit_length() + 1) - 1).alias("start"))
    left = sources.alias("s")
    for t in (first, inside):
        k = scratch_name(left)
        t = t.withColumnRenamed("source", k)
        left = left.join(small(t), F.col("source").eqNullSafe(F.col(k)), "left").drop(k)
    return materialize(
        left.select("source", "source_size", "weight", "target", "whole", F.coalesce("inside", "start", F.lit(-1)).alias("last"))
    )


def sizes(docs: DataFrame, id_col: str, text: str, source: str, seed: int) -> DataFrame:
    """One light row per document: its id, source, number of words and draw, written once."""
    return materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source).cast("string").alias("source"),
            F.coalesce(F.size(words(F.col(text))), F.lit(0)).cast("long").alias("size"),
            draw(F.col(id_col), seed).alias("draw"),
        )
    )


def _repeats(plan_whole: str = "whole") -> Column:
    return F.col(plan_whole) + F.when(F.col("draw") <= F.col("last"), 1).otherwise(0)


def mix_plan(docs: DataFrame, seed: int = 7, id_col: str = "doc_id", text: str = "text", source: str = "source", **shares) -> DataFrame:
    """One row per document with how often the mix takes it (``repeats``) and its source's size and target.

    Documents without a source form a source of their own.  Null texts have
    size 0.  Equal ids share one draw, so repeated rows are taken alike.
    """
    sized = sizes(docs, id_col, text, source, seed)
    plan = plan_repeats(sized, seed=seed, **shares).withColumnRenamed("source", "_source")
    return sized.join(small(plan), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", _repeats().cast("long").alias("repeats")
    )


def mix(docs: DataFrame, seed: int = 7, id_col: str = "doc_id", text: str = "text", source: str = "source", **shares) -> DataFrame:
    """The mixed corpus: each document's row as often as the mix takes it, its columns as they were."""
    p = scratch_name(docs)
    plan = plan_repeats(sizes(docs, id_col, text, source, seed), seed=seed, **shares)
    plan = plan.select(*(F.col(c).alias(f"{p}_{c}") for c in ("source", "whole", "last")))
    taken = F.col(f"{p}_whole") + F.when(draw(F.col(id_col), seed) <= F.col(f"{p}_last"), 1).otherwise(0)
    joined = docs.join(small(plan), F.col(source).cast("string").eqNullSafe(F.col(f"{p}_source")))
    joined = joined.withColumn(p, F.explode(F.array_repeat(F.lit(0), taken)))
    return joined.select(*(joined[c] for c in docs.columns))
