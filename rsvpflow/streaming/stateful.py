"""Stream jobs that look beyond a micro-batch: windowed counts, redelivery de-duplication, trending groups.

The first two are built-in streaming aggregates: their state lives in Spark's
state store in the JVM (checkpointed with every micro-batch), so a restarted
query resumes from its last committed batch and a replayed batch produces the
same output again.  Trending groups are merged into a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rsvpflow.functions.text import answer
from rsvpflow.operators.envelope import message_fields
from rsvpflow.operators.validation import OK, with_payload_outcome

# ------------------------------------------------------------ windowed counts


def windowed_answer_counts(records: DataFrame, width: str = "1 hour", watermark: str = "2 hours") -> DataFrame:
    """Answers per event-time window, each window emitted once when the watermark closes it.

    Run in append mode.  A window is emitted once the watermark (latest
    record time seen minus ``watermark``) passes its end, and its state is
    then evicted, so state stays bounded; a message for a window already
    emitted is dropped.  Spark may still count a message beyond the
    watermark while its window is open.
    """
    passed = with_payload_outcome(records).where(F.col("outcome") == OK)
    m = message_fields(passed.drop("payload", "outcome"), ["response"], keep=("timestamp",))
    return (
        m.withWatermark("timestamp", watermark)
        .groupBy(F.window("timestamp", width).alias("w"), answer("response").alias("answer"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "answer", "messages")
    )


# ------------------------------------------------------------ redelivery de-duplication

DEDUP_FIELDS = ["rsvp_id", "mtime", "response", "group_id", "member_id", "event_id"]
DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        *[T.StructField(c, T.StringType()) for c in DEDUP_FIELDS],
    ]
)


def _dedup_messages(records: DataFrame) -> DataFrame:
    return message_fields(
        records,
        ["rsvp_id", "mtime", "response", "group.group_id", "member.member_id", "event.event_id"],
        keep=("partition", "offset", "timestamp"),
    )


_DEDUP_COLS = [f.name for f in DEDUP_SCHEMA.fields]


def first_copies(records: DataFrame) -> DataFrame:
    """Running first copy per (rsvp_id, mtime), as a streaming aggregate to run in update mode.

    The state keeps, per key, the copy with the least (batch time, record
    time, partition, offset) and the first and last batch time that touched
    the key; ``new_first_copies`` keeps, in each micro-batch, the keys seen
    for the first time.  Messages without rsvp_id or mtime are keyed by
    their record id, so each passes once.  All state lives in the JVM state
    store, and is never evicted: a redelivery can come any time.
    """
    m = _dedup_messages(records)
    has_key = F.col("rsvp_id").isNotNull() & F.col("mtime").isNotNull()
    key = F.when(has_key, F.struct(F.col("rsvp_id").alias("r"), F.col("mtime").alias("t"),
                                   F.lit(None).cast("int").alias("p"), F.lit(None).cast("bigint").alias("o"))).otherwise(
        F.struct(F.lit(None).cast("string").alias("r"), F.lit(None).cast("string").alias("t"),
                 F.col("partition").alias("p"), F.col("offset").alias("o"))
    )
    # In a stream, current_timestamp() is the micro-batch's time, the same
    # for every row of the batch and replayed unchanged after a failure.
    m = m.withColumn("__batch_time", F.current_timestamp())
    row = F.struct(*[F.col(c) for c in _DEDUP_COLS])
    order = F.struct(F.col("__batch_time"), F.col("timestamp"), F.col("partition"), F.col("offset"))
    return m.groupBy(key.alias("__key")).agg(
        F.min_by(row, order).alias("__first"),
        F.min("__batch_time").alias("__first_batch"),
        F.max("__batch_time").alias("__last_batch"),
    )


def new_first_copies(updates: DataFrame) -> DataFrame:
    """The keys an update-mode batch of ``first_copies`` touched for the first time, as message rows."""
    return updates.where(F.col("__first_batch") == F.col("__last_batch")).select(
        *[F.col(f"__first.{c}").alias(c) for c in _DEDUP_COLS]
    )


# ------------------------------------------------------------ trending groups


def sliding_yes_counts(records: DataFrame, width: str = "6 hours", slide: str = "1 hour") -> DataFrame:
    """One row per yes answer and sliding window that holds it; nothing is dropped for lateness."""
    m = message_fields(records, ["group.group_id", "response"], keep=("timestamp",)).where(
        F.col("group_id").isNotNull() & (answer("response") == "yes")
    )
    return m.select(F.window("timestamp", width, slide).alias("w"), "group_id").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "group_id", F.lit(1).cast("long").alias("yes_answers")
    )


def combine_window_counts(rows: DataFrame) -> DataFrame:
    """Yes answers per window and group, from single answers or partial sums."""
    return rows.groupBy("window_start", "window_end", "group_id").agg(F.sum("yes_answers").alias("yes_answers"))


def trending_table(counts: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` groups of each window from counts per window and group."""
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("yes_answers"), "group_id"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "group_id", "yes_answers"
    )
