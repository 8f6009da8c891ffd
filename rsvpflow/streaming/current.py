"""Counts of current answers: a changed answer moves from its old count key to its new one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.operators.envelope import message_fields
from rsvpflow.operators.state import RECORD_COLS, change_order
from rsvpflow.schemas import GROUP_KEY, RSVP_KEYS
from rsvpflow.streaming.merged import MergedTable
from rsvpflow.streaming.sinks import BatchWriter


def answer_messages(records: DataFrame) -> DataFrame:
    """The fields that decide an RSVP's current answer and its count key."""
    fields = ["rsvp_id", "mtime", *(f"group.{c}" for c in GROUP_KEY), "response"]
    return message_fields(records, fields, keep=RECORD_COLS).where(F.col("rsvp_id").isNotNull())


def _winners(rows: DataFrame) -> DataFrame:
    return rows.groupBy("rsvp_id").agg(F.max_by("key", "at").alias("key"), F.max("at").alias("at"))


def _counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*RSVP_KEYS).agg(F.sum("answers").alias("answers"))


class CurrentCounts:
    """Two tables under ``folder``: each RSVP's current answer, and how many current answers every count key has.

    A micro-batch looks up only the RSVPs that it touches.  What these add to
    their new keys and take off their old ones is stored as the batch's part of
    the counts, so a batch written again counts once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.answers = MergedTable(spark, f"{folder}/answers", _winners)
        self.counts = MergedTable(spark, f"{folder}/counts", _counts)

    def writer(self) -> BatchWriter:
        """Merge a micro-batch of ``answer_messages``."""

        def write(messages: DataFrame, batch_id: int) -> None:
            keyed = messages.select("rsvp_id", F.struct(*RSVP_KEYS).alias("key"), change_order().alias("at"))
            new = _winners(keyed).persist()
            try:
                before = self.answers.read(without=batch_id)
                before = new.limit(0) if before is None else before.join(new.select("rsvp_id"), "rsvp_id", "left_semi")
                after = _winners(before.unionByName(new))
                moves = after.select("key.*", F.lit(1).alias("answers")).unionByName(before.select("key.*", F.lit(-1).alias("answers")))
                # The counts go first: should the writer stop in between, the batch finds the old answers again.
                self.counts.merge(_counts(moves).where("answers != 0"), batch_id)
                self.answers.merge(new, batch_id)
            finally:
                new.unpersist()

        return write

    def read(self) -> DataFrame:
        """One row per count key that a current answer has; a null response counts 0, as in the running counts."""
        counts = self.counts.read().where("answers > 0")
        count = F.when(F.col("response").isNotNull(), F.col("answers")).otherwise(0).cast("bigint")
        return counts.select(*RSVP_KEYS, count.alias("response_count"))
