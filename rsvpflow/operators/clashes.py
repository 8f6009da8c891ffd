"""Events that compete for the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.text import answer, integer_text
from rsvpflow.operators.envelope import message_fields
from rsvpflow.operators.state import RECORD_COLS, arrival_order, change_order

#: Events that start less than this apart compete, in milliseconds.
APART_MS = 3 * 3_600_000


def event_clashes(records: DataFrame, apart_ms: int = APART_MS) -> DataFrame:
    """Pairs of events starting less than ``apart_ms`` apart that at least one member comes to both of.

    A member comes when their latest answer for the event is yes; an event
    starts at its latest message's time.  Both come from one read of the
    messages.  A member's events are matched within slots of ``apart_ms`` and
    the slots beside them, so a member with many events meets only those
    nearby, and even one member's events spread over many tasks.
    """
    fields = ["event.event_id", "event.time", "member.member_id", "mtime", "response"]
    m = message_fields(records, fields, keep=RECORD_COLS).where(F.col("event_id").isNotNull())
    per_member = m.groupBy("event_id", "member_id").agg(
        F.max_by("response", change_order()).alias("response"),
        F.max_by(F.struct("time"), arrival_order()).alias("told"),
        F.max(arrival_order()).alias("at"),
    )
    starts = per_member.groupBy("event_id").agg(integer_text(F.max_by("told", "at")["time"]).alias("start"))
    coming = per_member.where(F.col("member_id").isNotNull() & (answer("response") == "yes")).select("event_id", "member_id")
    slot = F.col("start") - F.pmod("start", F.lit(apart_ms))
    coming = coming.join(starts.where(F.col("start").isNotNull()), "event_id").withColumn("slot", slot)
    beside = F.explode(F.array(*(F.col("slot") + F.lit(d * apart_ms) for d in (-1, 0, 1)))).alias("slot")
    others = coming.select("member_id", F.col("event_id").alias("event_b"), F.col("start").alias("start_b"), beside)
    apart = F.abs(F.col("start") - F.col("start_b"))
    pairs = coming.withColumnRenamed("event_id", "event_a").join(others, ["member_id", "slot"])
    return (
        pairs.where((F.col("event_a") < F.col("event_b")) & (apart < apart_ms))
        .groupBy("event_a", "event_b", (apart.cast("double") / 60_000).alias("gap_minutes"))
        .agg(F.count(F.lit(1)).alias("members"))
    )
