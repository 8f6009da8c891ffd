"""Forecasts of how many people will come to an event once all answers are in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.text import answer, guests_count, integer_text
from rsvpflow.functions.timecols import millis_to_timestamp
from rsvpflow.operators.envelope import message_fields
from rsvpflow.operators.state import RECORD_COLS, arrival_order, change_order
from rsvpflow.session import materialize

#: How far ahead of an event people answer is told apart in slots of six hours, up to 60 days.
SLOT_MS, SLOTS = 6 * 3_600_000, 240

#: The average event counts as much as this many past events of a group.
PRIOR = 1.0


def event_fill_forecast(records: DataFrame, days_back: int = 10) -> DataFrame:
    """Expected head count of every event still to come ``days_back`` days before the greatest record time.

    Only records up to that moment are used.  To the people who come by now are
    added as many as past events of the group gained, on average, from the
    same time before their start on.  Groups with few past events lean towards
    the average of all events; those without any follow it.
    """
    last = records.agg(F.unix_millis(F.max("timestamp")).alias("last")).first()["last"]
    as_of = (last or 0) - days_back * 86_400_000
    fields = ["event.event_id", "event.time", "group.group_id", "member.member_id", "mtime", "response", "guests"]
    m = message_fields(records.where(F.unix_micros("timestamp") <= as_of * 1000), fields, keep=RECORD_COLS)
    per_member = m.where(F.col("event_id").isNotNull()).groupBy("event_id", "member_id").agg(
        F.max_by(F.struct("response", "guests"), change_order()).alias("said"),
        F.min("group_id").alias("group_id"),
        F.max_by(F.struct("time"), arrival_order()).alias("told"),
        F.max(arrival_order()).alias("at"),
        F.unix_millis(F.min("timestamp")).alias("first"),
    )
    known = F.col("member_id").isNotNull()
    heads = F.when(known & (answer("said.response") == "yes"), guests_count("said.guests") + 1)
    per_member = materialize(per_member.withColumn("heads", heads).drop("said"))
    events = per_member.groupBy("event_id").agg(
        integer_text(F.max_by("told", "at")["time"]).alias("start"),
        F.min(F.when(known, F.col("group_id"))).alias("group_id"),
        F.coalesce(F.sum("heads"), F.lit(0)).cast("bigint").alias("headcount_now"),
    )
    events = materialize(events.where(F.col("start").isNotNull()))
    past = events.where(F.col("start") <= as_of)
    slot = F.least(F.greatest(F.floor((F.col("start") - F.col("first")) / SLOT_MS), F.lit(0)), F.lit(SLOTS)).cast("int")
    gains = per_member.where("heads is not null").select("event_id", "heads", "first").join(past, "event_id")
    gains = materialize(gains.groupBy("group_id", slot.alias("slot")).agg(F.sum("heads").alias("heads")))

    # The curve of all events has at most one row for each slot.
    everywhere = {r.slot: r.heads for r in gains.groupBy("slot").agg(F.sum("heads").alias("heads")).collect()}
    events_past, late, curve = past.count(), 0, []
    for s in range(SLOTS + 1):
        curve.append(late / events_past if events_past else 0.0)
        late += everywhere.get(s, 0)

    left = F.least(F.floor((F.col("start") - as_of) / SLOT_MS), F.lit(SLOTS)).cast("int")
    coming = events.where(F.col("start") > as_of).withColumn("left", left)
    own = coming.select("event_id", "group_id", "left").join(gains, "group_id").where(F.col("slot") < F.col("left"))
    own = own.groupBy("event_id").agg(F.sum("heads").alias("late"))
    groups = past.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(F.count(F.lit(1)).alias("n"))
    late, n = (F.coalesce(c, F.lit(0)) for c in ("late", "n"))
    usual = F.get(F.array(*map(F.lit, curve)), F.col("left"))
    expected = F.col("headcount_now") + (late + PRIOR * usual) / (n + PRIOR)
    return coming.join(own, "event_id", "left").join(groups, "group_id", "left").select(
        "event_id",
        "group_id",
        millis_to_timestamp("start").alias("event_time"),
        "headcount_now",
        F.greatest(expected, F.lit(0.0)).alias("expected_headcount"),
    )
