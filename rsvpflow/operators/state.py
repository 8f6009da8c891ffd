"""Current state from a stream of answers: latest-wins tables, head counts, histories.

"Latest" is decided by an order struct and ``max_by``, a hash aggregate that
combines map-side.  Because the newest message wins whatever order the
messages arrive in, merging batches in any order, or twice, gives the same
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.functions.text import answer, guests_count, integer_text
from rsvpflow.operators.envelope import message_fields
from rsvpflow.operators.sequences import previous_row, running_aggregate
from rsvpflow.session import materialize

RECORD_COLS = ("partition", "offset", "timestamp")


def change_order() -> Column:
    """Order of an RSVP's versions: mtime as an integer (null or non-integer first), then record time, partition, offset."""
    return F.struct(
        integer_text("mtime").alias("m"), F.col("timestamp"), F.col("partition"), F.col("offset")
    )


def arrival_order() -> Column:
    """Order of records: record time, then partition, then offset."""
    return F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))


# ------------------------------------------------------------------ RSVPs

RSVP_STATE_FIELDS = ["mtime", "response", "guests", "member_id", "event_id", "group_id"]


def rsvp_messages(records: DataFrame) -> DataFrame:
    """The fields an RSVP state row needs, one row per record."""
    return message_fields(
        records,
        ["rsvp_id", "mtime", "response", "guests", "member.member_id", "event.event_id", "group.group_id"],
        keep=RECORD_COLS,
    )


def rsvp_state(messages: DataFrame) -> DataFrame:
    """One row per rsvp_id: the winner's fields by ``change_order`` and the number of messages."""
    winner = F.struct(*[F.col(c) for c in RSVP_STATE_FIELDS])
    return (
        messages.where(F.col("rsvp_id").isNotNull())
        .groupBy("rsvp_id")
        .agg(F.max_by(winner, change_order()).alias("__w"), F.count(F.lit(1)).alias("messages"))
        .select("rsvp_id", *[F.col(f"__w.{c}").alias(c) for c in RSVP_STATE_FIELDS], "messages")
    )


def rsvp_state_partial(messages: DataFrame) -> DataFrame:
    """Per rsvp_id: the winner, its order key (``__ord``) and the message count, ready to merge."""
    return (
        messages.where(F.col("rsvp_id").isNotNull())
        .groupBy("rsvp_id")
        .agg(
            F.max_by(F.struct(*[F.col(c) for c in RSVP_STATE_FIELDS]), change_order()).alias("__w"),
            F.max(change_order()).alias("__ord"),
            F.count(F.lit(1)).alias("messages"),
        )
    )


def merge_rsvp_state(current: DataFrame | None, batch_messages: DataFrame) -> DataFrame:
    """Upsert a batch of messages into an RSVP state table (as built by ``rsvp_state_partial``).

    The newer message wins whatever order batches come in, so an older mtime
    never overwrites a newer one; message counts add, so each batch is merged
    once, which ``streaming.merged.MergedTable`` sees to.
    """
    rows = rsvp_state_partial(batch_messages)
    if current is not None:
        rows = current.select("rsvp_id", "__w", "__ord", "messages").unionByName(rows)
    return combine_rsvp_state(rows)


def combine_rsvp_state(rows: DataFrame) -> DataFrame:
    """One row per rsvp_id from rows of ``rsvp_state_partial``, in any order and grouping."""
    return rows.groupBy("rsvp_id").agg(
        F.max_by("__w", "__ord").alias("__w"),
        F.max("__ord").alias("__ord"),
        F.sum("messages").alias("messages"),
    )


def rsvp_state_view(state: DataFrame) -> DataFrame:
    """The readable columns of a merged RSVP state table."""
    return state.select(
        "rsvp_id",
        *[F.col(f"__w.{c}").alias(c) for c in RSVP_STATE_FIELDS],
        F.col("messages").cast("bigint").alias("messages"),
    )


def answer_changes(messages: DataFrame, block_ms: int = 3_600_000) -> DataFrame:
    """RSVPs whose answer changed between consecutive versions, with first and last answers.

    Versions are ordered by ``change_order``; the previous version comes from
    a block-wise scan over change time, so even an RSVP id with a large share
    of the messages is not sorted in one task.
    """
    m = messages.where(F.col("rsvp_id").isNotNull()).select(
        "rsvp_id",
        answer("response").alias("answer"),
        integer_text("mtime").alias("__m"),
        "timestamp",
        "partition",
        "offset",
    )
    order = ["__m", "timestamp", "partition", "offset"]
    # Versions without an integer change time sort first, in a block of their own.
    block = F.coalesce(F.floor(F.col("__m") / F.lit(block_ms)), F.lit("-1e36").cast("decimal(38,0)"))
    with_prev = previous_row(m, ["rsvp_id"], order, block, ["answer"], name="__prev", null_safe=False)
    changed = F.col("__prev").isNotNull() & ~F.col("__prev.answer").eqNullSafe(F.col("answer"))
    o = F.struct(*[F.col(c) for c in order])
    return (
        with_prev.groupBy("rsvp_id")
        .agg(
            F.min_by("answer", o).alias("first_answer"),
            F.max_by("answer", o).alias("last_answer"),
            F.count(F.when(changed, 1)).alias("changes"),
            F.count(F.lit(1)).alias("messages"),
        )
        .where(F.col("changes") >= 1)
    )


def event_headcount(records: DataFrame) -> DataFrame:
    """Per event: members whose latest answer is yes or no, their guests and the head count.

    First the latest message per (event, member), then a sum per event; both
    aggregates combine map-side, so a popular event is no hot spot.
    """
    m = message_fields(
        records,
        ["mtime", "response", "guests", "member.member_id", "event.event_id", "group.group_id"],
        keep=RECORD_COLS,
    ).where(F.col("event_id").isNotNull() & F.col("member_id").isNotNull())
    latest = m.groupBy("event_id", "member_id").agg(
        F.max_by(F.struct("response", "guests"), change_order()).alias("__w"),
        F.min("group_id").alias("__g"),
    )
    a = answer(F.col("__w.response"))
    yes = a == "yes"
    return latest.groupBy("event_id").agg(
        F.min("__g").alias("group_id"),
        F.count(F.when(yes, 1)).alias("yes_members"),
        F.count(F.when(a == "no", 1)).alias("no_members"),
        F.coalesce(F.try_sum(F.when(yes, guests_count(F.col("__w.guests")))), F.lit(0)).cast("bigint").alias("guests"),
    ).withColumn("headcount", F.try_add(F.col("yes_members"), F.col("guests")))


# ------------------------------------------------------------------ events

EVENT_FIELDS = ["event_name", "time", "event_url", "group_id", "venue_id", "venue_name", "lat", "lon"]


def event_state(records: DataFrame) -> DataFrame:
    """Per event: latest details with their order key (``__ord``), time span and message count."""
    m = message_fields(
        records,
        [
            "event.event_id",
            "event.event_name",
            "event.time",
            "event.event_url",
            "group.group_id",
            "venue.venue_id",
            "venue.venue_name",
            "venue.lat",
            "venue.lon",
        ],
        keep=RECORD_COLS,
    ).where(F.col("event_id").isNotNull())
    return m.groupBy("event_id").agg(
        F.max_by(F.struct(*EVENT_FIELDS), arrival_order()).alias("__w"),
        F.max(arrival_order()).alias("__ord"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("messages"),
    )


def merge_event_state(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert per-event state: the newer message wins, spans widen, counts add.

    Counts add, so a batch must be merged once, which
    ``streaming.merged.MergedTable`` sees to; the winner and the span do not
    depend on merge order.
    """
    return combine_event_state(batch if current is None else current.unionByName(batch))


def combine_event_state(rows: DataFrame) -> DataFrame:
    """One row per event from rows of ``event_state``, in any order and grouping."""
    return rows.groupBy("event_id").agg(
        F.max_by("__w", "__ord").alias("__w"),
        F.max("__ord").alias("__ord"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("messages").alias("messages"),
    )


def event_dimension_view(state: DataFrame) -> DataFrame:
    """The readable columns of the per-event state."""
    return state.select(
        "event_id", *[F.col(f"__w.{c}").alias(c) for c in EVENT_FIELDS], "first_seen", "last_seen",
        F.col("messages").cast("bigint").alias("messages"),
    )


def event_dimension(records: DataFrame) -> DataFrame:
    """One row per event with the details of its latest message and its time span."""
    return event_dimension_view(event_state(records))


# ------------------------------------------------------------------ members

def member_profile(records: DataFrame) -> DataFrame:
    """One row per member: latest name and photo, activity span, groups, events and share of yes."""
    m = message_fields(
        records,
        ["member.member_id", "member.member_name", "member.photo", "group.group_id", "event.event_id", "response"],
        keep=RECORD_COLS,
    ).where(F.col("member_id").isNotNull())
    a = answer("response")
    base = m.groupBy("member_id").agg(
        F.max_by(F.struct("member_name", "photo"), arrival_order()).alias("__w"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("group_id").alias("groups"),
        F.count_distinct("event_id").alias("events"),
        F.count(F.when(a == "yes", 1)).alias("__yes"),
        F.count("response").alias("__answered"),
    )
    return base.select(
        "member_id",
        F.col("__w.member_name").alias("member_name"),
        F.col("__w.photo").alias("photo"),
        "first_seen",
        "last_seen",
        "messages",
        "groups",
        "events",
        F.when(F.col("__answered") > 0, F.col("__yes") / F.col("__answered")).alias("yes_share"),
    )


# ------------------------------------------------------------------ groups

GROUP_ATTRIBUTES = ["group_name", "group_country", "group_state", "group_city", "group_lat", "group_lon", "group_urlname"]


def _history_items(records: DataFrame) -> DataFrame:
    m = message_fields(
        records, ["group.group_id"] + [f"group.{a}" for a in GROUP_ATTRIBUTES], keep=RECORD_COLS
    ).where(F.col("group_id").isNotNull())
    return m.select(
        "group_id",
        "timestamp",
        "partition",
        "offset",
        F.struct(*[F.col(a) for a in GROUP_ATTRIBUTES]).alias("__attrs"),
        F.lit(1).cast("bigint").alias("__n"),
        F.col("timestamp").alias("__from"),
    )


def _runs(items: DataFrame, block_seconds: int) -> DataFrame:
    """Maximal runs of equal attributes per group, over items ordered by (time, partition, offset).

    An item is a message (``__n`` = 1) or an already closed run standing at
    its first message.  Returns the history state: the readable columns plus
    ``__attrs``, ``__first`` (order key of the run's first item) and ``__n``.
    """
    order = ["timestamp", "partition", "offset"]
    items = materialize(items)
    block = F.floor(F.unix_seconds("timestamp") / F.lit(block_seconds))
    with_prev = previous_row(items, ["group_id"], order, block, ["__attrs"], name="__prev", null_safe=False)
    flagged = with_prev.withColumn(
        "__start",
        F.when(F.col("__prev").isNull() | ~F.col("__prev.__attrs").eqNullSafe(F.col("__attrs")), 1).otherwise(0),
    )
    numbered = running_aggregate(flagged, ["group_id"], order, block, "__start", "version", how="sum", null_safe=False)
    versions = numbered.groupBy("group_id", "version").agg(
        F.any_value("__attrs").alias("__attrs"),
        F.min(F.struct(*order)).alias("__first"),
        F.min("__from").alias("valid_from"),
        F.sum("__n").alias("__n"),
    )
    following = versions.select("group_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["group_id", "version"], "left")


def group_history_view(history: DataFrame) -> DataFrame:
    """The readable columns of a group history table."""
    return history.select(
        "group_id",
        F.col("version").cast("int").alias("version"),
        *[F.col(f"__attrs.{a}").alias(a) for a in GROUP_ATTRIBUTES],
        "valid_from",
        "valid_to",
        F.col("__n").cast("bigint").alias("messages"),
    )


def group_history_state(records: DataFrame, block_seconds: int = 60) -> DataFrame:
    """The history table with the hidden columns ``merge_group_history`` needs."""
    return _runs(_history_items(records), block_seconds)


def merge_group_history(history: DataFrame | None, records: DataFrame, block_seconds: int = 60) -> DataFrame:
    """Merge new messages into a history table: runs continue, change, or open a new version.

    Each stored version takes part as one item standing at its first
    message, so a new message with the version's attributes extends it and
    one with other attributes closes it and opens the next version.  Exact
    when new messages come after the stored ones of their group, as a stream
    delivers them; a late message that lands inside a closed version with
    other attributes needs a rebuild with ``group_history``.
    """
    items = _history_items(records)
    if history is not None:
        stored = history.select(
            "group_id",
            F.col("__first.timestamp").alias("timestamp"),
            F.col("__first.partition").alias("partition"),
            F.col("__first.offset").alias("offset"),
            "__attrs",
            "__n",
            F.col("valid_from").alias("__from"),
        )
        items = stored.unionByName(items)
    return _runs(items, block_seconds)


def group_history(records: DataFrame, block_seconds: int = 60) -> DataFrame:
    """Versions of each group's name and location as validity intervals (slowly changing, type 2).

    A version is a maximal run of consecutive messages (by record time,
    partition, offset) with equal attributes.  Change flags and version
    numbers come from block-wise scans, so a group with a large share of the
    messages is still spread over many tasks.
    """
    return group_history_view(group_history_state(records, block_seconds))


def member_no_show_risk(messages: DataFrame) -> DataFrame:
    """Per member: RSVPs that were yes at some point, how many of those later turned to no, and the share.

    Versions of an RSVP are ordered as in ``rsvp_state``; a yes followed,
    at any later version, by a no counts once per RSVP.  A proxy for
    overbooking: members who often withdraw after saying yes.
    """
    m = messages.where(F.col("rsvp_id").isNotNull() & F.col("member_id").isNotNull()).select(
        "rsvp_id", "member_id", answer("response").alias("a"), change_order().alias("__o")
    )
    per_rsvp = m.groupBy("rsvp_id", "member_id").agg(
        F.min(F.when(F.col("a") == "yes", F.col("__o"))).alias("__first_yes"),
        F.max(F.when(F.col("a") == "no", F.col("__o"))).alias("__last_no"),
    )
    flagged = per_rsvp.where(F.col("__first_yes").isNotNull()).withColumn(
        "__withdrawn", (F.col("__last_no").isNotNull() & (F.col("__last_no") > F.col("__first_yes"))).cast("int")
    )
    return flagged.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("yes_rsvps"),
        F.sum("__withdrawn").cast("bigint").alias("withdrawn"),
    ).withColumn("withdraw_share", F.col("withdrawn") / F.col("yes_rsvps"))
