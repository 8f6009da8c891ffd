"""Answer analytics per group, country, place and time.

Everything here is a grouped aggregate over message fields parsed with the
declared schema.  Distinct counts are written as two explicit aggregation
levels (first per pair, then per group), which combine map-side and so stay
balanced when one group carries a large share of the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.functions.text import answer, decimal_text, integer_text
from rsvpflow.functions.timecols import millis_to_timestamp, utc_day, utc_hour, utc_week
from rsvpflow.operators.envelope import message_fields
from rsvpflow.operators.sequences import previous_row, running_aggregate
from rsvpflow.schemas import GROUP_KEY, RSVP_KEYS
from rsvpflow.session import materialize

GROUP_PATHS = [f"group.{c}" for c in GROUP_KEY]


def response_counts_per_group_id(records: DataFrame) -> DataFrame:
    """Messages with a non-null response per (group_id, response), exact text."""
    m = message_fields(records, ["group.group_id", "response"], keep=())
    return m.groupBy("group_id", "response").agg(F.count("response").alias("response_count"))


def response_mix_per_group(records: DataFrame) -> DataFrame:
    """Per group: messages, yes/no/waitlist/other/missing answers and the share of yes."""
    m = message_fields(records, ["group.group_id", "response"], keep=()).where(F.col("group_id").isNotNull())
    a = answer("response")
    out = m.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(a == "yes", 1)).alias("yes"),
        F.count(F.when(a == "no", 1)).alias("no"),
        F.count(F.when(a == "waitlist", 1)).alias("waitlist"),
        F.count(F.when(a.isNotNull() & ~a.isin("yes", "no", "waitlist"), 1)).alias("other"),
        F.count(F.when(F.col("response").isNull(), 1)).alias("missing"),
    )
    answered = F.col("messages") - F.col("missing")
    return out.withColumn("yes_share", F.when(answered > 0, F.col("yes") / answered))


def yes_rate_per_country(records: DataFrame) -> DataFrame:
    """Per country (loose text) and UTC day: answers, yes answers and their rate."""
    m = message_fields(records, ["group.group_country", "response"], keep=("timestamp",)).where(
        F.col("group_country").isNotNull() & F.col("response").isNotNull()
    )
    out = m.groupBy(answer("group_country").alias("country"), utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(F.when(answer("response") == "yes", 1)).alias("yes_answers"),
    )
    return out.withColumn("yes_rate", F.col("yes_answers") / F.col("answers"))


def distinct_members_per_group(records: DataFrame) -> DataFrame:
    """Per group: exact distinct members, distinct members who said yes, and messages."""
    m = message_fields(records, ["group.group_id", "member.member_id", "response"], keep=()).where(
        F.col("group_id").isNotNull() & F.col("member_id").isNotNull()
    )
    pairs = m.groupBy("group_id", "member_id").agg(
        F.count(F.lit(1)).alias("__n"), F.max((answer("response") == "yes").cast("int")).alias("__yes")
    )
    return pairs.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("__yes") == 1, 1)).alias("yes_members"),
        F.sum("__n").alias("messages"),
    )


def top_groups_per_country(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` groups by yes answers in each country, ties broken by group_id."""
    m = message_fields(records, ["group.group_id", "group.group_country", "response"], keep=()).where(
        F.col("group_id").isNotNull() & F.col("group_country").isNotNull() & (answer("response") == "yes")
    )
    per = m.groupBy(answer("group_country").alias("country"), "group_id").agg(
        F.count(F.lit(1)).alias("yes_answers")
    )
    # The window runs over groups per country, not over messages.
    rank = F.row_number().over(Window.partitionBy("country").orderBy(F.desc("yes_answers"), "group_id"))
    return per.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "country", F.col("rank").cast("int").alias("rank"), "group_id", "yes_answers"
    )


def group_ids_per_count_key(records: DataFrame) -> DataFrame:
    """Group locations shared by two or more group ids, with the ids sorted and the messages."""
    m = message_fields(records, GROUP_PATHS + ["group.group_id"], keep=()).where(F.col("group_id").isNotNull())
    per_id = m.groupBy(*GROUP_KEY, "group_id").agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_id.groupBy(*GROUP_KEY)
        .agg(F.sort_array(F.collect_list("group_id")).alias("group_ids"), F.sum("__n").alias("messages"))
        .where(F.size("group_ids") >= 2)
    )


def count_keys_per_group_id(records: DataFrame) -> DataFrame:
    """Group ids whose messages fall under two or more group locations, with their names."""
    m = message_fields(records, GROUP_PATHS + ["group.group_id"], keep=()).where(F.col("group_id").isNotNull())
    per_key = m.groupBy("group_id", *GROUP_KEY).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_key.groupBy("group_id")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.sort_array(F.collect_set("group_name")).alias("names"),
            F.sum("__n").alias("messages"),
        )
        .where(F.col("keys") >= 2)
    )


def response_rollup_by_place(records: DataFrame) -> DataFrame:
    """Answer counts at city, state, country and overall level in one grouping-sets aggregate."""
    m = message_fields(
        records, ["group.group_country", "group.group_state", "group.group_city", "response"], keep=()
    ).where(F.col("response").isNotNull()).withColumn("answer", answer("response"))
    c, s, ci, a = F.col("group_country"), F.col("group_state"), F.col("group_city"), F.col("answer")
    out = m.groupingSets(
        [[c, s, ci, a], [c, s, a], [c, a], [a]], c, s, ci, a
    ).agg(F.count(F.lit(1)).alias("messages"), F.grouping_id().alias("__gid"))
    level = (
        F.when(F.col("__gid") == 0, "city")
        .when(F.col("__gid") == 2, "state")
        .when(F.col("__gid") == 6, "country")
        .otherwise("all")
    )
    return out.select(level.alias("level"), "group_country", "group_state", "group_city", "answer", "messages")


def daily_count_snapshots(records: DataFrame) -> DataFrame:
    """Per count key and UTC day with messages: the key's running total up to that day's end."""
    m = message_fields(records, GROUP_PATHS + ["response"], keep=("timestamp",))
    per_day = m.groupBy(*RSVP_KEYS, utc_day("timestamp").alias("day")).agg(F.count("response").alias("__n"))
    # The window runs over a key's days, not over its messages.
    running = F.sum("__n").over(
        Window.partitionBy(*RSVP_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.select(*RSVP_KEYS, "day", running.cast("bigint").alias("response_count"))


def venue_grid_counts(records: DataFrame, cell: str = "0.1") -> DataFrame:
    """Answers per grid cell of venue location, cells named by their south-west corner.

    Coordinates are read as exact decimals so that a value on a cell edge
    lands in that cell.
    """
    m = message_fields(records, ["venue.lat", "venue.lon", "venue.venue_id", "response"], keep=())
    dec = "decimal(26,23)"
    lat = F.when(decimal_text("lat").isNotNull(), F.col("lat").try_cast(dec))
    lon = F.when(decimal_text("lon").isNotNull(), F.col("lon").try_cast(dec))
    per_degree = F.lit(1 / float(cell)).cast("decimal(10,6)")
    g = m.select(
        lat.alias("__lat"), lon.alias("__lon"), "venue_id", "response"
    ).where(
        F.col("__lat").between(-90, 90) & F.col("__lon").between(-180, 180)
    )
    cells = g.select(
        (F.floor(F.col("__lat") * per_degree).cast("double") / F.lit(1 / float(cell))).alias("lat_cell"),
        (F.floor(F.col("__lon") * per_degree).cast("double") / F.lit(1 / float(cell))).alias("lon_cell"),
        "venue_id",
        "response",
    )
    per_venue = cells.groupBy("lat_cell", "lon_cell", "venue_id").agg(
        F.count(F.lit(1)).alias("__n"), F.count(F.when(answer("response") == "yes", 1)).alias("__y")
    )
    return per_venue.groupBy("lat_cell", "lon_cell").agg(
        F.sum("__n").alias("messages"), F.sum("__y").alias("yes_messages"), F.count("venue_id").alias("venues")
    )


def rsvp_rate_anomalies(records: DataFrame, min_messages: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Group-hours with far more messages than the group's usual hour.

    Mean and population standard deviation run over every hour from the
    table's first to its last, hours without messages counting 0, so they
    come from the group's sum and sum of squares and the number of hours.
    """
    # Whole hours between the first and last record hour, counted in epoch
    # time so that the session's time zone (and its DST shifts) plays no part.
    hour_no = F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000))
    span = records.agg((F.max(hour_no) - F.min(hour_no) + 1).alias("hours")).first()
    hours = int(span["hours"]) if span["hours"] is not None else 1
    m = message_fields(records, ["group.group_id"], keep=("timestamp",)).where(F.col("group_id").isNotNull())
    per_hour = m.groupBy("group_id", utc_hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("messages"))
    h = F.lit(float(hours))
    stats = per_hour.groupBy("group_id").agg(
        (F.sum("messages") / h).alias("mean"),
        F.sqrt(
            F.greatest(F.sum(F.col("messages") * F.col("messages")) / h - F.pow(F.sum("messages") / h, 2), F.lit(0.0))
        ).alias("stddev"),
    )
    return (
        per_hour.join(stats, "group_id")
        .where((F.col("messages") >= min_messages) & (F.col("messages") > F.col("mean") + sigmas * F.col("stddev")))
        .select("group_id", "hour", "messages", "mean", "stddev")
    )


def member_retention_weekly(records: DataFrame) -> DataFrame:
    """Members of each first-week cohort active in each later week."""
    m = message_fields(records, ["member.member_id"], keep=("timestamp",)).where(F.col("member_id").isNotNull())
    weeks = m.groupBy("member_id", utc_week("timestamp").alias("week")).agg(F.count(F.lit(1)).alias("__n"))
    cohorts = weeks.groupBy("member_id").agg(F.min("week").alias("cohort_week"))
    return (
        weeks.join(cohorts, "member_id")
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("members"))
    )


def member_activity_sessions(records: DataFrame, gap_ms: int = 1_800_000, block_ms: int = 3_600_000) -> DataFrame:
    """A member's answers split into sessions by silences longer than ``gap_ms``.

    Session starts and numbers come from block-wise scans over change time,
    so one very active member does not land in one task.
    """
    m = message_fields(
        records, ["member.member_id", "mtime", "event.event_id", "group.group_id"], keep=("partition", "offset")
    ).where(F.col("member_id").isNotNull())
    mt = integer_text("mtime").try_cast("bigint")
    m = materialize(
        m.withColumn("__t", mt).where(F.col("__t").isNotNull()).select(
            "member_id", "__t", "partition", "offset", "event_id", "group_id"
        )
    )
    block = F.floor(F.col("__t") / F.lit(block_ms))
    order = ["__t", "partition", "offset"]
    with_prev = previous_row(m, ["member_id"], order, block, ["__t"], name="__prev", null_safe=False)
    flagged = with_prev.withColumn(
        "__start",
        F.when(F.col("__prev").isNull() | (F.try_subtract(F.col("__t"), F.col("__prev.__t")) > gap_ms), 1).otherwise(0),
    )
    numbered = running_aggregate(flagged, ["member_id"], order, block, "__start", "__session", how="sum", null_safe=False)
    per_session = numbered.groupBy("member_id", "__session").agg(
        F.min("__t").alias("__s"),
        F.max("__t").alias("__e"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("group_id").alias("groups"),
    )
    return per_session.select(
        "member_id",
        millis_to_timestamp("__s").alias("session_start"),
        millis_to_timestamp("__e").alias("session_end"),
        "messages",
        "events",
        "groups",
    )


def group_event_cadence(records: DataFrame) -> DataFrame:
    """Per group: its events, answers per event, first and last scheduled time, median gap in hours.

    Events are counted from the answers that name them; an event's time is
    the least integer ``event.time`` seen for it.  The gap window runs over
    a group's distinct events, not over its messages.
    """
    m = message_fields(records, ["group.group_id", "event.event_id", "event.time"], keep=()).where(
        F.col("group_id").isNotNull() & F.col("event_id").isNotNull()
    )
    events = m.groupBy("group_id", "event_id").agg(
        F.count(F.lit(1)).alias("__answers"), F.min(integer_text("time").try_cast("bigint")).alias("__t")
    )
    prev = F.lag("__t").over(Window.partitionBy("group_id").orderBy("__t", "event_id"))
    gaps = events.withColumn("__gap_h", F.try_subtract(F.col("__t"), prev) / F.lit(3_600_000.0))
    return gaps.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("events"),
        (F.sum("__answers") / F.count(F.lit(1))).alias("answers_per_event"),
        millis_to_timestamp(F.min("__t")).alias("first_event_time"),
        millis_to_timestamp(F.max("__t")).alias("last_event_time"),
        F.median("__gap_h").alias("median_gap_hours"),
    )
