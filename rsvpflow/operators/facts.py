"""Typed answers for SQL users: a fact table partitioned by day, and what could not be typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.functions.text import answer, decimal_text
from rsvpflow.functions.timecols import utc_day
from rsvpflow.operators.envelope import message_fields

#: The last millisecond of the year 9999.
LAST_MS = 253_402_300_799_999

FACT_COLUMNS = [
    "rsvp_id", "answered_at", "day", "member_id", "event_id", "group_id", "response", "guests", "event_time",
    "venue_id", "venue_lat", "venue_lon",
]


def whole_number(col: Column | str) -> Column:
    """``12``, ``-12``, ``12.`` and ``12.00`` as a 64-bit number; other text or a greater number gives null."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"^(-?[0-9]+)(\.0*)?\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def moment(col: Column | str) -> Column:
    """A whole number of epoch milliseconds within the years 1970 to 9999 as a timestamp, else null."""
    ms = whole_number(col)
    return F.when(ms.between(0, LAST_MS), F.timestamp_millis(ms))


def _coordinate(col: str) -> Column:
    number = decimal_text(col)
    return F.when(number - number == 0, number)


def typed_answers(records: DataFrame) -> DataFrame:
    """Every message with its typed columns, its payload, and ``reason``: null, or why it can't be typed.

    Reasons, first that applies: ``rsvp_id``, ``member_id``, ``mtime``, ``event_id``.
    """
    fields = [
        "rsvp_id", "mtime", "response", "guests", "member.member_id", "event.event_id", "event.time", "group.group_id",
        "venue.venue_id", "venue.lat", "venue.lon",
    ]
    m = message_fields(records, fields, keep=("topic", "partition", "offset", "timestamp", "value"))
    typed = m.select(
        "topic", "partition", "offset", "timestamp", "value",
        whole_number("rsvp_id").alias("rsvp_id"),
        moment("mtime").alias("answered_at"),
        whole_number("member_id").alias("member_id"),
        "event_id",
        whole_number("group_id").alias("group_id"),
        answer("response").alias("response"),
        whole_number("guests").alias("guests"),
        moment("time").alias("event_time"),
        whole_number("venue_id").alias("venue_id"),
        _coordinate("lat").alias("venue_lat"),
        _coordinate("lon").alias("venue_lon"),
    )
    needed = {"rsvp_id": "rsvp_id", "member_id": "member_id", "answered_at": "mtime", "event_id": "event_id"}
    reason = F.coalesce(*(F.when(F.col(c).isNull(), name) for c, name in needed.items()))
    return typed.withColumn("reason", reason)


def write_answer_facts(records: DataFrame, folder: str) -> None:
    """Write ``folder/answers``, partitioned by day, and ``folder/quarantine``, from one parse of the messages.

    An answer told again, with the same rsvp_id and change time, is kept once,
    as first recorded.  Quarantined messages keep their payload and reason.
    """
    spark = records.sparkSession
    typed = typed_answers(records)
    typed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).write.parquet(f"{folder}/typed")
    typed = spark.read.parquet(f"{folder}/typed")
    values = [c for c in FACT_COLUMNS if c not in ("rsvp_id", "answered_at", "day")]
    first = F.min_by(F.struct(*values), F.struct("timestamp", "partition", "offset"))
    facts = typed.where("reason is null").groupBy("rsvp_id", "answered_at").agg(first.alias("x"))
    facts = facts.select("rsvp_id", "answered_at", utc_day("answered_at").alias("day"), "x.*")
    # All of a day in few files, yet a busy day in several.
    days = facts.repartition("day", F.pmod("rsvp_id", F.lit(8)))
    days.write.partitionBy("day").parquet(f"{folder}/answers")
    bad = typed.where("reason is not null").select("topic", "partition", "offset", "timestamp", "value", "reason")
    bad.write.parquet(f"{folder}/quarantine")


def read_answer_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table; filters on ``day`` read only those days."""
    kinds = {"day": "date", "event_id": "string", "response": "string"} | dict.fromkeys(("answered_at", "event_time"), "timestamp")
    kinds |= dict.fromkeys(("venue_lat", "venue_lon"), "double")
    schema = ", ".join(f"{c} {kinds.get(c, 'bigint')}" for c in FACT_COLUMNS)
    return spark.read.schema(schema).parquet(f"{folder}/answers").select(*FACT_COLUMNS)
