"""Reports over the topic records themselves: export checks, redeliveries, lateness, volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.text import answer, integer_text
from rsvpflow.functions.timecols import epoch_millis, utc_day, utc_hour
from rsvpflow.operators.envelope import message_fields
from rsvpflow.operators.quantiles import nearest_rank_percentiles
from rsvpflow.operators.sequences import running_aggregate
from rsvpflow.operators.validation import OK, with_payload_outcome
from rsvpflow.schemas import RSVP_SCHEMA
from rsvpflow.session import materialize


def offset_gaps_per_partition(stored: DataFrame) -> DataFrame:
    """Per topic and partition of an export: offset range, missing offsets, repeated rows, time span.

    Rows are first reduced to one per offset (a map-side combined
    aggregate), then summarised per partition.
    """
    per_offset = stored.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("t0"),
        F.max("timestamp").alias("t1"),
    )
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("records"),
            F.sum("copies").alias("__rows"),
            F.min("t0").alias("first_time"),
            F.max("t1").alias("last_time"),
        )
        .select(
            "topic",
            "partition",
            "first_offset",
            "last_offset",
            "records",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
            (F.col("__rows") - F.col("records")).alias("repeated_rows"),
            "first_time",
            "last_time",
        )
    )


def redelivery_report(records: DataFrame) -> DataFrame:
    """Payloads carried by two or more records, as identical bytes at different offsets."""
    grouped = (
        records.where(F.col("value").isNotNull() & (F.length("value") > 0))
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.countDistinct("partition").alias("partitions"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .where(F.col("deliveries") >= 2)
    )
    # Parse only the repeated payloads, once each.
    with_id = message_fields(grouped, ["rsvp_id"], keep=("value", "deliveries", "partitions", "first_time", "last_time"))
    return with_id.select("value", "rsvp_id", "deliveries", "partitions", "first_time", "last_time")


def late_record_report(
    records: DataFrame, delay_seconds: int = 7200, offsets_per_block: int = 1 << 20
) -> DataFrame:
    """Records whose time is more than ``delay_seconds`` behind the partition's earlier records.

    ``high`` is the greatest timestamp among records of the same topic and
    partition with a smaller offset: a running max, scanned in blocks of
    offsets so that a partition is never sorted in one task.
    """
    r = materialize(records.select("topic", "partition", "offset", "timestamp"))
    scanned = running_aggregate(
        r,
        keys=["topic", "partition"],
        order=["offset"],
        block=F.floor(F.col("offset") / F.lit(offsets_per_block)),
        value="timestamp",
        name="high",
        how="max",
        inclusive=False,
        null_safe=False,
    )
    lag_us = F.unix_micros("high") - F.unix_micros("timestamp")
    return scanned.where(
        F.col("high").isNotNull() & (lag_us > F.lit(delay_seconds * 1_000_000))
    ).select(
        "partition",
        "offset",
        "timestamp",
        "high",
        F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )


def rsvp_latency_stats(records: DataFrame) -> DataFrame:
    """Per UTC day: delay between change time and record time (exact nearest-rank p50, p99, max)."""
    m = message_fields(records, ["mtime"], keep=("timestamp",))
    mt = integer_text("mtime")
    delays = m.where(mt.isNotNull()).select(
        utc_day("timestamp").alias("day"),
        F.try_subtract(epoch_millis("timestamp").cast("decimal(38,0)"), mt).try_cast("bigint").alias("delay_ms"),
    ).where(F.col("delay_ms").isNotNull())
    delays = materialize(delays)
    summary = delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("delay_ms").alias("max_ms"),
        F.count(F.when(F.col("delay_ms") > 3_600_000, 1)).alias("over_1h"),
    )
    pct = nearest_rank_percentiles(delays, ["day"], "delay_ms", {"p50_ms": 0.5, "p99_ms": 0.99})
    return summary.join(pct, "day").select("day", "records", "p50_ms", "p99_ms", "max_ms", "over_1h")


def hourly_rsvp_volume(records: DataFrame) -> DataFrame:
    """Per UTC hour of record time: records, parsed records, and yes and no answers among them."""
    checked = with_payload_outcome(records)
    records.sparkSession.conf.set("spark.sql.optimizer.enableJsonExpressionOptimization", "false")
    parsed = F.col("outcome") == OK
    # Parse only what passed.
    resp = F.from_json(F.when(parsed, F.col("payload")), RSVP_SCHEMA).getField("response")
    a = answer(resp)
    return checked.groupBy(utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(parsed, 1)).alias("parsed"),
        F.count(F.when(parsed & (a == "yes"), 1)).alias("yes"),
        F.count(F.when(parsed & (a == "no"), 1)).alias("no"),
    )


def windowed_response_counts(records: DataFrame, width: str = "1 hour") -> DataFrame:
    """Answers per tumbling window of record time, late records in their own window."""
    checked = with_payload_outcome(records).where(F.col("outcome") == OK)
    resp = F.from_json(F.col("payload"), RSVP_SCHEMA).getField("response")
    return (
        checked.groupBy(F.window("timestamp", width).alias("w"), answer(resp).alias("answer"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "answer",
            "messages",
        )
    )


# Reference SQL (DuckDB) over a view named rsvp_records; the tests compare
# the Spark jobs with it.
OFFSET_GAPS_SQL = """
WITH per AS (
  SELECT topic, "partition", "offset", count(*) AS copies, min("timestamp") AS t0, max("timestamp") AS t1
  FROM rsvp_records GROUP BY ALL)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS records, max("offset") - min("offset") + 1 - count(*) AS missing,
       sum(copies) - count(*) AS repeated_rows, min(t0) AS first_time, max(t1) AS last_time
FROM per GROUP BY ALL
"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM rsvp_records),
h AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM r)
SELECT "partition", "offset", "timestamp", high,
       (epoch_us(high) - epoch_us("timestamp")) // 1000000 AS lag_seconds
FROM h WHERE epoch_us(high) - epoch_us("timestamp") > 7200000000
"""
