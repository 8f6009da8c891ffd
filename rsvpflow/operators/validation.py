"""Validation gates for feed lines and topic payloads, and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.functions.jsoncheck import BLANK, INVALID, OBJECT, VALUE, json_kind, payload_kind, undeclared_fields
from rsvpflow.functions.timecols import utc_day

OK = "ok"


# ---------------------------------------------------------------- feed lines

def classify_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add ``kind``: ``object``, ``value`` (other valid JSON), ``blank`` or ``invalid_json``."""
    return lines.withColumn("kind", json_kind(F.col(column)))


def keep_valid_json(lines: DataFrame, column: str = "value") -> DataFrame:
    """Keep the rows whose text is one valid JSON value, unchanged; drop the rest.

    Any JSON value passes (``42``, ``[]``, ``null``, ``{}``); there is no
    schema check.
    """
    kind = json_kind(F.col(column))
    return lines.where(kind.isin(OBJECT, VALUE))


def encode_messages(df: DataFrame, column: str | None = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn records into the UTF-8 JSON bytes a topic record carries, in column ``value``.

    With ``column`` naming a column that already holds JSON text, that text
    is encoded unchanged (numbers, escapes, spacing and key order stay as
    they are) and the other columns pass through.  With ``column=None`` each
    row is serialised whole with ``to_json`` and only ``keep`` columns stay
    beside it.
    """
    if column is None:
        payload = F.to_json(F.struct(*[F.col(c) for c in df.columns if c not in keep]))
        return df.select(*keep, F.encode(payload, "UTF-8").alias("value"))
    return df.withColumn(column, F.encode(F.col(column), "UTF-8"))


def feed_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines the gate drops, with reason ``blank`` or ``invalid_json``."""
    return (
        classify_lines(lines)
        .where(F.col("kind").isin(BLANK, INVALID))
        .select("path", "line_no", F.col("value").alias("line"), F.col("kind").alias("reason"))
    )


def feed_file_report(feed_lines: DataFrame) -> DataFrame:
    """Per landed file: latest landing time, lines, valid, blank, invalid and object lines.

    A file landed twice counts once: lines are first reduced to one row per
    (path, line_no), keeping the latest landing time, then counted per path.
    Both aggregates combine map-side, so a very long file is no hot spot.
    """
    per_line = feed_lines.groupBy("path", "line_no").agg(
        F.max("landed_at").alias("landed_at"),
        F.any_value(F.regexp_replace("line", "\r\\z", "")).alias("value"),
    )
    kind = F.col("kind")
    return (
        classify_lines(per_line)
        .groupBy("path")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(kind.isin(OBJECT, VALUE), 1)).alias("valid"),
            F.count(F.when(kind == BLANK, 1)).alias("blank"),
            F.count(F.when(kind == INVALID, 1)).alias("invalid"),
            F.count(F.when(kind == OBJECT, 1)).alias("objects"),
        )
    )


# ------------------------------------------------------------ topic payloads

def with_payload_outcome(records: DataFrame) -> DataFrame:
    """Add ``payload`` (value as text) and ``outcome``: ``ok`` or the quarantine reason.

    Reasons, first that applies: ``null_value``; ``bad_encoding`` (bytes
    that are not UTF-8); ``blank``; ``invalid_json``; ``not_object``;
    ``wrong_shape`` (a declared struct present as something other than an
    object or null, or a declared list as something other than a list).
    Only well-encoded text reaches the Python check.
    """
    text = F.col("value").cast("string")
    good = F.is_valid_utf8(text)
    kind = payload_kind(F.when(good, text))
    outcome = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~good, F.lit("bad_encoding"))
        .when(kind == OBJECT, F.lit(OK))
        .otherwise(kind)
    )
    return records.withColumn("payload", text).withColumn("outcome", outcome)


def payload_quarantine(records: DataFrame) -> DataFrame:
    """The records whose payload fails validation, with the first reason."""
    checked = with_payload_outcome(records).where(F.col("outcome") != OK)
    return checked.select("partition", "offset", "timestamp", "payload", F.col("outcome").alias("reason"))


def split_payloads(records: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write every record under ``folder`` by its outcome, from one check; return the passed and the quarantined ones.

    Passed records keep their columns and go on to parsing.  Quarantined ones
    have their payload as text and the ``reason``.
    """
    checked = with_payload_outcome(records).withColumn("payload", F.when(F.col("outcome") != OK, F.col("payload")))
    checked.write.partitionBy("outcome").parquet(folder)
    stored = records.sparkSession.read.schema(checked.schema).parquet(folder)
    bad = stored.where(F.col("outcome") != OK)
    return (
        stored.where(F.col("outcome") == OK).select(*records.columns),
        bad.select("partition", "offset", "timestamp", "payload", F.col("outcome").alias("reason")),
    )


def payload_validation_report(records: DataFrame) -> DataFrame:
    """Per UTC day and outcome: records and their share of the day's records."""
    daily = (
        with_payload_outcome(records)
        .groupBy(utc_day("timestamp").alias("day"), "outcome")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    # The window runs over the small aggregated table: days x outcomes.
    day_total = F.sum("records").over(Window.partitionBy("day"))
    return daily.withColumn("share", F.col("records") / day_total)


def schema_drift_keys(records: DataFrame) -> DataFrame:
    """Field names the declared message schema does not know, with record counts and time span.

    Only payloads that are valid JSON objects count.  Each record counts once
    per path however often it repeats the field.
    """
    text = F.col("value").cast("string")
    good = F.is_valid_utf8(text)
    paths = undeclared_fields(F.when(good, text))
    return (
        records.select("timestamp", F.explode(paths).alias("field_path"))
        .groupBy("field_path")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
