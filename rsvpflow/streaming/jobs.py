"""Streaming jobs wired end to end: a record stream in, sinks under one run folder out.

Each function starts its queries with the given trigger, waits for them to
finish (``available_now`` drains the source and stops) and returns nothing;
read the sinks with the matching ``read_*`` helpers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.functions.jsoncheck import BLANK, INVALID, OBJECT, VALUE
from rsvpflow.functions.timecols import utc_day
from rsvpflow.operators.state import combine_rsvp_state, rsvp_messages, rsvp_state_partial
from rsvpflow.operators.validation import classify_lines
from rsvpflow.schemas import DETAIL_COLUMNS, RSVP_KEYS
from rsvpflow.sources.feed import number_lines
from rsvpflow.streaming import stateful
from rsvpflow.streaming.current import CurrentCounts, answer_messages
from rsvpflow.streaming.merged import MergedTable
from rsvpflow.streaming.queries import (
    DEFAULT_TRIGGER,
    await_pipeline,
    count_stream,
    detail_stream,
    start_pipeline,
    start_query,
    stop_all,
    supervise,
)
from rsvpflow.streaming.sinks import BatchWriter, batch_partition_sink, parquet_append_sink, parquet_topic_sink


def run_detail_and_counts(
    spark: SparkSession,
    records: DataFrame,
    folder: str,
    trigger: str = "available_now",
    state_partitions: int | None = None,
) -> None:
    """Detail documents to ``folder/detail``, count changelog to ``folder/changelog``, checkpoints beside them."""
    pipeline = start_pipeline(
        records,
        parquet_append_sink(f"{folder}/detail"),
        parquet_append_sink(f"{folder}/changelog"),
        f"{folder}/checkpoints",
        trigger,
        state_partitions,
    )
    await_pipeline(spark, pipeline)


def run_detail(spark: SparkSession, records: DataFrame, folder: str, trigger: str = "available_now") -> None:
    """Only the detail documents of ``run_detail_and_counts``."""
    _run(detail_stream(records), parquet_append_sink(f"{folder}/detail"), f"{folder}/checkpoints/detail", "update", trigger)


def run_counts(
    spark: SparkSession, records: DataFrame, folder: str, trigger: str = "available_now", state_partitions: int | None = None
) -> None:
    """Only the count changelog of ``run_detail_and_counts``."""
    _run(count_stream(records), parquet_append_sink(f"{folder}/changelog"), f"{folder}/checkpoints/count", "update", trigger, state_partitions)


def run_feed_to_stores(
    spark: SparkSession,
    lines: DataFrame,
    topic_sink: BatchWriter,
    read_topic: Callable[[], DataFrame],
    detail_sink: BatchWriter,
    count_sink: BatchWriter,
    checkpoint_root: str,
    trigger: str = DEFAULT_TRIGGER,
    quarantine_path: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Publish feed lines to the topic and fill both stores from it: three queries, each with its own checkpoint.

    ``lines`` is a stream from ``read_feed`` and ``read_topic`` gives the
    topic's stream from its first record.  If a query fails, the others are
    stopped and its error is raised.  With ``available_now`` the feed that is
    there is published first, then the stores take what the topic holds, and
    all end; a later run goes on where this one stopped.
    """
    root = checkpoint_root.rstrip("/")
    publisher = feed_publisher(topic_sink, quarantine_path)
    publish = start_query(lines, publisher, f"{root}/publish", "append", trigger)
    try:
        if trigger == "available_now":
            supervise([publish])
        pipeline = start_pipeline(read_topic(), detail_sink, count_sink, root, trigger, state_partitions)
        pipeline.publish = publish
    except BaseException:
        stop_all([publish])
        raise
    await_pipeline(spark, pipeline)


def read_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The detail documents a run appended, with their batch_id."""
    return spark.read.parquet(f"{folder}/detail").select(*DETAIL_COLUMNS, "batch_id")


def read_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The changelog rows a run appended."""
    return spark.read.parquet(f"{folder}/changelog").select(*RSVP_KEYS, "response_count", "batch_id")


def run_detail_to_folder(spark: SparkSession, records: DataFrame, folder: str, trigger: str = "available_now") -> None:
    """Flat documents into ``folder/documents`` partitioned by batch_id; a rewritten batch replaces its partition."""
    q = start_query(
        detail_stream(records), batch_partition_sink(f"{folder}/documents"), f"{folder}/checkpoints/detail", "append", trigger
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_detail_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The batch-partitioned documents, batch_id read back as a 64-bit integer."""
    df = spark.read.parquet(f"{folder}/documents")
    return df.select(*DETAIL_COLUMNS, F.col("batch_id").cast("bigint").alias("batch_id"))


def feed_publisher(topic_sink, quarantine_path: str | None = None, metrics_path: str | None = None):
    """A micro-batch writer for feed lines: publish valid lines, quarantine the rest, count both.

    Lines are classified once per batch (the batch is cached while it is
    written three ways).  Valid lines go to ``topic_sink`` as keyless
    records; rejects, with their reason, to ``quarantine_path`` (partition
    ``batch_id``, replaced on replay); per-batch counts to ``metrics_path``.
    """
    def write(lines: DataFrame, batch_id: int) -> None:
        classified = classify_lines(number_lines(lines) if "block" in lines.columns else lines).persist()
        try:
            valid = classified.where(F.col("kind").isin(OBJECT, VALUE))
            topic_sink(
                valid.select("path", "line_no", F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value")),
                batch_id,
            )
            if quarantine_path:
                rejects = classified.where(F.col("kind").isin(BLANK, INVALID)).select(
                    "path", "line_no", F.col("value").alias("line"), F.col("kind").alias("reason")
                )
                batch_partition_sink(quarantine_path)(rejects, batch_id)
            if metrics_path:
                counts = classified.agg(
                    F.count(F.when(F.col("kind").isin(OBJECT, VALUE), 1)).alias("published"),
                    F.count(F.when(F.col("kind") == BLANK, 1)).alias("blank"),
                    F.count(F.when(F.col("kind") == INVALID, 1)).alias("invalid"),
                )
                batch_partition_sink(metrics_path)(counts, batch_id)
        finally:
            classified.unpersist()

    return write


def run_feed_to_topic(
    spark: SparkSession,
    lines: DataFrame,
    topic_sink,
    checkpoint: str,
    trigger: str = "available_now",
    quarantine_path: str | None = None,
    metrics_path: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Publish valid feed lines unchanged as keyless records; quarantine and count the others.

    ``lines`` is a stream from ``read_feed``, or one of (path, line_no, value); ``topic_sink`` is a
    batch writer such as ``kafka_sink`` (or ``parquet_topic_sink`` for runs
    without a broker).
    """
    _run(lines, feed_publisher(topic_sink, quarantine_path, metrics_path), checkpoint, "append", trigger, state_partitions)


def _run(df: DataFrame, sink, checkpoint: str, mode: str, trigger: str, state_partitions: int | None = None) -> None:
    q = start_query(df, sink, checkpoint, mode, trigger, state_partitions=state_partitions)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_windowed_counts(
    spark: SparkSession, records: DataFrame, folder: str, trigger: str = "available_now", state_partitions: int | None = None
) -> None:
    """Closed one-hour answer windows into ``folder/windows``."""
    _run(stateful.windowed_answer_counts(records), batch_partition_sink(f"{folder}/windows"), f"{folder}/checkpoints/windows", "append", trigger, state_partitions)


def run_redelivery_dedup(
    spark: SparkSession, records: DataFrame, folder: str, trigger: str = "available_now", state_partitions: int | None = None
) -> None:
    """First copies of each (rsvp_id, mtime) into ``folder/messages``, one partition per micro-batch."""
    sink = batch_partition_sink(f"{folder}/messages")

    def write(updates: DataFrame, batch_id: int) -> None:
        sink(stateful.new_first_copies(updates), batch_id)

    _run(stateful.first_copies(records), write, f"{folder}/checkpoints/dedup", "update", trigger, state_partitions)


def rsvp_state_table(spark: SparkSession, folder: str) -> MergedTable:
    """The table of ``run_rsvp_state``, keyed by rsvp_id; show it with ``rsvp_state_view``."""
    return MergedTable(spark, f"{folder}/rsvp_state", combine_rsvp_state)


def run_rsvp_state(spark: SparkSession, records: DataFrame, folder: str, trigger: str = "available_now") -> None:
    """Merge every micro-batch into the table of current RSVPs."""
    table = rsvp_state_table(spark, folder)

    def write(messages: DataFrame, batch_id: int) -> None:
        table.merge(rsvp_state_partial(messages), batch_id)

    _run(rsvp_messages(records), write, f"{folder}/checkpoints/rsvp_state", "append", trigger)


def window_counts_table(spark: SparkSession, folder: str) -> MergedTable:
    """The table of ``run_trending``: yes answers per window and group; show it with ``trending_table``."""
    return MergedTable(spark, f"{folder}/window_counts", stateful.combine_window_counts)


def run_trending(spark: SparkSession, records: DataFrame, folder: str, trigger: str = "available_now") -> None:
    """Merge every micro-batch into the table of yes answers per sliding window and group."""
    table = window_counts_table(spark, folder)

    def write(answers: DataFrame, batch_id: int) -> None:
        table.merge(stateful.combine_window_counts(answers), batch_id)

    _run(stateful.sliding_yes_counts(records), write, f"{folder}/checkpoints/trending", "append", trigger)


def run_current_counts(spark: SparkSession, records: DataFrame, folder: str, trigger: str = "available_now") -> None:
    """Keep ``CurrentCounts`` in ``folder`` up to date with every micro-batch."""
    _run(answer_messages(records), CurrentCounts(spark, folder).writer(), f"{folder}/checkpoints/current", "append", trigger)


def run_topic_archive(spark: SparkSession, records: DataFrame, folder: str, trigger: str = "available_now") -> None:
    """Archive raw records, bytes untouched, in ``folder/archive`` by the UTC day of their record time.

    A micro-batch has a partition of its own in every day that it touches, so
    writing it again replaces what it wrote.  Read with ``read_topic_archive``.
    """
    days = records.withColumn("day", utc_day("timestamp"))
    sink = batch_partition_sink(f"{folder}/archive", "day")
    _run(days, sink, f"{folder}/checkpoints/archive", "append", trigger)


__all__ = [
    "parquet_topic_sink",
    "read_changelog",
    "read_detail",
    "read_detail_folder",
    "run_counts",
    "run_current_counts",
    "run_detail",
    "run_detail_and_counts",
    "run_detail_to_folder",
    "run_feed_to_stores",
    "run_feed_to_topic",
    "run_redelivery_dedup",
    "run_rsvp_state",
    "run_trending",
    "run_topic_archive",
    "run_windowed_counts",
]
