"""Start, run and supervise the streaming queries.

Each query has its own checkpoint directory: offsets, the count state and
batch ids survive a restart, so a restarted query resumes where it stopped
and its batch ids continue.  ``spark.sql.shuffle.partitions`` is fixed in
the checkpoint at the first start; set it for the target scale before then.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.operators.counts import count_responses
from rsvpflow.operators.envelope import flat_rsvps
from rsvpflow.streaming.sinks import BatchWriter

DEFAULT_TRIGGER = "20 seconds"


def _with_trigger(writer, trigger: str | None):
    if trigger is None:
        return writer
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def start_query(
    df: DataFrame,
    sink: BatchWriter,
    checkpoint: str,
    output_mode: str = "update",
    trigger: str | None = DEFAULT_TRIGGER,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``df`` as a streaming query that hands every micro-batch and its id to ``sink``.

    ``trigger`` is a processing-time interval (micro-batch cadence, not a
    time window), ``"available_now"`` to drain what is there in as many
    batches as the source's rate limit gives and stop, or ``"once"``.

    ``state_partitions`` sets the shuffle (and state) partitions of a query
    started for the first time; the checkpoint keeps that number for good.
    The query runs on its own copy of the session settings, so the setting
    is restored right after the start.
    """
    if not checkpoint:
        raise ValueError("every query needs its own checkpoint directory")
    writer = df.writeStream.foreachBatch(sink).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = _with_trigger(writer, trigger)
    if state_partitions is None:
        return writer.start()
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def detail_stream(records: DataFrame) -> DataFrame:
    """Flat RSVP rows of a record stream: decode, parse with the declared schema, flatten."""
    return flat_rsvps(records)


def count_stream(records: DataFrame) -> DataFrame:
    """Running response counts of a record stream: stateful, emitted in update mode as a changelog."""
    return count_responses(flat_rsvps(records))


@dataclass
class Pipeline:
    """Queries that run and end together: the detail and the count query, and what feeds their topic, if that runs here."""

    detail: StreamingQuery
    count: StreamingQuery
    publish: StreamingQuery | None = None

    @property
    def queries(self) -> list[StreamingQuery]:
        return [q for q in (self.publish, self.detail, self.count) if q is not None]

    def stop(self, grace_seconds: float = 0) -> None:
        stop_all(self.queries, grace_seconds)


def stop_all(queries: Sequence[StreamingQuery], grace_seconds: float = 0) -> None:
    """Stop those of ``queries`` that still run, each between two micro-batches if one ends within the grace time.

    A query stopped inside a micro-batch writes that batch again after a restart.
    """
    end = time.monotonic() + grace_seconds
    for q in queries:
        while q.isActive and q.status["isTriggerActive"] and time.monotonic() < end:
            time.sleep(0.02)
        if q.isActive:
            q.stop()


def start_pipeline(
    records: DataFrame,
    detail_sink: BatchWriter,
    count_sink: BatchWriter,
    checkpoint_root: str,
    trigger: str | None = DEFAULT_TRIGGER,
    state_partitions: int | None = None,
) -> Pipeline:
    """Start the detail and the count query from one stream definition, each with its own checkpoint."""
    root = checkpoint_root.rstrip("/")
    detail = start_query(detail_stream(records), detail_sink, f"{root}/detail", "update", trigger)
    try:
        count = start_query(
            count_stream(records), count_sink, f"{root}/count", "update", trigger, state_partitions=state_partitions
        )
    except Exception:
        detail.stop()
        raise
    return Pipeline(detail, count)


def supervise(queries: Sequence[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until all ``queries`` end; if one fails, stop the others and raise its error.

    Only these queries are watched (not the session-wide query manager,
    which also remembers other queries' past failures).
    """
    try:
        while True:
            # Looked up first, so that a failure after it is seen in the next turn.
            active = any(q.isActive for q in queries)
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            if not active:
                break
            for q in queries:
                if q.isActive:
                    q.awaitTermination(poll_seconds)
    except BaseException:
        stop_all(queries)
        raise


def await_pipeline(spark: SparkSession, pipeline: Pipeline, poll_seconds: float = 0.5) -> None:
    """Wait until all queries of ``pipeline`` end; if one fails, stop the others and raise its error."""
    supervise(pipeline.queries, poll_seconds)


def run_pipeline(
    spark: SparkSession,
    records: DataFrame,
    detail_sink: BatchWriter,
    count_sink: BatchWriter,
    checkpoint_root: str,
    trigger: str | None = DEFAULT_TRIGGER,
    state_partitions: int | None = None,
) -> None:
    """Run both queries until they end (or run forever with a processing-time trigger)."""
    await_pipeline(spark, start_pipeline(records, detail_sink, count_sink, checkpoint_root, trigger, state_partitions))
