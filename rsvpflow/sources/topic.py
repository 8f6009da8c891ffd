"""The RSVP topic: live from Kafka, or from exported record files.

Both readers return Spark's Kafka source columns (key, value, topic,
partition, offset, timestamp, timestampType), so every downstream job is the
same whichever one feeds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.schemas import RECORD_ID, TOPIC_RECORD_SCHEMA

DEFAULT_TOPIC = "rsvps"


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str | None = None,
    streaming: bool = True,
    **options: str,
) -> DataFrame:
    """Subscribe to one Kafka topic.

    ``starting_offsets`` is ``latest`` by default for a stream, so a new query
    sees only records that arrive after it starts; pass ``earliest`` to read
    the backlog.  A batch read starts at ``earliest``.  Other options (``maxOffsetsPerTrigger``, ``minPartitions``,
    ``kafka.security.protocol``...) pass straight to the source.  Needs the
    spark-sql-kafka package on the classpath.
    """
    starting_offsets = starting_offsets or ("latest" if streaming else "earliest")
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: exports may hold the same (topic, partition, offset) twice.

    Copies are identical rows, so any one may stand for the record.  Planned
    as a hash aggregate on the record id with a map-side partial step; a
    record id has at most a few copies, so no key can be hot.
    """
    return records.dropDuplicates(RECORD_ID)


def read_topic_files(
    spark: SparkSession,
    path: str,
    topic: str | None = DEFAULT_TOPIC,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Read exported topic records (Parquet with the Kafka source columns).

    In batch every record of ``topic`` is returned once (``distinct``).  As a
    stream, ``path`` must be a folder; files are taken oldest first and
    ``max_files_per_trigger`` paces the micro-batches.  A stream is not
    de-duplicated here (that would keep every record id as state); land
    de-duplicated files, as a Kafka topic is.
    """
    if streaming:
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(path)
    else:
        df = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    if distinct and not streaming:
        df = distinct_records(df)
    return df


def read_topic_archive(spark: SparkSession, path: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Read a day-partitioned archive of the topic in place of the topic: Kafka's columns and ``day``.

    Each record comes once, also if an export held it twice.  ``first_day``
    and ``last_day`` (``2026-03-01``) limit what is read to those days.
    """
    schema = f"day date, batch_id bigint, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in TOPIC_RECORD_SCHEMA)}"
    records = spark.read.schema(schema).parquet(path).drop("batch_id")
    for bound, after in ((first_day, True), (last_day, False)):
        if bound:
            day = F.lit(bound).cast("date")
            records = records.where(F.col("day") >= day if after else F.col("day") <= day)
    return distinct_records(records)
