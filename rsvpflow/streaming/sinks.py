"""Per-micro-batch writers for ``foreachBatch``: each takes (batch DataFrame, batch id).

Appends are at-least-once: a batch replayed after a failure is written
again with the same batch id.  ``batch_partition_sink`` is exactly-once for
readers, because a rewritten batch replaces its own partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.operators.envelope import with_batch_id

BatchWriter = Callable[[DataFrame, int], None]


def parquet_append_sink(path: str) -> BatchWriter:
    """Append each batch, stamped with ``batch_id``, to a Parquet folder."""

    def write(df: DataFrame, batch_id: int) -> None:
        with_batch_id(df, batch_id).write.mode("append").parquet(path)

    return write


def batch_partition_sink(path: str, *within: str) -> BatchWriter:
    """Write each batch into the ``batch_id=N`` partition of a Parquet folder, replacing that partition.

    With columns ``within``, the folder is partitioned by these first.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        (
            with_batch_id(df, batch_id)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*within, "batch_id")
            .parquet(path)
        )

    return write


def jdbc_sink(url: str, table: str, properties: dict[str, str], **options: str) -> BatchWriter:
    """Append each batch, stamped with ``batch_id``, to a SQL table over JDBC.

    ``properties`` carries driver, user and password; the table is created
    from the DataFrame's schema when absent.  Options such as ``batchsize``
    and ``numPartitions`` pass through to the writer.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        writer = with_batch_id(df, batch_id).write.mode("append")
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.jdbc(url, table, properties=properties)

    return write


def document_sink(uri: str, database: str, collection: str, **options: str) -> BatchWriter:
    """Insert one document per row (nested lists stay nested) into a MongoDB collection.

    Needs the MongoDB Spark connector on the classpath.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        writer = (
            with_batch_id(df, batch_id)
            .write.format("mongodb")
            .mode("append")
            .option("connection.uri", uri)
            .option("database", database)
            .option("collection", collection)
        )
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()

    return write


def kafka_options(servers: str, topic: str, **options: str) -> dict[str, str]:
    """Writer options for publishing (key, value) rows to one Kafka topic."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, **options}


def _published(df: DataFrame) -> DataFrame:
    """The columns that go to the topic: ``value``, and ``key`` where there is one."""
    return df.select(*(c for c in ("key", "value") if c in df.columns))


def write_kafka(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None, **options: str):
    """Publish the ``value`` column, and ``key`` if there is one, of a batch or streaming DataFrame to one topic.

    A batch DataFrame is written at once; a streaming one starts a query
    (``checkpoint`` required) and the query is returned.  No headers are
    sent.
    """
    opts = kafka_options(servers, topic, **options)
    data = _published(df)
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming publish needs a checkpoint directory")
        return data.writeStream.format("kafka").options(**opts).option("checkpointLocation", checkpoint).start()
    data.write.format("kafka").options(**opts).save()
    return None


def kafka_sink(servers: str, topic: str, **options: str) -> BatchWriter:
    """Publish each batch's ``value`` column, and ``key`` if there is one, to a Kafka topic (no headers)."""
    opts = kafka_options(servers, topic, **options)

    def write(df: DataFrame, batch_id: int) -> None:
        _published(df).write.format("kafka").options(**opts).save()

    return write


def parquet_topic_sink(path: str) -> BatchWriter:
    """Append published records to a Parquet folder: a stand-in topic for runs without a broker."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("append").parquet(path)

    return write


def topic_folder_sink(path: str, topic: str) -> BatchWriter:
    """Append published records to a folder of exported records, for runs without a broker.

    Records get the columns that a broker would add.  Offsets rise with every
    batch in each partition, with gaps; like a broker, the folder keeps what a
    replayed batch sends again.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        place = F.monotonically_increasing_id()
        _published(df).select(
            *(F.col("key") if "key" in df.columns else F.lit(None).cast("binary").alias("key"), "value"),
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("partition"),
            (place.bitwiseAND((1 << 33) - 1) + F.lit(batch_id << 33)).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        ).write.mode("append").parquet(path)

    return write
