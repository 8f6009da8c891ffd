"""Sink writers: the options they pass to connectors, and the Parquet stand-ins."""

import pytest
from pyspark.sql import DataFrameWriter

from rsvpflow.operators.validation import encode_messages
from rsvpflow.streaming import sinks


def test_kafka_options():
    assert sinks.kafka_options("b:9092", "rsvps", **{"kafka.acks": "all"}) == {
        "kafka.bootstrap.servers": "b:9092",
        "topic": "rsvps",
        "kafka.acks": "all",
    }


def test_jdbc_sink_appends_with_batch_id(spark, monkeypatch):
    calls = {}

    def fake_jdbc(self, url, table, mode=None, properties=None):
        calls.update(url=url, table=table, properties=properties, cols=self._df.columns, n=self._df.count())

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    df = spark.createDataFrame([("A", "yes", 3)], "group_name string, response string, response_count bigint")
    # Made-up connection settings for the test.
    props = {"driver": "com.mysql.cj.jdbc.Driver", "user": "u", "password": "p"}
    sinks.jdbc_sink("jdbc:mysql://h/db?characterEncoding=utf8", "counts", props)(df, 7)
    assert calls["table"] == "counts" and calls["properties"] == props
    assert calls["cols"][-1] == "batch_id" and calls["n"] == 1


def test_write_kafka_needs_checkpoint_for_streams(spark):
    stream = spark.readStream.format("rate").load().selectExpr("CAST(NULL AS BINARY) AS key", "CAST(value AS STRING) AS value")
    with pytest.raises(ValueError):
        sinks.write_kafka(stream, "b:9092", "rsvps")


def test_encode_whole_rows(spark):
    df = spark.createDataFrame([("p", 1, "x", 1.5)], "path string, line_no bigint, a string, b double")
    out = encode_messages(df, column=None, keep=("path", "line_no")).first()
    assert bytes(out.value).decode() == '{"a":"x","b":1.5}'
    assert out.path == "p"


def test_parquet_sinks(spark, scratch):
    df = spark.createDataFrame([("A",), ("B",)], "x string")
    sinks.parquet_append_sink(f"{scratch}/app")(df, 0)
    sinks.parquet_append_sink(f"{scratch}/app")(df, 0)
    assert spark.read.parquet(f"{scratch}/app").count() == 4
    sinks.batch_partition_sink(f"{scratch}/part")(df, 0)
    sinks.batch_partition_sink(f"{scratch}/part")(df, 0)
    sinks.batch_partition_sink(f"{scratch}/part")(df.limit(1), 1)
    back = spark.read.parquet(f"{scratch}/part")
    assert back.count() == 3


def test_backfill_appends_to_the_count_table(spark, odd):
    from rsvpflow.plans import batch

    written = []
    out = batch.count_backfill(spark, odd, sink=lambda df, i: written.append((i, sorted(map(repr, df.collect())))))
    plain = batch.count_backfill(spark, odd)
    assert written[0] == (0, sorted(map(repr, batch.count_responses(spark, odd).collect())))
    assert sorted(map(repr, out.collect())) == sorted(map(repr, plain.collect())) and plain.where("batch_id = 0").count() == plain.count()


def test_payloads_are_split_in_one_write(spark, odd, scratch):
    from rsvpflow.operators.validation import OK, split_payloads, with_payload_outcome
    from rsvpflow.plans import batch

    records = batch.topic_records(spark, odd)
    passed, bad = split_payloads(records, f"{scratch}/split")
    want = {(r.partition, r.offset): r for r in with_payload_outcome(records).collect()}
    assert {(r.partition, r.offset, bytes(r.value)) for r in passed.collect()} == {(*k, bytes(r.value)) for k, r in want.items() if r.outcome == OK}
    assert {(r.partition, r.offset, r.payload, r.reason) for r in bad.collect()} == {(*k, r.payload, r.outcome) for k, r in want.items() if r.outcome != OK}
