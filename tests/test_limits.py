"""Long chains, repeated batches, cell edges and connector defaults."""

import json
import re

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from rsvpflow.app import arguments
from rsvpflow.llm.warc import chained
from rsvpflow.operators.changelog import batch_deltas
from rsvpflow.operators.components import connected_components
from rsvpflow.operators.detail import detail_replay_dedup
from rsvpflow.operators.graph import overlap_components, shared_member_pagerank
from rsvpflow.operators.groups import venue_grid_counts
from rsvpflow.operators.validation import encode_messages
from rsvpflow.schemas import DETAIL_COLUMNS
from rsvpflow.sources.topic import read_kafka
from rsvpflow.streaming import sinks


def test_long_chain_is_one_component(spark):
    # Group i shares member i with group i + 1; group 900 stands alone.
    edges = [(g, m) for m in range(249) for g in (m, m + 1)] + [(900, 900)]
    got = {tuple(r)[1:] for r in overlap_components(spark.createDataFrame(edges, "group_id long, member_id long")).collect()}
    assert got == {(0, 250), (900, 1)}


def test_estimated_sizes_do_not_grow_with_the_rounds_of_a_loop(spark):
    found = spark.range(100).selectExpr("'f' AS file", "id * 10 AS at", "id * 10 + 10 AS next")
    for df in (chained(found), connected_components(spark.range(100).selectExpr("id AS a", "id + 1 AS b"))):
        assert df.count() >= 100
        plan = spark.sql("EXPLAIN COST SELECT * FROM {df}", df=df).first()[0]
        assert "sizeInBytes" in plan and all(int(n) < 40 for n in re.findall(r"sizeInBytes=[0-9.]+E\+(\d+)", plan))


def test_pagerank_tells_when_it_does_not_converge(spark):
    edges = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 2)], "group_id long, member_id long")
    with pytest.raises(RuntimeError):
        shared_member_pagerank(edges, max_iterations=1).collect()


def test_pagerank_of_a_chain_takes_few_passes(spark):
    # Group i shares member i with group i + 1; group 8 stands alone.
    edges = spark.createDataFrame([(g, m) for m in range(7) for g in (m, m + 1)] + [(8, 8), (0, 9)], "group_id long, member_id long")
    want = [1 / 9] * 9
    for _ in range(300):
        flow = [want[8] / 9] * 9
        for i in range(8):
            near = [j for j in (i - 1, i + 1) if 0 <= j < 8]
            for j in near:
                flow[j] += want[i] / len(near)
        want = [0.15 / 9 + 0.85 * f for f in flow]
    got = {r.group_id: r.rank for r in shared_member_pagerank(edges, max_iterations=12).collect()}
    assert got == pytest.approx(dict(enumerate(want)), rel=1e-8)


def test_batch_written_twice_with_uneven_documents(spark):
    rows = [("a", 1)] * 4 + [("b", 1)] * 6 + [("a", 2)] * 3 + [("b", 2)]
    nulls = [f"CAST(NULL AS STRING) AS {c}" for c in DETAIL_COLUMNS if c != "response"]
    detail = spark.createDataFrame(rows, "response string, batch_id long").selectExpr("*", *nulls)
    got = sorted((r.batch_id, r.response) for r in detail_replay_dedup(detail).collect())
    assert got == [(1, "a")] * 2 + [(1, "b")] * 3 + [(2, "a")] * 3 + [(2, "b")]


def test_venue_just_below_a_cell_edge(spark):
    venues = [("12.29999996", "-0.00000001"), ("12.2999999999999", "7"), ("12.3", "7.0")]
    rows = [(json.dumps({"venue": {"lat": a, "lon": b}, "response": "yes"}).encode(), "t", 0, i) for i, (a, b) in enumerate(venues)]
    records = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
    records = records.selectExpr("*", "CAST(NULL AS BINARY) AS key", "current_timestamp() AS timestamp", "0 AS timestampType")
    got = sorted((r.lat_cell, r.lon_cell) for r in venue_grid_counts(records).collect())
    assert got == [(12.2, -0.1), (12.2, 7.0), (12.3, 7.0)]


def test_null_response_adds_nothing(spark):
    log = spark.createDataFrame([("g", None, 5, 0), ("g", "yes", 2, 0)], "name string, response string, response_count long, batch_id long")
    assert {(r.response, r.added) for r in batch_deltas(log, ["name", "response"]).collect()} == {(None, 0), ("yes", 2)}


def test_encoded_messages_are_published_without_a_key(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a, **k: seen.append(self._df.columns))
    messages = encode_messages(spark.createDataFrame([("{}",)], "value string"))
    sinks.write_kafka(messages, "b:9092", "rsvps")
    sinks.kafka_sink("b:9092", "rsvps")(messages, 0)
    assert seen == [["value"], ["value"]]


def test_batch_read_begins_at_the_earliest_record(spark, monkeypatch):
    options, option = {}, DataFrameReader.option
    monkeypatch.setattr(DataFrameReader, "option", lambda self, k, v: options.update({k: v}) or option(self, k, v))
    monkeypatch.setattr(DataFrameReader, "load", lambda self: None)
    read_kafka(spark, "b:9092", streaming=False)
    assert options["startingOffsets"] == "earliest"


def test_application_arguments():
    needed = ["--servers", "b:9092", "--checkpoint", "/c", "--documents-uri", "mongodb://h", "--sql-url", "jdbc:x", "--sql-user", "u"]
    assert arguments(needed).topic == "rsvps"
    with pytest.raises(SystemExit):
        arguments(needed[2:])
