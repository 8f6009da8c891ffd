"""Streaming queries on record files landed batch by batch in a scratch folder."""

import json
import time

import pytest
from pyspark.sql import functions as F

from rsvpflow.schemas import TOPIC_RECORD_SCHEMA
from rsvpflow.sources.topic import read_topic_files
from rsvpflow.streaming import jobs
from rsvpflow.streaming.queries import await_pipeline, start_pipeline
from rsvpflow.streaming.sinks import parquet_append_sink


def _msg(group, response="yes"):
    body = {"group": {"group_name": group, "group_country": "us"}}
    if response is not None:
        body["response"] = response
    return json.dumps(body)


def _land(spark, folder, batch_no, payloads, first_offset):
    rows = [
        (None, None if p is None else bytearray(p.encode()), "rsvps", 0, first_offset + i, None, 0)
        for i, p in enumerate(payloads)
    ]
    df = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).withColumn("timestamp", F.current_timestamp())
    df.coalesce(1).write.parquet(f"{folder}/input/b{batch_no:03d}")
    time.sleep(0.05)


def _stream(spark, folder):
    return read_topic_files(spark, f"{folder}/input/*/*.parquet", streaming=True, max_files_per_trigger=1)


BATCHES = [
    [_msg("A"), _msg("A"), _msg("B", "no")],
    [_msg("A"), "junk"],
    [_msg("B", "no"), _msg("A", None), "junk"],
]


def _changelog_set(spark, folder):
    return {
        (r.group_name, r.response, r.response_count, r.batch_id) for r in jobs.read_changelog(spark, folder).collect()
    }


def test_three_batch_changelog(spark, scratch):
    offset = 0
    for i, b in enumerate(BATCHES):
        _land(spark, scratch, i, b, offset)
        offset += len(b)
    jobs.run_detail_and_counts(spark, _stream(spark, scratch), scratch)
    assert _changelog_set(spark, scratch) == {
        ("A", "yes", 2, 0),
        ("B", "no", 1, 0),
        ("A", "yes", 3, 1),
        (None, None, 0, 1),
        ("B", "no", 2, 2),
        ("A", None, 0, 2),
        (None, None, 0, 2),
    }
    detail = jobs.read_detail(spark, scratch)
    assert detail.count() == 8
    assert sorted(r.batch_id for r in detail.select("batch_id").distinct().collect()) == [0, 1, 2]


def test_restart_continues_batches_and_totals(spark, scratch):
    _land(spark, scratch, 0, BATCHES[0], 0)
    jobs.run_detail_and_counts(spark, _stream(spark, scratch), scratch)
    # New records arrive while the queries are down.
    _land(spark, scratch, 1, BATCHES[1], 3)
    _land(spark, scratch, 2, BATCHES[2], 5)
    jobs.run_detail_and_counts(spark, _stream(spark, scratch), scratch)
    got = _changelog_set(spark, scratch)
    assert ("A", "yes", 3, 1) in got and ("B", "no", 2, 2) in got
    assert jobs.read_detail(spark, scratch).count() == 8


def test_detail_folder_replaces_rewritten_batch(spark, scratch):
    _land(spark, scratch, 0, BATCHES[0], 0)
    jobs.run_detail_to_folder(spark, _stream(spark, scratch), scratch)
    # Writing batch 0 again (as a replay after a failure would) replaces it.
    from rsvpflow.streaming.sinks import batch_partition_sink
    from rsvpflow.streaming.queries import detail_stream

    again = detail_stream(spark.read.parquet(f"{scratch}/input/b000"))
    batch_partition_sink(f"{scratch}/documents")(again, 0)
    out = jobs.read_detail_folder(spark, scratch)
    assert out.count() == 3
    assert dict(out.dtypes)["batch_id"] == "bigint"


def test_failure_stops_the_other_query(spark, scratch):
    _land(spark, scratch, 0, BATCHES[0], 0)

    def broken(df, batch_id):
        raise RuntimeError("sink is down")

    pipeline = start_pipeline(
        _stream(spark, scratch), broken, parquet_append_sink(f"{scratch}/changelog"), f"{scratch}/cp", "2 seconds"
    )
    with pytest.raises(Exception):
        await_pipeline(spark, pipeline)
    assert not pipeline.detail.isActive and not pipeline.count.isActive


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

_payloads = st.lists(
    st.one_of(
        st.builds(_msg, st.sampled_from(["A", "B", "C"]), st.sampled_from(["yes", "no", "Yes", None])),
        st.sampled_from(["junk", "", "42", '{"group":{'])
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payloads=_payloads, cuts=st.lists(st.integers(min_value=1, max_value=11), max_size=3))
def test_latest_changelog_rows_equal_batch_counts(spark, payloads, cuts):
    import tempfile

    from rsvpflow.operators.changelog import current_totals
    from rsvpflow.operators.counts import count_responses
    from rsvpflow.operators.envelope import flat_rsvps

    folder = tempfile.mkdtemp(prefix="rsvpflow-prop-")
    bounds = sorted({c for c in cuts if c < len(payloads)} | {0, len(payloads)})
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        _land(spark, folder, i, payloads[a:b], a)
    jobs.run_detail_and_counts(spark, _stream(spark, folder), folder)
    latest = current_totals(jobs.read_changelog(spark, folder)).drop("batch_id")
    whole = count_responses(flat_rsvps(spark.read.parquet(f"{folder}/input/*/*.parquet")))
    assert latest.exceptAll(whole).count() == 0 and whole.exceptAll(latest).count() == 0


def test_state_partitions_stay_with_the_query(spark, scratch):
    import glob

    before = spark.conf.get("spark.sql.shuffle.partitions")
    _land(spark, scratch, 0, BATCHES[0], 0)
    jobs.run_detail_and_counts(spark, _stream(spark, scratch), scratch, state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = open(sorted(glob.glob(f"{scratch}/checkpoints/count/offsets/*"))[0]).read()
    assert '"spark.sql.shuffle.partitions":"3"' in offsets
