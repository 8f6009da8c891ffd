"""Decode, parse, flatten and count: the core path and its semantics."""

import json

from pyspark.sql import functions as F

from rsvpflow.operators.counts import count_responses
from rsvpflow.operators.envelope import flat_rsvps
from rsvpflow.schemas import DETAIL_COLUMNS, RSVP_FIELDS, RECORD_ID, TOPIC_RECORD_SCHEMA


def _records(spark, payloads):
    rows = [
        (None, None if p is None else bytearray(p.encode("utf-8")), "rsvps", 0, i, None, 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).withColumn("timestamp", F.current_timestamp())


def _msg(group="A", response="yes", lat=40.75, **extra):
    body = {"group": {"group_name": group, "group_country": "us", "group_lat": lat, "group_lon": -73.5}}
    if response is not None:
        body["response"] = response
    body.update(extra)
    return json.dumps(body)


def test_flatten_columns_and_values(spark):
    df = flat_rsvps(_records(spark, [_msg(lat=1.50, guests=2), "", None, "42", '{"venue":null}']))
    assert df.columns == DETAIL_COLUMNS
    assert len(RSVP_FIELDS) == 21 and df.columns.count("member_name") == 1
    got = df.collect()
    assert len(got) == 5
    first = got[0]
    # Numbers become text in their shortest double form.
    assert first.group_lat == "1.5" and first.guests == "2" and first.lat is None
    for r in got[1:]:
        assert all(v is None for v in r)


def test_count_responses_semantics(spark):
    payloads = [
        _msg("A", "yes"),
        _msg("A", "yes"),
        _msg("A", "Yes"),
        _msg("A", None),
        _msg("A", "yes", lat=40.7500),
        _msg("A", "yes", lat="40.75"),
        "junk",
        "",
    ]
    counted = {
        (r.group_name, r.group_lat, r.response): r.response_count
        for r in count_responses(flat_rsvps(_records(spark, payloads))).collect()
    }
    assert counted[("A", "40.75", "yes")] == 4  # 40.7500 parses to 40.75; the quoted one is text 40.75
    assert counted[("A", "40.75", "Yes")] == 1
    assert counted[("A", "40.75", None)] == 0
    assert counted[(None, None, None)] == 0
    assert len(counted) == 4


def test_quoted_trailing_zeros_stay_apart(spark):
    got = {
        r.group_lat: r.response_count
        for r in count_responses(flat_rsvps(_records(spark, [_msg(lat="40.7500"), _msg(lat=40.75)]))).collect()
    }
    assert got == {"40.7500": 1, "40.75": 1}


def test_entry_slice_on_events(spark, data_root):
    """Counts over the topic table match an independent count of parsed payloads."""
    from rsvpflow.plans import batch

    d = f"{data_root}/sf0.001"
    got = batch.count_responses(spark, d)
    recs = spark.read.parquet(f"{d}/rsvp_records.parquet").dropDuplicates(RECORD_ID)
    assert got.agg(F.sum("response_count")).first()[0] == flat_rsvps(recs).where("response is not null").count()
    assert got.where("response is null and response_count != 0").count() == 0


def test_absurd_times_do_not_fail_jobs(spark):
    """Out-of-range epoch values give null times instead of aborting (ANSI mode raises on overflow)."""
    from rsvpflow.functions.timecols import millis_to_timestamp

    df = spark.createDataFrame([("1772323205749",), ("99999999999999999",), ("-99999999999999999",), (None,)], "v string")
    got = [r.t for r in df.select(millis_to_timestamp(F.col("v").try_cast("bigint")).alias("t")).collect()]
    assert got[0] is not None and got[1:] == [None, None, None]
    messages = [
        json.dumps({"member": {"member_id": "m"}, "mtime": 99999999999999999, "group": {"group_id": "g"}}),
        json.dumps({"member": {"member_id": "m"}, "mtime": 1772323205749, "group": {"group_id": "g"}}),
    ]
    from rsvpflow.operators.groups import member_activity_sessions

    rows = member_activity_sessions(_records(spark, messages)).collect()
    assert len(rows) == 2
