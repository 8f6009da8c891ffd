"""Stateful stream jobs on record files landed batch by batch."""

import datetime as dt
import json
import time

from pyspark.sql import functions as F

from rsvpflow.operators.counts import count_responses
from rsvpflow.operators.envelope import flat_rsvps
from rsvpflow.operators.state import rsvp_state_view
from rsvpflow.schemas import TOPIC_RECORD_SCHEMA
from rsvpflow.sources.topic import read_topic_archive, read_topic_files
from rsvpflow.streaming import jobs, stateful


def _land(spark, folder, batch_no, rows):
    data = [
        (None, bytearray(json.dumps(m).encode()) if m is not None else None, "rsvps", p, o, ts, 0)
        for (p, o, ts, m) in rows
    ]
    spark.createDataFrame(data, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/input/b{batch_no:03d}")
    time.sleep(0.05)


def _stream(spark, folder):
    return read_topic_files(spark, f"{folder}/input/*/*.parquet", streaming=True, max_files_per_trigger=1)


T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _m(rsvp, mtime, response="yes", group="g1"):
    return {"rsvp_id": rsvp, "mtime": mtime, "response": response, "group": {"group_id": group}}


def test_redelivery_dedup_keeps_first_copy(spark, scratch):
    _land(spark, scratch, 0, [
        (0, 1, T0 + dt.timedelta(seconds=5), _m(1, 100)),
        (1, 1, T0 + dt.timedelta(seconds=1), _m(1, 100)),  # same key, earlier record time: kept
        (0, 2, T0, _m(2, 100)),
        (0, 3, T0, {"response": "yes"}),  # no rsvp_id: passes
    ])
    _land(spark, scratch, 1, [
        (0, 4, T0 - dt.timedelta(days=1), _m(1, 100)),  # later batch: dropped however early
        (0, 5, T0, _m(1, 101)),  # new change time: kept
        (0, 6, T0, {"response": "no"}),
    ])
    jobs.run_redelivery_dedup(spark, _stream(spark, scratch), scratch)
    got = {(r.partition, r.offset) for r in spark.read.parquet(f"{scratch}/messages").collect()}
    assert got == {(1, 1), (0, 2), (0, 3), (0, 5), (0, 6)}


def test_rsvp_state_merges_by_change_time(spark, scratch):
    _land(spark, scratch, 0, [(0, 1, T0, _m(1, 200, "yes")), (0, 2, T0, _m(2, 100, "no"))])
    _land(spark, scratch, 1, [(0, 3, T0, _m(1, 150, "no")), (0, 4, T0, _m(2, 300, "yes"))])
    _land(spark, scratch, 2, [(0, 5, T0, _m(1, "x", "maybe"))])  # a non-integer mtime never wins
    jobs.run_rsvp_state(spark, _stream(spark, scratch), scratch)
    table = rsvp_state_view(jobs.rsvp_state_table(spark, scratch).read())
    state = {r.rsvp_id: (r.mtime, r.response, r.messages) for r in table.collect()}
    assert state == {"1": ("200", "yes", 3), "2": ("300", "yes", 2)}


def test_trending_windows(spark, scratch):
    rows = []
    for i in range(6):
        rows.append((0, i, T0 + dt.timedelta(minutes=10 * i), _m(i, 1, "yes", "a" if i < 4 else "b")))
    _land(spark, scratch, 0, rows)
    jobs.run_trending(spark, _stream(spark, scratch), scratch)
    table = stateful.trending_table(jobs.window_counts_table(spark, scratch).read())
    first = table.where(F.col("window_start") == F.lit(T0)).orderBy("rank").collect()
    assert [(r.group_id, r.yes_answers) for r in first] == [("a", 4), ("b", 2)]
    assert table.select("window_start").distinct().count() == 6


def test_windowed_counts_close_with_watermark(spark, scratch):
    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    _land(spark, scratch, 0, [(0, 1, at(5), _m(1, 1, "yes")), (0, 2, at(10), _m(2, 1, " YES"))])
    # Moves the watermark to 13:30, past the end of the 12:00 window.
    _land(spark, scratch, 1, [(0, 3, at(210), _m(3, 1, "no"))])
    _land(spark, scratch, 2, [(0, 5, at(215), _m(5, 1, "no"))])
    # Its window was emitted and dropped from state: this late message is dropped.
    _land(spark, scratch, 3, [(0, 4, at(20), _m(4, 1, "yes"))])
    # Moves the watermark far enough to close the 15:00 window.
    _land(spark, scratch, 4, [(0, 6, at(600), _m(6, 1, "yes"))])
    jobs.run_windowed_counts(spark, _stream(spark, scratch), scratch)
    got = sorted((r.window_start, r.answer, r.messages) for r in spark.read.parquet(f"{scratch}/windows").collect())
    assert got == [(T0, "yes", 2), (T0 + dt.timedelta(hours=3), "no", 2)]


def test_topic_archive_stands_in_for_the_topic(spark, scratch, odd):
    records = spark.read.parquet(f"{odd}/rsvp_records.parquet")
    records.where("offset % 3 = 0").write.parquet(f"{scratch}/input/a")
    jobs.run_topic_archive(spark, _stream(spark, scratch), scratch)
    records.where("offset % 3 != 0").write.parquet(f"{scratch}/input/b")
    jobs.run_topic_archive(spark, _stream(spark, scratch), scratch)
    # A batch written again, as after a failure, replaces what it wrote.
    again = spark.read.parquet(f"{scratch}/input/a").withColumn("day", F.to_date("timestamp"))
    jobs.batch_partition_sink(f"{scratch}/archive", "day")(again, 0)
    archive = read_topic_archive(spark, f"{scratch}/archive")
    want = records.dropDuplicates(["topic", "partition", "offset"])
    assert sorted(map(repr, archive.select(*want.columns).collect())) == sorted(map(repr, want.collect()))
    assert archive.where("day != to_date(timestamp)").count() == 0
    one, other = (count_responses(flat_rsvps(r)) for r in (archive, want))
    assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0
    days = [r.day for r in archive.select("day").distinct().orderBy("day").collect()]
    some = read_topic_archive(spark, f"{scratch}/archive", str(days[1]), str(days[2]))
    assert {r.day for r in some.collect()} == set(days[1:3])
