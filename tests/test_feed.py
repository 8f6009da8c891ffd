"""Landed feed files read as numbered lines, and the feed gate on them."""

import os

from pyspark.sql import functions as F

from rsvpflow.operators.validation import feed_file_report, keep_valid_json
from rsvpflow.sources.feed import feed_table_lines, read_feed


def test_read_feed_files(spark, scratch):
    # Made-up feed text: a valid line, a blank line, a CRLF line, junk, a line ending in two CRs.
    text = '{"a":1}\n\n{"b":2}\r\njunk\n{"c":3}\r\r\n'
    os.makedirs(f"{scratch}/feed", exist_ok=True)
    with open(f"{scratch}/feed/part-0.jsonl", "w", newline="") as fh:
        fh.write(text)
    got = {r.line_no: r.value for r in read_feed(spark, f"{scratch}/feed", streaming=False).collect()}
    assert got == {1: '{"a":1}', 2: "", 3: '{"b":2}', 4: "junk", 5: '{"c":3}\r'}
    kept = sorted(r.line_no for r in keep_valid_json(read_feed(spark, f"{scratch}/feed", streaming=False)).collect())
    assert kept == [1, 3, 5]  # a leftover CR is JSON white space


def test_large_files_are_read_in_parts(spark, scratch):
    # Made-up feed text with blank lines, long lines and a file without a last line break.
    os.makedirs(f"{scratch}/feed")
    texts = {"a": [f"{i}" * (i % 40) for i in range(3000)], "b": ["x"], "c": [], "d": ["", "", "y" * 5000, ""] * 9}
    for name, lines in texts.items():
        with open(f"{scratch}/feed/{name}", "w") as fh:
            fh.write("\n".join(lines) + ("\n" if name == "d" else ""))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = read_feed(spark, f"{scratch}/feed", streaming=False)
        got = sorted((os.path.basename(r.path), r.line_no, r.value) for r in read.collect())
        assert spark.read.text(f"{scratch}/feed").rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(n, i, x) for n, lines in texts.items() for i, x in enumerate(lines, 1)]


def test_feed_table_lines_and_report(spark):
    rows = [
        ("p1", 1, '{"a":1}\r', "2026-03-01 00:00:00"),
        ("p1", 1, '{"a":1}\r', "2026-03-02 00:00:00"),
        ("p1", 2, "[]", "2026-03-01 00:00:00"),
        ("p1", 3, " ", "2026-03-01 00:00:00"),
        ("p1", 4, "<html>", "2026-03-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string, landed_at string").withColumn(
        "landed_at", F.to_timestamp("landed_at")
    )
    lines = {r.line_no: r.value for r in feed_table_lines(df).collect()}
    assert lines[1] == '{"a":1}' and len(lines) == 4
    rep = feed_file_report(df).first()
    assert (rep.lines, rep.valid, rep.blank, rep.invalid, rep.objects) == (4, 2, 1, 1, 1)
    assert str(rep.landed_at).startswith("2026-03-02")


def test_feed_stream_publishes_valid_lines(spark, scratch):
    from rsvpflow.streaming import jobs

    os.makedirs(f"{scratch}/landing", exist_ok=True)
    # Made-up feed files: a keep-alive notice and a gateway error page among messages.
    files = {
        "a.jsonl": '{"rsvp_id":1}\nkeep-alive\n{"rsvp_id":2}\r\n',
        "b.jsonl": "[]\n<html>502</html>\n\n42\n",
    }
    for name, text in files.items():
        with open(f"{scratch}/landing/{name}", "w", newline="") as fh:
            fh.write(text)
    lines = read_feed(spark, f"{scratch}/landing", streaming=True, max_files_per_trigger=1)
    jobs.run_feed_to_topic(
        spark, lines, jobs.parquet_topic_sink(f"{scratch}/topic"), f"{scratch}/cp",
        quarantine_path=f"{scratch}/rejects", metrics_path=f"{scratch}/metrics",
    )
    out = spark.read.parquet(f"{scratch}/topic").collect()
    got = {(os.path.basename(r.path), r.line_no, bytes(r.value).decode()) for r in out}
    assert got == {("a.jsonl", 1, '{"rsvp_id":1}'), ("a.jsonl", 3, '{"rsvp_id":2}'), ("b.jsonl", 1, "[]"), ("b.jsonl", 4, "42")}
    assert all(r.key is None for r in out)
    rejects = {(os.path.basename(r.path), r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert rejects == {("a.jsonl", 2, "invalid_json"), ("b.jsonl", 2, "invalid_json"), ("b.jsonl", 3, "blank")}
    m = spark.read.parquet(f"{scratch}/metrics").agg(F.sum("published"), F.sum("blank"), F.sum("invalid")).first()
    assert tuple(m) == (4, 1, 2)
