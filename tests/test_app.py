"""The application as one program, with folders for its topic and stores.  All feed lines are made up for the test."""

import json
import os
import subprocess
import sys

import pytest

from rsvpflow import app


def _message(group, response):
    return json.dumps({"response": response, "group": {"group_name": group, "group_country": "us"}})


def _args(folder):
    names = {"feed": "feed", "topic-folder": "topic", "documents-folder": "detail", "counts-folder": "counts", "checkpoint": "cp", "quarantine": "bad"}
    return [*(x for k, v in names.items() for x in (f"--{k}", f"{folder}/{v}")), "--trigger", "available_now", "--state-partitions", "2"]


def _land(folder, name, lines):
    os.makedirs(f"{folder}/feed", exist_ok=True)
    with open(f"{folder}/feed/{name}", "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_one_launch_fills_both_stores_and_the_next_goes_on(spark, scratch):
    _land(scratch, "a.jsonl", [_message("A", "yes"), "keep-alive", _message("A", "yes"), "", "42"])
    # Launched from the command line, as a program of its own.
    root = os.path.dirname(os.path.dirname(os.path.abspath(app.__file__)))
    code = "from pyspark.sql import SparkSession as S; S.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate(); from rsvpflow.app import main; main()"
    subprocess.run([sys.executable, "-c", code, *_args(scratch)], check=True, cwd=root, capture_output=True, timeout=300)

    def stores():
        docs, log = (spark.read.parquet(f"{scratch}/{n}").collect() for n in ("detail", "counts"))
        return sorted((r.group_name or "", r.batch_id) for r in docs), {(r.group_name, r.response, r.response_count, r.batch_id) for r in log}

    docs, log = stores()
    assert docs == [("", 0), ("A", 0), ("A", 0)] and log == {("A", "yes", 2, 0), (None, None, 0, 0)}
    _land(scratch, "b.jsonl", [_message("A", "yes"), _message("B", "no")])
    app.run(spark, app.arguments(_args(scratch)))
    docs, more = stores()
    assert docs == [("", 0), ("A", 0), ("A", 0), ("A", 1), ("B", 1)]
    assert more - log == {("A", "yes", 3, 1), ("B", "no", 1, 1)}
    assert {r.line for r in spark.read.parquet(f"{scratch}/bad").collect()} == {"keep-alive", ""}


@pytest.mark.parametrize("broken", ["documents-folder", "topic-folder"])
def test_a_failing_part_ends_the_program(spark, scratch, broken):
    _land(scratch, "a.jsonl", [_message("A", "yes")])
    args = _args(scratch)
    # A file where the folder should be makes this store fail.
    open(f"{scratch}/taken", "w").close()
    args[args.index(f"--{broken}") + 1] = f"{scratch}/taken"
    args[args.index("available_now")] = "1 second"
    with pytest.raises(Exception):
        app.run(spark, app.arguments(args))
    assert not [q for q in spark.streams.active if q.isActive]


def test_settings():
    some = ["--servers", "b:9092", "--checkpoint", "c", "--documents-uri", "mongodb://h", "--sql-url", "jdbc:x"]
    with pytest.raises(SystemExit):
        app.arguments(some)
    a = app.arguments([*some, "--sql-user", "u"])
    assert (a.topic, a.feed, a.trigger) == ("rsvps", None, "20 seconds")
