"""Tables derived from the topic over the dirty sample, against plain-Python versions of the same rules."""

import datetime as dt
import math
import re
from collections import defaultdict

from pyspark.sql import functions as F

from rsvpflow.operators import facts
from rsvpflow.plans import batch
from tests.test_rules_brute_force import UTC, arrival_key, change_key, check, ddir, is_int, loose, msgs  # the fixtures too

DAY_MS = 86_400_000


def latest_answers(msgs):
    """Per event and member, the latest message."""
    latest = {}
    for r in msgs:
        if r["event_id"] is not None and r["member_id"] is not None:
            k = r["event_id"], r["member_id"]
            if k not in latest or change_key(r) > change_key(latest[k]):
                latest[k] = r
    return latest


def event_times(msgs):
    told = {}
    for r in sorted(msgs, key=arrival_key):
        if r["event_id"] is not None:
            told[r["event_id"]] = r["time"]
    return {e: int(t) for e, t in told.items() if is_int(t)}


def test_event_clashes(spark, ddir, msgs):
    start, members = event_times(msgs), defaultdict(set)
    for (e, m), r in latest_answers(msgs).items():
        if loose(r["response"]) == "yes" and e in start:
            members[m].add(e)
    both = defaultdict(int)
    for events in members.values():
        for a in events:
            for b in events:
                if a < b and abs(start[a] - start[b]) < 3 * 3_600_000:
                    both[a, b] += 1
    want = [(a, b, abs(start[a] - start[b]) / 60_000, n) for (a, b), n in both.items()]
    assert want
    check(batch.event_clashes(spark, ddir), want, ["event_a", "event_b", "gap_minutes", "members"])


def whole(v):
    m = re.fullmatch(r"(-?[0-9]+)(\.0*)?", v) if v is not None else None
    return int(m[1]) if m and -(2**63) <= int(m[1]) < 2**63 else None


def moment(v):
    ms = whole(v)
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms) if ms is not None and 0 <= ms <= facts.LAST_MS else None


def number(v):
    try:
        return float(v) if v is not None and math.isfinite(float(v)) else None
    except ValueError:
        return None


def test_answer_fact_table(spark, ddir, msgs, scratch):
    table, bad = {}, set()
    for r in sorted(msgs, key=arrival_key):
        key, member = (whole(r["rsvp_id"]), moment(r["mtime"])), whole(r["member_id"])
        if None in (*key, member, r["event_id"]):
            bad.add((r["partition"], r["offset"]))
        else:
            table.setdefault(key, (*key, key[1].date(), member, r["event_id"], whole(r["group_id"]), loose(r["response"]), whole(r["guests"]),
                                   moment(r["time"]), whole(r["venue_id"]), number(r["lat"]), number(r["lon"])))
    facts.write_answer_facts(batch.topic_records(spark, ddir), scratch)
    got = {(r.rsvp_id, r.answered_at): tuple(r) for r in facts.read_answer_facts(spark, scratch).collect()}
    assert got == table and bad
    assert {(r.partition, r.offset) for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == bad
    read = facts.read_answer_facts(spark, scratch).where("day = '2026-03-05'")
    assert "PartitionFilters: [isnotnull(day" in read._jdf.queryExecution().toString()


def test_event_fill_forecast(spark, ddir, msgs):
    last = max(r["ts"] for r in msgs)
    as_of = last - dt.timedelta(days=10)
    past = [r for r in msgs if r["ts"] <= as_of]
    times = {e: t for e, t in event_times(past).items() if t > as_of.timestamp() * 1000}

    def heads(rows):
        count, groups = defaultdict(int), defaultdict(set)
        for (e, _), r in latest_answers(rows).items():
            if loose(r["response"]) == "yes":
                count[e] += 1 + (whole(r["guests"]) or 0)
        for r in rows:
            if None not in (r["event_id"], r["member_id"], r["group_id"]):
                groups[r["event_id"]].add(r["group_id"])
        return count, groups

    (now, groups), (final, _) = heads(past), heads(msgs)
    found = batch.event_fill_forecast(spark, ddir)
    check(found, [(e, min(groups[e], default=None), now[e]) for e in times], ["event_id", "group_id", "headcount_now"])
    rows = [r for r in found.collect() if times[r.event_id] <= last.timestamp() * 1000]
    wrong = [sum(abs(final[r.event_id] - x) for r, x in ((r, r[c]) for r in rows)) for c in ("expected_headcount", "headcount_now")]
    assert len(rows) >= 50 and wrong[0] <= 0.8 * wrong[1] and min(r.expected_headcount for r in rows) >= 0
    assert batch.forecast.event_fill_forecast(batch.topic_records(spark, ddir).limit(0)).count() == 0


def test_answer_training_table(spark, ddir, msgs):
    first = {}
    for r in sorted(msgs, key=arrival_key):
        if r["rsvp_id"] is not None and r["mtime"] is not None:
            first.setdefault((r["rsvp_id"], r["mtime"]), r)
    answers = [r for r in first.values() if loose(r["response"]) in ("yes", "no")]
    found = {(r.rsvp_id, r.mtime): r for r in batch.answer_training_table(spark, ddir).collect()}
    assert len(found) == len(answers)
    for name in ("member", "group", "event"):
        by = defaultdict(list)
        for r in answers:
            by[r[f"{name}_id"]].append((r["ts"], loose(r["response"]) == "yes"))
        for r in answers:
            got, key = found[r["rsvp_id"], r["mtime"]], r[f"{name}_id"]
            before = [yes for ts, yes in by[key] if ts < r["ts"]] if key is not None else []
            assert (got[f"{name}_id"], got[f"{name}_answers"], got[f"{name}_yes"]) == (key, len(before), sum(before))
    for r in answers:
        got = found[r["rsvp_id"], r["mtime"]]
        assert got.said_yes == (loose(r["response"]) == "yes")
        if is_int(r["time"]):
            assert abs(got.hours_ahead - (int(r["time"]) / 1000 - r["ts"].timestamp()) / 3600) < 1e-6
        else:
            assert got.hours_ahead is None


def test_pseudonymised_export(spark, ddir):
    # Both keys are made up for the test.
    documents = spark.read.parquet(f"{ddir}/detail_documents.parquet")
    one, again, other = (batch.pseudonymised_detail_export(spark, ddir, key) for key in (b"k1", b"k1", b"k2"))
    assert one.columns == ["member_token", *(c for c in documents.columns if c not in ("member_id", "member_name"))]
    plan = batch.privacy.pseudonymised(documents, b"very-secret")._jdf.queryExecution().toString()
    assert "very-secret" not in plan
    rest = one.columns[1:]
    assert sorted(map(repr, one.select(rest).collect())) == sorted(map(repr, documents.select(rest).collect()))
    pairs = {(r.member_id, r.member_token) for r in documents.select("member_id").join(
        batch.privacy.pseudonymised(documents.select("member_id", F.col("member_id").alias("event_id")), b"k1"), F.expr("member_id <=> event_id")).distinct().collect()}
    assert len({i for i, _ in pairs}) == len({t for _, t in pairs}) == len(pairs) and (None, None) in pairs
    tokens = [{r.member_token for r in t.collect() if r.member_token} for t in (one, again, other)]
    assert tokens[0] == tokens[1] and not tokens[0] & tokens[2]


def test_silent_members_are_erased(spark, ddir, msgs):
    records = spark.read.parquet(f"{ddir}/rsvp_records.parquet")
    documents = spark.read.parquet(f"{ddir}/detail_documents.parquet")
    since = max(r["ts"] for r in msgs) - dt.timedelta(days=14)
    active = {r["member_id"] for r in msgs if r["ts"] >= since and r["member_id"] is not None}
    want = []
    for r in documents.collect():
        kept = r.member_id in active
        want.append(repr(tuple(None if c in ("member_id", "member_name") and not kept else r[c] for c in documents.columns)))
    after = batch.silent_member_erasure(spark, ddir)
    assert after.columns == documents.columns and sorted(repr(tuple(r)) for r in after.collect()) == sorted(want)
    twice = batch.privacy.erase_silent_members(after, records)
    assert sorted(repr(tuple(r)) for r in twice.collect()) == sorted(want)
    assert batch.privacy.erase_silent_members(documents, records.limit(0)).count() == documents.count()
