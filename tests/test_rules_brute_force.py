"""Jobs over the dirty sample tables against plain-Python versions of the same rules.

The Python side gets each distinct record with its payload parsed by the
declared schema (so parse semantics are shared) and recomputes every report
with dictionaries and loops.
"""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rsvpflow.functions.jsoncheck import classify_json, classify_payload, undeclared_paths
from rsvpflow.plans import batch
from rsvpflow.schemas import RSVP_SCHEMA
from tests.helpers import rows

UTC = dt.timezone.utc


def loose(v):
    return None if v is None else re.sub(r"^\s+|\s+$", "", v).lower()


def is_int(v):
    return v is not None and re.fullmatch(r"-?[0-9]+", v) is not None


def hour_of(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


@pytest.fixture(scope="module")
def ddir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def msgs(spark, ddir):
    recs = batch.topic_records(spark, ddir)
    parsed = recs.select(
        "partition", "offset", "timestamp", "value", F.from_json(F.col("value").cast("string"), RSVP_SCHEMA).alias("m")
    )
    out = []
    for r in parsed.collect():
        m = r.m.asDict(recursive=True) if r.m is not None else {}
        ts = r.timestamp.replace(tzinfo=UTC) if r.timestamp.tzinfo is None else r.timestamp.astimezone(UTC)
        g = m.get("group") or {}
        mem = m.get("member") or {}
        ev = m.get("event") or {}
        ven = m.get("venue") or {}
        out.append(
            dict(
                partition=r.partition, offset=r.offset, ts=ts, value=None if r.value is None else bytes(r.value),
                rsvp_id=m.get("rsvp_id"), mtime=m.get("mtime"), response=m.get("response"), guests=m.get("guests"),
                group_id=g.get("group_id"), group_name=g.get("group_name"), group_country=g.get("group_country"),
                group_state=g.get("group_state"), group_city=g.get("group_city"), group_lat=g.get("group_lat"),
                group_lon=g.get("group_lon"), group_urlname=g.get("group_urlname"), topics=g.get("group_topics"),
                member_id=mem.get("member_id"), member_name=mem.get("member_name"), photo=mem.get("photo"),
                event_id=ev.get("event_id"), event_name=ev.get("event_name"), time=ev.get("time"), event_url=ev.get("event_url"),
                venue_id=ven.get("venue_id"), venue_name=ven.get("venue_name"), lat=ven.get("lat"), lon=ven.get("lon"),
            )
        )
    return out


def change_key(r):
    m = r["mtime"]
    return ((1, int(m)) if is_int(m) else (0, 0), r["ts"], r["partition"], r["offset"])


def arrival_key(r):
    return (r["ts"], r["partition"], r["offset"])


def spark_rows(df, cols=None):
    return rows(df, cols)


def check(df, expected, cols):
    got = spark_rows(df.select(*cols))
    want = rows(__import__("pandas").DataFrame(expected, columns=cols))
    extra = Counter(got) - Counter(want)
    missing = Counter(want) - Counter(got)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


def test_rsvp_state(spark, ddir, msgs):
    by = defaultdict(list)
    for r in msgs:
        if r["rsvp_id"] is not None:
            by[r["rsvp_id"]].append(r)
    exp = []
    for k, rs in by.items():
        w = max(rs, key=change_key)
        exp.append((k, w["mtime"], w["response"], w["guests"], w["member_id"], w["event_id"], w["group_id"], len(rs)))
    cols = ["rsvp_id", "mtime", "response", "guests", "member_id", "event_id", "group_id", "messages"]
    check(batch.rsvp_state_upsert(spark, ddir), exp, cols)


def test_event_headcount(spark, ddir, msgs):
    latest, gid = {}, defaultdict(list)
    for r in msgs:
        if r["event_id"] is None or r["member_id"] is None:
            continue
        k = (r["event_id"], r["member_id"])
        if k not in latest or change_key(r) > change_key(latest[k]):
            latest[k] = r
        if r["group_id"] is not None:
            gid[r["event_id"]].append(r["group_id"])
    agg = defaultdict(lambda: [0, 0, 0])
    events = set()
    for (e, _), r in latest.items():
        events.add(e)
        a = loose(r["response"])
        if a == "yes":
            agg[e][0] += 1
            g = r["guests"]
            m = re.fullmatch(r"(-?[0-9]{1,18})(\.0+)?", g) if g is not None else None
            agg[e][2] += int(m.group(1)) if m else 0
        elif a == "no":
            agg[e][1] += 1
    exp = [(e, min(gid[e]) if gid[e] else None, agg[e][0], agg[e][1], agg[e][2], agg[e][0] + agg[e][2]) for e in events]
    check(batch.event_headcount(spark, ddir), exp, ["event_id", "group_id", "yes_members", "no_members", "guests", "headcount"])


def test_answer_changes(spark, ddir, msgs):
    by = defaultdict(list)
    for r in msgs:
        if r["rsvp_id"] is not None:
            by[r["rsvp_id"]].append(r)
    exp = []
    for k, rs in by.items():
        rs.sort(key=change_key)
        ans = [loose(r["response"]) for r in rs]
        ch = sum(1 for a, b in zip(ans, ans[1:]) if a != b)
        if ch >= 1:
            exp.append((k, ans[0], ans[-1], ch, len(rs)))
    check(batch.answer_changes(spark, ddir), exp, ["rsvp_id", "first_answer", "last_answer", "changes", "messages"])


def test_group_answer_reports(spark, ddir, msgs):
    c = Counter()
    for r in msgs:
        c[(r["group_id"], r["response"])] += r["response"] is not None
    check(batch.response_counts_per_group_id(spark, ddir), [(g, a, n) for (g, a), n in c.items()], ["group_id", "response", "response_count"])

    mix = defaultdict(Counter)
    for r in msgs:
        if r["group_id"] is None:
            continue
        a = loose(r["response"])
        m = mix[r["group_id"]]
        m["messages"] += 1
        if r["response"] is None:
            m["missing"] += 1
        elif a in ("yes", "no", "waitlist"):
            m[a] += 1
        else:
            m["other"] += 1
    exp = []
    for g, m in mix.items():
        answered = m["messages"] - m["missing"]
        exp.append((g, m["messages"], m["yes"], m["no"], m["waitlist"], m["other"], m["missing"], m["yes"] / answered if answered else None))
    check(batch.response_mix_per_group(spark, ddir), exp, ["group_id", "messages", "yes", "no", "waitlist", "other", "missing", "yes_share"])

    members, yes_members, count = defaultdict(set), defaultdict(set), Counter()
    for r in msgs:
        if r["group_id"] is None or r["member_id"] is None:
            continue
        members[r["group_id"]].add(r["member_id"])
        count[r["group_id"]] += 1
        if loose(r["response"]) == "yes":
            yes_members[r["group_id"]].add(r["member_id"])
    exp = [(g, len(s), len(yes_members[g]), count[g]) for g, s in members.items()]
    check(batch.distinct_members_per_group(spark, ddir), exp, ["group_id", "members", "yes_members", "messages"])


def test_country_reports(spark, ddir, msgs):
    daily = defaultdict(lambda: [0, 0])
    for r in msgs:
        if r["group_country"] is None or r["response"] is None:
            continue
        k = (loose(r["group_country"]), r["ts"].date())
        daily[k][0] += 1
        daily[k][1] += loose(r["response"]) == "yes"
    exp = [(c, d, a, y, y / a) for (c, d), (a, y) in daily.items()]
    check(batch.yes_rate_per_country(spark, ddir), exp, ["country", "day", "answers", "yes_answers", "yes_rate"])

    yes = Counter()
    for r in msgs:
        if r["group_id"] is not None and r["group_country"] is not None and loose(r["response"]) == "yes":
            yes[(loose(r["group_country"]), r["group_id"])] += 1
    per = defaultdict(list)
    for (c, g), n in yes.items():
        per[c].append((-n, g))
    exp = [(c, i + 1, g, -n) for c, lst in per.items() for i, (n, g) in enumerate(sorted(lst)[:10])]
    check(batch.top_groups_per_country(spark, ddir), exp, ["country", "rank", "group_id", "yes_answers"])


def test_topic_reports(spark, ddir, msgs):
    names, mcount, ycount, groups = defaultdict(list), Counter(), Counter(), defaultdict(set)
    flat = []
    for r in msgs:
        ts = r["topics"]
        if ts is None:
            continue
        for pos, t in enumerate(ts):
            flat.append((r["partition"], r["offset"], pos, r["group_id"], r["response"], t and t["urlkey"], t and t["topic_name"]))
            if t is not None and t["urlkey"] is not None and t["topic_name"] is not None:
                names[t["urlkey"]].append(t["topic_name"])
        keys = {t["urlkey"] for t in ts if t is not None and t["urlkey"] is not None}
        for k in keys:
            mcount[k] += 1
            ycount[k] += loose(r["response"]) == "yes"
            if r["group_id"] is not None:
                groups[k].add(r["group_id"])
    exp = [(k, min(names[k]) if names[k] else None, mcount[k], ycount[k], len(groups[k])) for k in mcount]
    check(batch.topic_popularity(spark, ddir), exp, ["urlkey", "topic_name", "messages", "yes_messages", "groups"])
    check(batch.flatten_topics(spark, ddir), flat, ["partition", "offset", "position", "group_id", "response", "urlkey", "topic_name"])

    sets = defaultdict(set)
    for r in msgs:
        if r["group_id"] is not None and r["topics"]:
            sets[r["group_id"]].update(t["urlkey"] for t in r["topics"] if t is not None and t["urlkey"] is not None)
    pairs = Counter()
    for s in sets.values():
        s = sorted(s)
        for i, a in enumerate(s):
            for b in s[i + 1 :]:
                pairs[(a, b)] += 1
    check(batch.topic_cooccurrence(spark, ddir), [(a, b, n) for (a, b), n in pairs.items()], ["urlkey_a", "urlkey_b", "groups"])


GK = ["group_name", "group_country", "group_state", "group_city", "group_lat", "group_lon"]


def test_key_reports(spark, ddir, msgs):
    ids, n = defaultdict(set), Counter()
    keys, names, m2 = defaultdict(set), defaultdict(set), Counter()
    for r in msgs:
        if r["group_id"] is None:
            continue
        k = tuple(r[c] for c in GK)
        ids[k].add(r["group_id"])
        n[k] += 1
        keys[r["group_id"]].add(k)
        m2[r["group_id"]] += 1
        if r["group_name"] is not None:
            names[r["group_id"]].add(r["group_name"])
    exp = [(*k, tuple(sorted(v)), n[k]) for k, v in ids.items() if len(v) >= 2]
    check(batch.group_ids_per_count_key(spark, ddir), exp, GK + ["group_ids", "messages"])
    exp = [(g, len(v), tuple(sorted(names[g])), m2[g]) for g, v in keys.items() if len(v) >= 2]
    check(batch.count_keys_per_group_id(spark, ddir), exp, ["group_id", "keys", "names", "messages"])

    roll = Counter()
    for r in msgs:
        if r["response"] is None:
            continue
        a = loose(r["response"])
        c, s, ci = r["group_country"], r["group_state"], r["group_city"]
        roll[("city", c, s, ci, a)] += 1
        roll[("state", c, s, None, a)] += 1
        roll[("country", c, None, None, a)] += 1
        roll[("all", None, None, None, a)] += 1
    check(batch.response_rollup_by_place(spark, ddir), [(*k, v) for k, v in roll.items()],
          ["level", "group_country", "group_state", "group_city", "answer", "messages"])

    per_day = defaultdict(Counter)
    for r in msgs:
        per_day[tuple(r[c] for c in GK + ["response"])][r["ts"].date()] += r["response"] is not None
    exp = []
    for k, days in per_day.items():
        run = 0
        for d in sorted(days):
            run += days[d]
            exp.append((*k, d, run))
    check(batch.daily_count_snapshots(spark, ddir), exp, GK + ["response", "day", "response_count"])


def test_venue_grid(spark, ddir, msgs):
    from decimal import Decimal, InvalidOperation

    cells = defaultdict(lambda: [0, 0, set()])
    for r in msgs:
        try:
            if r["lat"] is None or r["lon"] is None:
                continue
            if not re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?", r["lat"]) or not re.fullmatch(
                r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?", r["lon"]
            ):
                continue
            lat, lon = Decimal(r["lat"]), Decimal(r["lon"])
        except InvalidOperation:
            continue
        if not (-90 <= lat <= 90 and -180 <= lon <= 180):
            continue
        k = (float(math.floor(lat * 10) / Decimal(10)), float(math.floor(lon * 10) / Decimal(10)))
        cells[k][0] += 1
        cells[k][1] += loose(r["response"]) == "yes"
        if r["venue_id"] is not None:
            cells[k][2].add(r["venue_id"])
    exp = [(a, b, m, y, len(v)) for (a, b), (m, y, v) in cells.items()]
    check(batch.venue_grid_counts(spark, ddir), exp, ["lat_cell", "lon_cell", "messages", "yes_messages", "venues"])


def test_time_reports(spark, ddir, msgs):
    hours = [hour_of(r["ts"]) for r in msgs]
    first, last = min(hours), max(hours)
    H = int((last - first).total_seconds() // 3600) + 1
    per = defaultdict(Counter)
    for r in msgs:
        if r["group_id"] is not None:
            per[r["group_id"]][hour_of(r["ts"])] += 1
    exp = []
    for g, hc in per.items():
        mean = sum(hc.values()) / H
        sd = math.sqrt(max(sum(v * v for v in hc.values()) / H - mean * mean, 0))
        for h, v in hc.items():
            if v >= 5 and v > mean + 3 * sd:
                exp.append((g, h.replace(tzinfo=None), v, mean, sd))
    check(batch.rsvp_rate_anomalies(spark, ddir), exp, ["group_id", "hour", "messages", "mean", "stddev"])

    def week(ts):
        d = ts.date()
        return d - dt.timedelta(days=d.weekday())

    seen = defaultdict(set)
    for r in msgs:
        if r["member_id"] is not None:
            seen[r["member_id"]].add(week(r["ts"]))
    ret = Counter()
    for weeks in seen.values():
        c = min(weeks)
        for w in weeks:
            ret[(c, (w - c).days // 7)] += 1
    check(batch.member_retention_weekly(spark, ddir), [(c, o, n) for (c, o), n in ret.items()], ["cohort_week", "week_offset", "members"])

    by = defaultdict(list)
    for r in msgs:
        if r["member_id"] is not None and is_int(r["mtime"]) and -(2**63) <= int(r["mtime"]) < 2**63:
            by[r["member_id"]].append(r)
    exp = []
    for m, rs in by.items():
        rs.sort(key=lambda r: int(r["mtime"]))
        sess = [[rs[0]]]
        for a, b in zip(rs, rs[1:]):
            if int(b["mtime"]) - int(a["mtime"]) > 1_800_000:
                sess.append([])
            sess[-1].append(b)
        for s in sess:
            t0, t1 = int(s[0]["mtime"]), int(s[-1]["mtime"])
            exp.append((m, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t0), dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t1), len(s),
                        len({x["event_id"] for x in s} - {None}), len({x["group_id"] for x in s} - {None})))
    check(batch.member_activity_sessions(spark, ddir), exp, ["member_id", "session_start", "session_end", "messages", "events", "groups"])


def test_group_history(spark, ddir, msgs):
    attrs = ["group_name", "group_country", "group_state", "group_city", "group_lat", "group_lon", "group_urlname"]
    by = defaultdict(list)
    for r in msgs:
        if r["group_id"] is not None:
            by[r["group_id"]].append(r)
    exp = []
    for g, rs in by.items():
        rs.sort(key=arrival_key)
        runs = []
        for r in rs:
            a = tuple(r[c] for c in attrs)
            if not runs or runs[-1][0] != a:
                runs.append([a, r["ts"], 0])
            runs[-1][2] += 1
        for i, (a, start, n) in enumerate(runs):
            end = runs[i + 1][1].replace(tzinfo=None) if i + 1 < len(runs) else None
            exp.append((g, i + 1, *a, start.replace(tzinfo=None), end, n))
    check(batch.group_history_scd2(spark, ddir), exp, ["group_id", "version", *attrs, "valid_from", "valid_to", "messages"])


def test_event_and_member_tables(spark, ddir, msgs):
    by = defaultdict(list)
    for r in msgs:
        if r["event_id"] is not None:
            by[r["event_id"]].append(r)
    exp = []
    for e, rs in by.items():
        w = max(rs, key=arrival_key)
        exp.append((e, w["event_name"], w["time"], w["event_url"], w["group_id"], w["venue_id"], w["venue_name"], w["lat"], w["lon"],
                    min(r["ts"] for r in rs).replace(tzinfo=None), max(r["ts"] for r in rs).replace(tzinfo=None), len(rs)))
    check(batch.event_dimension_upsert(spark, ddir), exp,
          ["event_id", "event_name", "time", "event_url", "group_id", "venue_id", "venue_name", "lat", "lon", "first_seen", "last_seen", "messages"])

    by = defaultdict(list)
    for r in msgs:
        if r["member_id"] is not None:
            by[r["member_id"]].append(r)
    exp = []
    for m, rs in by.items():
        w = max(rs, key=arrival_key)
        answered = sum(r["response"] is not None for r in rs)
        yes = sum(loose(r["response"]) == "yes" for r in rs)
        exp.append((m, w["member_name"], w["photo"], min(r["ts"] for r in rs).replace(tzinfo=None), max(r["ts"] for r in rs).replace(tzinfo=None),
                    len(rs), len({r["group_id"] for r in rs} - {None}), len({r["event_id"] for r in rs} - {None}), yes / answered if answered else None))
    check(batch.member_profile(spark, ddir), exp,
          ["member_id", "member_name", "photo", "first_seen", "last_seen", "messages", "groups", "events", "yes_share"])


def _outcome(r):
    v = r["value"]
    if v is None:
        return "null_value"
    try:
        text = v.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding"
    k = classify_payload(text)
    return "ok" if k == "object" else k


def test_validation_reports(spark, ddir, msgs):
    exp = []
    for r in msgs:
        o = _outcome(r)
        if o != "ok":
            exp.append((r["partition"], r["offset"], r["ts"].replace(tzinfo=None), o))
    check(batch.payload_quarantine(spark, ddir), exp, ["partition", "offset", "timestamp", "reason"])

    daily = defaultdict(Counter)
    for r in msgs:
        daily[r["ts"].date()][_outcome(r)] += 1
    exp = [(d, o, n, n / sum(c.values())) for d, c in daily.items() for o, n in c.items()]
    check(batch.payload_validation_report(spark, ddir), exp, ["day", "outcome", "records", "share"])

    hourly = defaultdict(lambda: [0, 0, 0, 0])
    windows = Counter()
    for r in msgs:
        h = hour_of(r["ts"]).replace(tzinfo=None)
        hourly[h][0] += 1
        if _outcome(r) == "ok":
            hourly[h][1] += 1
            a = loose(r["response"])
            hourly[h][2] += a == "yes"
            hourly[h][3] += a == "no"
            windows[(h, a)] += 1
    check(batch.hourly_rsvp_volume(spark, ddir), [(h, *v) for h, v in hourly.items()], ["hour", "records", "parsed", "yes", "no"])
    check(batch.windowed_response_counts(spark, ddir), [(h, h + dt.timedelta(hours=1), a, n) for (h, a), n in windows.items()],
          ["window_start", "window_end", "answer", "messages"])

    drift = defaultdict(list)
    for r in msgs:
        if r["value"] is None:
            continue
        try:
            text = r["value"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        for p in undeclared_paths(text) or []:
            drift[p].append(r["ts"].replace(tzinfo=None))
    check(batch.schema_drift_keys(spark, ddir), [(p, len(t), min(t), max(t)) for p, t in drift.items()],
          ["field_path", "records", "first_seen", "last_seen"])


def test_redeliveries_and_latency(spark, ddir, msgs):
    by = defaultdict(list)
    for r in msgs:
        if r["value"]:
            by[r["value"]].append(r)
    exp = [(v, rs[0]["rsvp_id"], len(rs), len({r["partition"] for r in rs}), min(r["ts"] for r in rs).replace(tzinfo=None),
            max(r["ts"] for r in rs).replace(tzinfo=None)) for v, rs in by.items() if len(rs) >= 2]
    check(batch.redelivery_report(spark, ddir), exp, ["value", "rsvp_id", "deliveries", "partitions", "first_time", "last_time"])

    per = defaultdict(list)
    for r in msgs:
        if is_int(r["mtime"]):
            ms = int(r["ts"].timestamp()) * 1000 + r["ts"].microsecond // 1000
            per[r["ts"].date()].append(ms - int(r["mtime"]))
    exp = []
    for d, v in per.items():
        s = sorted(v)
        n = len(s)
        exp.append((d, n, s[math.ceil(0.5 * n) - 1], s[math.ceil(0.99 * n) - 1], s[-1], sum(x > 3_600_000 for x in s)))
    check(batch.rsvp_latency_stats(spark, ddir), exp, ["day", "records", "p50_ms", "p99_ms", "max_ms", "over_1h"])


def test_feed_reports(spark, ddir):
    raw = spark.read.parquet(f"{ddir}/feed_lines.parquet").collect()
    lines, landed = {}, defaultdict(list)
    for r in raw:
        lines[(r.path, r.line_no)] = re.sub("\r\\Z", "", r.line)
        landed[r.path].append(r.landed_at)
    per = defaultdict(Counter)
    for (p, _), text in lines.items():
        k = classify_json(text)
        c = per[p]
        c["lines"] += 1
        c["valid"] += k in ("object", "value")
        c["blank"] += k == "blank"
        c["invalid"] += k == "invalid_json"
        c["objects"] += k == "object"
    exp = [(p, max(landed[p]), c["lines"], c["valid"], c["blank"], c["invalid"], c["objects"]) for p, c in per.items()]
    check(batch.feed_file_report(spark, ddir), exp, ["path", "landed_at", "lines", "valid", "blank", "invalid", "objects"])
    rej = [(p, n, t, "blank" if classify_json(t) == "blank" else "invalid_json") for (p, n), t in lines.items()
           if classify_json(t) in ("blank", "invalid_json")]
    check(batch.feed_line_rejects(spark, ddir), rej, ["path", "line_no", "line", "reason"])


def test_added_group_and_member_reports(spark, ddir, msgs):
    import statistics

    ev = defaultdict(lambda: [0, None])
    for r in msgs:
        if r["group_id"] is None or r["event_id"] is None:
            continue
        e = ev[(r["group_id"], r["event_id"])]
        e[0] += 1
        if is_int(r["time"]) and -(2**63) <= int(r["time"]) < 2**63:
            t = int(r["time"])
            e[1] = t if e[1] is None else min(e[1], t)
    per = defaultdict(list)
    for (g, e), (n, t) in ev.items():
        per[g].append((n, t))
    epoch = dt.datetime(1970, 1, 1)
    exp = []
    for g, items in per.items():
        ts = sorted(t for _, t in items if t is not None)
        gaps = [(b - a) / 3_600_000 for a, b in zip(ts, ts[1:])]
        exp.append((g, len(items), sum(n for n, _ in items) / len(items),
                    epoch + dt.timedelta(milliseconds=ts[0]) if ts else None,
                    epoch + dt.timedelta(milliseconds=ts[-1]) if ts else None,
                    statistics.median(gaps) if gaps else None))
    check(batch.group_event_cadence(spark, ddir), exp,
          ["group_id", "events", "answers_per_event", "first_event_time", "last_event_time", "median_gap_hours"])

    by = defaultdict(list)
    for r in msgs:
        if r["rsvp_id"] is not None and r["member_id"] is not None:
            by[(r["rsvp_id"], r["member_id"])].append(r)
    agg = defaultdict(lambda: [0, 0])
    for (_, m), rs in by.items():
        rs.sort(key=change_key)
        ans = [loose(r["response"]) for r in rs]
        if "yes" not in ans:
            continue
        first_yes = ans.index("yes")
        agg[m][0] += 1
        agg[m][1] += "no" in ans[first_yes + 1 :]
    exp = [(m, y, w, w / y) for m, (y, w) in agg.items()]
    check(batch.member_no_show_risk(spark, ddir), exp, ["member_id", "yes_rsvps", "withdrawn", "withdraw_share"])


KEYS7 = GK + ["response"]


def test_changelog_rules_and_as_of(spark, ddir):
    raw = [r.asDict() for r in spark.read.parquet(f"{ddir}/count_changelog.parquet").collect()]
    copies = Counter(tuple(r[c] for c in KEYS7 + ["response_count", "batch_id"]) for r in raw)
    by_key_batch = defaultdict(set)
    by_key = defaultdict(list)
    for row in copies:
        k, cnt, b = row[:7], row[7], row[8]
        by_key_batch[(k, b)].add(cnt)
        by_key[k].append((b, cnt))
    exp = []
    for row, n in copies.items():
        k, cnt, b = row[:7], row[7], row[8]
        if n > 1:
            exp.append((*row, "repeated_row", n))
        if len(by_key_batch[(k, b)]) > 1:
            exp.append((*row, "conflicting_batch", n))
        if any(b2 < b and c2 > cnt for b2, c2 in by_key[k]):
            exp.append((*row, "count_fell", n))
        if k[6] is None and cnt != 0:
            exp.append((*row, "null_response_count", n))
        if cnt < 0:
            exp.append((*row, "negative_count", n))
    check(batch.changelog_consistency_check(spark, ddir), exp, KEYS7 + ["response_count", "batch_id", "issue", "copies"])

    ids = [r["batch_id"] for r in raw]
    as_of = (min(ids) + max(ids)) // 2
    latest = {}
    for k, items in by_key.items():
        eligible = [(b, c) for b, c in items if b <= as_of]
        if eligible:
            b, c = max(eligible)
            latest[k] = (c, b)
    exp = [(*k, c, b) for k, (c, b) in latest.items()]
    check(batch.changelog_totals_as_of_batch(spark, ddir), exp, KEYS7 + ["response_count", "batch_id"])
