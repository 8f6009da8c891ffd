"""Approximate, graph and model jobs checked against brute force on the sf0.01 tables."""

import math
from collections import defaultdict

import numpy as np
import pytest

from rsvpflow.functions.jsoncheck import classify_json
from rsvpflow.plans import batch


@pytest.fixture(scope="module")
def messages(spark, sf001):
    """Parsed fields of every distinct record, collected once for the brute-force side."""
    from rsvpflow.operators.envelope import message_fields

    recs = batch.topic_records(spark, sf001)
    m = message_fields(
        recs,
        ["group.group_id", "member.member_id", "response", "group.group_topics", "mtime", "event.time", "group.group_country"],
        keep=("partition", "offset", "timestamp"),
    )
    return [r.asDict(recursive=True) for r in m.collect()]


def _yes(r):
    return r["response"] is not None and r["response"].strip().lower() == "yes"


def _member_sets(messages):
    sets = defaultdict(set)
    for r in messages:
        if r["group_id"] is not None and r["member_id"] is not None and _yes(r):
            sets[r["group_id"]].add(r["member_id"])
    return sets


def test_approx_distinct_members(spark, sf001, messages):
    exact = defaultdict(set)
    for r in messages:
        if r["group_id"] is not None and r["member_id"] is not None:
            exact[r["group_id"]].add(r["member_id"])
    got = {r.group_id: r.members_estimate for r in batch.approx_distinct_members_per_group(spark, sf001).collect()}
    assert set(got) == set(exact)
    for g, s in exact.items():
        n = len(s)
        assert abs(got[g] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_top_topics(spark, sf001, messages):
    counts = defaultdict(int)
    for r in messages:
        keys = {t["urlkey"] for t in (r["group_topics"] or []) if t is not None and t["urlkey"] is not None}
        for k in keys:
            counts[k] += 1
    total = sum(counts.values())
    got = {r.urlkey: r.share_estimate for r in batch.approx_top_topics(spark, sf001).collect()}
    for k, c in counts.items():
        share = c / total
        if share >= 0.011:
            assert k in got
        if share < 0.009:
            assert k not in got
        if k in got:
            assert abs(got[k] - share) <= 0.1 * share


def test_lead_time_quantile_ranks(spark, sf001, messages):
    leads = defaultdict(list)
    for r in messages:
        m, t, c = r["mtime"], r["time"], r["group_country"]
        if c is None or m is None or t is None:
            continue
        try:
            if not (m.lstrip("-").isdigit() and t.lstrip("-").isdigit()):
                continue
        except AttributeError:
            continue
        leads[c.strip().lower()].append((int(t) - int(m)) / 3_600_000)
    got = {r.country: r for r in batch.rsvp_lead_time_quantiles(spark, sf001).collect()}
    assert set(got) == set(leads)
    for c, vals in leads.items():
        s = np.sort(np.array(vals))
        n = len(s)
        assert got[c].messages == n
        for q, est in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            want = math.ceil(q * n)
            lo = np.searchsorted(s, est, side="left") + 1
            hi = np.searchsorted(s, est, side="right")
            assert lo <= hi, "estimate is one of the values"
            assert min(abs(r - want) for r in range(lo, hi + 1)) <= 0.01 * n + 1


def test_minhash_pairs(spark, sf001, messages):
    sets = {g: s for g, s in _member_sets(messages).items() if len(s) >= 5}
    got = {(r.group_a, r.group_b): r.similarity_estimate for r in batch.group_similarity_minhash(spark, sf001).collect()}
    gs = sorted(sets)
    for i, a in enumerate(gs):
        for b in gs[i + 1 :]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.5:
                assert (a, b) in got
            if j < 0.3:
                assert (a, b) not in got
            if (a, b) in got:
                assert abs(got[(a, b)] - j) <= 0.1


def test_components(spark, sf001, messages):
    sets = _member_sets(messages)
    parent = {g: g for g in sets}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_member = defaultdict(list)
    for g, s in sets.items():
        for m in s:
            by_member[m].append(g)
    for gs in by_member.values():
        for g in gs[1:]:
            ra, rb = find(gs[0]), find(g)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for g in sets:
        comps[find(g)].append(g)
    want = {g: (min(c), len(c)) for c in comps.values() for g in c}
    got = {r.group_id: (r.component, r.size) for r in batch.group_overlap_components(spark, sf001).collect()}
    assert got == want


def test_pagerank(spark, sf001, messages):
    sets = _member_sets(messages)
    gs = sorted(sets)
    n = len(gs)
    w = np.array([[0 if a == b else len(sets[a] & sets[b]) for b in gs] for a in gs], dtype=float)
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
            else:
                flow += r[i] / n
        r = 0.15 / n + 0.85 * flow
    got = {x.group_id: x.rank for x in batch.group_rank_shared_members(spark, sf001).collect()}
    assert abs(sum(got.values()) - 1) < 1e-6
    for i, g in enumerate(gs):
        assert abs(got[g] - r[i]) <= 1e-6 * r[i] + 1e-12


def test_recommendations_beat_popularity(spark, sf001):
    from rsvpflow.operators import learning

    recs_in = batch.topic_records(spark, sf001)
    att = learning.attendance(recs_in)
    train, held = learning.holdout_split(att)
    groups = att.groupBy("event_id").agg(__import__("pyspark.sql.functions", fromlist=["min"]).min("group_id").alias("group_id"))
    members = held.select("member_id")
    ours = learning.recommend_events(train, members, groups)
    base = learning.popularity_baseline(train, members, groups)
    assert ours.groupBy("member_id").count().where("count > 10").count() == 0
    assert ours.join(train, ["member_id", "event_id"], "left_semi").count() == 0
    r_ours, r_base = learning.recall_at(ours, held), learning.recall_at(base, held)
    assert r_ours >= 1.25 * r_base, (r_ours, r_base)


def test_prediction_quality(spark, sf001):
    from pyspark.sql import functions as F

    from rsvpflow.functions.text import answer
    from rsvpflow.operators.envelope import message_fields

    pred = batch.response_prediction(spark, sf001)
    recs = batch.topic_records(spark, sf001)
    labels = message_fields(recs, ["response"], keep=("partition", "offset")).where(answer("response").isin("yes", "no"))
    labels = labels.withColumn("y", (answer("response") == "yes").cast("int"))
    train_share = labels.where(F.col("offset") % 5 != 0).agg(F.avg("y")).first()[0]
    joined = pred.join(labels, ["partition", "offset"]).select("probability_yes", "y").toPandas()
    assert len(joined) == labels.where(F.col("offset") % 5 == 0).count()
    p, y = joined.probability_yes.to_numpy(), joined.y.to_numpy()
    order = np.argsort(p)
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    pos = y == 1
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    eps = 1e-12
    ll = -np.mean(y * np.log(np.clip(p, eps, 1)) + (1 - y) * np.log(np.clip(1 - p, eps, 1)))
    base = -np.mean(y * np.log(train_share) + (1 - y) * np.log(1 - train_share))
    assert auc >= 0.60, auc
    assert ll < base, (ll, base)


def test_validity_rule_on_feed(spark, sf001):
    lines = batch.read_feed(spark, sf001).toPandas()
    want = {(r.path, r.line_no) for r in lines.itertuples() if classify_json(r.value) in ("object", "value")}
    got = {(r.path, r.line_no) for r in batch.keep_valid_json(spark, sf001).collect()}
    assert got == want
