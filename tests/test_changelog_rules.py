"""Changelog readers on small changelogs built here, including broken ones."""

from rsvpflow.operators import changelog as cl

SCHEMA = (
    "group_name string, group_country string, group_state string, group_city string, "
    "group_lat string, group_lon string, response string, response_count bigint, batch_id bigint"
)


def _log(spark, rows):
    full = [("G", "us", None, "C", "1.5", "2.5") + r for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_current_and_as_of(spark):
    log = _log(spark, [("yes", 2, 0), ("yes", 3, 1), ("yes", 3, 1), ("yes", 7, 4), ("no", 1, 2), (None, 0, 0), (None, 0, 4)])
    cur = {(r.response, r.response_count, r.batch_id) for r in cl.current_totals(log).collect()}
    assert cur == {("yes", 7, 4), ("no", 1, 2), (None, 0, 4)}
    as_of = {(r.response, r.response_count, r.batch_id) for r in cl.totals_as_of(log, 1).collect()}
    assert as_of == {("yes", 3, 1), (None, 0, 0)}
    assert {tuple(r) for r in cl.totals_as_of(log, 99).collect()} == {tuple(r) for r in cl.current_totals(log).collect()}


def test_deltas_and_restart(spark):
    log = _log(spark, [("yes", 2, 0), ("yes", 5, 1), ("yes", 5, 1), ("yes", 1, 2), ("yes", 4, 3)])
    added = {r.batch_id: r.added for r in cl.batch_deltas(log).collect()}
    assert added == {0: 2, 1: 3, 2: 1, 3: 3}


def test_consistency_rules(spark):
    log = _log(
        spark,
        [("yes", 2, 0), ("yes", 2, 0), ("yes", 5, 1), ("yes", 4, 1), ("yes", 3, 2), (None, 1, 0), ("no", -1, 0)],
    )
    issues = {(r.response, r.response_count, r.batch_id, r.issue, r.copies) for r in cl.consistency_check(log).collect()}
    assert issues == {
        ("yes", 2, 0, "repeated_row", 2),
        ("yes", 5, 1, "conflicting_batch", 1),
        ("yes", 4, 1, "conflicting_batch", 1),
        ("yes", 3, 2, "count_fell", 1),
        (None, 1, 0, "null_response_count", 1),
        ("no", -1, 0, "negative_count", 1),
    }
    clean = _log(spark, [("yes", 2, 0), ("yes", 3, 1), (None, 0, 1)])
    assert cl.consistency_check(clean).count() == 0


def test_merge_is_order_free_and_idempotent(spark):
    log = _log(spark, [("yes", 2, 0), ("yes", 3, 1), ("yes", 7, 4), ("no", 1, 2), ("no", 2, 3)])
    b01 = log.where("batch_id <= 1")
    b24 = log.where("batch_id > 1")
    forward = cl.merge_totals(cl.merge_totals(None, b01), b24)
    backward = cl.merge_totals(cl.merge_totals(None, b24), b01)
    twice = cl.merge_totals(forward, b24)
    expect = {tuple(r) for r in cl.current_totals(log).collect()}
    for t in (forward, backward, twice):
        assert {tuple(r) for r in t.select(*cl.RSVP_KEYS, "response_count", "batch_id").collect()} == expect


def test_changelog_from_batches(spark):
    rows = [("G", "yes", 0), ("G", "yes", 0), ("G", "yes", 2), ("G", None, 2), ("H", "no", 1)]
    flat = spark.createDataFrame(
        [(g, None, None, None, None, None, r, b) for g, r, b in rows],
        "group_name string, group_country string, group_state string, group_city string, "
        "group_lat string, group_lon string, response string, batch_id bigint",
    )
    got = {(r.group_name, r.response, r.batch_id, r.response_count) for r in cl.changelog_from_batches(flat).collect()}
    assert got == {("G", "yes", 0, 2), ("G", "yes", 2, 3), ("G", None, 2, 0), ("H", "no", 1, 1)}
