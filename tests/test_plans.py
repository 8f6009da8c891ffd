"""Physical plan shape of the core path."""

import re

from rsvpflow.operators.counts import count_responses
from rsvpflow.operators.envelope import flat_rsvps
from rsvpflow.plans import batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_detail_transform_is_one_stage(spark, sf001):
    records = spark.read.parquet(f"{sf001}/rsvp_records.parquet")
    plan = _plan(flat_rsvps(records))
    assert "Exchange" not in plan
    assert not re.search(r"ArrowEvalPython|BatchEvalPython", plan)
    assert plan.count("from_json") == 1


def test_count_is_partial_then_final(spark, sf001):
    records = spark.read.parquet(f"{sf001}/rsvp_records.parquet")
    plan = _plan(count_responses(flat_rsvps(records)))
    assert "partial_count" in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert not re.search(r"ArrowEvalPython|BatchEvalPython", plan)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(batch.count_responses(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,rsvps)]" in scan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "timestampType" not in read_schema and "key:" not in read_schema


def test_changelog_reader_scans_once(spark, sf001):
    plan = _plan(batch.reconcile_detail_with_changelog(spark, sf001))
    assert plan.count("FileScan parquet") == 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_cross_products_anywhere(spark, sf001):
    for job in (batch.topic_cooccurrence, batch.rsvp_rate_anomalies, batch.payload_validation_report, batch.event_headcount):
        plan = _plan(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__
