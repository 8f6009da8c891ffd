"""Reports computed from one shared copy of the topic equal the standalone jobs."""

from rsvpflow.plans import batch
from rsvpflow.plans.reports import TOPIC_REPORTS, write_reports


def test_shared_pass_matches_standalone_jobs(spark, odd, scratch):
    names = ["event_headcount", "payload_validation_report", "group_history_scd2", "topic_popularity"]
    paths = write_reports(spark, odd, f"{scratch}/reports", names)
    for name in names:
        shared = spark.read.parquet(paths[name])
        alone = getattr(batch, name)(spark, odd)
        assert shared.exceptAll(alone).count() == 0 and alone.exceptAll(shared).count() == 0, name


def test_every_report_has_a_standalone_job():
    assert all(hasattr(batch, name) for name in TOPIC_REPORTS)
