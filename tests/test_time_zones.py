"""Calendar results do not depend on the session's time zone."""

from pyspark.sql import functions as F

from rsvpflow.plans import batch

JOBS = ["payload_validation_report", "hourly_rsvp_volume", "daily_count_snapshots", "member_retention_weekly",
        "rsvp_rate_anomalies", "member_activity_sessions"]


def _normalised(df):
    cols = [F.unix_micros(c).alias(c) if t.startswith("timestamp") else F.col(c).cast("string").alias(c) for c, t in df.dtypes]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_same_results_in_another_zone(spark, odd):
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = {name: _normalised(getattr(batch, name)(spark, odd)) for name in JOBS}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = {name: _normalised(getattr(batch, name)(spark, odd)) for name in JOBS}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert other == utc
