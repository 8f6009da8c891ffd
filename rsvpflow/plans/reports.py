"""Many topic reports from one pass over the export.

Each ready job in ``plans.batch`` de-duplicates the topic export on its own,
which costs a shuffle of the whole table per report.  A scheduled run that
needs many reports should pay it once: ``write_reports`` keeps each record
once, materialises that copy in the checkpoint folder, and computes every
report from it, writing one Parquet dataset per report.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.operators import groups, sketches, state, topic_reports, topics, validation
from rsvpflow.session import materialize
from rsvpflow.sources.tables import read_table
from rsvpflow.sources.topic import DEFAULT_TOPIC, distinct_records

# Report name -> function of the de-duplicated topic records.
TOPIC_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "payload_quarantine": validation.payload_quarantine,
    "payload_validation_report": validation.payload_validation_report,
    "schema_drift_keys": validation.schema_drift_keys,
    "redelivery_report": topic_reports.redelivery_report,
    "late_record_report": topic_reports.late_record_report,
    "rsvp_latency_stats": topic_reports.rsvp_latency_stats,
    "hourly_rsvp_volume": topic_reports.hourly_rsvp_volume,
    "windowed_response_counts": topic_reports.windowed_response_counts,
    "rsvp_state_upsert": lambda r: state.rsvp_state(state.rsvp_messages(r)),
    "answer_changes": lambda r: state.answer_changes(state.rsvp_messages(r)),
    "event_headcount": state.event_headcount,
    "event_dimension_upsert": state.event_dimension,
    "member_profile": state.member_profile,
    "group_history_scd2": state.group_history,
    "response_counts_per_group_id": groups.response_counts_per_group_id,
    "response_mix_per_group": groups.response_mix_per_group,
    "yes_rate_per_country": groups.yes_rate_per_country,
    "distinct_members_per_group": groups.distinct_members_per_group,
    "top_groups_per_country": groups.top_groups_per_country,
    "group_ids_per_count_key": groups.group_ids_per_count_key,
    "count_keys_per_group_id": groups.count_keys_per_group_id,
    "response_rollup_by_place": groups.response_rollup_by_place,
    "daily_count_snapshots": groups.daily_count_snapshots,
    "venue_grid_counts": groups.venue_grid_counts,
    "rsvp_rate_anomalies": groups.rsvp_rate_anomalies,
    "member_retention_weekly": groups.member_retention_weekly,
    "member_activity_sessions": groups.member_activity_sessions,
    "group_event_cadence": groups.group_event_cadence,
    "flatten_topics": topics.flatten_topics,
    "topic_popularity": topics.topic_popularity,
    "topic_cooccurrence": topics.topic_cooccurrence,
    "approx_distinct_members_per_group": sketches.approx_distinct_members_per_group,
    "approx_top_topics": sketches.approx_top_topics,
    "rsvp_lead_time_quantiles": sketches.rsvp_lead_time_quantiles,
}


def distinct_topic(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The export's records, each once, materialised so later jobs read it without a shuffle."""
    records = read_table(spark, data_dir, "rsvp_records").where(F.col("topic") == topic)
    return materialize(distinct_records(records))


def write_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    reports: Iterable[str] | None = None,
    mode: str = "overwrite",
) -> dict[str, str]:
    """Compute ``reports`` (all by default) from one de-duplicated copy of the topic; return name -> path."""
    names = list(reports) if reports is not None else list(TOPIC_REPORTS)
    unknown = sorted(set(names) - set(TOPIC_REPORTS))
    if unknown:
        raise ValueError(f"unknown reports: {unknown}")
    records = distinct_topic(spark, data_dir)
    written = {}
    for name in names:
        path = f"{out_dir.rstrip('/')}/{name}"
        TOPIC_REPORTS[name](records).write.mode(mode).parquet(path)
        written[name] = path
    return written
