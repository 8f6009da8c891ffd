"""Batch jobs over the stored topic export, feed lines, detail collection and changelog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.operators import changelog as cl
from rsvpflow.operators import clashes, counts, detail, facts, forecast, groups, privacy, sketches, state, topic_reports, topics, validation
from rsvpflow.operators.envelope import (
    decode_envelope as _decode,
    expand_struct as _expand,
    flat_rsvps,
    message_fields,
    parse_messages as _parse,
    with_batch_id,
)
from rsvpflow.schemas import GROUP_KEY, MAY_REPEAT
from rsvpflow.session import materialize, new_run_folder
from rsvpflow.sources.feed import feed_table_lines
from rsvpflow.sources.tables import read_table
from rsvpflow.sources.topic import DEFAULT_TOPIC, distinct_records
from rsvpflow.streaming.merged import MergedTable
from rsvpflow.streaming.sinks import BatchWriter, parquet_append_sink


def topic_records(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The topic export, each (topic, partition, offset) once."""
    return distinct_records(read_table(spark, data_dir, "rsvp_records").where(F.col("topic") == topic))


def topic_export(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The topic export as stored, marked so that copies of a record are removed once its fields are parsed."""
    return read_table(spark, data_dir, "rsvp_records").where(F.col("topic") == topic).withColumn(MAY_REPEAT, F.lit(True))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed lines from the stored table, each (path, line_no) once."""
    return feed_table_lines(read_table(spark, data_dir, "feed_lines"))


# ------------------------------------------------------------ topic path

def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the topic from its earliest position, once each."""
    return topic_records(spark, data_dir)


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic record's payload as text with its record time."""
    return _decode(topic_records(spark, data_dir))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic record's payload parsed with the declared schema, with its record time."""
    return _parse(_decode(topic_records(spark, data_dir)))


def expand_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed messages with their nine top-level fields as columns."""
    return _expand(_parse(_decode(topic_records(spark, data_dir))))


def flatten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 flat detail fields of every topic record."""
    return flat_rsvps(topic_records(spark, data_dir))


def count_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped non-null response counts over the whole topic."""
    flat = message_fields(topic_export(spark, data_dir), [f"group.{c}" for c in GROUP_KEY] + ["response"], keep=())
    return counts.count_responses(flat)


def count_backfill(spark: SparkSession, data_dir: str, sink: BatchWriter | None = None) -> DataFrame:
    """Append the whole topic's counts to the count table as batch 0 of a new run.

    ``sink`` writes to the table, for example ``jdbc_sink``, and the counts are
    returned.  Without one, a new folder stands in for the table and is read.
    """
    totals = count_responses(spark, data_dir)
    if sink is not None:
        totals = materialize(totals)
        sink(totals, 0)
        return with_batch_id(totals, 0)
    folder = new_run_folder(spark, "count-backfill")
    parquet_append_sink(folder)(totals, 0)
    return spark.read.parquet(folder)


# ------------------------------------------------------------ feed path

def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed lines (path, line_no, value), each line once, line breaks removed."""
    return feed_lines(spark, data_dir)


def keep_valid_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that are one valid JSON value, unchanged."""
    return validation.keep_valid_json(feed_lines(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed lines as the UTF-8 bytes a topic record carries."""
    return validation.encode_messages(validation.keep_valid_json(feed_lines(spark, data_dir)))


def feed_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed lines that the gate drops to a quarantine folder, with reason blank or invalid_json, and read them."""
    folder = new_run_folder(spark, "feed-rejects")
    validation.feed_line_rejects(feed_lines(spark, data_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def feed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed feed file: landing time and line counts by validity."""
    return validation.feed_file_report(read_table(spark, data_dir, "feed_lines"))


# ------------------------------------------------------------ validation

def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into passed and quarantined records, and read those whose payload fails, with the first reason."""
    return validation.split_payloads(topic_records(spark, data_dir), new_run_folder(spark, "payloads"))[1]


def payload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and validation outcome: records and their share of the day."""
    return validation.payload_validation_report(topic_records(spark, data_dir))


def schema_drift_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared field paths in valid object payloads, with records and first/last sighting."""
    return validation.schema_drift_keys(topic_records(spark, data_dir))


# ------------------------------------------------------------ topic reports

def offset_gaps_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition of the export: offset range, missing offsets, repeated rows, time span."""
    return topic_reports.offset_gaps_per_partition(read_table(spark, data_dir, "rsvp_records"))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads carried by two or more records, with their rsvp_id and delivery span."""
    return topic_reports.redelivery_report(topic_records(spark, data_dir))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records more than two hours behind the latest earlier record of their partition."""
    return topic_reports.late_record_report(topic_records(spark, data_dir))


def rsvp_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: delay between change time and record time (exact p50/p99, max, over one hour)."""
    return topic_reports.rsvp_latency_stats(topic_export(spark, data_dir))


def hourly_rsvp_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: records, parsed records, yes and no answers."""
    return topic_reports.hourly_rsvp_volume(topic_records(spark, data_dir))


def windowed_response_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers per one-hour window of record time, late records in their own window."""
    return topic_reports.windowed_response_counts(topic_records(spark, data_dir))


# ------------------------------------------------------------ changelog and detail

def _changelog(spark, data_dir):
    return read_table(spark, data_dir, "count_changelog")


def _detail(spark, data_dir):
    return read_table(spark, data_dir, "detail_documents")


def current_totals_from_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each count key's current total: the value in its latest changelog row."""
    return cl.current_totals(_changelog(spark, data_dir))


def changelog_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog without the exact repeats of batches written twice."""
    return cl.replay_dedup(_changelog(spark, data_dir))


def changelog_totals_as_of_batch(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    """Totals as of ``as_of``; by default the middle of the stored batch-id range."""
    log = _changelog(spark, data_dir)
    if as_of is None:
        row = log.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
        as_of = 0 if row["hi"] is None else (row["lo"] + row["hi"]) // 2
    return cl.totals_as_of(log, as_of)


def changelog_batch_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per count key and batch: the messages the batch added."""
    return cl.batch_deltas(_changelog(spark, data_dir))


def changelog_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog rows breaking a changelog rule, once per rule, with copies."""
    return cl.consistency_check(_changelog(spark, data_dir))


def detail_rows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detail batch: documents, unparsed documents and distinct group ids."""
    return detail.detail_rows_per_batch(_detail(spark, data_dir))


def detail_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail collection with batches written more than once reduced to one copy."""
    return detail.detail_replay_dedup(_detail(spark, data_dir))


def detail_documents_to_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per count key: documents with a response, rebuilt from the detail collection."""
    return detail.detail_documents_to_counts(_detail(spark, data_dir))


def reconcile_detail_with_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keys whose document count and changelog total differ."""
    return detail.reconcile_detail_with_changelog(_detail(spark, data_dir), _changelog(spark, data_dir))


def changelog_from_detail_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running-count changelog the count query would emit for the detail batches."""
    return cl.changelog_from_batches(_detail(spark, data_dir))


# ------------------------------------------------------------ state

def _upserted(records: DataFrame, job: str, partial: Callable, combine: Callable, merges: int) -> DataFrame:
    """Merge the records into a new table in ``merges`` batches, and read it."""
    table = MergedTable(records.sparkSession, new_run_folder(records.sparkSession, job), combine)
    for i in range(merges):
        table.merge(partial(records.where(F.pmod("offset", F.lit(merges)) == i)), i)
    return table.read()


def rsvp_state_upsert(spark: SparkSession, data_dir: str, merges: int = 2) -> DataFrame:
    """Upsert the topic into a table of current RSVPs: per rsvp_id the latest version's fields and the number of messages."""
    messages = state.rsvp_messages(topic_export(spark, data_dir))
    return state.rsvp_state_view(_upserted(messages, "rsvp-state", state.rsvp_state_partial, state.combine_rsvp_state, merges))


def answer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSVPs whose answer changed, with first and last answers."""
    return state.answer_changes(state.rsvp_messages(topic_export(spark, data_dir)))


def event_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: yes and no members, guests and head count from each member's latest answer."""
    return state.event_headcount(topic_export(spark, data_dir))


def event_dimension_upsert(spark: SparkSession, data_dir: str, merges: int = 2) -> DataFrame:
    """Upsert the topic into a table of events: the latest message's details and its time span."""
    table = _upserted(topic_export(spark, data_dir), "events", state.event_state, state.combine_event_state, merges)
    return state.event_dimension_view(table)


def member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: latest name and photo, activity span, groups, events and yes share."""
    return state.member_profile(topic_export(spark, data_dir))


def group_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each group's name and place."""
    return state.group_history(topic_export(spark, data_dir))


def event_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of events less than three hours apart that share coming members."""
    return clashes.event_clashes(topic_export(spark, data_dir))


def answer_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed fact table of answers and its quarantine, and read the table."""
    folder = new_run_folder(spark, "answer-facts")
    facts.write_answer_facts(topic_export(spark, data_dir), folder)
    return facts.read_answer_facts(spark, folder)


def event_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected head counts of the events to come ten days before the topic's end."""
    return forecast.event_fill_forecast(topic_export(spark, data_dir))


def answer_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each yes or no with the earlier answers of its member, group and event."""
    from rsvpflow.operators import learning

    return learning.answer_training_table(topic_export(spark, data_dir))


def pseudonymised_detail_export(spark: SparkSession, data_dir: str, key: bytes) -> DataFrame:
    """Write the detail collection with tokens in place of members, and read the export."""
    folder = new_run_folder(spark, "detail-export")
    privacy.pseudonymised(_detail(spark, data_dir), key).write.parquet(folder)
    return spark.read.parquet(folder)


def silent_member_erasure(spark: SparkSession, data_dir: str, keep_days: float = 14) -> DataFrame:
    """Write the detail collection anew without the members who have stopped answering, and read it.

    The new collection is complete once its write is, so a stop midway leaves the old one in use.
    """
    folder = new_run_folder(spark, "detail-after-erasure")
    documents = _detail(spark, data_dir)
    privacy.erase_silent_members(documents, read_table(spark, data_dir, "rsvp_records"), keep_days).write.parquet(folder)
    return spark.read.parquet(folder)


# ------------------------------------------------------------ analytics

def response_counts_per_group_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with a response per group id and response."""
    return groups.response_counts_per_group_id(topic_export(spark, data_dir))


def response_mix_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group id: answer mix and share of yes."""
    return groups.response_mix_per_group(topic_export(spark, data_dir))


def yes_rate_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and UTC day: answers and share of yes."""
    return groups.yes_rate_per_country(topic_export(spark, data_dir))


def distinct_members_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group id: exact distinct members and yes members."""
    return groups.distinct_members_per_group(topic_export(spark, data_dir))


def top_groups_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten groups with most yes answers in each country."""
    return groups.top_groups_per_country(topic_export(spark, data_dir))


def group_ids_per_count_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations shared by two or more group ids."""
    return groups.group_ids_per_count_key(topic_export(spark, data_dir))


def count_keys_per_group_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids split over two or more group locations."""
    return groups.count_keys_per_group_id(topic_export(spark, data_dir))


def response_rollup_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer counts at city, state, country and overall level."""
    return groups.response_rollup_by_place(topic_export(spark, data_dir))


def daily_count_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per count key and UTC day: the running total at the day's end."""
    return groups.daily_count_snapshots(topic_export(spark, data_dir))


def venue_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers per 0.1-degree venue grid cell."""
    return groups.venue_grid_counts(topic_export(spark, data_dir))


def rsvp_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group-hours with far more messages than the group's usual hour."""
    return groups.rsvp_rate_anomalies(topic_export(spark, data_dir))


def member_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each first-week cohort active in later weeks."""
    return groups.member_retention_weekly(topic_export(spark, data_dir))


def member_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member sessions split by more than 30 minutes of silence."""
    return groups.member_activity_sessions(topic_export(spark, data_dir))


def flatten_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message and group topic entry."""
    return topics.flatten_topics(topic_export(spark, data_dir))


def topic_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: messages, yes messages and groups listing it."""
    return topics.topic_popularity(topic_export(spark, data_dir))


def topic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of topics with the number of groups listing both."""
    return topics.topic_cooccurrence(topic_export(spark, data_dir))


def approx_distinct_members_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct members per group from a HyperLogLog sketch."""
    return sketches.approx_distinct_members_per_group(topic_export(spark, data_dir))


def approx_top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics with about 1% or more of topic mentions, in one bounded-memory pass."""
    return sketches.approx_top_topics(topic_export(spark, data_dir))


def rsvp_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: approximate p50/p90/p99 of hours between answer and event."""
    return sketches.rsvp_lead_time_quantiles(topic_export(spark, data_dir))


# ------------------------------------------------------------ graphs and models

def group_similarity_minhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pairs whose attending members overlap strongly (Jaccard at least 0.4)."""
    from rsvpflow.operators import graph

    return graph.similar_groups(graph.attending_edges(topic_export(spark, data_dir)))


def group_overlap_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected communities of groups sharing attending members."""
    from rsvpflow.operators import graph

    return graph.overlap_components(graph.attending_edges(topic_export(spark, data_dir)))


def group_rank_shared_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of groups over shared-member weights."""
    from rsvpflow.operators import graph

    return graph.shared_member_pagerank(graph.attending_edges(topic_export(spark, data_dir)))


def event_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommended events for each member attending three or more."""
    from rsvpflow.operators import learning

    return learning.event_recommendations(topic_export(spark, data_dir))


def response_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of yes for each held-out test message."""
    from rsvpflow.operators import learning

    return learning.response_prediction(topic_export(spark, data_dir))


def group_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups clustered into topic themes."""
    from rsvpflow.operators import learning

    return learning.group_topic_clusters(topic_export(spark, data_dir))


def changelog_upsert_current_totals(spark: SparkSession, data_dir: str, merges: int = 3) -> DataFrame:
    """Merge the changelog into a totals table in ``merges`` steps of consecutive batch ranges.

    Each step reads the table's latest version, upserts one range of batches
    and writes the next version under a fresh run folder, so a reader never
    sees a half-written table.
    """
    log = _changelog(spark, data_dir)
    bounds = log.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
    folder = new_run_folder(spark, "totals")
    table = None
    if bounds["lo"] is None:
        return cl.merge_totals(None, log)
    lo, hi = bounds["lo"], bounds["hi"]
    step = (hi - lo) // merges + 1
    for i in range(merges):
        part = log.where((F.col("batch_id") >= lo + i * step) & (F.col("batch_id") < lo + (i + 1) * step))
        merged = cl.merge_totals(table, part)
        # A retried step replaces a half-written version.
        merged.write.mode("overwrite").parquet(f"{folder}/v{i:04d}")
        table = spark.read.parquet(f"{folder}/v{i:04d}")
    return table


def group_event_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: events, answers per event and the median gap between scheduled events."""
    return groups.group_event_cadence(topic_export(spark, data_dir))


def member_no_show_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: yes RSVPs later withdrawn and their share."""
    return state.member_no_show_risk(state.rsvp_messages(topic_export(spark, data_dir)))
