"""Readers for the topic, landed feed files and stored tables."""

from rsvpflow.sources.feed import feed_table_lines, read_feed
from rsvpflow.sources.tables import read_table, table_path
from rsvpflow.sources.topic import distinct_records, read_kafka, read_topic_files

__all__ = [
    "distinct_records",
    "feed_table_lines",
    "read_feed",
    "read_kafka",
    "read_table",
    "read_topic_files",
    "table_path",
]
