"""The application: publish landed feed lines to a topic, and keep detail documents and running counts from it.

``spark-submit --packages ... rsvpflow/app.py --feed /landing --servers broker:9092 --checkpoint /shared/app ...``
keeps its queries running until one fails or the application is stopped; a
failure stops all of them and ends the program with an error.  Started again
with the same checkpoint folder, it goes on where it stopped.  Without
``--feed`` the topic is only read.

The topic and both stores can each be a folder of Parquet files instead of a
Kafka topic, a MongoDB collection and a SQL table.  The SQL password comes
from the environment, so it shows in no process list.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rsvpflow.schemas import TOPIC_RECORD_SCHEMA
from rsvpflow.session import build_session
from rsvpflow.sources.feed import read_feed
from rsvpflow.sources.topic import DEFAULT_TOPIC, read_kafka, read_topic_files
from rsvpflow.streaming.jobs import run_feed_to_stores
from rsvpflow.streaming.queries import DEFAULT_TRIGGER, run_pipeline
from rsvpflow.streaming.sinks import document_sink, jdbc_sink, kafka_sink, parquet_append_sink, topic_folder_sink


def arguments(args: Sequence[str] | None = None) -> argparse.Namespace:
    """The application's settings from the command line."""
    p = argparse.ArgumentParser(prog="rsvpflow", description="Publish an RSVP feed and keep detail documents and running counts of its topic.")
    p.add_argument("--feed", help="folder that JSON-lines feed files land in; none: only read the topic")
    p.add_argument("--quarantine", help="folder for feed lines that are not valid JSON")
    topic = p.add_mutually_exclusive_group(required=True)
    topic.add_argument("--servers", help="Kafka servers, host:port,...")
    topic.add_argument("--topic-folder", help="folder that stands in for the topic")
    p.add_argument("--topic", default=DEFAULT_TOPIC)
    p.add_argument("--starting-offsets", help="where a first start begins: latest or earliest (default with --feed)")
    p.add_argument("--checkpoint", required=True, help="shared folder that holds the progress of all queries")
    p.add_argument("--trigger", default=DEFAULT_TRIGGER, help="time between micro-batches, or available_now to take what is there and end")
    p.add_argument("--state-partitions", type=int, help="partitions of the running counts, fixed at the first start")
    documents = p.add_mutually_exclusive_group(required=True)
    documents.add_argument("--documents-uri", help="mongodb://...")
    documents.add_argument("--documents-folder", help="folder that stands in for the document store")
    p.add_argument("--documents-database", default="rsvp_db")
    p.add_argument("--documents-collection", default="rsvp_detail")
    counts = p.add_mutually_exclusive_group(required=True)
    counts.add_argument("--sql-url", help="jdbc:...")
    counts.add_argument("--counts-folder", help="folder that stands in for the SQL table")
    p.add_argument("--sql-table", default="rsvp_counts")
    p.add_argument("--sql-driver", default="com.mysql.cj.jdbc.Driver")
    p.add_argument("--sql-user", help="needed with --sql-url")
    p.add_argument("--sql-password-variable", default="SQL_PASSWORD", help="environment variable that holds the password")
    a = p.parse_args(args)
    if a.sql_url and not a.sql_user:
        p.error("--sql-url needs --sql-user")
    return a


def run(spark: SparkSession, a: argparse.Namespace) -> None:
    """Run the application that ``arguments`` describes until it ends or fails."""
    start = a.starting_offsets or ("earliest" if a.feed else "latest")

    def records():
        if a.servers:
            return read_kafka(spark, a.servers, a.topic, start)
        # The folder has to be there before the first record is.
        spark.createDataFrame([], TOPIC_RECORD_SCHEMA).write.mode("append").parquet(a.topic_folder)
        return read_topic_files(spark, a.topic_folder, a.topic, streaming=True)

    if a.documents_uri:
        details = document_sink(a.documents_uri, a.documents_database, a.documents_collection)
    else:
        details = parquet_append_sink(a.documents_folder)
    if a.sql_url:
        login = {"driver": a.sql_driver, "user": a.sql_user, "password": os.environ[a.sql_password_variable]}
        counts = jdbc_sink(a.sql_url, a.sql_table, login)
    else:
        counts = parquet_append_sink(a.counts_folder)
    if not a.feed:
        run_pipeline(spark, records(), details, counts, a.checkpoint, a.trigger, a.state_partitions)
        return
    topic = kafka_sink(a.servers, a.topic) if a.servers else topic_folder_sink(a.topic_folder, a.topic)
    run_feed_to_stores(
        spark, read_feed(spark, a.feed), topic, records, details, counts, a.checkpoint, a.trigger, a.quarantine, a.state_partitions
    )


def main(args: Sequence[str] | None = None) -> None:
    a = arguments(args)
    run(build_session(), a)


if __name__ == "__main__":
    main()
