"""Group topics: one row per listed topic, popularity, co-occurrence and themes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.text import answer
from rsvpflow.operators.envelope import message_fields


def flatten_topics(records: DataFrame) -> DataFrame:
    """One row per message and group_topics entry, with the entry's position from 0."""
    m = message_fields(records, ["group.group_id", "group.group_topics", "response"], keep=("partition", "offset"))
    return m.select(
        "partition",
        "offset",
        F.posexplode("group_topics").alias("position", "__t"),
        "group_id",
        "response",
    ).select(
        "partition",
        "offset",
        F.col("position").cast("int").alias("position"),
        "group_id",
        "response",
        F.col("__t.urlkey").alias("urlkey"),
        F.col("__t.topic_name").alias("topic_name"),
    )


def topic_popularity(records: DataFrame) -> DataFrame:
    """Per urlkey: least topic name, messages listing it (once per message), yes messages, groups."""
    m = message_fields(records, ["group.group_id", "group.group_topics", "response"], keep=())
    entries = m.select(
        "group_id",
        (answer("response") == "yes").alias("__yes"),
        F.col("group_topics.urlkey").alias("__keys"),
        F.posexplode("group_topics").alias("__pos", "__t"),
    ).where(F.col("__t.urlkey").isNotNull())
    # The first position of a urlkey in its list stands for the message.
    first = F.array_position("__keys", F.col("__t.urlkey")) == F.col("__pos") + 1
    per_group = entries.groupBy(F.col("__t.urlkey").alias("urlkey"), "group_id").agg(
        F.min("__t.topic_name").alias("__name"),
        F.count(F.when(first, 1)).alias("__n"),
        F.count(F.when(first & F.col("__yes"), 1)).alias("__y"),
    )
    return per_group.groupBy("urlkey").agg(
        F.min("__name").alias("topic_name"),
        F.sum("__n").alias("messages"),
        F.sum("__y").alias("yes_messages"),
        F.count("group_id").alias("groups"),
    )


def group_topic_sets(records: DataFrame) -> DataFrame:
    """Distinct (group_id, urlkey) pairs over all messages of a group."""
    m = message_fields(records, ["group.group_id", "group.group_topics"], keep=()).where(F.col("group_id").isNotNull())
    return (
        m.select("group_id", F.explode("group_topics.urlkey").alias("urlkey"))
        .where(F.col("urlkey").isNotNull())
        .distinct()
    )


def topic_cooccurrence(records: DataFrame) -> DataFrame:
    """Per pair of topics listed together by at least one group: the number of such groups.

    Pairs are formed within a group's distinct topic set, so the work grows
    with topics per group squared, not with messages.
    """
    sets = group_topic_sets(records)
    a = sets.select("group_id", F.col("urlkey").alias("urlkey_a"))
    b = sets.select("group_id", F.col("urlkey").alias("urlkey_b"))
    return (
        a.join(b, "group_id")
        .where(F.col("urlkey_a") < F.col("urlkey_b"))
        .groupBy("urlkey_a", "urlkey_b")
        .agg(F.count(F.lit(1)).alias("groups"))
    )
