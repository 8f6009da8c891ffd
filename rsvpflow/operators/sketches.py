"""Approximate answers with bounded memory: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.text import answer, integer_text
from rsvpflow.operators.envelope import message_fields


def approx_distinct_members_per_group(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per group: estimated distinct members from a HyperLogLog sketch (2^lg_config_k registers).

    Each group keeps one fixed-size sketch, merged map-side; small groups are
    counted exactly by the sketch's list mode.
    """
    m = message_fields(records, ["group.group_id", "member.member_id"], keep=()).where(
        F.col("group_id").isNotNull() & F.col("member_id").isNotNull()
    )
    return m.groupBy("group_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_config_k)).cast("double").alias("members_estimate")
    )


def heavy_hitters(items: DataFrame, column: str, threshold: float, capacity: int = 8192) -> DataFrame:
    """Items whose share of all rows is about ``threshold`` or more, with estimated shares.

    One pass: every task keeps a frequent-items sketch of at most
    ``capacity`` counters, so memory is bounded whatever the number of
    distinct items, and the sketches are merged.  Shares are off by at most
    3.5 / ``capacity``.
    """
    most = min(capacity, int(2 / threshold))
    item = items.select(F.col(column).cast("string").alias("item")).where("item is not null")
    top = item.agg(F.expr(f"approx_top_k(item, {most}, {capacity})").alias("top"), F.count("item").alias("total"))
    each = top.select(F.explode("top").alias("top"), "total")
    share = F.col("top.count") / F.col("total")
    return each.select(F.col("top.item").alias(column), share.alias("share_estimate")).where(F.col("share_estimate") >= threshold)


def approx_top_topics(records: DataFrame, threshold: float = 0.01, capacity: int = 8192) -> DataFrame:
    """Topics whose share of topic mentions is about ``threshold`` or more (a urlkey counts once per message)."""
    m = message_fields(records, ["group.group_topics"], keep=())
    mentions = m.select(F.explode(F.array_distinct(F.col("group_topics.urlkey"))).alias("urlkey")).where(
        F.col("urlkey").isNotNull()
    )
    return heavy_hitters(mentions, "urlkey", threshold, capacity)


def rsvp_lead_time_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per country: messages and approximate p50/p90/p99 of hours between answer and event.

    ``percentile_approx`` keeps a bounded summary per country whose rank
    error is at most 1/``accuracy`` of the country's messages.
    """
    m = message_fields(records, ["mtime", "event.time", "group.group_country"], keep=()).where(
        F.col("group_country").isNotNull()
    )
    mt, et = integer_text("mtime"), integer_text("time")
    lead = m.where(mt.isNotNull() & et.isNotNull()).select(
        answer("group_country").alias("country"),
        (F.try_subtract(et, mt).cast("double") / F.lit(3_600_000.0)).alias("lead_hours"),
    )
    q = F.percentile_approx("lead_hours", [0.5, 0.9, 0.99], accuracy)
    return lead.groupBy("country").agg(F.count(F.lit(1)).alias("messages"), q.alias("__q")).select(
        "country", "messages", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")
    )
