"""Checks and rebuilds over the flat detail collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.operators.changelog import current_totals
from rsvpflow.operators.counts import count_responses
from rsvpflow.operators.sequences import null_safe_join
from rsvpflow.schemas import DETAIL_COLUMNS, RSVP_KEYS


def _all_null(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def detail_rows_per_batch(detail: DataFrame) -> DataFrame:
    """Per batch_id: documents, unparsed documents (all fields null) and distinct group ids."""
    per_group = detail.groupBy("batch_id", "group_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(_all_null(DETAIL_COLUMNS), 1)).alias("u"),
    )
    return per_group.groupBy("batch_id").agg(
        F.sum("n").alias("documents"),
        F.sum("u").alias("unparsed"),
        F.count("group_id").alias("groups"),
    )


def _common_divisor(a: Column, b: Column) -> Column:
    """Greatest common divisor of two counts; Euclid's method needs at most 92 steps for 64 bits."""
    pair = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(92)),
        pair,
        lambda s, _: F.when(s["b"] == 0, s).otherwise(F.struct(s["b"].alias("a"), F.try_mod(s["a"], s["b"]).alias("b"))),
        lambda s: s["a"],
    )


def detail_replay_dedup(detail: DataFrame) -> DataFrame:
    """Undo batches written more than once: each document keeps its count divided by the batch's repeat factor.

    A batch written k times holds every distinct document a multiple of k
    times, so the factor is the greatest common divisor of how often its
    documents occur.  Redeliveries inside a batch written once stay.
    """
    cols = DETAIL_COLUMNS + ["batch_id"]
    counted = detail.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    factor = counted.groupBy("batch_id").agg(F.collect_set("__n").alias("__all"))
    factor = factor.select("batch_id", F.aggregate("__all", F.lit(0).cast("long"), _common_divisor).alias("__k"))
    keep = counted.join(factor, "batch_id").select(*cols, (F.col("__n") / F.col("__k")).cast("int").alias("__m"))
    return keep.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col("__m"))).alias("__x")).drop("__x")


def detail_documents_to_counts(detail: DataFrame) -> DataFrame:
    """Per-key response counts rebuilt from detail documents, repeats included."""
    return count_responses(detail)


def reconcile_detail_with_changelog(detail: DataFrame, changelog: DataFrame) -> DataFrame:
    """Keys whose document count and changelog total disagree; a missing side counts 0."""
    d = count_responses(detail).withColumnRenamed("response_count", "detail_count")
    c = current_totals(changelog).select(*RSVP_KEYS, F.col("response_count").alias("changelog_count"))
    both = null_safe_join(d, c, RSVP_KEYS, how="full")
    out = both.select(
        *RSVP_KEYS,
        F.coalesce("detail_count", F.lit(0)).cast("bigint").alias("detail_count"),
        F.coalesce("changelog_count", F.lit(0)).cast("bigint").alias("changelog_count"),
    )
    return out.withColumn("difference", F.col("detail_count") - F.col("changelog_count")).where(
        F.col("difference") != 0
    )


# Reference SQL (DuckDB) over views named detail_documents and
# count_changelog; the tests compare the Spark jobs with it.
_K = "group_name, group_country, group_state, group_city, group_lat, group_lon, response"
_ALL_NULL = " AND ".join(f"{c} IS NULL" for c in DETAIL_COLUMNS)

DETAIL_ROWS_PER_BATCH_SQL = f"""
SELECT batch_id, count(*) AS documents,
       count(*) FILTER (WHERE {_ALL_NULL}) AS unparsed,
       count(DISTINCT group_id) AS groups
FROM detail_documents GROUP BY batch_id
"""

DETAIL_TO_COUNTS_SQL = f"""
SELECT {_K}, count(response) AS response_count FROM detail_documents GROUP BY ALL
"""

RECONCILE_SQL = f"""
WITH d AS (SELECT {_K}, count(response) AS n FROM detail_documents GROUP BY ALL),
c AS (SELECT {_K}, response_count AS n FROM (
        SELECT *, row_number() OVER (PARTITION BY {_K} ORDER BY batch_id DESC, response_count DESC) AS rn
        FROM count_changelog) t WHERE rn = 1),
j AS (
  SELECT coalesce(d.group_name, c.group_name) AS group_name,
         coalesce(d.group_country, c.group_country) AS group_country,
         coalesce(d.group_state, c.group_state) AS group_state,
         coalesce(d.group_city, c.group_city) AS group_city,
         coalesce(d.group_lat, c.group_lat) AS group_lat,
         coalesce(d.group_lon, c.group_lon) AS group_lon,
         coalesce(d.response, c.response) AS response,
         coalesce(d.n, 0) AS detail_count, coalesce(c.n, 0) AS changelog_count
  FROM d FULL OUTER JOIN c
    ON d.group_name IS NOT DISTINCT FROM c.group_name
   AND d.group_country IS NOT DISTINCT FROM c.group_country
   AND d.group_state IS NOT DISTINCT FROM c.group_state
   AND d.group_city IS NOT DISTINCT FROM c.group_city
   AND d.group_lat IS NOT DISTINCT FROM c.group_lat
   AND d.group_lon IS NOT DISTINCT FROM c.group_lon
   AND d.response IS NOT DISTINCT FROM c.response)
SELECT *, detail_count - changelog_count AS difference FROM j WHERE detail_count <> changelog_count
"""
