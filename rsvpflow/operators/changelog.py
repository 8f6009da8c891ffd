"""Reading and checking the running-count changelog.

The count query runs in update mode and its sink appends, so the table holds
one row per key and micro-batch that touched the key, with the key's running
total.  Summing a key's rows over-counts; its current value is the row with
the greatest batch_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.schemas import RSVP_KEYS

CHANGELOG_COLUMNS = RSVP_KEYS + ["response_count", "batch_id"]


def _latest(changelog: DataFrame, keys: list[str]) -> DataFrame:
    newest = F.struct(F.col("batch_id"), F.col("response_count"))
    return changelog.groupBy(*keys).agg(F.max_by(newest, newest).alias("__n")).select(
        *keys, F.col("__n.response_count").alias("response_count"), F.col("__n.batch_id").alias("batch_id")
    )


def current_totals(changelog: DataFrame, keys: list[str] = RSVP_KEYS) -> DataFrame:
    """Per key, the count in its row with the greatest batch_id (the greatest count on a tie).

    A stored value, never a sum; exact repeats change nothing.  One hash
    aggregate that combines map-side.
    """
    return _latest(changelog, keys)


def totals_as_of(changelog: DataFrame, as_of: int, keys: list[str] = RSVP_KEYS) -> DataFrame:
    """The table as it stood after micro-batch ``as_of``: keys first seen later are absent."""
    return _latest(changelog.where(F.col("batch_id") <= F.lit(as_of)), keys)


def replay_dedup(changelog: DataFrame) -> DataFrame:
    """Drop exact repeats left by batches written twice; rows differing in any column stay."""
    return changelog.select(*CHANGELOG_COLUMNS).distinct()


def _per_batch(changelog: DataFrame, keys: list[str]) -> DataFrame:
    return changelog.groupBy(*keys, "batch_id").agg(F.max("response_count").alias("response_count"))


def batch_deltas(changelog: DataFrame, keys: list[str] = RSVP_KEYS) -> DataFrame:
    """New messages each micro-batch added per key: the count minus the key's previous count.

    A key's first batch adds its whole count; a fall (a new run) adds the
    count itself; a key with a null response counts nothing.  The window runs over a key's batches, which grow with the
    number of micro-batches, not with the data.
    """
    per = _per_batch(changelog, keys)
    prev = F.lag("response_count").over(Window.partitionBy(*keys).orderBy("batch_id"))
    added = (
        F.when(prev.isNull(), F.col("response_count"))
        .when(F.col("response_count") < prev, F.col("response_count"))
        .otherwise(F.col("response_count") - prev)
    )
    if "response" in keys:
        added = F.when(F.col("response").isNull(), F.lit(0).cast("long")).otherwise(added)
    return per.select(*keys, "batch_id", added.alias("added"))


def consistency_check(changelog: DataFrame, keys: list[str] = RSVP_KEYS) -> DataFrame:
    """Every distinct row that breaks a changelog rule, once per rule, with its number of copies.

    Rules: ``repeated_row``, ``conflicting_batch`` (same key and batch,
    another count), ``count_fell`` (an earlier batch of the key has a
    greater count), ``null_response_count`` and ``negative_count``.
    """
    rows = changelog.groupBy(*CHANGELOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    same_batch = Window.partitionBy(*keys, "batch_id")
    earlier = Window.partitionBy(*keys).orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -1)
    flagged = rows.select(
        "*",
        (F.min("response_count").over(same_batch) != F.max("response_count").over(same_batch)).alias("__conflict"),
        F.max("response_count").over(earlier).alias("__prior_max"),
    )
    issues = F.array_compact(
        F.array(
            F.when(F.col("copies") > 1, F.lit("repeated_row")),
            F.when(F.col("__conflict"), F.lit("conflicting_batch")),
            F.when(F.col("__prior_max") > F.col("response_count"), F.lit("count_fell")),
            F.when(F.col("response").isNull() & (F.col("response_count") != 0), F.lit("null_response_count")),
            F.when(F.col("response_count") < 0, F.lit("negative_count")),
        )
    )
    return flagged.select(*CHANGELOG_COLUMNS, F.explode(issues).alias("issue"), "copies")


def merge_totals(current: DataFrame | None, batch: DataFrame, keys: list[str] = RSVP_KEYS) -> DataFrame:
    """Upsert changelog rows into a totals table: per key the newest batch wins.

    A stored row is never replaced by one with a smaller batch_id, and
    reapplying a batch changes nothing, because the merge keeps the greatest
    (batch_id, response_count) per key.  That makes it associative, so the
    result does not depend on how batches are grouped into merges.
    """
    rows = batch.select(*CHANGELOG_COLUMNS)
    if current is not None:
        rows = current.select(*CHANGELOG_COLUMNS).unionByName(rows)
    return _latest(rows, keys)


def changelog_from_batches(flat: DataFrame, keys: list[str] = RSVP_KEYS) -> DataFrame:
    """The changelog an update-mode count query emits for rows stamped with batch_id.

    One row per key and batch holding the key, with the key's running count
    of non-null responses up to that batch.  Counts per (key, batch) combine
    map-side; the running sum runs over a key's batches only.
    """
    per = flat.groupBy(*keys, "batch_id").agg(F.count(F.col("response")).alias("__n"))
    running = F.sum("__n").over(
        Window.partitionBy(*keys).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per.select(*keys, running.cast("bigint").alias("response_count"), "batch_id")


# Reference SQL (DuckDB) for the changelog readers, over a view named
# count_changelog; the tests compare the Spark jobs with it.
_K = "group_name, group_country, group_state, group_city, group_lat, group_lon, response"

CURRENT_TOTALS_SQL = f"""
SELECT {_K}, response_count, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY {_K} ORDER BY batch_id DESC, response_count DESC) AS rn
  FROM count_changelog) t
WHERE rn = 1
"""

REPLAY_DEDUP_SQL = f"""
SELECT DISTINCT {_K}, response_count, batch_id FROM count_changelog
"""

BATCH_DELTAS_SQL = f"""
WITH per AS (
  SELECT {_K}, batch_id, max(response_count) AS c FROM count_changelog GROUP BY ALL),
prev AS (
  SELECT *, lag(c) OVER (PARTITION BY {_K} ORDER BY batch_id) AS p FROM per)
SELECT {_K}, batch_id,
       CASE WHEN response IS NULL THEN 0 WHEN p IS NULL THEN c WHEN c < p THEN c ELSE c - p END AS added
FROM prev
"""

CHANGELOG_FROM_DETAIL_SQL = f"""
WITH per AS (
  SELECT {_K}, batch_id, count(response) AS n FROM detail_documents GROUP BY ALL)
SELECT {_K},
       sum(n) OVER (PARTITION BY {_K} ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS response_count,
       batch_id
FROM per
"""
