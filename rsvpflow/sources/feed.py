"""Landed JSON-lines feed files, one row per line.

A feed file is a stretch of the HTTP feed written as text, one JSON document
per line.  Lines are numbered from 1 within their file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _strip_cr(col):
    # A carriage return ending a line belongs to the line break.
    return F.regexp_replace(col, "\r\\z", "")


def read_feed(
    spark: SparkSession,
    path: str,
    streaming: bool = True,
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Read feed files line by line, as a stream or a backfill batch.

    Lines are split on ``\n``, never trimmed or validated, and a trailing
    ``\r`` is dropped.  Large files are read by several tasks.  A batch has the
    columns (path, line_no, value).  A stream has (path, block, value), as a
    line's number depends on other tasks' lines: number each micro-batch with
    ``number_lines``, as ``feed_publisher`` does.  ``max_files_per_trigger``
    sets how many files, oldest first, go into one micro-batch.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("text").option("lineSep", "\n")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    lines = reader.load(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        _strip_cr(F.col("value")).alias("value"),
    )
    return lines if streaming else number_lines(lines)


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace ``block`` by ``line_no``, counted from 1 within each file.

    A block of a file is read by one task, in order, so a line's place in its
    block is known there.  Only the number of lines of each block is shuffled.
    """
    placed = lines.withColumn("__id", F.monotonically_increasing_id())
    blocks = placed.groupBy("path", "block").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "path", "block", (F.coalesce(F.sum("__lines").over(earlier), F.lit(0)) - F.col("__first") + 1).alias("__shift")
    )
    return placed.join(blocks, ["path", "block"]).select(
        "path", (F.col("__id") + F.col("__shift")).cast("bigint").alias("line_no"), "value"
    )


def feed_table_lines(feed_lines: DataFrame) -> DataFrame:
    """(path, line_no, value) from a table of landed lines (path, line_no, line, landed_at).

    A file landed twice under the same path repeats all its rows; each
    (path, line_no) is kept once.
    """
    return feed_lines.dropDuplicates(["path", "line_no"]).select(
        "path", "line_no", _strip_cr(F.col("line")).alias("value")
    )
