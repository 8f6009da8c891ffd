"""Grouped response counts: the numbers behind the running-count table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.schemas import RSVP_KEYS


def count_responses(
    flat: DataFrame, keys: list[str] = RSVP_KEYS, column: str = "response"
) -> DataFrame:
    """Per key, the number of rows whose ``column`` is not null, as ``response_count``.

    Keys compare as exact text and null equals null, so a key with a null
    response exists and counts 0.  Planned as a partial hash aggregate before
    the shuffle and a final one after it, so a hot key costs one row per map
    task on the wire.
    """
    return flat.groupBy(*keys).agg(F.count(F.col(column)).alias("response_count"))
