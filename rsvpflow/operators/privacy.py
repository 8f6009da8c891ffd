"""Personal data in the detail collection: tokens in place of members, and erasure."""

from __future__ import annotations

import hashlib
import hmac
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.operators.envelope import message_fields

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pseudonymised(documents: DataFrame, key: bytes) -> DataFrame:
    """The documents with ``member_token`` in place of member id and name; all else as it was.

    A token is the keyed hash (HMAC-SHA-256) of the id's exact bytes: the same
    key gives the same tokens in every run, and without it nobody can tell
    which id a token stands for.  The key travels inside the function that the
    tasks run, so it shows in no plan, setting or event log.
    """
    if not key:
        raise ValueError("an empty key protects nobody")

    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(key, i, hashlib.sha256).hexdigest(), na_action="ignore")

    rest = [c for c in documents.columns if c not in ("member_id", "member_name")]
    return documents.select(token(F.col("member_id").cast("binary")).alias("member_token"), *rest)


def erase_silent_members(documents: DataFrame, records: DataFrame, keep_days: float = 14) -> DataFrame:
    """The documents, with member id and name only where the member has answered in the last ``keep_days`` days.

    Days count back from the greatest record time.  A name without an id goes
    too.  Without any records, nobody can be called silent and nothing goes.
    """
    last = records.agg(F.unix_micros(F.max("timestamp")).alias("last")).first()["last"]
    if last is None:
        return documents
    recent = records.where(F.unix_micros("timestamp") >= last - int(keep_days * 86_400_000_000))
    active = message_fields(recent, ["member.member_id"], keep=()).where(F.col("member_id").isNotNull()).distinct()
    active = active.select(F.col("member_id").alias("__active"))
    told = documents.join(active, F.col("member_id") == F.col("__active"), "left")
    kept = {c: F.when(F.col("__active").isNotNull(), F.col(c)) for c in ("member_id", "member_name")}
    return told.select(*(kept[c].alias(c) if c in kept else c for c in documents.columns))
