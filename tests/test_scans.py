"""Block-wise ordered scans equal plain windows; exact percentiles equal brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rsvpflow.operators.quantiles import nearest_rank_percentiles
from rsvpflow.operators.sequences import previous_row, running_aggregate


def _data(spark):
    rnd = random.Random(3)
    # One hot key holds most rows; a null key is a key too.
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b", None]), i, rnd.randint(-50, 50)) for i in range(600)]
    return spark.createDataFrame(rows, "k string, o bigint, v bigint")


@pytest.mark.parametrize("null_safe", [True, False])
def test_previous_row_matches_lag(spark, null_safe):
    df = _data(spark)
    if not null_safe:
        df = df.where(F.col("k").isNotNull())
    got = previous_row(df, ["k"], ["o"], F.floor(F.col("o") / 37), ["v"], name="p", null_safe=null_safe).select(
        "k", "o", F.col("p.v").alias("pv")
    )
    want = df.select("k", "o", F.lag("v").over(Window.partitionBy("k").orderBy("o")).alias("pv"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


@pytest.mark.parametrize("null_safe", [True, False])
def test_running_aggregates_match_windows(spark, null_safe):
    df = _data(spark)
    if not null_safe:
        df = df.where(F.col("k").isNotNull())
    block = F.floor(F.col("o") / 50)
    incl = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    s = running_aggregate(df, ["k"], ["o"], block, "v", "s", how="sum", null_safe=null_safe)
    m = running_aggregate(df, ["k"], ["o"], block, "v", "m", how="max", inclusive=False, null_safe=null_safe)
    want_s = df.select("k", "o", F.sum("v").over(incl).alias("s"))
    want_m = df.select("k", "o", F.max("v").over(excl).alias("m"))
    assert sorted(map(tuple, s.select("k", "o", "s").collect()), key=str) == sorted(map(tuple, want_s.collect()), key=str)
    assert sorted(map(tuple, m.select("k", "o", "m").collect()), key=str) == sorted(map(tuple, want_m.collect()), key=str)


def test_nearest_rank_percentiles(spark):
    rnd = np.random.default_rng(5)
    vals = {"x": rnd.integers(-10_000, 500_000, 997), "y": np.array([7]), "z": rnd.integers(0, 3, 40)}
    rows = [(k, int(v)) for k, arr in vals.items() for v in arr]
    df = spark.createDataFrame(rows, "k string, v bigint")
    got = {r.k: (r.p50, r.p99) for r in nearest_rank_percentiles(df, ["k"], "v", {"p50": 0.5, "p99": 0.99}, width=1000).collect()}
    for k, arr in vals.items():
        s = np.sort(arr)
        want = tuple(int(s[int(np.ceil(q * len(s))) - 1]) for q in (0.5, 0.99))
        assert got[k] == want
