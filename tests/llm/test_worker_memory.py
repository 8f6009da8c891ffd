"""What Python workers keep in memory between tasks.  All texts are made up for the test."""

import re
import sys
import time
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from rsvpflow.llm import neardup, packing, tokens


def idle_mb(spark):
    """The most memory that a worker holds without using it; afterwards none does."""

    def held():
        return int(re.search(r"\nPrivate_Dirty:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024

    def given_back(batches):
        for _ in batches:
            time.sleep(0.5)  # so that each worker gets a task
        before = held()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        yield pd.DataFrame({"mb": [before - held()]})

    return max(r.mb for r in spark.range(0, 8, 1, 8).mapInPandas(given_back, "mb double").collect())


def test_workers_keep_no_freed_memory_after_packing(spark):
    idle_mb(spark)
    word = F.transform(F.sequence(F.lit(1), F.lit(700)), lambda i: F.concat(F.lit("w"), F.col("id") * i % 3001))
    docs = spark.range(0, 9000, 1, 1).select(F.col("id").alias("doc_id"), F.concat_ws(" ", word).alias("text"))
    packing.pieces(docs, tokens.default_tokenizer(), 1024, 0, "doc_id", "text")
    assert idle_mb(spark) < 25


def test_comparing_texts_drops_the_encoders():
    tokens.encoder(tokens.default_tokenizer())
    assert not list(neardup._hashed(iter([]))) and "_rsvpflow_encoders" not in sys.modules
