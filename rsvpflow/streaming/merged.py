"""A stored table that micro-batches are merged into, each of them once.

Every batch is reduced to partial rows and written to its own partition, which
a replay of the batch replaces.  A reader combines these partials with the
table's base.  From time to time the batches are folded into a new base, and a
log says which batches it holds.  As combining partial rows gives the same
result in any order, late batches and replayed ones leave the table as one
batch with all rows would.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.streaming.sinks import batch_partition_sink

class MergedTable:
    """The table under ``path``, with rows as ``combine`` makes them.

    ``combine`` reduces raw or partial rows: combining parts of the rows first,
    and then the results, has to give what combining all rows at once does.
    One writer at a time.  Each ``fold_after`` batches become part of the base.
    """

    def __init__(self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame], fold_after: int = 50):
        self.spark, self.path, self.combine, self.fold_after = spark, path.rstrip("/"), combine, fold_after

    def _stored(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/{name}")
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def _log(self) -> list:
        log = self._stored("log")
        return [] if log is None else log.collect()

    def _loose(self, log: list) -> DataFrame | None:
        """Partial rows of the batches that the base doesn't hold yet."""
        held = {r.batch_id for r in log}
        upto = -1
        while upto + 1 in held:
            upto += 1
        rows = self._stored("batches")
        if rows is not None:
            rows = rows.where((F.col("batch_id") > upto) & ~F.col("batch_id").isin([b for b in held if b > upto]))
        return rows

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge the partial rows of a batch.  A batch merged before is replaced, or left out if the base holds it."""
        log = self._log()
        if batch_id not in {r.batch_id for r in log}:
            batch_partition_sink(f"{self.path}/batches")(rows, batch_id)
            if (batch_id + 1) % self.fold_after == 0:
                self.fold()

    def read(self, without: int | None = None) -> DataFrame | None:
        """The table as all merged batches leave it, or all but ``without``; None before the first batch with rows."""
        log = self._log()
        rows = self._loose(log)
        if rows is None:
            return None
        if without is not None:
            rows = rows.where(F.col("batch_id") != without)
        rows = rows.drop("batch_id")
        if log:
            rows = self.spark.read.parquet(max(log, key=lambda r: r.version).folder).unionByName(rows)
        return self.combine(rows)

    def fold(self) -> None:
        """Write a new base that holds every batch merged so far."""
        log = self._log()
        loose = self._loose(log)
        if loose is None:
            return
        new = loose.select(F.col("batch_id").cast("long")).distinct()
        folder, version = f"{self.path}/base/{uuid.uuid4().hex}", max((r.version for r in log), default=0) + 1
        self.read().write.parquet(folder)
        # One file, so that the new base counts from one moment on.
        new.select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"), "batch_id").coalesce(1).write.mode("append").parquet(f"{self.path}/log")
