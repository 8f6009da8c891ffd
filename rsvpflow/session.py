"""Session settings and the shared folder jobs write their state to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Shuffle partitions should be sized so a
# partition fits executor memory at the target scale; AQE coalesces small
# ones and splits skewed joins at run time; the RocksDB state store keeps
# streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "rsvpflow", master: str | None = None, **conf: str) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf`` (dots written as ``__`` in keys are allowed)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session (one machine, nothing to share) without the
    setting gets a fresh temporary folder; on a cluster the setting is
    required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rsvpflow-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor shares "
            "(for example on HDFS or object storage) for checkpoints and job state"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/rsvpflow/{job}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Jobs that use one parsed projection in several branches (scans with a
    carry table, models, graph rounds) would otherwise re-read and re-parse
    the topic once per branch; the checkpoint also cuts the lineage, so a
    lost executor recomputes from the checkpoint, not from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_round(df):
    """Write one round of a loop to a new shared folder and read it from there.

    A checkpoint keeps the size that Spark estimated for its plan, and a
    join's estimate is the product of its inputs' sizes.  In a loop the digits
    of that number multiply with each round, until it fills the driver's
    memory.  Files have a true size, plain ones that of their rows.
    """
    folder = new_run_folder(df.sparkSession, "round")
    df.write.options(**{"compression": "none", "parquet.enable.dictionary": "false"}).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
