"""Files that tasks write and read themselves, on any storage that pyarrow knows by URI."""

from __future__ import annotations

import sys

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from rsvpflow.session import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as compressed Parquet to a new folder that all executors share, and read it from there."""
    folder = new_run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
