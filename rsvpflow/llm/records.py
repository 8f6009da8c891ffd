"""Token ids in files of length-delimited binary records, with an offset index for shuffled reads.

A record is framed as

    length of the data (8 bytes) | masked checksum of these 8 bytes (4)
    data | masked checksum of the data (4)

all little-endian.  The checksum is CRC-32, rotated right by 15 bits plus a
constant, so that data which itself holds checksums stays safe.  A record's
data are the ids of one document.  The index is a Parquet table beside the
record files: where each document's record lies and how long it is, so a
reader can take documents in any order without scanning.
"""

from __future__ import annotations

import struct
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rsvpflow.llm.common import small, tidy
from rsvpflow.llm.files import located
from rsvpflow.llm.tokens import common_units, encoder, stretches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Records read together.
BATCH = 256


def masked(data: bytes) -> int:
    """The masked checksum of ``data``."""
    c = zlib.crc32(data)
    return (((c >> 15) | (c << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def framed(data: bytes) -> bytes:
    """``data`` as one record."""
    head = struct.pack("<Q", len(data))
    return b"".join((head, struct.pack("<I", masked(head)), data, struct.pack("<I", masked(data))))


def unframed(record: bytes) -> bytes:
    """The data of one record; raises ValueError if a checksum or the length is wrong."""
    size, check = struct.unpack_from("<QI", record)
    if check != masked(record[:8]) or len(record) != size + 16:
        raise ValueError("damaged record: its length doesn't hold")
    data = record[12:-4]
    if struct.unpack_from("<I", record, 12 + size)[0] != masked(data):
        raise ValueError("damaged record: its data don't match their checksum")
    return data


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text, then ``end_id``, to record files in ``folder`` in ascending id order.

    Files are numbered in that order, null ids first.  A task that runs again
    writes a file of its own; the index names only the files whose tasks were
    committed.  A null text counts as empty.
    """
    d = docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("text"))
    kind = d.schema["doc_id"].dataType.simpleString()
    common = common_units(d, tokenizer)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        part = task.partitionId()
        name = f"part-{part:06d}-{task.taskAttemptId()}.records"
        store, path = located(folder)
        store.create_dir(path, recursive=True)
        enc, at, start = encoder(tokenizer, common), 0, 0
        end = np.array([end_id], enc.dtype).tobytes()
        with store.open_output_stream(f"{path}/{name}") as out:
            for b in batches:
                index = []
                for together in stretches(b["text"]):
                    for ids in enc.encode([x or "" for x in b["text"].iloc[together]]):
                        out.write(record := framed(ids + end))
                        n = len(ids) // enc.dtype.itemsize + 1
                        index.append((part, name, at, len(record), enc.dtype.itemsize, start, n))
                        at, start = at + len(record), start + n
                cols = ["part", "file", "at", "bytes", "id_bytes", "start_in_file", "n_tokens"]
                yield pd.concat([b[["doc_id"]].reset_index(drop=True), pd.DataFrame(index, columns=cols)], axis=1)

    schema = f"doc_id {kind}, part int, file string, at long, bytes long, id_bytes int, start_in_file long, n_tokens long"
    ordered = d.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(tidy(rows), schema).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index, with ``start``: the number of ids in all records before."""
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return index.join(small(files), "part").withColumn("start", F.col("before") + F.col("start_in_file")).drop("before")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, in its order: doc_id, start and ``ids`` (binary, 4 bytes each)."""
    kind = index.schema["doc_id"].dataType.simpleString()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = located(folder)
        name, source = None, None
        for b in batches:
            for i in range(0, len(b), BATCH):
                part, out = b.iloc[i : i + BATCH], []
                for file, at, size, width in zip(part["file"], part["at"], part["bytes"], part["id_bytes"]):
                    if file != name:
                        if source:
                            source.close()
                        name, source = file, store.open_input_file(f"{path}/{file}")
                    data = unframed(source.read_at(size, at))
                    out.append(np.frombuffer(data, f"<u{width}").astype("<u4").tobytes())
                yield part[["doc_id", "start"]].assign(ids=out)

    return index.select("doc_id", "start", "file", "at", "bytes", "id_bytes").mapInPandas(
        rows, f"doc_id {kind}, start long, ids binary"
    )
