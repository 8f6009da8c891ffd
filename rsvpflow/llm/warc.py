"""WARC archives: writing pages as records, and reading archives back split by split.

A large archive is searched by many tasks at once.  Each reports where a
record seems to begin in its split of the file, and where the chain of records
from there leaves the split.  A page can itself contain what looks like a
record, so only the chain from the start of the file counts; pointer jumping
finds where it enters each split, in a number of rounds that grows with the
logarithm of the number of splits.  Each stretch is then read by one task.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.llm.common import small
from rsvpflow.llm.files import located
from rsvpflow.session import materialize, materialize_round

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC, BLANK_LINE = b"WARC/1.0\r\n", b"\r\n\r\n"
NEXT = re.compile(b"(?<=%s)%s" % (BLANK_LINE, re.escape(MAGIC)))

#: Payloads shorter than this are always written out; a reference would save nothing.
LEAST_SHARED = 1000

#: Tasks that splits are dealt over at most; records and bytes of payloads in one batch of rows.
MAX_TASKS, BATCH_RECORDS, BATCH_BYTES = 10_000, 256, 32 << 20


def record(page: str, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit names its response instead of repeating the payload."""
    lines = [
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Target-URI: {re.sub('[\x00-\x20]+', '%20', url)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: text/html; charset=utf-8",
    ]
    if refers_to:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"]
        payload = b""
    lines.append(f"Content-Length: {len(payload)}")
    return b"".join((MAGIC, "\r\n".join(lines).encode("utf-8", "replace"), b"\r\n\r\n", payload, b"\r\n\r\n"))


def write_warc(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page (page_id, url, html) to archives in ``folder``; returns the written files.

    Of pages with equal payloads of ``LEAST_SHARED`` bytes or more, the one
    with the largest id is the response and the others revisit it.  A null
    html is an empty payload.  A task that runs again writes a file of its
    own; only files of committed tasks are returned (file, size).
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    p = pages.select(F.col("page_id").cast("string").alias("page"), "page_id", "url", payload.alias("payload"))
    p = p.withColumn("digest", F.sha1("payload"))
    shared = p.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
    shared = shared.agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    p = p.join(small(materialize(shared)), "digest", "left")
    p = p.withColumn("refers_to", F.when(F.col("page_id") < F.col("first"), F.col("first").cast("string")))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.warc"
        store, path = located(folder)
        store.create_dir(path, recursive=True)
        size = 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for b in batches:
                for page, url, data, digest, to in zip(b["page"], b["url"], b["payload"], b["digest"], b["refers_to"]):
                    out.write(r := record(page or "", url or "", bytes(data), digest, to, date))
                    size += len(r)
        if size:
            yield pd.DataFrame({"file": [name], "size": [size]})

    columns = ["page", "url", "payload", "digest", "refers_to"]
    return materialize(p.select(*columns).mapInPandas(rows, "file string, size long"))


def list_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The archives (file, size) in a folder that something else has written."""
    store, path = located(folder)
    found = store.get_file_info(fs.FileSelector(path))
    return spark.createDataFrame([(x.base_name, x.size) for x in found if x.extension == "warc"], "file string, size long")


def _header(source, at: int, size: int) -> tuple[dict[str, str], int] | None:
    """Fields of the record at ``at`` and where its content begins; None if no record is there."""
    data, step = b"", 4096
    while (end := data.find(b"\r\n\r\n")) < 0:
        more = source.read_at(min(step, size - at - len(data)), at + len(data)) if at + len(data) < size else b""
        if not more:
            return None
        data, step = data + more, 2 * step
        if not data.startswith(MAGIC[: len(data)]):
            return None
    fields = (x.partition(":") for x in data[len(MAGIC) : end].decode("utf-8", "replace").split("\r\n"))
    return {k.strip().lower(): v.strip() for k, _, v in fields}, at + end + 4


def _dealt(splits: DataFrame) -> DataFrame:
    """Deal ``splits``, few short rows with much work behind each, evenly over tasks."""
    return splits.repartition(min(max(splits.count(), 1), MAX_TASKS))


def candidates(files: DataFrame, folder: str, split: int = 32 << 20) -> DataFrame:
    """Wherever a record seems to begin: (file, at, next), found split by split.

    ``next`` is where the chain of records from there leaves the split or ends.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = located(folder)
        for b in batches:
            for file, size, start in zip(b["file"], b["size"], b["start"]):
                ends = {}
                with store.open_input_file(f"{path}/{file}") as source:
                    # A record stands at the start of the file or follows a blank line, so a header that is
                    # looked at ends before the next one begins.
                    lead = min(start, len(BLANK_LINE))
                    data = source.read_at(min(lead + split + len(MAGIC) - 1, size - start + lead), start - lead)
                    places = [0] if not start and data.startswith(MAGIC) else []
                    for at in chain(places, (m.start() for m in NEXT.finditer(data))):
                        head = _header(source, start - lead + at, size)
                        if head and (length := head[0].get("content-length", "")).isdecimal() and len(length) < 19:
                            ends[start - lead + at] = head[1] + int(length) + 4
                for at in reversed(ends):
                    ends[at] = ends.get(ends[at], ends[at])
                yield pd.DataFrame({"file": file, "at": list(ends.keys()), "next": list(ends.values())})

    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split).cast("long"))
    splits = files.where("size > 0").withColumn("start", F.explode(starts))
    return _dealt(splits).mapInPandas(rows, "file string, at long, next long")


def chained(found: DataFrame) -> DataFrame:
    """Where the chain from the start of each file enters a split, and leaves it: those (file, at, next) of ``found``.

    In each round every place reached so far marks the one that its pointer
    names, and all pointers double their reach.
    """
    found = materialize(found)
    named = found.select("file", F.col("next").alias("at")).distinct()
    entries = found.where("at = 0").union(found.where("at > 0").join(named, ["file", "at"], "left_semi"))
    links = materialize_round(entries.select("file", "at", "next", F.col("next").alias("jump"), (F.col("at") == 0).alias("reached")))
    while links.where("reached and jump is not null").limit(1).count():
        marks = links.where("reached and jump is not null").select("file", F.col("jump").alias("at"), F.lit(True).alias("hit"))
        ahead = links.select("file", F.col("at").alias("jump"), F.col("jump").alias("further"))
        links = links.join(marks, ["file", "at"], "left").join(ahead, ["file", "jump"], "left")
        links = links.select("file", "at", "next", F.col("further").alias("jump"), (F.col("reached") | F.col("hit").isNotNull()).alias("reached"))
        links = materialize_round(links)
    return links.where("reached").select("file", "at", "next")


def read_warc(files: DataFrame, folder: str, split: int = 32 << 20) -> DataFrame:
    """The records of ``files`` (file, size) in ``folder``.

    Columns: page, url, record_type, refers_to, payload_bytes,
    payload_digest (hex SHA-1) and payload, which is null for a revisit.
    Raises if a file's chain doesn't end at its end, or a payload doesn't
    match its digest.
    """
    reached = materialize(chained(candidates(files, folder, split)))
    ends = reached.groupBy("file").agg(F.max("next").alias("end"))
    broken = files.where("size > 0").join(ends, "file", "left").where("end is null or end != size").limit(1).collect()
    if broken:
        raise ValueError(f"damaged archive: {broken[0]['file']} has records up to {broken[0]['end']} of {broken[0]['size']} bytes")

    def records(source, file: str, at: int, end: int) -> Iterator[tuple]:
        while at < end:
            f, start = _header(source, at, end)
            kind, digest = f["warc-type"], f["warc-payload-digest"].removeprefix("sha1:")
            length = int(f["content-length"])
            payload = source.read_at(length, start) if kind != "revisit" else None
            if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"damaged archive: the payload at {at} of {file} doesn't match its digest")
            to = f.get("warc-refers-to", "").removeprefix("<urn:page:").removesuffix(">") or None
            page = f["warc-record-id"].removeprefix("<urn:page:").removesuffix(">")
            yield page, f["warc-target-uri"], kind, to, int(f["x-payload-length"]), digest, payload
            at = start + length + 4

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = located(folder)
        cols = ["page", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        for b in batches:
            for file, at, end in b[["file", "at", "next"]].itertuples(index=False):
                out, held = [], 0
                with store.open_input_file(f"{path}/{file}") as source:
                    for r in records(source, file, at, end):
                        out.append(r)
                        held += len(r[-1] or b"")
                        if len(out) == BATCH_RECORDS or held >= BATCH_BYTES:
                            yield pd.DataFrame(out, columns=cols)
                            out, held = [], 0
                if out:
                    yield pd.DataFrame(out, columns=cols)

    schema = "page string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return _dealt(reached).mapInPandas(rows, schema)
