"""Secret scan: patterns find candidates, their spread over owners tells live credentials from examples.

A key that many owners show is a documentation example or was copied along
with some text; a key that one owner shows looks live.  The patterns' own
finds always stay; random-looking strings that no pattern knows are added
only when they belong to few owners.
"""

from __future__ import annotations

import hashlib
import math
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.spans import Span, apart, digest
from rsvpflow.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
# A run of these characters is long enough at its start or nowhere.
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
RANDOM = re.compile("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+")


def base_spans(text: str) -> list[tuple[Span, str]]:
    """Matches of the three patterns, leftmost and without overlap within a kind, each with its secret part."""
    out = [(("assign", *m.span()), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    out += [(("access", *m.span()), m[0]) for m in ACCESS.finditer(text)]
    return out + [(("hex", *m.span()), m[0]) for m in HEX.finditer(text)]


def _looks_random(s: str) -> bool:
    """Letters of both cases and digits, with at least 3.5 bits of entropy a character."""
    if not (re.search("[0-9]", s) and re.search("[a-z]", s) and re.search("[A-Z]", s)):
        return False
    n = len(s)
    return -sum(k / n * math.log2(k / n) for k in Counter(s).values()) >= 3.5


def random_spans(text: str, base: list[Span]) -> list[tuple[Span, str]]:
    """Random-looking strings that stand apart from the patterns' spans."""
    found = [("random", *m.span()) for m in RANDOM.finditer(text) if _looks_random(m[0])]
    return [(x, text[x[1] : x[2]]) for x in apart(found, base)] if found else []


def scan(docs: DataFrame, id_col: str, text: str, owner: str, repository: str) -> DataFrame:
    """One row per document with its candidates and a hash of each secret part, written once."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for t in b["text"]:
                base = base_spans(t := t or "")
                spans = [x for x, _ in base]
                both = [*base, *random_spans(t, spans)]
                found = [
                    {"kind": k, "start": s, "end": e, "hash": hashlib.blake2b(v.encode("utf-8", "replace"), digest_size=16).hexdigest()}
                    for (k, s, e), v in both
                ]
                out.append((*(sum(k == x[0] for x in spans) for k in KINDS[:3]), digest(spans, KINDS), found))
            cols = ["n_assign", "n_access", "n_hex", "base_sha256", "found"]
            ids = b[["doc_id", "owner", "repository"]].reset_index(drop=True)
            yield pd.concat([ids, pd.DataFrame(out, columns=cols)], axis=1)

    d = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"),
        F.col(text).alias("text"),
    )
    kind = d.schema["doc_id"].dataType.simpleString()
    found = "array<struct<kind: string, start: long, end: long, hash: string>>"
    schema = f"doc_id {kind}, owner string, repository string, n_assign long, n_access long, n_hex long, base_sha256 string, found {found}"
    return materialize(d.mapInPandas(rows, schema).withColumn("row", F.monotonically_increasing_id()))


def ownership(scanned: DataFrame) -> DataFrame:
    """For each secret's hash, how many owners and repositories show it; unnamed ones count as one."""
    each = scanned.select(
        F.coalesce("owner", F.lit("")).alias("owner"),
        F.coalesce("repository", F.lit("")).alias("repository"),
        F.explode("found.hash").alias("hash"),
    )
    # Copies of one secret shrink to one row per owner and repository before they meet.
    pairs = each.groupBy("hash", "owner", "repository").agg(F.lit(1))
    return pairs.groupBy("hash").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
    )


def find_secrets(
    docs: DataFrame,
    max_owners: int = 2,
    max_repositories: int = 10,
    id_col: str = "doc_id",
    text: str = "text",
    owner: str = "source",
    repository: str = "doc_id",
) -> DataFrame:
    """One row per document: doc_id, counts and digest of the patterns' spans, all spans, live and example secrets.

    A secret is live when at most ``max_owners`` owners show it, in at most
    ``max_repositories`` repositories, else an example.  Places are code points of the whole text; a null text counts as
    empty.
    """
    scanned = scan(docs, id_col, text, owner, repository)
    each = scanned.select("row", F.explode("found").alias("x")).select("row", "x.*")
    each = each.join(ownership(scanned), "hash")
    each = each.withColumn("live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    stays = (F.col("kind") != "random") | F.col("live")
    span = F.when(stays, F.struct("start", order.alias("order"), "end", "kind"))
    judged = each.groupBy("row").agg(
        F.array_sort(F.collect_list(span)).alias("all"),
        F.count_if("live").alias("n_live"),
        F.count_if(~F.col("live")).alias("n_examples"),
    )
    text_of = F.transform("all", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
    zero = F.lit(0).cast("long")
    return scanned.join(judged, "row", "left").select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        F.coalesce(F.array_join(text_of, ","), F.lit("")).alias("spans"),
        F.coalesce("n_live", zero).alias("n_live"),
        F.coalesce("n_examples", zero).alias("n_examples"),
    )
