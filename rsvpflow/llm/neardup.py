"""Near-duplicate texts by prefix filtering, verified by banded alignment.

A text is its word five-grams in order; repeated five-grams count as different
ones.  All texts sort their shingles in one common order, rare ones first.  Two
similar texts have so many shingles in common that some are among the first few
of both, so texts that don't meet there can't be similar: no pair is lost.
What many texts share, such as a template, comes last and brings few together.
Equal texts count once throughout.

Texts that meet in a shingle are first aligned with one leader only, the one
that meets most others.  What this leaves in different components is then
compared pair by pair.  Of whole texts, only those to be aligned are moved, as
one short hash for each word.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.llm.common import scratch_name, tidy
from rsvpflow.llm.tokens import forget_encoders
from rsvpflow.operators.components import connected_components
from rsvpflow.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = re.compile("[^\x20\x09-\x0d]+")

#: Words in a shingle.
SHINGLE = 5
#: Shingles in which similar texts meet at least; one that meets by chance is not enough then.
MEETINGS = 3
#: One text in so many is read to learn which shingles are common, and the most common ones kept.
SAMPLED, COMMON = 32, 1 << 20

#: Texts whose shingles are in memory together, and words whose hashes are remembered.
TOGETHER, REMEMBERED = 256, 150_000

#: Bits of the filter for wanted texts: so many for each of them, and at most.
BITS_EACH, MAX_BITS = 32, 1 << 28

_M = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def hashed(text: str, known: dict[str, int]) -> np.ndarray:
    """Hashes of the text's words in order; ``known`` remembers them."""
    words = WORDS.findall(text)
    for w in words:
        if w not in known:
            known[w] = xxhash.xxh32_intdigest(w.encode("utf-8", "replace"))
    return np.fromiter(map(known.__getitem__, words), np.uint32, len(words))


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the five-word shingles of hashed ``words`` in order; repeats of one differ.

    Fewer words are one shingle, no words none.
    """
    h = words.astype(np.uint64)
    if not len(h):
        return h
    if len(h) < SHINGLE:
        h = np.concatenate([h, np.zeros(SHINGLE - len(h), np.uint64)])
    n = len(h) - SHINGLE + 1
    s = h[:n].copy()
    for i in range(1, SHINGLE):
        s = s * _M + h[i : i + n]
    s = _mixed(s)
    order = np.argsort(s, kind="stable")
    x = s[order]
    if (same := x[1:] == x[:-1]).any():
        at = np.arange(n)
        first = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), at, 0))
        s[order] = _mixed(x + (at - first).astype(np.uint64) * _M)
    return s


def head(s: np.ndarray, common: np.ndarray, rank: np.ndarray, threshold: float) -> np.ndarray:
    """The shingles, rare ones first, of which a text with ``threshold`` similarity to ``s`` has at least ``MEETINGS``.

    ``common`` are the common shingles in ascending order, ``rank`` tells how common each is.
    """
    if not len(s):
        return s
    place = s >> np.uint64(1)
    if len(common):
        at = np.minimum(np.searchsorted(common, s), len(common) - 1)
        known = common[at] == s
        place[known] = rank[at[known]] | np.uint64(1 << 63)
    n = min(len(s), int(len(s) - threshold * len(s) + 1e-6) + MEETINGS)
    first = np.argpartition(place, n - 1)[:n]
    return s[first[np.argsort(place[first])]]


def similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Shingles that an alignment of ``a`` and ``b`` matches, over all shingles of both; 0 if below ``threshold``.

    An alignment good enough leaves few shingles unmatched, so matches
    further than that off the diagonal are out of the band.
    """
    total = len(a) + len(b)
    least = threshold * total / (1 + threshold)
    if min(len(a), len(b)) < least - 1e-9:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= total - 2 * least + 1e-9
    j = j[near][np.argsort(i[near])]
    if len(j) > 1 and (j[1:] < j[:-1]).any():
        tails: list[int] = []  # the longest run of matches in the order of both
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at : at + 1] = [x]
        matched = len(tails)
    else:
        matched = len(j)
    return matched / (total - matched) if matched >= least - 1e-9 else 0.0


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """The rows of ``batches``, some at a time and without ``text``, with the hashed words of their texts."""
    forget_encoders()
    known: dict[str, int] = {}
    for b in batches:
        for i in range(0, len(b), TOGETHER):
            found, some = [], b.iloc[i : i + TOGETHER]
            for t in some["text"]:
                found.append(hashed(t, known))
                if len(known) > REMEMBERED:
                    known.clear()
            yield some.drop(columns="text"), found


def _common(keyed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several texts of a sample share, ascending, and their ranks from the least common on."""

    def every(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, found in _hashed(batches):
            yield pd.DataFrame({"shingle": np.concatenate([shingles(w) for w in found]).view(np.int64)})

    some = keyed.where(F.pmod(F.xxhash64("key"), F.lit(SAMPLED)) == 0).select("key", "text").dropDuplicates(["key"])
    counts = some.mapInPandas(tidy(every), "shingle long").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    found = counts.where("n > 1").orderBy(F.desc("n"), "shingle").limit(COMMON).select("shingle").toArrow()
    common = found["shingle"].to_numpy().view(np.uint64)[::-1]
    order = np.argsort(common)
    return common[order], order.astype(np.uint64)


def _met(keyed: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Where different texts meet: shingle, node, size, the shingle's place ``at`` in the head, and how many ``members`` it has."""
    common, rank = _common(keyed)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rest, found in _hashed(batches):
            found = [shingles(w) for w in found]
            heads = [head(s, common, rank, threshold).view(np.int64) for s in found]
            yield rest.assign(size=[len(s) for s in found], head=heads)

    each = keyed.select("key", "text").mapInPandas(tidy(rows), "key string, size long, head array<long>").where("size > 0")
    one = each.groupBy("key").agg(F.first("size").alias("size"), F.first("head").alias("head")).join(nodes, "key")
    # Most shingles have one member only: they are moved once, and not kept.
    each = one.select("node", "size", F.posexplode("head").alias("at", "shingle"))
    members = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    return materialize(each.withColumn("members", members).where("members > 1"))


def _likely(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key is in the written table ``wanted``, and a few others.

    A bitmap of hashed keys goes to every executor, so that the texts of all
    other rows stay where they are.
    """
    at = F.pmod(F.xxhash64("key"), F.lit(min(MAX_BITS, BITS_EACH * wanted.count() + 1)))
    piece, bit = F.bitmap_bucket_number(at), F.bitmap_bit_position(at)
    p = scratch_name(keyed)
    pieces = wanted.groupBy(piece.alias(p)).agg(F.bitmap_construct_agg(bit).alias(f"{p}_bits"))
    byte = F.conv(F.hex(F.substring(F.col(f"{p}_bits"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = keyed.withColumn(p, piece).join(F.broadcast(pieces), p)
    return held.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*keyed.columns)


def _aligned(pairs: DataFrame, keyed: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar enough."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rest, found in _hashed(batches):
            yield rest.assign(words=[w.tobytes() for w in found])

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        found, last, y = [], None, None
        for of_a, of_b in zip(a, b):
            if of_b != last:
                last, y = of_b, shingles(np.frombuffer(of_b, np.uint32))
            found.append(similarity(shingles(np.frombuffer(of_a, np.uint32)), y, threshold) > 0)
        return pd.Series(found, dtype=bool)

    pairs = materialize(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = materialize(nodes.join(wanted, "node").select("node", "key"))
    texts = _likely(keyed.select("key", "text"), wanted).mapInPandas(tidy(packed), "key string, words binary")
    texts = materialize(texts.dropDuplicates(["key"]).join(wanted, "key").select("node", "words"))
    left = texts.select(F.col("node").alias("a"), F.col("words").alias("of_a"))
    right = texts.select(F.col("node").alias("b"), F.col("words").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b")
    return materialize(both.where(similar("of_a", "of_b")).select("a", "b"))


def _pairs(members: DataFrame, others: DataFrame, threshold: float, once: Column | None = None) -> DataFrame:
    """Pairs (a, b) of ``members`` (x) and ``others`` (y) that meet as often as similar texts do.

    Both have the columns shingle, node, component, size and at, the
    shingle's place.  Pairs within a component are left out.  ``once`` holds
    for one order of a pair that comes in both.
    """
    x, y = members.alias("x"), others.alias("y")
    # Similar texts share so many shingles; the first they share have almost as many after them.
    least = (F.col("x.size") + F.col("y.size")) * (threshold / (1 + threshold)) - 1e-6
    early = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at")) + (MEETINGS - 1) >= least
    apart = F.col("x.component") != F.col("y.component")
    both = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & apart & early & (F.lit(True) if once is None else once))
    both = both.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"), least.alias("least"))
    met = both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.first("least").alias("least"))
    return met.where(F.col("n") >= F.least(F.lit(float(MEETINGS)), "least")).select("a", "b")


def _components(keyed: DataFrame, keys: DataFrame, threshold: float) -> DataFrame:
    """The component of each text that is similar to another: (key, component).  ``keys`` has the keys of all texts."""
    nodes = materialize(keys.distinct().withColumn("node", F.monotonically_increasing_id()))
    met = _met(keyed, nodes, threshold).withColumn("component", F.col("node"))
    # Who meets most others leads.
    weight = met.groupBy("node").agg(F.sum("members").alias("weight"))
    member = F.struct("node", "component", "size", "at")
    leaders = met.join(weight, "node").groupBy("shingle").agg(F.max_by(member, F.struct("weight", "node")).alias("leader"))
    links = _aligned(_pairs(met, leaders.select("shingle", "leader.*"), threshold), keyed, nodes, threshold)
    labels = connected_components(links)
    met = met.drop("component").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    met = materialize(met)
    # Where components meet, all texts outside the largest are compared with all of the others.
    parts = met.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("parts"))
    open_ = materialize(met.join(parts.where("parts > 1").select("shingle", "largest"), "shingle"))
    once = (F.col("y.component") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node"))
    pairs = _pairs(open_.where("component != largest"), open_, threshold, once)
    links = links.union(_aligned(pairs, keyed, nodes, threshold))
    return connected_components(links).join(nodes, "node").select("key", "component")


def _keyed(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    t = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.md5(t.cast("binary")).alias("key"), t.alias("text"))


def _members(docs: DataFrame, threshold: float, id_col: str, text: str) -> DataFrame:
    """One row per document: doc_id, key and the component that its near-duplicates share."""
    keyed = _keyed(docs, id_col, text)
    each = materialize(keyed.select("doc_id", "key"))
    each = each.join(_components(keyed, each.select("key"), threshold), "key", "left")
    return materialize(each.withColumn("component", F.coalesce(F.col("component").cast("string"), "key")))


def classes(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, ``key`` (equal for equal texts) and ``class_id``, the least id of its near-duplicates.

    A class is what chains of texts with similarity ``threshold`` or more
    hold together.  A null text counts as empty; texts without words form
    classes with their equals only.
    """
    each = _members(docs, threshold, id_col, text)
    least = each.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return each.join(least, "component").select("doc_id", "key", "class_id")


def keep_one(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class of near-duplicates, the one with the least id, its columns as they were.

    Ids may be null or recur: texts that aren't similar are all kept.
    """
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    kept = _members(docs, threshold, id_col, text).groupBy("component").agg(F.min(first).alias("first"))
    p = scratch_name(docs)
    kept = materialize(kept.select(F.col("first.doc_id").alias(f"{p}_id"), F.col("first.key").alias(f"{p}_kept")))
    keyed = docs.withColumn(p, F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))
    same = F.col(id_col).eqNullSafe(F.col(f"{p}_id")) & (F.col(p) == F.col(f"{p}_kept"))
    return keyed.join(kept, same).dropDuplicates([p]).select(*(keyed[c] for c in docs.columns))
