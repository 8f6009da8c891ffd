"""Sharding by balanced label propagation: linked documents meet in one shard, shards stay even.

Documents are linked through groups (a document may be in several), so a
group of n documents costs n rows, not n^2 links.  At first the groups are laid
end to end, large ones first, and cut where a shard is full, so that few are
split.  Each round a group votes for the shard that holds most of it, and its
other documents ask to move there; a shard admits as many as it has room for
and as leave it in the same round.  At the end every shard
holds the same number of documents, give or take one: what a shard has over
its quota moves on, with the unlinked documents, to where room is left.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.llm.common import numbered
from rsvpflow.session import materialize


def quotas(total: int, shards: int) -> list[int]:
    """The documents each shard holds in the end; they differ by one at most."""
    return [total // shards + (s < total % shards) for s in range(shards)]


def _pick(values: list, at: Column, kind: str) -> Column:
    return F.get(F.array(*(F.lit(v).cast(kind) for v in values)), at)


def _laid_out(members: DataFrame, quota: list[int]) -> DataFrame:
    """Each document's groups and first shard: (doc_id, groups, shard)."""
    state = members.groupBy("doc_id").agg(F.collect_set("group").alias("groups"))
    state = materialize(state.withColumn("group", F.array_min("groups")))
    sizes = state.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    lot = [(-F.floor(F.log2("n"))).alias("class"), F.pmod(F.xxhash64("group"), F.lit(256)).alias("bucket")]
    sizes = materialize(sizes.select("group", "n", *lot))
    upto = Window.orderBy("class", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = sizes.groupBy("class", "bucket").agg(F.sum("n").alias("all"))
    buckets = buckets.select("class", "bucket", F.coalesce(F.sum("all").over(upto), F.lit(0)).alias("start"))
    inner = Window.partitionBy("class", "bucket").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("before", F.coalesce(F.sum("n").over(inner), F.lit(0))).join(buckets, ["class", "bucket"])
    starts = starts.select("group", (F.col("start") + F.col("before")).alias("start"))
    at = numbered(state, ["group"], ["doc_id"], "n").join(starts, "group").withColumn("n", F.col("n") + F.col("start"))
    ends = accumulate(quota[:-1])
    shard = sum((F.when(F.col("n") >= e, 1).otherwise(0) for e in ends), F.lit(0)).cast("int")
    return materialize(at.select("doc_id", "groups", shard.alias("shard")))


def admissions(asked: list[list[int]], room: list[int]) -> list[float]:
    """The share of those who ask for each shard that it can admit; ``asked[a][b]`` documents ask to move from a to b.

    Who leaves a shard makes room there.  Starts with everybody moving and
    lowers the shares until no shard takes in more than it has room for.
    """
    shards = range(len(room))
    share = [1.0] * len(room)
    while True:
        new = []
        for b in shards:
            entering = sum(asked[a][b] for a in shards if a != b)
            leaving = sum(asked[b][c] * share[c] for c in shards if c != b)
            new.append(max(0.0, min(share[b], (room[b] + leaving) / entering)) if entering else 0.0)
        if max(x - y for x, y in zip(share, new)) < 1e-6:
            return new
        share = new


def propagate(members: DataFrame, quota: list[int], rounds: int = 12, seed: int = 7) -> DataFrame:
    """Give each linked document a shard near its neighbours: (doc_id, shard).

    ``members`` has one row per document and group (doc_id, group).  Stops
    when no document moves, or after ``rounds``: every state is a valid one,
    later rounds only cut fewer links.
    """
    shards = len(quota)
    state = _laid_out(members, quota)
    for turn in range(rounds):
        each = state.select("doc_id", "shard", F.explode("groups").alias("group"))
        votes = each.groupBy("group", "shard").agg(F.count(F.lit(1)).alias("votes"))
        # Equal votes fall to a shard that differs from group to group.
        rank = F.struct("votes", F.xxhash64("group", "shard"))
        leaders = votes.groupBy("group").agg(F.max_by("shard", rank).alias("leader"), F.max("votes").alias("votes"))
        wishes = (
            each.join(leaders, "group")
            .groupBy("doc_id")
            .agg(
                F.first("shard").alias("shard"),
                F.collect_set("group").alias("groups"),
                F.max_by("leader", F.struct("votes", "leader")).alias("wish"),
            )
        )
        wishes = materialize(wishes)
        room, asked = list(quota), [[0] * shards for _ in quota]
        for r in wishes.groupBy("shard", "wish").count().collect():  # at most shards^2 rows
            room[r["shard"]] -= r["count"]
            asked[r["shard"]][r["wish"]] = r["count"]
        admitted = admissions(asked, room)
        if max(admitted) * sum(n for a, row in enumerate(asked) for b, n in enumerate(row) if a != b) < 1:
            break
        lot = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1 + turn)), F.lit(1 << 30)) / F.lit(float(1 << 30))
        moves = (F.col("shard") != F.col("wish")) & (lot < _pick(admitted, F.col("wish"), "double"))
        state = materialize(wishes.select("doc_id", "groups", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard")))
    return state.select("doc_id", "shard")


def place(docs: DataFrame, links: DataFrame, shards: int = 8, rounds: int = 12, seed: int = 7) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to ``docs``, which has a column doc_id.

    ``links`` has one row per document and group (doc_id, group); groups of
    one document link nothing.  ``docs`` is a written table with one row per
    doc_id that isn't null.  An empty table gives an empty result.
    """
    total = docs.count()
    quota = quotas(total, shards)
    shared = links.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group")
    labels = propagate(materialize(links.join(shared, "group")), quota, rounds, seed)
    at = docs.join(labels, "doc_id", "left").withColumn("shard", F.coalesce("shard", F.lit(-1)))
    at = materialize(numbered(materialize(at), ["shard"], ["doc_id"], "slot"))
    stays = (F.col("shard") >= 0) & (F.col("slot") < _pick(quota, F.col("shard"), "long"))
    kept = [0] * shards
    for r in at.where(stays).groupBy("shard").count().collect():
        kept[r["shard"]] = r["count"]
    # The others fill the room that is left, shard by shard.
    ends, free = [], 0
    for q, k in zip(quota, kept):
        free += q - k
        ends.append(free)
    rest = materialize(at.where(~stays).drop("shard", "slot").withColumn("one", F.lit(0)))
    rest = numbered(rest, ["one"], ["doc_id"], "n").drop("one")
    shard = sum((F.when(F.col("n") >= e, 1).otherwise(0) for e in ends), F.lit(0)).cast("int")
    starts = [k - e + (q - k) for k, e, q in zip(kept, ends, quota)]
    rest = rest.withColumn("shard", shard).withColumn("slot", F.col("n") + _pick(starts, F.col("shard"), "long"))
    return at.where(stays).unionByName(rest.drop("n"))


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """Place documents in ``shards`` shards, equal texts together: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus one.  A null text counts as empty.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    light = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(raw) + 1).cast("long").alias("size"),
            F.crc32(raw.cast("binary")).alias("text_crc32"),
            F.md5(raw.cast("binary")).alias("group"),
        )
    )
    return place(light.drop("group"), light.select("doc_id", "group"), shards, **settings)
