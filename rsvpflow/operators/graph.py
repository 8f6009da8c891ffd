"""Graphs of groups linked by shared attending members.

The group-group graph is never materialised: a member in k groups would
add k^2 edges, and one very active member could then dominate the job.
Components and PageRank pass messages over the bipartite group-member
edges instead (group -> member -> group), and the similarity join only
pairs groups that share a MinHash band.  Iterations write each round to a
folder under ``spark.checkpoint.dir``, which cuts their lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.functions.text import answer
from rsvpflow.operators.components import connected_components
from rsvpflow.operators.envelope import message_fields
from rsvpflow.session import checkpoint_root, materialize_round


def attending_edges(records: DataFrame) -> DataFrame:
    """Distinct (group_id, member_id) pairs of yes answers."""
    m = message_fields(records, ["group.group_id", "member.member_id", "response"], keep=())
    return (
        m.where(F.col("group_id").isNotNull() & F.col("member_id").isNotNull() & (answer("response") == "yes"))
        .select("group_id", "member_id")
        .distinct()
    )


# ------------------------------------------------------------ similarity


def similar_groups(
    edges: DataFrame,
    min_members: int = 5,
    bands: int = 50,
    rows_per_band: int = 2,
    threshold: float = 0.4,
) -> DataFrame:
    """Pairs of groups whose member sets have Jaccard similarity of at least ``threshold``.

    Each group gets ``bands * rows_per_band`` MinHash values (minimum of a
    seeded 64-bit hash over its members); groups agreeing on every value of
    some band become candidates.  A pair with similarity J is a candidate
    with probability 1 - (1 - J^r)^b (about 1 - 6e-7 at J = 0.5 with the
    defaults).  Candidates are then scored exactly from the edges, so every
    reported similarity is the true one.
    """
    edges = _reliable_checkpoint(edges.select("group_id", "member_id"))
    sizes = edges.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_members)
    e = edges.join(sizes.select("group_id"), "group_id")
    hashes = bands * rows_per_band
    sig = (
        e.select("group_id", "member_id", F.explode(F.sequence(F.lit(0), F.lit(hashes - 1))).alias("i"))
        .groupBy("group_id", "i")
        .agg(F.min(F.xxhash64("member_id", "i")).alias("h"))
    )
    band_keys = sig.groupBy("group_id", F.floor(F.col("i") / rows_per_band).alias("band")).agg(
        F.xxhash64(F.sort_array(F.collect_list(F.struct("i", "h")))).alias("key")
    )
    a = band_keys.select(F.col("group_id").alias("group_a"), "band", "key")
    b = band_keys.select(F.col("group_id").alias("group_b"), "band", "key")
    candidates = a.join(b, ["band", "key"]).where(F.col("group_a") < F.col("group_b")).select("group_a", "group_b").distinct()
    ea = e.select(F.col("group_id").alias("group_a"), "member_id")
    eb = e.select(F.col("group_id").alias("group_b"), "member_id")
    inter = (
        candidates.join(ea, "group_a")
        .join(eb, ["group_b", "member_id"])
        .groupBy("group_a", "group_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    na = sizes.select(F.col("group_id").alias("group_a"), F.col("n").alias("na"))
    nb = sizes.select(F.col("group_id").alias("group_b"), F.col("n").alias("nb"))
    scored = inter.join(na, "group_a").join(nb, "group_b").select(
        "group_a",
        "group_b",
        (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("similarity_estimate"),
    )
    return scored.where(F.col("similarity_estimate") >= threshold)


# ------------------------------------------------------------ components


def _reliable_checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def overlap_components(edges: DataFrame) -> DataFrame:
    """Connected components of groups linked by a shared member, labelled by their least group_id.

    Each group is linked with the first group of each of its members, which
    joins the same groups as linking all pairs would.
    """
    e = _reliable_checkpoint(edges.select("group_id", "member_id"))
    first = e.groupBy("member_id").agg(F.min("group_id").alias("b"))
    labels = connected_components(e.join(first, "member_id").select(F.col("group_id").alias("a"), "b"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("group_id"), "component", "size")


# ------------------------------------------------------------ PageRank


def _flow(links: DataFrame, ranks: DataFrame, column: str) -> DataFrame:
    """What each group gets if every group shares out ``column`` among its linked groups: (group_id, flow)."""
    each = links.join(ranks.select("group_id", (F.col(column) / F.col("W")).alias("x")), "group_id")
    # A member passes on what its other groups give.
    given = F.sum("x").over(Window.partitionBy("member_id")) - F.col("x")
    return each.select("group_id", given.alias("given")).groupBy("group_id").agg(F.sum("given").alias("flow"))


def shared_member_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, max_iterations: int = 200
) -> DataFrame:
    """PageRank over groups with edge weights w(a, b) = members shared by a and b.

    Members of one group link nothing, and groups without links (W = 0)
    spread their rank evenly, so all of these have the same rank, the least.
    The ranks of the others solve a linear system.  As weights are the same
    in both directions, conjugate gradients solve it in far fewer passes over
    the group-member edges than repeated PageRank steps, about 40 at most with
    the defaults.  Stops when one more PageRank step would change the ranks by
    less than ``tolerance`` in all, and raises if ``max_iterations`` passes
    don't get there.
    """
    e = _reliable_checkpoint(edges.select("group_id", "member_id"))
    groups = e.select("group_id").distinct()
    deg = e.groupBy("member_id").agg(F.count(F.lit(1)).alias("d")).where("d > 1")
    links = _reliable_checkpoint(e.join(deg, "member_id"))
    linked = materialize_round(links.groupBy("group_id").agg(F.sum(F.col("d") - 1).alias("W")))
    links = links.select("group_id", "member_id")
    count, (n, weight) = groups.count(), linked.agg(F.count(F.lit(1)), F.sum("W")).first()
    if n == 0:
        return groups.select("group_id", F.lit(1.0 / max(count, 1)).alias("rank"))
    least = (1.0 - damping) / (count - damping * (count - n))
    # Without damping, ranks would be in proportion to W.
    state = linked.withColumn("rank", F.lit(least) + F.lit((1.0 - least * count) / weight) * F.col("W"))
    state = state.join(_flow(links, state, "rank"), "group_id")
    state = state.withColumn("error", F.lit(least) + F.lit(damping) * F.col("flow") - F.col("rank")).drop("flow")
    state = materialize_round(state.withColumn("direction", F.col("error")))
    sizes = [F.sum(F.abs("error")).alias("change"), F.sum(F.col("error") ** 2 / F.col("W")).alias("square")]
    change, square = state.agg(*sizes).first()
    for _ in range(1, max_iterations):
        if change < tolerance:
            break
        effect = F.col("direction") - F.lit(damping) * F.col("flow")
        state = materialize_round(state.join(_flow(links, state, "direction"), "group_id").withColumn("effect", effect).drop("flow"))
        step = F.lit(square / state.agg(F.sum(F.col("direction") * F.col("effect") / F.col("W"))).first()[0])
        state = state.withColumns({"rank": F.col("rank") + step * F.col("direction"), "error": F.col("error") - step * F.col("effect")})
        before = square
        change, square = state.agg(*sizes).first()
        state = state.withColumn("direction", F.col("error") + F.lit(square / before) * F.col("direction")).drop("effect")
    if change >= tolerance:
        raise RuntimeError(f"PageRank did not converge in {max_iterations} rounds")
    return groups.join(state.select("group_id", "rank"), "group_id", "left").withColumn("rank", F.coalesce("rank", F.lit(least)))
