"""Models learned from answers: event recommendations, yes prediction, topic themes."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.functions.text import answer, guests_count, integer_text
from rsvpflow.operators.envelope import message_fields
from rsvpflow.operators.sequences import earlier_sums
from rsvpflow.operators.state import RECORD_COLS, change_order
from rsvpflow.session import materialize

# ------------------------------------------------------------ recommendations


def attendance(records: DataFrame) -> DataFrame:
    """Per (member, event): the deciding (latest) answer's mtime and whether it is a yes; plus the event's group."""
    m = message_fields(
        records, ["member.member_id", "event.event_id", "group.group_id", "mtime", "response"], keep=RECORD_COLS
    ).where(F.col("member_id").isNotNull() & F.col("event_id").isNotNull())
    return m.groupBy("member_id", "event_id").agg(
        F.max_by(F.struct(answer("response").alias("a"), integer_text("mtime").alias("t")), change_order()).alias("w"),
        F.min("group_id").alias("group_id"),
    ).select("member_id", "event_id", "group_id", (F.col("w.a") == "yes").alias("yes"), F.col("w.t").alias("t"))


def holdout_split(att: DataFrame, min_events: int = 3) -> tuple[DataFrame, DataFrame]:
    """(training attendance, held-out (member_id, event_id)) for members attending at least ``min_events``.

    The held-out event is the member's attended event with the greatest
    deciding mtime, then the greatest event_id.
    """
    yes = att.where(F.col("yes"))
    held = (
        yes.groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max_by("event_id", F.struct("t", "event_id")).alias("event_id"))
        .where(F.col("n") >= min_events)
        .select("member_id", "event_id")
    )
    train = yes.join(held, ["member_id", "event_id"], "left_anti").select("member_id", "event_id", "group_id")
    return train, held


def popular_events(train: DataFrame, event_groups: DataFrame, overall_depth: int) -> tuple[DataFrame, DataFrame]:
    """(events ranked within their group, the ``overall_depth`` most attended events ranked overall)."""
    pop = train.groupBy("event_id").agg(F.count(F.lit(1)).alias("attendees"))
    ev = event_groups.join(pop, "event_id", "left").fillna(0, ["attendees"])
    # The window runs over one group's events.
    in_group = Window.partitionBy("group_id").orderBy(F.desc("attendees"), "event_id")
    ranked = ev.withColumn("group_rank", F.row_number().over(in_group))
    # A top-n: each task keeps its n best, so only n rows meet in one place.
    head = ev.orderBy(F.desc("attendees"), "event_id").limit(overall_depth)
    overall = head.withColumn("rank_all", F.row_number().over(Window.orderBy(F.desc("attendees"), "event_id")))
    return ranked, overall


def _depth(train: DataFrame, members: DataFrame, top: int) -> int:
    row = train.join(members, "member_id").groupBy("member_id").count().agg(F.max("count")).first()
    return top + int(row[0] or 0)


def recommend_events(
    train: DataFrame, members: DataFrame, event_groups: DataFrame, top: int = 10
) -> DataFrame:
    """Ten events per member: the most attended events of the groups the member attends, weighted by
    how often the member attends each group, then the most attended events overall; never an event the
    member attended in training.

    Within a group the member's score only depends on an event's rank, so
    the best unattended events of a group lie among its first
    ``top + (events the member attended there)`` ranks; only those are
    joined, by (group, rank), which keeps the candidates per member bounded
    and the result exact.
    """
    ev, overall = popular_events(train, event_groups, _depth(train, members, top))
    affinity = (
        train.join(members, "member_id")
        .where(F.col("group_id").isNotNull())
        .groupBy("member_id", "group_id")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    group_cands = (
        affinity.select("member_id", "group_id", "w", F.explode(F.sequence(F.lit(1), F.col("w") + top)).alias("group_rank"))
        .join(ev.select("group_id", "group_rank", "event_id", "attendees"), ["group_id", "group_rank"])
        .select("member_id", "event_id", F.lit(0).alias("tier"), (-F.col("w")).alias("s1"), (-F.col("attendees")).alias("s2"))
    )
    seen = train.join(members, "member_id").groupBy("member_id").agg(F.count(F.lit(1)).alias("k"))
    global_cands = (
        seen.select("member_id", F.explode(F.sequence(F.lit(1), F.col("k") + top)).alias("rank_all"))
        .join(overall.select("rank_all", "event_id", "attendees"), "rank_all")
        .select("member_id", "event_id", F.lit(1).alias("tier"), F.lit(0).cast("bigint").alias("s1"), (-F.col("attendees")).alias("s2"))
    )
    cands = group_cands.unionByName(global_cands).join(
        train.select("member_id", "event_id"), ["member_id", "event_id"], "left_anti"
    )
    best = cands.groupBy("member_id", "event_id").agg(F.min(F.struct("tier", "s1", "s2")).alias("o"))
    rank = F.row_number().over(Window.partitionBy("member_id").orderBy("o", "event_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "member_id", F.col("rank").cast("int").alias("rank"), "event_id"
    )


def popularity_baseline(train: DataFrame, members: DataFrame, event_groups: DataFrame, top: int = 10) -> DataFrame:
    """The ten most attended training events each member does not attend (the baseline to beat)."""
    _, overall = popular_events(train, event_groups, _depth(train, members, top))
    seen = train.join(members, "member_id").groupBy("member_id").agg(F.count(F.lit(1)).alias("k"))
    all_members = members.join(seen, "member_id", "left").fillna(0, ["k"])
    cands = (
        all_members.select("member_id", F.explode(F.sequence(F.lit(1), F.col("k") + top)).alias("rank_all"))
        .join(overall.select("rank_all", "event_id"), "rank_all")
        .join(train.select("member_id", "event_id"), ["member_id", "event_id"], "left_anti")
    )
    rank = F.row_number().over(Window.partitionBy("member_id").orderBy("rank_all"))
    return cands.withColumn("rank", rank).where(F.col("rank") <= top).select("member_id", "rank", "event_id")


def event_recommendations(records: DataFrame, top: int = 10, min_events: int = 3) -> DataFrame:
    """Recommendations for members attending at least ``min_events`` events, latest one held out."""
    att = materialize(attendance(records))
    train, held = holdout_split(att, min_events)
    train, held = materialize(train), materialize(held)
    event_groups = att.groupBy("event_id").agg(F.min("group_id").alias("group_id"))
    return recommend_events(train, held.select("member_id"), event_groups, top)


def recall_at(recs: DataFrame, held: DataFrame) -> float:
    """Share of held-out (member, event) pairs found among the member's recommendations."""
    hits = held.join(recs, ["member_id", "event_id"], "left_semi").count()
    total = held.count()
    return hits / total if total else 0.0


# ------------------------------------------------------------ yes prediction


def _target_stats(train: DataFrame, key: str) -> DataFrame:
    return train.groupBy(key).agg(F.sum("label").alias(f"{key}_y"), F.count(F.lit(1)).alias(f"{key}_n"))


def _encoded_rate(key: str, prior: float, weight: float = 5.0):
    # Training rows leave their own label out, so they see what a test row sees.
    y = F.coalesce(F.col(f"{key}_y"), F.lit(0.0)) - F.when(~F.col("is_test"), F.col("label")).otherwise(F.lit(0.0))
    n = F.coalesce(F.col(f"{key}_n"), F.lit(0)) - F.when(~F.col("is_test"), F.lit(1)).otherwise(F.lit(0))
    return ((y + F.lit(prior * weight)) / (n + F.lit(weight))).alias(f"{key}_rate")


def response_prediction(records: DataFrame) -> DataFrame:
    """Probability that an answer is yes, for test messages (offset divisible by 5).

    Features: smoothed yes rates of the member, group and event learned from
    training messages only (a test message's label is never used), guests,
    whether a venue is given, visibility and lead time.  A logistic
    regression from Spark ML combines them.
    """
    m = message_fields(
        records,
        ["member.member_id", "group.group_id", "event.event_id", "guests", "venue.venue_id", "visibility", "mtime", "event.time", "response"],
        keep=("partition", "offset"),
    )
    a = answer("response")
    msgs = m.where(a.isin("yes", "no")).withColumn("label", (a == "yes").cast("double"))
    msgs = materialize(msgs.withColumn("is_test", F.col("offset") % 5 == 0))
    train = msgs.where(~F.col("is_test"))
    prior_row = train.agg(F.avg("label")).first()[0]
    prior = float(prior_row) if prior_row is not None else 0.5
    lead = F.try_subtract(integer_text("time"), integer_text("mtime")).cast("double") / F.lit(86_400_000.0)
    feats = msgs
    for key in ("member_id", "group_id", "event_id"):
        feats = feats.join(_target_stats(train, key), key, "left")
    feats = feats.select(
        "partition",
        "offset",
        "is_test",
        "label",
        *[_encoded_rate(k, prior) for k in ("member_id", "group_id", "event_id")],
        guests_count("guests").cast("double").alias("guests_n"),
        F.col("venue_id").isNotNull().cast("double").alias("has_venue"),
        (F.col("visibility") == "public").cast("double").alias("public"),
        F.coalesce(F.least(F.greatest(lead, F.lit(-30.0)), F.lit(60.0)), F.lit(0.0)).alias("lead_days"),
    ).fillna(0.0, ["public"])
    cols = ["member_id_rate", "group_id_rate", "event_id_rate", "guests_n", "has_venue", "public", "lead_days"]
    model = Pipeline(
        stages=[VectorAssembler(inputCols=cols, outputCol="features"), LogisticRegression(maxIter=50, regParam=0.01)]
    ).fit(feats.where(~F.col("is_test")))
    scored = model.transform(feats.where(F.col("is_test")))
    return scored.select("partition", "offset", vector_to_array("probability")[1].alias("probability_yes"))


# ------------------------------------------------------------ topic themes


def group_topic_clusters(records: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Groups clustered by their topic lists (k-means over binary topic vectors) into ``k`` themes.

    Returns group_id, cluster, and theme: the three topics most common among
    the cluster's groups.
    """
    m = message_fields(records, ["group.group_id", "group.group_topics"], keep=()).where(F.col("group_id").isNotNull())
    topics = (
        m.select("group_id", F.explode("group_topics.urlkey").alias("urlkey"))
        .where(F.col("urlkey").isNotNull())
        .groupBy("group_id")
        .agg(F.sort_array(F.collect_set("urlkey")).alias("topics"))
    )
    topics = materialize(topics)
    known = topics.select(F.explode("topics")).distinct().count()
    vec = CountVectorizer(inputCol="topics", outputCol="features", binary=True, vocabSize=max(1, known)).fit(topics)
    data = vec.transform(topics)
    n = data.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    clustered = model.transform(data).select("group_id", F.col("cluster").cast("int").alias("cluster"), "topics")
    per_topic = (
        clustered.select("cluster", F.explode("topics").alias("urlkey"))
        .groupBy("cluster", "urlkey")
        .agg(F.count(F.lit(1)).alias("groups"))
    )
    top3 = per_topic.withColumn(
        "r", F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("groups"), "urlkey"))
    ).where(F.col("r") <= 3)
    themes = top3.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("r", "urlkey"))).alias("t")).select(
        "cluster", F.col("t.urlkey").alias("theme")
    )
    return clustered.join(themes, "cluster").select("group_id", "cluster", "theme")


def answer_training_table(records: DataFrame) -> DataFrame:
    """Each yes or no with what was known just before it about its member, group and event.

    An answer told again, with the same rsvp_id and change time, counts once,
    as first recorded.  Past answers are those recorded strictly earlier, so
    records that come later change no row.
    """
    fields = ["rsvp_id", "mtime", "response", "member.member_id", "group.group_id", "event.event_id", "event.time"]
    m = message_fields(records, fields, keep=("partition", "offset", "timestamp"))
    m = m.where(F.col("rsvp_id").isNotNull() & F.col("mtime").isNotNull())
    first = F.min_by(
        F.struct("timestamp", answer("response").alias("a"), "member_id", "group_id", "event_id", "time"),
        F.struct("timestamp", "partition", "offset"),
    )
    answers = m.groupBy("rsvp_id", "mtime").agg(first.alias("x")).where(F.col("x.a").isin("yes", "no"))
    start = integer_text("x.time").try_cast("bigint")
    answers = materialize(
        answers.select(
            "rsvp_id",
            "mtime",
            F.col("x.timestamp").alias("known_at"),
            (F.col("x.a") == "yes").alias("said_yes"),
            *(F.col(f"x.{c}").alias(c) for c in ("member_id", "group_id", "event_id")),
            ((start - F.unix_micros("x.timestamp") / 1000) / 3_600_000).alias("hours_ahead"),
        )
    )
    out, counts = answers, []
    for name in ("member", "group", "event"):
        sums = {f"{name}_answers": F.lit(1), f"{name}_yes": F.col("said_yes").cast("int")}
        out = out.join(earlier_sums(answers, f"{name}_id", "known_at", sums), [f"{name}_id", "known_at"], "left")
        counts += [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in sums]
    return out.select(*answers.columns, *counts)
