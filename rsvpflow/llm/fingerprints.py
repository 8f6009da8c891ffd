"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  Every sample of a
fingerprint draws, for each word, gamma-distributed values that depend on the
word alone, quantises its weight with them, and keeps the least resulting
score.  Two texts share a sample with a probability equal to their
generalised Jaccard similarity: the sum of lesser weights over the sum of
greater ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.llm.common import words

#: Samples in a fingerprint; the error of a likeness is at most half over the root of it.
SAMPLES = 32

_HALF = 1 << 32


def _uniform(bits: Column) -> Column:
    """A number above 0 and at most 1 from 32 bits."""
    return (bits + 1) / F.lit(float(_HALF))


def _gamma(bits: Column) -> Column:
    """A Gamma(2, 1) value from 64 bits: the sum of two exponential ones."""
    low, high = bits.bitwiseAND(F.lit(_HALF - 1)), F.shiftrightunsigned(bits, 32)
    return -F.ln(_uniform(low) * _uniform(high))


def sample(term: Column, log_weight: Column, part: Column, k: int) -> Column:
    """Score of a term in sample ``k`` of ``part``; null where the logarithm of its weight is null.

    Without conditions, so that Spark computes what two weights of a term share only once.
    """
    h = F.xxhash64(term, part, F.lit(k))
    r, c = _gamma(h), _gamma(F.xxhash64(h, F.lit(1)))
    beta = _uniform(F.shiftrightunsigned(F.xxhash64(h, F.lit(2)), 32)) - F.lit(1.0 / _HALF)
    return F.ln(c) - r * (F.floor(log_weight / r + beta) - beta + 1)


#: Samples aggregated side by side; the code that Spark generates for more is too long to be compiled.
TOGETHER = 4


def fingerprinted(terms: DataFrame, keys: list[str], weights: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """Aggregate rows of (keys, term, weights) to one fingerprint column per weight column.

    ``samples`` is a multiple of ``TOGETHER``.
    """
    logs = terms.withColumns({w: F.ln(F.col(w).cast("double")) for w in weights.values()})
    parts = logs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(samples // TOGETHER - 1))))
    low = [
        F.min(sample(F.col("term"), F.col(w), F.col("part"), k)).alias(f"{out}_{k}") for out, w in weights.items() for k in range(TOGETHER)
    ]
    parts = parts.groupBy(*keys, "part").agg(*low)
    own = F.struct("part", *(F.array(*(F.col(f"{out}_{k}") for k in range(TOGETHER))).alias(out) for out in weights))
    found = parts.groupBy(*keys).agg(F.sort_array(F.collect_list(own)).alias("parts"))
    return found.select(*keys, *(F.flatten(F.col("parts")[out]).alias(out) for out in weights))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of equal samples: an estimate of the texts' generalised Jaccard similarity; texts without words are alike."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), lambda x: x)) / F.lit(float(samples))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: 8 hex digits for each sample."""
    return F.array_join(F.transform(fingerprint, lambda x: F.substring(F.lpad(F.lower(F.hex(F.xxhash64(x))), 16, "0"), 1, 8)), "")


def fingerprints(docs: DataFrame, samples: int = SAMPLES, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id and its ``fingerprint``, an array of samples.  A null text counts as empty."""
    d = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    d = d.withColumn("row", F.struct(F.monotonically_increasing_id().alias("n"), "doc_id"))
    each = d.select("row", F.explode_outer(F.transform(words(F.col("text")), lambda w: F.xxhash64(w))).alias("term"))
    tf = each.groupBy("row", "term").agg(F.count("term").alias("weight"))
    return fingerprinted(tf, ["row"], {"fingerprint": "weight"}, samples).select("row.doc_id", "fingerprint")


def compare_with_edits(docs: DataFrame, samples: int = SAMPLES, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they and neighbouring texts are.

    The edit replaces the text's second half by the beginning of the next
    document in descending order of ids (after the last, the first).  Ids are
    split into blocks of about equal size; each block is shown one guest, the
    first document of the next block, so no document is sorted beyond its
    block and the texts are shuffled once.
    """
    spark = docs.sparkSession
    d = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = F.array(*(F.lit(i / blocks) for i in range(1, blocks)))
    bounds = sorted(set(d.agg(F.percentile_approx("doc_id", steps, 100 * blocks)).first()[0] or []))
    limits = F.lit(bounds).cast("array<long>")
    d = d.withColumn("block", F.size(F.filter(limits, lambda x: x < F.col("doc_id"))))
    tops = sorted(map(tuple, d.groupBy("block").agg(F.max("doc_id").alias("top")).where("top is not null").collect()))
    shown_to = [tops[(i + 1) % len(tops)][0] for i in range(len(tops))]
    guests = F.arrays_zip(
        F.lit([top for _, top in tops]).cast("array<long>").alias("doc_id"), F.lit(shown_to).cast("array<int>").alias("block")
    )
    guests = F.broadcast(spark.range(1).select(F.inline(guests)))  # one row a block
    d = d.withColumn("guest", F.lit(False)).unionByName(
        d.drop("block").join(guests, "doc_id").select("doc_id", "text", "block", F.lit(True).alias("guest"))
    )
    order = Window.partitionBy("block").orderBy("guest", F.col("doc_id").desc())
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    d = d.withColumns({"at": F.row_number().over(order), "next": F.coalesce(F.lead("text").over(order), F.lit(""))})
    d = d.withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next"), F.lit(1), half)))
    keys = ["block", "at", "guest", "doc_id", "n_chars", "edited_sha256"]
    hashed = [F.transform(words(F.col(c)), lambda w: F.xxhash64(w)) for c in ("text", "edited")]
    d = d.select("block", "at", "guest", "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), *(x.alias(c) for x, c in zip(hashed, ("a", "b"))))
    split = F.size("a")
    each = d.select(*keys, split.alias("split"), F.posexplode_outer(F.concat("a", "b")).alias("place", "term"))
    tf = each.groupBy(*keys, "term").agg(
        F.count_if(F.col("place") < F.col("split")).alias("a"), F.count_if(F.col("place") >= F.col("split")).alias("b")
    )
    found = fingerprinted(tf, keys, {"fingerprint": "a", "edited_fingerprint": "b"}, samples)
    after = F.lead("fingerprint").over(Window.partitionBy("block").orderBy("at"))
    return found.withColumn("next", after).where(~F.col("guest")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written(F.col("fingerprint")).alias("fingerprint"),
        written(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint"), samples).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next"), samples).alias("near_next"),
    )
