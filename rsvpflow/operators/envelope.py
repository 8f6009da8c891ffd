"""From topic records to flat RSVP rows: decode, parse, expand, flatten, stamp.

    records -> decode_envelope -> parse_messages -> expand_struct -> flatten_fields

All steps are projections, so Catalyst collapses them into one stage with no
shuffle, and unused columns are pruned above the JSON parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rsvpflow.schemas import MAY_REPEAT, RECORD_ID, RSVP_FIELDS, RSVP_SCHEMA, check_leaf_names, leaf_name, prune_schema

MESSAGE = "message_detail"

# Spark's optimizer may prune a from_json schema down to the fields a query
# (or a pushed-down filter) reads.  On malformed text the permissive parser
# recovers different fields for different schemas, so pruning would make a
# record's values depend on the query.  Parsing here always means the full
# declared schema.
_JSON_PRUNING = "spark.sql.optimizer.enableJsonExpressionOptimization"


def _stable_parsing(df: DataFrame) -> None:
    df.sparkSession.conf.set(_JSON_PRUNING, "false")


def decode_envelope(records: DataFrame) -> DataFrame:
    """Keep the payload as text and the record time; drop the other source columns.

    Bytes are read as UTF-8 unchanged (null stays null, empty stays empty).
    """
    return records.select(
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def parse_messages(
    df: DataFrame, schema: T.StructType = RSVP_SCHEMA, column: str = "value"
) -> DataFrame:
    """Replace the JSON text ``column`` by the struct ``message_detail``.

    Parsing is permissive: a payload that is not a JSON object, or not JSON
    at all, gives a struct of nulls (or null), and a field of the wrong type
    gives null for that field only.  Numbers are kept as text in Spark's
    shortest form (``1.50`` reads as ``"1.5"``).  Other columns pass through.
    """
    _stable_parsing(df)
    cols = [F.from_json(F.col(column), schema).alias(MESSAGE) if c == column else F.col(c) for c in df.columns]
    return df.select(*cols)


def expand_struct(df: DataFrame, column: str = MESSAGE) -> DataFrame:
    """Lift the struct's fields into top-level columns beside the other columns."""
    others = [F.col(c) for c in df.columns if c != column]
    return df.select(f"{column}.*", *others)


def _path_col(path: str) -> Column:
    return F.col(path).alias(leaf_name(path))


def flatten_fields(df: DataFrame, paths: list[str] = RSVP_FIELDS) -> DataFrame:
    """Select nested fields by dotted path, each named by its leaf, one row per row.

    A null struct gives nulls for its leaves and the row stays.  Leaf names
    must not collide.
    """
    check_leaf_names(paths)
    return df.select(*[_path_col(p) for p in paths])


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Stamp a micro-batch id as a 64-bit column."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def flat_rsvps(records: DataFrame, paths: list[str] = RSVP_FIELDS) -> DataFrame:
    """The detail rows of topic records: decode, parse, expand and flatten in one go."""
    return flatten_fields(expand_struct(parse_messages(decode_envelope(records))), paths)


def message_fields(
    records: DataFrame,
    paths: list[str],
    keep: tuple[str, ...] = ("partition", "offset", "timestamp"),
    schema: T.StructType = RSVP_SCHEMA,
    names: dict[str, str] | None = None,
    prune: bool = False,
) -> DataFrame:
    """Record columns ``keep`` plus message fields ``paths``, named by leaf unless ``names`` says otherwise.

    Parsing uses the whole declared schema by default.  ``from_json`` is
    permissive, and on malformed text (truncated, trailing garbage) the
    fields it recovers depend on the schema it was given, so a pruned schema
    (``prune=True``) is only safe for payloads already known to be valid.

    Records marked with ``MAY_REPEAT`` come out once each.  Copies are removed
    after the parse, so only the fields asked for are shuffled, not payloads.
    """
    names = names or {}
    _stable_parsing(records)
    parse_schema = prune_schema(schema, paths) if prune else schema
    parsed = records.select(
        *([F.struct(*RECORD_ID).alias(MAY_REPEAT)] if MAY_REPEAT in records.columns else []),
        *[F.col(k) for k in keep],
        F.from_json(F.col("value").cast("string"), parse_schema).alias(MESSAGE),
    )
    fields = {**{k: F.col(k) for k in keep}, **{names.get(p, leaf_name(p)): F.col(f"{MESSAGE}.{p}") for p in paths}}
    columns = [c.alias(n) for n, c in fields.items()]
    if MAY_REPEAT not in records.columns:
        return parsed.select(*columns)
    # Copies are equal, so any of them may stand for the record.
    return parsed.groupBy(MAY_REPEAT).agg(F.any_value(F.struct(*columns)).alias("one")).select("one.*")
