"""Declared shapes of the RSVP message, the flat detail record and the count key."""

from __future__ import annotations

from pyspark.sql import types as T

# The RSVP message as the topic carries it: nine top-level fields, every
# leaf a string.  Field names and order are the wire format's.
RSVP_SCHEMA = T.StructType(
    [
        T.StructField(
            "venue",
            T.StructType(
                [
                    T.StructField("venue_name", T.StringType()),
                    T.StructField("lon", T.StringType()),
                    T.StructField("lat", T.StringType()),
                    T.StructField("venue_id", T.StringType()),
                ]
            ),
        ),
        T.StructField("visibility", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("guests", T.StringType()),
        T.StructField(
            "member",
            T.StructType(
                [
                    T.StructField("member_id", T.StringType()),
                    T.StructField("photo", T.StringType()),
                    T.StructField("member_name", T.StringType()),
                ]
            ),
        ),
        T.StructField("rsvp_id", T.StringType()),
        T.StructField("mtime", T.StringType()),
        T.StructField(
            "event",
            T.StructType(
                [
                    T.StructField("event_name", T.StringType()),
                    T.StructField("event_id", T.StringType()),
                    T.StructField("time", T.StringType()),
                    T.StructField("event_url", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "group",
            T.StructType(
                [
                    T.StructField(
                        "group_topics",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("urlkey", T.StringType()),
                                    T.StructField("topic_name", T.StringType()),
                                ]
                            )
                        ),
                    ),
                    T.StructField("group_city", T.StringType()),
                    T.StructField("group_country", T.StringType()),
                    T.StructField("group_id", T.StringType()),
                    T.StructField("group_name", T.StringType()),
                    T.StructField("group_lon", T.StringType()),
                    T.StructField("group_urlname", T.StringType()),
                    T.StructField("group_state", T.StringType()),
                    T.StructField("group_lat", T.StringType()),
                ]
            ),
        ),
    ]
)

# Paths of the flat detail record, in output order; each column is named by
# its last path segment.  member.member_name appears once.
RSVP_FIELDS = [
    "group.group_name",
    "group.group_country",
    "group.group_state",
    "group.group_city",
    "group.group_lat",
    "group.group_lon",
    "group.group_id",
    "group.group_topics",
    "member.member_name",
    "response",
    "guests",
    "venue.venue_name",
    "venue.lon",
    "venue.lat",
    "venue.venue_id",
    "visibility",
    "member.member_id",
    "event.event_name",
    "event.event_id",
    "event.time",
    "event.event_url",
]

# Columns of the flat record, in order.
DETAIL_COLUMNS = [p.rsplit(".", 1)[-1] for p in RSVP_FIELDS]

# The group location: the part of the count key that names a group.
GROUP_KEY = [
    "group_name",
    "group_country",
    "group_state",
    "group_city",
    "group_lat",
    "group_lon",
]

# The running-count key: group location and response.
RSVP_KEYS = GROUP_KEY + ["response"]

# Columns of a topic record, as Spark's Kafka source returns them.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Identity of a topic record.
RECORD_ID = ["topic", "partition", "offset"]

# A column that marks records read from an export, which may hold a record
# twice: ``message_fields`` removes the copies once it has parsed them.
MAY_REPEAT = "__may_repeat"


def leaf_name(path: str) -> str:
    """The last segment of a dotted path: the column name a flattened field gets."""
    return path.rsplit(".", 1)[-1]


def prune_schema(schema: T.StructType, paths: list[str]) -> T.StructType:
    """Keep only the fields that ``paths`` reach, in the schema's own order.

    ``from_json`` parses every declared leaf, so a narrow schema saves work
    when a job reads a few fields of a wide message.  A path that ends at a
    struct keeps the whole struct.
    """
    wanted: dict[str, list[str] | None] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        if not rest:
            wanted[head] = None  # the whole field
        elif wanted.get(head, []) is not None:
            wanted.setdefault(head, []).append(rest)
    fields = []
    for f in schema.fields:
        if f.name not in wanted:
            continue
        sub = wanted[f.name]
        if sub is None or not isinstance(f.dataType, T.StructType):
            fields.append(f)
        else:
            fields.append(T.StructField(f.name, prune_schema(f.dataType, sub), f.nullable))
    missing = set(wanted) - {f.name for f in schema.fields}
    if missing:
        raise ValueError(f"unknown fields: {sorted(missing)}")
    return T.StructType(fields)


def check_leaf_names(paths: list[str]) -> None:
    """Reject field lists whose leaf names collide, since columns are named by leaf."""
    seen: dict[str, str] = {}
    for p in paths:
        leaf = leaf_name(p)
        if leaf in seen and seen[leaf] != p:
            raise ValueError(f"paths {seen[leaf]!r} and {p!r} share the column name {leaf!r}")
        seen[leaf] = p
