"""JSON validity and message shape, decided per record inside Spark wherever its parser can settle it.

The rule the feed applies is RFC 8259 plus two extensions (the bare words NaN,
Infinity and -Infinity count as numbers, and an object may repeat a key).
Spark's ``try_parse_json`` ignores text after the value and rejects both
extensions.  A text is therefore parsed as the first of two items in a list,
``[text,"mark"]``: if the mark comes back as the second item, the text is one
valid value and nothing follows it.  Only the few texts that don't pass, junk
and the two extensions, are sent to Python in Arrow batches, where the
standard ``json`` parser, which has exactly this rule, decides.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rsvpflow.schemas import RSVP_SCHEMA

_WS = " \t\n\r"

# Ship this module's code with the tasks, so Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Labels returned by json_kind / payload_kind.
BLANK = "blank"
INVALID = "invalid_json"
NOT_OBJECT = "not_object"
WRONG_SHAPE = "wrong_shape"
OBJECT = "object"
VALUE = "value"  # valid JSON that is not an object (json_kind only)


def decode_nested(text: str):
    """Parse one JSON text of any depth, or raise ValueError; integers stay text."""
    scalar = json.JSONDecoder(parse_int=str).raw_decode

    def ink(i: int) -> int:
        while text[i : i + 1] and text[i] in _WS:
            i += 1
        return i

    def key(i: int) -> tuple[str, int]:
        if text[i : i + 1] != '"':
            raise ValueError("a field name is missing")
        name, i = scalar(text, i)
        i = ink(i)
        if text[i : i + 1] != ":":
            raise ValueError("a colon is missing")
        return name, ink(i + 1)

    # Containers still open, each with the field name its next value goes to.
    root: list = []
    within: list[list] = [[root, None]]
    i = ink(0)
    while True:
        start = text[i : i + 1]
        opened = start in ("{", "[")
        value, i = ({} if start == "{" else [], ink(i + 1)) if opened else scalar(text, i)
        holder, name = within[-1]
        if isinstance(holder, dict):
            holder[name] = value
        else:
            holder.append(value)
        if opened:
            within.append([value, None])
            if text[i : i + 1] != ("}" if start == "{" else "]"):
                if start == "{":
                    within[-1][1], i = key(i)
                continue
        i = ink(i)
        while len(within) > 1 and text[i : i + 1] == ("}" if isinstance(within[-1][0], dict) else "]"):
            within.pop()
            i = ink(i + 1)
        if len(within) == 1:
            if i < len(text):
                raise ValueError("text follows the value")
            return root[0]
        if text[i : i + 1] != ",":
            raise ValueError("a comma is missing")
        i = ink(i + 1)
        if isinstance(within[-1][0], dict):
            within[-1][1], i = key(i)


def _decode(text: str):
    """Parse one JSON text, or raise ValueError; integers stay text, so they may have any length."""
    try:
        return json.JSONDecoder(parse_int=str).decode(text)
    except RecursionError:
        return decode_nested(text)


def classify_json(text: str | None) -> str | None:
    """``blank``, ``invalid_json``, ``object`` or ``value`` (any other JSON value)."""
    if text is None:
        return None
    if text.strip(_WS) == "":
        return BLANK
    try:
        parsed = _decode(text)
    except ValueError:
        return INVALID
    return OBJECT if isinstance(parsed, dict) else VALUE


def _shape_rules(schema: T.StructType):
    """Top-level fields that must be objects, and nested fields that must be lists."""
    objects = [f.name for f in schema.fields if isinstance(f.dataType, T.StructType)]
    lists = [
        (f.name, g.name)
        for f in schema.fields
        if isinstance(f.dataType, T.StructType)
        for g in f.dataType.fields
        if isinstance(g.dataType, T.ArrayType)
    ]
    return objects, lists


_OBJECT_FIELDS, _LIST_FIELDS = _shape_rules(RSVP_SCHEMA)


def classify_payload(text: str | None) -> str | None:
    """Like ``classify_json`` but also checks the message shape.

    Returns ``blank``, ``invalid_json``, ``not_object``, ``wrong_shape`` (a
    declared struct field present as something other than an object or null,
    or a declared list inside one present as something other than a list or
    null) or ``object``.
    """
    if text is None:
        return None
    if text.strip(_WS) == "":
        return BLANK
    try:
        parsed = _decode(text)
    except ValueError:
        return INVALID
    if not isinstance(parsed, dict):
        return NOT_OBJECT
    for name in _OBJECT_FIELDS:
        v = parsed.get(name)
        if v is not None and not isinstance(v, dict):
            return WRONG_SHAPE
    for outer, inner in _LIST_FIELDS:
        o = parsed.get(outer)
        if isinstance(o, dict):
            v = o.get(inner)
            if v is not None and not isinstance(v, list):
                return WRONG_SHAPE
    return OBJECT


#: Stands after a text to show where it ends; texts that hold it go to Python.
_MARK = "end of the text that was checked"


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` looks at it."""
    return F.transform(F.array(value), then)[0]


def _settled(text: Column, label: Callable[[Column], Column]) -> Column:
    """The ``kind`` of a text where Spark's parser settles it, or else the text itself as ``open``.

    ``label`` names the kind from the parsed list ``[text, mark]``.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]')))
    marked = _once(parsed, lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == _MARK, label(v)))
    known = F.when(F.btrim(text, F.lit(_WS)) == "", BLANK).when(~F.contains(text, F.lit(_MARK)), marked)
    return _once(known, lambda k: F.struct(k.alias("kind"), F.when(k.isNull(), text).alias("open")))


def _starts_object(v: Column) -> Column:
    return F.try_variant_get(v, "$[0]", "map<string,variant>").isNotNull()


def _shaped(v: Column) -> Column:
    """Whether the declared structs and lists of a parsed message are such, null or absent."""
    fits = F.lit(True)
    paths = [(f"$[0].{f}", "map<string,variant>") for f in _OBJECT_FIELDS] + [(f"$[0].{f}.{g}", "array<variant>") for f, g in _LIST_FIELDS]
    for path, kind in paths:
        value = F.try_variant_get(v, path, "variant")
        fits = fits & (value.isNull() | F.is_variant_null(value) | F.try_variant_get(v, path, kind).isNotNull())
    return fits


def _decided(settled: pd.DataFrame, classify: Callable[[str], str]) -> pd.Series:
    left = settled["open"].notna()
    return settled["kind"].where(~left, settled["open"][left].map(classify)) if left.any() else settled["kind"]


@F.pandas_udf(T.StringType())
def _json_kind_udf(settled: pd.DataFrame) -> pd.Series:
    return _decided(settled, classify_json)


@F.pandas_udf(T.StringType())
def _payload_kind_udf(settled: pd.DataFrame) -> pd.Series:
    return _decided(settled, classify_payload)


# The checks are deterministic, but marking them otherwise keeps the
# optimizer from copying a check into a pushed-down filter, which would run
# the Python side twice per row.
_json_kind_udf = _json_kind_udf.asNondeterministic()
_payload_kind_udf = _payload_kind_udf.asNondeterministic()


def json_kind(text: Column | str) -> Column:
    """Column of ``classify_json`` labels for a string column (null stays null)."""
    c = F.col(text) if isinstance(text, str) else text
    return _json_kind_udf(_settled(c, lambda v: F.when(_starts_object(v), OBJECT).otherwise(VALUE)))


def payload_kind(text: Column | str) -> Column:
    """Column of ``classify_payload`` labels for a string column (null stays null)."""
    c = F.col(text) if isinstance(text, str) else text
    return _payload_kind_udf(
        _settled(c, lambda v: F.when(~_starts_object(v), NOT_OBJECT).when(_shaped(v), OBJECT).otherwise(WRONG_SHAPE))
    )


def _undeclared_rules(schema: T.StructType):
    top = {f.name for f in schema.fields}
    nested = {}
    lists = {}
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            nested[f.name] = {g.name for g in f.dataType.fields}
            for g in f.dataType.fields:
                if isinstance(g.dataType, T.ArrayType) and isinstance(g.dataType.elementType, T.StructType):
                    lists[(f.name, g.name)] = {h.name for h in g.dataType.elementType.fields}
    return top, nested, lists


_TOP, _NESTED, _LISTS = _undeclared_rules(RSVP_SCHEMA)


def undeclared_paths(text: str | None) -> list[str] | None:
    """Dotted paths of fields the declared message schema does not know.

    Looks at the top-level object, the objects under the declared struct
    fields and each object inside a declared list of structs (written
    ``outer.list[].field``).  Returns null unless the text is a valid JSON
    object.
    """
    if text is None or text.strip(_WS) == "":
        return None
    try:
        parsed = _decode(text)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    found = set()
    for key, val in parsed.items():
        if key not in _TOP:
            found.add(key)
        elif key in _NESTED and isinstance(val, dict):
            for sub, subval in val.items():
                if sub not in _NESTED[key]:
                    found.add(f"{key}.{sub}")
                elif (key, sub) in _LISTS and isinstance(subval, list):
                    for item in subval:
                        if isinstance(item, dict):
                            for leaf in item:
                                if leaf not in _LISTS[(key, sub)]:
                                    found.add(f"{key}.{sub}[].{leaf}")
    return sorted(found)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _undeclared_udf(texts: pd.Series) -> pd.Series:
    return texts.map(undeclared_paths, na_action="ignore")


_undeclared_udf = _undeclared_udf.asNondeterministic()


def undeclared_fields(text: Column | str) -> Column:
    """Column of ``undeclared_paths`` for a string column."""
    c = F.col(text) if isinstance(text, str) else text
    return _undeclared_udf(c)
