"""Text helpers that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's insignificant white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"


def answer(col: Column | str) -> Column:
    """An answer or code compared loosely: surrounding white space removed, lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def json_blank(col: Column | str) -> Column:
    """True when the text is empty or holds only JSON white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(JSON_WHITESPACE)) == F.lit("")


def integer_text(col: Column | str) -> Column:
    """The value of an integer written as plain digits (optional minus), else null.

    ``"1772323205749"`` gives that number; ``"1.7E12"``, ``"12.0"``, ``" 5"``
    and null give null.  The result is a decimal(38,0); a number with more
    digits than that, leading zeros aside, gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("decimal(38,0)"))


def decimal_text(col: Column | str) -> Column:
    """The value of a plain decimal number (``40.75``, ``-7``, ``1.5E-3``) as a double, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.rlike(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"), c.try_cast("double")
    )


def guests_count(col: Column | str) -> Column:
    """Guests as a whole number: ``"2"`` and ``"2.0"`` give 2; null, other text or a number beyond 64 bits gives 0."""
    c = F.col(col) if isinstance(col, str) else col
    whole = F.regexp_extract(c, r"^(-?[0-9]+)(\.0+)?$", 1)
    return F.coalesce(F.when(whole != "", whole.try_cast("bigint")), F.lit(0).cast("bigint"))
