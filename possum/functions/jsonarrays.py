"""Column helpers for the JSON array columns of the export.

A JSON column is read in two steps: the text is split into an
``array<string>`` of element texts (NULL when the text is NULL, malformed or
not an array), then each element is parsed into a struct whose fields are all
text. Parsing fields as text keeps quoted numbers such as ``"12.5"``; ``num``
turns them into doubles, giving NULL for anything that is not a number.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def element_schema(fields: Iterable[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


def elements(text: Column) -> Column:
    """``array<string>`` of the element texts; NULL unless ``text`` is a JSON array.

    The text is read as the value of a field, so anything behind the array makes it malformed.
    """
    whole = F.concat(F.lit('{"v":'), text, F.lit("}"))
    return F.from_json(whole, "v array<string>", {"allowSingleQuotes": "false"}).getField("v")


def parse_array(text: Column, fields: Iterable[str]) -> Column:
    """``array<struct<field: string, ...>>`` of a JSON array column.

    NULL when the text is NULL, malformed or not an array; an element that is
    not an object parses to NULL, so its fields read as NULL.
    """
    schema = element_schema(fields)
    return F.transform(elements(text), lambda e: F.from_json(e, schema))


def num(c: Column) -> Column:
    """A JSON value read as a number: numbers and quoted numbers count, anything else is NULL."""
    return F.when(c.rlike(r"^\s*-?\d+(\.\d+)?([eE][+-]?\d+)?\s*$"), c.try_cast(T.DoubleType()))


def slot(arr: Column, k: int, field: str) -> Column:
    """Field of the ``k``-th element (1-based); NULL when the element is missing."""
    return F.get(arr, k - 1).getField(field)


def or_empty(arr: Column) -> Column:
    """A parsed array, with NULL (missing or malformed text) read as empty."""
    return F.coalesce(arr, F.array())


def sum_field(arr: Column, field: str) -> Column:
    """Sum of ``num(field)`` over an array, skipping non-numbers; 0 when none or NULL."""
    return F.aggregate(or_empty(arr), F.lit(0.0),
                       lambda acc, e: acc + F.coalesce(num(e.getField(field)), F.lit(0.0)))


def is_json_array(text: Column) -> Column:
    """True when the text is a valid JSON array, NULL when the text is NULL."""
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(elements(text).isNotNull())
