"""Typed access to parsed feed records (VARIANT columns).

A feed record is one JSON object held as a VARIANT. Keys may be absent, null,
or hold a value of an unexpected JSON type. These helpers keep those cases
apart:

* ``present(rec, path)``: the key exists, even with a JSON null value. A null or
  non-object parent counts as absent.
* ``get_long`` / ``get_string`` / ``get_bool``: the value when it has exactly
  that JSON type (an integer literal, a string, a boolean), else null. A string
  ``"7"`` is not an integer and the number ``7`` is not a string.
* ``get_numbers`` / ``get_geo``: arrays of JSON numbers as doubles, and geo objects.
  A value of another type inside them is null.
* ``get_as``: a cast to a Spark type for other structured values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _json_path(path: str) -> str:
    return path if path.startswith("$") else "$." + path


def node(rec: Column | str, path: str) -> Column:
    """The sub-value at a dotted path as a VARIANT; SQL null when absent."""
    return F.try_variant_get(_col(rec), _json_path(path), "variant")


def present(rec: Column | str, path: str) -> Column:
    """True when the key at ``path`` exists (null values count), false otherwise."""
    return F.coalesce(node(rec, path).isNotNull(), F.lit(False))


def get_long(rec: Column | str, path: str) -> Column:
    """The value as BIGINT when it is a JSON integer that fits in 64 bits, else null."""
    n = node(rec, path)
    return F.when(F.schema_of_variant(n) == "BIGINT", F.try_variant_get(n, "$", "bigint"))


def get_string(rec: Column | str, path: str) -> Column:
    """The value when it is a JSON string, else null."""
    n = node(rec, path)
    return F.when(F.schema_of_variant(n) == "STRING", F.try_variant_get(n, "$", "string"))


def get_bool(rec: Column | str, path: str) -> Column:
    """The value when it is a JSON boolean, else null."""
    n = node(rec, path)
    return F.when(F.schema_of_variant(n) == "BOOLEAN", F.try_variant_get(n, "$", "boolean"))


def get_as(rec: Column | str, path: str, spark_type: str) -> Column:
    """The value cast to a Spark type, null when absent, null or not castable."""
    return F.try_variant_get(_col(rec), _json_path(path), spark_type)


def _numbers(n: Column, depth: int) -> Column:
    if depth == 0:
        is_number = F.schema_of_variant(n).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
        return F.when(is_number, F.try_variant_get(n, "$", "double"))
    return F.transform(F.try_variant_get(n, "$", "array<variant>"), lambda e: _numbers(e, depth - 1))


def get_numbers(rec: Column | str, path: str, depth: int = 1) -> Column:
    """An array of JSON numbers as doubles, nested ``depth`` levels deep; null when it is no array."""
    return _numbers(node(rec, path), depth)


def get_geo(rec: Column | str, path: str) -> Column:
    """A geo object as ``(type, coordinates)``; null when it is no object."""
    n = node(rec, path)
    geo = F.struct(get_string(n, "type").alias("type"), get_numbers(n, "coordinates").alias("coordinates"))
    return F.when(F.schema_of_variant(n).startswith("OBJECT"), geo)
