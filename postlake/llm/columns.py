"""Small helpers for column expressions shared by the steps of this package."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but the ASCII space and the control characters tab to carriage return.
WORD_CHAR = r"[^\x20\x09-\x0D]"
BLANK = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` reads it inside array functions."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a generator, so that later expressions read them instead of computing them again."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
