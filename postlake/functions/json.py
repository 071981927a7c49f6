"""JSON rendering of result rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_json(*cols: Column | str) -> Column:
    """One JSON object per row with the given columns as keys.

    Null values are written as ``null`` rather than dropped, dates as
    ``yyyy-MM-dd`` and integers as JSON numbers.
    """
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})


def docs_to_json(df: DataFrame) -> DataFrame:
    """Serialise every row of ``df`` to a single ``json`` column."""
    return df.select(row_json(*[F.col(c) for c in df.columns]).alias("json"))
