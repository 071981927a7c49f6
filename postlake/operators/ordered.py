"""Places of rows in one order over all partitions, without bringing the rows together.

The rows are stored with the number of their partition and their place in it. Sums
over the partitions, a small table with a row for each task of the writing job,
then give every row its place among all, whichever task reads it later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Spark numbers the rows of each partition from a multiple of this on.
_ROWS = 1 << 33


def stored_in_order(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as they are dealt out, with ``part`` and ``row``, and read them back."""
    placed = rows.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id() % _ROWS)
    placed.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)


def sorted_by(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Rows in ascending order over all partitions, nulls first if not said otherwise; equal rows may lie in several."""
    ranged = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*columns, "_tie")
    return ranged.sortWithinPartitions(*columns, "_tie").drop("_tie")


def sum_before(column: str, *order: str, within: tuple[str, ...] = ()) -> Column:
    """The sum of ``column`` over the rows before this one, 0 for the first; for small tables of pieces."""
    window = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(window), F.lit(0))
