"""Numbers and running values over a total order of all rows, and neighbours within a key.

A global window would sort the whole table in one task.  Instead Spark
range-partitions the rows by the order, each partition is sorted and stored
with every row's place in it, and what lies before each partition is added
from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_star.session import materialize

#: ``monotonically_increasing_id`` holds the partition above this many bits and the row below.
ROW_BITS = 33


def _placed(df: DataFrame, order_cols, parts: int | None) -> DataFrame:
    """``df`` stored in order, with each row's partition ``_part`` and place ``_nth`` in it, from 0.

    Storing fixes the places: a recomputed range partitioning could draw other bounds.
    """
    ranged = df.repartitionByRange(parts, *order_cols) if parts else df.repartitionByRange(*order_cols)
    stored = materialize(ranged.sortWithinPartitions(*order_cols)
                         .withColumn("_at", F.monotonically_increasing_id()), "ordered")
    return (stored.withColumn("_part", F.shiftright("_at", ROW_BITS))
            .withColumn("_nth", F.col("_at").bitwiseAND((1 << ROW_BITS) - 1)).drop("_at"))


def _with_earlier(placed: DataFrame, part_value: Column, total) -> DataFrame:
    """Add ``_earlier``: ``total`` of ``part_value`` over all partitions before the row's own."""
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = (placed.groupBy("_part").agg(part_value.alias("_value"))
             .select("_part", total("_value").over(before).alias("_earlier")))
    return placed.join(carry, "_part")


def running_max(df: DataFrame, order_cols, value: Column, out: str, parts: int | None = None) -> DataFrame:
    """Add ``out``, the largest ``value`` up to and including each row in ``order_cols`` order.

    ``order_cols`` must order the rows totally.  ``parts`` sets the number of partitions.
    """
    placed = _placed(df.withColumn("_own", value), order_cols, parts)
    inside = Window.partitionBy("_part").orderBy("_nth")
    return (_with_earlier(placed, F.max("_own"), F.max)
            .withColumn(out, F.greatest("_earlier", F.max("_own").over(inside)))
            .drop("_own", "_part", "_nth", "_earlier"))


def with_sequence(df: DataFrame, order_cols, out: str, start: Column | int = 1,
                  parts: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in the total order ``order_cols``."""
    start = start if isinstance(start, Column) else F.lit(start)
    return (_with_earlier(_placed(df, order_cols, parts), F.count("*"), F.sum)
            .withColumn(out, (F.coalesce("_earlier", F.lit(0)) + F.col("_nth") + start).cast("long"))
            .drop("_part", "_nth", "_earlier"))


def with_neighbours(df: DataFrame, group_cols, order_cols, value_cols, directions=("next",)) -> DataFrame:
    """Add ``next_<c>`` and/or ``prev_<c>`` of ``value_cols`` from the neighbouring row of
    the same group, null at its ends, and ``has_next`` / ``has_prev``.

    A group is sorted in one task, so groups must stay small, as the versions of
    a business key do.
    """
    order = Window.partitionBy(*group_cols).orderBy(*order_cols)
    for direction in directions:
        beside = F.lead if direction == "next" else F.lag
        df = df.withColumns({
            **{f"{direction}_{c}": beside(c).over(order) for c in value_cols},
            f"has_{direction}": beside(F.lit(True), 1, False).over(order)})
    return df
