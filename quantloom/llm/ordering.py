"""Running totals along an order, without one task for the whole order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantloom.llm.tables import written


def with_total_before(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Adds ``out``, the sum of ``value`` over all rows earlier in ``order``.

    Rows are dealt by ranges of the order and written, so that the ranges stay
    as they are. Each range is summed once; the few sums give every range its
    offset, and within a range a window adds up the rows. A range holds rows of
    one order value only if they are all equal in it.
    """
    ranged = written(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    return add_range_offsets(ranged, "_range", order, value, out).drop("_range")


def add_range_offsets(ranged: DataFrame, part: str, order: list[str], value: str, out: str) -> DataFrame:
    """As above, for rows whose column ``part`` numbers ranges of the order."""
    sums = ranged.groupBy(part).agg(F.sum(value).alias("_sum"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col(part).alias("_part"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: as many as there are shuffle partitions.
    return (ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(F.broadcast(offsets), F.col(part) == F.col("_part"))
            .withColumn(out, F.col("_offset") + F.col("_inside"))
            .drop("_part", "_offset", "_inside"))
