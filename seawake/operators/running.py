"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, keys: list[str], value: str, unique: str, into: str,
                  slices: int = 4096) -> DataFrame:
    """Adds ``into``: the sum of ``value`` over the rows before this one in its group.

    The order within a group is fixed by ``unique`` but otherwise arbitrary: rows
    are dealt into slices by its hash, so no task holds a whole group.  ``keys``,
    ``value`` and ``unique`` must not be null.  ``rows`` is read twice.
    """
    cut = rows.withColumn("_slice", F.pmod(F.xxhash64(unique), F.lit(slices)))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = (cut.groupBy(*keys, "_slice").agg(F.sum(value).alias("_total"))
             .withColumn("_base", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
             .drop("_total"))
    above = (Window.partitionBy(*keys, "_slice").orderBy(unique)
             .rowsBetween(Window.unboundedPreceding, -1))
    return (cut.join(bases, [*keys, "_slice"])
            .withColumn(into, F.col("_base") + F.coalesce(F.sum(value).over(above), F.lit(0)))
            .drop("_slice", "_base"))
