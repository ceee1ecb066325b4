"""What had happened before each event, as running totals that never look ahead.

A window over all events of a user would put a heavy user into one task. Here the events are cut into ranges of
(user, time) instead. Each range sums up its own events, and only users whose events lie in several ranges need
totals carried over from earlier ones. That is at most one user for each border between ranges, besides those in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored


def time_slices(events: DataFrame, user: str, time: str, slices: int | None = None) -> DataFrame:
    """The events with ``_slice``, the number of their range of (user, time); equal times share a slice.

    They are stored, so that the ranges stay as they are when an executor is lost.
    """
    count = slices or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(events.repartitionByRange(count, user, time).withColumn("_slice", F.spark_partition_id()), "time-slices")


def with_earlier_totals(sliced: DataFrame, by: list[str], time: str, totals: dict[str, Column]) -> DataFrame:
    """Adds a column for each of ``totals``: its sum over the rows with the same ``by`` and a strictly smaller time.

    ``sliced`` comes from ``time_slices``, and ``by`` begins with the user it was cut by. Null values of ``by`` are
    equal to each other; without earlier rows a total is 0. ``time`` must be a whole number.
    """
    values = {f"_{name}_value": value for name, value in totals.items()}
    rows = sliced.withColumns(values)
    names = [f"_{i}" for i in range(len(by))]
    in_slice = rows.groupBy("_slice", *by).agg(*(F.sum(x).alias(x) for x in values))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = in_slice.select(F.col("_slice").alias("_at"), *(F.col(x).alias(n) for x, n in zip(by, names, strict=True)),
                              F.count("*").over(before).alias("_slices"), *(F.sum(x).over(before).alias(f"_carried{x}") for x in values))
    carried = stored(carried.where("_slices > 0").drop("_slices"), "carried-totals")
    same = F.col("_slice") == F.col("_at")
    for x, n in zip(by, names, strict=True):
        same &= F.col(x).eqNullSafe(F.col(n))
    earlier = Window.partitionBy("_slice", *by).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumns({f"_own{x}": F.sum(x).over(earlier) for x in values}).join(carried, same, "left")
    zero = F.lit(0)
    return summed.select(*(sliced[x] for x in sliced.columns if x not in totals),
                         *((F.coalesce(f"_own{x}", zero) + F.coalesce(f"_carried{x}", zero)).alias(name) for name, x in zip(totals, values, strict=True)))
