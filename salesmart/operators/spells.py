"""Joining periods that lie close together into spells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spells(periods: DataFrame, by: str, gap: int, sums: dict[str, Column]) -> DataFrame:
    """Merge the periods of each ``by`` that start at most ``gap`` days after an earlier one ended.

    ``periods``: ``by``, the dates ``first`` and ``last``, and what ``sums`` aggregates. Periods may
    overlap, and may be spells merged before: merging all at once or in steps gives the same.
    A ``by`` should have few periods, such as one per day, for they meet in one task.
    """
    earlier = Window.partitionBy(by).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(by).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.coalesce(F.date_diff("first", F.max("last").over(earlier)) > gap, F.lit(True))
    return (
        periods.withColumn("_starts", starts.cast("int"))
        .withColumn("_spell", F.sum("_starts").over(upto))
        .groupBy(by, "_spell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *[total.alias(name) for name, total in sums.items()])
        .drop("_spell")
    )
