"""As-of join: the newest row of another table at the time of each row.

Spark joins on equal keys only. A join on "not later than" would pair every row with all
earlier ones, and a window per key moves a busy key into one task. Here both tables are
merged into one order by key and time, cut into ranges wherever it suits, and read once:
each row takes the last value that went before it. What a range begins with is the last value
of the ranges before, a table with one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, by: str, time: str, values: list[str], strict: bool = False) -> DataFrame:
    """Add to each row of ``left`` the ``values`` of the newest row of ``right`` with its ``by``.

    Both tables have the columns ``by`` and ``time``. Newest means the greatest time not after
    that of the left row, or before it if ``strict``. Among rows of ``right`` with one time the one with
    the greatest values counts. Without such a row, or with a NULL key or time on
    either side, the values are NULL. All rows and columns of ``left`` stay.
    """
    key, at = F.col(by).alias("_key"), F.col(time).alias("_time")
    found = F.struct(*values, F.col(by).alias("_of"))
    known = right.where(F.col(by).isNotNull() & F.col(time).isNotNull())
    both = known.select(key, at, F.lit(strict).alias("_second"), found.alias("_found")).unionByName(
        left.select(key, at, F.lit(not strict).alias("_second"), F.struct("*").alias("_row")), allowMissingColumns=True
    )
    # The rows themselves only tell apart what is equal in all else, so that a busy moment can be cut as well.
    order = ["_key", "_time", "_second", "_found", F.xxhash64("_row")]
    placed = (
        both.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .checkpoint()
        .withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    )
    newest = F.max_by("_found", F.when(F.col("_found").isNotNull(), F.col("_at")))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        placed.groupBy("_part").agg(newest.alias("_last")).select("_part", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    )
    within = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    # One row per partition.
    merged = placed.withColumn("_last", F.last("_found", ignorenulls=True).over(within)).join(F.broadcast(carried), "_part")
    value = F.coalesce("_last", "_carried")
    valid = F.col("_time").isNotNull() & (value["_of"] == F.col("_key"))
    return merged.where(F.col("_row").isNotNull()).select("_row.*", *[F.when(valid, value[v]).alias(v) for v in values])
