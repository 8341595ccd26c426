"""Relational databases over JDBC: replace a table's rows, read it back in parallel key ranges.

Writes use ``truncate`` with overwrite, so the target keeps its definition
(keys, constraints, grants) and only its rows are replaced, in batches per
task. Reads split the key range into ``partitions`` slices that executors
fetch in parallel; the bounds come from a MIN/MAX query pushed to the
database, so no table data passes through the Spark driver. Rows outside the
bounds still land in the first or last slice, so nothing is lost or read twice.

The database driver jar must be on the cluster's classpath; connection
properties (user, password, driver) are passed in, never read from the code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.schemas import SOURCE_SCHEMAS, conform

BATCH_ROWS = 10_000


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_rows: int = BATCH_ROWS) -> None:
    """Replace every row of ``table`` with ``df``, keeping the table definition."""
    (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", batch_rows)
        .options(**properties)
        .save()
    )


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int] | None:
    """MIN and MAX of ``column``, computed by the database."""
    row = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .options(**properties)
        .load()
        .first()
    )
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_table(
    spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str], partitions: int = 8
) -> DataFrame:
    """Read ``table`` split into ``partitions`` parallel ranges of the integer ``column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    bounds = key_bounds(spark, url, table, column, properties)
    if bounds is None:
        return reader.load()
    lo, hi = bounds
    return (
        reader.option("partitionColumn", column)
        .option("lowerBound", lo)
        .option("upperBound", hi + 1)
        .option("numPartitions", max(1, partitions))
        .load()
    )


def order_headers_roundtrip(
    spark: SparkSession, headers: DataFrame, url: str, table: str, properties: dict[str, str], partitions: int = 8
) -> DataFrame:
    """Store the order headers in ``table`` and read them back in parallel, typed as declared."""
    write_table(headers, url, table, properties)
    back = read_table(spark, url, table, "order_id", properties, partitions)
    lowered = back.select([F.col(c).alias(c.lower()) for c in back.columns])
    return conform(lowered, SOURCE_SCHEMAS["order_headers"])
