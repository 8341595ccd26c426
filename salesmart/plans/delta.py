"""Nightly loads that store only what a new delivery changes.

A stored source table is the sum of its versions: each holds the rows that one delivery added, changed or
removed, and the digests of the table after it. Readers take the newest version of each key. A version
counts once its marker is written, so a load that stopped midway leaves no trace in the tables
and is simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.table_diff import range_digests, table_changes
from salesmart.sources import storage
from salesmart.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS
from salesmart.sources.shop import ShopTables


def stored_versions(spark: SparkSession, root: str) -> list[str]:
    """The complete versions under ``root``, oldest first."""
    try:
        markers = spark.read.schema(storage.MARKER_SCHEMA).json(f"{root}/published/*")
        return sorted(r["version"] for r in markers.select("version").collect())
    except AnalysisException:
        return []


def read_stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A source table as the last complete load left it."""
    paths = [storage.version_path(root, v, table) for v in stored_versions(spark, root)]
    if not paths:
        return spark.createDataFrame([], SOURCE_SCHEMAS[table])
    newest = spark.read.parquet(*paths)
    if len(paths) > 1:  # a single version has each key once
        newest = newest.groupBy("row_key").agg(F.max_by("row", "version").alias("row"))
    return newest.where(F.col("row").isNotNull()).select("row.*")


def apply_delivery(spark: SparkSession, delivery: ShopTables, root: str) -> DataFrame:
    """Store what ``delivery`` changes in the source tables under ``root``, and list it.

    Returns table_name, row_key, change ('added', 'changed' or 'removed') and changed_columns.
    The first delivery adds every row.
    """
    load_ts = storage.now_utc()
    version, earlier = storage.new_version(load_ts), stored_versions(spark, root)
    path = lambda name, v=version: storage.version_path(root, v, name)
    listed = []
    for name, new in delivery.as_dict().items():
        key = SOURCE_KEYS[name]
        range_digests(new, key).write.mode("overwrite").parquet(path(f"digests_{name}"))
        digests = spark.read.parquet(path(f"digests_{name}"))
        before = spark.read.parquet(path(f"digests_{name}", earlier[-1])) if earlier else digests.limit(0)
        changes = table_changes(read_stored(spark, root, name), new, key, before, digests)
        changes.withColumn("version", F.lit(version)).write.mode("overwrite").parquet(path(name))
        stored = spark.read.parquet(path(name))
        listed.append(stored.select(F.lit(name).alias("table_name"), "row_key", "change", "changed_columns"))
    storage.publish(spark, root, version, list(SOURCE_SCHEMAS), load_ts)
    return reduce(DataFrame.unionByName, listed)
