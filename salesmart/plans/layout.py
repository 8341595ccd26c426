"""The sales fact, stored so that the dashboard's filters read little of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import money_sum
from salesmart.operators.space_order import FOLDER, read_shares, write_for_filters
from salesmart.plans.warehouse import FACT_SALES_SQL, build_fact_sales
from salesmart.sources import storage
from salesmart.sources.shop import read_shop

FILTERED = ["date_key", "customer_key", "product_key"]
NOVEMBER = (20251101, 20251130)


def lay_out_fact(spark: SparkSession, fact: DataFrame, root: str) -> None:
    """Store ``fact`` for filters on date, customer and product, then make it the current version under ``root``.

    Until all of it is written, readers see the version before.
    """
    load_ts = storage.now_utc()
    version = storage.new_version(load_ts)
    write_for_filters(fact, FILTERED, storage.version_path(root, version, "fact_sales"))
    storage.publish(spark, root, version, ["fact_sales"], load_ts)


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The current fact, in the columns it was given with."""
    return storage.read_current(spark, root, "fact_sales").drop(FOLDER)


def filter_costs(stored: DataFrame) -> DataFrame:
    """Lines, revenue and share of the fact read by a month, one customer and one product, each on its own.

    The customer and the product are those with the smallest keys.
    """
    smallest = stored.agg(F.min("customer_key").alias("customer"), F.min("product_key").alias("product")).first()
    # Without any key the filter asks for 0, which no row has.
    filters = {"date": ("date_key", *NOVEMBER)} | {
        name: (f"{name}_key", smallest[name] or 0, smallest[name] or 0) for name in ("customer", "product")
    }
    found = [
        stored.where(F.col(column).between(low, high)).agg(
            F.lit(name).alias("name"), F.count(F.lit(1)).alias("lines"), money_sum("line_total").alias("revenue")
        )
        for name, (column, low, high) in filters.items()
    ]
    costs = reduce(DataFrame.unionByName, found).join(read_shares(stored, filters), "name")
    return costs.select(F.col("name").alias("filter"), "lines", "revenue", "read_share")


def fact_filter_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact, store it for its filters, and report what three of them find and read."""
    root = storage.job_root(spark, "fact_filter_layout", source_dir)
    lay_out_fact(spark, build_fact_sales(read_shop(spark, source_dir)).checkpoint(), root)
    return filter_costs(storage.read_current(spark, root, "fact_sales"))


# What the filters find; how much they read depends on the files.
FILTERED_LINES_SQL = f"""
WITH fact AS ({FACT_SALES_SQL}),
found AS (
  SELECT 'date' AS filter, line_total FROM fact WHERE date_key BETWEEN 20251101 AND 20251130
  UNION ALL SELECT 'customer', line_total FROM fact WHERE customer_key = (SELECT min(customer_key) FROM fact)
  UNION ALL SELECT 'product', line_total FROM fact WHERE product_key = (SELECT min(product_key) FROM fact)
)
SELECT f.filter, count(line_total) + count(*) FILTER (WHERE line_total IS NULL AND found.filter IS NOT NULL) AS lines,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue
FROM (SELECT unnest(['date', 'customer', 'product']) AS filter) f LEFT JOIN found ON found.filter = f.filter GROUP BY 1
"""
