"""How many different customers bought in any period, from one small summary per day.

Distinct counts don't add up: who buys twice counts once. A sketch of each day's buyers can be
merged with others, so periods are answered without reading the orders again. Merging a customer
twice changes nothing, hence a period is the union of two stretches whose lengths are powers of two and
which may overlap. Stretches of each such length are merged from two of half the length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources import storage
from salesmart.sources.shop import read_shop

PERIODS = (7, 30, 365)
# 2 ** 16 registers: a standard error of 0.3%, in at most 64 KB a day.
SKETCH_BITS = 16


def build_daily_buyers(headers: DataFrame) -> DataFrame:
    """``day``, ``buyers``: a sketch of the customers with an order on that day."""
    bought = headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return bought.groupBy(F.col("order_date").alias("day")).agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))


def _union(a: str, b: str) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def active_buyers(daily: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """For every day from the first to the last of ``daily``: the estimated buyers of the days up to it.

    One row per day and length of ``periods``: day, window_days, buyers_estimate.
    """
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))

    def with_earlier(stretches: DataFrame, days: int) -> DataFrame:
        """The union of each stretch with the one that ends so many days before."""
        earlier = stretches.select(F.date_add("day", days).alias("day"), F.col("buyers").alias("earlier"))
        return stretches.join(earlier, "day", "left").select("day", _union("buyers", "earlier").alias("buyers"))

    stretches, length, found = calendar.join(daily, "day", "left").checkpoint(), 1, []
    for days in sorted(periods):
        while 2 * length <= days:
            stretches, length = with_earlier(stretches, length).checkpoint(), 2 * length
        period = with_earlier(stretches, days - length) if days > length else stretches
        estimate = F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).cast("double")
        found.append(period.select("day", F.lit(days).alias("window_days"), estimate.alias("buyers_estimate")))
    return reduce(DataFrame.unionByName, found)


def active_buyers_trailing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a summary of each day's buyers, and estimate from these the buyers of the last week, month and year."""
    root, load_ts = storage.job_root(spark, "daily_buyers", source_dir), storage.now_utc()
    version = storage.new_version(load_ts)
    daily = build_daily_buyers(read_shop(spark, source_dir).headers)
    storage.write_version(root, version, {"daily_buyers": daily}, ["daily_buyers"])
    storage.publish(spark, root, version, ["daily_buyers"], load_ts)
    return active_buyers(storage.read_current(spark, root, "daily_buyers"))


# The exact numbers, which the estimates come close to.
ACTIVE_BUYERS_SQL = """
WITH used AS (SELECT DISTINCT customer_id, order_date FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM used)
SELECT day, window_days, count(DISTINCT customer_id) AS buyers
FROM days CROSS JOIN (SELECT unnest([7, 30, 365]) AS window_days)
LEFT JOIN used ON order_date BETWEEN day - CAST(window_days - 1 AS INTEGER) AND day
GROUP BY 1, 2
"""
