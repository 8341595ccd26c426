"""Bounded-memory summaries: distinct counts and quantiles.

* Distinct counts use Spark's HLL sketch aggregate. Small groups stay in the
  sketch's exact coupon mode, large ones have a relative standard error of
  about 1.04 / sqrt(2^lg_k).
* Quantiles use ``percentile_approx`` (rank error 1 / accuracy).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14


def distinct_estimate(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Approximate count of distinct non-NULL values, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def quantiles(df: DataFrame, col: str, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row per probability: quantile, value (rank error at most 1 / accuracy)."""
    agg = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("values"))
    return agg.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("quantile"), F.col("values").alias("value"))).alias("q")
    ).select(F.col("q.quantile").alias("quantile"), F.col("q.value").alias("value"))
