"""Global row numbers, ranks and running sums against a single-window computation."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators import global_order
from salesmart.operators.global_order import in_global_order


@pytest.fixture(autouse=True, params=[0, 100_000], ids=["ranges", "one task"])
def few_values(request, monkeypatch):
    """Every test runs with values ranked in ranges and in one task."""
    monkeypatch.setattr(global_order, "FEW_VALUES", request.param)


def test_matches_one_window(spark):
    # made-up values with many ties and a heavy tail, to exercise bucket edges
    df = spark.range(0, 2000).select(
        F.col("id"),
        (F.pmod(F.xxhash64("id"), F.lit(50)) * F.when(F.col("id") % 97 == 0, 1000).otherwise(1)).alias("v"),
    )
    got = in_global_order(
        df, [F.negative(F.col("v")), "id"], row_number="rn", rank="rk", sum_before=("v", "before")
    )
    w = Window.orderBy(F.desc("v"), "id")
    want = df.select(
        "id", "v",
        F.row_number().over(w).cast("long").alias("rn"),
        F.rank().over(Window.orderBy(F.desc("v"), "id")).cast("long").alias("rk"),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long").alias("before"),
    )
    assert got.select("id", "v", "rn", "rk", "before").exceptAll(want).count() == 0
    assert got.count() == want.count()


def test_ties_share_a_rank_across_buckets(spark):
    df = spark.range(0, 600).select("id", (F.col("id") % 7).alias("v"))
    got = in_global_order(df, ["v"], rank="rk")
    want = df.select("id", "v", F.rank().over(Window.orderBy("v")).cast("long").alias("rk"))
    assert got.select("id", "v", "rk").exceptAll(want).count() == 0


def test_keys_are_dense_when_most_rows_agree(spark):
    df = spark.range(0, 3000, numPartitions=6).select(F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id")).alias("v"), F.lit("x").alias("t"))
    got = in_global_order(df, ["v"], row_number="rn", rank="rk")
    assert sorted(r["rn"] for r in got.collect()) == list(range(1, 3001))
    want = df.select("v", F.rank().over(Window.orderBy("v")).cast("long").alias("rk"))
    assert got.select("v", "rk").exceptAll(want).count() == 0
