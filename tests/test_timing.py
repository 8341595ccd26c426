"""As-of join, waiting times and the jobs built on them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from salesmart.operators.asof_join import asof_join
from salesmart.operators.survival import kaplan_meier
from salesmart.plans import timing
from shop_compare import assert_same, data_dir, duck, odd_dir


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_a_search_of_all_rows(spark, strict):
    draw = random.Random(7)
    # Key 1 has most of the rows; keys and times may be NULL or repeat.
    some = lambda: (draw.choice([1, 1, 1, 1, 2, 3, None]), draw.choice([*range(60), None]))
    left = [(*some(), i) for i in range(900)]
    right = [(*some(), draw.randrange(50), "v") for _ in range(400)]
    joined = asof_join(
        spark.createDataFrame(left, "k int, t int, n int"),
        spark.createDataFrame(right, "k int, t int, value int, n string"), "k", "t", ["value"], strict,
    )
    assert joined.columns == ["k", "t", "n", "value"]

    def newest(k, t):
        if k is None or t is None:
            return None
        before = [(u, v) for j, u, v, _ in right if j == k and u is not None and (u < t or u == t and not strict)]
        return max(before)[1] if before else None

    assert sorted(map(tuple, joined.collect()), key=lambda r: r[2]) == [(k, t, n, newest(k, t)) for k, t, n in left]
    nothing = spark.createDataFrame([], "k int, t int, value int")
    assert asof_join(joined.select("k", "t", "n"), nothing, "k", "t", ["value"]).where("value IS NULL").count() == 900


def test_busy_key_is_spread_over_tasks(spark):
    rows = spark.range(20_000).select(F.lit(1).alias("k"), F.col("id").alias("t"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = asof_join(rows, rows.where("t % 100 = 0").withColumn("value", F.col("t")), "k", "t", ["value"])
        assert joined.where("value != t - t % 100 OR value IS NULL").count() == 0
        assert joined.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_kaplan_meier_matches_a_plain_estimate(spark):
    draw = random.Random(3)
    waits = [("ab"[i % 2], draw.randrange(40), draw.random() < 0.7) for i in range(500)] + [("c", 5, False), ("d", 4, True)]
    want = []
    for group in "abcd":
        left = 1.0
        for n in range(40):
            at_risk = sum(g == group and length >= n for g, length, _ in waits)
            events = sum(g == group and length == n and ended for g, length, ended in waits)
            if events:
                left *= 1 - events / at_risk
                want.append((group, n, at_risk, events, pytest.approx(left)))
    got = kaplan_meier(spark.createDataFrame(waits, "g string, length int, ended boolean"), ["g"])
    assert sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("source", [data_dir("sf0.001"), odd_dir()], ids=["small", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(timing.segment_at_sale, timing.SEGMENT_AT_SALE_SQL), (timing.time_to_next_purchase, timing.TIME_TO_NEXT_PURCHASE_SQL)],
    ids=["segment_at_sale", "time_to_next_purchase"],
)
def test_jobs_match_sql(spark, job, sql, source):
    assert_same(job(spark, source), duck(source), sql)
