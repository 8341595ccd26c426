"""Batched fact appends and customer upserts: stops, restarts and batch boundaries."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shop_compare import assert_same, duck, odd_dir
from salesmart.plans import incremental
from salesmart.plans.enrich import CUSTOMER_SEGMENTS_SQL
from salesmart.sources.shop import read_shop


def test_fact_append_resumes_without_loss_or_repeats(spark):
    t = read_shop(spark, odd_dir())
    root = tempfile.mkdtemp(prefix="salesmart-inc-")
    assert incremental.run_fact_append(spark, t.headers, t.items, root, max_batches=5) == 5
    # A stop after writing the next batch's partition but before its commit record.
    lines = incremental.arrived_lines(t.headers, t.items, incremental.BATCH_PERIOD)
    nxt = incremental.pending_batches(spark, root, lines)[0]
    incremental.append_fact_batch(lines, root, nxt)
    incremental.run_fact_append(spark, t.headers, t.items, root)
    fact = incremental.read_fact(spark, root)
    assert fact.count() == fact.select("item_id").distinct().count()
    assert_same(fact, duck(odd_dir()), incremental.INCREMENTAL_FACT_APPEND_SQL)
    # Nothing is pending afterwards; a rerun changes nothing.
    assert incremental.run_fact_append(spark, t.headers, t.items, root) == 0


def test_runs_inside_a_month_lose_and_repeat_nothing(spark):
    t = read_shop(spark, odd_dir())
    fact, dim = tempfile.mkdtemp(prefix="salesmart-inc-"), tempfile.mkdtemp(prefix="salesmart-ups-")
    keys: dict[int, int] = {}
    for day in ("2025-06-10", "2025-06-20", "2027-01-01"):
        arrived = F.col("created_at") < F.lit(day).cast("timestamp")
        incremental.run_fact_append(spark, t.headers.where(arrived), t.items.where(arrived), fact)
        incremental.run_customer_upsert(spark, t.headers.where(arrived), dim)
        now = {r["customer_id"]: r["customer_key"] for r in incremental.read_customer_dim(spark, dim).collect()}
        assert keys.items() <= now.items()
        keys = now
    assert_same(incremental.read_fact(spark, fact), duck(odd_dir()), incremental.INCREMENTAL_FACT_APPEND_SQL)
    got = incremental.read_customer_dim(spark, dim).select(
        "customer_id", F.col("total_spent").alias("total_amount"), "customer_segment"
    )
    assert_same(got, duck(odd_dir()), CUSTOMER_SEGMENTS_SQL)


def test_fact_append_is_independent_of_batch_boundaries(spark):
    t = read_shop(spark, odd_dir())
    weekly = tempfile.mkdtemp(prefix="salesmart-inc-")
    incremental.run_fact_append(spark, t.headers, t.items, weekly, period="quarter")
    assert_same(incremental.read_fact(spark, weekly), duck(odd_dir()), incremental.INCREMENTAL_FACT_APPEND_SQL)


def test_customer_upsert_keeps_keys_and_matches_batch(spark):
    t = read_shop(spark, odd_dir())
    root = tempfile.mkdtemp(prefix="salesmart-ups-")
    incremental.run_customer_upsert(spark, t.headers, root, period="quarter", max_batches=3)
    early = {r["customer_id"]: r["customer_key"] for r in incremental.read_customer_dim(spark, root).collect()}
    incremental.run_customer_upsert(spark, t.headers, root, period="quarter")
    final = incremental.read_customer_dim(spark, root)
    keys = {r["customer_id"]: r["customer_key"] for r in final.collect()}
    assert all(keys[c] == k for c, k in early.items())
    assert len(set(keys.values())) == len(keys) and None not in keys.values()
    assert min(k for c, k in keys.items() if c not in early) > max(early.values())
    got = final.select("customer_id", F.col("total_spent").alias("total_amount"), "customer_segment")
    assert_same(got, duck(odd_dir()), CUSTOMER_SEGMENTS_SQL)
