"""Streaming jobs: files arrive in created_at order, the stream restarts midway, and a
re-delivered file repeats old lines. Final tables must equal the one-batch results."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shop_compare import assert_same, duck, odd_dir
from salesmart.sources.schemas import SOURCE_SCHEMAS
from salesmart.sources.shop import read_source
from salesmart.streaming import jobs

GROUPS = 6


def land(spark, table: str, folder: str, groups: range) -> None:
    """Write the odd extract's rows of the given arrival groups into a landing folder, one file per group."""
    df = read_source(spark, odd_dir(), table)
    staged = df.withColumn("_g", F.ntile(GROUPS).over(Window.orderBy("created_at")))
    for g in groups:
        staged.where(F.col("_g") == g + 1).drop("_g").coalesce(1).write.mode("append").parquet(folder)


def redeliver(spark, table: str, folder: str) -> None:
    """A late file repeating the earliest tenth of the rows (made up for the test: a re-delivery)."""
    df = read_source(spark, odd_dir(), table)
    cut = df.approxQuantile("item_id" if table == "order_items" else "order_id", [0.1], 0.0)[0]
    key = "item_id" if table == "order_items" else "order_id"
    df.where(F.col(key) <= cut).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def dirs():
    return tempfile.mkdtemp(prefix="salesmart-stream-")


def test_line_dedup_survives_restart_and_redelivery(spark, dirs):
    landing, target, ckpt = f"{dirs}/landing", f"{dirs}/lines", f"{dirs}/ckpt"
    land(spark, "order_items", landing, range(0, 3))
    run(jobs.start_line_dedup(jobs.stream_folder(spark, landing, "order_items", 1), target, ckpt))
    land(spark, "order_items", landing, range(3, GROUPS))
    redeliver(spark, "order_items", landing)
    run(jobs.start_line_dedup(jobs.stream_folder(spark, landing, "order_items", 1), target, ckpt))
    assert_same(spark.read.parquet(target), duck(odd_dir()), jobs.STREAMING_LINE_DEDUP_SQL)


def run_daily_revenue(spark, dirs, files_at_once):
    lines, headers = (jobs.stream_folder(spark, f"{dirs}/{t}", t, files_at_once) for t in ("order_items", "order_headers"))
    read_headers = lambda: spark.read.parquet(f"{dirs}/order_headers")
    run(jobs.start_daily_revenue(lines, headers, read_headers, f"{dirs}/out", f"{dirs}/ckpt"))
    return jobs.read_table(spark, f"{dirs}/out", "daily_revenue").select("order_date", "revenue", "lines", "orders")


def test_daily_revenue_matches_batch(spark, dirs):
    land(spark, "order_headers", f"{dirs}/order_headers", range(GROUPS))
    land(spark, "order_items", f"{dirs}/order_items", range(0, 2))
    run_daily_revenue(spark, dirs, 3)
    land(spark, "order_items", f"{dirs}/order_items", range(2, GROUPS))
    redeliver(spark, "order_items", f"{dirs}/order_items")
    assert_same(run_daily_revenue(spark, dirs, 3), duck(odd_dir()), jobs.STREAMING_DAILY_REVENUE_SQL)


def test_daily_revenue_counts_lines_whose_header_comes_later(spark, dirs):
    land(spark, "order_headers", f"{dirs}/order_headers", range(0, 2))
    land(spark, "order_items", f"{dirs}/order_items", range(GROUPS))
    early = run_daily_revenue(spark, dirs, 3).agg(F.sum("lines")).first()[0]
    # After a restart only headers arrive.
    land(spark, "order_headers", f"{dirs}/order_headers", range(2, GROUPS))
    complete = run_daily_revenue(spark, dirs, 3)
    assert early < complete.agg(F.sum("lines")).first()[0]
    assert_same(complete, duck(odd_dir()), jobs.STREAMING_DAILY_REVENUE_SQL)


def test_daily_orders_cutoff_matches_batch(spark, dirs):
    landing, root, ckpt = f"{dirs}/landing", f"{dirs}/out", f"{dirs}/ckpt"
    land(spark, "order_headers", landing, range(0, 3))
    run(jobs.start_daily_orders_cutoff(jobs.stream_folder(spark, landing, "order_headers", 1), root, ckpt))
    land(spark, "order_headers", landing, range(3, GROUPS))
    run(jobs.start_daily_orders_cutoff(jobs.stream_folder(spark, landing, "order_headers", 1), root, ckpt))
    got = jobs.read_table(spark, root, "daily_orders").select("order_date", "orders", "header_total", "late_dropped")
    assert_same(got, duck(odd_dir()), jobs.STREAMING_DAILY_ORDERS_CUTOFF_SQL)


@pytest.mark.parametrize("full_every", [2, 20])
def test_customer_segments_match_batch(spark, dirs, monkeypatch, full_every):
    monkeypatch.setattr(jobs, "FULL_EVERY", full_every)
    landing, root, ckpt = f"{dirs}/landing", f"{dirs}/out", f"{dirs}/ckpt"
    land(spark, "order_headers", landing, range(0, 4))
    run(jobs.start_customer_segments(jobs.stream_folder(spark, landing, "order_headers", 2), root, ckpt))
    land(spark, "order_headers", landing, range(4, GROUPS))
    run(jobs.start_customer_segments(jobs.stream_folder(spark, landing, "order_headers", 1), root, ckpt))
    got = jobs.read_table(spark, root, "customer_segments").select("customer_id", "total_amount", "customer_segment")
    assert_same(got, duck(odd_dir()), jobs.STREAMING_CUSTOMER_SEGMENTS_SQL)


@pytest.mark.parametrize("order", [range(GROUPS), [1, 3, 5, 0, 4, 2]], ids=["as-arrived", "shuffled"])
def test_buying_sprees_match_batch(spark, dirs, monkeypatch, order):
    """Every file is a run of its own, so late orders meet stored sprees only."""
    monkeypatch.setattr(jobs, "FULL_EVERY", 3)
    landing, root, ckpt = f"{dirs}/landing", f"{dirs}/out", f"{dirs}/ckpt"
    for g in order:
        land(spark, "order_headers", landing, range(g, g + 1))
        run(jobs.start_buying_sprees(jobs.stream_folder(spark, landing, "order_headers"), root, ckpt))
    assert_same(jobs.read_sprees(spark, root), duck(odd_dir()), jobs.STREAMING_BUYING_SPREES_SQL)


def test_a_late_order_joins_two_sprees(spark, dirs):
    landing, root, ckpt = f"{dirs}/landing", f"{dirs}/out", f"{dirs}/ckpt"
    arrivals = [[("2025-03-01", "5.00"), ("2025-03-25", None)], [("2025-03-12", "2.50")], [("2025-05-01", "1.00")]]
    seen = []
    for n, orders in enumerate(arrivals):
        rows = spark.createDataFrame([(10 * n + i, *o) for i, o in enumerate(orders)], "order_id long, day string, total string")
        schema = SOURCE_SCHEMAS["order_headers"]
        values = {"order_id": F.col("order_id"), "customer_id": F.lit(7), "order_date": F.col("day"), "total_amount": F.col("total")}
        columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
        rows.select(*columns).coalesce(1).write.mode("append").parquet(landing)
        run(jobs.start_buying_sprees(jobs.stream_folder(spark, landing, "order_headers"), root, ckpt))
        sprees = jobs.read_sprees(spark, root).orderBy("spree_start").collect()
        seen.append([(r["spree_start"].isoformat()[5:], r["spree_end"].isoformat()[5:], r["orders"], str(r["spend"])) for r in sprees])
    joined = ("03-01", "03-25", 3, "7.50")
    assert seen == [
        [("03-01", "03-01", 1, "5.00"), ("03-25", "03-25", 1, "0.00")],
        [joined],
        [joined, ("05-01", "05-01", 1, "1.00")],
    ]
