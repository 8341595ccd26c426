"""Source refresh, warehouse build and publish, CSV export and the nightly run."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shop_compare import assert_same, data_dir, duck, odd_dir, shuffled_rows
from salesmart.plans import enrich, quality, refresh, warehouse
from salesmart.sources import storage
from salesmart.sources.schemas import SOURCE_SCHEMAS
from salesmart.sources.shop import SchemaMismatch, ShopTables, read_shop

LOAD_TS = datetime(2026, 1, 2, 3, 4, 5, tzinfo=timezone.utc)


def fresh_root() -> str:
    return tempfile.mkdtemp(prefix="salesmart-root-")


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_source_refresh_counts_match_sql(spark, where):
    source = odd_dir() if where == "odd" else data_dir(where)
    counts = refresh.refresh_sources(spark, read_shop(spark, source), fresh_root(), LOAD_TS)
    assert_same(counts.select("table_name", "rows_read", "rows_loaded", "rows_rejected"), duck(source), refresh.SOURCE_REFRESH_SQL)


def test_source_refresh_stores_accepted_rows_and_quarantine(spark):
    source = odd_dir()
    root = fresh_root()
    refresh.refresh_sources(spark, read_shop(spark, source), root, LOAD_TS)
    stored = refresh.read_refreshed(spark, root)
    # Conformed tables keep the declared schema and text exactly as read.
    for name, df in stored.as_dict().items():
        assert [f.name for f in df.schema.fields] == SOURCE_SCHEMAS[name].fieldNames()
    raw = read_shop(spark, source).customers
    assert stored.customers.exceptAll(raw).count() == 0
    version = storage.current_version(spark, root)
    listed = spark.read.parquet(storage.version_path(root, version, "quarantine_customers"))
    assert listed.count() >= listed.where("rejected").count() > 0
    # The stored quarantine lists exactly the rule failures of the extract.
    want = duck(source).execute(
        f"SELECT count(*) FROM ({quality.SOURCE_QUARANTINE_SQL}) WHERE table_name = 'customers'"
    ).fetchall()[0][0]
    assert listed.count() == want


def test_schema_mismatch_fails_before_any_write(spark, scratch):
    bad_dir = tempfile.mkdtemp(prefix="salesmart-bad-")
    for name in ["customers", "order_headers", "order_items"]:
        spark.read.parquet(f"{odd_dir()}/{name}.parquet").write.parquet(f"{bad_dir}/{name}.parquet")
    # made-up drift for the test: the catalogue price arrives as a double
    products = spark.read.parquet(f"{odd_dir()}/products.parquet").withColumn("price", F.col("price").cast("double"))
    products.write.parquet(f"{bad_dir}/products.parquet")
    root = fresh_root()
    with pytest.raises(SchemaMismatch):
        refresh.refresh_sources(spark, read_shop(spark, bad_dir), root, LOAD_TS)
    assert storage.current_version(spark, root) is None
    assert not os.path.exists(os.path.join(root, "versions"))


def test_warehouse_build_publishes_the_star(spark):
    source = data_dir("sf0.001")
    root = fresh_root()
    counts = refresh.build_warehouse(spark, read_shop(spark, source), root, LOAD_TS)
    con = duck(source)
    got = {r["table_name"]: r["row_count"] for r in counts.collect()}
    for name, sql in [("dim_customer", warehouse.DIM_CUSTOMER_SQL), ("dim_product", warehouse.DIM_PRODUCT_SQL),
                      ("dim_date", warehouse.DIM_DATE_SQL), ("fact_sales", warehouse.FACT_SALES_SQL)]:
        stored = storage.read_current(spark, root, name)
        assert stored.select("created_at").distinct().count() == 1
        assert_same(stored.drop("created_at"), con, sql)
        assert got[name] == stored.count()


def test_failed_build_keeps_previous_version(spark):
    source = data_dir("sf0.001")
    root = fresh_root()
    t = read_shop(spark, source)
    refresh.build_warehouse(spark, t, root, LOAD_TS)
    before = storage.current_version(spark, root)
    # made-up fault for the test: order lines that fail while the fact is written
    broken_items = t.items.withColumn("quantity", F.when(F.col("item_id") > 0, F.raise_error(F.lit("disk lost"))).otherwise(F.col("quantity")).cast("int"))
    broken = ShopTables(t.customers, t.products, t.headers, broken_items)
    with pytest.raises(Exception):
        refresh.build_warehouse(spark, broken, root, datetime(2026, 1, 3, tzinfo=timezone.utc))
    assert storage.current_version(spark, root) == before
    assert storage.read_current(spark, root, "fact_sales").count() > 0


def _odd_shop(spark) -> ShopTables:
    """A tiny shop whose names hold commas, quotes, outer spaces, Unicode and empty text (made up for the test)."""
    ts = datetime(2025, 1, 1, 12, 0, 0)
    customers = spark.createDataFrame(
        [
            (1, 'Ann, "the" Ace', "  Ölund\t", "a@example.org", " São Paulo ", date(2024, 1, 1), ts),
            (2, "", None, None, "Zürich", None, ts),
            (3, "Bo", "Li", "b@example.org", "x" * 60, date(2024, 2, 1), ts),
        ],
        SOURCE_SCHEMAS["customers"],
    )
    products = spark.createDataFrame(
        [(10, "Mug, large", " garden ", Decimal("9.99"), ts), (30, "", "two\nlines, \"quoted\"", None, ts), (20, 'Say "hi"', None, None, ts)],
        SOURCE_SCHEMAS["products"],
    )
    headers = spark.createDataFrame(
        [
            (100, 1, date(2024, 12, 30), Decimal("30.00"), "completed", ts),
            (101, 2, date(2025, 3, 1), None, " Shipped ", ts),
            (102, None, None, Decimal("5.00"), "pending", ts),
        ],
        SOURCE_SCHEMAS["order_headers"],
    )
    items = spark.createDataFrame(
        [
            (1000, 100, 10, 3, Decimal("10.00"), ts),
            (1000, 100, 10, 3, Decimal("10.00"), ts),
            (1001, 101, 20, None, Decimal("4.50"), ts),
            (1002, 102, 10, 1, Decimal("5.00"), ts),
            (1003, 101, None, 2, Decimal("1.25"), ts),
        ],
        SOURCE_SCHEMAS["order_items"],
    )
    return ShopTables(customers, products, headers, items)


def test_csv_export_round_trips_every_value(spark):
    t = _odd_shop(spark)
    wh, out = fresh_root(), fresh_root()
    refresh.build_warehouse(spark, t, wh, LOAD_TS)
    counts = {r["table_name"]: r["rows_exported"] for r in refresh.export_csv(spark, wh, out).collect()}
    for name in refresh.WAREHOUSE_ORDER:
        table = refresh.csv_ready(storage.read_current(spark, wh, name))
        back = refresh.read_csv_export(spark, f"{out}/{name}", table.schema)
        assert counts[name] == table.count()
        assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
        header = next(p for p in os.listdir(f"{out}/{name}") if p.endswith(".csv"))
        with open(f"{out}/{name}/{header}", encoding="utf-8") as fh:
            assert fh.readline().strip() == ",".join(table.columns)
    names = {r["customer_name"] for r in storage.read_current(spark, wh, "dim_customer").collect()}
    assert 'Ann, "the" Ace   Ölund\t' in names


def test_end_to_end_runs_three_stages(spark):
    root = fresh_root()
    report = refresh.end_to_end(spark, data_dir("sf0.001"), root, LOAD_TS)
    rows = {r["stage"]: (r["status"], r["rows_written"]) for r in report.collect()}
    assert [s for s in refresh.STAGES] == list(rows)
    assert all(status == "succeeded" and n > 0 for status, n in rows.values())
    # A rerun yields the same stored tables.
    refresh.end_to_end(spark, data_dir("sf0.001"), root, LOAD_TS.replace(day=3))
    fact = storage.read_current(spark, f"{root}/warehouse", "fact_sales").drop("created_at")
    assert_same(fact, duck(data_dir("sf0.001")), warehouse.FACT_SALES_SQL)


def test_end_to_end_stops_at_first_failure(spark):
    missing = tempfile.mkdtemp(prefix="salesmart-empty-")
    report = refresh.end_to_end(spark, missing, fresh_root(), LOAD_TS)
    assert [(r["stage"], r["status"]) for r in report.collect()] == [("source_refresh", "failed")]


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_star_is_queryable_by_name_in_spark_sql(spark, where):
    source = odd_dir() if where == "odd" else data_dir(where)
    assert_same(refresh.warehouse_sql(spark, source), duck(source), refresh.WAREHOUSE_SQL_SQL)
    assert spark.catalog.tableExists(f"salesmart_{storage.source_digest(source)}_fact_sales")


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_csv_roundtrip_reports_no_differences(spark, where):
    source = odd_dir() if where == "odd" else data_dir(where)
    assert_same(refresh.csv_roundtrip(spark, source), duck(source), refresh.CSV_ROUNDTRIP_SQL)


def test_numbered_fact_lines_are_not_joined_to_their_numbers(spark):
    t = read_shop(spark, data_dir("sf0.001"))
    dims = [build(t).checkpoint() for build in (warehouse.build_dim_customer, warehouse.build_dim_product)]
    fact = warehouse.build_fact_sales(t, *dims)
    assert shuffled_rows(fact) < fact.count() / 2


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_undated_lines_are_picked_before_repeats_are_removed(spark, monkeypatch, broadcast):
    monkeypatch.setattr(refresh, "BROADCAST_KEYS", broadcast)
    t = read_shop(spark, data_dir("sf0.001"))
    heads = t.headers.withColumn("order_date", F.when(F.col("order_id") % 50 > 0, F.col("order_date")))
    undated = refresh.undated_lines(ShopTables(t.customers, t.products, heads, t.items))
    want = t.items.drop("created_at").distinct().join(heads.where("order_date IS NULL").select("order_id"), "order_id")
    assert undated.count() == want.count() > 0
    if broadcast:
        assert shuffled_rows(undated) < t.items.count() / 4


def test_refreshed_lines_are_not_searched_for_repeats_again(spark):
    """The refresh stores each line once; the fact built from it is that of the extract, with one shuffle of the lines less."""
    source, root = odd_dir(), fresh_root()
    refresh.refresh_sources(spark, read_shop(spark, source), root, LOAD_TS)
    stored = refresh.read_refreshed(spark, root)
    again = ShopTables(stored.customers, stored.products, stored.headers, stored.items)
    once, searched = [warehouse.build_fact_sales(t) for t in (stored, again)]
    assert once.count() > 0 and once.exceptAll(searched).count() == searched.exceptAll(once).count() == 0
    lines = enrich.fact_lines(stored.headers, stored.items, items_once=stored.items_once)
    assert "Aggregate" not in lines._jdf.queryExecution().executedPlan().toString()
