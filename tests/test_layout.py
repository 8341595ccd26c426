"""The fact's file layout: the same rows, found in a small part of the files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators.space_order import read_shares, write_for_filters
from salesmart.plans import layout
from salesmart.plans.warehouse import FACT_SALES_SQL
from salesmart.sources import storage
from salesmart.sources.schemas import FACT_SALES
from shop_compare import assert_same, data_dir, duck, odd_dir


@pytest.mark.parametrize("source", [data_dir("sf0.001"), odd_dir()], ids=["small", "odd"])
def test_stored_fact_is_unchanged(spark, source):
    costs = layout.fact_filter_layout(spark, source)
    assert costs.columns == ["filter", "lines", "revenue", "read_share"]
    assert_same(costs.drop("read_share"), duck(source), layout.FILTERED_LINES_SQL)
    stored = layout.read_fact(spark, storage.job_root(spark, "fact_filter_layout", source))
    assert_same(stored, duck(source), FACT_SALES_SQL)


def test_filters_on_each_column_read_little(spark, tmp_path):
    # A tenth of the rows have one product, some have no customer, and later days have more rows.
    n = 120_000
    hashed = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1000))
    rows = spark.range(n).select(
        "id",
        F.sqrt(hashed(1) * 1000).cast("int").alias("day"),
        F.when(hashed(2) > 5, hashed(2)).alias("customer"),
        F.when(hashed(4) < 100, 1).otherwise(hashed(3)).alias("product"),
    ).checkpoint()
    write_for_filters(rows, ["day", "customer", "product"], str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert stored.drop("cell").exceptAll(rows).isEmpty() and stored.count() == n
    wanted = {"d": ("day", 900, 930), "c": ("customer", 6, 6), "p": ("product", 1, 1), "none": ("day", -5, -1)}
    shares = {r["name"]: r["read_share"] for r in read_shares(stored, wanted).collect()}
    assert shares.pop("none") == 0 and 0 < min(shares.values()) and max(shares.values()) <= 0.25


def test_readers_keep_the_old_fact_until_the_new_one_is_complete(spark, tmp_path, monkeypatch):
    fact = lambda n: spark.range(n).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in FACT_SALES.fields])
    root = str(tmp_path)
    layout.lay_out_fact(spark, fact(5), root)

    def stop(*args):
        raise RuntimeError("stopped before publishing")

    monkeypatch.setattr(storage, "publish", stop)
    with pytest.raises(RuntimeError):
        layout.lay_out_fact(spark, fact(9), root)
    assert layout.read_fact(spark, root).count() == 5
    monkeypatch.undo()
    layout.lay_out_fact(spark, fact(0), root)
    assert {r["read_share"] for r in layout.filter_costs(storage.read_current(spark, root, "fact_sales")).collect()} == {0.0}
