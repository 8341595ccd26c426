"""Loads by difference against comparing and replacing everything."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from salesmart.plans import delta
from salesmart.sources import storage
from salesmart.sources.schemas import SOURCE_KEYS
from salesmart.sources.shop import ShopTables, read_shop
from shop_compare import data_dir


def test_stored_tables_follow_the_deliveries(spark, tmp_path, monkeypatch):
    shop, root = read_shop(spark, data_dir("sf0.001")), str(tmp_path)
    first = ShopTables(*[df.where(F.col(SOURCE_KEYS[n]) % 3 > 0) for n, df in shop.as_dict().items()])
    second = ShopTables(*[df.where(F.col(SOURCE_KEYS[n]) % 5 > 0) for n, df in shop.as_dict().items()])

    def check(delivery):
        for name, df in delivery.as_dict().items():
            stored, given = delta.read_stored(spark, root, name), df.distinct()
            assert stored.columns == df.columns and stored.count() == given.count() and stored.exceptAll(given).isEmpty()

    added = delta.apply_delivery(spark, first, root)
    assert added.where("change != 'added'").isEmpty()
    check(first)

    def stop(*args):
        raise RuntimeError("stopped before the marker was written")

    monkeypatch.setattr(storage, "publish", stop)
    with pytest.raises(RuntimeError):
        delta.apply_delivery(spark, second, root)
    monkeypatch.undo()
    check(first)
    assert {r["change"] for r in delta.apply_delivery(spark, second, root).select("change").distinct().collect()} == {"added", "removed"}
    check(second)
    assert delta.apply_delivery(spark, second, root).isEmpty()
