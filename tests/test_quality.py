"""Data-quality checks against their SQL statements."""

from __future__ import annotations

import pytest

from shop_compare import assert_same, data_dir, duck, odd_dir, shuffled_rows
from salesmart.plans import quality

NAMES = [
    "primary_key_violations", "foreign_key_orphans", "length_violations", "header_line_mismatch",
    "orders_without_lines", "repeated_line_rows", "late_arrivals", "null_field_counts",
    "item_id_renumber", "source_quarantine",
]


def listed_quarantine(spark, source):
    return quality.build_source_quarantine(quality.read_shop(spark, source))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_matches_sql(spark, name, where):
    source = odd_dir() if where == "odd" else data_dir(where)
    job = listed_quarantine if name == "source_quarantine" else getattr(quality, name)
    assert_same(job(spark, source), duck(source), getattr(quality, name.upper() + "_SQL"))


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_only_rows_with_repeated_keys_are_compared_in_full(spark, monkeypatch, broadcast):
    monkeypatch.setattr(quality, "BROADCAST_KEYS", broadcast)
    # Made-up products: many alone with their key, a repeat, a conflict and rows without a key.
    rows = [(i, f"p{i}") for i in range(2000)] + [(1, "p1"), (2, "other"), (None, "x"), (None, "x"), (None, "y")]
    df = spark.createDataFrame(rows, "product_id long, product_name string").checkpoint()
    flagged = quality.flagged_rows(df, "products")
    found = {(r["product_id"], r["product_name"]): r["_versions"] for r in flagged.collect()}
    assert flagged.count() == len(found)
    assert found == {r: None if r[0] is None else 1 + (r[0] == 2) for r in rows}
    if broadcast:
        assert shuffled_rows(flagged) < 50
