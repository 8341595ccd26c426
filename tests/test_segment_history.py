"""Segment versions against a brute-force replay of every customer's headers in arrival order."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shop_compare import assert_same, data_dir, duck, odd_dir
from salesmart.plans import customers
from salesmart.plans.enrich import CUSTOMER_SEGMENTS_SQL


def segment(spend):
    return "Premium" if spend > 1000 else "Gold" if spend > 500 else "Standard"


def brute_force(path: str):
    rows = [r for r in pq.read_table(path).to_pylist() if r["customer_id"] is not None and r["created_at"] is not None]
    rows.sort(key=lambda r: (r["customer_id"], r["created_at"], r["order_id"]))
    out, spend, last = [], {}, {}
    for r in rows:
        c = r["customer_id"]
        before = spend.get(c, Decimal("0"))
        after = before + (r["total_amount"] or Decimal("0"))
        spend[c] = after
        if c not in last or segment(after) != last[c]:
            out.append((c, segment(after), r["created_at"].replace(tzinfo=None), after, r["order_id"]))
            last[c] = segment(after)
    return out


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_versions_match_a_replay(spark, where):
    source = odd_dir() if where == "odd" else data_dir(where)
    got = customers.customer_segment_history(spark, source)
    rows = sorted(
        (r["customer_id"], r["customer_segment"], r["valid_from"], r["spend"], r["order_id"])
        for r in got.collect()
    )
    assert rows == sorted(brute_force(f"{source}/order_headers.parquet"))
    current = got.where("is_current").select("customer_id", "customer_segment")
    assert current.count() == got.select("customer_id").distinct().count()
    assert got.where("is_current AND valid_to IS NOT NULL").count() == 0


def test_current_segment_equals_the_batch_segment(spark):
    source = data_dir("sf0.001")
    current = customers.customer_segment_history(spark, source).where("is_current").select(
        "customer_id", "customer_segment"
    )
    assert_same(current, duck(source), f"SELECT customer_id, customer_segment FROM ({CUSTOMER_SEGMENTS_SQL})")


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_matches_sql(spark, where):
    source = odd_dir() if where == "odd" else data_dir(where)
    assert_same(customers.customer_segment_history(spark, source), duck(source), customers.CUSTOMER_SEGMENT_HISTORY_SQL)
