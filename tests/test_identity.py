"""Identity components against a brute-force union-find over the same accounts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from shop_compare import data_dir, odd_dir
from salesmart.operators.components import connected_components
from salesmart.plans import customers


def key(v):
    return None if v is None else v.strip().lower()


def brute_force(path: str) -> dict[int, tuple[int, int]]:
    rows = pq.read_table(path, columns=["customer_id", "first_name", "last_name", "email", "city"]).to_pylist()
    parent = {r["customer_id"]: r["customer_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    seen: dict[tuple, int] = {}
    for r in rows:
        keys = []
        if r["email"] is not None:
            keys.append(("email", key(r["email"])))
        if None not in (r["first_name"], r["last_name"], r["city"]):
            keys.append(("name", key(r["first_name"]), key(r["last_name"]), key(r["city"])))
        for k in keys:
            if k in seen:
                union(seen[k], r["customer_id"])
            else:
                seen[k] = r["customer_id"]
    roots = {c: find(c) for c in parent}
    sizes: dict[int, int] = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {c: (root, sizes[root]) for c, root in roots.items()}


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_components_match_union_find(spark, where):
    source = odd_dir() if where == "odd" else data_dir(where)
    got = {
        r["customer_id"]: (r["identity_id"], r["component_size"])
        for r in customers.customer_identity_components(spark, source).collect()
    }
    want = brute_force(f"{source}/customers.parquet")
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_chains_link_transitively(spark):
    # made up for the test: a chain linked alternately by email and by name and city
    from salesmart.sources.schemas import CUSTOMERS
    from salesmart.sources.shop import ShopTables

    rows = [
        (5, "Ann", "Lee", "a@example.org", "Oslo", None, None),
        (9, "ann ", "LEE", "b@example.org", " oslo", None, None),
        (2, "Bo", "Kim", " B@Example.org ", "Rome", None, None),
        (7, "Bo", "Kim", None, "rome ", None, None),
        (3, None, "Kim", "c@example.org", "Rome", None, None),
    ]
    df = spark.createDataFrame(rows, CUSTOMERS)
    empty = spark.createDataFrame([], "x int")
    out = customers.build_customer_identity_components(ShopTables(df, empty, empty, empty))
    got = {r["customer_id"]: (r["identity_id"], r["component_size"]) for r in out.collect()}
    assert got == {5: (2, 4), 9: (2, 4), 2: (2, 4), 7: (2, 4), 3: (3, 1)}


def test_a_long_chain_is_one_component(spark):
    n = 1000
    chain = spark.range(n).selectExpr("(id * 7919) % 1000 as src", "((id + 1) * 7919) % 1000 as dst").where(f"src != {(n - 1) * 7919 % n}")
    pair = spark.createDataFrame([(5000, 4000), (4000, 5000), (7, 7)], "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(chain.union(pair)).collect()}
    assert got == {**dict.fromkeys(range(n), 0), 4000: 4000, 5000: 4000}
