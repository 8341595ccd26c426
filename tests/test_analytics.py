"""Customer and product analytics against their SQL statements."""

from __future__ import annotations

import pytest

from shop_compare import assert_same, data_dir, duck, odd_dir
from salesmart.plans import customers, products

CASES = [
    (customers, n)
    for n in [
        "cohort_retention", "repeat_purchase_rate", "new_vs_returning_revenue", "rfm_scores",
        "days_to_first_order", "inter_purchase_interval", "segment_migration_yearly",
        "customer_pareto_share", "lapsed_customers", "customer_360", "first_purchase_category",
        "shared_email_customers",
    ]
] + [
    (products, n)
    for n in ["product_abc_class", "unsold_products", "product_pair_affinity", "price_vs_catalogue", "repeat_product_purchases"]
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_matches_sql(spark, module, name, where):
    source = odd_dir() if where == "odd" else data_dir(where)
    assert_same(getattr(module, name)(spark, source), duck(source), getattr(module, name.upper() + "_SQL"))
