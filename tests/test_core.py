"""The sales lines, customer spend and the star, against their SQL statements."""

from __future__ import annotations

import pytest

from shop_compare import assert_same, data_dir, duck, odd_dir
from salesmart.plans import enrich, warehouse

CASES = [
    (enrich.sales_detail, enrich.SALES_DETAIL_SQL),
    (enrich.customer_segments, enrich.CUSTOMER_SEGMENTS_SQL),
    (enrich.order_totals, enrich.ORDER_TOTALS_SQL),
    (warehouse.dim_customer, warehouse.DIM_CUSTOMER_SQL),
    (warehouse.dim_product, warehouse.DIM_PRODUCT_SQL),
    (warehouse.dim_date, warehouse.DIM_DATE_SQL),
    (warehouse.fact_sales, warehouse.FACT_SALES_SQL),
    (warehouse.star_view, warehouse.STAR_VIEW_SQL),
    (warehouse.warehouse_row_counts, warehouse.WAREHOUSE_ROW_COUNTS_SQL),
    (warehouse.stage_counts, warehouse.STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, where):
    source = odd_dir() if where == "odd" else data_dir(where)
    assert_same(job(spark, source), duck(source), sql)
