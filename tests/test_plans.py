"""Physical plans: no cartesian or nested-loop joins, no Python in the hot path,
filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from shop_compare import data_dir
from salesmart.plans import customers, enrich, metrics, products, quality, warehouse

JOBS = [
    enrich.sales_detail, enrich.customer_segments, enrich.order_totals,
    warehouse.dim_customer, warehouse.dim_date, warehouse.fact_sales, warehouse.star_view,
    metrics.monthly_category_segment, metrics.kpis, metrics.revenue_trend_monthly, metrics.segment_summary,
    metrics.lifetime_value_top, metrics.product_performance, metrics.filtered_kpis, metrics.category_quarter_pivot,
    metrics.category_segment_rollup, metrics.revenue_moving_average_7d, metrics.top_products_per_month,
    customers.cohort_retention, customers.rfm_scores, customers.customer_360, customers.segment_migration_yearly,
    customers.customer_pareto_share, customers.first_purchase_category,
    products.product_abc_class, products.product_pair_affinity, products.repeat_product_purchases,
    quality.primary_key_violations, quality.foreign_key_orphans, quality.late_arrivals, quality.null_field_counts,
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_nested_loop_or_python(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_date_filter_reaches_the_header_scan(spark):
    plan = plan_of(metrics.filtered_kpis(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(order_date,2024-03-01)" in plan
    assert "LessThanOrEqual(order_date,2024-08-31)" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(metrics.kpis(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("created_at" not in s and "status" not in s for s in schemas)


def test_top_k_per_month_is_limited_before_the_shuffle(spark):
    plan = plan_of(metrics.top_products_per_month(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [metrics.category_segment_rollup, metrics.monthly_category_segment])
def test_orders_are_counted_without_a_table_of_orders_and_groups(spark, job):
    """Such a table takes more memory in each task than the lines themselves."""
    keys = [line for line in plan_of(job(spark, data_dir("sf0.001"))).splitlines() if line.startswith("Keys [")]
    assert keys and not any("order_id#" in k and "customer_segment#" in k for k in keys)
