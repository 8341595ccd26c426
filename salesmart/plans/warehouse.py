"""The four-table sales star: customer, product and date dimensions and the sales fact.

Surrogate keys are dense (1..N) and repeatable: customers by customer_id,
products by product_id, fact rows by (order_id, item_id). Every fact key
resolves: a line keeps a NULL key only when its customer or product is absent.

Joins are placed where they move the least data. The customer key and the
customer's attributes are joined to the order headers (fewer rows than the
lines, and the place where the busiest customer is one row per order), and
the lines meet the headers once, by order_id. Date attributes are computed
from the order date, never joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions.money import line_profit, line_total
from salesmart.functions.text import full_name
from salesmart.operators.global_order import with_dense_key
from salesmart.plans.enrich import customer_spend, fact_lines, matched_lines
from salesmart.plans.shared_sql import FACT_LINES, MATCHED_LINES, SPEND
from salesmart.sources.schemas import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_SALES, conform
from salesmart.sources.shop import ShopTables, read_shop


def build_dim_customer(t: ShopTables, **thresholds) -> DataFrame:
    """One row per ordering customer: dense key, name, city, spend and segment.

    Name and city come from the customers table and are NULL for a customer
    without any sales line or without a customers row.
    """
    spend = customer_spend(t.headers, spend_name="total_spent", **thresholds)
    with_lines = (
        t.headers.where(F.col("customer_id").isNotNull())
        .join(t.items.where(F.col("order_id").isNotNull()).select("order_id"), "order_id", "left_semi")
        .select("customer_id")
        .distinct()
    )
    attrs = t.customers.join(with_lines, "customer_id", "left_semi").select(
        "customer_id", full_name().alias("customer_name"), "city"
    )
    dim = spend.join(attrs, "customer_id", "left")
    keyed = with_dense_key(dim, ["customer_id"], "customer_key")
    return conform(keyed, DIM_CUSTOMER)


def build_dim_product(t: ShopTables) -> DataFrame:
    """Every catalogue product, sold or not, keyed 1..N by product_id."""
    return conform(with_dense_key(t.products, ["product_id"], "product_key"), DIM_PRODUCT)


def date_attributes(d: str = "full_date") -> list:
    """The calendar attribute columns of the date dimension for date column ``d``."""
    return [
        cal.date_key(d).alias("date_key"),
        F.col(d).alias("full_date"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        cal.iso_week(d).cast("int").alias("week"),
        cal.day_name(d).alias("day_name"),
        cal.is_weekend(d).alias("is_weekend"),
    ]


def build_dim_date(t: ShopTables) -> DataFrame:
    """One row per order date that has a sales line; days without sales are absent."""
    days = (
        t.headers.where(F.col("order_date").isNotNull())
        .join(t.items.where(F.col("order_id").isNotNull()).select("order_id"), "order_id", "left_semi")
        .select(F.col("order_date").alias("full_date"))
        .distinct()
    )
    return conform(days.select(*date_attributes("full_date")), DIM_DATE)


def _keyed_headers(t: ShopTables, dim_customer: DataFrame) -> DataFrame:
    customer = dim_customer.select(
        "customer_id", "customer_key", "customer_name", "city", "customer_segment", "total_spent"
    )
    return t.headers.where(F.col("order_date").isNotNull()).join(customer, "customer_id", "left")


def build_star(t: ShopTables, dim_customer: DataFrame | None = None, dim_product: DataFrame | None = None) -> DataFrame:
    """The wide star relation: fact rows with all dimension attributes and keys."""
    dim_customer = dim_customer if dim_customer is not None else build_dim_customer(t)
    dim_product = dim_product if dim_product is not None else build_dim_product(t)
    headers = _keyed_headers(t, dim_customer)
    lines = fact_lines(
        headers,
        t.items,
        header_cols=[
            "order_id", "customer_id", "order_date", "customer_key",
            "customer_name", "city", "customer_segment", "total_spent",
        ],
    )
    product = dim_product.select(
        "product_id", F.col("product_id").alias("dim_product_id"), "product_key",
        "product_name", "category", "price",
    )
    # Only the columns that order the lines are sorted and stored for numbering.
    ids = fact_lines(t.headers, t.items, item_cols=["item_id"], header_cols=["order_id"])
    keys = with_dense_key(ids.select("order_id", "item_id"), ["order_id", "item_id"], "sales_key")
    star = lines.join(keys, ["order_id", "item_id"]).join(product, "product_id", "left")
    return star.select(
        "sales_key", "order_id", "item_id", "quantity", F.col("unit_price").alias("amount"),
        "line_total", "profit", "customer_key", "customer_id", "customer_name", "city",
        "customer_segment", "total_spent", "product_key", F.col("dim_product_id").alias("product_id"),
        "product_name", "category", "price", *date_attributes("order_date"),
    )


def build_fact_sales(t: ShopTables, dim_customer: DataFrame | None = None, dim_product: DataFrame | None = None) -> DataFrame:
    """One row per fact line: keys, order, quantity, unit price, profit and line total.

    The lines are narrow here, so they are numbered themselves instead of being joined to their numbers.
    """
    dim_customer = dim_customer if dim_customer is not None else build_dim_customer(t)
    dim_product = dim_product if dim_product is not None else build_dim_product(t)
    headers = t.headers.join(dim_customer.select("customer_id", "customer_key"), "customer_id", "left")
    lines = fact_lines(headers, t.items, header_cols=["order_id", "order_date", "customer_key"], items_once=t.items_once).select(
        "order_id", "item_id", "product_id", "quantity", "unit_price", "customer_key", cal.date_key("order_date").alias("date_key")
    )
    numbered = with_dense_key(lines, ["order_id", "item_id"], "sales_key").join(
        dim_product.select("product_id", "product_key"), "product_id", "left"
    )
    money = numbered.withColumn("line_total", line_total()).withColumn("profit", line_profit())
    return conform(money.withColumnRenamed("unit_price", "amount"), FACT_SALES)


STAR_COLUMNS = [
    "sales_key", "order_id", "quantity", "amount", "line_total", "profit",
    "customer_id", "customer_name", "city", "customer_segment", "total_spent",
    "product_id", "product_name", "category", "price",
    "full_date", "year", "quarter", "month", "week", "day_name", "is_weekend",
]


def build_star_view(t: ShopTables) -> DataFrame:
    """Fact rows with the attributes of their customer, product and date."""
    star = build_star(t)
    return star.select(*STAR_COLUMNS)


def build_warehouse_row_counts(t: ShopTables) -> DataFrame:
    """Rows of the customer dimension and of the sales fact, in one row."""
    customers = (
        t.headers.where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .select(F.lit(1).alias("is_customer"), F.lit(0).alias("is_sale"))
    )
    sales = fact_lines(t.headers, t.items, item_cols=["item_id"], header_cols=["order_id"]).select(
        F.lit(0).alias("is_customer"), F.lit(1).alias("is_sale")
    )
    return customers.unionByName(sales).agg(
        F.coalesce(F.sum("is_customer"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.sum("is_sale"), F.lit(0)).cast("long").alias("sales_rows"),
    )


def build_stage_counts(t: ShopTables) -> DataFrame:
    """Row counts after each build stage, for auditing a run."""
    parts = [
        t.customers.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("extract_customers").alias("stage"), "row_count"),
        t.products.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("extract_products").alias("stage"), "row_count"),
        t.headers.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("extract_orders").alias("stage"), "row_count"),
        t.items.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("extract_order_items").alias("stage"), "row_count"),
        matched_lines(t.headers, t.items, item_cols=["item_id"], header_cols=["order_id"])
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("sales_detail").alias("stage"), "row_count"),
        t.headers.where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("customer_totals").alias("stage"), "row_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: one row per ordering customer with a dense key, name, city, spend, segment."""
    return build_dim_customer(read_shop(spark, source_dir))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: every catalogue product with a dense key."""
    return build_dim_product(read_shop(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: one row per day with a sales line, with calendar attributes."""
    return build_dim_date(read_shop(spark, source_dir))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: one row per dated order line with date, customer and product keys and money."""
    return build_fact_sales(read_shop(spark, source_dir))


def star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star join every dashboard measure reads: fact rows with all dimension attributes."""
    return build_star_view(read_shop(spark, source_dir))


def warehouse_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of dim_customer and fact_sales: the build's closing summary."""
    return build_warehouse_row_counts(read_shop(spark, source_dir))


def stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts after extract, enrichment and customer totals."""
    return build_stage_counts(read_shop(spark, source_dir))


_CUSTOMER_KEYED = f"""
WITH {SPEND.strip()},
buyers AS (
  SELECT DISTINCT h.customer_id FROM order_headers h
  WHERE h.customer_id IS NOT NULL
    AND h.order_id IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)
),
dimc AS (
  SELECT row_number() OVER (ORDER BY s.customer_id) AS customer_key, s.customer_id,
         CASE WHEN b.customer_id IS NOT NULL THEN c.first_name || ' ' || c.last_name END AS customer_name,
         CASE WHEN b.customer_id IS NOT NULL THEN c.city END AS city,
         s.customer_segment, s.spend AS total_spent
  FROM spend s
  LEFT JOIN customers c ON c.customer_id = s.customer_id
  LEFT JOIN buyers b ON b.customer_id = s.customer_id
)"""

DIM_CUSTOMER_SQL = _CUSTOMER_KEYED + """
SELECT CAST(customer_key AS BIGINT) AS customer_key, customer_id, customer_name, city,
       customer_segment, total_spent FROM dimc
"""

DIM_PRODUCT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key,
       product_id, product_name, category, price
FROM products
"""

DIM_DATE_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(week(d) AS INTEGER) AS week, dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
FROM (SELECT DISTINCT h.order_date AS d FROM order_headers h
      WHERE h.order_date IS NOT NULL
        AND h.order_id IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL))
"""

_STAR = _CUSTOMER_KEYED + "," + FACT_LINES.strip() + """,
dimp AS (SELECT row_number() OVER (ORDER BY product_id) AS product_key, * FROM products),
star AS (
  SELECT row_number() OVER (ORDER BY f.order_id, f.item_id) AS sales_key, f.*,
         dc.customer_key, dc.customer_name, dc.city, dc.customer_segment, dc.total_spent,
         dp.product_key, dp.product_name, dp.category, dp.price
  FROM fact f
  LEFT JOIN dimc dc ON dc.customer_id = f.customer_id
  LEFT JOIN dimp dp ON dp.product_id = f.product_id
)"""

FACT_SALES_SQL = _STAR + """
SELECT CAST(sales_key AS BIGINT) AS sales_key,
       CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS date_key,
       CAST(customer_key AS BIGINT) AS customer_key, CAST(product_key AS BIGINT) AS product_key,
       order_id, quantity, unit_price AS amount, profit, line_total
FROM star
"""

STAR_VIEW_SQL = _STAR + """
SELECT CAST(sales_key AS BIGINT) AS sales_key, order_id, quantity, unit_price AS amount, line_total, profit,
       CASE WHEN customer_key IS NOT NULL THEN customer_id END AS customer_id,
       customer_name, city, customer_segment, total_spent,
       CASE WHEN product_key IS NOT NULL THEN product_id END AS product_id,
       product_name, category, price,
       order_date AS full_date, CAST(year(order_date) AS INTEGER) AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(month(order_date) AS INTEGER) AS month,
       CAST(week(order_date) AS INTEGER) AS week, dayname(order_date) AS day_name,
       isodow(order_date) >= 6 AS is_weekend
FROM star
"""

WAREHOUSE_ROW_COUNTS_SQL = f"""
WITH {FACT_LINES.strip()}
SELECT (SELECT count(DISTINCT customer_id) FROM order_headers) AS customers,
       (SELECT count(*) FROM fact) AS sales_rows
"""

STAGE_COUNTS_SQL = f"""
WITH {MATCHED_LINES.strip()}
SELECT 'extract_customers' AS stage, count(*) AS row_count FROM customers
UNION ALL SELECT 'extract_products', count(*) FROM products
UNION ALL SELECT 'extract_orders', count(*) FROM order_headers
UNION ALL SELECT 'extract_order_items', count(*) FROM order_items
UNION ALL SELECT 'sales_detail', count(*) FROM matched
UNION ALL SELECT 'customer_totals', count(DISTINCT customer_id) FROM order_headers
"""
