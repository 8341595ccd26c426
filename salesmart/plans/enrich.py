"""Sales lines and customer spend: the building blocks of every other plan.

* ``matched_lines``  - each distinct order line joined to its order header
* ``fact_lines``     - matched lines with an order date, line total and profit
* ``customer_spend`` - spend per customer from order headers, with a segment
* ``sales_detail``   - matched lines enriched with product and customer data
* ``order_totals``   - each header's stated total beside the sum of its lines

Order lines can arrive twice as exact copies with one ``item_id``. The copies
are removed *before* the join with the headers, by an aggregate that combines
map-side, so even a pile of copies of one line shrinks before it is shuffled.
The join by ``order_id`` then runs as its own stage, where adaptive execution
can split an order that holds an outsized share of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_start
from salesmart.functions.money import line_profit, line_total, money_sum
from salesmart.functions.segments import GOLD_ABOVE, PREMIUM_ABOVE, spend_segment
from salesmart.functions.text import text_key
from salesmart.plans.shared_sql import MATCHED_LINES, SPEND
from salesmart.sources.shop import ShopTables, read_shop

ITEM_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "unit_price"]
HEADER_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status"]


def matched_lines(
    headers: DataFrame,
    items: DataFrame,
    item_cols: list[str] | None = None,
    header_cols: list[str] | None = None,
    items_once: bool = False,
) -> DataFrame:
    """Distinct order lines (exact repeats once) whose order_id matches a header.

    With ``items_once`` the lines are known to be distinct and are not shuffled to find repeats.
    """
    item_cols = item_cols or ITEM_COLUMNS
    header_cols = header_cols or HEADER_COLUMNS
    lines = items.where(F.col("order_id").isNotNull()).select(*dict.fromkeys(["order_id", *item_cols]))
    if not items_once:
        lines = lines.distinct()
    heads = headers.select(*dict.fromkeys(["order_id", *header_cols]))
    return lines.join(heads, "order_id")


def fact_lines(
    headers: DataFrame,
    items: DataFrame,
    item_cols: list[str] | None = None,
    header_cols: list[str] | None = None,
    items_once: bool = False,
) -> DataFrame:
    """Matched lines whose header has an order date, with line_total, profit and month."""
    dated = headers.where(F.col("order_date").isNotNull())
    lines = matched_lines(dated, items, item_cols, header_cols or ["order_id", "customer_id", "order_date"], items_once)
    if {"quantity", "unit_price"} <= set(lines.columns):
        lines = lines.withColumn("line_total", line_total()).withColumn("profit", line_profit())
    if "order_date" in lines.columns:
        lines = lines.withColumn("month", month_start("order_date"))
    return lines


def customer_spend(
    headers: DataFrame,
    premium_above=PREMIUM_ABOVE,
    gold_above=GOLD_ABOVE,
    spend_name: str = "total_amount",
) -> DataFrame:
    """One row per non-NULL customer_id of the headers: spend over all headers and segment.

    Any status counts; NULL totals are ignored and an all-NULL spend is 0.00.
    The aggregate combines map-side, so a customer with many orders does not
    overload one task.
    """
    return (
        headers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(money_sum("total_amount").alias(spend_name))
        .withColumn("customer_segment", spend_segment(spend_name, premium_above, gold_above))
    )


def headers_with_segment(headers: DataFrame, **thresholds) -> DataFrame:
    """Headers with their customer's segment (NULL for guest orders).

    The segment is joined to the headers, which are fewer than the lines, so
    the lines are shuffled only once, by order_id, when they meet the headers.
    """
    segments = customer_spend(headers, **thresholds).select("customer_id", "customer_segment")
    return headers.join(segments, "customer_id", "left")


def segmented_fact_lines(headers: DataFrame, items: DataFrame, **thresholds) -> DataFrame:
    """Fact lines carrying the header customer's segment."""
    return fact_lines(
        headers_with_segment(headers, **thresholds),
        items,
        header_cols=["order_id", "customer_id", "order_date", "customer_segment"],
    )


def product_categories(products: DataFrame) -> DataFrame:
    """product_id with its category key (trimmed, lower-cased)."""
    return products.select("product_id", text_key("category").alias("category"))


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the category key of each line's product; NULL when unknown."""
    return lines.join(product_categories(products), "product_id", "left")


def build_sales_detail(t: ShopTables) -> DataFrame:
    """Matched lines with product and customer attributes, line total and profit.

    Customer attributes are joined to the headers, which are fewer than the
    lines; the lines then meet the enriched headers once, by order_id.
    """
    customers = t.customers.select("customer_id", "first_name", "last_name", "city", "registration_date")
    headers = t.headers.join(customers, "customer_id", "left")
    lines = matched_lines(
        headers,
        t.items,
        header_cols=[*HEADER_COLUMNS, "first_name", "last_name", "city", "registration_date"],
    )
    products = t.products.select("product_id", "product_name", "category", "price")
    return (
        lines.join(products, "product_id", "left")
        .select(
            "order_id", "customer_id", "order_date", "total_amount", "status",
            "item_id", "product_id", "quantity", "unit_price",
            "product_name", "category", "price",
            "first_name", "last_name", "city", "registration_date",
            line_total().alias("line_total"),
        )
        .withColumn("profit", line_profit())
    )


def distinct_lines(items: DataFrame) -> DataFrame:
    """Distinct order lines with an order_id; repeats collapse map-side before any shuffle."""
    return items.where(F.col("order_id").isNotNull()).select(*ITEM_COLUMNS).distinct()


def build_order_totals(t: ShopTables) -> DataFrame:
    """Every header beside the count and sum of its distinct lines."""
    lines = (
        distinct_lines(t.items)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum(line_total()).cast("decimal(18,2)").alias("lines_total"),
        )
    )
    return (
        t.headers.select("order_id", F.col("total_amount").alias("header_total"))
        .join(lines, "order_id", "left")
        .select(
            "order_id",
            "header_total",
            F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
            "lines_total",
        )
    )


def sales_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched sales lines: line, header, product and customer attributes, line total, profit."""
    return build_sales_detail(read_shop(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per ordering customer from order headers, with its spend segment."""
    headers = read_shop(spark, source_dir).headers
    return customer_spend(headers).select("customer_id", "total_amount", "customer_segment")


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's stated total beside the count and sum of its lines, for reconciliation."""
    return build_order_totals(read_shop(spark, source_dir))


SALES_DETAIL_SQL = f"""
WITH {MATCHED_LINES.strip()}
SELECT m.order_id, m.customer_id, m.order_date, m.total_amount, m.status,
       m.item_id, m.product_id, m.quantity, m.unit_price,
       p.product_name, p.category, p.price,
       c.first_name, c.last_name, c.city, c.registration_date,
       CAST(m.quantity * m.unit_price AS DECIMAL(18,2)) AS line_total,
       CAST(round(CAST(m.quantity * m.unit_price AS DECIMAL(18,2)) * 0.3, 2) AS DECIMAL(18,2)) AS profit
FROM matched m
LEFT JOIN products p ON p.product_id = m.product_id
LEFT JOIN customers c ON c.customer_id = m.customer_id
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH {SPEND.strip()}
SELECT customer_id, spend AS total_amount, customer_segment FROM spend
"""

ORDER_TOTALS_SQL = """
WITH lines AS (
  SELECT order_id, count(*) AS line_count,
         CAST(sum(quantity * unit_price) AS DECIMAL(18,2)) AS lines_total
  FROM (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price
        FROM order_items WHERE order_id IS NOT NULL)
  GROUP BY order_id
)
SELECT h.order_id, h.total_amount AS header_total,
       CAST(coalesce(l.line_count, 0) AS BIGINT) AS line_count, l.lines_total
FROM order_headers h LEFT JOIN lines l ON l.order_id = h.order_id
"""
