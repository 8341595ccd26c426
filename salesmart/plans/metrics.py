"""Dashboard measures over the sales fact lines.

Throughout: revenue is the sum of line totals (quantity x unit price), orders
is the number of distinct orders, profit the sum of per-line rounded profits.
Fact lines are the distinct order lines whose order has a date. NULL group
values (guest orders, unknown products) form their own group.

Scale notes. Aggregations combine map-side, so the busiest customer or
product adds one partial row per task, not a hot task. Distinct-order counts
are planned by Spark as a two-level aggregate keyed by (group, order_id), which
spreads a hot group over many tasks. Windows (lag, running sums, ranks) run
only over already aggregated rows: months, weeks, days or products.
Breakdowns that need only sums aggregate per product first and join the
catalogue afterwards, so the join sees one row per group and product, not
one per line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions.money import money_sum, pct_change, ratio
from salesmart.functions.text import text_key
from salesmart.operators.global_order import in_global_order
from salesmart.plans.enrich import customer_spend, fact_lines, product_categories, segmented_fact_lines, with_category
from salesmart.plans.shared_sql import FACT_LINES, PRODUCT_CATEGORY, SPEND, text_key_sql
from salesmart.sources.schemas import MONEY
from salesmart.sources.shop import ShopTables, read_shop


def _sum_money(c: str) -> F.Column:
    return F.sum(c).cast(MONEY)


def _orders() -> F.Column:
    return F.count_distinct("order_id").cast("long").alias("orders")


def _beside_previous(lines: DataFrame, *groups: str) -> DataFrame:
    """Add ``previous``: the ``groups`` of the line before, with each order's lines sorted by them; NULL on its first line.

    An order counts where its groups change, so distinct orders are counted from sorted lines, without
    a table of all orders and groups in the memory of each task.
    """
    order = Window.partitionBy("order_id").orderBy(*groups)
    return lines.withColumn("previous", F.lag(F.struct(*groups)).over(order))


# --------------------------------------------------------------------------- builders


def build_monthly_category_segment(t: ShopTables) -> DataFrame:
    groups = ["month", "category", "customer_segment"]
    lines = with_category(segmented_fact_lines(t.headers, t.items), t.products)
    return _beside_previous(lines.select("order_id", *groups, "line_total", "profit"), *groups).groupBy(*groups).agg(
        money_sum("line_total").alias("revenue"),
        _sum_money("profit").alias("profit"),
        F.count_if(~F.col("previous").eqNullSafe(F.struct(*groups))).alias("orders"),
    )


def build_kpis(t: ShopTables) -> DataFrame:
    lines = fact_lines(t.headers, t.items)
    return (
        lines.agg(
            money_sum("line_total").alias("revenue"),
            _orders(),
            money_sum("profit").alias("profit"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        )
        .withColumn("avg_order_value", ratio(F.col("revenue"), F.col("orders")))
        .select("revenue", "orders", "avg_order_value", "profit", "units")
    )


def _trend(agg: DataFrame, period: str) -> DataFrame:
    # One row per period with sales: a window over the aggregated periods only.
    w = Window.orderBy(period)
    return agg.withColumn("prev_revenue", F.lag("revenue").over(w)).withColumn(
        "change_pct", pct_change(F.col("revenue"), F.col("prev_revenue"))
    )


def build_revenue_trend_monthly(t: ShopTables) -> DataFrame:
    agg = fact_lines(t.headers, t.items).groupBy("month").agg(money_sum("line_total").alias("revenue"), _orders())
    return _trend(agg, "month").select("month", "revenue", "orders", "prev_revenue", "change_pct")


def build_revenue_trend_weekly(t: ShopTables) -> DataFrame:
    lines = fact_lines(t.headers, t.items).withColumn("week_start", cal.week_start("order_date"))
    agg = lines.groupBy("week_start").agg(_sum_money("line_total").alias("revenue"), _orders())
    return _trend(agg, "week_start").select("week_start", "revenue", "orders", "prev_revenue", "change_pct")


def build_segment_summary(t: ShopTables) -> DataFrame:
    agg = segmented_fact_lines(t.headers, t.items).groupBy("customer_segment").agg(
        F.count_distinct("customer_id").cast("long").alias("buyers"),
        _orders(),
        _sum_money("line_total").alias("revenue"),
    )
    total = Window.partitionBy()  # over the (at most four) segment rows
    return agg.withColumn("revenue_share", ratio(F.col("revenue"), F.sum("revenue").over(total)))


def build_lifetime_value_top(t: ShopTables, k: int = 100) -> DataFrame:
    lines = fact_lines(t.headers, t.items).where(F.col("customer_id").isNotNull())
    per_buyer = lines.groupBy("customer_id").agg(
        _orders(),
        money_sum("line_total").alias("revenue"),
        F.min("order_date").alias("first_purchase"),
        F.max("order_date").alias("last_purchase"),
    )
    spend = (
        t.headers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(money_sum("total_amount").alias("total_spent"))
    )
    ranked = per_buyer.join(spend, "customer_id")
    # The top k is the feature: a global sort with limit plans as a per-task
    # top-k followed by a merge of k rows per task.
    top = ranked.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "customer_id", "total_spent", "orders", "revenue", "first_purchase", "last_purchase"
    )


def build_product_performance(t: ShopTables) -> DataFrame:
    lines = fact_lines(t.headers, t.items)
    per_product = lines.groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        money_sum("line_total").alias("revenue"),
        money_sum("profit").alias("profit"),
    )
    catalogue = t.products.select("product_id", "product_name", text_key("category").alias("category"))
    joined = per_product.join(catalogue, "product_id").checkpoint()
    # A product's rank in its category is its global rank less that of the category's first product.
    ranked = in_global_order(joined, ["category", F.negative("revenue")], rank="_rank").checkpoint()
    starts = ranked.groupBy(F.col("category").alias("_category")).agg(F.min("_rank").alias("_start"))
    return ranked.join(starts, F.col("category").eqNullSafe(F.col("_category"))).select(
        "product_id", "product_name", "category", "units", "revenue", "profit",
        (F.col("_rank") - F.col("_start") + 1).cast("int").alias("category_rank"),
    )


def _volume(lines: DataFrame, *keys) -> DataFrame:
    return lines.groupBy(*keys).agg(
        _orders(),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
    )


def build_order_volume_by_weekday(t: ShopTables) -> DataFrame:
    lines = fact_lines(t.headers, t.items).withColumns(
        {"iso_weekday": cal.iso_weekday("order_date"), "day_name": cal.day_name("order_date")}
    )
    return _volume(lines, "iso_weekday", "day_name").select("iso_weekday", "day_name", "orders", "lines", "units")


def build_order_volume_by_month(t: ShopTables) -> DataFrame:
    return _volume(fact_lines(t.headers, t.items), "month").select("month", "orders", "lines", "units")


def _per_product_then_category(lines: DataFrame, products: DataFrame, keys: list[str], sums: dict[str, str]) -> DataFrame:
    """Sum ``sums`` per (keys, product), attach the category key, and sum again per (keys, category)."""
    partial = lines.groupBy(*keys, "product_id").agg(*[F.sum(src).alias(dst) for dst, src in sums.items()])
    with_cat = partial.join(product_categories(products), "product_id", "left")
    return with_cat.groupBy(*keys, "category").agg(*[F.sum(dst).cast(MONEY).alias(dst) for dst in sums])


def build_profit_by_category_month(t: ShopTables) -> DataFrame:
    lines = fact_lines(t.headers, t.items)
    agg = _per_product_then_category(lines, t.products, ["month"], {"revenue": "line_total", "profit": "profit"})
    return agg.select("month", "category", "revenue", "profit", ratio(F.col("profit"), F.col("revenue")).alias("margin"))


FILTER_FROM = date(2024, 3, 1)
FILTER_TO = date(2024, 8, 31)
FILTER_SEGMENTS = ("Gold", "Premium")
FILTER_CATEGORIES = ("garden", "toys")


def build_filtered_kpis(
    t: ShopTables,
    date_from: date = FILTER_FROM,
    date_to: date = FILTER_TO,
    segments=FILTER_SEGMENTS,
    categories=FILTER_CATEGORIES,
) -> DataFrame:
    """Headline figures over the lines that pass the dashboard filters (inclusive dates)."""
    # Segments come from all of a customer's headers; only then are headers cut to the range.
    in_segments = customer_spend(t.headers).where(F.col("customer_segment").isin(*segments)).select("customer_id")
    headers = t.headers.where(F.col("order_date").between(F.lit(date_from), F.lit(date_to))).join(
        in_segments, "customer_id", "left_semi"
    )
    lines = fact_lines(headers, t.items)
    wanted = [c.strip().lower() for c in categories]
    cats = t.products.select("product_id", text_key("category").alias("category")).where(
        F.col("category").isin(*wanted)
    )
    kept = lines.join(cats, "product_id", "left_semi")
    return (
        kept.agg(
            money_sum("line_total").alias("revenue"),
            _orders(),
            money_sum("profit").alias("profit"),
        )
        .withColumn("avg_order_value", ratio(F.col("revenue"), F.col("orders")))
        .select("revenue", "orders", "avg_order_value", "profit")
    )


def build_revenue_by_city(t: ShopTables) -> DataFrame:
    city = t.customers.select("customer_id", text_key("city").alias("city"))
    headers = t.headers.where(F.col("order_date").isNotNull()).join(city, "customer_id", "left")
    lines = fact_lines(headers, t.items, header_cols=["order_id", "customer_id", "order_date", "city"])
    return lines.groupBy("city").agg(
        F.count_distinct("customer_id").cast("long").alias("buyers"),
        _orders(),
        money_sum("line_total").alias("revenue"),
    )


def build_category_mix_by_segment(t: ShopTables) -> DataFrame:
    lines = segmented_fact_lines(t.headers, t.items)
    agg = _per_product_then_category(lines, t.products, ["customer_segment"], {"revenue": "line_total"})
    agg = agg.withColumn("revenue", F.coalesce("revenue", F.lit(0).cast(MONEY)))
    seg = Window.partitionBy("customer_segment")
    return agg.select(
        "customer_segment", "category", "revenue", ratio(F.col("revenue"), F.sum("revenue").over(seg)).alias("share")
    )


def build_category_share_trend(t: ShopTables) -> DataFrame:
    lines = fact_lines(t.headers, t.items)
    agg = _per_product_then_category(lines, t.products, ["month"], {"revenue": "line_total"})
    agg = agg.withColumn("revenue", F.coalesce("revenue", F.lit(0).cast(MONEY)))
    per_month = Window.partitionBy("month")
    return agg.select("month", "category", "revenue", ratio(F.col("revenue"), F.sum("revenue").over(per_month)).alias("share"))


QUARTER_YEAR = 2025


def build_category_quarter_pivot(t: ShopTables, year: int = QUARTER_YEAR) -> DataFrame:
    # A range, unlike year(order_date), reaches the Parquet scan.
    headers = t.headers.where(F.col("order_date").between(date(year, 1, 1), date(year, 12, 31)))
    lines = fact_lines(headers, t.items).withColumn("quarter", F.quarter("order_date"))
    agg = _per_product_then_category(lines, t.products, ["quarter"], {"revenue": "line_total"})
    pivot = agg.groupBy("category").pivot("quarter", [1, 2, 3, 4]).agg(F.first("revenue"))
    return pivot.select(
        "category",
        *[F.coalesce(F.col(str(q)), F.lit(0).cast(MONEY)).cast(MONEY).alias(f"q{q}_revenue") for q in (1, 2, 3, 4)],
    )


def build_category_segment_rollup(t: ShopTables) -> DataFrame:
    groups = ["category", "customer_segment"]
    lines = with_category(segmented_fact_lines(t.headers, t.items), t.products)
    first = F.col("previous").isNull()
    pairs = _beside_previous(lines.select("order_id", *groups, "line_total"), *groups).groupBy(*groups).agg(
        money_sum("line_total").alias("revenue"),
        F.count_if(~F.col("previous").eqNullSafe(F.struct(*groups))).alias("in_pair"),
        F.count_if(first | ~F.col("previous.category").eqNullSafe(F.col("category"))).alias("in_category"),
        F.count_if(first).alias("in_all"),
    )
    rolled = pairs.rollup(*groups).agg(
        F.grouping_id().alias("gid"),
        money_sum("revenue").alias("revenue"),
        *[F.sum(c).alias(c) for c in ("in_pair", "in_category", "in_all")],
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    orders = F.when(F.col("gid") == 0, F.col("in_pair")).when(F.col("gid") == 1, F.col("in_category")).otherwise(F.col("in_all"))
    return rolled.select(level.alias("level"), *groups, "revenue", orders.alias("orders"))


def build_basket_value_by_segment_month(t: ShopTables) -> DataFrame:
    agg = segmented_fact_lines(t.headers, t.items).groupBy("month", "customer_segment").agg(
        _orders(),
        money_sum("line_total").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.select(
        "month", "customer_segment", "orders", "revenue",
        ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        ratio(F.col("lines"), F.col("orders")).alias("avg_lines"),
    )


def build_weekend_vs_weekday(t: ShopTables) -> DataFrame:
    lines = fact_lines(t.headers, t.items).withColumn("is_weekend", cal.is_weekend("order_date"))
    agg = lines.groupBy("is_weekend").agg(_orders(), money_sum("line_total").alias("revenue"))
    return agg.withColumn("avg_order_value", ratio(F.col("revenue"), F.col("orders")))


def _daily(t: ShopTables) -> DataFrame:
    return fact_lines(t.headers, t.items).groupBy("order_date").agg(money_sum("line_total").alias("revenue"))


def build_running_revenue_ytd(t: ShopTables) -> DataFrame:
    daily = _daily(t)
    # One window partition per calendar year, over at most 366 daily rows.
    ytd = Window.partitionBy(F.year("order_date")).orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("order_date", "revenue", F.sum("revenue").over(ytd).cast(MONEY).alias("ytd_revenue"))


def build_revenue_moving_average_7d(t: ShopTables) -> DataFrame:
    daily = _daily(t).withColumnRenamed("order_date", "day")
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(daily, "day", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0).cast(MONEY)))
    # Calendar days form a contiguous sequence, so "this day and the six before it,
    # inside the span" is the 7-row frame; earlier rows do not exist at the start.
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.select("day", "revenue", F.avg(F.col("revenue").cast("double")).over(w).alias("avg_7d"))


def build_revenue_yoy_month(t: ShopTables) -> DataFrame:
    monthly = fact_lines(t.headers, t.items).groupBy("month").agg(_sum_money("line_total").alias("revenue"))
    prev = monthly.select(F.add_months("month", 12).alias("month"), F.col("revenue").alias("prev_year_revenue"))
    return monthly.join(prev, "month", "left").select(
        "month", "revenue", "prev_year_revenue",
        pct_change(F.col("revenue"), F.col("prev_year_revenue")).alias("yoy_pct"),
    )


def build_order_size_distribution(t: ShopTables) -> DataFrame:
    per_order = fact_lines(t.headers, t.items).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.sum("line_total").alias("revenue"),
    )
    return per_order.groupBy("line_count").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue")
    )


def build_status_by_month(t: ShopTables) -> DataFrame:
    heads = t.headers.where(F.col("order_date").isNotNull()).select(
        cal.month_start("order_date").alias("month"), text_key("status").alias("status"), "total_amount"
    )
    return heads.groupBy("month", "status").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), money_sum("total_amount").alias("header_total")
    )


def build_top_products_per_month(t: ShopTables, k: int = 10) -> DataFrame:
    lines = fact_lines(t.headers, t.items).where(F.col("product_id").isNotNull())
    agg = lines.groupBy("month", "product_id").agg(
        money_sum("line_total").alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "product_id", "revenue", "units")


# --------------------------------------------------------------------------- jobs


def monthly_category_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, profit and orders by product category and customer segment."""
    return build_monthly_category_segment(read_shop(spark, source_dir))


def kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures: revenue, orders, average order value, profit and units."""
    return build_kpis(read_shop(spark, source_dir))


def revenue_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and orders with the change from the previous month with sales."""
    return build_revenue_trend_monthly(read_shop(spark, source_dir))


def revenue_trend_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly revenue and orders by ISO week (keyed by Monday) with the change from the previous week."""
    return build_revenue_trend_weekly(read_shop(spark, source_dir))


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers, orders, revenue and revenue share per spend segment."""
    return build_segment_summary(read_shop(spark, source_dir))


def lifetime_value_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 buyers with the highest lifetime spend, with orders, revenue and purchase dates."""
    return build_lifetime_value_top(read_shop(spark, source_dir))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue, profit and in-category revenue rank per sold catalogue product."""
    return build_product_performance(read_shop(spark, source_dir))


def order_volume_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines and units per ISO weekday."""
    return build_order_volume_by_weekday(read_shop(spark, source_dir))


def order_volume_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines and units per calendar month."""
    return build_order_volume_by_month(read_shop(spark, source_dir))


def profit_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit and margin by category and month."""
    return build_profit_by_category_month(read_shop(spark, source_dir))


def filtered_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures for 2024-03-01..2024-08-31, Gold and Premium buyers, garden and toys."""
    return build_filtered_kpis(read_shop(spark, source_dir))


def revenue_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers, orders and revenue per customer city (case and outer space ignored)."""
    return build_revenue_by_city(read_shop(spark, source_dir))


def category_mix_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each spend segment divides its revenue among categories."""
    return build_category_mix_by_segment(read_shop(spark, source_dir))


def category_share_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of monthly revenue."""
    return build_category_share_trend(read_shop(spark, source_dir))


def category_quarter_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per category with its revenue in each quarter of 2025."""
    return build_category_quarter_pivot(read_shop(spark, source_dir))


def category_segment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders by category and segment with category subtotals and a grand total."""
    return build_category_segment_rollup(read_shop(spark, source_dir))


def basket_value_by_segment_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average order value and lines per order by month and spend segment."""
    return build_basket_value_by_segment_month(read_shop(spark, source_dir))


def weekend_vs_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and average order value on weekends against weekdays."""
    return build_weekend_vs_weekday(read_shop(spark, source_dir))


def running_revenue_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue with the running total of its calendar year."""
    return build_running_revenue_ytd(read_shop(spark, source_dir))


def revenue_moving_average_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue on every day of the sales span with a trailing seven-day average."""
    return build_revenue_moving_average_7d(read_shop(spark, source_dir))


def revenue_yoy_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue beside the same month a year earlier, with the change."""
    return build_revenue_yoy_month(read_shop(spark, source_dir))


def order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue by number of lines per order."""
    return build_order_size_distribution(read_shop(spark, source_dir))


def status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and stated order value per month and normalised status."""
    return build_status_by_month(read_shop(spark, source_dir))


def top_products_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the most revenue in each month."""
    return build_top_products_per_month(read_shop(spark, source_dir))


# --------------------------------------------------------------------------- the same results in SQL

_SEG_FACT = f"WITH {SPEND.strip()},{PRODUCT_CATEGORY},{FACT_LINES}"
_LINES = f"""
lines AS (
  SELECT f.*, s.customer_segment, pc.category
  FROM fact f LEFT JOIN spend s ON s.customer_id = f.customer_id
  LEFT JOIN pcat pc ON pc.product_id = f.product_id
)"""

MONTHLY_CATEGORY_SEGMENT_SQL = _SEG_FACT + "," + _LINES + """
SELECT month, category, customer_segment,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(18,2)) AS profit,
       count(DISTINCT order_id) AS orders
FROM lines GROUP BY ALL
"""

KPIS_SQL = f"WITH {FACT_LINES}" + """
SELECT CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT order_id) AS orders,
       CAST(sum(line_total) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
       CAST(coalesce(sum(profit), 0) AS DECIMAL(18,2)) AS profit,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM fact
"""

REVENUE_TREND_MONTHLY_SQL = f"WITH {FACT_LINES}" + """,
m AS (SELECT month, CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue,
             count(DISTINCT order_id) AS orders FROM fact GROUP BY month)
SELECT month, revenue, orders, lag(revenue) OVER (ORDER BY month) AS prev_revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DOUBLE)
         / nullif(CAST(lag(revenue) OVER (ORDER BY month) AS DOUBLE), 0) * 100 AS change_pct
FROM m
"""

REVENUE_TREND_WEEKLY_SQL = f"WITH {FACT_LINES}" + """,
w AS (SELECT CAST(order_date - (isodow(order_date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
             CAST(sum(line_total) AS DECIMAL(18,2)) AS revenue,
             count(DISTINCT order_id) AS orders FROM fact GROUP BY 1)
SELECT week_start, revenue, orders, lag(revenue) OVER (ORDER BY week_start) AS prev_revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY week_start) AS DOUBLE)
         / nullif(CAST(lag(revenue) OVER (ORDER BY week_start) AS DOUBLE), 0) * 100 AS change_pct
FROM w
"""

SEGMENT_SUMMARY_SQL = _SEG_FACT + "," + _LINES + """,
g AS (SELECT customer_segment, count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS orders,
             CAST(sum(line_total) AS DECIMAL(18,2)) AS revenue FROM lines GROUP BY customer_segment)
SELECT customer_segment, buyers, orders, revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS revenue_share
FROM g
"""

LIFETIME_VALUE_TOP_SQL = f"WITH {SPEND.strip()},{FACT_LINES}" + """,
b AS (SELECT customer_id, count(DISTINCT order_id) AS orders,
             CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue,
             min(order_date) AS first_purchase, max(order_date) AS last_purchase
      FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY s.spend DESC, b.customer_id) AS INTEGER) AS rank,
             b.customer_id, s.spend AS total_spent, b.orders, b.revenue, b.first_purchase, b.last_purchase
      FROM b JOIN spend s ON s.customer_id = b.customer_id)
SELECT * FROM r WHERE rank <= 100
"""

PRODUCT_PERFORMANCE_SQL = f"WITH {FACT_LINES}" + f""",
p AS (SELECT f.product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
             CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue,
             CAST(coalesce(sum(profit), 0) AS DECIMAL(18,2)) AS profit
      FROM fact f GROUP BY f.product_id),
j AS (SELECT p.product_id, pr.product_name, {text_key_sql('pr.category')} AS category,
             p.units, p.revenue, p.profit
      FROM p JOIN products pr ON pr.product_id = p.product_id)
SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS category_rank FROM j
"""

_VOLUME = """count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units"""

ORDER_VOLUME_BY_WEEKDAY_SQL = f"WITH {FACT_LINES}" + f"""
SELECT CAST(isodow(order_date) AS INTEGER) AS iso_weekday, dayname(order_date) AS day_name, {_VOLUME}
FROM fact GROUP BY 1, 2
"""

ORDER_VOLUME_BY_MONTH_SQL = f"WITH {FACT_LINES}" + f"""
SELECT month, {_VOLUME} FROM fact GROUP BY month
"""

PROFIT_BY_CATEGORY_MONTH_SQL = f"WITH {PRODUCT_CATEGORY.strip()},{FACT_LINES}" + """
SELECT f.month, pc.category, CAST(sum(f.line_total) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(f.profit) AS DECIMAL(18,2)) AS profit,
       CAST(sum(f.profit) AS DOUBLE) / nullif(CAST(sum(f.line_total) AS DOUBLE), 0) AS margin
FROM fact f LEFT JOIN pcat pc ON pc.product_id = f.product_id GROUP BY 1, 2
"""

FILTERED_KPIS_SQL = _SEG_FACT + "," + _LINES + """,
k AS (SELECT * FROM lines WHERE order_date BETWEEN DATE '2024-03-01' AND DATE '2024-08-31'
        AND customer_segment IN ('Gold', 'Premium') AND category IN ('garden', 'toys'))
SELECT CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT order_id) AS orders,
       CAST(sum(line_total) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
       CAST(coalesce(sum(profit), 0) AS DECIMAL(18,2)) AS profit
FROM k
"""

REVENUE_BY_CITY_SQL = f"WITH {FACT_LINES}" + f"""
SELECT {text_key_sql('c.city')} AS city,
       count(DISTINCT f.customer_id) AS buyers, count(DISTINCT f.order_id) AS orders,
       CAST(coalesce(sum(f.line_total), 0) AS DECIMAL(18,2)) AS revenue
FROM fact f LEFT JOIN customers c ON c.customer_id = f.customer_id GROUP BY 1
"""

CATEGORY_MIX_BY_SEGMENT_SQL = _SEG_FACT + "," + _LINES + """,
g AS (SELECT customer_segment, category, CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue
      FROM lines GROUP BY 1, 2)
SELECT customer_segment, category, revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY customer_segment) AS DOUBLE), 0) AS share
FROM g
"""

CATEGORY_SHARE_TREND_SQL = f"WITH {PRODUCT_CATEGORY.strip()},{FACT_LINES}" + """,
g AS (SELECT f.month, pc.category, CAST(coalesce(sum(f.line_total), 0) AS DECIMAL(18,2)) AS revenue
      FROM fact f LEFT JOIN pcat pc ON pc.product_id = f.product_id GROUP BY 1, 2)
SELECT month, category, revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE), 0) AS share
FROM g
"""

CATEGORY_QUARTER_PIVOT_SQL = f"WITH {PRODUCT_CATEGORY.strip()},{FACT_LINES}" + """
SELECT pc.category,
       CAST(coalesce(sum(f.line_total) FILTER (WHERE quarter(f.order_date) = 1), 0) AS DECIMAL(18,2)) AS q1_revenue,
       CAST(coalesce(sum(f.line_total) FILTER (WHERE quarter(f.order_date) = 2), 0) AS DECIMAL(18,2)) AS q2_revenue,
       CAST(coalesce(sum(f.line_total) FILTER (WHERE quarter(f.order_date) = 3), 0) AS DECIMAL(18,2)) AS q3_revenue,
       CAST(coalesce(sum(f.line_total) FILTER (WHERE quarter(f.order_date) = 4), 0) AS DECIMAL(18,2)) AS q4_revenue
FROM fact f LEFT JOIN pcat pc ON pc.product_id = f.product_id
WHERE year(f.order_date) = 2025 GROUP BY 1
"""

CATEGORY_SEGMENT_ROLLUP_SQL = _SEG_FACT + "," + _LINES + """
SELECT CAST(0 AS INTEGER) AS level, category, customer_segment,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue, count(DISTINCT order_id) AS orders
FROM lines GROUP BY 2, 3
UNION ALL
SELECT 1, category, NULL, CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)), count(DISTINCT order_id)
FROM lines GROUP BY 2
UNION ALL
SELECT 2, NULL, NULL, CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)), count(DISTINCT order_id) FROM lines
"""

BASKET_VALUE_BY_SEGMENT_MONTH_SQL = _SEG_FACT + "," + _LINES + """
SELECT month, customer_segment, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(line_total), 0) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value,
       CAST(count(*) AS DOUBLE) / count(DISTINCT order_id) AS avg_lines
FROM lines GROUP BY 1, 2
"""

WEEKEND_VS_WEEKDAY_SQL = f"WITH {FACT_LINES}" + """
SELECT isodow(order_date) >= 6 AS is_weekend, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(line_total), 0) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM fact GROUP BY 1
"""

_DAILY = f"WITH {FACT_LINES}" + """,
d AS (SELECT order_date, CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue FROM fact GROUP BY 1)"""

RUNNING_REVENUE_YTD_SQL = _DAILY + """
SELECT order_date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date) AS DECIMAL(18,2)) AS ytd_revenue
FROM d
"""

REVENUE_MOVING_AVERAGE_7D_SQL = _DAILY + """,
span AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
filled AS (SELECT s.day, CAST(coalesce(d.revenue, 0) AS DECIMAL(18,2)) AS revenue
           FROM span s LEFT JOIN d ON d.order_date = s.day)
SELECT day, revenue, avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
"""

REVENUE_YOY_MONTH_SQL = f"WITH {FACT_LINES}" + """,
m AS (SELECT month, CAST(sum(line_total) AS DECIMAL(18,2)) AS revenue FROM fact GROUP BY month)
SELECT a.month, a.revenue, b.revenue AS prev_year_revenue,
       CAST(a.revenue - b.revenue AS DOUBLE) / nullif(CAST(b.revenue AS DOUBLE), 0) * 100 AS yoy_pct
FROM m a LEFT JOIN m b ON b.month = a.month - INTERVAL 12 MONTH
"""

ORDER_SIZE_DISTRIBUTION_SQL = f"WITH {FACT_LINES}" + """,
o AS (SELECT order_id, count(*) AS line_count, sum(line_total) AS revenue FROM fact GROUP BY order_id)
SELECT line_count, count(*) AS orders, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue FROM o GROUP BY 1
"""

STATUS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       {text_key_sql('status')} AS status,
       count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS header_total
FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_MONTH_SQL = f"WITH {FACT_LINES}" + """,
g AS (SELECT month, product_id, CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
      FROM fact WHERE product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
             product_id, revenue, units FROM g)
SELECT * FROM r WHERE rank <= 10
"""
