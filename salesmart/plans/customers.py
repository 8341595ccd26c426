"""Customer analytics: cohorts, repeat behaviour, RFM, lifetime views and lapsed buyers.

Most of these work on order headers with a customer and an order date (any
status). Per-customer figures are aggregates keyed by customer_id, combined
map-side, then joined back where a header or line needs them; a window
partitioned by customer would put the busiest customer's orders in one task.
Global ranks (RFM scores, the Pareto cut) use the bucketed global-order
operator, never an unpartitioned window over customers.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions.money import money_sum, ratio, zero
from salesmart.functions.segments import spend_segment
from salesmart.functions.text import text_key
from salesmart.operators.components import connected_components, edges_through_keys
from salesmart.operators.global_order import in_global_order
from salesmart.plans.enrich import fact_lines, matched_lines, product_categories
from salesmart.plans.shared_sql import FACT_LINES, PRODUCT_CATEGORY, text_key_sql
from salesmart.sources.schemas import MONEY
from salesmart.sources.shop import ShopTables, read_shop

AS_OF = date(2026, 1, 1)
LAPSE_DAYS = 180


def customer_orders(headers: DataFrame) -> DataFrame:
    """Headers that have both a customer and an order date."""
    return headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def first_order_dates(headers: DataFrame) -> DataFrame:
    """customer_id with the earliest and latest order date, header count and spend."""
    return customer_orders(headers).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_distinct("order_id").cast("long").alias("distinct_orders"),
        money_sum("total_amount").alias("spend"),
    )


def build_cohort_retention(t: ShopTables) -> DataFrame:
    firsts = first_order_dates(t.headers).select(
        "customer_id", cal.month_start("first_order_date").alias("cohort_month")
    )
    active = (
        customer_orders(t.headers)
        .select("customer_id", cal.month_start("order_date").alias("order_month"))
        .distinct()
        .join(firsts, "customer_id")
        .select("customer_id", "cohort_month", cal.months_between_starts("order_month", "cohort_month").alias("months_since"))
    )
    per_cell = active.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).cast("long").alias("active_customers")
    )
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    return per_cell.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def build_repeat_purchase_rate(t: ShopTables) -> DataFrame:
    per_customer = first_order_dates(t.headers).select(
        F.year("first_order_date").cast("int").alias("first_year"), "distinct_orders"
    )
    agg = per_customer.groupBy("first_year").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(F.col("distinct_orders") >= 2).cast("long").alias("repeat_customers"),
    )
    return agg.withColumn("repeat_rate", ratio(F.col("repeat_customers"), F.col("customers")))


def build_new_vs_returning_revenue(t: ShopTables) -> DataFrame:
    firsts = customer_orders(t.headers).groupBy("customer_id").agg(F.min("order_date").alias("first_day"))
    headers = t.headers.join(firsts, "customer_id", "left")
    lines = fact_lines(headers, t.items, header_cols=["order_id", "customer_id", "order_date", "first_day"])
    kind = (
        F.when(F.col("customer_id").isNull(), "guest")
        .when(F.col("order_date") == F.col("first_day"), "new")
        .otherwise("returning")
    )
    def part(k: str):
        return F.coalesce(F.sum(F.when(kind == k, F.col("line_total"))), zero()).cast(MONEY)

    return lines.groupBy("month").agg(
        part("new").alias("new_revenue"),
        part("returning").alias("returning_revenue"),
        part("guest").alias("guest_revenue"),
    )


def build_rfm_scores(t: ShopTables, as_of: date = AS_OF) -> DataFrame:
    base = first_order_dates(t.headers).select(
        "customer_id",
        cal.days_between(F.lit(as_of), "last_order_date").alias("recency_days"),
        F.col("distinct_orders").alias("frequency"),
        F.col("spend").alias("monetary"),
    ).checkpoint()
    n = base.count()
    # Rank 1 + (rows strictly before in ascending order): for recency the order
    # is descending (strictly larger recency counts), so order by its negation.
    scored = in_global_order(base, [F.negative(F.col("recency_days"))], rank="_r")
    scored = in_global_order(scored, ["frequency"], rank="_f")
    scored = in_global_order(scored, ["monetary"], rank="_m")

    def score(c: str):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(c) - 1) / F.lit(max(n, 1)))).cast("int")

    out = scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score"),
    )
    return out.withColumn("rfm", (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int"))


def build_days_to_first_order(t: ShopTables) -> DataFrame:
    firsts = customer_orders(t.headers).groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    regs = t.customers.where(F.col("registration_date").isNotNull()).select("customer_id", "registration_date")
    return regs.join(firsts, "customer_id").select(
        "customer_id", "registration_date", "first_order_date",
        cal.days_between("first_order_date", "registration_date").alias("days_to_first_order"),
    )


def build_inter_purchase_interval(t: ShopTables) -> DataFrame:
    per = first_order_dates(t.headers).where(F.col("orders") >= 2)
    return per.select(
        "customer_id", "orders", "first_order_date", "last_order_date",
        (cal.days_between("last_order_date", "first_order_date").cast("double") / (F.col("orders") - 1)).alias("avg_gap_days"),
    )


def build_segment_migration_yearly(t: ShopTables) -> DataFrame:
    yearly = (
        customer_orders(t.headers)
        .groupBy("customer_id", F.year("order_date").cast("int").alias("year"))
        .agg(money_sum("total_amount").alias("spend"))
        .withColumn("segment", spend_segment("spend"))
    )
    years = yearly.select("year").distinct()
    # Years whose next year also has headers: a handful of rows, broadcast.
    valid = years.join(years.select((F.col("year") - 1).alias("year")), "year").select(F.col("year").alias("from_year"))
    a = yearly.select(F.col("customer_id").alias("a_customer"), F.col("year").alias("a_year"), F.col("segment").alias("from_segment"))
    b = yearly.select(F.col("customer_id").alias("b_customer"), (F.col("year") - 1).alias("b_year"), F.col("segment").alias("to_segment"))
    link = (F.col("a_customer") == F.col("b_customer")) & (F.col("a_year") == F.col("b_year"))
    pairs = a.join(b, link, "full_outer").select(
        F.coalesce("a_year", "b_year").alias("from_year"),
        F.coalesce("from_segment", F.lit("none")).alias("from_segment"),
        F.coalesce("to_segment", F.lit("none")).alias("to_segment"),
    )
    return (
        pairs.join(F.broadcast(valid), "from_year")
        .groupBy("from_year", "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).cast("long").alias("customers"))
    )


PARETO_SHARE = 0.1


def build_customer_pareto_share(t: ShopTables, share: float = PARETO_SHARE) -> DataFrame:
    buyers = (
        fact_lines(t.headers, t.items)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(money_sum("line_total").alias("revenue"))
        .checkpoint()
    )
    n = buyers.count()
    top_n = math.ceil(share * n)
    ranked = in_global_order(buyers, [F.negative(F.col("revenue")), "customer_id"], row_number="_rn")
    agg = ranked.agg(
        F.count(F.lit(1)).cast("long").alias("buyers"),
        F.coalesce(F.sum(F.when(F.col("_rn") <= top_n, F.col("revenue"))), zero()).cast(MONEY).alias("top_revenue"),
        money_sum("revenue").alias("buyer_revenue"),
    )
    return agg.select(
        "buyers", F.lit(top_n).cast("long").alias("top_buyers"), "top_revenue", "buyer_revenue",
        ratio(F.col("top_revenue"), F.col("buyer_revenue")).alias("top_share"),
    )


def build_lapsed_customers(t: ShopTables, as_of: date = AS_OF, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    per = first_order_dates(t.headers).withColumn("days_since", cal.days_between(F.lit(as_of), "last_order_date"))
    return per.where(F.col("days_since") > lapse_days).select(
        "customer_id", "last_order_date", "days_since", "orders", "spend"
    )


def _top_category(lines: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the category with most revenue among lines with a known category; ties alphabetical."""
    per = (
        lines.where(F.col("category").isNotNull())
        .groupBy(key, "category")
        .agg(F.coalesce(F.sum("line_total"), zero()).alias("cat_revenue"))
    )
    return per.groupBy(key).agg(
        F.min_by("category", F.struct(F.negative(F.col("cat_revenue")), F.col("category"))).alias("top_category")
    )


def build_customer_360(t: ShopTables) -> DataFrame:
    per_headers = (
        t.headers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            money_sum("total_amount").alias("spend"),
            F.count(F.lit(1)).cast("long").alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    lines = (
        matched_lines(t.headers.where(F.col("customer_id").isNotNull()), t.items, header_cols=["order_id", "customer_id"])
        .withColumn("line_total", (F.col("quantity") * F.col("unit_price")).cast(MONEY))
        .join(product_categories(t.products), "product_id", "left")
    )
    revenue = lines.groupBy("customer_id").agg(money_sum("line_total").alias("revenue"))
    top = _top_category(lines, "customer_id")
    return (
        t.customers.select("customer_id")
        .join(per_headers, "customer_id", "left")
        .join(revenue, "customer_id", "left")
        .join(top, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("spend", zero()).cast(MONEY).alias("spend"),
            spend_segment(F.coalesce("spend", zero())).alias("customer_segment"),
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
            F.coalesce("revenue", zero()).cast(MONEY).alias("revenue"),
            "first_order_date", "last_order_date", "top_category",
        )
    )


def build_first_purchase_category(t: ShopTables) -> DataFrame:
    lines = fact_lines(t.headers.where(F.col("customer_id").isNotNull()), t.items)
    per_buyer = lines.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "order_id")).getField("order_id").alias("first_order_id"),
        F.count_distinct("order_id").cast("long").alias("orders"),
    )
    first_lines = lines.join(
        per_buyer.select(F.col("first_order_id").alias("order_id")), "order_id", "left_semi"
    ).join(product_categories(t.products), "product_id", "left")
    first_cat = _top_category(first_lines, "order_id").withColumnRenamed("order_id", "first_order_id")
    buyers = per_buyer.join(first_cat, "first_order_id", "left").withColumnRenamed("top_category", "first_category")
    agg = buyers.groupBy("first_category").agg(
        F.count(F.lit(1)).cast("long").alias("buyers"),
        F.count_if(F.col("orders") >= 2).cast("long").alias("repeat_buyers"),
    )
    return agg.withColumn("repeat_rate", ratio(F.col("repeat_buyers"), F.col("buyers")))


def build_shared_email_customers(t: ShopTables) -> DataFrame:
    keyed = t.customers.where(F.col("email").isNotNull()).select(text_key("email").alias("email_key"), "customer_id")
    sizes = keyed.groupBy("email_key").agg(F.count(F.lit(1)).cast("long").alias("group_size")).where(
        F.col("group_size") >= 2
    )
    return keyed.join(sizes, "email_key").select("email_key", "customer_id", "group_size")


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of first-order cohorts."""
    return build_cohort_retention(read_shop(spark, source_dir))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers with more than one order, by year of first order."""
    return build_repeat_purchase_rate(read_shop(spark, source_dir))


def new_vs_returning_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue split into first-day, repeat and guest revenue."""
    return build_new_vs_returning_revenue(read_shop(spark, source_dir))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value with 1-5 scores as of 2026-01-01."""
    return build_rfm_scores(read_shop(spark, source_dir))


def days_to_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from registration to first order per customer."""
    return build_days_to_first_order(read_shop(spark, source_dir))


def inter_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average days between orders of repeat customers."""
    return build_inter_purchase_interval(read_shop(spark, source_dir))


def segment_migration_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers moving between yearly spend segments from one year to the next."""
    return build_segment_migration_yearly(read_shop(spark, source_dir))


def customer_pareto_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of buyer revenue from the top tenth of buyers."""
    return build_customer_pareto_share(read_shop(spark, source_dir))


def lapsed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers without an order in the 180 days before 2026-01-01, for win-back lists."""
    return build_lapsed_customers(read_shop(spark, source_dir))


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per registered customer."""
    return build_customer_360(read_shop(spark, source_dir))


def first_purchase_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat rate of buyers by the main category of their first order."""
    return build_first_purchase_category(read_shop(spark, source_dir))


def shared_email_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts sharing one email address (case and outer space ignored)."""
    return build_shared_email_customers(read_shop(spark, source_dir))


_CUST = """
co AS (SELECT * FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
per AS (SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
               count(*) AS orders, count(DISTINCT order_id) AS distinct_orders,
               CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS spend
        FROM co GROUP BY customer_id)"""

COHORT_RETENTION_SQL = "WITH " + _CUST.strip() + """,
act AS (SELECT DISTINCT co.customer_id, CAST(date_trunc('month', p.first_order_date) AS DATE) AS cohort_month,
               CAST((year(co.order_date) - year(p.first_order_date)) * 12
                    + month(co.order_date) - month(p.first_order_date) AS INTEGER) AS months_since
        FROM co JOIN per p ON p.customer_id = co.customer_id),
sizes AS (SELECT CAST(date_trunc('month', first_order_date) AS DATE) AS cohort_month, count(*) AS cohort_size
          FROM per GROUP BY 1)
SELECT a.cohort_month, a.months_since, s.cohort_size, count(*) AS active_customers,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM act a JOIN sizes s ON s.cohort_month = a.cohort_month
GROUP BY a.cohort_month, a.months_since, s.cohort_size
"""

REPEAT_PURCHASE_RATE_SQL = "WITH " + _CUST.strip() + """
SELECT CAST(year(first_order_date) AS INTEGER) AS first_year, count(*) AS customers,
       count(*) FILTER (WHERE distinct_orders >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE distinct_orders >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM per GROUP BY 1
"""

NEW_VS_RETURNING_REVENUE_SQL = f"WITH {FACT_LINES.strip()}," + """
firsts AS (SELECT customer_id, min(order_date) AS first_day FROM order_headers
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)
SELECT f.month,
  CAST(coalesce(sum(f.line_total) FILTER (WHERE f.customer_id IS NOT NULL AND f.order_date = fi.first_day), 0) AS DECIMAL(18,2)) AS new_revenue,
  CAST(coalesce(sum(f.line_total) FILTER (WHERE f.customer_id IS NOT NULL AND f.order_date > fi.first_day), 0) AS DECIMAL(18,2)) AS returning_revenue,
  CAST(coalesce(sum(f.line_total) FILTER (WHERE f.customer_id IS NULL), 0) AS DECIMAL(18,2)) AS guest_revenue
FROM fact f LEFT JOIN firsts fi ON fi.customer_id = f.customer_id GROUP BY 1
"""

RFM_SCORES_SQL = "WITH " + _CUST.strip() + """,
b AS (SELECT customer_id, CAST(DATE '2026-01-01' - last_order_date AS INTEGER) AS recency_days,
             distinct_orders AS frequency, spend AS monetary FROM per),
n AS (SELECT count(*) AS n FROM b),
s AS (SELECT b.*,
        CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n.n) AS INTEGER) AS r_score,
        CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n.n) AS INTEGER) AS f_score,
        CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n.n) AS INTEGER) AS m_score
      FROM b, n)
SELECT *, r_score * 100 + f_score * 10 + m_score AS rfm FROM s
"""

DAYS_TO_FIRST_ORDER_SQL = "WITH " + _CUST.strip() + """
SELECT c.customer_id, c.registration_date, p.first_order_date,
       CAST(p.first_order_date - c.registration_date AS INTEGER) AS days_to_first_order
FROM customers c JOIN per p ON p.customer_id = c.customer_id
WHERE c.registration_date IS NOT NULL
"""

INTER_PURCHASE_INTERVAL_SQL = "WITH " + _CUST.strip() + """
SELECT customer_id, orders, first_order_date, last_order_date,
       CAST(last_order_date - first_order_date AS DOUBLE) / (orders - 1) AS avg_gap_days
FROM per WHERE orders >= 2
"""

SEGMENT_MIGRATION_YEARLY_SQL = """
WITH y AS (
  SELECT customer_id, CAST(year(order_date) AS INTEGER) AS year,
         CASE WHEN coalesce(sum(total_amount), 0) > 1000 THEN 'Premium'
              WHEN coalesce(sum(total_amount), 0) > 500 THEN 'Gold' ELSE 'Standard' END AS seg
  FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
years AS (SELECT DISTINCT year FROM y),
valid AS (SELECT a.year FROM years a JOIN years b ON b.year = a.year + 1),
pairs AS (
  SELECT coalesce(a.year, b.year - 1) AS from_year, coalesce(a.seg, 'none') AS from_segment,
         coalesce(b.seg, 'none') AS to_segment
  FROM y a FULL OUTER JOIN y b ON a.customer_id = b.customer_id AND b.year = a.year + 1)
SELECT p.from_year, p.from_segment, p.to_segment, count(*) AS customers
FROM pairs p JOIN valid v ON v.year = p.from_year GROUP BY 1, 2, 3
"""

CUSTOMER_PARETO_SHARE_SQL = f"WITH {FACT_LINES.strip()}," + """
b AS (SELECT customer_id, CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue
      FROM fact WHERE customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id) AS rn,
             CAST(ceil(0.1 * count(*) OVER ()) AS BIGINT) AS top_buyers FROM b)
SELECT count(*) AS buyers, coalesce(max(top_buyers), 0) AS top_buyers,
       CAST(coalesce(sum(revenue) FILTER (WHERE rn <= top_buyers), 0) AS DECIMAL(18,2)) AS top_revenue,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS buyer_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE rn <= top_buyers), 0) AS DOUBLE)
         / nullif(CAST(coalesce(sum(revenue), 0) AS DOUBLE), 0) AS top_share
FROM r
"""

LAPSED_CUSTOMERS_SQL = "WITH " + _CUST.strip() + """
SELECT customer_id, last_order_date, CAST(DATE '2026-01-01' - last_order_date AS INTEGER) AS days_since,
       orders, spend
FROM per WHERE DATE '2026-01-01' - last_order_date > 180
"""

CUSTOMER_360_SQL = f"""
WITH {PRODUCT_CATEGORY.strip()},
h AS (SELECT customer_id, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS spend, count(*) AS orders,
             min(order_date) AS first_order_date, max(order_date) AS last_order_date
      FROM order_headers WHERE customer_id IS NOT NULL GROUP BY 1),
l AS (SELECT h.customer_id, pc.category, CAST(l.quantity * l.unit_price AS DECIMAL(18,2)) AS line_total
      FROM (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price FROM order_items
            WHERE order_id IS NOT NULL) l
      JOIN order_headers h ON h.order_id = l.order_id AND h.customer_id IS NOT NULL
      LEFT JOIN pcat pc ON pc.product_id = l.product_id),
rev AS (SELECT customer_id, CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue FROM l GROUP BY 1),
cat AS (SELECT customer_id, category, coalesce(sum(line_total), 0) AS r FROM l WHERE category IS NOT NULL GROUP BY 1, 2),
top AS (SELECT customer_id, category AS top_category FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY r DESC, category) AS rn FROM cat) WHERE rn = 1)
SELECT c.customer_id, CAST(coalesce(h.spend, 0) AS DECIMAL(18,2)) AS spend,
       CASE WHEN coalesce(h.spend, 0) > 1000 THEN 'Premium' WHEN coalesce(h.spend, 0) > 500 THEN 'Gold'
            ELSE 'Standard' END AS customer_segment,
       CAST(coalesce(h.orders, 0) AS BIGINT) AS orders, CAST(coalesce(rev.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       h.first_order_date, h.last_order_date, top.top_category
FROM customers c LEFT JOIN h ON h.customer_id = c.customer_id
LEFT JOIN rev ON rev.customer_id = c.customer_id LEFT JOIN top ON top.customer_id = c.customer_id
"""

FIRST_PURCHASE_CATEGORY_SQL = f"WITH {PRODUCT_CATEGORY.strip()},{FACT_LINES.strip()}," + """
fc AS (SELECT * FROM fact WHERE customer_id IS NOT NULL),
b AS (SELECT customer_id, arg_min(order_id, (order_date, order_id)) AS first_order_id,
             count(DISTINCT order_id) AS orders FROM fc GROUP BY 1),
cat AS (SELECT f.order_id, pc.category, coalesce(sum(f.line_total), 0) AS r
        FROM fc f JOIN pcat pc ON pc.product_id = f.product_id
        WHERE pc.category IS NOT NULL AND f.order_id IN (SELECT first_order_id FROM b) GROUP BY 1, 2),
top AS (SELECT order_id, category FROM (
          SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY r DESC, category) AS rn FROM cat) WHERE rn = 1)
SELECT t.category AS first_category, count(*) AS buyers, count(*) FILTER (WHERE b.orders >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE b.orders >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM b LEFT JOIN top t ON t.order_id = b.first_order_id GROUP BY 1
"""

SHARED_EMAIL_CUSTOMERS_SQL = f"""
WITH k AS (SELECT {text_key_sql('email')} AS email_key, customer_id FROM customers WHERE email IS NOT NULL),
g AS (SELECT email_key, count(*) AS group_size FROM k GROUP BY 1 HAVING count(*) >= 2)
SELECT k.email_key, k.customer_id, g.group_size FROM k JOIN g ON g.email_key = k.email_key
"""



def build_customer_identity_components(t: ShopTables) -> DataFrame:
    """Accounts linked by a shared email key, or by shared first name, last name and city keys."""
    c = t.customers
    email = c.where(F.col("email").isNotNull()).select(
        F.col("customer_id").alias("id"), F.concat(F.lit("email:"), text_key("email")).alias("key")
    )
    parts = [text_key("first_name"), text_key("last_name"), text_key("city")]
    named = c.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("city").isNotNull())
    name = named.select(
        F.col("customer_id").alias("id"), F.concat_ws("\u0001", F.lit("name"), *parts).alias("key")
    )
    linked = connected_components(edges_through_keys(email.unionByName(name)))
    comps = (
        c.select(F.col("customer_id").alias("id"))
        .join(linked, "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("identity_id"), "component_size"
    )


def customer_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts grouped into one identity per person, linked transitively by email or name and city."""
    return build_customer_identity_components(read_shop(spark, source_dir))


def build_customer_segment_history(t: ShopTables) -> DataFrame:
    """Each customer's spend segment over time, as versions with valid-from and valid-to times.

    Headers are taken in arrival order (created_at, then order_id); a version
    starts at a customer's first header and whenever the running spend moves
    to another segment. Running spend per customer is the global running sum
    over (customer, arrival) minus the sum before the customer's first header,
    so the busiest customer's headers are spread over several window tasks
    instead of one. The leading order value packs customer and arrival time
    exactly into one decimal, so buckets may split one customer by time.
    """
    heads = t.headers.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "customer_id", "order_id", "created_at", F.coalesce("total_amount", zero()).cast(MONEY).alias("amount")
    )
    packed = (
        F.col("customer_id").cast("decimal(38,0)") * F.lit(10**16).cast("decimal(38,0)")
        + F.unix_micros("created_at").cast("decimal(38,0)")
    ).cast("decimal(38,0)")
    ordered = in_global_order(
        heads, [packed, "order_id"], row_number="_rn", sum_before=("amount", "_before")
    )
    start = ordered.groupBy("customer_id").agg(
        F.min("_rn").alias("_first"), F.min_by("_before", "_rn").alias("_start")
    )
    steps = ordered.join(start, "customer_id").select(
        "customer_id", "order_id", "created_at", "_rn", "_first",
        (F.col("_before") - F.col("_start")).cast(MONEY).alias("_prior"),
        (F.col("_before") - F.col("_start") + F.col("amount")).cast(MONEY).alias("spend"),
    )
    changes = steps.where(
        (F.col("_rn") == F.col("_first")) | (spend_segment("spend") != spend_segment("_prior"))
    ).select("customer_id", "order_id", F.col("created_at").alias("valid_from"), "spend", spend_segment("spend").alias("customer_segment"), "_rn")
    # Versions per customer are few (segment changes), so this window is small.
    nxt = Window.partitionBy("customer_id").orderBy("_rn")
    return changes.select(
        "customer_id", "customer_segment", "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"),
        "spend", "order_id",
        F.lead("valid_from").over(nxt).isNull().alias("is_current"),
    )


def customer_segment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of each customer's spend segment in order-arrival time (a slowly changing dimension)."""
    return build_customer_segment_history(read_shop(spark, source_dir))


_SEGMENT = "CASE WHEN {x} > 1000 THEN 'Premium' WHEN {x} > 500 THEN 'Gold' ELSE 'Standard' END"

CUSTOMER_SEGMENT_HISTORY_SQL = f"""
WITH h AS (SELECT customer_id, order_id, created_at, CAST(coalesce(total_amount, 0) AS DECIMAL(18,2)) AS amount
           FROM order_headers WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
r AS (SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY created_at, order_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spend,
             row_number() OVER (PARTITION BY customer_id ORDER BY created_at, order_id) AS rn FROM h),
c AS (SELECT * FROM r WHERE rn = 1 OR {_SEGMENT.format(x='spend')} <> {_SEGMENT.format(x='spend - amount')})
SELECT customer_id, {_SEGMENT.format(x='spend')} AS customer_segment, timezone('UTC', created_at) AS valid_from,
       timezone('UTC', lead(created_at) OVER (PARTITION BY customer_id ORDER BY rn)) AS valid_to,
       CAST(spend AS DECIMAL(18,2)) AS spend, order_id,
       lead(created_at) OVER (PARTITION BY customer_id ORDER BY rn) IS NULL AS is_current
FROM c
"""
