"""Product analytics: ABC classes, unsold products, pair affinity, price checks, repeat buyers.

One product can sit on a tenth of all lines. Aggregations keyed by product
combine map-side; counts of distinct buyers or orders are planned as
two-level aggregates keyed by (product, buyer) or (product, order), which
spreads a hot product over many tasks. Cumulative revenue shares over
products use the bucketed global-order operator, not a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import money_sum, ratio
from salesmart.operators.global_order import in_global_order
from salesmart.plans.enrich import ITEM_COLUMNS, fact_lines
from salesmart.plans.shared_sql import FACT_LINES
from salesmart.sources.shop import ShopTables, read_shop

# Cumulative-share limits of the ABC classes: a product is A while the revenue
# ranked before it is under 80% of the total, B under 95%, else C.
CLASS_A_BELOW = 0.8
CLASS_B_BELOW = 0.95
MIN_ORDERS_TOGETHER = 5


def build_product_abc_class(t: ShopTables) -> DataFrame:
    per_product = (
        fact_lines(t.headers, t.items)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(money_sum("line_total").alias("revenue"))
        .checkpoint()
    )
    ranked = in_global_order(
        per_product, [F.negative(F.col("revenue")), "product_id"], row_number="rank", sum_before=("revenue", "_prior")
    )
    total = per_product.select(F.sum("revenue")).scalar()
    prior_share = ratio(F.col("_prior"), total)
    own_share = ratio(F.col("revenue"), total)
    return ranked.select(
        "product_id",
        "rank",
        "revenue",
        (prior_share + own_share).alias("cumulative_share"),
        F.when(prior_share < CLASS_A_BELOW, "A").when(prior_share < CLASS_B_BELOW, "B").otherwise("C").alias("abc_class"),
    )


def build_unsold_products(t: ShopTables) -> DataFrame:
    sold = t.items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).join(
        t.headers.select("order_id"), "order_id", "left_semi"
    )
    return t.products.join(sold.select("product_id").distinct(), "product_id", "left_anti").select(
        "product_id", "product_name", "category", "price"
    )


def build_product_pair_affinity(t: ShopTables, min_orders: int = MIN_ORDERS_TOGETHER) -> DataFrame:
    """Pairs of products in at least ``min_orders`` common orders, with support, confidence and lift.

    Only products in at least ``min_orders`` orders can be in a qualifying pair,
    so the others are dropped before the self-join on order_id (an exact
    pruning). The self-join emits the pairs of each order; adaptive execution
    splits an order whose rows overload a task.
    """
    # The baskets feed five branches (order count, product counts, pruning and
    # both sides of the self-join); a checkpoint in the shared checkpoint folder
    # computes them once and cuts the lineage.
    baskets = (
        fact_lines(t.headers, t.items, item_cols=["item_id", "product_id"], header_cols=["order_id"])
        .where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
        .checkpoint()
    )
    n = baskets.select(F.count_distinct("order_id").cast("double")).scalar()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders_p"))
    frequent = per_product.where(F.col("orders_p") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select(F.col("order_id").alias("order_b"), F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, (F.col("order_id") == F.col("order_b")) & (F.col("product_a") < F.col("product_b")))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).cast("long").alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    pa = frequent.select(F.col("product_id").alias("product_a"), F.col("orders_p").alias("orders_a"))
    pb = frequent.select(F.col("product_id").alias("product_b"), F.col("orders_p").alias("orders_b"))
    out = pairs.join(pa, "product_a").join(pb, "product_b")
    return out.select(
        "product_a",
        "product_b",
        "orders_together",
        (F.col("orders_together") / n).alias("support"),
        (F.col("orders_together") / F.col("orders_a").cast("double")).alias("confidence"),
        ((F.col("orders_together") / n) / ((F.col("orders_a") / n) * (F.col("orders_b") / n))).alias("lift"),
    )


def build_price_vs_catalogue(t: ShopTables) -> DataFrame:
    lines = (
        t.items.where(F.col("unit_price").isNotNull() & F.col("product_id").isNotNull())
        .select(*ITEM_COLUMNS)
        .distinct()
    )
    catalogue = t.products.select("product_id", F.col("price").alias("catalogue_price"))
    joined = lines.join(catalogue, "product_id")
    return joined.groupBy("product_id").agg(
        F.first("catalogue_price").alias("catalogue_price"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"),
        F.count_if(F.col("unit_price") < F.col("catalogue_price")).cast("long").alias("lines_below"),
    )


def build_repeat_product_purchases(t: ShopTables) -> DataFrame:
    lines = fact_lines(
        t.headers.where(F.col("customer_id").isNotNull()),
        t.items,
        item_cols=["product_id"],
        header_cols=["order_id", "customer_id"],
    ).where(F.col("product_id").isNotNull())
    # A buyer with two different orders of a product has bought it again; the orders need not be counted.
    again = F.min("order_id") < F.max("order_id")
    per_buyer = lines.groupBy("product_id", "customer_id").agg(again.alias("again"))
    agg = per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("buyers"),
        F.count_if("again").cast("long").alias("repeat_buyers"),
    )
    return agg.withColumn("repeat_rate", ratio(F.col("repeat_buyers"), F.col("buyers")))


def product_abc_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """A, B or C class of each sold product by its cumulative revenue share."""
    return build_product_abc_class(read_shop(spark, source_dir))


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue products on no line of a known order."""
    return build_unsold_products(read_shop(spark, source_dir))


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least five orders, with support, confidence and lift."""
    return build_product_pair_affinity(read_shop(spark, source_dir))


def price_vs_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line prices of each sold product against its catalogue price."""
    return build_price_vs_catalogue(read_shop(spark, source_dir))


def repeat_product_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers per product and how many bought it again in a later order."""
    return build_repeat_product_purchases(read_shop(spark, source_dir))


PRODUCT_ABC_CLASS_SQL = f"WITH {FACT_LINES.strip()}," + """
p AS (SELECT product_id, CAST(coalesce(sum(line_total), 0) AS DECIMAL(18,2)) AS revenue
      FROM fact WHERE product_id IS NOT NULL GROUP BY 1),
r AS (SELECT product_id, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank, revenue,
             coalesce(sum(revenue) OVER (ORDER BY revenue DESC, product_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior,
             sum(revenue) OVER () AS total FROM p)
SELECT product_id, rank, revenue,
       CAST(prior AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) + CAST(revenue AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS cumulative_share,
       CASE WHEN CAST(prior AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) < 0.8 THEN 'A'
            WHEN CAST(prior AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""

UNSOLD_PRODUCTS_SQL = """
SELECT product_id, product_name, category, price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i JOIN order_headers h ON h.order_id = i.order_id
                  WHERE i.product_id = p.product_id)
"""

PRODUCT_PAIR_AFFINITY_SQL = f"WITH {FACT_LINES.strip()}," + """
b AS (SELECT DISTINCT order_id, product_id FROM fact WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
op AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
          GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.product_a, p.product_b, p.orders_together,
       p.orders_together / CAST(n.n AS DOUBLE) AS support,
       p.orders_together / CAST(a.c AS DOUBLE) AS confidence,
       (p.orders_together / CAST(n.n AS DOUBLE)) / ((a.c / CAST(n.n AS DOUBLE)) * (bb.c / CAST(n.n AS DOUBLE))) AS lift
FROM pairs p JOIN op a ON a.product_id = p.product_a JOIN op bb ON bb.product_id = p.product_b, n
"""

PRICE_VS_CATALOGUE_SQL = """
WITH l AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price FROM order_items
           WHERE unit_price IS NOT NULL AND product_id IS NOT NULL)
SELECT l.product_id, p.price AS catalogue_price, count(*) AS lines, min(l.unit_price) AS min_unit_price,
       max(l.unit_price) AS max_unit_price, avg(CAST(l.unit_price AS DOUBLE)) AS avg_unit_price,
       count(*) FILTER (WHERE l.unit_price < p.price) AS lines_below
FROM l JOIN products p ON p.product_id = l.product_id GROUP BY l.product_id, p.price
"""

REPEAT_PRODUCT_PURCHASES_SQL = f"WITH {FACT_LINES.strip()}," + """
pb AS (SELECT product_id, customer_id, count(DISTINCT order_id) AS orders FROM fact
       WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM pb GROUP BY 1
"""

