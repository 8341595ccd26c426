"""Products to recommend to each buyer, learned from buyers with the same favourite category.

Buyers are grouped by the category they buy most. Each group ranks the whole
catalogue by the share of its members that bought a product; the shares of
small groups lean on those of all buyers. A buyer gets the first products
of the group's ranking that they do not own yet.

Which places of the ranking are free for a buyer follows from counting the places of
the products they own: the work grows with purchases, not with buyers times products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.global_order import in_global_order
from salesmart.plans.enrich import fact_lines, with_category
from salesmart.sources.shop import ShopTables, read_shop

LEARN_BEFORE = date(2025, 10, 1)
PER_CUSTOMER = 10
# Overall shares weigh as much in a group's ranking as this many of its members.
SHARED_BUYERS = 500
# Most recommendations come from so many first places of each ranking; these are broadcast (one ranking per category).
FIRST_PLACES = 1000


def favourite_categories(bought: DataFrame) -> DataFrame:
    """``customer_id`` and ``taste``: the category with most lines, the first in the alphabet of equals.

    Products of unknown category count as one category, named by the empty text.
    """
    lines = bought.groupBy("customer_id", F.coalesce("category", F.lit("")).alias("taste")).agg(F.sum("lines").alias("n"))
    return lines.groupBy("customer_id").agg(F.min(F.struct(-F.col("n"), "taste"))["taste"].alias("taste"))


def group_rankings(owned: DataFrame, tastes: DataFrame, products: DataFrame) -> DataFrame:
    """Every product's ``place`` (from 1) and ``score`` for each taste."""
    # One row per category of the shop.
    members = {r["taste"]: r["count"] for r in tastes.groupBy("taste").count().collect()}
    groups = F.array(*[F.struct(F.lit(t).alias("taste"), F.lit(n).alias("members")) for t, n in members.items()])
    held = owned.join(tastes, "customer_id").groupBy("taste", "product_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    overall = held.groupBy("product_id").agg((F.sum("n") / sum(members.values())).alias("share"))
    lean = SHARED_BUYERS * F.coalesce("share", F.lit(0.0))
    scored = (
        products.select("product_id")
        .distinct()
        .join(overall, "product_id", "left")
        .select("product_id", "share", F.inline(groups))
        .join(held, ["taste", "product_id"], "left")
        .select("taste", "product_id", ((F.coalesce("n", F.lit(0)) + lean) / (F.col("members") + SHARED_BUYERS)).alias("score"))
    )
    numbered = in_global_order(scored, ["taste", F.negative("score"), "product_id"], row_number="_n").checkpoint()
    starts = numbered.groupBy("taste").agg(F.min("_n").alias("_start"))
    return numbered.join(starts, "taste").select("taste", "product_id", "score", (F.col("_n") - F.col("_start") + 1).alias("place"))


def free_places(owned: DataFrame, tastes: DataFrame, rankings: DataFrame, per_customer: int) -> DataFrame:
    """The first ``per_customer`` places of each buyer's ranking whose products they do not own: ``rank`` and ``place``.

    Before the i-th owned product, at place p, p - i places are free. So the k-th free
    place is k plus the number of owned products with fewer than k free places before them.
    """
    held = owned.join(tastes, "customer_id").join(rankings.select("taste", "product_id", "place"), ["taste", "product_id"])
    order = Window.partitionBy("customer_id").orderBy("place")
    before = held.select(
        "customer_id",
        (F.col("place") - F.dense_rank().over(order)).alias("free"),
        F.lag("place").over(order).eqNullSafe(F.col("place")).alias("again"),
    ).where(~F.col("again"))
    counts = before.groupBy("customer_id").agg(*[F.count_if(F.col("free") < k).alias(f"_{k}") for k in range(1, per_customer + 1)])
    places = F.array(*[F.coalesce(f"_{k}", F.lit(0)) + k for k in range(1, per_customer + 1)])
    # A buyer may own no product of the catalogue.
    return (
        tastes.join(counts, "customer_id", "left")
        .select("customer_id", "taste", places.alias("places"))
        .checkpoint()
        .select("customer_id", "taste", F.posexplode("places").alias("_at", "place"))
        .select("customer_id", "taste", (F.col("_at") + 1).alias("rank"), "place")
    )


def first_not_owned(owned: DataFrame, tastes: DataFrame, rankings: DataFrame, per_customer: int) -> DataFrame:
    """The first ``per_customer`` products of each buyer's ranking that they do not own."""
    free = free_places(owned, tastes, rankings, per_customer)
    # All buyers of a group want its first places, so these rows are not brought together by place.
    first = F.col("place") <= FIRST_PLACES
    near = free.where(first).join(F.broadcast(rankings.where(first)), ["taste", "place"])
    far = free.where(~first).join(rankings.where(~first), ["taste", "place"])
    return near.unionByName(far).select("customer_id", "rank", "product_id", "score")


def build_recommendations(t: ShopTables, before: date = LEARN_BEFORE, per_customer: int = PER_CUSTOMER) -> DataFrame:
    """Up to ``per_customer`` catalogue products for every customer with lines dated before ``before``."""
    heads = t.headers.where(F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(before)))
    lines = fact_lines(
        heads, t.items.where(F.col("product_id").isNotNull()), item_cols=["item_id", "product_id"], header_cols=["customer_id"]
    )
    bought = lines.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))
    bought = with_category(bought, t.products).checkpoint()
    owned = bought.select("customer_id", "product_id")
    tastes = favourite_categories(bought).checkpoint()
    if tastes.isEmpty():
        return tastes.selectExpr("customer_id", "1 as rank", "customer_id as product_id", "0d as score")
    rankings = group_rankings(owned, tastes, t.products).checkpoint()
    return first_not_owned(owned, tastes, rankings, per_customer)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for each buyer that they have not bought yet."""
    return build_recommendations(read_shop(spark, source_dir))
