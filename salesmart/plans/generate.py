"""Seeded synthetic shop data of any size, shaped like a given shop.

Every value is drawn from a hash of (seed, field, row id), never from a
random generator, so a seed yields the same rows at any partition count and
on any cluster. Tables are generated by ``spark.range`` and column
expressions; order lines are exploded from their orders and numbered with
the parallel dense-key operator. Header totals are the sums of their lines.

``generate_like`` sizes the tables and takes the category names and the
order-date span from an existing shop, so generated data grows with it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import line_total
from salesmart.functions.text import text_key
from salesmart.operators.global_order import with_dense_key
from salesmart.plans.refresh import SOURCE_ORDER
from salesmart.sources import storage
from salesmart.sources.schemas import CUSTOMERS, MONEY, ORDER_HEADERS, ORDER_ITEMS, PRODUCTS, conform
from salesmart.sources.shop import ShopTables, read_shop

# Invented name parts; names are first part + second part.
NAME_STARTS = ["Al", "Be", "Ca", "Da", "El", "Fa", "Ga", "Ha", "Il", "Jo", "Ka", "Lu", "Ma", "No", "Ol", "Pe", "Ra", "Sa", "Ta", "Vi"]
NAME_ENDS = ["ra", "ne", "to", "lia", "mon", "sa", "rik", "na", "vin", "dor"]
CITY_PARTS = ["North", "South", "East", "West", "Lake", "Hill", "River", "Port"]
CITY_ENDS = ["field", "ton", "burg", "haven", "ford", "dale"]
STATUSES = ["completed", "pending", "shipped"]


@dataclass(frozen=True)
class ShopShape:
    customers: int
    products: int
    orders: int
    first_day: date
    last_day: date
    # First day on which accounts were opened; the first order day if not given.
    registered_from: date | None = None


def draw(seed: int, field: str, n: Column | int, *ids: Column) -> Column:
    """A repeatable integer in [0, n) for the row identified by ``ids``."""
    bound = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), *ids), bound.cast("long"))


def _pick(words: list[str], seed: int, field: str, *ids: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), draw(seed, field, len(words), *ids).cast("int") + 1)


def _money(seed: int, field: str, low_cents: int, high_cents: int, *ids: Column) -> Column:
    cents = draw(seed, field, high_cents - low_cents + 1, *ids) + F.lit(low_cents)
    return (cents.cast("decimal(12,0)") / F.lit(Decimal(100))).cast("decimal(10,2)")


def generate_shop(
    spark: SparkSession,
    shape: ShopShape,
    categories: DataFrame,
    seed: int = 42,
    loaded_at: datetime | None = None,
    partitions: int | None = None,
) -> ShopTables:
    """Generate customers, products, orders and lines of the given shape.

    ``categories`` has one column ``category``; each product draws one of them.
    """
    loaded_at = loaded_at or datetime(shape.last_day.year, shape.last_day.month, shape.last_day.day, tzinfo=timezone.utc)
    stamp = F.lit(loaded_at).cast("timestamp").alias("created_at")
    span = (shape.last_day - shape.first_day).days + 1
    opened = shape.registered_from or shape.first_day

    def ids(n: int) -> DataFrame:
        return spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "row_id")

    row = F.col("row_id")
    customers = ids(shape.customers).select(
        row.alias("customer_id"),
        F.concat(_pick(NAME_STARTS, seed, "first1", row), _pick(NAME_ENDS, seed, "first2", row)).alias("first_name"),
        F.concat(_pick(NAME_STARTS, seed, "last1", row), _pick(NAME_ENDS, seed, "last2", row), F.lit("s")).alias("last_name"),
        F.format_string("customer%d@example.com", row).alias("email"),
        F.concat(_pick(CITY_PARTS, seed, "city1", row), _pick(CITY_ENDS, seed, "city2", row)).alias("city"),
        F.date_add(F.lit(opened), draw(seed, "registered", (shape.last_day - opened).days + 1, row).cast("int")).alias("registration_date"),
        stamp,
    )

    cats = categories.select("category").where(F.col("category").isNotNull()).distinct()
    cats = with_dense_key(cats.withColumn("_h", F.xxhash64("category")), ["_h", "category"], "category_no")
    n_cats = cats.select(F.count(F.lit(1))).scalar()
    products = (
        ids(shape.products)
        .withColumn("category_no", (draw(seed, "category", n_cats, row) + 1).cast("long"))
        .join(cats.select("category_no", "category"), "category_no")
        .select(
            row.alias("product_id"),
            F.format_string("%s Product %d", F.col("category"), row).alias("product_name"),
            "category",
            _money(seed, "price", 1000, 50000, row).alias("price"),
            stamp,
        )
    )

    orders = ids(shape.orders).select(
        row.alias("order_id"),
        (draw(seed, "buyer", shape.customers, row) + 1).cast("long").alias("customer_id"),
        F.date_add(F.lit(shape.first_day), draw(seed, "ordered", span, row).cast("int")).alias("order_date"),
        _pick(STATUSES, seed, "status", row).alias("status"),
    )

    lines = orders.select(
        "order_id",
        F.explode(F.sequence(F.lit(1), draw(seed, "lines", 5, F.col("order_id")).cast("int") + 1)).alias("position"),
    )
    key = [F.col("order_id"), F.col("position")]
    lines = lines.select(
        "order_id",
        "position",
        (draw(seed, "product", shape.products, *key) + 1).cast("long").alias("product_id"),
        (draw(seed, "quantity", 3, *key) + 1).cast("int").alias("quantity"),
        _money(seed, "unit_price", 1000, 20000, *key).alias("unit_price"),
    )
    items = with_dense_key(lines, ["order_id", "position"], "item_id").select(
        "item_id", "order_id", "product_id", "quantity", "unit_price", stamp
    )
    totals = items.groupBy("order_id").agg(F.sum(line_total()).cast(MONEY).alias("total"))
    headers = orders.join(totals, "order_id").select(
        "order_id", "customer_id", "order_date", F.col("total").cast("decimal(10,2)").alias("total_amount"), "status", stamp
    )
    return ShopTables(
        conform(customers, CUSTOMERS), conform(products, PRODUCTS), conform(headers, ORDER_HEADERS), conform(items, ORDER_ITEMS)
    )


def shape_of(t: ShopTables) -> ShopShape:
    """Row counts and order-date span of an existing shop (one small aggregate per table)."""
    span = t.headers.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
    return ShopShape(
        customers=t.customers.count(),
        products=t.products.count(),
        orders=t.headers.count(),
        first_day=span["lo"],
        last_day=span["hi"],
    )


def generate_like(spark: SparkSession, t: ShopTables, seed: int = 42) -> ShopTables:
    """A synthetic shop with the size, categories and date span of ``t``."""
    categories = t.products.select(text_key("category").alias("category"))
    return generate_shop(spark, shape_of(t), categories, seed)


def shop_data_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate a seeded shop shaped like the given one; one row per generated table with its size."""
    generated = generate_like(spark, read_shop(spark, source_dir))
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("rows"), F.count_distinct(df.columns[0]).cast("long").alias("keys"))
        .select(F.lit(name).alias("table_name"), "rows", "keys")
        for name, df in generated.as_dict().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STORE_CATEGORIES = ["Electronics", "Clothing", "Books", "Home & Kitchen", "Sports", "Beauty"]


def store_shop(spark: SparkSession, shop: ShopTables, root: str) -> dict[str, int]:
    """Store a shop's four tables, parents first, as the current version; return the stored rows per table."""
    now = storage.now_utc()
    version = storage.new_version(now)
    tables = shop.as_dict()
    storage.write_version(root, version, tables, SOURCE_ORDER)
    storage.publish(spark, root, version, SOURCE_ORDER, now)
    return {name: storage.read_current(spark, root, name).count() for name in SOURCE_ORDER}


def generated_shop_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate and store a shop with as many accounts, products and orders as the given one; its stored order lines."""
    given = read_shop(spark, source_dir)
    shape = ShopShape(
        customers=given.customers.count(),
        products=given.products.count(),
        orders=given.headers.count(),
        first_day=date(2025, 1, 1),
        last_day=date(2026, 1, 1),
        registered_from=date(2024, 1, 1),
    )
    categories = spark.createDataFrame([(c,) for c in STORE_CATEGORIES], "category string")
    root = storage.job_root(spark, "generated_shop", source_dir)
    stored = store_shop(spark, generate_shop(spark, shape, categories), root)
    expected = {"customers": shape.customers, "products": shape.products, "order_headers": shape.orders}
    if expected.items() - stored.items():
        raise ValueError(f"rows to store: {expected}; stored: {stored}")
    customers, products, headers, items = (
        storage.read_current(spark, root, n) for n in ("customers", "products", "order_headers", "order_items")
    )
    heads = headers.join(customers.select("customer_id", "registration_date"), "customer_id")
    return (
        items.drop("created_at")
        .join(heads.drop("created_at"), "order_id")
        .join(products.drop("created_at"), "product_id")
        .select(
            "item_id", "order_id", "customer_id", "registration_date", "order_date", "status", "total_amount",
            "product_id", "product_name", "category", "price", "quantity", "unit_price",
        )
    )
