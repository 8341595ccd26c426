"""Declared schemas of the source extracts and of the warehouse tables.

Every table is read and written against an explicit ``StructType``; nothing is
inferred from data. Money read from the source is ``decimal(10,2)``; money
derived by the warehouse (sums, line totals, profit) is ``decimal(18,2)`` so
that totals never overflow.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("city", T.StringType()),
    ("registration_date", T.DateType()),
    ("created_at", T.TimestampType()),
)

PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("price", PRICE),
    ("created_at", T.TimestampType()),
)

ORDER_HEADERS = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_date", T.DateType()),
    ("total_amount", PRICE),
    ("status", T.StringType()),
    ("created_at", T.TimestampType()),
)

ORDER_ITEMS = _schema(
    ("item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", PRICE),
    ("created_at", T.TimestampType()),
)

# The four source tables, parents before children (the load order).
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
}

# Primary key of each source table: always its first column.
SOURCE_KEYS: dict[str, str] = {name: schema.fieldNames()[0] for name, schema in SOURCE_SCHEMAS.items()}

# Longest value, in characters, that each source text column may hold
# (the VARCHAR sizes of the shop's source database).
STRING_LIMITS: dict[str, dict[str, int]] = {
    "customers": {"first_name": 50, "last_name": 50, "email": 100, "city": 50},
    "products": {"product_name": 100, "category": 50},
    "order_headers": {"status": 20},
}

# Foreign keys of the source: (child table, column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
]

DIM_CUSTOMER = _schema(
    ("customer_key", T.LongType()),
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("city", T.StringType()),
    ("customer_segment", T.StringType()),
    ("total_spent", MONEY),
)

DIM_PRODUCT = _schema(
    ("product_key", T.LongType()),
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("price", PRICE),
)

DIM_DATE = _schema(
    ("date_key", T.IntegerType()),
    ("full_date", T.DateType()),
    ("day", T.IntegerType()),
    ("month", T.IntegerType()),
    ("year", T.IntegerType()),
    ("quarter", T.IntegerType()),
    ("week", T.IntegerType()),
    ("day_name", T.StringType()),
    ("is_weekend", T.BooleanType()),
)

FACT_SALES = _schema(
    ("sales_key", T.LongType()),
    ("date_key", T.IntegerType()),
    ("customer_key", T.LongType()),
    ("product_key", T.LongType()),
    ("order_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("amount", PRICE),
    ("profit", MONEY),
    ("line_total", MONEY),
)

# The star, dimensions before the fact (the publish order).
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
}


def conform(df, schema: T.StructType):
    """Project ``df`` onto ``schema``: declared order, declared types, NULL for absent columns."""
    from pyspark.sql import functions as F

    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
