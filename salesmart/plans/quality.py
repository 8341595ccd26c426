"""Data-quality checks on the raw extracts.

A strict source database would refuse duplicate or NULL keys, orphan foreign
keys and over-long strings on insert. Parquet enforces none of that, so each
rule is a distributed check that returns the offending rows. The checks are
aggregations and anti-joins: nothing is collected, and a key held by many rows
is counted map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions.money import line_total
from salesmart.functions.text import char_length
from salesmart.operators.global_order import with_dense_key
from salesmart.plans.enrich import distinct_lines, matched_lines
from salesmart.sources.schemas import FOREIGN_KEYS, SOURCE_KEYS, STRING_LIMITS
from salesmart.sources.shop import ShopTables, read_shop

LATE_AFTER_DAYS = 1
# Up to this many repeated keys are broadcast (tens of MB).
BROADCAST_KEYS = 1_000_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def build_primary_key_violations(t: ShopTables) -> DataFrame:
    parts = []
    for table, df in t.as_dict().items():
        key = SOURCE_KEYS[table]
        counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        bad = counts.where(F.col("key_value").isNull() | (F.col("row_count") >= 2))
        parts.append(bad.select(F.lit(table).alias("table_name"), "key_value", "row_count"))
    return _union(parts)


def build_foreign_key_orphans(t: ShopTables) -> DataFrame:
    tables = t.as_dict()
    parts = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        child_key = SOURCE_KEYS[child]
        rows = tables[child].where(F.col(column).isNotNull()).select(
            F.col(child_key).alias("child_key"), F.col(column).alias("fk_value")
        )
        parents = tables[parent].select(F.col(parent_column).alias("fk_value"))
        orphans = rows.join(parents, "fk_value", "left_anti").distinct()
        parts.append(
            orphans.select(
                F.lit(child).alias("child_table"), F.lit(column).alias("fk_column"), "child_key", "fk_value"
            )
        )
    return _union(parts)


def length_checks(t: ShopTables) -> DataFrame:
    """Every (table, column, row) whose text exceeds its limit, with the row's key."""
    tables = t.as_dict()
    parts = []
    for table, limits in STRING_LIMITS.items():
        df = tables[table]
        key = SOURCE_KEYS[table]
        for column, limit in limits.items():
            parts.append(
                df.where(char_length(column) > limit).select(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col(key).alias("row_key"),
                    char_length(column).cast("int").alias("length"),
                )
            )
    return _union(parts)


def build_length_violations(t: ShopTables) -> DataFrame:
    return length_checks(t)


def build_header_line_mismatch(t: ShopTables) -> DataFrame:
    lines = distinct_lines(t.items).groupBy("order_id").agg(
        F.sum(line_total()).cast("decimal(18,2)").alias("lines_total")
    )
    joined = t.headers.select("order_id", F.col("total_amount").alias("header_total")).join(lines, "order_id")
    same = F.col("header_total").isNotNull() & F.col("lines_total").isNotNull() & (
        F.col("header_total") == F.col("lines_total")
    )
    return joined.where(~same).select(
        "order_id", "header_total", "lines_total",
        (F.col("header_total") - F.col("lines_total")).cast("decimal(18,2)").alias("difference"),
    )


def build_orders_without_lines(t: ShopTables) -> DataFrame:
    return t.headers.join(
        t.items.where(F.col("order_id").isNotNull()).select("order_id"), "order_id", "left_anti"
    ).select("order_id", "customer_id", "order_date", "total_amount", "status")


def build_repeated_line_rows(t: ShopTables) -> DataFrame:
    # Grouping by every column treats NULL as equal to NULL, as "distinct rows" needs.
    versions = t.items.where(F.col("item_id").isNotNull()).groupBy(*t.items.columns).agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_item = versions.groupBy("item_id").agg(
        F.sum("copies").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("versions")
    )
    return per_item.where(F.col("copies") >= 2)


def build_late_arrivals(t: ShopTables, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    lines = matched_lines(
        t.headers.where(F.col("order_date").isNotNull()),
        t.items.where(F.col("created_at").isNotNull()),
        item_cols=["item_id", "created_at"],
        header_cols=["order_id", "order_date"],
    )
    lag = cal.days_between(cal.utc_date("created_at"), "order_date")
    return lines.select("item_id", "order_id", "order_date", "created_at", lag.alias("lag_days")).where(
        F.col("lag_days") > after_days
    )


def build_null_field_counts(t: ShopTables) -> DataFrame:
    parts = []
    for table, df in t.as_dict().items():
        counts = df.agg(
            F.count(F.lit(1)).cast("long").alias("_total"),
            *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns],
        )
        long = counts.unpivot("_total", df.columns, "column_name", "null_rows")
        parts.append(
            long.select(
                F.lit(table).alias("table_name"), "column_name", "null_rows", F.col("_total").alias("total_rows")
            )
        )
    return _union(parts)


def build_item_id_renumber(t: ShopTables) -> DataFrame:
    lines = t.items.where(F.col("order_id").isNotNull()).select("item_id", "order_id").distinct()
    return with_dense_key(lines, ["order_id", "item_id"], "line_number").select("item_id", "order_id", "line_number")


# Rules of the source validation. Rows failing a rejecting rule are not loaded.
RULES = ("null_key", "conflicting_key", "too_long", "null_order_date")
REJECTING_RULES = ("null_key", "conflicting_key", "too_long")


def rule_checks(table: str, key: str) -> list[tuple[str, str | None, F.Column]]:
    """(rule, column, failing condition) of the source validation for one table."""
    checks = [
        ("null_key", None, F.col(key).isNull()),
        ("conflicting_key", None, F.coalesce(F.col("_versions"), F.lit(1)) >= 2),
    ]
    for column, limit in STRING_LIMITS.get(table, {}).items():
        if table == "products" and column == "category":
            continue  # validation leaves categories to the normalising queries
        checks.append(("too_long", column, F.coalesce(char_length(column) > limit, F.lit(False))))
    if table == "order_headers":
        checks.append(("null_order_date", "order_date", F.col("order_date").isNull()))
    return checks


def flagged_rows(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of ``df`` with ``_versions``: distinct rows holding the same non-NULL key (NULL without a key).

    Only the keys are shuffled to find those that several rows hold. Rows alone with their key are
    distinct as they are; the others, usually few, are compared in full.
    """
    key = SOURCE_KEYS[table]
    keys = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = keys.where("_rows > 1").select("_key").checkpoint()
    if repeated.count() <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    marked = df.join(repeated, F.col(key) == F.col("_key"), "left")
    alone = marked.where(F.col(key).isNotNull() & F.col("_key").isNull())
    rows = marked.where(F.col(key).isNull() | F.col("_key").isNotNull()).select(*df.columns).distinct()
    versions = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
    return alone.select(*df.columns, F.lit(1).cast("long").alias("_versions")).unionByName(
        rows.join(versions, key, "left").select(*df.columns, "_versions")
    )


def rejected_flag(flagged: DataFrame, table: str) -> DataFrame:
    """The result of ``flagged_rows`` with a boolean ``rejected``: NULL key, conflicting key or text too long."""
    rejected = F.lit(False)
    for rule, _column, cond in rule_checks(table, SOURCE_KEYS[table]):
        if rule in REJECTING_RULES:
            rejected = rejected | cond
    return flagged.withColumn("rejected", rejected).drop("_versions")


def rule_failures(flagged: DataFrame, table: str) -> DataFrame:
    """Each row of ``flagged_rows`` once per failed rule: the row's columns, rule and column_name.

    Every rule is evaluated on each row into an array of failures, and the array is
    exploded; rows that pass every rule have an empty array and drop out.
    """
    failed = F.array(
        *[
            F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).cast("string").alias("column_name")))
            for rule, column, cond in rule_checks(table, SOURCE_KEYS[table])
        ]
    )
    return flagged.select("*", F.explode(F.filter(failed, lambda f: f.isNotNull())).alias("_f")).select(
        *[c for c in flagged.columns if c != "_versions"], "_f.rule", "_f.column_name"
    )


def build_source_quarantine(t: ShopTables) -> DataFrame:
    parts = []
    for table, df in t.as_dict().items():
        key = SOURCE_KEYS[table]
        parts.append(
            rule_failures(flagged_rows(df, table), table).select(
                F.lit(table).alias("table_name"), "rule", F.col(key).alias("row_key"), "column_name"
            )
        )
    return _union(parts)


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key values of the four extracts that are NULL or held by several rows."""
    return build_primary_key_violations(read_shop(spark, source_dir))


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose foreign key has no parent."""
    return build_foreign_key_orphans(read_shop(spark, source_dir))


def length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values longer than the source schema allows."""
    return build_length_violations(read_shop(spark, source_dir))


def header_line_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose stated total differs from the sum of their lines."""
    return build_header_line_mismatch(read_shop(spark, source_dir))


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers with no order line at all."""
    return build_orders_without_lines(read_shop(spark, source_dir))


def repeated_line_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines delivered more than once, with copies and distinct versions."""
    return build_repeated_line_rows(read_shop(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that reached the extract more than a day after their order date."""
    return build_late_arrivals(read_shop(spark, source_dir))


def null_field_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every column of the four extracts."""
    return build_null_field_counts(read_shop(spark, source_dir))


def item_id_renumber(spark: SparkSession, source_dir: str) -> DataFrame:
    """A gap-free line number across all orders, by order then original item id."""
    return build_item_id_renumber(read_shop(spark, source_dir))


_KEYED = """
SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS row_count FROM customers GROUP BY 2
UNION ALL SELECT 'products', product_id, count(*) FROM products GROUP BY 2
UNION ALL SELECT 'order_headers', order_id, count(*) FROM order_headers GROUP BY 2
UNION ALL SELECT 'order_items', item_id, count(*) FROM order_items GROUP BY 2"""

PRIMARY_KEY_VIOLATIONS_SQL = f"SELECT * FROM ({_KEYED}) WHERE key_value IS NULL OR row_count >= 2"

FOREIGN_KEY_ORPHANS_SQL = """
SELECT DISTINCT 'order_headers' AS child_table, 'customer_id' AS fk_column, h.order_id AS child_key, h.customer_id AS fk_value
FROM order_headers h WHERE h.customer_id IS NOT NULL AND h.customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT DISTINCT 'order_items', 'order_id', i.item_id, i.order_id FROM order_items i
WHERE i.order_id IS NOT NULL AND i.order_id NOT IN (SELECT order_id FROM order_headers)
UNION ALL
SELECT DISTINCT 'order_items', 'product_id', i.item_id, i.product_id FROM order_items i
WHERE i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT product_id FROM products)
"""

_LENGTHS = [
    ("customers", "customer_id", "first_name", 50), ("customers", "customer_id", "last_name", 50),
    ("customers", "customer_id", "email", 100), ("customers", "customer_id", "city", 50),
    ("products", "product_id", "product_name", 100), ("products", "product_id", "category", 50),
    ("order_headers", "order_id", "status", 20),
]

LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {k} AS row_key, CAST(length({c}) AS INTEGER) AS length "
    f"FROM {t} WHERE length({c}) > {n}"
    for t, k, c, n in _LENGTHS
)

HEADER_LINE_MISMATCH_SQL = """
WITH l AS (SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(18,2)) AS lines_total
           FROM (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price FROM order_items
                 WHERE order_id IS NOT NULL) GROUP BY 1)
SELECT h.order_id, h.total_amount AS header_total, l.lines_total,
       CAST(h.total_amount - l.lines_total AS DECIMAL(18,2)) AS difference
FROM order_headers h JOIN l ON l.order_id = h.order_id
WHERE h.total_amount IS NULL OR l.lines_total IS NULL OR h.total_amount <> l.lines_total
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, customer_id, order_date, total_amount, status FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = h.order_id)
"""

REPEATED_LINE_ROWS_SQL = """
WITH v AS (SELECT item_id, order_id, product_id, quantity, unit_price, created_at, count(*) AS c
           FROM order_items WHERE item_id IS NOT NULL GROUP BY ALL)
SELECT item_id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions FROM v GROUP BY 1 HAVING sum(c) >= 2
"""

LATE_ARRIVALS_SQL = """
WITH l AS (SELECT DISTINCT item_id, order_id, created_at FROM order_items
           WHERE order_id IS NOT NULL AND created_at IS NOT NULL)
SELECT l.item_id, l.order_id, h.order_date, timezone('UTC', l.created_at) AS created_at,
       CAST(CAST(timezone('UTC', l.created_at) AS DATE) - h.order_date AS INTEGER) AS lag_days
FROM l JOIN order_headers h ON h.order_id = l.order_id
WHERE h.order_date IS NOT NULL AND CAST(timezone('UTC', l.created_at) AS DATE) - h.order_date > 1
"""

_COLUMNS = {
    "customers": ["customer_id", "first_name", "last_name", "email", "city", "registration_date", "created_at"],
    "products": ["product_id", "product_name", "category", "price", "created_at"],
    "order_headers": ["order_id", "customer_id", "order_date", "total_amount", "status", "created_at"],
    "order_items": ["item_id", "order_id", "product_id", "quantity", "unit_price", "created_at"],
}

NULL_FIELD_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) AS total_rows FROM {t}"
    for t, cols in _COLUMNS.items()
    for c in cols
)

ITEM_ID_RENUMBER_SQL = """
SELECT item_id, order_id, row_number() OVER (ORDER BY order_id, item_id) AS line_number
FROM (SELECT DISTINCT item_id, order_id FROM order_items WHERE order_id IS NOT NULL)
"""

_QUARANTINE_PARTS = []
for _t, _cols in _COLUMNS.items():
    _k = _cols[0]
    _all = ", ".join(_cols)
    _QUARANTINE_PARTS.append(
        f"SELECT '{_t}' AS table_name, 'null_key' AS rule, CAST(NULL AS BIGINT) AS row_key, CAST(NULL AS VARCHAR) AS column_name "
        f"FROM (SELECT DISTINCT {_all} FROM {_t}) WHERE {_k} IS NULL"
    )
    _QUARANTINE_PARTS.append(
        f"SELECT '{_t}', 'conflicting_key', {_k}, NULL FROM (SELECT DISTINCT {_all} FROM {_t}) "
        f"WHERE {_k} IN (SELECT {_k} FROM (SELECT DISTINCT {_all} FROM {_t}) GROUP BY 1 HAVING count(*) >= 2)"
    )
    for (_lt, _lk, _c, _n) in _LENGTHS:
        if _lt == _t and not (_t == "products" and _c == "category"):
            _QUARANTINE_PARTS.append(
                f"SELECT '{_t}', 'too_long', {_k}, '{_c}' FROM (SELECT DISTINCT {_all} FROM {_t}) WHERE length({_c}) > {_n}"
            )
_QUARANTINE_PARTS.append(
    "SELECT 'order_headers', 'null_order_date', order_id, 'order_date' FROM "
    "(SELECT DISTINCT order_id, customer_id, order_date, total_amount, status, created_at FROM order_headers) "
    "WHERE order_date IS NULL"
)
SOURCE_QUARANTINE_SQL = "\nUNION ALL\n".join(_QUARANTINE_PARTS)
