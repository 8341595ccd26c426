"""Full refreshes: validated source load, warehouse build and publish, CSV export.

Every stage writes a complete new version of its tables and publishes it
only when all writes succeeded (see ``salesmart.sources.storage``). A failed
or stopped run leaves the previous version current, and a rerun rebuilds the
same tables from the same sources. Nothing is appended in place, so a retried
task or a rerun never duplicates rows.

* ``refresh_sources``   - validate the four extracts, store accepted rows and
  the rows that failed a rule (with the rule) in a quarantine table per source
* ``build_warehouse``   - the four-table star, stamped with one load time;
  lines of orders without a date go to a quarantine table
* ``export_csv``        - one CSV folder per warehouse table for a dashboard tool
* ``end_to_end``        - the three stages in order, stopping at the first failure
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.table_diff import differing_rows
from salesmart.plans.enrich import matched_lines
from salesmart.plans.metrics import KPIS_SQL
from salesmart.plans.quality import BROADCAST_KEYS, REJECTING_RULES, flagged_rows, rejected_flag, rule_failures
from salesmart.plans.warehouse import (
    DIM_CUSTOMER_SQL,
    DIM_DATE_SQL,
    DIM_PRODUCT_SQL,
    FACT_SALES_SQL,
    build_dim_customer,
    build_dim_date,
    build_dim_product,
    build_fact_sales,
)
from salesmart.sources import storage
from salesmart.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS, STRING_LIMITS, WAREHOUSE_SCHEMAS
from salesmart.sources.shop import ShopTables, read_shop

logger = logging.getLogger(__name__)

SOURCE_ORDER = list(SOURCE_SCHEMAS)  # parents before children
WAREHOUSE_ORDER = list(WAREHOUSE_SCHEMAS)  # dimensions before the fact
UNDATED_LINES = "quarantine_undated_lines"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count_row(df: DataFrame, name: str, column: str, others: list[str]) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias(column)).select(
        F.lit(name).alias("table_name"), column, *[F.lit(0).cast("long").alias(o) for o in others]
    )


def refresh_sources(spark: SparkSession, t: ShopTables, root: str, load_ts: datetime | None = None) -> DataFrame:
    """Validate the extracts, store accepted rows and quarantine the rest; return counts per table.

    The extracts were validated against their declared schemas when read, so a
    drifted file fails before anything here is written.
    """
    load_ts = load_ts or storage.now_utc()
    version = storage.new_version(load_ts)
    outputs: dict[str, DataFrame] = {}
    for name, df in t.as_dict().items():
        flagged = flagged_rows(df, name)
        outputs[name] = rejected_flag(flagged, name).where(~F.col("rejected")).drop("rejected")
        failures = rule_failures(flagged, name).withColumn("rejected", F.col("rule").isin(*REJECTING_RULES))
        outputs[f"quarantine_{name}"] = failures
    order = SOURCE_ORDER + [f"quarantine_{n}" for n in SOURCE_ORDER]
    storage.write_version(root, version, outputs, order)
    storage.publish(spark, root, version, order, load_ts)

    parts = []
    for name, df in t.as_dict().items():
        stored = spark.read.parquet(storage.version_path(root, version, name))
        quarantined = spark.read.parquet(storage.version_path(root, version, f"quarantine_{name}"))
        rejected = quarantined.where(F.col("rejected")).select(*df.columns).distinct()
        parts += [
            _count_row(df, name, "rows_read", ["rows_loaded", "rows_rejected"]),
            _count_row(stored, name, "rows_loaded", ["rows_read", "rows_rejected"]),
            _count_row(rejected, name, "rows_rejected", ["rows_read", "rows_loaded"]),
        ]
    return _union(parts).groupBy("table_name").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("rows_read", "rows_loaded", "rows_rejected")]
    )


def read_refreshed(spark: SparkSession, root: str) -> ShopTables:
    """The current conformed source tables written by ``refresh_sources``, which stores no key twice."""
    version = storage.current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no refreshed sources under {root}")

    def table(name: str) -> DataFrame:
        return spark.read.parquet(storage.version_path(root, version, name))

    return ShopTables(table("customers"), table("products"), table("order_headers"), table("order_items"), items_once=True)


def undated_lines(t: ShopTables) -> DataFrame:
    """Lines of orders without a date. Usually few, they are picked before repeats are removed."""
    heads = t.headers.where(F.col("order_date").isNull()).checkpoint()
    orders = heads.select("order_id")
    if heads.count() <= BROADCAST_KEYS:
        orders = F.broadcast(orders)
    return matched_lines(heads, t.items.join(orders, "order_id", "left_semi"), items_once=t.items_once)


def build_warehouse(
    spark: SparkSession, t: ShopTables, root: str, load_ts: datetime | None = None, **thresholds
) -> DataFrame:
    """Write and publish the star; return rows per warehouse table.

    The dimensions are written first and the fact is keyed from the stored
    dimensions, which cuts the lineage and keeps every fact key consistent
    with the published dimension.
    """
    load_ts = (load_ts or storage.now_utc()).replace(microsecond=0)
    version = storage.new_version(load_ts)
    stamp = F.lit(load_ts).cast("timestamp").alias("created_at")

    def write(name: str, df: DataFrame) -> DataFrame:
        path = storage.version_path(root, version, name)
        df.select("*", stamp).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    # The three dimensions are independent: their jobs run side by side and
    # share the cluster; the fact waits for all three. Any failure propagates
    # before the publish marker is written.
    with ThreadPoolExecutor(max_workers=3) as pool:
        customer_job = pool.submit(lambda: write("dim_customer", build_dim_customer(t, **thresholds)))
        product_job = pool.submit(lambda: write("dim_product", build_dim_product(t)))
        date_job = pool.submit(lambda: write("dim_date", build_dim_date(t)))
        dim_customer, dim_product = customer_job.result(), product_job.result()
        date_job.result()
    write("fact_sales", build_fact_sales(t, dim_customer.drop("created_at"), dim_product.drop("created_at")))
    write(UNDATED_LINES, undated_lines(t))
    storage.publish(spark, root, version, WAREHOUSE_ORDER + [UNDATED_LINES], load_ts)
    return _union(
        [
            spark.read.parquet(storage.version_path(root, version, name)).agg(
                F.count(F.lit(1)).cast("long").alias("row_count")
            ).select(F.lit(name).alias("table_name"), "row_count")
            for name in WAREHOUSE_ORDER
        ]
    )


# CSV layout for dashboard tools: header line, comma separators, double-quote
# quoting with doubled inner quotes, NULL as an empty field, dates and
# timestamps as text, white space kept.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """Booleans as 1 and 0; every other value as stored."""
    return df.select(
        *[
            F.col(f.name).cast("int").alias(f.name) if isinstance(f.dataType, T.BooleanType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def csv_schema(df: DataFrame) -> T.StructType:
    return csv_ready(df).schema


# Reading back tells empty text (quoted) from NULL (an empty field), and a value may hold line breaks.
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": "true", "nullValue": "\u0000", "emptyValue": ""}
# Files with line breaks inside values are read by one task each, so their size is bounded.
CSV_ROWS_PER_FILE = 1_000_000


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def export_csv(spark: SparkSession, warehouse_root: str, export_root: str) -> DataFrame:
    """Write each published warehouse table as a CSV folder; return data lines per table."""
    version = storage.current_version(spark, warehouse_root)
    if version is None:
        raise FileNotFoundError(f"no published warehouse under {warehouse_root}")
    parts = []
    for name in WAREHOUSE_ORDER:
        table = spark.read.parquet(storage.version_path(warehouse_root, version, name))
        out = f"{export_root}/{name}"
        csv_ready(table).write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(out)
        back = read_csv_export(spark, out, csv_schema(table))
        parts.append(
            back.agg(F.count(F.lit(1)).cast("long").alias("rows_exported")).select(
                F.lit(name).alias("table_name"), "rows_exported"
            )
        )
    return _union(parts)


STAGES = ("source_refresh", "warehouse_build", "warehouse_csv_export")
STAGE_SCHEMA = "stage string, status string, rows_written bigint"


def end_to_end(spark: SparkSession, source_dir: str, root: str, load_ts: datetime | None = None) -> DataFrame:
    """Refresh sources, build and publish the warehouse, export it; stop at the first failed stage."""
    results: list[tuple[str, str, int]] = []

    def run(stage: str, action) -> bool:
        try:
            written = action()
        except Exception:  # a failed stage ends the run with its status
            logger.exception("stage %s failed", stage)
            results.append((stage, "failed", 0))
            return False
        results.append((stage, "succeeded", int(written)))
        return True

    def sources() -> int:
        counts = refresh_sources(spark, read_shop(spark, source_dir), f"{root}/source", load_ts)
        return counts.agg(F.sum(F.col("rows_loaded") + F.col("rows_rejected"))).first()[0] or 0

    def warehouse() -> int:
        counts = build_warehouse(spark, read_refreshed(spark, f"{root}/source"), f"{root}/warehouse", load_ts)
        return counts.agg(F.sum("row_count")).first()[0] or 0

    def export() -> int:
        counts = export_csv(spark, f"{root}/warehouse", f"{root}/export")
        return counts.agg(F.sum("rows_exported")).first()[0] or 0

    for stage, action in zip(STAGES, (sources, warehouse, export)):
        if not run(stage, action):
            break
    return spark.createDataFrame(results, STAGE_SCHEMA)


def source_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and store the four extracts (full refresh); rows read, loaded and rejected per table."""
    return refresh_sources(spark, read_shop(spark, source_dir), storage.job_root(spark, "source_refresh", source_dir))


def source_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every failing source row with its rule, and list (table, rule, key, column) per failure."""
    root = storage.job_root(spark, "source_refresh", source_dir)
    refresh_sources(spark, read_shop(spark, source_dir), root)
    version = storage.current_version(spark, root)
    return _union(
        [
            spark.read.parquet(storage.version_path(root, version, f"quarantine_{name}")).select(
                F.lit(name).alias("table_name"), "rule", F.col(SOURCE_KEYS[name]).alias("row_key"), "column_name"
            )
            for name in SOURCE_ORDER
        ]
    )


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the star from the extracts; rows written per warehouse table."""
    return build_warehouse(spark, read_shop(spark, source_dir), storage.job_root(spark, "warehouse", source_dir))


def warehouse_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star from the current extracts, publish it and export it as CSV folders."""
    warehouse_root = storage.job_root(spark, "warehouse", source_dir)
    build_warehouse(spark, read_shop(spark, source_dir), warehouse_root)
    return export_csv(spark, warehouse_root, storage.job_root(spark, "csv_export", source_dir))


def end_to_end_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly run: source refresh, warehouse build and publish, CSV export."""
    return end_to_end(spark, source_dir, storage.job_root(spark, "end_to_end", source_dir))


def _refresh_sql_part(table: str) -> str:
    cols = SOURCE_SCHEMAS[table].fieldNames()
    key = cols[0]
    long = [
        f"coalesce(length({c}) > {n}, false)"
        for c, n in STRING_LIMITS.get(table, {}).items()
        if not (table == "products" and c == "category")
    ]
    rejected = " OR ".join([f"d.{key} IS NULL", "coalesce(v.n, 1) >= 2", *long])
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read,
       count(*) FILTER (WHERE NOT rejected) AS rows_loaded, count(*) FILTER (WHERE rejected) AS rows_rejected
FROM (SELECT d.*, ({rejected}) AS rejected
      FROM (SELECT DISTINCT * FROM {table}) d
      LEFT JOIN (SELECT {key}, count(*) AS n FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL GROUP BY 1) v
        ON v.{key} = d.{key})"""


SOURCE_REFRESH_SQL = "\nUNION ALL\n".join(_refresh_sql_part(t) for t in SOURCE_ORDER)


WAREHOUSE_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("dim_customer", DIM_CUSTOMER_SQL),
        ("dim_product", DIM_PRODUCT_SQL),
        ("dim_date", DIM_DATE_SQL),
        ("fact_sales", FACT_SALES_SQL),
    ]
)

WAREHOUSE_CSV_EXPORT_SQL = WAREHOUSE_BUILD_SQL.replace("row_count", "rows_exported")


def register_warehouse_views(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Make the published star queryable by name in Spark SQL (session temporary views)."""
    version = storage.current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    names = []
    for name in WAREHOUSE_ORDER:
        spark.read.parquet(storage.version_path(root, version, name)).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


# Headline figures over the published star, in Spark SQL against the views.
STAR_KPIS_SPARK_SQL = """
SELECT CAST(coalesce(sum(f.line_total), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT f.order_id) AS orders,
       try_divide(CAST(coalesce(sum(f.line_total), 0) AS DOUBLE), CAST(count(DISTINCT f.order_id) AS DOUBLE)) AS avg_order_value,
       CAST(coalesce(sum(f.profit), 0) AS DECIMAL(18,2)) AS profit,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units
FROM {prefix}fact_sales f
JOIN {prefix}dim_date d ON d.date_key = f.date_key
"""


def warehouse_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures computed with Spark SQL over the published star's tables by name."""
    root = storage.job_root(spark, "warehouse", source_dir)
    build_warehouse(spark, read_shop(spark, source_dir), root)
    prefix = f"salesmart_{storage.source_digest(source_dir)}_"
    register_warehouse_views(spark, root, prefix)
    return spark.sql(STAR_KPIS_SPARK_SQL.format(prefix=prefix))

WAREHOUSE_SQL_SQL = KPIS_SQL


def csv_roundtrip_check(spark: SparkSession, warehouse_root: str, export_root: str) -> DataFrame:
    """Per exported table: rows in the table, and rows that differ after reading the CSV back (want 0)."""
    version = storage.current_version(spark, warehouse_root)
    if version is None:
        raise FileNotFoundError(f"no published warehouse under {warehouse_root}")
    parts = []
    for name in WAREHOUSE_ORDER:
        table = csv_ready(spark.read.parquet(storage.version_path(warehouse_root, version, name)))
        back = read_csv_export(spark, f"{export_root}/{name}", table.schema)
        parts += [
            _count_row(table, name, "rows", ["rows_differing"]),
            _count_row(differing_rows(table, back), name, "rows_differing", ["rows"]),
        ]
    return _union(parts).groupBy("table_name").agg(
        F.sum("rows").cast("long").alias("rows"), F.sum("rows_differing").cast("long").alias("rows_differing")
    )


def csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the published star as CSV and count the rows that do not read back unchanged."""
    warehouse_root = storage.job_root(spark, "warehouse", source_dir)
    build_warehouse(spark, read_shop(spark, source_dir), warehouse_root)
    export_root = storage.job_root(spark, "csv_export", source_dir)
    export_csv(spark, warehouse_root, export_root)
    return csv_roundtrip_check(spark, warehouse_root, export_root)


CSV_ROUNDTRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS rows_differing FROM ({sql})"
    for name, sql in [
        ("dim_customer", DIM_CUSTOMER_SQL),
        ("dim_product", DIM_PRODUCT_SQL),
        ("dim_date", DIM_DATE_SQL),
        ("fact_sales", FACT_SALES_SQL),
    ]
)
