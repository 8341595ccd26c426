"""Incremental loads in load-time batches: the sales fact append and the customer upsert.

Batches are periods of ``created_at`` (the time a row reached the extract).
Each job keeps a durable log of committed batches next to its table; a run
processes the batches after the last committed one, in order, and a stop at
any point loses nothing: the unfinished batch is redone from scratch.

Every write is idempotent. The fact is partitioned by batch, and a batch
overwrites only its own partition, so redoing a batch cannot repeat a line.
The customer dimension is rewritten as a new version per batch from the
previous committed version (copy-on-write: plain Parquet has no MERGE), so
redoing a batch yields the same version.

A line enters the fact in the batch in which both it and its order header
have arrived: the batch of the later of the two ``created_at`` values. That
rule is what makes the final fact independent of the batch boundaries.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import calendar as cal
from salesmart.functions.money import line_profit, line_total
from salesmart.functions.segments import spend_segment
from salesmart.operators.global_order import in_global_order
from salesmart.plans.enrich import ITEM_COLUMNS
from salesmart.sources import storage
from salesmart.sources.schemas import MONEY
from salesmart.sources.shop import read_shop

BATCH_PERIOD = "month"

FACT_COLUMNS = [
    "item_id", "order_id", "customer_id", "product_id", "date_key",
    "quantity", "amount", "line_total", "profit",
]

LOG_SCHEMA = T.StructType([T.StructField("batch", T.StringType()), T.StructField("committed_at", T.TimestampType())])


def batch_of(ts: F.Column, period: str) -> F.Column:
    """Name of the load batch holding a timestamp: the UTC start of its period."""
    return F.date_format(F.date_trunc(period, F.to_utc_timestamp(ts, F.current_timezone())), "yyyy-MM-dd'T'HH:mm:ss")


def committed_batches(spark: SparkSession, root: str) -> set[str]:
    """Batches whose commit record exists (a handful of rows per year)."""
    try:
        rows = spark.read.schema(LOG_SCHEMA).json(f"{root}/log/*").select("batch").collect()
    except AnalysisException:
        return set()
    return {r["batch"] for r in rows}


def commit(spark: SparkSession, root: str, batch: str | list[str]) -> None:
    """Record batches as committed: one small record per run, which never replaces an earlier one."""
    batches = [batch] if isinstance(batch, str) else list(batch)
    now = storage.now_utc()
    record = spark.createDataFrame([(b, now) for b in batches], LOG_SCHEMA)
    record.coalesce(1).write.mode("overwrite").json(f"{root}/log/{storage.new_version(now)}")


def arrived_lines(headers: DataFrame, items: DataFrame, period: str, since: datetime | None = None) -> DataFrame:
    """Distinct fact lines with the batch in which each becomes loadable.

    With ``since`` (the start of the last committed batch), only lines
    that become loadable from then on are read: lines that arrived since, with
    any header, and older lines whose header arrived since. Both filters are
    bounds on ``created_at`` that reach the Parquet scans, so a nightly run
    reads the new rows, not the history of both tables joined again.
    """
    lines = items.where(F.col("order_id").isNotNull()).select(*ITEM_COLUMNS, F.col("created_at").alias("line_at"))
    heads = headers.where(F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", "order_date", F.col("created_at").alias("header_at")
    )
    if since is None:
        joined = lines.join(heads, "order_id").distinct()
    else:
        cut = F.lit(since).cast("timestamp")
        new = lines.where(F.col("line_at") >= cut).join(heads, "order_id").distinct()
        held = lines.where(F.col("line_at") < cut).join(heads.where(F.col("header_at") >= cut), "order_id").distinct()
        joined = new.unionByName(held)
    return joined.withColumn("batch", batch_of(F.greatest("line_at", "header_at"), period))


def resume_point(spark: SparkSession, root: str, period: str) -> datetime | None:
    """Start of the last committed batch, or None before the first run.

    Its period may not have been over when it was loaded, so it is read again.
    """
    done = committed_batches(spark, root)
    return datetime.strptime(max(done), "%Y-%m-%dT%H:%M:%S").replace(tzinfo=timezone.utc) if done else None


def pending_batches(spark: SparkSession, root: str, candidates: DataFrame) -> list[str]:
    """Batch names present in ``candidates`` from the last committed one on, in order (bounded by periods)."""
    names = [r["batch"] for r in candidates.select("batch").distinct().orderBy("batch").collect()]
    done = committed_batches(spark, root)
    return [b for b in names if not done or b >= max(done)]


def append_fact_batch(lines: DataFrame, root: str, batch: str | list[str]) -> None:
    """Write the lines of one or more batches, each as its own fact partition (idempotent)."""
    batches = [batch] if isinstance(batch, str) else batch
    rows = lines.where(F.col("batch").isin(*batches)).select(
        "item_id", "order_id", "customer_id", "product_id",
        cal.date_key("order_date").alias("date_key"),
        "quantity", F.col("unit_price").alias("amount"),
        line_total().alias("line_total"),
        "batch",
    ).withColumn("profit", line_profit())
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(f"{root}/fact")
    )


def run_fact_append(
    spark: SparkSession, headers: DataFrame, items: DataFrame, root: str, period: str = BATCH_PERIOD, max_batches: int | None = None
) -> int:
    """Process pending batches in order; return how many were committed for the first time.

    The last committed batch is written again with what has arrived since, in one
    job with the batches after it. ``max_batches`` limits how many new ones follow.
    """
    done = committed_batches(spark, root)
    lines = arrived_lines(headers, items, period, resume_point(spark, root, period))
    pending = pending_batches(spark, root, lines)
    new = [b for b in pending if b not in done][:max_batches]
    batches = [b for b in pending if b in done] + new
    if batches:
        append_fact_batch(lines, root, batches)
        commit(spark, root, batches)
    return len(new)


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact, restricted to committed batches."""
    done = sorted(committed_batches(spark, root))
    fact = spark.read.parquet(f"{root}/fact")
    return fact.where(F.col("batch").isin(*done)).select(*FACT_COLUMNS)


def _customer_batches(headers: DataFrame, period: str, since: datetime | None = None) -> DataFrame:
    heads = headers.where(F.col("customer_id").isNotNull())
    if since is not None:
        heads = heads.where(F.col("created_at") >= F.lit(since).cast("timestamp"))
    return heads.withColumn("batch", batch_of(F.col("created_at"), period))


def upsert_customer_batches(
    spark: SparkSession, root: str, heads: DataFrame, batches: list[str], previous: str | None, version: str
) -> None:
    """Merge batches of headers into the previous dimension version, writing a new version.

    ``settled_spent`` is what a customer spent before the version's last batch. A
    later run reads that batch again in full and adds it to the settled sum, so
    headers that arrive while a batch is open count once.

    New customers are numbered after every stored key, ordered by the first
    merged batch they appear in and then by customer_id.
    """
    spent = lambda amount, name: F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias(name)
    delta = (
        heads.where(F.col("batch").isin(*batches))
        .groupBy("customer_id")
        .agg(
            spent(F.col("total_amount"), "delta"),
            spent(F.when(F.col("batch") < batches[-1], F.col("total_amount")), "closed"),
            F.min("batch").alias("first_batch"),
        )
    )
    if previous is None:
        stored = spark.createDataFrame([], "customer_id bigint, customer_key bigint, settled_spent decimal(18,2)")
    else:
        stored = spark.read.parquet(storage.version_path(root, previous, "dim_customer")).select(
            "customer_id", "customer_key", "settled_spent"
        )
    settled = F.coalesce("settled_spent", F.lit(0))
    merged = stored.join(delta, "customer_id", "full_outer").select(
        "customer_id",
        "customer_key",
        "first_batch",
        (settled + F.coalesce("delta", F.lit(0))).cast(MONEY).alias("total_spent"),
        (settled + F.coalesce("closed", F.lit(0))).cast(MONEY).alias("settled_spent"),
    )
    columns = ["customer_id", "customer_key", "total_spent", "settled_spent"]
    known = merged.where(F.col("customer_key").isNotNull())
    new = merged.where(F.col("customer_key").isNull()).drop("customer_key")
    top_key = stored.select(F.coalesce(F.max("customer_key"), F.lit(0)).cast("long")).scalar()
    numbered = in_global_order(new, ["first_batch", "customer_id"], row_number="_n").withColumn(
        "customer_key", (top_key + F.col("_n")).cast("long")
    )
    dim = known.select(*columns).unionByName(numbered.select(*columns))
    dim.withColumn("customer_segment", spend_segment("total_spent")).write.mode("overwrite").parquet(
        storage.version_path(root, version, "dim_customer")
    )


def run_customer_upsert(
    spark: SparkSession, headers: DataFrame, root: str, period: str = BATCH_PERIOD, max_batches: int | None = None
) -> int:
    """Merge pending batches into the dimension; return how many were committed for the first time."""
    done = committed_batches(spark, root)
    heads = _customer_batches(headers, period, resume_point(spark, root, period))
    pending = pending_batches(spark, root, heads)
    new = [b for b in pending if b not in done][:max_batches]
    batches = [b for b in pending if b in done] + new
    if batches:
        now = storage.now_utc()
        version = f"{batches[-1].replace(':', '')}-{storage.new_version(now)}"
        upsert_customer_batches(spark, root, heads, batches, storage.current_version(spark, root), version)
        storage.publish(spark, root, version, ["dim_customer"], now)
        commit(spark, root, batches)
    return len(new)


def read_customer_dim(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_current(spark, root, "dim_customer").select(
        "customer_id", "customer_key", "total_spent", "customer_segment"
    )


def incremental_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append arrived order lines to the stored fact in monthly load batches; return the fact."""
    t = read_shop(spark, source_dir)
    root = storage.job_root(spark, "incremental_fact", source_dir)
    run_fact_append(spark, t.headers, t.items, root)
    return read_fact(spark, root)


def dim_customer_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge order headers into the stored customer dimension in monthly load batches; return it."""
    t = read_shop(spark, source_dir)
    root = storage.job_root(spark, "customer_upsert", source_dir)
    run_customer_upsert(spark, t.headers, root)
    return read_customer_dim(spark, root)


INCREMENTAL_FACT_APPEND_SQL = """
SELECT l.item_id, l.order_id, h.customer_id, l.product_id,
       CAST(year(h.order_date) * 10000 + month(h.order_date) * 100 + day(h.order_date) AS INTEGER) AS date_key,
       l.quantity, l.unit_price AS amount, CAST(l.quantity * l.unit_price AS DECIMAL(18,2)) AS line_total,
       CAST(round(CAST(l.quantity * l.unit_price AS DECIMAL(18,2)) * 0.3, 2) AS DECIMAL(18,2)) AS profit
FROM (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price FROM order_items
      WHERE order_id IS NOT NULL) l
JOIN order_headers h ON h.order_id = l.order_id AND h.order_date IS NOT NULL
"""

