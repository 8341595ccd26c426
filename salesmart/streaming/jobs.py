"""Structured Streaming jobs over arriving extract files.

Sources are file streams over extract folders (or a single extract file):
each new file is picked up once, in arrival order, and progress lives in the
query's checkpoint under ``spark.checkpoint.dir``. Every sink is exactly-once:

* the parquet file sink commits files through its own log;
* ``foreachBatch`` sinks write only folders named by the micro-batch id, so a
  micro-batch replayed after a failure rewrites its own rows and no others.

Tables that a stream updates are stored as changes: each micro-batch writes the
rows that it changed, and readers take the newest row of each key. Every
``FULL_EVERY``-th micro-batch writes the whole table, where reading starts.

Jobs:

* ``start_line_dedup``        - store each order line once (state: seen item ids)
* ``start_daily_revenue``     - daily revenue, lines and orders; lines wait for their header
* ``start_daily_orders_cutoff`` - daily order counts, headers counted only when on time
* ``start_customer_segments`` - running spend and segment per customer (state: sums)
* ``start_buying_sprees``     - orders that follow each other closely; late ones join sprees

Seen item ids are kept in the state store, partitioned by item id across the
shuffle partitions; for large histories run with the RocksDB state store
provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.money import line_total, money_sum
from salesmart.functions.segments import spend_segment
from salesmart.operators.spells import merge_spells
from salesmart.sources import storage
from salesmart.sources.schemas import MONEY, SOURCE_SCHEMAS
from salesmart.sources.shop import read_source, source_path

ON_TIME_DAYS = 4
UNTIL_DONE = {"availableNow": True}

# Micro-batches from one full version of a table to the next.
FULL_EVERY = 20
TABLE_KEYS = {"daily_revenue": "order_date", "daily_orders": "order_date", "customer_segments": "customer_id", "buying_sprees": "customer_id"}

# Orders of a customer at most so many days apart are one spree.
SPREE_GAP_DAYS = 14


def stream_extract(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over one extract: a folder of Parquet files or a single file."""
    path = source_path(source_dir, table)
    exact = path[:-1] + "[" + path[-1] + "]"  # a glob that matches only this name
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option("basePath", source_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact)


def stream_folder(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a landing folder holding files of one extract."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def unique_lines(lines: DataFrame) -> DataFrame:
    """Order lines with a non-NULL item_id, each item_id once (later copies dropped)."""
    return lines.where(F.col("item_id").isNotNull()).dropDuplicates(["item_id"])


# --------------------------------------------------------------------------- tables stored as changes

def _version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _newest_rows(changes: DataFrame, table: str) -> DataFrame:
    """The row of each key with the highest ``batch_id``."""
    return changes.groupBy(TABLE_KEYS[table]).agg(F.max_by(F.struct("*"), "batch_id").alias("row")).select("row.*")


def _table_after(spark: SparkSession, root: str, table: str, batch_id: int) -> DataFrame:
    """``table`` as it was after a micro-batch, with the ``batch_id`` that last changed each row."""
    full = batch_id - batch_id % FULL_EVERY
    paths = [storage.version_path(root, _version(b), table) for b in range(full, batch_id + 1)]
    return _newest_rows(spark.read.parquet(*paths), table)


def _store_changes(spark: SparkSession, root: str, table: str, batch_id: int, fresh: DataFrame) -> None:
    """Store the rows that a micro-batch changed. Every micro-batch must call this, also without any rows."""
    changes = fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if batch_id > 0 and batch_id % FULL_EVERY == 0:
        changes = _newest_rows(changes.unionByName(_table_after(spark, root, table, batch_id - 1)), table)
    changes.write.mode("overwrite").parquet(storage.version_path(root, _version(batch_id), table))
    storage.publish(spark, root, _version(batch_id), [table], storage.now_utc())


# --------------------------------------------------------------------------- jobs

def start_line_dedup(lines: DataFrame, target: str, checkpoint: str, trigger: dict = UNTIL_DONE) -> StreamingQuery:
    """Append each order line once to the Parquet table at ``target``."""
    return (
        unique_lines(lines)
        .select(*SOURCE_SCHEMAS["order_items"].fieldNames())
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def start_daily_revenue(
    lines: DataFrame,
    headers: DataFrame,
    read_headers: Callable[[], DataFrame],
    root: str,
    checkpoint: str,
    trigger: dict = UNTIL_DONE,
) -> StreamingQuery:
    """Keep ``daily_revenue`` (order_date, revenue, lines, orders) up to date as lines arrive.

    ``read_headers`` reads all headers there are at that moment. ``headers`` is the
    stream of the same headers: its arrivals start a micro-batch, so that a line
    whose header comes later is counted then, even if no further line arrives.

    Each micro-batch stores its new lines by order month; lines without a dated header
    have no month, and the next micro-batch takes them up again. Only the days that
    gained lines are computed anew, from the months they lie in.
    """
    new_lines = (
        unique_lines(lines)
        .where(F.col("order_id").isNotNull())
        .select("item_id", "order_id", line_total().alias("line_total"))
    )
    arrivals = new_lines.unionByName(headers.select("order_id"), allowMissingColumns=True)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        added = [("order_date", T.DateType()), ("batch_id", T.LongType()), ("order_month", T.DateType())]
        schema = T.StructType([*batch.schema.fields, *[T.StructField(*a) for a in added]])
        stored = spark.read.schema(schema).option("basePath", f"{root}/lines")
        folder = f"{root}/lines/batch_id="

        undated = batch.where(F.col("item_id").isNotNull())
        if batch_id > 0:
            waiting = stored.parquet(f"{folder}{batch_id - 1}").where(F.col("order_month").isNull())
            undated = undated.unionByName(waiting.select(*batch.columns))
        dates = read_headers().where(F.col("order_date").isNotNull()).select("order_id", "order_date")
        (
            undated.join(dates, "order_id", "left")
            .withColumn("order_month", F.trunc("order_date", "month"))
            .write.mode("overwrite")
            .partitionBy("order_month")
            .parquet(f"{folder}{batch_id}")
        )
        gained = stored.parquet(f"{folder}{batch_id}").where(F.col("order_month").isNotNull())
        months = [r[0] for r in gained.select("order_month").distinct().collect()]  # at most one per month
        fresh = (
            stored.parquet(f"{root}/lines")
            .where(F.col("order_month").isin(*months) & (F.col("batch_id") <= batch_id))
            .join(gained.select("order_date").distinct(), "order_date", "left_semi")
            .groupBy("order_date")
            .agg(
                money_sum("line_total").alias("revenue"),
                F.count(F.lit(1)).cast("long").alias("lines"),
                F.count_distinct("order_id").cast("long").alias("orders"),
            )
        )
        _store_changes(spark, root, "daily_revenue", batch_id, fresh)

    return (
        arrivals.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def on_time(days: int = ON_TIME_DAYS) -> F.Column:
    """A header is on time when it arrives before midnight UTC of order_date + ``days``."""
    cutoff_micros = (F.unix_date("order_date").cast("long") + days) * F.lit(86_400_000_000)
    return F.unix_micros("created_at") < cutoff_micros


def start_daily_orders_cutoff(headers: DataFrame, root: str, checkpoint: str, days: int = ON_TIME_DAYS, trigger: dict = UNTIL_DONE) -> StreamingQuery:
    """Keep ``daily_orders`` (order_date, orders, header_total, late_dropped) as headers arrive.

    Whether a header counts is decided by the header alone (its arrival
    against its order date), so each micro-batch adds its counts to those of the
    stored days, and the stream itself holds no state.
    """
    dated = headers.where(F.col("order_date").isNotNull())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = on_time(days)
        counts = batch.groupBy("order_date").agg(
            F.count_if(counted).cast("long").alias("orders"),
            money_sum(F.when(counted, F.col("total_amount"))).alias("header_total"),
            F.count_if(~counted).cast("long").alias("late_dropped"),
            F.lit(True).alias("changed"),
        )
        if batch_id > 0:
            before = _table_after(spark, root, "daily_orders", batch_id - 1).drop("batch_id")
            counts = counts.unionByName(before.withColumn("changed", F.lit(False)))
        fresh = (
            counts.groupBy("order_date")
            .agg(
                F.sum("orders").alias("orders"),
                money_sum("header_total").alias("header_total"),
                F.sum("late_dropped").alias("late_dropped"),
                F.bool_or("changed").alias("changed"),
            )
            .where("changed")
            .drop("changed")
        )
        _store_changes(spark, root, "daily_orders", batch_id, fresh)

    return (
        dated.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_customer_segments(headers: DataFrame, root: str, checkpoint: str, trigger: dict = UNTIL_DONE) -> StreamingQuery:
    """Keep ``customer_segments`` (customer_id, total_amount, customer_segment) as headers arrive.

    Running spend per customer lives in the state store (durable in the
    checkpoint); each micro-batch stores the customers whose spend changed.
    """
    spend = (
        headers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("spend"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(
            "customer_id", F.coalesce(F.col("spend"), F.lit(0)).cast(MONEY).alias("total_amount")
        ).withColumn("customer_segment", spend_segment("total_amount"))
        _store_changes(batch.sparkSession, root, "customer_segments", batch_id, fresh)

    return (
        spend.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(**trigger)
        .start()
    )


def start_buying_sprees(
    headers: DataFrame, root: str, checkpoint: str, gap: int = SPREE_GAP_DAYS, trigger: dict = UNTIL_DONE
) -> StreamingQuery:
    """Keep ``buying_sprees`` (customer_id, sprees) up to date as headers arrive.

    Session windows would drop an order that comes after the watermark, and one that never
    closes keeps its state for ever. Here the sprees themselves are all that is kept. Each micro-batch
    sums its orders by day, takes up the sprees of the customers in it, and merges both:
    a late order lengthens a spree, starts one or joins two. Customers without new orders are not touched.
    """
    dated = headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    parts = ["first", "last", "orders", "spend"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        periods = batch.groupBy("customer_id", F.col("order_date").alias("first"), F.col("order_date").alias("last")).agg(
            F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("spend")
        )
        if batch_id > 0:
            known = _table_after(spark, root, "buying_sprees", batch_id - 1)
            touched = known.join(periods.select("customer_id").distinct(), "customer_id", "left_semi")
            periods = periods.unionByName(touched.select("customer_id", F.inline("sprees")))
        sprees = merge_spells(periods, "customer_id", gap, {"orders": F.sum("orders"), "spend": money_sum("spend")})
        # At most one spree per ``gap`` days each.
        fresh = sprees.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct(*parts))).alias("sprees"))
        _store_changes(spark, root, "buying_sprees", batch_id, fresh)

    return (
        dated.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_sprees(spark: SparkSession, root: str) -> DataFrame:
    """The current sprees, one row each."""
    sprees = read_table(spark, root, "buying_sprees").select("customer_id", F.inline("sprees"))
    return sprees.withColumnsRenamed({"first": "spree_start", "last": "spree_end"})


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current rows of a table kept by a ``foreachBatch`` job."""
    version = storage.current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return _table_after(spark, root, table, int(version)).drop("batch_id")


# --------------------------------------------------------------------------- jobs over the extracts

def _paths(spark: SparkSession, job: str, source_dir: str) -> tuple[str, str]:
    """Output folder and checkpoint of a job; the checkpoint is named after the output
    it describes, so a new output location starts from the beginning of the stream."""
    root = storage.job_root(spark, job, source_dir)
    checkpoint = f"{storage.checkpoint_root(spark)}/salesmart/{job}/{storage.source_digest(root)}"
    return root, checkpoint


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order lines and store each item_id once; return the stored lines."""
    root, checkpoint = _paths(spark, "stream_line_dedup", source_dir)
    _run(start_line_dedup(stream_extract(spark, source_dir, "order_items"), f"{root}/lines", checkpoint))
    return spark.read.parquet(f"{root}/lines")


def streaming_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order lines against the headers into daily revenue, lines and orders."""
    root, checkpoint = _paths(spark, "stream_daily_revenue", source_dir)
    lines, headers = (stream_extract(spark, source_dir, table) for table in ("order_items", "order_headers"))
    read_headers = lambda: read_source(spark, source_dir, "order_headers")
    _run(start_daily_revenue(lines, headers, read_headers, root, checkpoint))
    return read_table(spark, root, "daily_revenue").select("order_date", "revenue", "lines", "orders")


def streaming_daily_orders_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the headers into daily counts, counting a header only within four days of its date."""
    root, checkpoint = _paths(spark, "stream_daily_orders", source_dir)
    _run(start_daily_orders_cutoff(stream_extract(spark, source_dir, "order_headers"), root, checkpoint))
    return read_table(spark, root, "daily_orders").select("order_date", "orders", "header_total", "late_dropped")


def streaming_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the headers into each customer's running spend and segment."""
    root, checkpoint = _paths(spark, "stream_customer_segments", source_dir)
    _run(start_customer_segments(stream_extract(spark, source_dir, "order_headers"), root, checkpoint))
    return read_table(spark, root, "customer_segments").select("customer_id", "total_amount", "customer_segment")


def streaming_buying_sprees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the headers into sprees: runs of orders at most two weeks apart."""
    root, checkpoint = _paths(spark, "stream_buying_sprees", source_dir)
    _run(start_buying_sprees(stream_extract(spark, source_dir, "order_headers"), root, checkpoint))
    return read_sprees(spark, root)


STREAMING_LINE_DEDUP_SQL = """
SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, timezone('UTC', created_at) AS created_at
FROM order_items WHERE item_id IS NOT NULL
"""

STREAMING_DAILY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT item_id, order_id, quantity, unit_price FROM order_items WHERE order_id IS NOT NULL)
SELECT h.order_date, CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(18,2)) AS revenue,
       count(*) AS lines, count(DISTINCT l.order_id) AS orders
FROM l JOIN order_headers h ON h.order_id = l.order_id WHERE h.order_date IS NOT NULL GROUP BY 1
"""

STREAMING_DAILY_ORDERS_CUTOFF_SQL = """
SELECT order_date,
       count(*) FILTER (WHERE epoch_us(created_at) < (CAST(order_date - DATE '1970-01-01' AS BIGINT) + 4) * 86400000000) AS orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE epoch_us(created_at) < (CAST(order_date - DATE '1970-01-01' AS BIGINT) + 4) * 86400000000), 0) AS DECIMAL(18,2)) AS header_total,
       count(*) FILTER (WHERE NOT (epoch_us(created_at) < (CAST(order_date - DATE '1970-01-01' AS BIGINT) + 4) * 86400000000)) AS late_dropped
FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1
"""

STREAMING_CUSTOMER_SEGMENTS_SQL = """
SELECT customer_id, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS total_amount,
       CASE WHEN coalesce(sum(total_amount), 0) > 1000 THEN 'Premium'
            WHEN coalesce(sum(total_amount), 0) > 500 THEN 'Gold' ELSE 'Standard' END AS customer_segment
FROM order_headers WHERE customer_id IS NOT NULL GROUP BY 1
"""

STREAMING_BUYING_SPREES_SQL = """
WITH dated AS (
  SELECT customer_id, order_date, total_amount,
         coalesce(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) > 14, true) AS starts
  FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY customer_id ORDER BY order_date RANGE UNBOUNDED PRECEDING) AS spree FROM dated
)
SELECT customer_id, min(order_date) AS spree_start, max(order_date) AS spree_end, count(*) AS orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS spend
FROM numbered GROUP BY customer_id, spree
"""
