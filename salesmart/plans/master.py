"""One master record per person, however many accounts they opened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import money_sum
from salesmart.functions.segments import spend_segment
from salesmart.functions.text import full_name
from salesmart.plans.customers import build_customer_identity_components
from salesmart.plans.shared_sql import text_key_sql
from salesmart.sources import storage
from salesmart.sources.shop import ShopTables, read_shop


def identity_map(t: ShopTables) -> DataFrame:
    """The identity of every customer id, also of ids that only orders still mention."""
    known = build_customer_identity_components(t).select("customer_id", "identity_id")
    ordering = t.headers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    deleted = ordering.join(t.customers.select("customer_id"), "customer_id", "left_anti")
    return known.unionByName(deleted.withColumn("identity_id", F.col("customer_id")))


def build_customer_master(t: ShopTables, identities: DataFrame) -> DataFrame:
    """Accounts, newest known attributes, orders, spend and segment per identity of ``identities``."""
    # Orders are summed per account first, so the busiest account is one row in the join.
    spend = (
        t.headers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("spent"))
    )
    accounts = t.customers.select(
        "customer_id", full_name().alias("customer_name"), "email", "city", "registration_date", "created_at"
    )

    def newest(name: str) -> Column:
        """The value in the newest account that has one; of equally new ones, that with the smallest id."""
        dated = F.struct("created_at", F.negative("customer_id").alias("first"), F.col(name).alias("value"))
        return F.max(F.when(F.col(name).isNotNull(), dated))["value"].alias(name)

    return (
        identities.join(accounts, "customer_id", "left")
        .join(spend, "customer_id", "left")
        .groupBy("identity_id")
        .agg(
            F.count_distinct("customer_id").alias("accounts"),
            newest("customer_name"),
            newest("email"),
            newest("city"),
            F.min("registration_date").alias("registration_date"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
            money_sum("spent").alias("total_spent"),
        )
        .withColumn("customer_segment", spend_segment("total_spent"))
    )


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the identity of every customer id, and merge the accounts of each identity into one record."""
    t = read_shop(spark, source_dir)
    root = storage.job_root(spark, "customer_master", source_dir)
    load_ts = storage.now_utc()
    version = storage.new_version(load_ts)
    storage.write_version(root, version, {"customer_identity": identity_map(t)}, ["customer_identity"])
    storage.publish(spark, root, version, ["customer_identity"], load_ts)
    return build_customer_master(t, spark.read.parquet(storage.version_path(root, version, "customer_identity")))


CUSTOMER_MASTER_SQL = f"""
WITH RECURSIVE k AS (
  SELECT customer_id, {text_key_sql('email')} AS key FROM customers WHERE email IS NOT NULL
  UNION ALL
  SELECT customer_id, {text_key_sql('first_name')} || chr(1) || {text_key_sql('last_name')} || chr(1) || {text_key_sql('city')}
  FROM customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND city IS NOT NULL),
e AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM k a JOIN k b ON a.key = b.key),
reach AS (SELECT customer_id AS a, customer_id AS b FROM customers UNION SELECT r.a, e.b FROM reach r JOIN e ON e.a = r.b),
ids AS (SELECT a AS customer_id, min(b) AS identity_id FROM reach GROUP BY a
        UNION SELECT customer_id, customer_id FROM order_headers
        WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)),
s AS (SELECT customer_id, count(*) AS orders, sum(total_amount) AS spent FROM order_headers GROUP BY 1),
j AS (SELECT i.*, c.* EXCLUDE (customer_id), first_name || ' ' || last_name AS full_name, s.orders, s.spent
      FROM ids i LEFT JOIN customers c ON c.customer_id = i.customer_id LEFT JOIN s ON s.customer_id = i.customer_id)
SELECT identity_id, count(*) AS accounts,
       first(full_name ORDER BY created_at DESC, customer_id) FILTER (WHERE full_name IS NOT NULL) AS customer_name,
       first(email ORDER BY created_at DESC, customer_id) FILTER (WHERE email IS NOT NULL) AS email,
       first(city ORDER BY created_at DESC, customer_id) FILTER (WHERE city IS NOT NULL) AS city,
       min(registration_date) AS registration_date, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(spent), 0) AS DECIMAL(18,2)) AS total_spent,
       CASE WHEN coalesce(sum(spent), 0) > 1000 THEN 'Premium' WHEN coalesce(sum(spent), 0) > 500 THEN 'Gold' ELSE 'Standard' END
         AS customer_segment
FROM j GROUP BY identity_id
"""
