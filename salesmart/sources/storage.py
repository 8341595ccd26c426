"""Where jobs store their tables, and how a set of tables is published together.

Locations come from the session, never from a machine-local default:

* ``spark.salesmart.output.dir`` if set, else ``<spark.sql.warehouse.dir>/salesmart``
  holds stored tables;
* ``spark.checkpoint.dir`` holds checkpoints (lineage cuts) and stream state.

On a cluster both must name shared storage. Each job keeps its tables under
``<root>/<job>/<source digest>`` so that two source folders never share state.

Publishing. Plain Parquet has no multi-table transaction, so a set of tables
is written under a new version folder and then a small marker table is
written for that version. Readers take the newest version that has a marker:
a failed or stopped build leaves no marker, and the previous version stays
the current one. Old versions are kept; retention is left to the operator.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_CONF = "spark.salesmart.output.dir"

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("load_ts", T.TimestampType()),
    ]
)


def source_digest(source_dir: str) -> str:
    """A short stable name for a source folder."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/salesmart"


def job_root(spark: SparkSession, job: str, source_dir: str) -> str:
    """Storage folder of one job for one source folder."""
    return f"{output_root(spark)}/{job}/{source_digest(source_dir)}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return configured.rstrip("/")


def new_version(load_ts: datetime) -> str:
    """Version name of a run: its load time, sortable as text."""
    return load_ts.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


def version_path(root: str, version: str, table: str) -> str:
    return f"{root}/versions/{version}/{table}"


def write_version(root: str, version: str, tables: dict[str, DataFrame], order: list[str]) -> None:
    """Write ``tables`` in ``order`` under a version folder (overwriting a failed attempt)."""
    for name in order:
        tables[name].write.mode("overwrite").parquet(version_path(root, version, name))


def publish(spark: SparkSession, root: str, version: str, tables: list[str], load_ts: datetime) -> None:
    """Mark a fully written version as current."""
    marker = spark.createDataFrame([(version, tables, load_ts)], MARKER_SCHEMA)
    marker.coalesce(1).write.mode("overwrite").json(f"{root}/published/{version}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version under ``root``, or None."""
    try:
        markers = spark.read.schema(MARKER_SCHEMA).json(f"{root}/published/*")
        row = markers.agg(F.max("version").alias("v")).first()
    except AnalysisException:
        return None
    return row["v"] if row else None


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(version_path(root, version, table))
