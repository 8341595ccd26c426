"""Validated reads of the four shop extracts.

Each extract is a Parquet file (or folder) named after its table under one
source directory. The file's columns and types must equal the declared schema;
a mismatch raises before any plan runs, so a job never writes from a drifted
extract. Reads stay lazy: column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """An extract's columns or types differ from its declared schema."""


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` in declared column order, or raise ``SchemaMismatch``."""
    declared = SOURCE_SCHEMAS[table]
    found = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in declared.fields}
    problems = []
    for name, dtype in wanted.items():
        if name not in found:
            problems.append(f"missing column {name}")
        elif found[name] != dtype:
            problems.append(f"{name} is {found[name].simpleString()}, declared {dtype.simpleString()}")
    for name in found:
        if name not in wanted:
            problems.append(f"undeclared column {name}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one extract and validate it against its declared schema."""
    return check_schema(spark.read.parquet(source_path(source_dir, table)), table)


@dataclass(frozen=True)
class ShopTables:
    """The four source relations of one consistent read.

    ``items_once``: no item_id is on two rows of ``items``, so that repeats need not be looked for.
    """

    customers: DataFrame
    products: DataFrame
    headers: DataFrame
    items: DataFrame
    items_once: bool = False

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "order_headers": self.headers,
            "order_items": self.items,
        }


def read_shop(spark: SparkSession, source_dir: str) -> ShopTables:
    """Read and validate all four extracts under ``source_dir``."""
    return ShopTables(
        customers=read_source(spark, source_dir, "customers"),
        products=read_source(spark, source_dir, "products"),
        headers=read_source(spark, source_dir, "order_headers"),
        items=read_source(spark, source_dir, "order_items"),
    )
