"""Test-data paths and a comparison of Spark results with DuckDB."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("customers", "products", "order_headers", "order_items")


def data_dir(scale: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', 'sf0.1') under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the four source tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 2)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda row: tuple((x is None, str(type(x)), x if x is not None else 0) for x in row))


def assert_same(spark_df, con, sql: str, float_tol: float = 1e-6):
    """Compare a Spark result with a DuckDB query: same columns, same rows in any order."""
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    ref = con.execute(sql)
    names = [d[0] for d in ref.description]
    assert names == columns, f"columns differ: {names} vs {columns}"
    want = rows_of([dict(zip(names, r)) for r in ref.fetchall()], columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        for a, b, c in zip(g, w, columns):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (c, g, w)
            else:
                assert a == b, (c, g, w)


def shuffled_rows(df) -> int:
    """Run ``df`` and count the rows that its plan wrote to shuffles."""
    df.collect()

    def count(plan) -> int:
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return count(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return count(plan.plan())
        written = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        return (written.get().value() if written.isDefined() else 0) + sum(count(children.apply(i)) for i in range(children.size()))

    return count(df._jdf.queryExecution().executedPlan())
