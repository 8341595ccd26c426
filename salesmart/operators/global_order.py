"""Row numbers, ranks and running sums over a global order, computed in parallel.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Here the rows are range-partitioned by the whole sort key, sorted and
checkpointed. Each partition then numbers or sums its own rows, and a table with one
row per partition, small enough to broadcast, adds what earlier partitions
hold. Numbers come from the very rows they are given to, so they are 1..N whatever the data.

Rows that agree in the whole key are told apart by a hash of all their columns, so a
key shared by many rows is spread as well. Ranks are counted on distinct
values and joined back; a value that most rows share costs one row there. Where the
values are counted and found to be few, one task ranks them and they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The low bits of monotonically_increasing_id: a row's place in its partition.
_PLACE = (1 << 33) - 1

# Up to this many distinct values are ranked in one task and broadcast (a few MB).
FEW_VALUES = 100_000


def in_global_order(
    df: DataFrame,
    order_cols: list[str | Column],
    row_number: str | None = None,
    rank: str | None = None,
    sum_before: tuple[str, str] | None = None,
) -> DataFrame:
    """Add global order statistics over ``order_cols`` (ascending, NULLs first).

    * ``row_number``: 1..N in the order (``order_cols`` should identify a row);
    * ``rank``: 1 + the number of rows whose order values are strictly smaller;
    * ``sum_before=(value, name)``: sum of ``value`` over the rows before this
      one in row order (0 for the first row).

    For a descending order, pass a negated column.
    """
    columns = df.columns
    added = [c for c in (row_number, rank, sum_before and sum_before[1]) if c]
    if not rank and all(isinstance(c, str) for c in order_cols):
        # The rows are sorted and stored without a second copy of their keys.
        return _with_place(df, order_cols, row_number, sum_before, [*columns, *order_cols]).select(*columns, *added)
    keys = [f"_order_{i}" for i in range(len(order_cols))]
    df = df.withColumns({k: F.col(c) if isinstance(c, str) else c for k, c in zip(keys, order_cols)})
    if rank:
        df = _with_rank(df, keys, rank)
    if row_number or sum_before:
        df = _with_place(df, keys, row_number, sum_before, df.columns)
    return df.select(*columns, *added)


def _with_place(
    df: DataFrame, keys: list[str], row_number: str | None, sum_before: tuple[str, str] | None, ties: list[str]
) -> DataFrame:
    """Number or sum the rows by ``keys``; rows that agree in them are ordered by a hash of ``ties``."""
    order = [*keys, F.xxhash64(*[F.col(c) for c in ties])]
    place = F.monotonically_increasing_id()
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .checkpoint()
        .withColumns({"_part": F.spark_partition_id(), "_at": place.bitwiseAND(F.lit(_PLACE))})
    )
    value = F.col(sum_before[0]) if sum_before else F.lit(0)
    kind = df.schema[sum_before[0]].dataType if sum_before else "long"
    zero = F.lit(0).cast(kind)
    held = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select(
        "_part",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_s_before"),
    )
    # One row per partition.
    out = placed.join(F.broadcast(offsets), "_part")
    if row_number:
        out = out.withColumn(row_number, (F.col("_n_before") + F.col("_at") + 1).cast("long"))
    if sum_before:
        within = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        prior = F.coalesce(F.sum(value).over(within), zero)
        out = out.withColumn(sum_before[1], (F.col("_s_before") + prior).cast(kind))
    return out


def _with_rank(df: DataFrame, keys: list[str], rank: str) -> DataFrame:
    values = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    few = values.count() <= FEW_VALUES
    if few:
        smaller = F.sum("_rows").over(Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1))
        ranked = values.withColumn("_smaller", F.coalesce(smaller, F.lit(0)))
    else:
        ranked = _with_place(values, keys, None, ("_rows", "_smaller"), values.columns)
    names = [f"_of{k}" for k in keys]
    ranked = ranked.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], (F.col("_smaller") + 1).alias(rank))
    # Checkpointed where both sides are shuffled, so that the join can split a value that most rows share.
    ranked = F.broadcast(ranked) if few else ranked.checkpoint()
    same = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]
    return df.join(ranked, same).drop(*names)


def with_dense_key(df: DataFrame, order_cols: list[str], key_name: str) -> DataFrame:
    """Add ``key_name`` numbering the rows 1..N by ``order_cols`` ascending."""
    return in_global_order(df, order_cols, row_number=key_name)
