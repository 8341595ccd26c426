"""Dealing documents to shards of nearly equal size, equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, go
to the least-loaded shard, taken from a heap. Groups of the same size can stand in for each
other, so the schedule only needs each size and how many groups have it. It says how many of them go to
which shard, and Spark numbers the groups to tell which ones. The many small groups
of one size are dealt in one step, up to the level to which the heap would fill the shards.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import beside, join_lookup, read_table, text_key, text_or_empty
from salesmart.operators.global_order import in_global_order

SHARDS = 24
ROW_OVERHEAD = 8


def deal_equal(heap: list[tuple[int, int]], size: int, count: int) -> list[int]:
    """Deal ``count`` groups of ``size`` to the least-loaded shard each; returns how many each shard gets.

    ``heap`` holds (load, shard) for all shards and is brought up to date.
    """
    dealt = [0] * len(heap)
    if count > 2 * len(heap):
        # While a shard is below a level, it takes groups before any shard at the level does.
        below = lambda level: sum(max(0, -((load - level) // size)) for load, _ in heap)
        low, high = heap[0][0], heap[0][0] + size * (count + 1)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if below(middle) <= count else (low, middle)
        for load, shard in heap:
            dealt[shard] = max(0, -((load - low) // size))
        heap[:] = [(load + size * dealt[shard], shard) for load, shard in heap]
        heapq.heapify(heap)
        count -= sum(dealt)
    for _ in range(count):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        dealt[shard] += 1
    return dealt


def group_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of each group: ``g``, ``shard``. ``rows`` has a ``g`` and a ``size`` (above 0) per document."""
    groups = rows.groupBy("g").agg(F.sum("size").alias("total"))
    ordered = in_global_order(groups, [F.negative("total"), "g"], row_number="number").checkpoint()
    # Texts of n different sizes have at least n * n / 2 bytes, so there are few sizes.
    sizes = ordered.groupBy("total").agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("first")).collect()
    heap = [(0, shard) for shard in range(shards)]
    schedule = []
    for size, count, first in sorted(map(tuple, sizes), reverse=True):
        ends = [first]
        for dealt in deal_equal(heap, size, count):
            ends.append(ends[-1] + dealt)
        schedule.append((size, ends[1:]))
    ends = rows.sparkSession.createDataFrame(schedule, "total long, ends array<long>")
    shard = F.size(F.filter("ends", lambda end: end <= F.col("number")))
    return join_lookup(ordered, ends, ["total"]).select("g", shard.alias("shard"))


def document_size() -> F.Column:
    return F.octet_length(text_or_empty()) + F.lit(ROW_OVERHEAD).cast("long")


def with_shards(docs: DataFrame, shards: int = SHARDS, column: str = "shard") -> DataFrame:
    """Add the shard (int, 0 to ``shards`` - 1) of each row; other columns stay, but one of that name is replaced.

    A row weighs the UTF-8 bytes of its text plus 8. Rows with equal texts share
    a shard; NULL counts as the empty text. An empty table stays empty.
    """
    placed = group_shards(docs.select(text_key().alias("g"), document_size().alias("size")), shards).checkpoint()
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("g"))
    return join_lookup(rows, placed, ["g"]).select(*beside(docs, column), F.col("shard").alias(column))


def with_slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot``: the position of each row in its ``shard``, 0 to its size less one.

    Rows are numbered within the partition they lie in, then moved up by what
    earlier partitions hold of the shard, so no shard has to fit in one task.
    """
    placed = sharded.checkpoint().withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    held = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_held"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select("shard", "_part", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_part").orderBy("_at")
    return (
        placed.withColumn("_n", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "_part"])
        .withColumn("slot", F.col("_before") + F.col("_n"))
        .drop("_part", "_at", "_n", "_before")
    )


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in ``folder``, dealt so that shards have nearly equal bytes."""
    # Texts stay where they are: only their keys and sizes are dealt.
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        text_key().alias("g"),
    )
    placed = join_lookup(docs, group_shards(docs).checkpoint(), ["g"]).drop("g")
    return with_slots(placed).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
