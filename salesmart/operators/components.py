"""Connected components by repeated contraction, in a number of rounds that grows with log(chain length).

Things that share a key are linked through the key's smallest holder, one edge
per holder, so a key held by a third of all rows adds no pairs.

Each round every vertex points to the neighbour (or itself) that comes first in
an order drawn anew for the round; vertices with one target merge and the edges
between merged vertices remain. The graph shrinks by a constant factor a round
in expectation, whatever its shape: a chain of a thousand links settles as a
star does. Each round's table is checkpointed, which cuts the lineage and lets
a lost executor cost one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edges_through_keys(links: DataFrame) -> DataFrame:
    """Edges ``src``, ``dst`` that join all ids holding one key, given ``id``, ``key`` pairs.

    NULL ids and keys link nothing.
    """
    links = links.where(F.col("id").isNotNull() & F.col("key").isNotNull())
    # Checkpointed so that both join inputs are plain exchanges, which adaptive
    # execution can split where one key has very many holders.
    first = (
        links.groupBy("key")
        .agg(F.min("id").alias("dst"), F.max("id").alias("_last"))
        .where("dst < _last")
        .select("key", "dst")
        .checkpoint()
    )
    return links.join(first, "key").where("id != dst").select(F.col("id").alias("src"), "dst")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (``src``, ``dst``) with the smallest id of its component.

    Returns ``id``, ``component``; vertices without an edge to another vertex
    do not appear. Repeated edges and loops are allowed.
    """
    edges = edges.where("src != dst").select("src", "dst")
    edges = edges.union(edges.select("dst", "src")).distinct().checkpoint()
    levels: list[DataFrame] = []
    while not edges.isEmpty():
        draw = F.lit(len(levels))
        targets = (
            edges.groupBy("src")
            .agg(F.min(F.struct(F.xxhash64(draw, "dst").alias("h"), F.col("dst").alias("to"))).alias("near"))
            .select(
                F.col("src").alias("id"),
                F.least("near", F.struct(F.xxhash64(draw, "src").alias("h"), F.col("src").alias("to")))["to"].alias("to"),
            )
            .checkpoint()
        )
        levels.append(targets)
        edges = (
            edges.join(targets.toDF("src", "a"), "src")
            .join(targets.toDF("dst", "b"), "dst")
            .where("a != b")
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .distinct()
            .checkpoint()
        )
    if not levels:
        return edges.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    labels = levels.pop()
    while levels:
        labels = (
            levels.pop()
            .join(labels.toDF("to", "label"), "to", "left")
            .select("id", F.coalesce("label", "to").alias("to"))
            .checkpoint()
        )
    smallest = labels.groupBy("to").agg(F.min("id").alias("component")).checkpoint()
    return labels.join(smallest, "to").select("id", "component")
