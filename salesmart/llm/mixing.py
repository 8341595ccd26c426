"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its expected size to the
target share. A document's number of copies is drawn from the Poisson
distribution with that mean by inverting it at a number hashed from the seed
and the document, so a rerun or a retried task draws the same copies. Copies
are then shuffled over the whole corpus.

A mean of any size is split into equal parts of at most ``PART_MEAN``; sums of
Poisson draws are Poisson again, and each part's distribution is a short table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import join_lookup, read_table, text_key, text_or_empty

SEED = 17
# 1 keeps each source's share as it is, 0 gives every source the same share.
TEMPERATURE = 0.7
PART_MEAN = 8.0
# Beyond this count the probability at mean PART_MEAN is below 2**-53, the resolution of the draw.
PART_MOST = 48


def source_sizes(docs: DataFrame) -> DataFrame:
    """UTF-8 bytes of text per source (``source``, ``size``); NULL is a source like others."""
    return docs.groupBy("source").agg(F.sum(F.octet_length(text_or_empty()).cast("long")).alias("size"))


def smoothed_weights(sizes: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """Target weights (``source``, ``weight``) that flatten the natural shares: size to the power ``temperature``.

    A source without any text has a weight too, so that its documents stay in the mix.
    """
    return sizes.select("source", F.pow(F.greatest("size", F.lit(1)), F.lit(temperature)).alias("weight"))


def _cumulative(mean: Column) -> Column:
    """P(X <= k) of a Poisson variable for k from 0 to PART_MOST."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PART_MOST)),
        start,
        lambda acc, k: F.struct(
            (acc["p"] * mean / k).alias("p"),
            F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + acc["p"] * mean / k)).alias("sums"),
        ),
        lambda acc: acc["sums"],
    )


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = SEED) -> DataFrame:
    """Replicate the rows of ``docs`` so that sources reach their target ``weights``, in random order.

    ``weights`` has one row per ``source`` with a positive ``weight`` (any scale); sources without
    one are left out of the mix. The expected size of the result is ``epochs`` times that of the sources
    in the mix. Columns stay as they are; copies of a row are equal rows. Rows with
    equal ``doc_id`` and text are drawn alike. Documents of a source without any text are drawn at rate ``epochs``.
    """
    sizes = source_sizes(docs).join(weights.toDF("_s", "weight"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    sizes = sizes.where("weight > 0").checkpoint()
    sums = sizes.agg(F.sum("size"), F.sum(F.when(F.col("size") > 0, F.col("weight")))).first()
    total, weight = float(sums[0] or 0), float(sums[1] or 1)
    rate = F.when(F.col("size") > 0, F.lit(epochs * total / weight) * F.col("weight") / F.col("size")).otherwise(epochs)
    parts = F.ceil(rate / PART_MEAN).cast("int")
    rates = sizes.select(
        F.struct(F.col("source").alias("s")).alias("_source"), parts.alias("_parts"), _cumulative(rate / parts).alias("_sums")
    ).checkpoint()

    key = text_key()
    rows = docs.select(
        F.struct("*").alias("row"), F.struct(F.col("source").alias("s")).alias("_source"), F.struct("doc_id", key).alias("key")
    )
    uniform = lambda part: F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("key"), part), 11) / F.lit(float(2**53))
    drawn = lambda part: F.size(F.filter("_sums", lambda c: c <= uniform(part)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0), lambda n, part: n + drawn(part))
    mixed = (
        join_lookup(rows, rates, ["_source"])
        .select("row", "key", copies.alias("copies"))
        .where("copies > 0")
        .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    )
    return (
        mixed.withColumn("place", F.xxhash64(F.lit(seed + 1), "key", "copy"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("row.*")
    )


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder``, mixed so that small sources weigh more than their size gives them."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, smoothed_weights(source_sizes(docs)))
