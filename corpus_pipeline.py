"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, folder), where ``folder`` holds the labels and benchmark
tables, and returns a DataFrame that is stored before the next stage reads it. So a
stage that fails can start again from its predecessor's table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import decontamination, mixing, quality_classifier, sharding, simhash_dedup
from salesmart.llm.common import read_table
from salesmart.sources.storage import checkpoint_root


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the co-trained classifier rejects."""
    return quality_classifier.keep_good(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replicate documents so that sources reach flattened shares, in random order."""
    return mixing.mix_sources(docs, mixing.smoothed_weights(mixing.source_sizes(docs)))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document; shards have nearly equal bytes."""
    return sharding.with_shards(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; tables between stages lie in the checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
