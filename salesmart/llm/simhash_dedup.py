"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Every text gets a 64-bit SimHash of its word shingles. Fingerprints at most
``max_bits`` bits apart are linked, and linked documents form groups.

Candidates come from a covering family of bit masks. Each bit position gets a
nonzero code of ``max_bits + 1`` bits; table ``v`` keeps the positions whose
code has an odd overlap with ``v``. Whichever ``max_bits`` positions differ,
their codes leave some ``v`` with even overlap to all of them, so that table
keeps none of the differing bits and the pair collides in it: no pair within
the radius is missed.

Buckets can hold very many near copies, so pairs are never listed. A
fingerprint that shares a bucket is linked through the points within half the
radius of it: two fingerprints are within ``max_bits`` of each other exactly
when their balls share a point. Each shared point adds one link per member.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read_table, text_key
from salesmart.operators.components import connected_components, edges_through_keys

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text as a signed 64-bit number.

    ASCII letters are lower-cased; shingles count as often as they occur; a
    text shorter than a shingle is one shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1 :].tolist())], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, column: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash of ``text`` (NULL counts as empty) as a bigint."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(bytes(t), shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(column, fingerprint(F.coalesce(F.col("text").cast("binary"), F.lit(b""))))


def covering_masks(max_bits: int, bits: int = BITS) -> list[int]:
    """Bit masks (as signed numbers) such that any two values at most ``max_bits`` apart agree under one."""
    codes = [1 + i % (2 ** (max_bits + 1) - 1) for i in range(bits)]
    masks = []
    for v in range(1, 2 ** (max_bits + 1)):
        mask = sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2)
        masks.append(mask - (1 << bits) if mask >> (bits - 1) else mask)
    return masks


def _ball(radius: int) -> list[int]:
    """All values with at most ``radius`` bits set, as signed 64-bit numbers."""
    values = [sum(1 << i for i in picked) for r in range(radius + 1) for picked in combinations(range(BITS), r)]
    return [v - (1 << BITS) if v >> (BITS - 1) else v for v in values]


def fingerprint_groups(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Group distinct values of ``fingerprint`` linked, directly or in steps, at ``max_bits`` or fewer bits.

    ``max_bits`` must be even. Returns ``fingerprint``, ``component``; values without
    a near neighbour do not appear.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = F.array(*[F.lit(m) for m in covering_masks(max_bits)])
    buckets = fingerprints.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket")
    )
    shared = (
        buckets.groupBy("table", "bucket")
        .agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi"))
        .where("lo < hi")
        .select("table", "bucket")
        .checkpoint()
    )
    candidates = buckets.join(shared, ["table", "bucket"]).select("fingerprint").distinct()
    flips = F.array(*[F.lit(b) for b in _ball(max_bits // 2)])
    points = candidates.select(F.col("fingerprint").alias("id"), F.explode(flips).alias("flip")).select(
        "id", F.col("id").bitwiseXOR(F.col("flip")).alias("key")
    )
    return connected_components(edges_through_keys(points)).withColumnRenamed("id", "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, carry: tuple[Column, ...] = ()
) -> DataFrame:
    """Per document ``doc_id``, ``fingerprint`` (bigint), ``component_id`` and the columns of ``carry``.

    ``component_id`` is the smallest ``doc_id`` of the group, the document's own
    if it is alone. Documents without words share fingerprint zero and are
    grouped like any others. Repeated rows stay; a NULL ``doc_id`` keeps its
    row and counts only where a group has no other id.
    """
    prints = with_fingerprints(docs.select("doc_id", "text", *carry), "fingerprint", shingle_words)
    prints = prints.drop("text").checkpoint()
    # One row per distinct fingerprint: exact copies, however many, are one vertex.
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = fingerprint_groups(classes.select("fingerprint"), max_bits).checkpoint()
    first = (
        classes.join(groups, "fingerprint").groupBy("component").agg(F.min("first_id").alias("group_id")).checkpoint()
    )
    ids = (
        classes.join(groups, "fingerprint", "left")
        .join(first, "component", "left")
        .select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
        .checkpoint()
    )
    return prints.join(ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", *prints.columns[1:-1]
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest ``doc_id``.

    Columns are those of ``docs``, whatever their names. Of rows with the same
    ``doc_id`` and different texts in one group, the text with the smallest key stays;
    without any ``doc_id`` in the group, a NULL one.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, carry=(text_key().alias("key"),))
    order = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), "key")
    # Groups without any id are told apart by fingerprint.
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
    kept = groups.groupBy(group.alias("group")).agg(F.min(order).alias("order")).select("order").distinct()
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), text_key().alias("key")).alias("order"),
    )
    return rows.dropDuplicates(["order"]).join(kept, "order", "left_semi").select("row.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document in ``folder``."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
