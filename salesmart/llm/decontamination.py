"""Finding passages of evaluation benchmarks in a corpus.

Windows of a text that have the size of a benchmark item are fingerprinted with
SimHash and compared with the items' fingerprints. Fingerprints are cut into
blocks; two that differ in at most ``MAX_BITS`` bits differ in at most
``MAX_BITS // BLOCKS`` bits of some block. An index holds each item under
every value that near to its blocks, so one lookup per block of a window finds
all items within the radius. Candidates are verified by the exact weighted similarity of
their word shingles.

A window as similar as asked shares shingles with the item, so only windows laid
over a shared shingle are fingerprinted. Words are compared in lower case without punctuation.
Items too short for a shingle are found where exactly their words follow each other.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import join_lookup, let, read_table, text_key, text_or_empty, window_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# At a similarity of 0.8 fingerprints differ in about 10 of 64 bits, and hardly ever in more than this.
MAX_BITS = 23
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS


def plain_words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def simhash(hashes: Column) -> Column:
    """The 64-bit majority vote over an array of hashes, repeats counted."""

    def vote(h: Column) -> Column:
        bit = lambda i: F.aggregate(h, F.lit(0), lambda n, x: n + F.getbit(x, i).cast("int"))
        chosen = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: 2 * bit(i) > F.size(h))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda n, i: n.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))

    return let(hashes, vote)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Sum of the smaller over sum of the larger number of occurrences, over all elements of two arrays."""
    times = lambda array, x: F.size(F.filter(array, lambda y: y == x))
    shared = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x))
    )
    return let(shared, lambda s: s / (F.size(a) + F.size(b) - s))


def _block(fingerprint: Column, block: Column) -> Column:
    shifted = F.call_function("shiftrightunsigned", fingerprint, block * BLOCK_BITS)
    return shifted.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def block_index(items: DataFrame) -> DataFrame:
    """Each row of ``items`` under all values near its fingerprint's blocks (``block``, ``value``)."""
    near = [
        sum(1 << i for i in flipped)
        for r in range(MAX_BITS // BLOCKS + 1)
        for flipped in combinations(range(BLOCK_BITS), r)
    ]
    blocks = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    return (
        items.withColumn("block", blocks)
        .withColumn("flip", F.explode(F.split(F.lit(",".join(map(str, near))), ",").cast("array<long>")))
        .withColumn("value", _block(F.col("fingerprint"), F.col("block")).bitwiseXOR(F.col("flip")))
        .drop("flip")
    )


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where texts hold benchmark items: ``text_key``, ``item_id``, ``start`` (word), ``similarity``.

    One row per distinct text and item, with its best window. Items with fewer than
    five words must occur word for word. Items without words are not searched for; NULL
    and empty texts hold nothing.
    """
    return similar_passages(docs, benchmark).unionByName(short_passages(docs, benchmark))


def short_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where the words of items with fewer than five words occur; columns as in ``benchmark_matches``."""
    words = plain_words(text_or_empty())
    short = benchmark.where("item_id is not null").select("item_id", words.alias("words")).where(
        F.size("words").between(1, SHINGLE_WORDS - 1)
    ).checkpoint()
    sizes = [r["size"] for r in short.select(F.size("words").alias("size")).distinct().collect()]  # at most four
    runs = lambda words: F.flatten(
        F.array(*[
            F.transform(window_hashes(words, n), lambda h, i: F.struct(i.alias("start"), F.lit(n).alias("size"), h.alias("hash")))
            for n in sizes or [1]
        ])
    )
    places = docs.where(F.lit(bool(sizes))).select(text_key().alias("text_key"), F.explode(runs(words)).alias("run"))
    items = short.select("item_id", F.explode(runs(F.col("words"))).alias("run")).where("run.size = size(words)")
    return (
        join_lookup(places.select("text_key", "run.*"), items.select("item_id", "run.size", "run.hash"), ["size", "hash"])
        .groupBy("text_key", "item_id")
        .agg(F.min("start").alias("start"))
        .withColumn("similarity", F.lit(1.0).cast("double"))
    )


def similar_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where texts hold items of five words or more; columns as in ``benchmark_matches``."""
    items = (
        benchmark.where("item_id is not null")
        .select("item_id", plain_words(text_or_empty()).alias("words"))
        .select("item_id", F.size("words").alias("size"), window_hashes(F.col("words"), SHINGLE_WORDS).alias("item_hashes"))
        .where(F.size("item_hashes") > 0)
        .withColumn("fingerprint", simhash(F.col("item_hashes")))
        .checkpoint()
    )
    places = (
        items.select("size", F.posexplode("item_hashes").alias("offset", "hash"))
        .groupBy("hash")
        .agg(F.collect_set(F.struct("offset", "size")).alias("places"))
        .checkpoint()
    )
    key = text_key()
    shingles = docs.select(
        key.alias("text_key"), F.posexplode(window_hashes(plain_words(text_or_empty()), SHINGLE_WORDS)).alias("at", "hash")
    )
    spots = (
        join_lookup(shingles, places, ["hash"])
        .select("text_key", F.col("at"), F.explode("places").alias("place"))
        .select("text_key", F.greatest(F.col("at") - F.col("place.offset"), F.lit(0)).alias("start"), "place.size")
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("start", "size")).alias("spots"))
        .checkpoint()
    )
    texts = docs.select(key.alias("text_key"), text_or_empty().alias("text"))
    windows = (
        join_lookup(texts, spots, ["text_key"])
        .select("text_key", "spots", window_hashes(plain_words(F.col("text")), SHINGLE_WORDS).alias("hashes"))
        .select("text_key", "hashes", F.explode("spots").alias("spot"))
        .select(
            "text_key",
            "spot.*",
            F.slice("hashes", F.col("spot.start") + 1, F.col("spot.size") - SHINGLE_WORDS + 1).alias("hashes"),
        )
        .dropDuplicates(["text_key", "start", "size"])
        .withColumn("window_print", simhash(F.col("hashes")))
    )
    looked_up = windows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))).withColumn(
        "value", _block(F.col("window_print"), F.col("block"))
    )
    near = F.bit_count(F.col("window_print").bitwiseXOR(F.col("fingerprint"))) <= MAX_BITS
    # The index is thousands of times the items, which size estimates do not see: never broadcast it.
    index = block_index(items.select("item_id", "size", "fingerprint")).hint("merge")
    candidates = looked_up.join(index, ["size", "block", "value"]).where(near)
    return (
        join_lookup(candidates, items.select("item_id", "item_hashes"), ["item_id"])
        .select("text_key", "item_id", "start", weighted_similarity(F.col("hashes"), F.col("item_hashes")).alias("similarity"))
        .where(F.col("similarity") >= MIN_SIMILARITY)
        .groupBy("text_key", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
        .select("text_key", "item_id", (-F.col("best.col2")).alias("start"), F.col("best.similarity").alias("similarity"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item; columns stay as they are."""
    found = benchmark_matches(docs, benchmark).select("text_key").distinct().checkpoint()
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("text_key"))
    return join_lookup(rows, found, ["text_key"], "left_anti").select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in ``folder`` that holds a benchmark item, with the item, the first word and the similarity."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, folder, "benchmark")).checkpoint()
    return join_lookup(docs.select("doc_id", text_key().alias("text_key")), found, ["text_key"]).select(
        "doc_id", "item_id", "start", "similarity"
    )
