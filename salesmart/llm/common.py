"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words: the six ASCII characters, nothing else.
SPACES = r"[\x20\x09-\x0D]+"

# A lookup table may be broadcast up to this many rows (tens of MB at most);
# larger ones are joined by shuffle.
BROADCAST_ROWS = 200_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def text_key(name: str = "text") -> Column:
    """Identifies a text: equal for equal texts (NULL counts as empty), distinct otherwise.

    128 hash bits: no two texts of any real corpus share them by chance.
    """
    text = text_or_empty(name)
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b"))


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def beside(df: DataFrame, *added: str) -> list[Column]:
    """The columns of ``df``, from a struct ``row`` that holds them, without those that ``added`` columns replace."""
    names = {name.lower() for name in added}
    return [F.col("row")[c].alias(c) for c in df.columns if c.lower() not in names]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often and wherever ``body`` uses it.

    Inside a lambda a plain expression would be computed again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of every window of ``size`` consecutive words (none if there are fewer)."""
    windows = lambda w: F.when(
        F.size(w) >= size,
        F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])),
    ).otherwise(F.array().cast("array<long>"))
    return let(words, windows)


def join_lookup(df: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join a lookup table, broadcast if it has at most ``BROADCAST_ROWS`` rows, else by shuffle.

    ``lookup`` is counted, so it should be checkpointed or cheap to read.
    """
    small = lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return df.join(F.broadcast(lookup) if small else lookup, on, how)
