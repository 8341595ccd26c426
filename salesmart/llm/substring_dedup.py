"""Removing passages that repeat anywhere in a corpus, by seed and extend.

A window of ``LENGTH`` consecutive words is repeated if the same words also
start at another place, in another text or in the same one. Every word in a
repeated window goes; overlapping windows make up a maximal repeat.

Seeds come from winnowing: of the ``SEED_WORDS``-word pieces in each window the
one with the smallest hash is its seed. Equal windows have equal seeds, so
a window whose seed occurs once in the corpus is not repeated. Seeds are few
(about one in thirteen words). Around the seeds that do recur, matches are extended
both ways: all windows that hold the seed are compared by hash.

Common passages have very many holders, so places are never paired. Both
comparisons count how often a hash occurs, which combines before the
shuffle, and keep the place of those that occur once: these are the exceptions, and
everything else is repeated. Equal texts are treated as one text with a weight.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read_table, text_or_empty

LENGTH = 35
SEED_WORDS = 12

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, base, dtype=np.uint64))])


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash of every run of ``size`` numbers, from differences of prefix sums."""
    if len(hashes) < size:
        return np.empty(0, dtype=np.uint64)
    # Rounded up so that few tables are ever built.
    reach = 1 << max(16, len(hashes).bit_length())
    prefix = np.concatenate([[np.uint64(0)], np.cumsum(hashes * _powers(_BASE, reach)[: len(hashes)])])
    return (prefix[size:] - prefix[:-size]) * _powers(pow(_BASE, -1, 2**64), reach)[: len(prefix) - size]


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every run of ``size`` values."""
    span = 1
    while span * 2 <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return pick(values[:-rest], values[rest:]) if rest else values


class Windows:
    """The words of a text, its windows and their seeds."""

    def __init__(self, text: bytes, length: int = LENGTH, seed_words: int = SEED_WORDS) -> None:
        self.words = text.split()
        self.length = length
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter(map(digest, self.words), dtype=np.uint64, count=len(self.words))
        self.hashes = run_hashes(hashes, length)
        if not len(self.hashes):
            self.window_seeds = self.seeds = self.hashes
            return
        pieces = run_hashes(hashes, seed_words)
        pieces = (pieces ^ (pieces >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        pieces ^= pieces >> np.uint64(32)
        span = length - seed_words + 1
        self.window_seeds = sliding(pieces, span, np.minimum)
        # A piece is a seed at its place if it is the smallest of some window there.
        chosen = sliding(np.pad(self.window_seeds, span - 1), span, np.maximum)
        self.seeds = pieces[pieces == chosen]

    def open(self, single_seeds: np.ndarray) -> np.ndarray:
        """Which windows have a seed that occurs elsewhere."""
        return ~np.isin(self.window_seeds, single_seeds)

    def covered(self, repeated: np.ndarray) -> np.ndarray:
        """Which words lie in a repeated window."""
        steps = np.zeros(len(self.words) + 1, dtype=np.int32)
        starts = np.flatnonzero(repeated)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + self.length, -1)
        return np.cumsum(steps[:-1]) > 0


def _numbers(values) -> np.ndarray:
    return np.empty(0, np.uint64) if values is None else np.asarray(values, dtype=np.int64).view(np.uint64)


def _seeds(texts: pd.Series) -> pd.Series:
    return pd.Series([Windows(t).seeds.view(np.int64) for t in texts])


def _open_windows(texts: pd.Series, single_seeds: pd.Series) -> pd.Series:
    found = []
    for text, single in zip(texts, single_seeds):
        windows = Windows(text)
        found.append(windows.hashes[windows.open(_numbers(single))].view(np.int64))
    return pd.Series(found)


def _without_repeats(
    texts: pd.Series, copies: pd.Series, single_seeds: pd.Series, single_windows: pd.Series
) -> pd.DataFrame:
    rows = []
    for text, times, seeds, singles in zip(texts, copies, single_seeds, single_windows):
        windows = Windows(text)
        if times > 1:
            repeated = np.ones(len(windows.hashes), dtype=bool)
        else:
            repeated = windows.open(_numbers(seeds)) & ~np.isin(windows.hashes, _numbers(singles))
        gone = windows.covered(repeated)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
        spans = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]
        kept, at = [], 0
        for span in spans:
            kept += windows.words[at : span["start"]]
            at = span["end"]
        rows.append((len(windows.words), spans, b" ".join(kept + windows.words[at:]).decode()))
    return pd.DataFrame(rows, columns=["n_words", "repeats", "kept"])


def _singles(hashes: DataFrame, name: str) -> DataFrame:
    """Per text the hashes that occur once in the whole corpus. ``hashes``: a, b, copies, hash."""
    return (
        hashes.groupBy("hash")
        # Of a hash that occurs once, the smallest text key is the one it has.
        .agg(F.sum("copies").alias("times"), F.min("a").alias("a"), F.min("b").alias("b"))
        .where("times = 1")
        .groupBy("a", "b")
        .agg(F.collect_list("hash").alias(name))
    )


def text_repeats(docs: DataFrame) -> DataFrame:
    """One row per distinct text with what repeats in it.

    Columns: the text's key ``a``, ``b``; ``n_words``; ``repeats``, the maximal repeated
    passages as word positions (end exclusive); ``kept``, the other words joined
    by one space. NULL counts as the empty text, which has no words.
    """
    seeds_of = F.pandas_udf(_seeds, "array<long>")
    open_windows = F.pandas_udf(_open_windows, "array<long>")
    without_repeats = F.pandas_udf(
        _without_repeats, "struct<n_words: long, repeats: array<struct<start: int, end: int>>, kept: string>"
    )
    rows = docs.select(*repeat_key(), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    seeds = rows.select("a", "b", F.lit(1).alias("copies"), F.explode(seeds_of("text")).alias("hash"))
    single_seeds = _singles(seeds, "seeds").checkpoint()
    # Both branches below read ``marked``; Spark shuffles the texts once for the two.
    marked = (
        rows.groupBy("a", "b")
        .agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
        .join(single_seeds, ["a", "b"], "left")
    )
    windows = marked.select("a", "b", "copies", F.explode(open_windows("text", "seeds")).alias("hash"))
    return (
        marked.join(_singles(windows, "windows"), ["a", "b"], "left")
        .select("a", "b", without_repeats("text", "copies", "seeds", "windows").alias("r"))
        .select("a", "b", "r.*")
    )


def repeat_key() -> tuple:
    """Two numbers that together identify a text."""
    return F.xxhash64(text_or_empty()).alias("a"), F.hash(text_or_empty()).alias("b")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its words outside repeated passages; all rows and other columns stay."""
    kept = text_repeats(docs).select(F.struct("a", "b").alias("key"), "kept").checkpoint()
    rows = docs.select(F.struct("*").alias("row"), F.struct(*repeat_key()).alias("key"))
    others = [F.col("row")[c].alias(c) if c != "text" else F.col("kept").alias("text") for c in docs.columns]
    return rows.join(kept, "key").select(*others)


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of the kept text for every document in ``folder``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    facts = text_repeats(docs).select(
        "a", "b", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")
    )
    return docs.select("doc_id", *repeat_key()).join(facts.checkpoint(), ["a", "b"]).drop("a", "b")
