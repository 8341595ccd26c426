"""Finding periodic runs of words: stretches that repeat one short passage again and again.

The words of a text are read once, from first to last. An earlier occurrence of the
current word, ``lag`` words back, lengthens the match of that lag by one word: matches are
diagonals of the table that compares the text with itself, and only those that
are growing are kept. When a word ends a diagonal that is long enough, the run is complete.

A frequent word has many earlier occurrences. A run matches at its lag for several
periods, so it is enough to open a diagonal of a lag at every few words: word i looks back
less than the largest power of two that divides i, and the start of the match is then
read off the words before. All words together look back n/2 * log2(n) places at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 6
MIN_REPEATS = 4


def previous_places(words: list[bytes]) -> list[int]:
    """For each word the place of its last occurrence before, or -1."""
    last: dict[bytes, int] = {}
    places = []
    for i, word in enumerate(words):
        places.append(last.get(word, -1))
        last[word] = i
    return places


def periodic_runs(words: list[bytes], min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """The (start, length, period) of every run, in order of start, then period.

    A run is a stretch with smallest period ``period`` that no neighbouring word extends.
    It has ``min_length`` words or more and repeats its period ``min_repeats`` times or more
    (3 at least, so that no run falls between the words that look back).
    """
    if min_repeats < 3:
        raise ValueError("runs must repeat their period three times or more")
    n = len(words)
    previous = previous_places(words)
    places, before = np.arange(n), np.array(previous, dtype=np.int64)
    openings = np.flatnonzero((before >= 0) & (places - before < (places & -places))).tolist()
    runs: list[tuple[int, int, int]] = []
    starts: dict[int, int] = {}  # lag of each growing diagonal -> first word of its stretch

    def close(lags: list[int], end: int) -> None:
        found: set[int] = set()
        for lag in sorted(lags):
            start = starts.pop(lag)
            # A longer lag over the same stretch is a multiple of its period.
            if end - start >= max(min_length, min_repeats * lag) and start not in found:
                found.add(start)
                runs.append((start, end - start, lag))

    following = 0
    i = openings[0] if openings else n
    while i < n:
        ended = [lag for lag in starts if words[i] != words[i - lag]]
        if ended:
            close(ended, i)
        if following < len(openings) and openings[following] == i:
            following += 1
            reach, place = i & -i, previous[i]
            periodic = [(lag, start) for lag, start in starts.items() if i - start >= 2 * lag]
            while place >= 0 and i - place < reach:
                lag = i - place
                # Where a shorter lag keeps matching, its multiples match just as long and add nothing.
                if lag not in starts and not any(lag % known == 0 and start <= place for known, start in periodic):
                    start = place
                    while start > 0 and words[start - 1] == words[start - 1 + lag]:
                        start -= 1
                    starts[lag] = start
                    if i - start >= 2 * lag:
                        periodic.append((lag, start))
                place = previous[place]
        if starts:
            i += 1
        else:
            i = openings[following] if following < len(openings) else n
    close(list(starts), n)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run contains after its first period."""
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)] if runs else words


def find_runs(text: Column) -> Column:
    """Struct of ``runs``, an array of (start, length, period) in words, and ``collapsed``.

    ``collapsed`` holds the words that are left when each run is cut to one period, joined
    by one space. Words are separated by ASCII white space. NULL, empty and blank
    texts have no runs and an empty ``collapsed``.
    """

    @F.pandas_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for t in texts:
                words = t.split()
                runs = periodic_runs(words)
                listed = [{"start": s, "length": n, "period": p} for s, n, p in runs]
                rows.append((listed, b" ".join(without_repeats(words, runs)).decode()))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return find(F.coalesce(text.cast("binary"), F.lit(b"")))


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): how many runs its text has, the longest one, and digests.

    The longest run (``start``, ``length``, ``period``, all in words, and the repeats in
    thousandths) is the first of those with the greatest length; it is NULL without runs. The
    digests are of all runs, one ``start,length,period`` line each, and of the collapsed text.
    """
    found = docs.select("doc_id", find_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Runs are in order of start and period, so the greatest length with the smallest negated place wins.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    line = lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string"))
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))))
    start, length, period = -F.col("longest.s"), F.col("longest.length"), -F.col("longest.p")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
