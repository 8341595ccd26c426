"""Periodic runs against a search of all periods and places."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from salesmart.llm import periodic_runs


def all_runs(words, least=6, times=4):
    """Every maximal stretch for every period, kept if no smaller period fits it."""
    found = []
    for period in range(1, len(words) // times + 1):
        i = period
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start = i - period
            smaller = any(all(words[k] == words[k - q] for k in range(start + q, end)) for q in range(1, period))
            if end - start >= max(least, times * period) and not smaller:
                found.append((start, end - start, period))
            i = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(draw: random.Random) -> list[bytes]:
    n, letters = draw.randrange(70), draw.choice([1, 2, 2, 3, 5])
    words = [b"w%d" % draw.randrange(letters) for _ in range(n)]
    if n > 8 and draw.random() < 0.7:
        start = draw.randrange(n)
        period = draw.randrange(1, max(2, (n - start) // 3))
        words = [words[i if i < start else start + (i - start) % period] for i in range(n)]
        if draw.random() < 0.5:
            words[draw.randrange(n)] = b"other"
    return words


@pytest.mark.parametrize("least,times", [(6, 4), (1, 3), (20, 5)])
def test_runs_match_a_full_search(least, times):
    draw = random.Random(times)
    total = 0
    for _ in range(2500):
        words = repetitive(draw)
        want = all_runs(words, least, times)
        assert periodic_runs.periodic_runs(words, least, times) == want
        total += len(want)
    assert total > 500


def test_long_texts_of_few_words_stay_cheap():
    draw = random.Random(1)
    assert periodic_runs.periodic_runs([b"a"] * 100_000) == [(0, 100_000, 1)]
    assert periodic_runs.periodic_runs([b"%d" % draw.randrange(2) for _ in range(100_000)])
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs([b"a"], min_repeats=2)


def test_report(spark):
    draw = random.Random(9)
    texts = [None, "", " \n ", "one", "a b " * 5000, "x " + "p q r " * 4 + "p end end end end end end end"]
    texts += [b" \t".join(repetitive(draw)).decode() for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 0, "r") for i, t in enumerate(texts)] + [(3, "one", 0, "r")], "doc_id long, text string, start int, runs string")
    report = periodic_runs.run_report(docs).collect()
    assert len(report) == len(texts) + 1
    for r in report:
        words = (texts[r["doc_id"]] or "").encode().split()
        runs = all_runs(words) if len(words) < 1000 else [(0, 10_000, 2)]
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2])) if runs else (None,) * 3
        repeats = longest[1] * 1000 // longest[2] if runs else None
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        listed = "".join("%d,%d,%d\n" % run for run in runs).encode()
        assert tuple(r)[1:] == (len(runs), *longest, repeats, sha256(listed).hexdigest(), sha256(kept).hexdigest())
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
