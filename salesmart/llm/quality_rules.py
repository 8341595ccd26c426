"""Quality rules learned from labelled documents as an ordered decision list.

Every text is reduced to a few statistics with built-in functions. Sequential
covering learns rules that recognise bad documents: a rule starts with no
condition and grows by the threshold that best separates bad from good, is
pruned on rows held back from growing, and then the rows it covers are set
aside and the next rule is learned. The list is emitted as one conditional
expression, so applying it costs no more than a filter and can be read and edited.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import let, read_table, text_or_empty, window_hashes, words_of

REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Labelled documents read by the learner, chosen by hash.
SAMPLE_ROWS = 20_000
MAX_RULES = 12
MAX_CONDITIONS = 4
# Share of bad documents among the held-back rows a rule covers, below which it is rejected.
MIN_PRECISION = 0.95

FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "exclamation_share": "n_exclamations / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
    "follower_share": "n_followers / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "n_words": "double(n_words)",
}

# (feature, "<=" or ">", threshold); a rule holds if all its conditions do.
Condition = tuple[str, str, float]
Rule = list[Condition]


def _repeat_words(words: Column, size: int = REPEAT_WORDS) -> Column:
    """Words lying in a window of ``size`` words that occurs twice or more in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, k, other: F.coalesce(F.get(s, k)["h"] == F.get(s, other)["h"], F.lit(False))
        starts = let(
            placed,
            lambda s: F.array_sort(
                F.transform(
                    F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda k: same(s, k, k - 1) | same(s, k, k + 1)),
                    lambda k: F.get(s, k)["i"],
                )
            ),
        )
        # A window covers up to the next one's start, the last one all its words.
        steps = let(
            starts,
            lambda p: F.transform(p, lambda at, k: F.least(F.lit(size), F.coalesce(F.get(p, k + 1) - at, F.lit(size)))),
        )
        return F.aggregate(steps, F.lit(0), lambda n, step: n + step)

    return let(
        window_hashes(words, size),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts over the whole text; a NULL text has no words and all counts zero."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    words = docs.select("doc_id", text.alias("text"), words_of(text).alias("words"), lines.alias("lines"))
    followers = let(
        F.col("words"), lambda w: F.size(F.filter(w, lambda word, i: (i > 0) & (word == F.get(w, i - 1))))
    )
    count = lambda c: c.cast("long")
    return words.select(
        "doc_id",
        count(F.size("words")).alias("n_words"),
        count(F.length(F.array_join("words", ""))).alias("word_chars"),
        count(F.regexp_count("text", F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
        count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        count(_repeat_words(F.col("words"))).alias("n_repeat_words"),
        count(F.size("lines")).alias("n_lines"),
        count(F.size(F.array_distinct("words"))).alias("n_distinct"),
        count(followers).alias("n_followers"),
        count(F.regexp_count("text", F.lit("!"))).alias("n_exclamations"),
        count(F.regexp_count("text", F.lit("[A-Z]"))).alias("n_capitals"),
    )


def _holds(row: dict, rule: Rule) -> bool:
    return all(row[f] <= at if side == "<=" else row[f] > at for f, side, at in rule)


def _best_condition(rows: list[tuple[dict, bool]]) -> tuple[float, Condition | None]:
    """The threshold with the greatest information gain for the bad rows (FOIL's measure)."""
    bad, total = sum(b for _, b in rows), len(rows)
    before = math.log2(bad / total)
    best: tuple[float, Condition | None] = (0.0, None)
    for feature in FEATURES:
        ordered = sorted((row[feature], is_bad) for row, is_bad in rows)
        seen_bad = 0
        for i in range(1, total):
            seen_bad += ordered[i - 1][1]
            low, high = ordered[i - 1][0], ordered[i][0]
            if low == high:
                continue
            for side, b, n in (("<=", seen_bad, i), (">", bad - seen_bad, total - i)):
                if b:
                    gain = b * (math.log2(b / n) - before)
                    if gain > best[0]:
                        best = (gain, (feature, side, (low + high) / 2))
    return best


def learn_rules(rows: list[tuple[dict, bool]]) -> list[Rule]:
    """An ordered list of rules for bad documents. ``rows``: features by name, and whether the document is bad.

    Rows are dealt to growing and pruning by position (two to one), so the order should be random.
    Without bad or without good rows there is nothing to separate and no rule.
    """
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
        rule: Rule = []
        covered = grow
        while len(rule) < MAX_CONDITIONS and any(b for _, b in covered) and not all(b for _, b in covered):
            _, condition = _best_condition(covered)
            if condition is None:
                break
            rule.append(condition)
            covered = [r for r in covered if _holds(r[0], [condition])]

        def worth(candidate: Rule) -> float:
            hit = [b for row, b in prune if _holds(row, candidate)]
            return (2 * sum(hit) - len(hit)) / len(hit) if hit else -1.0

        pruned = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=[])
        if not pruned or worth(pruned) < 2 * MIN_PRECISION - 1:
            break
        rules.append(pruned)
        rows = [r for r in rows if not _holds(r[0], pruned)]
    return rules


def rules_column(rules: list[Rule]) -> Column:
    """The decision list as an expression over the features: false where a rule holds, else true."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        tests = [F.col(f) <= at if side == "<=" else F.col(f) > at for f, side, at in rule]
        verdict = F.when(reduce(and_, tests), F.lit(False)).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Statistics of every document with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ten words, or over a fifth of the words lie in repeated windows.
    ``kept``: false for those, else the verdict of a decision list learned from up to ``sample_rows``
    rows of ``labels`` (``doc_id``, ``quality``; NULLs are passed over). Without labels the list is empty.
    """
    statistics = text_statistics(docs).checkpoint()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    featured = statistics.select("*", failed.alias("base_failed"), F.struct(*[F.expr(x).alias(name) for name, x in FEATURES.items()]).alias("f"))
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_rows)
    )
    # The list only has to judge what the fixed limits let through.
    labelled = featured.where("not base_failed").join(sample, "doc_id").select("f", "quality").orderBy(F.xxhash64("f")).limit(sample_rows)
    rules = learn_rules([(r["f"].asDict(), r["quality"] == 0) for r in labelled.collect()])
    verdict = rules_column([[(f"f.{f}", side, at) for f, side, at in rule] for rule in rules])
    return featured.select(*statistics.columns, "base_failed", (~F.col("base_failed") & verdict).alias("kept"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document in ``folder``, by rules learned from its labels."""
    judged = judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
