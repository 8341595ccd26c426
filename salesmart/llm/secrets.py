"""Finding credentials in texts with a trigram index.

A regular expression that must match certain literal text can only match where
all three-letter pieces of that text occur. From each rule's expression follows
a Boolean trigram query: every required stretch (AND) has alternatives (OR),
each with its trigrams (AND). Texts are indexed in blocks, as they stream
through the tasks: the postings of a block list which of its texts hold a
trigram. Intersecting and uniting postings leaves few texts to verify with the
expression itself. Rules without a mandatory trigram read every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _parser as parser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read_table, text_or_empty

# Rules in the order in which ties are listed: name, expression, group that must reach a length, that length.
RULES = [
    ("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    ("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    ("code_host", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    ("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
]
BASE = ("assign", "access", "hex")

# Alternatives of one stretch beyond this number end the stretch.
MAX_ALTERNATIVES = 64

Stretch = set[str]


def _stretches(tokens) -> tuple[list[Stretch], Stretch | None]:
    """What a parsed expression requires: closed stretches, and the exact strings it matches (None if unbounded)."""
    done: list[Stretch] = []
    now: Stretch = {""}
    whole = True
    for op, arg in tokens:
        inner: list[Stretch] = []
        exact: Stretch | None = None
        if op is parser.LITERAL:
            exact = {chr(arg).lower()}
        elif op is parser.IN and all(o is parser.LITERAL for o, _ in arg):
            exact = {chr(a).lower() for _, a in arg}
        elif op is parser.SUBPATTERN:
            inner, exact = _stretches(arg[-1])
        elif op is parser.BRANCH:
            parts = [_stretches(p)[1] for p in arg[1]]
            exact = None if None in parts else set().union(*parts)
        elif op is parser.MAX_REPEAT:
            low, high, repeated = arg
            inner, exact = _stretches(repeated)
            if low == 0:
                inner, exact = [], ({""} | exact if high == 1 and exact is not None else None)
            elif (low, high) != (1, 1):
                exact = None
        if exact is not None and len(now) * len(exact) <= MAX_ALTERNATIVES:
            now = {a + b for a in now for b in exact}
            continue
        done += [now, *inner]
        now, whole = {""}, False
    return (done, now) if whole else ([*done, now], None)


def trigram_query(expression: str) -> list[list[frozenset[str]]]:
    """Trigrams that any match of ``expression`` implies, in lower case: all of (any of (all of))."""
    done, exact = _stretches(parser.parse(expression))
    stretches = done + ([exact] if exact is not None else [])
    query = []
    for stretch in stretches:
        if all(len(s) >= 3 for s in stretch):
            any_of = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in stretch}
            # An alternative that asks for more than another one adds nothing.
            query.append([all_of for all_of in any_of if not any(other < all_of for other in any_of)])
    return query


class SecretScanner:
    """Finds the spans of all rules in blocks of texts."""

    def __init__(self, rules: list[tuple[str, str, int, int]] = RULES) -> None:
        self.rules = [(name, re.compile(x, re.ASCII), trigram_query(x), group, least) for name, x, group, least in rules]
        self.trigrams = sorted({t for *_, query, _, _ in self.rules for any_of in query for all_of in any_of for t in all_of})

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Per text the (start, rule number, end) of every secret, in order; code points, end exclusive."""
        lowered = [t.lower() for t in texts]
        postings = {tri: {i for i, t in enumerate(lowered) if tri in t} for tri in self.trigrams}
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, (_, expression, query, group, least) in enumerate(self.rules):
            candidates = set(range(len(texts)))
            for any_of in query:
                candidates &= set().union(*(set.intersection(*(postings[t] for t in all_of)) for all_of in any_of))
            for i in candidates:
                for m in expression.finditer(texts[i]):
                    if m.end(group) - m.start(group) >= least:
                        found[i].append((m.start(), number, m.end()))
        return [sorted(f) for f in found]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end) in order of start, then of the rules.

    Whole texts are searched; NULL and empty texts get an empty array. Matches
    of one rule never overlap; those of different rules may.
    """
    names = [r[0] for r in RULES]

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = SecretScanner()
        for texts in batches:
            spans = scanner.spans(texts.tolist())
            yield pd.Series([[{"kind": names[k], "start": s, "end": e} for s, k, e in found] for found in spans])

    return docs.withColumn("secrets", scan(text_or_empty()))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document in ``folder``: counts per main kind, all spans and a digest of the main ones."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
