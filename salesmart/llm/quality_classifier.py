"""Scoring document quality by co-training two views of a document.

One classifier sees the words and signs of the text, the other only the metadata:
source, language and size. Both start from labelled documents. In each round either
view labels the unlabelled documents it is sure about, and these join the
other view's training rows. At the end both are calibrated on labelled rows that
no view has learned from, and a small model weighs them into one score.

A document is good if its quality is 1 and it is not toxic.
"""

from __future__ import annotations

import math
import re
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import beside, read_table, text_or_empty

# Documents read for fitting, chosen by hash; everything is scored.
LABELLED_ROWS = 9_000
UNLABELLED_ROWS = 4_000
ROUNDS = 3
SURE = 0.98
BUCKETS = 1 << 20
# A feature is used if its documents depart from the average by so many standard deviations.
MIN_DEVIATIONS = 4.0
MIN_DOCUMENTS = 4
# Letters that make a word's beginning.
STEM = 4

TOKENS = re.compile(r"[^\W_]+|[^\w\s]+")


def text_features(text: str) -> list[int]:
    """Hashed distinct words, word beginnings and runs of signs, and how far words follow themselves.

    Beginnings let rare forms of a word count like its common ones.
    """
    tokens = TOKENS.findall(text.lower())
    if not tokens:
        return []
    words = set(tokens)
    words |= {f"{w[:STEM]}*" for w in words if len(w) > STEM}
    runs = [len(list(same)) for _, same in groupby(tokens)]
    again = 10 * (len(tokens) - len(runs)) // len(tokens)
    marks = (f"again {again}", f"run {max(runs).bit_length()}")
    return [crc32(t.encode()) % BUCKETS for t in (*words, *marks)]


def metadata_features(source: str | None, lang: str | None, size: int) -> list[int]:
    named = (f"source {source}", f"lang {lang}", f"size {size.bit_length()}")
    return [crc32(n.encode()) % BUCKETS for n in named]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_dense(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression with a leading intercept, by Newton's method; for few columns."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([1e-3, *[penalty] * (x.shape[1] - 1)])
    for _ in range(25):
        p = _logistic(x @ weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge
        weights += np.linalg.solve(curve, x.T @ (y - p) - ridge @ weights)
    return weights


class View:
    """A logistic classifier over hashed features of which only telling ones are used."""

    def __init__(self, features: list[np.ndarray], good: np.ndarray) -> None:
        rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
        columns = np.concatenate([np.empty(0, np.int64), *features]).astype(np.int64)
        share = good.mean()
        holders = np.bincount(columns, minlength=BUCKETS)
        above = np.bincount(columns, weights=good[rows] - share, minlength=BUCKETS)
        deviations = np.abs(above) / np.sqrt(np.maximum(holders, 1) * max(share * (1 - share), 1e-9))
        chosen = np.flatnonzero((deviations >= MIN_DEVIATIONS) & (holders >= MIN_DOCUMENTS))
        place = np.full(BUCKETS, -1)
        place[chosen] = np.arange(len(chosen))
        used = place[columns] >= 0
        rows, columns = rows[used], place[columns[used]]
        weights, bias = np.zeros(len(chosen)), math.log((share + 1e-3) / (1 - share + 1e-3))
        past, past_bias = np.full(len(chosen), 1e-6), 1e-6
        for _ in range(300):
            error = good - _logistic(bias + np.bincount(rows, weights=weights[columns], minlength=len(good)))
            slope = np.bincount(columns, weights=error[rows], minlength=len(chosen)) - 0.02 * weights
            past, past_bias = past + slope**2, past_bias + error.sum() ** 2
            weights += 0.5 * slope / np.sqrt(past)
            bias += 0.5 * error.sum() / math.sqrt(past_bias)
        self.weights = dict(zip(chosen.tolist(), weights.tolist()))
        self.bias = bias
        self.scale = np.array([0.0, 1.0])

    def raw(self, features) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features)

    def calibrate(self, features: list[np.ndarray], good: np.ndarray) -> None:
        """Fit the line from raw scores to log-odds on rows the view has not learned from."""
        self.scale = fit_dense(np.array([[self.raw(f.tolist())] for f in features]), good, 0.01)

    def log_odds(self, features) -> float:
        return float(np.clip(self.scale[0] + self.scale[1] * self.raw(features), -12, 12))


class CoTrained:
    """Two views that taught each other, and the weights that combine them."""

    def __init__(self, views: list[list[np.ndarray]], good: np.ndarray) -> None:
        """``views``: features per view and document; ``good``: 1, 0 or NaN for unlabelled. Rows in random order."""
        labelled = np.flatnonzero(~np.isnan(good))
        held, taught = labelled[::3], np.setdiff1d(labelled, labelled[::3])
        pool = np.flatnonzero(np.isnan(good))
        pick = lambda view, rows: [view[i] for i in rows]
        lessons: list[dict[int, float]] = [{}, {}]
        for turn in range(ROUNDS + 1):
            self.views = []
            for view, extra in zip(views, lessons):
                rows = np.concatenate([taught, np.array(list(extra), dtype=np.int64)])
                model = View(pick(view, rows), np.concatenate([good[taught], list(extra.values())]))
                model.calibrate(pick(view, held), good[held])
                self.views.append(model)
            if turn < ROUNDS:
                for teacher, pupil in ((0, 1), (1, 0)):
                    for i in pool:
                        p = _logistic(np.float64(self.views[teacher].log_odds(views[teacher][i].tolist())))
                        if max(p, 1 - p) >= SURE:
                            lessons[pupil][int(i)] = float(p > 0.5)
        odds = [[m.log_odds(v[i].tolist()) for m, v in zip(self.views, views)] for i in held]
        self.mix = fit_dense(np.array(odds), good[held], 0.01)
        # With the scales settled, the held-out rows can teach as well.
        for n, (view, extra) in enumerate(zip(views, lessons)):
            rows = np.concatenate([labelled, np.array(list(extra), dtype=np.int64)])
            final = View(pick(view, rows), np.concatenate([good[labelled], list(extra.values())]))
            final.scale, self.views[n] = self.views[n].scale, final

    def scores(self, features: tuple[list[int], list[int]]) -> tuple[float, float, float]:
        """Probability of being good: by text, by metadata, by both."""
        odds = [view.log_odds(f) for view, f in zip(self.views, features)]
        both = self.mix[0] + self.mix[1] * odds[0] + self.mix[2] * odds[1]
        return tuple(float(p) for p in _logistic(np.array([*odds, both])))


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of the fitting rows in random order, with ``good`` (NULL for unlabelled ones)."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labels = labels.where("doc_id is not null and quality is not null")
    labelled = labels.groupBy("doc_id").agg(F.min(good.cast("double")).alias("good"))
    first = lambda df, n: df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    others = docs.select("doc_id").where("doc_id is not null").distinct().join(labelled, "doc_id", "left_anti")
    chosen = first(labelled, LABELLED_ROWS).unionByName(
        first(others, UNLABELLED_ROWS).withColumn("good", F.lit(None).cast("double"))
    )
    # Bounded by the two limits.
    return docs.join(F.broadcast(chosen), "doc_id")


def fit_classifier(docs: DataFrame, labels: DataFrame) -> CoTrained | None:
    """Co-train on a bounded sample; None unless there are both good and bad labelled documents."""

    @F.pandas_udf("array<int>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(text_features(t), dtype=np.int32) for t in texts])

    @F.pandas_udf("array<int>")
    def facts(sources: pd.Series, langs: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([np.array(metadata_features(*r), dtype=np.int32) for r in zip(sources, langs, sizes)])

    text = text_or_empty()
    sample = _sample(docs.select("doc_id", "text", "source", "lang"), labels).select(
        F.xxhash64("doc_id", "text").alias("order"),
        "good",
        words(text).alias("words"),
        facts("source", "lang", F.length(text)).alias("facts"),
    )
    # Arrow keeps the features as flat numbers; as Python objects they would take ten times the memory.
    table = sample.orderBy("order").limit(LABELLED_ROWS + UNLABELLED_ROWS).drop("order").toArrow()
    good = table["good"].to_numpy()
    if min((good == 1).sum(), (good == 0).sum()) < 3:
        return None

    def features(name: str) -> list[np.ndarray]:
        return [part for c in table[name].chunks for part in np.split(c.flatten().to_numpy(), np.cumsum(c.value_lengths())[:-1])]

    return CoTrained([features("words"), features("facts")], good)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality``: ``text_score``, ``metadata_score``, ``score`` (chances of being good) and ``kept``.

    ``docs`` needs doc_id, text, source and lang; all rows and columns stay, but a column ``quality`` is replaced. Where
    the labels do not hold both good and bad documents, scores are NULL and all is kept.
    """
    model = fit_classifier(docs, labels)

    @F.pandas_udf("struct<text_score: double, metadata_score: double, score: double>")
    def score(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> pd.DataFrame:
        rows = (
            model.scores((text_features(t), metadata_features(s, g, len(t)))) for t, s, g in zip(texts, sources, langs)
        )
        return pd.DataFrame(rows, columns=["text_score", "metadata_score", "score"])

    none = F.lit(None).cast("double")
    scores = (
        F.struct(none.alias("text_score"), none.alias("metadata_score"), none.alias("score"))
        if model is None
        else score(text_or_empty(), "source", "lang")
    )
    return docs.select(F.struct("*").alias("row"), scores.alias("s")).select(
        *beside(docs, "quality"),
        F.struct("s.*", F.coalesce(F.col("s.score") >= 0.5, F.lit(True)).alias("kept")).alias("quality"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are more likely good than not; columns stay as they are."""
    plain = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("row"))
    return score_documents(plain, labels).where("quality.kept").select("row.*")


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document in ``folder``, learned from its labels."""
    scored = score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", "quality.*")
