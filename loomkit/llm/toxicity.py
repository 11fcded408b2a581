"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other, and each later model also
sees the probabilities of the earlier ones.  In training those probabilities
come from models that did not see the row (out of fold), so that the chain
learns how far it can trust them."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.session import ship_package

#: Labelled documents that the models are fitted on, chosen by hash.
MOST_LABELLED = 8_000
#: Words that the models see: those most telling of any category.
FEATURES = 400
FOLDS = 5
LETTERS = re.compile(r"[^\W\d_]+")

#: Words that mark the two finer categories of a document labelled as toxic.
CATEGORY_WORDS = {
    "insult": "idiot moron stupid loser clown fool dumb jerk".split(),
    "contempt": "scum trash worthless pathetic disgusting vermin filth garbage".split(),
}


class Chain(NamedTuple):
    """Fitted models: ``words`` to columns, one weight row per category (words,
    earlier categories, bias) and the last category's threshold."""

    categories: list[str]
    words: dict[str, int]
    weights: list[np.ndarray]
    threshold: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """A column of probabilities per category for rows of word indicators."""
        known = np.empty((len(x), 0), np.float32)
        for w in self.weights:
            known = np.column_stack([known, _probability(np.column_stack([x, known]), w)])
        return known


def word_set(text: str) -> set[str]:
    return set(LETTERS.findall(text.lower()))


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, decay: float = 1.0, steps: int = 12) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    penalty = np.full(x.shape[1], decay)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + np.diag(penalty)
        change = np.linalg.solve(curve, slope)
        w -= change
        if np.abs(change).max() < 1e-6:
            break
    return w


def fit_chain(sets: list[set[str]], labels: dict[str, np.ndarray]) -> Chain:
    """Fit one model per category in the order given; the last one decides.
    ``sets`` holds each document's words."""
    categories, n = list(labels), len(sets)
    totals: dict[str, int] = {}
    for words in sets:
        for w in words:
            totals[w] = totals.get(w, 0) + 1
    telling: dict[str, float] = {}
    for y in labels.values():
        inside: dict[str, int] = {}
        for i in np.flatnonzero(y):
            for w in sets[i]:
                inside[w] = inside.get(w, 0) + 1
        rate = y.mean() if n else 0.0
        for w, k in inside.items():  # how far the count lies above chance, in standard errors
            spread = (k - totals[w] * rate) / np.sqrt(totals[w] * rate * (1 - rate) + 1)
            telling[w] = max(telling.get(w, 0.0), spread)
    chosen = sorted(telling, key=lambda w: (-telling[w], w))[:FEATURES]
    columns = {w: i for i, w in enumerate(chosen)}
    x = indicators(sets, columns)

    fold = np.arange(n) % FOLDS
    known = np.empty((n, 0))
    weights = []
    for name in categories:
        y, seen = labels[name].astype(np.float64), np.column_stack([x, known])
        guess = np.zeros(n)
        for k in range(FOLDS):
            if (fold == k).any():
                guess[fold == k] = _probability(seen[fold == k], fit_logistic(seen[fold != k], y[fold != k]))
        weights.append(fit_logistic(seen, y))
        known = np.column_stack([known, guess])
    return Chain(categories, columns, weights, _threshold(known[:, -1], labels[categories[-1]]))


def _threshold(guess: np.ndarray, truth: np.ndarray) -> float:
    """The cut with the best F1 on the out-of-fold probabilities."""
    if not truth.any():
        return 1.0
    order = np.argsort(-guess, kind="stable")
    hits = np.cumsum(truth[order])
    f1 = 2 * hits / (np.arange(1, len(guess) + 1) + truth.sum())
    best = int(f1.argmax())
    after = guess[order[best + 1]] if best + 1 < len(guess) else 0.0
    return float((guess[order[best]] + after) / 2)


def indicators(sets: list[set[str]], columns: dict[str, int]) -> np.ndarray:
    x = np.zeros((len(sets), len(columns)), np.float32)
    for row, words in zip(x, sets):
        row[[columns[w] for w in words if w in columns]] = 1
    return x


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, a probability per category
    (``insult``, ``contempt``, ``toxic``) and ``is_toxic``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values are ignored.
    Its finer categories are toxic documents with a word of the category.  At
    most ``MOST_LABELLED`` labelled documents, picked by hash, are brought to
    the driver to fit the chain; every document is scored over its whole text.
    Null and empty texts have no words.  Without toxic labels nothing is toxic."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    some = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("labelled_id"), "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    words = F.array_join(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))), " ")
    rows = texts.join(F.broadcast(some), F.col("doc_id") == F.col("labelled_id")).select(
        "labelled_id", words.alias("words"), "toxic").toPandas().sort_values("labelled_id", ignore_index=True)
    toxic = rows["toxic"].to_numpy() == 1
    held = [set(map(sys.intern, t.split())) for t in rows["words"]]  # documents share their words
    marks = {name: toxic & np.array([not w.isdisjoint(own) for w in held], bool)
             for name, own in CATEGORY_WORDS.items()}
    shared = spark.sparkContext.broadcast(fit_chain(held, marks | {"toxic": toxic}))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chain = shared.value
        for frame in frames:
            found = chain.predict(indicators([word_set(t) for t in frame["text"]], chain.words))
            out = pd.DataFrame(found.astype(np.float64), columns=chain.categories)
            out.insert(0, "doc_id", frame["doc_id"].array)
            out["is_toxic"] = found[:, -1] >= chain.threshold
            yield out

    kind = dict(texts.dtypes)["doc_id"]
    return texts.mapInPandas(
        score, f"doc_id {kind}, insult double, contempt double, toxic double, is_toxic boolean")
