"""Language-model scores against the model's formula, word by word, on small texts made
up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loomkit.llm import backoff_lm as lm

DOCS = "doc_id long, text string, trains boolean, shelf int, score string"


def odd_docs():
    random.seed(2)
    words = [f"w{int(random.expovariate(0.1))}" for _ in range(400)]
    texts = [None, "", "  ", "One", "ONE one É é", "w1 " * 30_000]
    texts += [" ".join(random.choices(words, k=random.choice([1, 8, 90]))) for _ in range(80)]
    texts += [texts[-1]] * 4
    return [(i, t, (None, True, True, False)[i % 4], 1, "x") for i, t in enumerate(texts)]


def model_of(rows, order):
    """Tokens of each text, and the probability of a token after others by the formula."""
    tokens = [[w.decode() for w in (t or "").encode().lower().split()] + [None] for _, t, *_ in rows]
    count = Counter(tuple(x[i:i + k]) for x, row in zip(tokens, rows) if row[2]
                    for k in range(1, order + 1) for i in range(len(x) - k + 1))
    single = [n for gram, n in count.items() if len(gram) == 1]

    def chance(before, token):
        if not before:
            return (count[token,] + lm.ADDED) / (sum(single) + lm.ADDED * (len(single) + 1))
        return (count[*before, token] + lm.PULL * chance(before[1:], token)) / (count[before] + lm.PULL)

    return tokens, count, chance


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_formula(spark, monkeypatch, order):
    monkeypatch.setattr(lm, "SHELF_BYTES", 30_000)
    rows = odd_docs()
    tokens, count, chance = model_of(rows, order)
    got = lm.score_texts(spark.createDataFrame(rows, DOCS), F.col("trains"), order=order).collect()
    assert len(got) == len(rows)
    for row in got:
        text = tokens[row["doc_id"]]
        known = sum(count[t,] > 0 for t in text)
        assert (row["n_tokens"], row["n_known"]) == (len(text), known)
        for length, name in ((1, "base_score"), (order, "score")):
            seen = {}
            for i, t in enumerate(text):
                key = tuple(text[max(0, i - length + 1):i]), t
                seen[key] = seen.get(key, 0) + 1
            want = sum(n * math.log10(chance(*key)) for key, n in seen.items())
            assert row[name] == pytest.approx(want, rel=1e-9)


def test_chances_add_up():
    """After any words, the known tokens and one unknown one share a probability of 1."""
    rows = odd_docs()
    _, count, chance = model_of(rows, 3)
    known = [gram[0] for gram in count if len(gram) == 1]
    for before in [(), ("w1",), ("w1", "w1"), ("w3", "w2")]:
        assert sum(chance(before, t) for t in [*known, "never seen"]) == pytest.approx(1)


def test_lanes_equal_one_walk():
    texts = pa.array([t for _, t, *_ in odd_docs() if len(t or "") < 10_000])

    def listed(grams):
        return np.concatenate([k[w] for k, w in zip(grams.keys, grams.whole)])

    grams = lm.Grams(texts, 3)
    keys, counts = np.unique(listed(grams)), Counter(listed(lm.Grams(texts[:40], 3)).tolist())
    automaton = lm.Automaton(grams, np.array([counts[k] for k in keys.tolist()]), lm.Model(3, 1000, 100))
    assert automaton.walk(3, lanes=64) == pytest.approx(automaton.walk(3, lanes=1))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(odd_docs(), DOCS)
    untrained = lm.score_texts(docs, F.lit(False)).select("n_known", "train_tokens", "base_score").distinct()
    assert list(map(tuple, untrained.collect())) == [(0, 0, 0.0)]
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0
