"""Periodic runs against a comparison of all words at every distance, on small texts
made up for the tests."""

import hashlib
import random

from loomkit.llm import periodic_runs, queries

DOCS = "doc_id long, text string, runs int, n_words string"


def brute(words):
    """Start, length and smallest period of every run."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q) and end > start:
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def odd_texts(n=150):
    random.seed(11)
    texts = [None, "", " \n ", "a", "a " * 5, "a b " * 6, "ab " * 70_000, "x y z\n" * 9 + "x", "É é " * 4]
    for _ in range(n):
        letters = random.choice(["ab", "abc", "abcdefghijklmnopqrstuvwxyz"])
        words = random.choices(letters, k=random.choice([3, 20, 150]))
        for _ in range(random.randrange(3)):
            at, period = random.randrange(len(words)), random.randint(1, 12)
            words[at:at] = (words[at:at + period] * 7)[:random.randint(1, 60)]
        texts.append(random.choice([" ", "\n", "\t "]).join(words))
    return texts + texts[-3:]


def test_runs_match_brute_force(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCS)
    rows = periodic_runs.find_runs(docs.repartition(3)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [w.decode() for w in (texts[row["doc_id"]] or "").encode().split()]
        runs = brute(words) if len(words) < 10_000 else [(0, len(words), 1)]
        assert row["n_words"] == len(words) and list(map(tuple, row["runs"])) == runs
        assert row["collapsed"] == collapsed(words, runs)


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b " * 4, 1, "x")] * 2, DOCS)
    assert [list(map(tuple, r["runs"])) for r in periodic_runs.find_runs(docs).collect()] == [[(0, 8, 2)]] * 2
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_run_digests(spark):
    texts = odd_texts(40)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts) if len(t or "") < 10_000], DOCS)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for row in queries.repeated_runs(docs).collect():
        words = [w.decode() for w in (texts[row["doc_id"]] or "").encode().split()]
        runs = brute(words)
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        listed = "".join("{},{},{}\n".format(*r) for r in runs)
        assert tuple(row)[1:] == (len(runs), *top, 1000 * top[1] // top[2] if runs else None,
                                  digest(listed), digest(collapsed(words, runs)))
