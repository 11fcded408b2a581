"""Vector codes against a search of every entry, on small vectors made up for the tests."""

import hashlib

import numpy as np

from loomkit.llm import queries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector int"


def brute(vectors, parts, entries, rounds=2):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = np.floor(np.asarray(vectors, np.float64) * 256).astype(np.int64)
    codes, error, books = [], np.zeros(len(whole), np.int64), []
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for r in range(rounds + 1):
            squares = ((part[:, None] - book) ** 2).sum(2)
            near = squares.argmin(1)
            for e in range(len(book) if r < rounds else 0):
                if (near == e).any():
                    book[e] = part[near == e].sum(0) // (near == e).sum()
        codes.append(near)
        error += squares.min(1)
        books.append(book)
    return np.stack(codes, 1), error, books


def test_pruned_search_equals_full_search():
    rng = np.random.default_rng(3)
    for spread in (2, 30, 3_000_000):  # many ties, few, and components that need 64-bit integers
        points, book = rng.integers(-spread, spread, (3000, 4)), rng.integers(-spread, spread, (40, 4))
        squares = ((points[:, None] - book) ** 2).sum(2)
        near, least = vector_codes.nearest(points, book)
        assert (near == squares.argmin(1)).all() and (least == squares.min(1)).all()
        for home in (near, rng.integers(0, 40, 3000)):
            again, distance = vector_codes.nearest(points, book, home.astype(np.uint8))
            assert (again == near).all() and (distance == least).all()


def test_codes_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.3, (300, 16)).astype(np.float32).tolist()
    vectors[20:60] = [vectors[20]] * 40
    rows = [(i, v, None if i % 3 else i % 2, "x", 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x", 1), (901, [None] * 16, 1, "x", 1), (902, [float("nan")] * 16, 1, "x", 1),
           (903, [float("-inf")] * 16, 1, "x", 1), (904, [1.0], 1, "x", 1), (905, [], 1, "x", 1)]
    found = vector_codes.compress(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), parts=8, entries=20)
    codes, error, books = brute(vectors, 8, 20)
    assert all((a == b).all() for a, b in zip(found.codebooks, books))
    got = sorted((r["id"], list(r["code"]), r["error"]) for r in found.codes.collect())
    assert got == [(i, codes[i].tolist(), int(error[i])) for i in range(300)]


def test_equal_and_missing_ids(spark):
    rows = [(None, [1.0, 2.0], 1, "x", 1), (5, [0.0, 0.0], 1, "x", 1), (5, [0.0, 0.0], 1, "x", 1)]
    found = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert found.codebooks[1].ravel().tolist() == [0, 0, 512]
    assert sorted((r["id"] or 0, list(r["code"])) for r in found.codes.collect()) == [(0, [2, 2]), (5, [0, 0]), (5, [0, 0])]


def test_empty_table(spark):
    found = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert found.codes.columns == ["id", "label", "code", "error"]
    assert not found.codes.count() and not found.codebooks


def test_code_table_digests(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.3, (100, 32)).astype(np.float32).tolist()
    labels = [None if i % 3 == 0 else i % 2 for i in range(100)]
    spark.createDataFrame([(i, v, labels[i], "x", 1) for i, v in enumerate(vectors)], SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet")
    codes, error, books = brute(vectors, 16, 64)
    values = ",".join(str(x) for book in books for x in book.ravel())
    sums = {label: sum(int(e) for e, x in zip(error, labels) if x == label) for label in set(labels)}
    want = [(i, codes[i].astype(np.uint8).tobytes().hex(), int(error[i]), sums[labels[i]],
             hashlib.sha256(values.encode()).hexdigest()) for i in range(100)]
    assert sorted(map(tuple, queries.vector_code_table(spark, str(tmp_path)).collect())) == want
