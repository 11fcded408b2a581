"""Exact and near copies against brute force, on small texts made up for the tests."""

import random

import numpy as np
import pandas as pd
import pytest

from loomkit.llm import bloom, exact_dedup, near_dedup, sql
from loomkit.llm.components import smallest_reachable
from loomkit.llm.hashing import WordHashes, shingle_set
from loomkit.llm.superminhash import signatures

DOCS = "doc_id long, text string, doc_id_ string, text_digest int"


def small_docs(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(300)]
    base = random.choices(words, k=120)
    texts = [None, "", "  ", "one", "ONE", "one two", "É", "é", " ".join(base), " ".join(base).upper()]
    for _ in range(60):  # near copies with one to eight words changed
        copy = list(base)
        for k in random.sample(range(120), random.randint(1, 8)):
            copy[k] = random.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(random.choices(words, k=80)) for _ in range(10)] + [" ".join(random.choices(words, k=60_000))] * 2
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)


def test_exact_copies_match_sql(spark, sf_tiny):
    import duckdb

    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf_tiny}/documents.parquet')")
    assert sorted(map(tuple, exact_dedup.tag_copies(docs).collect())) == sorted(
        con.execute(sql.EXACT_COPIES_SQL).fetchall())


def test_exact_copies_of_odd_texts(spark):
    docs = small_docs(spark)
    got = {r["doc_id"]: r for r in exact_dedup.tag_copies(docs).collect()}
    assert got[0]["keep_id"] == 1 and got[1]["group_size"] == 2 and not got[0]["kept"]
    assert got[3]["keep_id"] == 4 and got[6]["keep_id"] == 6 and got[7]["keep_id"] == 7
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["keep_id"] for r in got.values()})
    assert exact_dedup.drop_copies(docs.union(docs)).count() == kept.count()
    assert exact_dedup.tag_copies(docs.limit(0)).count() == 0


def test_bloom_filter_misses_nothing(spark):
    rows = spark.range(2000).selectExpr("id % 1500 AS x")
    repeated = bloom.build(rows, rows["x"], 2, at_least=2)
    flagged = {r["x"] for r in bloom.probe(rows, rows["x"], repeated, 2, "maybe").where("maybe").collect()}
    assert set(range(500)) <= flagged and len(flagged) < 700


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_groups_match_brute_force(spark, width, percent, monkeypatch):
    docs = small_docs(spark)
    rows = docs.collect()
    hashes = WordHashes()
    sets = {r["doc_id"]: set(shingle_set((r["text"] or "").encode().lower().split(), width, hashes).tolist())
            for r in rows}
    group = {i: i for i in sets}
    for _ in sets:  # spread the smallest id until nothing changes
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    for block in (2_000_000, 1_500):  # one block, and a family dealt out in several
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
        got = {r["doc_id"]: r for r in near_dedup.near_groups(docs, width=width, percent=percent).collect()}
        assert {i: r["component_id"] for i, r in got.items()} == group
        assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (group[i] == i) for i, r in got.items())


def test_near_dedup_without_rows_and_ids(spark):
    docs = small_docs(spark)
    assert near_dedup.near_groups(docs.limit(0)).count() == 0
    nameless = docs.selectExpr("CAST(NULL AS long) AS doc_id", "text", "doc_id_", "text_digest")
    assert near_dedup.drop_near_copies(nameless).count() == docs.count()


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_bands_suit_the_threshold(percent):
    frame = pd.DataFrame({"doc_id": [1], "text": ["one two three four five six"]})
    bands = len(next(near_dedup._sketcher(5, percent)(iter([frame])))["bands"][0])
    count, width = near_dedup.bands_for(percent)
    assert bands == count and (1 - (percent / 100) ** width) ** count < 5e-5


def test_signatures_estimate_similarity():
    a, b = np.arange(1, 1001, dtype=np.uint64), np.arange(251, 1251, dtype=np.uint64)
    low, high, none = signatures([a, b, a[:0]], 250)
    assert abs((low == high).mean() - 0.6) < 0.12
    assert (none == np.iinfo(np.uint64).max).all()
    assert (signatures([a[:3]], 250) < np.iinfo(np.uint64).max).all()


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (200, 199), (199, 200)]
    got = {r["id"]: r["root"] for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 199: 199, 200: 199}


def test_components_take_few_jobs(spark):
    """A job for each step would fill the memory of Spark's driver on large inputs."""
    tracker, context = spark.sparkContext.statusTracker(), spark.sparkContext
    context.setJobGroup("components", "")
    stars = spark.range(3000).selectExpr("id AS a", "id - id % 30 AS b")
    assert smallest_reachable(stars).where("root % 30 = 0").count() == 3000
    jobs = len(tracker.getJobIdsForGroup("components"))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 25
