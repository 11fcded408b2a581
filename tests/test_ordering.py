"""First-seen modes and slices of ordered rows."""

from loomkit.operators.aggregates import first_seen_mode
from loomkit.operators.ordering import head_rows


def test_mode_ties_go_to_the_value_seen_first(spark):
    rows = [("a", 7, 1), ("a", 3, 2), ("a", 3, 3), ("a", 7, 4), ("b", 5, 9), ("b", 6, 1), ("b", 5, 8)]
    found = first_seen_mode(spark.createDataFrame(rows, "k string, v int, t int"), ["k"], "v", "t")
    assert {r["k"]: r["mode"] for r in found.collect()} == {"a": 7, "b": 5}


def test_head_rows_skip_and_stop_per_key(spark):
    rows = spark.createDataFrame([(k, t) for k, n in (("a", 6), ("b", 2)) for t in range(n)], "k string, t int")
    kept = lambda **how: sorted(tuple(r) for r in head_rows(rows, ["k"], "t", **how).collect())
    assert kept(n=2) == [("a", 0), ("a", 1), ("b", 0), ("b", 1)]
    assert kept(n=2, offset=1) == [("a", 1), ("a", 2), ("b", 1)]
    assert kept(offset=4) == [("a", 4), ("a", 5)]
