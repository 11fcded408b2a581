"""Union-find over a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.frames import saved, saved_counting


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (``a``, ``b``; direction is ignored) the
    smallest id it can reach: columns ``id`` and ``root``.

    Each round hooks every id to its smallest neighbour and follows the hooks to
    their end, then replaces the links' ends by those roots and drops links that
    have become loops.  At most half of the ids are left for the next round.
    Links and roots stay in Spark tables.  How many are left is counted while a table
    is written, so that a round takes few jobs; the joins build nothing in the driver."""
    links, left = saved_counting(_proper(links.select("a", "b")))
    rounds: list[DataFrame] = []
    while left:
        both = links.union(links.select("b", "a"))
        roots = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select(
            "id", F.least("id", "low").alias("root"))
        roots, moved = saved(roots), 1
        while moved:
            once = _followed(roots).drop("moved")
            roots, moved = saved_counting(_followed(once), F.col("moved"))
            roots = roots.drop("moved")
        rounds.append(roots)
        ends = [roots.select(F.col("id").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab"]
        links, left = saved_counting(_proper(links.join(ends[0].hint("merge"), "a").join(ends[1].hint("merge"), "b").select(
            F.col("a_root").alias("a"), F.col("b_root").alias("b"))))
    if not rounds:
        return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    found = rounds.pop()
    for roots in reversed(rounds):
        later = found.select(F.col("id").alias("root"), F.col("root").alias("last")).hint("merge")
        found = saved(roots.join(later, "root", "left").select("id", F.coalesce("last", "root").alias("root")))
    return found


def _followed(roots: DataFrame) -> DataFrame:
    """Every id's root replaced by that one's root, and whether it ``moved``."""
    above = roots.select(F.col("id").alias("root"), F.col("root").alias("above")).hint("merge")
    return roots.join(above, "root").select(
        "id", F.col("above").alias("root"), (F.col("above") < F.col("root")).alias("moved"))


def _proper(links: DataFrame) -> DataFrame:
    """Each link once, larger id first, without loops."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
