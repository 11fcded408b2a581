"""Near-duplicate groups of texts by word shingles.

1. Every text becomes a set of shingles with a SuperMinHash signature.  Texts
   with equal sets collapse to one representative.
2. Signatures are cut into bands.  Representatives that share a band are
   joined to the band's smallest id; the connected families that result hold
   every pair that can be linked, and no pair is written out.
3. Each family's full sets are compared exactly.  A large family is dealt out
   in blocks, every two blocks meeting in one task.
4. Union-find over the confirmed links gives the groups.

The bands follow from the threshold.  A pair right at it shares none with
probability 2e-5 at 0.85 (28 bands of 7) and 4e-5 at 0.80 (33 bands of 6), and
more similar pairs with less."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm import bloom
from loomkit.llm.components import smallest_reachable
from loomkit.llm.frames import fresh, saved, slices
from loomkit.llm.hashing import WordHashes, shingle_set
from loomkit.llm.superminhash import band_keys, signatures
from loomkit.session import ship_package

#: Most values in a signature.
SIGNATURE = 200
#: Highest probability that a pair at the threshold shares no band.
MISSED = 5e-5
#: Shingles of a family that one block holds; a task compares two blocks.
BLOCK_SHINGLES = 2_000_000


def bands_for(percent: int) -> tuple[int, int]:
    """Number and width of the widest bands that miss at most ``MISSED`` of the pairs
    with a similarity of ``percent``; wider bands bring fewer chance meetings."""
    for width in range(SIGNATURE, 1, -1):
        if (1 - (percent / 100) ** width) ** (SIGNATURE // width) <= MISSED:
            return SIGNATURE // width, width
    return SIGNATURE, 1


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                width: int = 3, percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` and ``kept``.

    Words are runs without ASCII white space, A-Z lower-cased; a document is
    linked to another when 100 * common shingles >= ``percent`` * all their
    shingles.  ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the row that bears it.  Null, empty and blank texts have no
    shingles and no links.  Rows with a null id are left out of the search:
    they get a null component and are kept.  Rows that repeat an id should be
    equal; they share one group."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketches = saved(texts.mapInPandas(
        _sketcher(width, percent), "doc_id long, n_shingles long, set_key string, bands array<long>"))
    same = saved(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.first("bands").alias("bands"),
        F.first("n_shingles").alias("n_shingles")))

    families = _families(same)
    links = saved(_confirmed_links(texts, families, width, percent))
    roots = links.where("whole").select("a", "b").union(
        smallest_reachable(links.where("not whole"))).toDF("rep", "root")
    named = same.select("set_key", "rep").join(roots, "rep", "left").select(
        "set_key", F.coalesce("root", "rep").alias("component_id"))
    return (sketches.drop("bands").join(named, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the rows whose group has a smaller id.  Only the ids to
    drop are joined back; all columns stay as they are."""
    gone = near_groups(docs, id_col, text_col, width, percent).where("not kept")
    key = fresh(docs, "dropped_id")
    gone = gone.select(F.col("doc_id").alias(key)).distinct()
    return docs.join(gone, F.col(f"`{id_col}`").cast("long") == F.col(key), "left_anti")


def _sketcher(width: int, percent: int):
    bands, band_width = bands_for(percent)

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib

        hashes = WordHashes()
        for frame in frames:
            texts = frame["text"].tolist()
            for start, end in slices(texts):
                sets = [shingle_set(t.encode().lower().split(), width, hashes)
                        for t in texts[start:end]]
                keys = band_keys(signatures(sets, bands * band_width), bands, band_width)
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[start:end].array,
                    "n_shingles": [len(s) for s in sets],
                    "set_key": [hashlib.md5(s.tobytes()).hexdigest() for s in sets],
                    "bands": list(keys)})
    return sketch


def _families(same: DataFrame) -> DataFrame:
    """``rep``, ``n_shingles`` and ``family`` of every representative that
    shares a band with another one."""
    banded = same.select("rep", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("rep").alias("first"), F.max("rep").alias("last")
                                        ).where("first < last").select("band", "first")
    stars = banded.join(shared, "band").where("rep > first").select(
        F.col("rep").alias("a"), F.col("first").alias("b")).distinct()
    roots = smallest_reachable(stars)
    return saved(same.select("rep", "n_shingles").join(
        roots.select(F.col("id").alias("rep"), F.col("root").alias("family")), "rep"))


def _confirmed_links(texts: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the texts whose full shingle sets are
    similar enough.  A family compared in one task is ``whole``: there ``b`` is already
    the smallest id that ``a`` can reach."""
    sizes = families.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    # Most texts belong to no family: a filter of fixed size keeps them out of the join.
    blocks = bloom.blocks_for(families.count())
    wanted = bloom.probe(texts, F.col("doc_id"), bloom.build(families, F.col("rep"), blocks),
                         blocks, "maybe").where("maybe").drop("maybe")
    members = (wanted.join(families.join(sizes, "family"), F.col("doc_id") == F.col("rep"))
               .dropDuplicates(["doc_id"]).select("doc_id", "text", "family", "blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != own)
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
                   ).otherwise(F.transform(others, lambda b: F.struct(
                       F.least(b, own).alias("i"), F.greatest(b, own).alias("j"))))
    dealt = (members.mapInPandas(_setter(width), "doc_id long, items binary, family long, blocks int")
             .select("doc_id", "items", "family", "blocks", F.explode(pairs).alias("pair"))
             .select("doc_id", "items", "family", "blocks", "pair.i", "pair.j"))

    def connect(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["doc_id"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in frame["items"]]
        found = pd.DataFrame(linked(ids, sets, percent), columns=["a", "b"], dtype="int64")
        found["whole"] = bool((frame["blocks"] == 1).all())
        return found

    return dealt.groupBy("family", "i", "j").applyInPandas(connect, "a long, b long, whole boolean")


def _setter(width: int):
    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for frame in frames:
            for start, end in slices(frame["text"].tolist()):
                part = frame.iloc[start:end]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"],
                    "items": [shingle_set(t.encode().lower().split(), width, hashes).tobytes()
                              for t in part["text"]],
                    "family": part["family"], "blocks": part["blocks"]})
    return sets


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """The smallest id that each text can reach, if not its own, over links between sets
    with 100 * intersection >= percent * union.  Walking from each set, only those not
    reached yet are compared."""
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.argsort(sizes, kind="stable")
    left, items = order, np.concatenate([sets[k] for k in order]) if len(sets) else None
    codes = np.unique(items, return_inverse=True)[1] if len(sets) else None
    width = int(codes.max()) + 1 if len(sets) else 0
    starts = np.concatenate([[0], np.cumsum(sizes[order])])
    own = {int(k): codes[starts[p]:starts[p + 1]] for p, k in enumerate(order)}
    mark = np.zeros(width, np.int64)
    groups: list[list[int]] = []
    frontier: list[int] = []
    while len(left):
        if not frontier:
            frontier = [int(left[0])]
            groups.append([frontier[0]])
            codes, left = codes[sizes[left[0]]:], left[1:]
            continue
        k = frontier.pop()
        mark[own[k]] = 1
        heads = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
        common = np.add.reduceat(mark[codes], heads)
        mark[own[k]] = 0
        near = 100 * common >= percent * (sizes[k] + sizes[left] - common)
        if near.any():
            groups[-1] += left[near].tolist()
            frontier += left[near].tolist()
            codes = codes[np.repeat(~near, sizes[left])]
            left = left[~near]
    return [(int(ids[k]), least) for group in groups for least in [int(ids[group].min())]
            for k in group if ids[k] != least]
