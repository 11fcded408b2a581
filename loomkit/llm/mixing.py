"""Mixing sources to target weights.

Each source's word stream is packed into blocks of fixed length.  Every output
shard draws how many blocks it takes from each source, its slots are mapped
through the source's own pseudorandom permutation of block numbers, and the
blocks are joined by number.  The blocks that a source contributes in all are dealt
to the shards by a multinomial draw, so shards vary, in size too, while the whole mix
meets its targets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loomkit.llm.frames import fresh, saved
from loomkit.llm.hashing import mix
from loomkit.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
#: Documents whose positions one window task adds up.
GROUP_DOCS = 50_000


def targets(sizes: dict, weights: dict, share: float = 1.5, most: float = 2.0) -> dict:
    """Words to take from each source: ``share`` of all words by weight, no
    source above ``most`` times its size; what a capped source leaves over is
    shared again by weight until none is above."""
    total = share * sum(sizes.values())
    capped: dict = {}
    while True:
        free = [s for s in sizes if s not in capped]
        rest = total - sum(capped.values())
        weight = sum(weights[s] for s in free)
        part = {s: rest * weights[s] / weight for s in free}
        over = [s for s in free if part[s] > most * sizes[s]]
        if not over:
            return capped | part
        capped |= {s: most * sizes[s] for s in over}


def cycled_weights(sources: list, cycle: tuple = (5, 2, 1)) -> dict:
    """Weights dealt out in turn to the sources in code-point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def mix_sources(docs: DataFrame, weights=cycled_weights, share: float = 1.5, most: float = 2.0,
                block_words: int = 256, shard_blocks: int = 1024, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The mix as (sizes, pieces).

    ``sizes`` has a row per document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size`` and its source's ``target``.  ``pieces`` lists what the mix
    takes: ``shard``, ``slot`` in the shard, ``source``, ``block``, ``pass``
    (0 the first time a block is taken, 1 the second), ``doc_id``,
    ``first_word`` and ``n_words``.  Both have ``row_no``, a number of the row, and
    ``text_key``, a hash of its text.  ``weights`` maps a list of sources to
    their weights; the sources of a mix are few enough for the caller to name.

    A null source is a source of its own; null and blank texts have no words
    and are never taken.  The same rows and seed give the same mix.  Rows that
    repeat an id and text count as separate documents."""
    spark = docs.sparkSession
    ship_package(spark)
    counted = saved(docs.select(
        F.monotonically_increasing_id().alias("row_no"), F.xxhash64(F.col(text_col)).alias("text_key"),
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    totals = {r["source"]: (r["words"], r["docs"]) for r in counted.groupBy("source").agg(
        F.sum("size").alias("words"), F.count("*").alias("docs")).collect()}
    words = {s: w for s, (w, _) in totals.items()}
    goal = targets(words, weights(list(words)), share, most)

    order = sorted(words, key=lambda s: (s is None, s or ""))
    blocks = np.array([-(-words[s] // block_words) for s in order], np.int64)
    quota = np.array([min(int(most * n), round(goal[s] * n / words[s])) if n else 0
                      for s, n in zip(order, blocks)], np.int64)
    table = spark.createDataFrame(
        [(i, s, int(words[s]), float(goal[s])) for i, s in enumerate(order)],
        "source_no int, source string, source_size long, target double")
    numbered = counted.join(F.broadcast(table.withColumnRenamed("source", "named")),
                            F.col("source").eqNullSafe(F.col("named"))).drop("named")

    groups = max(1, -(-max((n for _, n in totals.values()), default=1) // GROUP_DOCS))
    packed = _packed(numbered, groups, block_words)
    slots = _slots(spark, blocks, quota, shard_blocks, seed)
    # Spark takes a shard for one small row, so it would send all slots to every worker.
    pieces = slots.join(packed.hint("merge"), ["source_no", "block"]).select(
        "shard", "slot", "source", "block", "pass", "row_no", "text_key", "doc_id", "first_word", "n_words")
    return numbered.drop("source_no"), pieces


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` and
    ``taken``, the words the mix takes from it with repeats counted."""
    sizes, pieces = mix_sources(docs, **options)
    taken = pieces.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    return sizes.join(taken.hint("merge"), "row_no", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                    length_col: str | None = "n_chars", **options) -> DataFrame:
    """The mix as documents: one row per document and pass with the taken words
    of its text, white space between them kept, and ``length_col`` recounted.
    Other columns stay as they are."""
    _, pieces = mix_sources(docs, id_col=id_col, text_col=text_col, **options)
    key, cuts, nth = fresh(docs, "mix_key"), fresh(docs, "mix_cuts"), fresh(docs, "mix_nth")
    plan = saved(pieces.groupBy("doc_id", "text_key", "row_no", "pass").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(cuts))
        .select(F.struct("doc_id", "text_key").alias(key), F.struct("row_no", "pass").alias(nth), cuts))
    keyed = docs.withColumn(key, F.struct(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(F.col(f"`{text_col}`")).alias("text_key")))
    joined = keyed.join(plan.hint("merge"), key)
    repeated = plan.groupBy(key).agg(F.count_distinct(f"{nth}.row_no").alias("rows")).where("rows > 1").select(key)
    if not repeated.isEmpty():  # equal rows meet each other's plans; each plan is to be used once
        joined = joined.dropDuplicates([key, nth])
    joined = joined.drop(key, nth)
    columns = docs.columns

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame[text_col] = [_words_of(t, c) for t, c in zip(frame[text_col], frame[cuts])]
            if length_col in columns:
                frame[length_col] = frame[text_col].str.len()
            yield frame[columns]

    return joined.mapInPandas(cut, docs.schema)


def _words_of(text: str, cuts) -> str:
    import re

    starts = [m.start() for m in re.finditer(WORD, text)]
    starts.append(len(text))
    return "".join(text[starts[c["first_word"]]:starts[c["first_word"] + c["n_words"]]] for c in cuts)


def _packed(numbered: DataFrame, groups: int, block_words: int) -> DataFrame:
    """The piece of every document in every block.  Positions in a source's
    stream are sums within small groups of documents plus the groups' offsets."""
    part = numbered.where("size > 0").select(
        "source_no", "source", "row_no", "text_key", "doc_id", "size",
        F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(groups)).alias("part"))
    inside = Window.partitionBy("source_no", "part").orderBy("doc_id", "text_key", "row_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = part.groupBy("source_no", "part").agg(F.sum("size").alias("words")).select(
        "source_no", "part", (F.sum("words").over(before) - F.col("words")).alias("offset"))
    placed = (part.withColumn("end", F.sum("size").over(inside)).join(offsets, ["source_no", "part"])
              .withColumn("end", F.col("end") + F.col("offset"))
              .withColumn("start", F.col("end") - F.col("size")))
    block = F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                 F.floor((F.col("end") - 1) / block_words)))
    pieces = placed.select("source_no", "source", "row_no", "text_key", "doc_id", "start", "end", block.alias("block"))
    first = F.greatest("start", F.col("block") * block_words)
    last = F.least("end", (F.col("block") + 1) * block_words)
    return pieces.select("source_no", "source", "block", "row_no", "text_key", "doc_id",
                         (first - F.col("start")).alias("first_word"), (last - first).alias("n_words"))


def _slots(spark, blocks: np.ndarray, quota: np.ndarray, shard_blocks: int, seed: int) -> DataFrame:
    shards = int(-(-quota.sum() // shard_blocks))

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                taken, before = shard_counts(quota, shards, int(shard), seed)
                source = np.repeat(np.arange(len(quota)), taken)
                place = np.concatenate([np.arange(b, b + n) for b, n in zip(before, taken)])
                slot = np.random.default_rng([seed, shards, int(shard)]).permutation(len(source))
                number = np.empty(len(source), np.int64)
                for s in np.unique(source):
                    own = source == s
                    number[own] = permuted(place[own] % blocks[s], int(blocks[s]), seed + int(s))
                yield pd.DataFrame({"shard": shard, "slot": slot, "source_no": source.astype("int32"),
                                    "block": number, "pass": place // blocks[source]})

    return spark.range(shards).mapInPandas(
        draw, "shard long, slot long, source_no int, block long, pass long")


def shard_counts(quota: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that ``shard`` takes from each source, and those taken by earlier
    shards.  Shards are halved again and again; of each source's blocks in the whole, a
    binomial draw goes to the left half, so any shard finds its own draw without the
    others."""
    low, high = 0, shards
    inside, before = quota.copy(), np.zeros_like(quota)
    while high - low > 1:
        middle = (low + high) // 2
        left = np.random.default_rng([seed, low, high]).binomial(inside, (middle - low) / (high - low))
        if shard < middle:
            inside, high = left, middle
        else:
            before, inside, low = before + left, inside - left, middle
    return inside, before


def permuted(x: np.ndarray, n: int, seed: int, rounds: int = 24) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 applied to ``x``.  Each round pairs
    every number with a partner and swaps the pair or not by a hash of the
    larger, which is a bijection for any ``n``."""
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1_000_003))
    for key in keys:
        partner = (int(key % np.uint64(n)) + n - x) % n
        coin = mix(np.maximum(x, partner).astype(np.uint64) ^ key) & np.uint64(1)
        x = np.where(coin == 1, partner, x)
    return x
