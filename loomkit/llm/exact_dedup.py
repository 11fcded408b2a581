"""Exact deduplication in two passes with a Bloom filter.

The first pass hashes every text and keeps the filter bits that at least two
rows set.  The second pass looks each row up: rows whose hash surely occurs
once pass straight through, and only the others are shuffled and grouped.
The groups are kept as a table of their own, so that the join which brings them
back to their rows can split a text that a large part of all rows share.
Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.llm import bloom
from loomkit.llm.frames import ascii_lower, fresh, saved


def text_digest(text: Column) -> Column:
    """SHA-256 of the text after lower-casing A-Z; null counts as empty."""
    return F.sha2(ascii_lower(text).cast("binary"), 256)


def tag_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the largest id among
    equal texts), ``group_size``, ``kept`` and ``text_sha256``.

    Null and empty texts are equal.  A null id counts as the smallest; a text
    with null ids only keeps a null ``keep_id`` and its rows count as kept.
    Rows that repeat an id with the same text share one decision.  An empty
    table gives an empty result."""
    rows = saved(docs.select(F.col(id_col).alias("doc_id"),
                             text_digest(F.col(text_col)).alias("text_sha256")))
    suspects, singles = _divide(rows, F.col("text_sha256"))
    groups = saved(suspects.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"),
                                                       F.count("*").alias("group_size")))
    grouped = suspects.join(groups, "text_sha256")
    alone = singles.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    return (grouped.unionByName(alone)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the row with the largest
    id, any one of them where ids repeat too.  All columns stay as they are.

    Texts are hashed once.  The decisions are made on ids and digests, and rows are
    dropped where they are read.  Only rows that repeat both id and text are shuffled."""
    key, gone, again = fresh(docs, "row_key"), fresh(docs, "is_copy"), fresh(docs, "is_repeated")
    row_key = F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{text_col}`")).alias("text"))
    rows = saved(docs.select(row_key.alias("row_key"),
                             text_digest(F.col(f"`{text_col}`")).alias("digest")))
    suspects, _ = _divide(rows, F.col("digest"))
    best = suspects.groupBy("digest").agg(F.max("row_key").alias("best"), F.count("*").alias("n"))
    ranked = saved(suspects.join(best.where("n > 1"), "digest").groupBy("row_key").agg(
        F.first(F.col("row_key") == F.col("best")).alias("stays"), F.count("*").alias("n")))
    marked = bloom.mark_members(docs.withColumn(key, row_key), F.col(key), ranked.where("not stays").select("row_key"), gone)
    left = marked.where(~F.col(gone)).drop(gone)
    repeated = ranked.where("stays and n > 1").select("row_key")
    if not repeated.isEmpty():
        parts = bloom.mark_members(left, F.col(key), repeated, again)
        left = parts.where(~F.col(again)).unionByName(parts.where(F.col(again)).dropDuplicates([key]))
    return left.select(*[F.col(f"`{c}`") for c in docs.columns])


def _divide(rows: DataFrame, digest: Column) -> tuple[DataFrame, DataFrame]:
    """Rows whose digest may occur more than once, and rows that are alone."""
    blocks = bloom.blocks_for(rows.count())
    repeated = bloom.build(rows, digest, blocks, at_least=2)
    flag = fresh(rows, "maybe_repeated")
    probed = bloom.probe(rows, digest, repeated, blocks, flag)
    return probed.where(F.col(flag)).drop(flag), probed.where(~F.col(flag)).drop(flag)
