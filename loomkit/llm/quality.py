"""Quality rules: surface counts and a likelihood ratio between trusted and raw text.

Words and word pairs are hashed into buckets.  Two multinomials over the
buckets are counted, one from every document and one from trusted documents,
and a document's score is the mean log ratio of its n-grams: how much more it
reads like trusted text than like the corpus at large.  Every document is
scored and kept or rejected by a fixed threshold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm import bloom
from loomkit.llm.frames import slices
from loomkit.llm.hashing import WordHashes, windows
from loomkit.session import ship_package

BUCKETS = 100_000
#: N-grams added to both sides of a bucket's ratio, so that rare ones say little.
PRIOR = 5
#: Mean log ratio from which a document is kept.
THRESHOLD = -0.17
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


def ngram_buckets(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    """Buckets of the lower-cased words and of the pairs of neighbours."""
    one = hashes.of(words)
    return (np.concatenate([one, windows(one, 2)]) % np.uint64(BUCKETS)).astype(np.int64)


def repeated_words(words: list[bytes], hashes: WordHashes) -> int:
    """Words that lie in a three-word window found at least twice."""
    found = windows(hashes.of(words), 3)
    if not len(found):
        return 0
    _, code, count = np.unique(found, return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[code] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[again + i] = True
    return int(covered.sum())


def surface(text: str, words: list[bytes], hashes: WordHashes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words."""
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words, hashes))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw probability per bucket.  ``docs`` has
    ``doc_id`` (long) and ``text``; ``trusted`` lists the ids of trusted documents."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, sums = WordHashes(), np.zeros((2, BUCKETS), np.int64)
        for frame in frames:
            texts, own = frame["text"].tolist(), frame["trusted"].tolist()
            for start, end in slices(texts):
                found = [ngram_buckets(t.encode().lower().split(), hashes) for t in texts[start:end]]
                sums[0] += np.bincount(np.concatenate(found), minlength=BUCKETS)
                if chosen := [f for f, x in zip(found, own[start:end]) if x]:
                    sums[1] += np.bincount(np.concatenate(chosen), minlength=BUCKETS)
        used = np.flatnonzero(sums[0])
        yield pd.DataFrame({"bucket": used, "raw": sums[0, used], "target": sums[1, used]})

    ids = trusted.select(F.col("doc_id").cast("long"))
    marked = bloom.mark_members(docs, F.col("doc_id"), ids, "trusted").select("text", "trusted")
    counts = marked.mapInPandas(count, "bucket long, raw long, target long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], target[counts["bucket"]] = counts["raw"], counts["target"]
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + PRIOR) / (expected + PRIOR))


def score_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``score`` and ``kept``.

    A text fails the base rules with fewer than 50 words, or when over half of
    its words lie in repeated three-word windows.  Null and empty texts count
    as zero words and fail.  Without trusted documents every n-gram weighs
    the same and the base rules decide.  Ids are read as integers."""
    texts = _texts(docs, id_col, text_col)
    rate = _rater(texts, trusted)

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = pa.RecordBatch.from_pandas(rate(batch.column("text")), preserve_index=False)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *rates.columns], ["doc_id", *rates.schema.names])

    return texts.mapInArrow(
        table, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, score double, base_failed boolean").withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def good_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` keeps, all columns as they are.
    Rows are rated and dropped where they are read; none is shuffled."""
    rate = _rater(_texts(docs, id_col, text_col), trusted)
    column = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = rate(batch.column(column))
            yield batch.filter(pa.array(~rates["base_failed"] & (rates["score"] >= threshold), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def _rater(texts: DataFrame, trusted: DataFrame):
    """A function from a column of texts to their counts, scores and failures."""
    spark = texts.sparkSession
    ship_package(spark)
    ratios = spark.sparkContext.broadcast(log_ratios(texts, trusted))
    hashes, lower = WordHashes(), WordHashes()

    def rate(column: pa.Array) -> pd.DataFrame:
        rows, weight = [], ratios.value
        for text in column.to_pylist():
            raw = (text or "").encode()
            found = ngram_buckets(raw.lower().split(), lower)
            rows.append((*surface(text or "", raw.split(), hashes),
                         float(weight[found].mean()) if len(found) else 0.0))
        out = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"])
        counts = out.columns[:5]
        out[counts] = out[counts].astype("int64")
        out["score"] = out["score"].astype("float64")
        out["base_failed"] = (out["n_words"] < 50) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
        return out
    return rate
