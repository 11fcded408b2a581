"""Prepares a training corpus from raw documents: quality rules, exact and near
deduplication, mixing of sources, tokenisation.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkit.llm import bpe, exact_dedup, mixing, near_dedup, quality
from loomkit.llm.queries import trusted_documents
from loomkit.session import arrow_batches, output_dir

#: Documents handed to a Python worker at once.  Whole texts are large rows: Spark's
#: usual 10,000 of them take every worker some 100 MB.
BATCH_ROWS = 1000


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.good_documents(docs, trusted_documents(spark, data_dir))


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, similarity 0.8)."""
    return near_dedup.drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The texts that the mix of sources takes, repeated where it takes them twice."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and the tokens read back."""
    return bpe.encode_documents(docs, bpe.default_tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents table and return the last one's rows."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    with arrow_batches(spark, BATCH_ROWS):
        for name, stage in STAGES:
            path = output_dir(spark, "corpus-" + name.replace(" ", "-"))
            stage(spark, docs, data_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
