"""Jobs over the text tables: each takes a session and the folder of the tables
and returns the whole result of one operator."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm import (backoff_lm, bpe, exact_dedup, mixing, near_dedup, periodic_runs, quality, secret_scan,
                         token_counts, toxicity, vector_codes)
from loomkit.llm.frames import saved


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that people have labelled as good."""
    return _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its group of equal texts and whether it is the one that stays."""
    return exact_dedup.tag_copies(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words and its tokens under a unigram model."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), token_counts.default_model_file())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words that a mix of one and a half times the corpus takes."""
    return mixing.words_taken(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document surface counts, a likelihood ratio against trusted text and a verdict."""
    return quality.score_quality(_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its group of near copies and whether it is the one that stays."""
    return near_dedup.near_groups(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its token count and digests of its token ids and decoded text."""
    encoded = bpe.encode_documents(_table(spark, data_dir, "documents"), bpe.default_tokenizer_file())
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document a probability for each toxicity category and a verdict."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number and places of credentials in its text."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def of(*wanted):
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = listed(of(*kinds))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector its code, its error, the error of all vectors with its label, and a
    digest of the codebooks that the codes refer to."""
    found = vector_codes.compress(_table(spark, data_dir, "embeddings"))
    values = ",".join(str(x) for book in found.codebooks for entry in book for x in entry.tolist())
    codes = saved(found.codes.select(F.col("id").alias("vec_id"), "label", F.lower(F.hex("code")).alias("code"), "error"))
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(values.encode()).hexdigest()).alias("codebooks_sha256"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the longest of them, and digests of
    all runs and of the text without repetitions."""
    found = periodic_runs.find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its log10 probability under a model of nine tenths of the documents."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return backoff_lm.score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
