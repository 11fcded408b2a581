"""Per-extract merge of reserve readings into a kept daily table.

Extracts (rows grouped by the date they were loaded) are merged one at a time in
load order.  Each merge reads its own extract only, writes the next numbered
version of the table and then a commit row that names both.  A restart goes on
from the highest version with the extracts not merged yet, older ones that came
late included.  Merging an extract again changes nothing, because a key is only
replaced by a strictly newer row."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from loomkit.plans.forecast import prep
from loomkit.sources.sinks import CLEAN

KEPT_COLUMNS = ["grid_id", "day", "reserve_mw", "loaded_at"]
KEPT = "grid_id long, day date, reserve_mw double, loaded_at timestamp_ntz"
COMMIT = "version int, extract string, folder string"


def extract_rows(readings: DataFrame, extract: str) -> DataFrame:
    """The latest value per area and day within one extract."""
    own = readings.where(F.to_date("loaded_at") == F.lit(extract).cast("date"))
    return prep.latest_per_day(prep.tag_reserve(own).where(F.col("status") == CLEAN)).select(*KEPT_COLUMNS)


def merge(kept: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Keyed merge: an incoming row replaces a kept one only when newer."""
    inc = incoming.select(*[F.col(c).alias(f"n_{c}") for c in KEPT_COLUMNS])
    if kept is None:
        return inc.select(*[F.col(f"n_{c}").alias(c) for c in KEPT_COLUMNS])
    joined = kept.join(inc, (kept.grid_id == inc.n_grid_id) & (kept.day == inc.n_day), "full_outer")
    take_new = F.col("grid_id").isNull() | (
        F.col("n_loaded_at").isNotNull() & (F.col("n_loaded_at") > F.col("loaded_at")))
    return joined.select(*[F.when(take_new, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c)
                           for c in KEPT_COLUMNS])


def _commits(spark: SparkSession, table_dir: str) -> list[Row]:
    """The commit log (a row per merged extract) by version."""
    try:
        log = spark.read.schema(COMMIT).parquet(f"{table_dir}/_commits")
    except AnalysisException:
        return []
    return sorted(log.collect(), key=lambda r: r["version"])


def merge_extracts(spark: SparkSession, readings: DataFrame, table_dir: str,
                   stop_after: int | None = None) -> DataFrame:
    """Merge every extract not merged yet in load order; returns the current kept
    table.  ``stop_after`` merges at most that many extracts.

    The loop runs over extracts (a short list of load dates), never over
    rows; each merge is one distributed join.  Commit markers are rows of a small
    Parquet log beside the versions, so any Spark file system works."""
    extracts = [r["extract"].isoformat() for r in readings.select(
        F.to_date("loaded_at").alias("extract")).distinct().orderBy("extract").collect()]
    done = _commits(spark, table_dir)
    merged = {r["extract"] for r in done}
    version, folder = (done[-1]["version"], done[-1]["folder"]) if done else (0, None)
    for extract in [e for e in extracts if e not in merged][:stop_after]:
        kept = _version(spark, table_dir, folder) if folder else None
        version, folder = version + 1, f"v-{version + 1}-{uuid.uuid4().hex[:8]}"
        merge(kept, extract_rows(readings, extract)).write.parquet(f"{table_dir}/{folder}")
        spark.createDataFrame([(version, extract, folder)], COMMIT).write.mode("append").parquet(
            f"{table_dir}/_commits")
    return _version(spark, table_dir, folder) if folder else spark.createDataFrame([], KEPT)


def _version(spark: SparkSession, table_dir: str, folder: str) -> DataFrame:
    return spark.read.schema(KEPT).parquet(f"{table_dir}/{folder}")


def merge_again(spark: SparkSession, readings: DataFrame, table_dir: str, extract: str) -> DataFrame:
    """The current table with one of its extracts merged a second time."""
    kept = _version(spark, table_dir, _commits(spark, table_dir)[-1]["folder"])
    return merge(kept, extract_rows(readings, extract))
