"""Session helpers: a tuned local session for tests and tools, and the shared
folder that jobs use for checkpoints and written outputs."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "loomkit.output.dir"


def build_session(master: str = "local[8]", app: str = "loomkit",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution,
    skew-join splitting, Arrow transfer, no web UI, and RocksDB for streaming
    state (kept off the JVM heap, checkpointed incrementally), since the
    meter and bar streams keep every key they have seen."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting names a folder every executor can reach, and a
    session without it is an error.  Only a local session gets a fresh private
    folder, so ``DataFrame.checkpoint()`` works in tests too."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        conf = tempfile.mkdtemp(prefix="loomkit-ckpt-")
        spark.conf.set("spark.checkpoint.dir", conf)
    sc.setCheckpointDir(conf)
    return (sc.getCheckpointDir() or conf).rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder where a job writes its named output.

    ``loomkit.output.dir`` wins when set; otherwise outputs go below the shared
    checkpoint folder.  Each call returns a fresh run folder, so jobs never
    overwrite or delete anything they did not make."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{shared_dir(spark)}/loomkit-out"
    return f"{root.rstrip('/')}/{name}/run-{uuid.uuid4().hex[:12]}"


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside get at most ``rows`` rows in an Arrow batch; the session's
    own limit holds if it is lower, and again afterwards."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(name))
    if 0 < before <= rows:
        yield
        return
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, str(before))


#: Most rows that one task of a join or grouping gets, roughly.
ROWS_A_TASK = 500_000
#: Compressed bytes up to which adaptive execution merges small tasks of large jobs.
MERGED_BYTES = 8 << 20


def bound_tasks(spark: SparkSession, rows: int) -> None:
    """Let joins and groupings of ``rows`` rows run in tasks of bounded size.

    A session has a fixed number of shuffle partitions, so its tasks grow with
    the input until they spill.  For larger inputs this raises the number that
    adaptive execution starts from, and the size to which it merges them stays
    small.  Streams keep the session's own number."""
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    wanted = math.ceil(rows / ROWS_A_TASK)
    if wanted > int(spark.conf.get(name, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(name, str(wanted))
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(MERGED_BYTES))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark
    application, by adding a zip of it with ``addPyFile`` (Spark serves the
    file to every executor).  Jobs that run Python on executors call this
    first, so they work from any working directory and on clusters where the
    package is not installed."""
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="loomkit-py-"), "loomkit.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("loomkit", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)
