"""Session helpers: building a session and choosing where written tables go.

Jobs that write keep their tables under the session's shared checkpoint
folder (``spark.checkpoint.dir``), which a cluster points at storage every
executor can reach.  Only a local session without that setting gets a fresh
folder under the machine's temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SLICE = "spark.sql.files.maxPartitionBytes"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Bytes of a feed file for which a shuffle gets a partition of its own: about half a million weather rows.
FEED_BYTES_PER_PARTITION = 4 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "epiroll") -> SparkSession:
    """A session configured the way the jobs expect (UTC, adaptive execution)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one only when unset locally."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="epiroll-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_store_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for the tables of one job run."""
    root = shared_dir(spark)
    path = f"{root}/epiroll/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` stored once as Parquet in the session's shared folder and read back.

    Later steps then start from the stored rows: nothing is computed twice and
    a lost executor costs only the tasks it was running.  Shuffle files that led
    to the stored rows are of no more use, so Spark is told to remove them at once.
    """
    return stored_at(df, _new_path(df.sparkSession, name), compression)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like :func:`written`, whose tables are removed when the ``with`` block ends.

    For large tables that only lead to another stored table: nothing computed after the block may read them.
    """
    made = []

    def write(df: DataFrame, name: str) -> DataFrame:
        made.append(_new_path(spark, name))
        return stored_at(df, made[-1])

    try:
        yield write
    finally:
        for own in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(own)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _new_path(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/epiroll/{name}-{uuid.uuid4().hex[:12]}"


def stored_at(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """``df`` stored as Parquet in the new folder ``path`` and read back."""
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def input_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of an input folder holding ``<name>.parquet``.

    The feeds compress to a few bytes a row, so Spark's usual 128 MB of a file are some 17 million
    rows, too many for one task to sort in memory.  Unless the session says otherwise, tasks read 16 MB.
    """
    if spark.conf.get(SLICE, None) is None:
        spark.conf.set(SLICE, "16m")
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def feed_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """:func:`input_table` for a landed feed, whose rows nearly all pass a shuffle.

    A fixed number of shuffle partitions would grow with the feed until no task can hold its own.  So shuffles
    of a large feed start with more of them; adaptive execution joins those that turn out small.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{input_dir.rstrip('/')}/{name}.parquet")
    size = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
    wanted = size // FEED_BYTES_PER_PARTITION
    if wanted > int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get(SHUFFLE_PARTITIONS)):
        spark.conf.set(FIRST_PARTITIONS, str(wanted))
    return input_table(spark, input_dir, name)
