"""Stored tables that are updated in place, one partition at a time.

Updates rewrite only the partitions they touch (Spark's dynamic partition
overwrite), so the cost of an update grows with the data it changes, not with
the table. Rows read from the table being rewritten are first written to a new
folder under the cluster's shared checkpoint folder and read back from there,
which cuts the lineage back to the files about to be replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``); it must be set."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before updating stored tables")
    return folder


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when it does not exist yet.

    Only a missing path counts as an empty table; any other failure to read is
    raised, so an update never rewrites partitions it could not read.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds rows for.

    Rows are first gathered by the partition columns, so that a small table
    partition is one file; adaptive execution splits a large one over several tasks.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def materialise(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    The result no longer depends on the files ``df`` was read from, so those
    files can be replaced safely, and losing an executor afterwards recomputes
    nothing upstream. Unlike ``DataFrame.checkpoint(eager=True)``, which runs the
    plan once to count and again to save, the plan runs once. Each call writes
    its own folder; like Spark's own checkpoint files, these stay until the
    checkpoint folder is cleared.
    """
    folder = require_checkpoint_dir(spark)
    path = f"{folder.rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_once(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Like :func:`materialise`, but under ``folder``, where a finished earlier result is read back instead.

    For replacing partitions of a table that ``df`` itself reads. If the job
    stops halfway through, some old partitions may be gone, and computing ``df``
    again would lose their rows; a repeat with the same ``folder`` finishes the
    replacement from the stored result. ``folder`` must name one update only.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    finished = files.globStatus(path)
    if finished:
        staged = finished[0].getPath().getParent().toString()
    else:
        staged = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(staged)
    return spark.read.schema(df.schema).parquet(staged)


def save_table(df: DataFrame, name: str, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as a catalog table that later sessions find by name, replacing it on a re-run.

    The files lie under the warehouse folder, and the table is registered with
    that place, so a session whose catalog does not know the table yet can still
    replace it.
    """
    spark = df.sparkSession
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    writer = df.write.mode("overwrite").partitionBy(*partition_cols)
    writer.option("path", f"{folder}/{name}").saveAsTable(name)
    return spark.table(name)


def replace_table_partitions(df: DataFrame, name: str, partition_cols: Sequence[str]) -> DataFrame:
    """Replace the partitions of a :func:`save_table` table that ``df`` holds rows for; all others stay as they are."""
    spark = df.sparkSession
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    replace_partitions(df, f"{folder}/{name}", partition_cols)
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def run_together(write: Callable, items: Iterable) -> list:
    """Results of ``write(item)`` for each item, with the Spark jobs of all items submitted at once.

    For a handful of small outputs, which one after another would leave most of
    the cluster idle.
    """
    items = list(items)
    with ThreadPool(max(1, len(items))) as pool:
        return pool.map(write, items)
