"""Intermediate tables written once below the session's shared folder.

A plan that reads the same enriched funnel in several branches would scan
and parse the hit log once per branch.  Writing the (narrow) funnel once as
Parquet below ``spark.checkpoint.dir`` and reading it back gives one scan of
the log, cuts the lineage, and survives the loss of executors.

Results never depend on staging: without a shared folder ``stage_table``
keeps the plain lineage.  Loops that must cut their lineage ask for a
``Workspace`` instead, which needs a folder.  ``remove_staged_tables``
removes what this process has staged, once its results have been written.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Narrow rows (tens of bytes each) that every executor can hold beside its work.
BROADCAST_ROWS = 500_000

_staged: list[str] = []


def shared_folder(spark: SparkSession) -> str | None:
    """The folder that the driver and all executors share, if one is set."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def _delete(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast if it has few rows; otherwise joins shuffle it.

    ``rows`` spares the count where the caller knows it.  Meant for narrow
    rows; where they hold lists, pass the number of list items.
    """
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Streams and sessions without a shared folder keep the plain lineage.
    """
    base = None if df.isStreaming else shared_folder(df.sparkSession)
    if not base:
        return df
    path = f"{base.rstrip('/')}/searchcredit-stage/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _staged.append(path)
    return df.sparkSession.read.parquet(path)


def remove_staged_tables(spark: SparkSession) -> None:
    """Remove every table that this process has staged.

    Call it after the results have been written: DataFrames that still read
    a staged table fail afterwards.
    """
    while _staged:
        _delete(spark, _staged.pop())


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a new folder below the session's shared folder.

    Where none is set, a session with a local master gets a new temporary
    one; on a cluster that is an error, since executors could not see each
    other's files.
    """
    base = shared_folder(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="searchcredit-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


class Workspace:
    """Named intermediate tables of one iterative job, in a new folder."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_folder(spark, f"searchcredit-stage/{label}")
        _staged.append(self.folder)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and read it back.

        Spark removes the shuffle files of a finished write only when the
        driver collects its garbage, which is asked for here, as they would
        fill the disks of a long job.
        """
        df.write.parquet(f"{self.folder}/{name}")
        self.spark._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that nothing reads any more."""
        for name in names:
            _delete(self.spark, f"{self.folder}/{name}")
