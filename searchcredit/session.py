"""Session settings the jobs are designed for.

The jobs never set session options themselves; a deployment applies these
(or its own) when it builds the session.  They turn on adaptive execution
with skew splitting, size partitions for large inputs, keep streaming state
in RocksDB (de-duplication state grows with the event ids seen), and name a
shared folder for staged tables and checkpoints.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str, checkpoint_dir: str, master: str | None = None, **overrides: str) -> SparkSession:
    """A session with the recommended settings and ``checkpoint_dir`` as the shared folder."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.checkpoint.dir": checkpoint_dir, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
