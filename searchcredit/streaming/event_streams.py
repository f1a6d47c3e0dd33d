"""Structured Streaming jobs over the storage and job-state notification feeds.

Redeliveries can come at any time, so de-duplication by event id keeps its
keys in the streaming state store (put it on RocksDB for large feeds) with
no watermark; every sink is exactly-once through the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from searchcredit.operators import pipeline_events as pe

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)


def event_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Event rows as Parquet files of them arrive in ``folder`` (optionally capped per batch)."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_arrival_paths(
    spark: SparkSession, events: str, table: str, checkpoint: str, files_per_batch: int | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """One run request per new-object notification, redeliveries dropped."""
    requests = pe.arrival_paths(event_stream(spark, events, files_per_batch)).dropDuplicates(["event_id"])
    writer = requests.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer.option("path", table), trigger)


def stream_failure_notifications(
    spark: SparkSession,
    events: str,
    watched_jobs: DataFrame,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Alert each failed run event of a watched job once, as it arrives."""
    messages = pe.failure_messages(event_stream(spark, events, files_per_batch), watched_jobs)
    alerts = messages.dropDuplicates(["event_id"]).select("event_id", "topic", "message")
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer.option("path", table), trigger)


def stream_job_outcomes(
    spark: SparkSession, events: str, table: str, checkpoint: str, files_per_batch: int | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Keep each run's final state current as state events arrive.

    The stateful aggregation emits the new value of every run a batch
    touched; each batch's upserts are written under its batch id (a replay
    overwrites them) and the table is read as the latest upsert per run.
    """
    distinct_events = pe.run_state_events(event_stream(spark, events, files_per_batch)).dropDuplicates(["event_id"])
    outcomes = pe.merge_run_outcomes(distinct_events)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table)
        )

    writer = outcomes.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def read_job_outcomes(spark: SparkSession, table: str) -> DataFrame:
    """The run table: the latest upsert of every run."""
    upserts = spark.read.parquet(table)
    latest = upserts.groupBy("job_run_id").agg(
        F.max_by(F.struct("job_name", "final_state", "ended_at", "state_events"), "batch_id").alias("r")
    )
    return latest.select("job_run_id", "r.job_name", "r.final_state", "r.ended_at", "r.state_events")
