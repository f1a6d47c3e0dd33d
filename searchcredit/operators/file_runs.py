"""Landed files and the report runs started for them: freshness and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.operators.hit_audits import HIT_PREFIX, ntz_epoch_micros
from searchcredit.operators.pipeline_events import job_run_outcomes, parsed, put_objects, text_at

FILE = ["bucket", "inbound_key"]


def runs_of_files(run_requests: DataFrame, job_events: DataFrame) -> DataFrame:
    """Every run that names a file in its arguments, with its final state and end.

    A run without a final event has neither.
    """
    requests = parsed(run_requests, "arguments").select(
        text_at("$['--s3_bucket']").alias("bucket"), text_at("$['--s3_key']").alias("inbound_key"), "job_run_id", "requested_at"
    )
    outcomes = job_run_outcomes(job_events).select("job_run_id", "final_state", "ended_at")
    return requests.dropna(subset=FILE).distinct().join(outcomes, "job_run_id", "left")


def file_processing_lag(
    inbound_files: DataFrame, storage_events: DataFrame, run_requests: DataFrame, job_events: DataFrame
) -> DataFrame:
    """Per landed hit file: when it was notified, requested and first reported, and the lag."""
    notified = put_objects(storage_events).groupBy("bucket", F.col("object_key").alias("inbound_key")).agg(
        F.min("received_at").alias("notified_at")
    )
    runs = runs_of_files(run_requests, job_events).groupBy(*FILE).agg(
        F.min("requested_at").alias("requested_at"),
        F.min(F.when(F.col("final_state") == "SUCCEEDED", F.col("ended_at"))).alias("succeeded_at"),
    )
    landed = inbound_files.filter(F.col("inbound_key").startswith(HIT_PREFIX)).select(*FILE, "landed_at")
    lag = (F.unix_micros("succeeded_at") - ntz_epoch_micros(F.col("landed_at"))) / 1_000_000
    return landed.join(notified, FILE, "left").join(runs, FILE, "left").select(
        "inbound_key", "landed_at", "notified_at", "requested_at", "succeeded_at", lag.alias("lag_seconds")
    )


def file_run_status(inbound_files: DataFrame, run_requests: DataFrame, job_events: DataFrame) -> DataFrame:
    """Per landed hit file: its number of runs, and the last one with its state (NULL while open)."""
    landed = inbound_files.filter(F.col("inbound_key").startswith(HIT_PREFIX)).select(*FILE).distinct()
    runs = runs_of_files(run_requests, job_events).groupBy(*FILE).agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.struct("requested_at", "job_run_id", "final_state")).alias("last")
    )
    return landed.join(runs, FILE, "left").select(
        *FILE,
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.col("last.job_run_id").alias("last_run_id"),
        F.col("last.final_state").alias("last_state"),
    )


def runs_to_retry(status: DataFrame) -> DataFrame:
    """The files whose last run failed or timed out, or that have no run."""
    return status.filter((F.col("attempts") == 0) | F.col("last_state").isin("FAILED", "TIMEOUT"))
