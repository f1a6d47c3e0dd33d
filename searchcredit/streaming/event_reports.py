"""Report runs started by storage notifications: one run for every file put.

A file that is put again is reported again, and its report replaces the
earlier one.  Redelivered events start nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchcredit.operators import pipeline_events as pe
from searchcredit.streaming.event_streams import event_stream
from searchcredit.streaming.file_reports import file_reports, read_file_reports, write_file_reports

OBJECT = ["bucket", "object_key"]


def _report_name() -> Column:
    return F.concat_ws("/", *OBJECT).alias("inbound_key")


def stream_event_reports(
    spark: SparkSession, events: str, hits: DataFrame, root: str, checkpoint: str, files_per_batch: int | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Publish the keyword revenue of every object put, from its own hits.

    Reports lie in ``root/reports`` and the runs in ``root/runs``, both
    written so that a repeated batch replaces what it wrote before.
    """
    puts = pe.arrival_paths(event_stream(spark, events, files_per_batch)).dropna(subset=OBJECT).dropDuplicates(["event_id"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # The reports read the batch back from the log of runs.
        runs = f"{root}/runs/batch_id={batch_id}"
        batch.select("event_id", *OBJECT).write.mode("overwrite").parquet(runs)
        objects = spark.read.schema(batch.select("event_id", *OBJECT).schema).parquet(runs).select(*OBJECT).distinct()
        own = hits.join(objects, hits["inbound_key"] == objects["object_key"], "left_semi")
        reports = file_reports(own).withColumnRenamed("inbound_key", "object_key").join(objects, "object_key")
        named = reports.select(_report_name(), "search_engine_domain", "search_keyword", "revenue")
        write_file_reports(named, objects.select(_report_name()), f"{root}/reports")

    writer = puts.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_event_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every reported object with its number of runs, and the rows and revenue of its report."""
    schema = "event_id string, bucket string, object_key string, batch_id long"
    runs = spark.read.schema(schema).parquet(f"{root}/runs").groupBy(*OBJECT).agg(F.count(F.lit(1)).alias("runs"))
    reports = read_file_reports(spark, f"{root}/reports").groupBy("inbound_key").agg(
        F.count(F.lit(1)).alias("report_rows"), F.sum("revenue").alias("revenue")
    )
    found = runs.withColumn("inbound_key", _report_name()).join(reports, "inbound_key", "left")
    return found.select(*OBJECT, "runs", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("report_rows", "revenue")))
