"""Storage and job-state notifications as tables: run requests and alerts.

Payloads are parsed once into Spark's VARIANT type, so a malformed payload
is simply NULL and every field can be checked for being text before use.
All operators are row-local apart from explicit de-duplication, so each
also runs on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.times import epoch_day
from searchcredit.functions.urls import form_decode

# The one storage event wired to the report trigger.
PUT_EVENT = "ObjectCreated:Put"
STORAGE_SOURCE = "aws:s3"
JOB_SOURCE = "aws.glue"
STATE_CHANGE = "Glue Job State Change"
FAILED = "FAILED"

FIRST_RECORD = "$.Records[0]"


def parsed(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_v``: the payload as a VARIANT when it is one JSON object.

    The parser ignores what follows the first value, so the payload is parsed
    inside an object of two fields: text after it would break that object or
    add fields to it.  The parse sits behind a one-element generator, as it
    would otherwise be repeated for every field that is read from it.
    """
    whole = F.try_parse_json(F.concat(F.lit('{"payload":'), F.col(payload), F.lit(',"end":1}')))

    def one_object(parsed_whole: Column) -> Column:
        fields = F.map_keys(F.try_variant_get(parsed_whole, "$", "map<string,variant>"))
        v = F.try_variant_get(parsed_whole, "$.payload", "variant")
        return F.struct(F.when((F.size(fields) == 2) & F.schema_of_variant(v).startswith("OBJECT"), v).alias("_v"))

    return df.select("*", F.inline_outer(F.transform(F.array(whole), one_object)))


def text_at(path: str, v: str = "_v") -> Column:
    """The text at ``path``, NULL when absent or not a JSON string."""
    node = F.try_variant_get(F.col(v), path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(F.col(v), path, "string"))


def _all_text(*cols: Column) -> Column:
    cond = None
    for c in cols:
        cond = c.isNotNull() if cond is None else cond & c.isNotNull()
    return cond


def arrival_paths(storage_events: DataFrame) -> DataFrame:
    """New-object notifications as bucket, decoded key and input path."""
    ev = parsed(storage_events)
    first_name = F.try_variant_get(F.col("_v"), FIRST_RECORD + ".eventName", "string")
    bucket = F.try_variant_get(F.col("_v"), FIRST_RECORD + ".s3.bucket.name", "string")
    key = form_decode(F.try_variant_get(F.col("_v"), FIRST_RECORD + ".s3.object.key", "string"))
    return (
        ev.filter(F.col("_v").isNotNull() & (first_name == PUT_EVENT))
        .select("event_id", bucket.alias("bucket"), key.alias("object_key"))
        .withColumn("input_path", F.concat(F.lit("s3a://"), F.col("bucket"), F.lit("/"), F.col("object_key")))
    )


def _job_fields(job_events: DataFrame) -> DataFrame:
    ev = parsed(job_events)
    return ev.filter(F.col("_v").isNotNull()).select(
        "*",
        F.try_variant_get(F.col("_v"), "$.source", "string").alias("_source"),
        F.try_variant_get(F.col("_v"), "$['detail-type']", "string").alias("_detail_type"),
        F.try_variant_get(F.col("_v"), "$.detail.state", "string").alias("_state"),
        F.try_variant_get(F.col("_v"), "$.detail.jobName", "string").alias("_job_name"),
        text_at("$.detail.jobRunId").alias("_run_id"),
        text_at("$.time").alias("_time"),
    )


def failed_runs(job_events: DataFrame, watched_jobs: DataFrame) -> DataFrame:
    """FAILED state changes of watched jobs, one row per delivered event.

    A time that is not text is no time.
    """
    ev = _job_fields(job_events).filter(
        (F.col("_source") == JOB_SOURCE) & (F.col("_detail_type") == STATE_CHANGE) & (F.col("_state") == FAILED)
    )
    watched = watched_jobs.select(F.col("job_name").alias("_watched"), "alert_topic")
    return ev.join(watched, ev["_job_name"] == watched["_watched"]).select(
        "event_id",
        F.col("_job_name").alias("job_name"),
        F.try_variant_get(F.col("_v"), "$.detail.jobRunId", "string").alias("job_run_id"),
        F.col("_time").alias("event_time"),
        "alert_topic",
    )


def event_alert_texts(events: DataFrame) -> DataFrame:
    """Label events by source and build their alert text; unknown gives none."""
    ev = parsed(events)
    record_source = F.try_variant_get(F.col("_v"), FIRST_RECORD + ".eventSource", "string")
    source = F.try_variant_get(F.col("_v"), "$.source", "string")
    label = F.when(record_source == STORAGE_SOURCE, F.lit("s3")).when(source == JOB_SOURCE, F.lit("glue"))
    key = text_at(FIRST_RECORD + ".s3.object.key")
    bucket = text_at(FIRST_RECORD + ".s3.bucket.name")
    job, state, at = text_at("$.detail.jobName"), text_at("$.detail.state"), text_at("$.time")
    text = (
        F.when(
            F.col("event_source") == "s3",
            F.concat(F.lit('The error file "'), key, F.lit('" has landed in S3 bucket "'), bucket, F.lit('".')),
        ).when(
            F.col("event_source") == "glue",
            F.concat(F.lit('Glue job "'), job, F.lit('" has '), state, F.lit(" at "), at, F.lit(".")),
        )
    )
    return (
        ev.filter(F.col("_v").isNotNull())
        .withColumn("event_source", label)
        .filter(F.col("event_source").isNotNull())
        .withColumn("alert_text", text)
        .filter(F.col("alert_text").isNotNull())
        .select("event_id", "event_source", "alert_text")
    )


def event_alerts(storage_events: DataFrame, job_events: DataFrame) -> DataFrame:
    """Alerts of both event feeds."""
    cols = ["event_id", "payload"]
    return event_alert_texts(storage_events.select(*cols).unionByName(job_events.select(*cols)))


def failure_messages(job_events: DataFrame, watched_jobs: DataFrame) -> DataFrame:
    """Failed runs of watched jobs as alert messages with topic and time."""
    return (
        failed_runs(job_events, watched_jobs)
        .filter(F.col("event_time").isNotNull())
        .select(
            "event_id",
            F.col("alert_topic").alias("topic"),
            F.concat(F.lit('Glue job "'), F.col("job_name"), F.lit('" has FAILED at '), F.col("event_time"), F.lit("."))
            .alias("message"),
            "job_name",
            "event_time",
        )
    )


def failure_notifications(job_events: DataFrame, watched_jobs: DataFrame) -> DataFrame:
    """One alert per failed event of a watched job; redeliveries alert once."""
    return (
        failure_messages(job_events, watched_jobs)
        .groupBy("event_id")
        .agg(F.min(F.struct("topic", "message")).alias("m"))
        .select("event_id", "m.topic", "m.message")
    )


def storage_problem(v: str = "_v") -> Column:
    records_first = F.try_variant_get(F.col(v), FIRST_RECORD, "variant")
    return F.when(F.col(v).isNull(), F.lit("invalid_json")).when(
        records_first.isNull()
        | text_at(FIRST_RECORD + ".s3.bucket.name").isNull()
        | text_at(FIRST_RECORD + ".s3.object.key").isNull(),
        F.lit("missing_fields"),
    )


def job_problem(v: str = "_v") -> Column:
    return F.when(F.col(v).isNull(), F.lit("invalid_json")).when(
        ~_all_text(text_at("$.source"), text_at("$['detail-type']"), text_at("$.time")),
        F.lit("missing_fields"),
    )


def with_event_problem(events: DataFrame, feed: str) -> DataFrame:
    """The events with the ``reason`` their consumers cannot use them, NULL if they can."""
    problem = storage_problem() if feed == "storage_events" else job_problem()
    return parsed(events).withColumn("reason", problem).drop("_v")


def split_malformed(events: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """(usable rows unchanged, quarantined rows with feed and reason)."""
    checked = with_event_problem(events, feed)
    usable = checked.filter(F.col("reason").isNull()).drop("reason")
    bad = checked.filter(F.col("reason").isNotNull()).select(
        F.lit(feed).alias("feed"), "event_id", "received_at", "reason"
    )
    return usable, bad


def malformed_events(storage_events: DataFrame, job_events: DataFrame) -> DataFrame:
    """Event rows their consumers cannot use, from both feeds."""
    _, bad_storage = split_malformed(storage_events, "storage_events")
    _, bad_jobs = split_malformed(job_events, "job_events")
    return bad_storage.unionByName(bad_jobs)


def duplicate_deliveries(feeds: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Events delivered twice or more on a feed, with first and last receipt."""
    union = None
    for name, df in feeds:
        part = df.select(F.lit(name).alias("feed"), "event_id", "received_at")
        union = part if union is None else union.unionByName(part)
    return (
        union.groupBy("feed", "event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("deliveries") >= 2)
    )


def put_objects(storage_events: DataFrame) -> DataFrame:
    """Every (bucket, decoded key) named by a Put record, once per event row."""
    records = F.try_variant_get(F.col("_v"), "$.Records", "array<variant>")
    objects = F.array_distinct(
        F.transform(
            F.filter(records, lambda r: F.try_variant_get(r, "$.eventName", "string") == PUT_EVENT),
            lambda r: F.struct(
                F.try_variant_get(r, "$.s3.bucket.name", "string").alias("bucket"),
                form_decode(F.try_variant_get(r, "$.s3.object.key", "string")).alias("object_key"),
            ),
        )
    )
    return (
        parsed(storage_events)
        .filter(F.col("_v").isNotNull())
        .select("event_id", "received_at", F.explode(objects).alias("o"))
        .select("event_id", "received_at", "o.bucket", "o.object_key")
    )


def file_arrival_reconciliation(inbound_files: DataFrame, storage_events: DataFrame) -> DataFrame:
    """Landed objects against their Put notifications."""
    named = put_objects(storage_events)
    per_object = named.groupBy("bucket", "object_key").agg(
        F.count_distinct("event_id").alias("put_events"), F.count(F.lit(1)).alias("deliveries")
    )
    listing = inbound_files.select("bucket", F.col("inbound_key").alias("object_key"), F.lit(True).alias("listed"))
    joined = listing.join(per_object, ["bucket", "object_key"], "full_outer")
    return joined.select(
        "bucket",
        "object_key",
        F.coalesce("listed", F.lit(False)).alias("in_listing"),
        F.coalesce("put_events", F.lit(0)).cast("long").alias("put_events"),
        F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
    )


def run_state_events(job_events: DataFrame) -> DataFrame:
    """State-change events that name a run, one row per delivered event."""
    ev = _job_fields(job_events).filter(
        (F.col("_source") == JOB_SOURCE) & (F.col("_detail_type") == STATE_CHANGE) & F.col("_run_id").isNotNull()
    )
    return ev.select(
        "event_id",
        F.col("_run_id").alias("job_run_id"),
        F.col("_job_name").alias("job_name"),
        F.col("_state").alias("state"),
        F.try_variant_get(F.col("_v"), "$.time", "string").try_cast("timestamp").alias("event_time"),
    )


def merge_run_outcomes(events: DataFrame) -> DataFrame:
    """Fold de-duplicated state events into one row per run."""
    return events.groupBy("job_run_id").agg(
        F.max(F.struct("event_time", "state", "job_name")).alias("last"),
        F.count(F.lit(1)).alias("state_events"),
    ).select(
        "job_run_id",
        F.col("last.job_name").alias("job_name"),
        F.col("last.state").alias("final_state"),
        F.col("last.event_time").alias("ended_at"),
        "state_events",
    )


def job_run_outcomes(job_events: DataFrame) -> DataFrame:
    """Final state of every job run, redeliveries removed."""
    distinct_events = (
        run_state_events(job_events)
        .groupBy("event_id")
        .agg(F.min(F.struct("job_run_id", "event_time", "state", "job_name")).alias("e"))
        .select("e.*")
    )
    return merge_run_outcomes(distinct_events)


def job_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Daily runs and failure share per job, from final run states."""
    day = epoch_day(F.unix_seconds(F.col("ended_at")))
    counts = outcomes.groupBy("job_name", day.alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("final_state") == "SUCCEEDED", 1)).alias("succeeded"),
        F.count(F.when(F.col("final_state") == "FAILED", 1)).alias("failed"),
        F.count(F.when(F.col("final_state") == "TIMEOUT", 1)).alias("timed_out"),
        F.count(F.when(F.col("final_state") == "STOPPED", 1)).alias("stopped"),
    )
    return counts.withColumn("failure_share", (F.col("failed") + F.col("timed_out")) / F.col("runs"))


def inbound_volume_daily(inbound_files: DataFrame, hit_prefix: str, rejected_prefix: str) -> DataFrame:
    """Files and bytes landed per UTC day, by kind of file."""
    key = F.col("inbound_key")
    is_hit = key.startswith(hit_prefix)
    is_rejected = key.startswith(rejected_prefix)
    return inbound_files.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.count(F.when(is_hit, 1)).alias("hit_files"),
        F.coalesce(F.sum(F.when(is_hit, F.col("size_bytes"))), F.lit(0)).cast("long").alias("hit_bytes"),
        F.count(F.when(is_rejected, 1)).alias("rejected_files"),
        F.count(F.when(~is_hit & ~is_rejected, 1)).alias("other_files"),
    )


def alert_volume_daily(messages: DataFrame) -> DataFrame:
    """Alerts per topic per UTC day of the event time, with distinct jobs."""
    once = messages.groupBy("event_id").agg(F.min(F.struct("topic", "job_name", "event_time")).alias("m")).select("m.*")
    day = epoch_day(F.unix_seconds(F.col("event_time").try_cast("timestamp")))
    per_job = once.groupBy("topic", day.alias("day"), "job_name").agg(F.count(F.lit(1)).alias("n"))
    return per_job.groupBy("topic", "day").agg(
        F.sum("n").cast("long").alias("alerts"), F.count(F.lit(1)).alias("jobs")
    )
