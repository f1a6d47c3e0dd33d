"""Queries over the storage and job-state notification tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchcredit.operators import file_runs as fr
from searchcredit.operators import hit_audits as ha
from searchcredit.operators import pipeline_events as pe
from searchcredit.plans import jobs
from searchcredit.sources.hit_log import load_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


# The event tables with invalid payloads blanked, so that no JSON function
# ever sees malformed text.
_SE = "(SELECT event_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS payload FROM storage_events)"
_JE = "(SELECT event_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS payload FROM job_events)"

# JSON object check and text-field access in DuckDB.
_OBJ = "coalesce(json_valid(payload) AND try(json_type(payload)) = 'OBJECT', false)"


def _text(path: str) -> str:
    return f"(CASE WHEN try(json_type(payload, '{path}')) = 'VARCHAR' THEN try(json_extract_string(payload, '{path}')) END)"


def _form_decode(x: str) -> str:
    return (
        f"coalesce(try(url_decode(replace({x}, '+', ' '))), "
        f"try(url_decode(regexp_replace(replace({x}, '+', ' '), '%[89A-Fa-f][0-9A-Fa-f]', '%EF%BF%BD', 'g'))))"
    )


def arrival_paths_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run requests from new-object notifications, written for the scheduler to start."""
    return jobs.request_runs(_t(spark, tables_dir, "storage_events"), jobs.work_folder(spark, "run-requests"))


ARRIVAL_PATHS_SQL = f"""WITH e AS (
  SELECT event_id, json_extract_string(payload, '$.Records[0].s3.bucket.name') AS bucket,
    {_form_decode("json_extract_string(payload, '$.Records[0].s3.object.key')")} AS object_key
  FROM {_SE} storage_events
  WHERE {_OBJ} AND json_extract_string(payload, '$.Records[0].eventName') = 'ObjectCreated:Put'
)
SELECT event_id, bucket, object_key, 's3a://' || bucket || '/' || object_key AS input_path FROM e"""


def failed_job_runs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FAILED state changes of watched jobs."""
    return pe.failed_runs(_t(spark, tables_dir, "job_events"), _t(spark, tables_dir, "watched_jobs"))


FAILED_JOB_RUNS_SQL = f"""SELECT e.event_id, w.job_name, json_extract_string(e.payload, '$.detail.jobRunId') AS job_run_id,
  {_text("$.time").replace("payload", "e.payload")} AS event_time, w.alert_topic
FROM {_JE} e JOIN watched_jobs w ON json_extract_string(e.payload, '$.detail.jobName') = w.job_name
WHERE json_valid(e.payload) AND json_type(e.payload) = 'OBJECT'
  AND json_extract_string(e.payload, '$.source') = 'aws.glue'
  AND json_extract_string(e.payload, '$."detail-type"') = 'Glue Job State Change'
  AND json_extract_string(e.payload, '$.detail.state') = 'FAILED'"""


def event_alerts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert texts of storage and job events."""
    return pe.event_alerts(_t(spark, tables_dir, "storage_events"), _t(spark, tables_dir, "job_events"))


EVENT_ALERTS_SQL = f"""WITH e AS (
  SELECT event_id, payload FROM {_SE} s UNION ALL SELECT event_id, payload FROM {_JE} j
), l AS (
  SELECT event_id, payload,
    CASE WHEN json_extract_string(payload, '$.Records[0].eventSource') = 'aws:s3' THEN 's3'
         WHEN json_extract_string(payload, '$.source') = 'aws.glue' THEN 'glue' END AS event_source
  FROM e WHERE {_OBJ}
), t AS (
  SELECT event_id, event_source,
    CASE WHEN event_source = 's3' THEN 'The error file "' || {_text('$.Records[0].s3.object.key')} ||
           '" has landed in S3 bucket "' || {_text('$.Records[0].s3.bucket.name')} || '".'
         ELSE 'Glue job "' || {_text('$.detail.jobName')} || '" has ' || {_text('$.detail.state')} ||
           ' at ' || {_text('$.time')} || '.' END AS alert_text
  FROM l WHERE event_source IS NOT NULL
)
SELECT * FROM t WHERE alert_text IS NOT NULL"""


def failure_notifications_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert message per failed event of a watched job, appended to an alerts table."""
    events, watched = (_t(spark, tables_dir, name) for name in ("job_events", "watched_jobs"))
    return jobs.append_alerts(pe.failure_notifications(events, watched), jobs.work_folder(spark, "alerts"))


FAILURE_NOTIFICATIONS_SQL = f"""SELECT event_id, min(alert_topic) AS topic,
  min('Glue job "' || job_name || '" has FAILED at ' || event_time || '.') AS message
FROM ({FAILED_JOB_RUNS_SQL}) f WHERE event_time IS NOT NULL GROUP BY 1"""


def malformed_events_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows that the trigger or notifier cannot use."""
    root = jobs.work_folder(spark, "event-checks")
    feeds = ("storage_events", "job_events")
    storage, runs = (jobs.run_event_checks(_t(spark, tables_dir, f), f, f"{root}/{f}")[1] for f in feeds)
    return storage.unionByName(runs)


MALFORMED_EVENTS_SQL = f"""SELECT 'storage_events' AS feed, event_id, received_at,
  CASE WHEN NOT {_OBJ} THEN 'invalid_json'
       WHEN try(json_type(payload, '$.Records[0]')) IS NULL OR {_text('$.Records[0].s3.bucket.name')} IS NULL
         OR {_text('$.Records[0].s3.object.key')} IS NULL THEN 'missing_fields' END AS reason
FROM {_SE} storage_events WHERE reason IS NOT NULL
UNION ALL
SELECT 'job_events', event_id, received_at,
  CASE WHEN NOT {_OBJ} THEN 'invalid_json'
       WHEN {_text('$.source')} IS NULL OR {_text('$."detail-type"')} IS NULL OR {_text('$.time')} IS NULL THEN 'missing_fields' END AS reason
FROM {_JE} job_events WHERE reason IS NOT NULL"""


def duplicate_deliveries_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered more than once on either feed."""
    return pe.duplicate_deliveries(
        [("storage_events", _t(spark, tables_dir, "storage_events")), ("job_events", _t(spark, tables_dir, "job_events"))]
    )


DUPLICATE_DELIVERIES_SQL = """SELECT feed, event_id, count(*) AS deliveries, min(received_at) AS first_received,
  max(received_at) AS last_received FROM (
  SELECT 'storage_events' AS feed, event_id, received_at FROM storage_events
  UNION ALL SELECT 'job_events', event_id, received_at FROM job_events)
GROUP BY 1, 2 HAVING count(*) >= 2"""


def file_arrival_reconciliation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed objects matched with their Put notifications."""
    return pe.file_arrival_reconciliation(_t(spark, tables_dir, "inbound_files"), _t(spark, tables_dir, "storage_events"))


FILE_ARRIVAL_RECONCILIATION_SQL = f"""WITH rows AS (
  SELECT row_number() OVER () AS rid, event_id, payload FROM {_SE} storage_events WHERE {_OBJ}
), recs AS (
  SELECT rid, event_id, unnest(CAST(json_extract(payload, '$.Records') AS JSON[])) AS r FROM rows
  WHERE json_type(payload, '$.Records') = 'ARRAY'
), named AS (
  SELECT DISTINCT rid, event_id, json_extract_string(r, '$.s3.bucket.name') AS bucket,
    {_form_decode("json_extract_string(r, '$.s3.object.key')")} AS object_key
  FROM recs WHERE json_extract_string(r, '$.eventName') = 'ObjectCreated:Put'
), per AS (
  SELECT bucket, object_key, count(DISTINCT event_id) AS put_events, count(*) AS deliveries FROM named GROUP BY 1, 2
)
SELECT coalesce(f.bucket, per.bucket) AS bucket, coalesce(f.inbound_key, per.object_key) AS object_key,
  f.inbound_key IS NOT NULL AS in_listing, coalesce(per.put_events, 0) AS put_events, coalesce(per.deliveries, 0) AS deliveries
FROM inbound_files f FULL OUTER JOIN per ON f.bucket = per.bucket AND f.inbound_key = per.object_key"""


def job_run_outcomes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of every job run."""
    return pe.job_run_outcomes(_t(spark, tables_dir, "job_events"))


JOB_RUN_OUTCOMES_SQL = f"""WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, {_text('$.detail.jobRunId')} AS job_run_id,
    json_extract_string(payload, '$.detail.jobName') AS job_name,
    json_extract_string(payload, '$.detail.state') AS state,
    TRY_CAST(json_extract_string(payload, '$.time') AS TIMESTAMPTZ) AS t
  FROM {_JE} job_events
  WHERE {_OBJ} AND json_extract_string(payload, '$.source') = 'aws.glue'
    AND json_extract_string(payload, '$."detail-type"') = 'Glue Job State Change'
    AND {_text('$.detail.jobRunId')} IS NOT NULL
)
SELECT job_run_id, arg_max(job_name, (t, state)) AS job_name, arg_max(state, (t, state)) AS final_state,
  max(t) AS ended_at, count(*) AS state_events
FROM e GROUP BY 1"""


def job_failure_rates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily runs and failure share per job."""
    return pe.job_failure_rates(pe.job_run_outcomes(_t(spark, tables_dir, "job_events")))


JOB_FAILURE_RATES_SQL = f"""SELECT job_name, CAST(ended_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS runs,
  count(*) FILTER (WHERE final_state = 'SUCCEEDED') AS succeeded, count(*) FILTER (WHERE final_state = 'FAILED') AS failed,
  count(*) FILTER (WHERE final_state = 'TIMEOUT') AS timed_out, count(*) FILTER (WHERE final_state = 'STOPPED') AS stopped,
  (count(*) FILTER (WHERE final_state = 'FAILED') + count(*) FILTER (WHERE final_state = 'TIMEOUT')) / count(*) AS failure_share
FROM ({JOB_RUN_OUTCOMES_SQL}) o GROUP BY 1, 2"""


def inbound_volume_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes landed per day."""
    return pe.inbound_volume_daily(_t(spark, tables_dir, "inbound_files"), ha.HIT_PREFIX, ha.REJECTED_PREFIX)


INBOUND_VOLUME_DAILY_SQL = """SELECT CAST(landed_at AS DATE) AS day,
  count(*) FILTER (WHERE starts_with(inbound_key, 'landing/hitdata/')) AS hit_files,
  CAST(coalesce(sum(size_bytes) FILTER (WHERE starts_with(inbound_key, 'landing/hitdata/')), 0) AS BIGINT) AS hit_bytes,
  count(*) FILTER (WHERE starts_with(inbound_key, 'errors/')) AS rejected_files,
  count(*) FILTER (WHERE NOT starts_with(inbound_key, 'landing/hitdata/') AND NOT starts_with(inbound_key, 'errors/')) AS other_files
FROM inbound_files GROUP BY 1"""


def alert_volume_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure alerts per topic per day."""
    return pe.alert_volume_daily(pe.failure_messages(_t(spark, tables_dir, "job_events"), _t(spark, tables_dir, "watched_jobs")))


ALERT_VOLUME_DAILY_SQL = f"""WITH f AS (
  SELECT event_id, min(alert_topic) AS topic, min(job_name) AS job_name, min(event_time) AS event_time
  FROM ({FAILED_JOB_RUNS_SQL}) x WHERE event_time IS NOT NULL GROUP BY 1
)
SELECT topic, CAST(TRY_CAST(event_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS alerts,
  count(DISTINCT job_name) AS jobs FROM f GROUP BY 1, 2"""


_FILE_RUNS_CTE = f"""outcomes AS ({JOB_RUN_OUTCOMES_SQL}), runs AS (
  SELECT DISTINCT r.job_run_id, r.requested_at, o.final_state, o.ended_at,
    CASE WHEN json_valid(arguments) THEN json_extract_string(arguments, '$."--s3_bucket"') END AS bucket,
    CASE WHEN json_valid(arguments) THEN json_extract_string(arguments, '$."--s3_key"') END AS inbound_key
  FROM run_requests r LEFT JOIN outcomes o ON r.job_run_id = o.job_run_id
)"""


def file_processing_lag_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed hit file, the time from landing to its first successful report."""
    names = ("inbound_files", "storage_events", "run_requests", "job_events")
    return fr.file_processing_lag(*(_t(spark, tables_dir, n) for n in names))


FILE_PROCESSING_LAG_SQL = f"""WITH {_FILE_RUNS_CTE}, recs AS (
  SELECT received_at, unnest(CAST(json_extract(payload, '$.Records') AS JSON[])) AS r
  FROM {_SE} storage_events WHERE {_OBJ} AND json_type(payload, '$.Records') = 'ARRAY'
), notified AS (
  SELECT json_extract_string(r, '$.s3.bucket.name') AS bucket,
    {_form_decode("json_extract_string(r, '$.s3.object.key')")} AS inbound_key, min(received_at) AS notified_at
  FROM recs WHERE json_extract_string(r, '$.eventName') = 'ObjectCreated:Put' GROUP BY 1, 2
), done AS (
  SELECT bucket, inbound_key, min(requested_at) AS requested_at,
    min(ended_at) FILTER (WHERE final_state = 'SUCCEEDED') AS succeeded_at
  FROM runs GROUP BY 1, 2
)
SELECT f.inbound_key, f.landed_at, n.notified_at, d.requested_at, d.succeeded_at,
  (epoch_us(d.succeeded_at) - epoch_us(f.landed_at)) / 1000000 AS lag_seconds
FROM inbound_files f LEFT JOIN notified n ON f.bucket = n.bucket AND f.inbound_key = n.inbound_key
LEFT JOIN done d ON f.bucket = d.bucket AND f.inbound_key = d.inbound_key
WHERE starts_with(f.inbound_key, 'landing/hitdata/')"""


def failed_run_retries_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose last report run failed, or that have none, with the runs to request."""
    names = ("inbound_files", "run_requests", "job_events")
    return jobs.request_retries(*(_t(spark, tables_dir, n) for n in names), jobs.work_folder(spark, "retries"))


FAILED_RUN_RETRIES_SQL = f"""WITH {_FILE_RUNS_CTE}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bucket, inbound_key ORDER BY requested_at DESC, job_run_id DESC) AS n,
    count(*) OVER (PARTITION BY bucket, inbound_key) AS attempts
  FROM runs
)
SELECT DISTINCT f.bucket, f.inbound_key, coalesce(r.attempts, 0) AS attempts, r.job_run_id AS last_run_id, r.final_state AS last_state
FROM inbound_files f LEFT JOIN ranked r ON f.bucket = r.bucket AND f.inbound_key = r.inbound_key AND r.n = 1
WHERE starts_with(f.inbound_key, 'landing/hitdata/') AND (r.job_run_id IS NULL OR r.final_state IN ('FAILED', 'TIMEOUT'))"""
