"""Notification handling on made-up payloads (bucket names, keys and job names are invented)."""

from __future__ import annotations

import datetime as dt

from searchcredit.operators import pipeline_events as pe
from searchcredit.streaming import event_streams as es
from searchcredit.streaming.event_streams import EVENT_SCHEMA

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def rec(key, name="ObjectCreated:Put", bucket="inbound", source="aws:s3"):
    return (
        f'{{"eventSource":"{source}","eventName":"{name}",'
        f'"s3":{{"bucket":{{"name":"{bucket}"}},"object":{{"key":"{key}"}}}}}}'
    )


STORAGE = [
    ("s1", T0, '{"Records":[' + rec("day%3D1/hits+5.tsv") + "," + rec("other.tsv") + "]}"),
    ("s2", T0, '{"Records":[' + rec("gone.tsv", name="ObjectRemoved:Delete") + "]}"),
    ("s3", T0, '{"Records":[]}'),
    ("s4", T0, '{"Service":"Amazon S3","Event":"s3:TestEvent"}'),
    ("s5", T0, '{"Records":[{"eventSource":"aws:s3"'),
    ("s6", T0, '{"Records":[{"eventSource":"aws:s3","eventName":"ObjectCreated:Put","s3":{"bucket":{"name":7},"object":{"key":"k"}}}]}'),
]


def job(state, name="report-job", source="aws.glue", kind="Glue Job State Change", time='"2026-03-01T00:00:07Z"', run="jr_1"):
    return (
        f'{{"source":"{source}","detail-type":"{kind}","time":{time},'
        f'"detail":{{"jobName":"{name}","state":"{state}","jobRunId":"{run}"}}}}'
    )


JOBS = [
    ("j1", T0, job("FAILED")),
    ("j1", T0, job("FAILED")),
    ("j2", T0, job("TIMEOUT", run="jr_2")),
    ("j3", T0, job("FAILED", name="unwatched-job", run="jr_3")),
    ("j4", T0, job("FAILED", source="app.scheduler")),
    ("j5", T0, job("FAILED", kind="Glue Job Run Status")),
    ("j6", T0, job("FAILED", time="null", run="jr_6")),
    ("j7", T0, '{"source":"aws.glue","detail":{"jobName":'),
    ("j8", T0, job("SUCCEEDED", run="jr_2", time='"2026-03-01T00:09:00Z"')),
]


def frames(spark):
    storage = spark.createDataFrame(STORAGE, EVENT_SCHEMA)
    jobs = spark.createDataFrame(JOBS, EVENT_SCHEMA)
    watched = spark.createDataFrame([("report-job", "report-failures", "rule")], "job_name string, alert_topic string, rule_name string")
    return storage, jobs, watched


def test_arrival_paths_read_the_first_record(spark):
    storage, _, _ = frames(spark)
    got = sorted(tuple(r) for r in pe.arrival_paths(storage).collect())
    assert got == [
        ("s1", "inbound", "day=1/hits 5.tsv", "s3a://inbound/day=1/hits 5.tsv"),
        ("s6", "7", "k", "s3a://7/k"),
    ]


def test_alerts_need_text_fields(spark):
    storage, jobs, _ = frames(spark)
    got = {r["event_id"]: r["alert_text"] for r in pe.event_alerts(storage, jobs).collect()}
    assert got["s1"] == 'The error file "day%3D1/hits+5.tsv" has landed in S3 bucket "inbound".'
    assert got["s2"] == 'The error file "gone.tsv" has landed in S3 bucket "inbound".'
    assert got["j2"] == 'Glue job "report-job" has TIMEOUT at 2026-03-01T00:00:07Z.'
    assert "s6" not in got and "j6" not in got and "j7" not in got and "s4" not in got and "j4" not in got
    assert "j5" in got


def test_failure_rule_and_notifications(spark):
    _, jobs, watched = frames(spark)
    runs = sorted(tuple(r) for r in pe.failed_runs(jobs, watched).collect())
    assert [r[0] for r in runs] == ["j1", "j1", "j6"]
    notes = sorted(tuple(r) for r in pe.failure_notifications(jobs, watched).collect())
    assert notes == [("j1", "report-failures", 'Glue job "report-job" has FAILED at 2026-03-01T00:00:07Z.')]


def test_a_time_that_is_no_text_gives_no_alert(spark, scratch):
    _, _, watched = frames(spark)
    events = spark.createDataFrame([("n1", T0, job("FAILED", time="5")), ("n2", T0, job("FAILED"))], EVENT_SCHEMA)
    assert [r["event_id"] for r in pe.event_alert_texts(events).collect()] == ["n2"]
    assert [r["event_id"] for r in pe.failure_notifications(events, watched).collect()] == ["n2"]
    assert pe.alert_volume_daily(pe.failure_messages(events, watched)).first()["alerts"] == 1
    events.write.parquet(scratch + "/events")
    es.stream_failure_notifications(spark, scratch + "/events", watched, scratch + "/alerts", scratch + "/checkpoint").awaitTermination()
    assert [r["event_id"] for r in spark.read.parquet(scratch + "/alerts").collect()] == ["n2"]


def test_each_payload_is_parsed_once(spark):
    storage, jobs, watched = frames(spark)
    for rows in (pe.event_alerts(storage, jobs), pe.arrival_paths(storage), pe.job_run_outcomes(jobs), pe.failed_runs(jobs, watched)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1


def test_malformed_and_outcomes(spark):
    storage, jobs, _ = frames(spark)
    bad = sorted((r["feed"], r["event_id"], r["reason"]) for r in pe.malformed_events(storage, jobs).collect())
    assert bad == [
        ("job_events", "j6", "missing_fields"),
        ("job_events", "j7", "invalid_json"),
        ("storage_events", "s3", "missing_fields"),
        ("storage_events", "s4", "missing_fields"),
        ("storage_events", "s5", "invalid_json"),
        ("storage_events", "s6", "missing_fields"),
    ]
    outcomes = {r["job_run_id"]: (r["final_state"], r["state_events"]) for r in pe.job_run_outcomes(jobs).collect()}
    assert outcomes["jr_1"] == ("FAILED", 1)
    assert outcomes["jr_2"] == ("SUCCEEDED", 2)


def test_object_reconciliation_counts_every_record(spark):
    storage, _, _ = frames(spark)
    listing = spark.createDataFrame(
        [("day=1/hits 5.tsv", "inbound", 10, T0, "e1"), ("never-notified.tsv", "inbound", 5, T0, "e2")],
        "inbound_key string, bucket string, size_bytes long, landed_at timestamp_ntz, etag string",
    )
    got = {(r[0], r[1]): tuple(r)[2:] for r in pe.file_arrival_reconciliation(listing, storage).collect()}
    assert got[("inbound", "day=1/hits 5.tsv")] == (True, 1, 1)
    assert got[("inbound", "other.tsv")] == (False, 1, 1)
    assert got[("inbound", "never-notified.tsv")] == (True, 0, 0)
