"""Reports started by storage notifications: repeated puts, redeliveries and restarts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from searchcredit.streaming import event_reports as er
from searchcredit.streaming.event_streams import EVENT_SCHEMA
from test_models import made_up_hits

G = "http://www.google.com/search?q="


def put(event_id, key):
    # An invented notification of an object put into the bucket "b".
    record = {"eventName": "ObjectCreated:Put", "s3": {"bucket": {"name": "b"}, "object": {"key": key}}}
    return event_id, None, json.dumps({"Records": [record]})


def raw_hits(spark, revenue):
    rows = [("1.1.1.1", "1000000000", None, None, None, G + "ipod"), ("1.1.1.1", "1000000060", None, "1", f"a;b;1;{revenue};", None)]
    hits = made_up_hits(spark, rows)
    return hits.select("ip", "hit_time_gmt", "event_list", "product_list", "referrer", F.lit("in/a b.tsv").alias("inbound_key"))


def test_each_put_reports_its_object_once_across_restarts(spark, scratch):
    def deliver(events, revenue):
        spark.createDataFrame(events, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(scratch + "/events")
        er.stream_event_reports(spark, scratch + "/events", raw_hits(spark, revenue), scratch, scratch + "/checkpoint").awaitTermination()
        return {tuple(r) for r in er.read_event_reports(spark, scratch).collect()}

    first = deliver([put("1", "in/a+b.tsv"), put("1", "in/a+b.tsv"), put("2", "errors/x.tsv")], 20)
    assert first == {("b", "in/a b.tsv", 1, 1, 20), ("b", "errors/x.tsv", 1, 0, 0)}
    # The corrected file is put again, and an old event comes once more.
    again = deliver([put("3", "in/a+b.tsv"), put("2", "errors/x.tsv")], 30)
    assert again == {("b", "in/a b.tsv", 2, 1, 30), ("b", "errors/x.tsv", 1, 0, 0)}
