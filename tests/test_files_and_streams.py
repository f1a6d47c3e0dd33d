"""Landed files in, reports and tables out: batch jobs and streams.

Every hit file here is made up for the test and written to a new scratch folder.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from searchcredit.sources.hit_log import read_hits, read_landed_hits
from searchcredit.streaming import event_streams as es

HEADER = "\t".join(f"Col{i}" for i in range(12))


def line(ip, t, events="", products="", ref="", date_time="2026-03-01 10:00:00"):
    fields = [t, date_time, "agent", ip, events, "city", "region", "usa", "page", "http://shop.example/p", products, ref]
    return "\t".join(fields)


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")


G = "http://www.google.com/search?q="


def visible(folder):
    """Entries of a folder without the file system's hidden checksum files."""
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def test_fixed_schema_read(spark, scratch):
    path = os.path.join(scratch, "in", "hits.tsv")
    rows = [
        line("1.1.1.1", "1000000001"),
        "1000000002\t2026-03-01 10:00:00\tagent",
        line("1.1.1.1", "1000000003") + "\textra\tfields",
        line("1.1.1.1", "1000000004", date_time="not a time"),
        line("1.1.1.1", "1000000005", ref='"a\tb"'),
        line("", "1000000006"),
    ]
    write(path, rows)
    got = read_hits(spark, path).orderBy("hit_time_gmt").collect()
    assert len(got) == 6
    assert got[1]["user_agent"] == "agent" and got[1]["referrer"] is None
    assert got[2]["referrer"] is None and got[2]["ip"] == "1.1.1.1"
    assert got[3]["date_time"] is None and got[3]["ip"] == "1.1.1.1"
    assert got[4]["referrer"] == "a\tb"
    assert got[5]["ip"] is None


def test_landed_keys_are_recovered(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    key = "landing/hitdata/dt=2026-03-01/hits a+b (resend).tsv"
    write(os.path.join(inbox, key), [line("a", "1000000001")])
    got = read_landed_hits(spark, inbox).select("inbound_key", "ip").collect()
    assert [tuple(r) for r in got] == [(key, "a")]


def test_stream_arrivals_once_per_event(spark, scratch):
    events, table, ckpt = (os.path.join(scratch, x) for x in ("events", "table", "ckpt"))
    # Invented storage notifications; the second file redelivers the first event.
    put = '{"Records":[{"eventSource":"aws:s3","eventName":"ObjectCreated:Put","s3":{"bucket":{"name":"b"},"object":{"key":"k%3D1+x.tsv"}}}]}'
    ts = dt.datetime(2026, 3, 1)
    first = spark.createDataFrame([("e1", ts, put), ("e2", ts, "{bad")], es.EVENT_SCHEMA)
    first.coalesce(1).write.parquet(os.path.join(events, "part1"))
    es.stream_arrival_paths(spark, events + "/*", table, ckpt).awaitTermination()
    again = spark.createDataFrame([("e1", ts, put), ("e3", ts, put)], es.EVENT_SCHEMA)
    again.coalesce(1).write.parquet(os.path.join(events, "part2"))
    es.stream_arrival_paths(spark, events + "/*", table, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert got == [("e1", "b", "k=1 x.tsv", "s3a://b/k=1 x.tsv"), ("e3", "b", "k=1 x.tsv", "s3a://b/k=1 x.tsv")]
