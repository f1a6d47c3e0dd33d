"""Inputs that tend to lose or corrupt rows: stray quotes, odd payloads, large sorts."""

import ipaddress
import os

from pyspark.sql import functions as F

from searchcredit.operators.components import connected_components
from searchcredit.operators.hit_audits import IPV6_PATTERN
from searchcredit.operators.ordering import with_position
from searchcredit.operators.pipeline_events import parsed
from searchcredit.operators.sketches import distinct_estimate
from searchcredit.sources.hit_log import LOG_COLUMNS, read_hits


def test_positions_are_whole_on_a_large_table(spark):
    rows = spark.range(2_000_000).select((F.xxhash64("id") % 1_000_003).alias("value"), "id")
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            out = with_position(rows, [F.col("value"), F.col("id")])
            found = out.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        assert tuple(found) == (2_000_000, 2_000_000, 1, 2_000_000)


def test_an_unclosed_quote_keeps_all_lines(spark, scratch):
    # A log made up for the test; the second line has a stray quote.
    lines = ["\t".join(LOG_COLUMNS), *("\t".join([str(i), "", '"agent' if i == 1 else "agent", *[""] * 9]) for i in range(5))]
    path = os.path.join(scratch, "hits.tsv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")
    assert sorted(r[0] for r in read_hits(spark, path).select("hit_time_gmt").collect()) == list("01234")


def test_only_one_whole_json_object_is_valid(spark):
    # Payloads made up for the test, some deliberately broken.
    cases = {
        '{"a":1}': True, '\n\t{"a":1} ': True, "{}": True, '{"a":1} oops': False, '{"a":1}{"b":2}': False, "[1]": False,
        '{"a":1},"x":{}': False, '"text"': False, '{"a":': False, "": False,
    }
    rows = parsed(spark.createDataFrame([(p,) for p in cases], "payload string")).select("payload", F.col("_v").isNotNull()).collect()
    assert dict(map(tuple, rows)) == cases


def test_ipv6_addresses(spark):
    cases = ["::", "::1", "1::", "1:2:3:4:5:6:7:8", "1:2:3:4:5::6:7:8:9:1.2.3.4", "1:2:3:4:5::1.2.3.4", "1::2:3:4:5:1.2.3.4", "1:2::3:4:5:6:1.2.3.4", "::1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "1:::2"]

    def valid(text):
        try:
            return bool(ipaddress.IPv6Address(text))
        except ValueError:
            return False

    df = spark.createDataFrame([(c,) for c in cases], "ip string")
    got = {r[0]: r[1] for r in df.select("ip", F.col("ip").rlike(IPV6_PATTERN)).collect()}
    assert got == {c: valid(c) for c in cases}


def test_small_groups_are_counted_exactly(spark):
    df = spark.range(99 * 5000).select((F.col("id") / 99).cast("long").alias("g"), "id")
    off = df.groupBy("g").agg(distinct_estimate(F.col("id")).alias("n")).filter("n != 99")
    assert off.count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links)
    assert found.count() == 3001 and found.filter("component != 0").count() == 0
