"""URL parsing, number reading and hit-time columns on rows the tests build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from searchcredit.functions.numbers import to_int
from searchcredit.functions.times import hit_day, hit_epoch_seconds
from searchcredit.functions.urls import referrer_domain, search_keyword

# Typical search-engine referrers and the engine and keyword they name.
ENGINE_URLS = [
    ("https://find.example/results?lang=en&q=trail+shoes", "find.example", "trail shoes"),
    ("https://www.lookup.example/s?p=Red%20Tent&page=3#top", "lookup.example", "red tent"),
]

# Edge cases of the domain and keyword rules.
EDGE_URLS = [
    ("http://WWW.Google.COM:8080/s?q=IPod", "google.com", "ipod"),
    ("http://awww.example.com/", "aexample.com", None),
    ("HTTP://a.example/?q=x", None, "x"),
    ("http://user:pw@a.example/", "user", None),
    ("app://x/?u=https://a_b.example/", "a_b.example", None),
    ("http://a.example/?q=second&p=first", "a.example", "first"),
    ("http://a.example/?p=&q=x", "a.example", "x"),
    ("http://a.example/?q=&q=b&q=c", "a.example", "b"),
    ("http://a.example/?p=+&q=x", "a.example", ""),
    ("http://a.example/?q=+CD%20%09Player+", "a.example", "cd player"),
    ("http://a.example/?q=a%C2%A0b", "a.example", "a b"),
    ("http://a.example/?q=c%2B%2B", "a.example", "c++"),
    ("http://a.example/?q=100%", "a.example", "100%"),
    ("http://a.example/?q=caf%E9", "a.example", "caf�"),
    ("http://a.example/?q=raw space", "a.example", "raw space"),
    ("http://a.example/#x?q=hidden", "a.example", None),
    ("http://www.shop.example/list?p=2", "shop.example", "2"),
    ("http://a.example/?%71=x", "a.example", None),
    ("http://a.example/?sp=1&q=z", "a.example", "z"),
    ("http://a.example/?q=a%1Cb", "a.example", "a b"),
    (None, None, None),
]


@pytest.mark.parametrize("url, domain, keyword", ENGINE_URLS + EDGE_URLS)
def test_domain_and_keyword(spark, url, domain, keyword):
    df = spark.createDataFrame([(url,)], "url string")
    row = df.select(referrer_domain(F.col("url")).alias("d"), search_keyword(F.col("url")).alias("k")).first()
    assert (row["d"], row["k"]) == (domain, keyword)


INTEGER_CASES = [
    ("290", 290),
    ("250.99", 250),
    ("-19.99", -19),
    (".5", 0),
    ("5.", 5),
    (" 7 ", 7),
    ("+3", 3),
    ("01", 1),
    ("1.9", 1),
    ("", None),
    (" ", None),
    ("1e3", None),
    ("2,499", None),
    ("1,200", None),
    ("0x10", None),
    ("99999999999", None),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("2147483648", None),
    ("-", None),
    ("5\n", 5),
    ("12\n3", None),
    (".", None),
    (None, None),
]


@pytest.mark.parametrize("text, value", INTEGER_CASES)
def test_to_int(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(to_int(F.col("t")).alias("v")).first()["v"] == value


def test_to_int_ignores_ansi_mode(spark):
    df = spark.createDataFrame([("1e3",), ("19.99",), ("x",)], "t string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        values = {}
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            values[mode] = [r["v"] for r in df.select(to_int(F.col("t")).alias("v")).collect()]
        assert values["true"] == values["false"] == [None, 19, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_hit_time_widths(spark):
    df = spark.createDataFrame([("1772323243",), ("1772323243999",), ("999",), (None,), ("1772323243\n",)], "t string")
    rows = df.select(hit_epoch_seconds(F.col("t")).alias("s"), hit_day(F.col("t")).alias("d")).collect()
    assert [r["s"] for r in rows] == [1772323243, 1772323243, None, None, None]
    assert [str(r["d"]) for r in rows[:2]] == ["2026-03-01", "2026-03-01"]
