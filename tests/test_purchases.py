"""Page paths and revenue levels against plain Python versions; all rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from searchcredit.operators.enrich import enrich_hits
from searchcredit.operators.keyword_products import keyword_product_matches
from searchcredit.operators.purchases import order_page_paths
from searchcredit.operators.run_limits import run_limit_breaches

HIT = "ip string, hit_time_gmt string, pagename string, event_list string, product_list string, referrer string"


def plain_paths(rows):
    """Pages by time since the purchase before, for each purchase of a visitor."""
    for ip in {r[0] for r in rows if r[0]}:
        hits = sorted(((int(r[1]), r[2], r[3] == "1") for r in rows if r[0] == ip), key=lambda h: h[0])
        path, last = {}, None
        for time, group in itertools.groupby(hits, key=lambda h: h[0]):
            group = list(group)
            if last is not None and time - last >= 1800:
                path = {}
            if any(h[2] for h in group):
                yield [path[t] for t in sorted(path)]
                path = {}
            elif pages := {h[1] for h in group if h[1] is not None}:
                path[time] = pages
            last = time


def holds(path, pages):
    at = iter(path)
    return all(any(page in step for step in at) for page in pages)


def test_page_paths_equal_a_plain_count(spark):
    rng = random.Random(12)
    rows = []
    for i in range(60):
        time = 10**9
        for _ in range(rng.randint(20, 50)):
            time += rng.choice([0, 30, 60, 60, 60, 60, 60, 60, 60, 2000])
            order = rng.random() < 0.12
            rows.append((f"v{i}", str(time), rng.choice(["home", "list", "item", "cart", None]), "1" if order else "2", None, None))
    rows += rows[:40] + [(None, "1000000000", "home", "1", None, None)]
    paths = list(plain_paths(set(rows)))
    wanted = {}
    for n in range(2, 6):
        for pages in itertools.product(["home", "list", "item", "cart"], repeat=n):
            found = sum(holds(path, pages) for path in paths)
            if found >= max(10, len(paths) / 10):
                wanted[pages] = found
    got = {tuple(r.pages): (r.purchases, r.share) for r in order_page_paths(enrich_hits(spark.createDataFrame(rows, HIT))).collect()}
    assert wanted and got == {pages: (n, n / len(paths)) for pages, n in wanted.items()}


def test_no_paths_without_enough_purchases(spark):
    hits = spark.createDataFrame([("v", "1000000000", "home", "1", None, None)], HIT)
    assert order_page_paths(enrich_hits(hits)).count() == order_page_paths(enrich_hits(hits.limit(0))).count() == 0


def test_products_suit_keywords_that_they_never_met(spark):
    # Two groups of keywords and products; one pair of the first group never meets.
    rows, g = [], "http://www.google.com/search?q="
    for i in range(400):
        group, time = "ab"[i % 2], str(10**9 + 60)
        keyword, product = f"{group}{i // 2 % 6}", f"{group.upper()}{i // 12 % 6}"
        if (keyword, product) != ("a0", "A0"):
            rows += [(f"v{i}", str(10**9), None, None, None, g + keyword), (f"v{i}", time, None, "2,100", f"x;{product};1;5;,x;;1", None)]
    # Too late to belong to the search.
    rows.append(("v0", "1000009000", None, "2", "x;B0;1;5;", None))
    out = keyword_product_matches(enrich_hits(spark.createDataFrame(rows, HIT)), best=6).collect()
    assert {r["product"] for r in out if r.keyword == "a0"} == {f"A{i}" for i in range(6)}
    assert [r.weight for r in out if (r.keyword, r["product"]) == ("a0", "A0")] == [0]
    assert all(r["product"][0].lower() == r.keyword[0] for r in out) and len(out) == 72
    assert keyword_product_matches(enrich_hits(spark.createDataFrame([], HIT))).count() == 0


def best_cuts(values):
    """The least cost over all ways to cut, with fewer and earlier cuts first."""
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0
    ways = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = np.split(values, cuts)
            ways.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + k * 3 * noise * math.log(n), 6), k, cuts))
    return [0, *min(ways)[2]]


def test_runs_that_break_a_limit(spark):
    at = lambda minutes: dt.datetime(2026, 3, 1, 23, 50) + dt.timedelta(minutes=minutes)
    runs = [("a", "j", at(0)), ("b", "j", at(10)), ("c", "j", at(30)), ("d", "j", at(31)), ("e", "k", at(0)), ("f", "j", at(5))]
    ends = [("a", at(10)), ("b", at(31)), ("d", at(31)), ("e", at(20)), ("f", at(4))]
    requests = spark.createDataFrame(runs, "job_run_id string, job_name string, requested_at timestamp_ntz")
    outcomes = spark.createDataFrame(ends, "job_run_id string, ended_at timestamp_ntz").withColumn("ended_at", F.col("ended_at").cast("timestamp"))
    got = {r.job_run_id: (r.overlapping_runs, r.too_long) for r in run_limit_breaches(requests, outcomes).collect()}
    # One run ends as the next starts, one lacks an end, and two were never open.
    assert got == {"b": (1, True), "c": (1, False)}
