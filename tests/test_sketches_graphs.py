"""Estimates against exact counts, and graph jobs against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import tables
from searchcredit.operators import sketches as sk
from searchcredit.operators.enrich import enrich_hits
from searchcredit.sources.hit_log import load_table


def enriched(spark, scale):
    return enrich_hits(load_table(spark, tables(scale), "hits"))


def within(estimate, exact):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_visitor_estimates(spark, scale):
    hits = enriched(spark, scale)
    est = {(r[0], r[1]): r[2] for r in sk.approx_visitors_per_keyword(hits).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in hits.filter(F.col("event_type") == "search")
        .groupBy("domain", "search_keyword")
        .agg(F.count_distinct("ip"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(within(est[k], exact[k]) for k in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_estimates(spark, scale):
    hits = enriched(spark, scale)
    est = {r["day"]: r for r in sk.approx_distinct_visitors_daily(hits).collect()}
    from searchcredit.functions.times import hit_day

    exact = (
        hits.groupBy(hit_day(F.col("hit_time_gmt")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct("ip").alias("v"),
            F.count_distinct(F.when(F.col("event_type") == "search", F.col("ip"))).alias("s"),
        )
        .collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        e = est[r["day"]]
        assert e["hits"] == r["hits"]
        assert within(e["visitors_estimate"], r["v"]) and within(e["searching_visitors_estimate"], r["s"])


def test_heavy_hitters_bounds_on_made_up_skew(spark):
    # Invented items: one takes a third of all rows, a few are mid-sized, many are rare.
    rng = random.Random(5)
    items = ["hot"] * 3000 + [f"mid{i}" for i in range(8) for _ in range(150)]
    items += [f"rare{rng.randrange(4000)}" for _ in range(4800)]
    rng.shuffle(items)
    df = spark.createDataFrame(pd.DataFrame({"domain": items})).repartition(4)
    got = {r[0]: r[1] for r in sk.approx_top_referrer_domains(df, counters=200).collect()}
    counts = pd.Series(items).value_counts()
    n = len(items)
    for item, c in counts.items():
        if c > 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= n / 201 + 1e-9


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]
