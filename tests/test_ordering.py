"""Global positions and per-group top-k on rows the tests build."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from searchcredit.operators.ordering import top_k_per_group, with_position


def test_positions_follow_the_order_across_partitions(spark):
    rng = random.Random(1)
    rows = [(f"k{i:04d}", rng.randrange(50)) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, value int").repartition(7)
    got = [tuple(r) for r in with_position(df, [F.desc("value"), F.asc("key")]).orderBy("position").collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [r[0] for r in got] == list(range(1, 501))
    assert [(r[1], r[2]) for r in got] == expected


def test_top_k_is_exact_for_a_hot_group(spark):
    # One invented group holds most rows; ties on the value are broken by name.
    rng = random.Random(2)
    rows = [("hot", f"w{i}", rng.randrange(20)) for i in range(3000)] + [("cold", f"c{i}", i) for i in range(4)]
    df = spark.createDataFrame(rows, "g string, name string, v int")
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("name")], 10, spread_by="name")
    result = sorted((r["g"], r["position"], r["name"]) for r in got.collect())
    expected = []
    for g in ("cold", "hot"):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        expected += [(g, i + 1, r[1]) for i, r in enumerate(members)]
    assert result == sorted(expected)
