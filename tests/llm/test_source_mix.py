"""Source mixing: targets, flow and chosen documents."""

import random

import pytest
from pyspark.sql import functions as F

from searchcredit.llm.source_mix import capped_targets, cheapest_flow, mix_sources, word_count


def test_targets_share_the_total_and_stop_at_the_limit():
    targets = capped_targets({"a": 1000, "b": 10, "c": 500}, {"a": 1, "b": 2, "c": 3}, 1510)
    assert targets["b"] == 30
    assert sum(targets.values()) == pytest.approx(1510)
    assert targets["c"] == pytest.approx(3 * targets["a"])


def test_flow_repeats_no_text_before_all_others_are_used_as_often():
    given = cheapest_flow({("a",): 100, ("a", "b"): 100, ("b",): 100}, {"a": 150, "b": 300})
    assert sum(given.values()) == 450
    assert given[("a",)] >= 100 and max(given.values()) <= 200


def test_flow_uses_shared_text_for_the_source_that_lacks_it():
    given = cheapest_flow({("a",): 100, ("a", "b"): 100}, {"a": 100, "b": 100})
    assert given == {("a",): 100, ("a", "b"): 100}


def test_taken_words_come_near_the_targets_and_reruns_agree(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["x", "x", "x", "y", None]), rng.randint(0, 60)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, times string, n int")
    runs = []
    for _ in range(2):
        mixed, sizes, targets = mix_sources(docs, F.array("times"), F.col("n").cast("long"))
        runs.append(sorted((r.row.doc_id, r.times) for r in mixed.collect()))
    assert runs[0] == runs[1] and len(runs[0]) == len(rows)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    taken = dict.fromkeys(sizes, 0)
    for (i, times), row in zip(runs[0], rows, strict=True):
        assert times <= 3
        taken[row[1]] += times * row[2]
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.01)


def test_odd_tables(spark):
    schema = "doc_id long, source string, text string"
    count = word_count(F.col("text"))
    mixed, _, _ = mix_sources(spark.createDataFrame([], schema), F.array("source"), count)
    assert mixed.count() == 0
    rows = [(None, None, None), (1, None, ""), (1, "a", "one\x0btwo three four"), (1, "a", "one\x0btwo three four")]
    docs = spark.createDataFrame(rows, schema)
    assert [r[0] for r in docs.select(count).collect()] == [0, 0, 3, 3]
    assert mix_sources(docs, F.array("source"), count)[0].count() == 4
