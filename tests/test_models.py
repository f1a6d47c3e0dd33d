"""Behaviour flags, segments and models: rules on made-up rows, held-out accuracy, exact cases."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import tables
from searchcredit.operators import behaviour, models
from searchcredit.operators.enrich import enrich_hits
from searchcredit.operators.hit_audits import visitor_sessions
from searchcredit.sources.hit_log import load_table

G = "http://www.google.com/search?q="


def made_up_hits(spark, rows):
    cols = "ip string, hit_time_gmt string, user_agent string, event_list string, product_list string, referrer string"
    df = spark.createDataFrame(rows, cols)
    for c in ("date_time", "geo_city", "geo_region", "geo_country", "pagename", "page_url"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    return enrich_hits(df.withColumn("inbound_key", F.lit("f")))


def test_bot_rules(spark):
    # Invented traffic: a crawler agent, a burst of 40 hits in one minute, and a person.
    rows = [("1.1.1.1", "1000000000", "ExampleBot/2.1 (+crawler)", None, None, None)]
    rows += [("2.2.2.2", str(1000000020 + i), "Mozilla/5.0", None, None, None) for i in range(40)]
    rows += [("3.3.3.3", "1000000000", "Mozilla/5.0", None, None, G + "ipod"),
             ("3.3.3.3", "1000000300", "Mozilla/5.0", "1", "a;b;1;20;", None)]
    got = {r["ip"]: r for r in behaviour.bot_visitor_detection(made_up_hits(spark, rows)).collect()}
    assert got["1.1.1.1"]["reasons"] == ["crawler_agent"]
    assert got["2.2.2.2"]["reasons"] == ["burst"] and got["2.2.2.2"]["peak_hits_per_minute"] == 40
    assert not got["3.3.3.3"]["is_bot"]


def test_segments_cover_every_visitor(spark):
    enriched = enrich_hits(load_table(spark, tables("sf0.01"), "hits"))
    seg = behaviour.visitor_segments(enriched, visitor_sessions(enriched), k=4)
    visitors = enriched.filter(F.col("ip").isNotNull()).select("ip").distinct().count()
    assert seg.count() == visitors
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_conversion_model_beats_chance_on_held_out_visitors(spark):
    enriched = enrich_hits(load_table(spark, tables("sf0.1"), "hits"))
    outcomes = models.search_outcomes(enriched)
    train, test = models.holdout_split(outcomes)
    model = models.conversion_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="converted", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test)
    )
    assert auc > 0.55


def test_forecast_recovers_a_linear_trend():
    days = pd.date_range("2026-03-01", periods=28, freq="D")
    history = pd.DataFrame({"search_engine_domain": "e", "search_day": days.date, "revenue": 100.0 + 5 * pd.RangeIndex(28)})
    out = models._fit_engine(history, pd.Period("2026-03-01"), pd.Period("2026-03-28"), horizon=7)
    assert list(out["forecast_day"]) == [dt.date(2026, 3, 29) + dt.timedelta(days=i) for i in range(7)]
    assert all(abs(v - (100 + 5 * (28 + i))) < 1e-6 for i, v in enumerate(out["forecast_revenue"]))


def test_forecast_starts_after_the_log_for_every_engine(spark):
    # Invented visits: engine b earns nothing on the last day, and one hit has an absurd time.
    day, start = 86400, 1772323200  # 2026-03-01
    rows = []
    for i in range(10):
        for engine, last in (("a", 10), ("b", 8)):
            if i < last:
                at = start + i * day
                rows += [(f"{engine}{i}", str(at), None, None, None, f"http://{engine}.example/?q=x"),
                         (f"{engine}{i}", str(at + 60), None, "1", "c;p;1;50;", None)]
    rows.append(("z", "9999999999", None, None, None, "http://a.example/?q=x"))
    got = models.daily_revenue_forecast(made_up_hits(spark, rows)).collect()
    first = {e: min(r["forecast_day"] for r in got if r["search_engine_domain"] == e) for e in ("a.example", "b.example")}
    assert set(first.values()) == {dt.date(2026, 3, 11)}
    assert {r["history_days"] for r in got} == {10} and len(got) == 14


def test_forecast_uses_the_log_on_both_sides_of_a_pause(spark):
    # Invented visits: engine b earns only in the short stretch after a pause of 60 days.
    rows = []
    for engine, days in (("a", range(12)), ("b", range(72, 76))):
        for i in days:
            at = 1772323200 + i * 86400  # from 2026-03-01
            rows += [(f"{engine}{i}", str(at), None, None, None, f"http://{engine}.example/?q=x"),
                     (f"{engine}{i}", str(at + 60), None, "1", "c;p;1;50;", None)]
    got = models.daily_revenue_forecast(made_up_hits(spark, rows)).collect()
    assert {r["search_engine_domain"] for r in got} == {"a.example", "b.example"}
    assert min(r["forecast_day"] for r in got) == dt.date(2026, 5, 16) and {r["history_days"] for r in got} == {16}


def test_bot_limits_follow_the_log(spark):
    # Invented traffic: 40 hits in a minute are many among quiet addresses, and usual among busy ones.
    def hits(ip, n):
        return [(ip, str(1000000020 + i), "Mozilla/5.0", None, None, None) for i in range(n)]

    for others, flagged in ((2, True), (30, False)):
        rows = hits("9.9.9.9", 40) + [h for i in range(8) for h in hits(f"1.1.1.{i}", others)]
        got = {r["ip"]: r["is_bot"] for r in behaviour.bot_visitor_detection(made_up_hits(spark, rows)).collect()}
        assert got.pop("9.9.9.9") is flagged and not any(got.values())
    assert behaviour.bot_visitor_detection(made_up_hits(spark, rows).limit(0)).count() == 0


def conversion_probability(counts, removed=None):
    """Chance to convert, from one dense system of equations."""
    states = sorted({s for pair in counts for s in pair} - {models.CONVERSION, models.NULL_STATE})
    left, right = np.eye(len(states)), np.zeros(len(states))
    for i, src in enumerate(states):
        total = sum(n for (a, _), n in counts.items() if a == src)
        for (a, dst), n in counts.items():
            if a == src and dst == models.CONVERSION:
                right[i] += n / total
            elif a == src and dst not in (models.NULL_STATE, removed):
                left[i, states.index(dst)] -= n / total
    return np.linalg.solve(left, right)[states.index(models.START)]


# Invented journeys: start->a->conversion twice, start->b->null once, start->a->b->conversion once.
FEW = {("(start)", "a"): 3, ("(start)", "b"): 1, ("a", "(conversion)"): 2, ("a", "b"): 1, ("b", "(null)"): 1, ("b", "(conversion)"): 1}


def many_journeys():
    rng = random.Random(5)
    engines = [f"e{i}" for i in range(7)]
    counts = {(a, b): rng.randint(1, 90) for a in engines for b in engines if rng.random() < 0.7}
    counts |= {("(start)", e): rng.randint(1, 9) for e in engines} | {("(start)", "(conversion)"): 4}
    return counts | {(e, end): rng.randint(1, 3) for e in engines for end in ("(null)", "(conversion)")}


@pytest.mark.parametrize("counts", [FEW, many_journeys()])
def test_removal_effects_equal_the_dense_solution(spark, counts):
    base = conversion_probability(counts)
    moves = spark.createDataFrame([(*pair, n) for pair, n in counts.items()], "src string, dst string, n long")
    got = {r[0]: r[1] for r in models.removal_effects(moves).collect()}
    assert set(got) == {s for pair in counts for s in pair} - {models.START, models.CONVERSION, models.NULL_STATE}
    assert all(abs(effect - (1 - conversion_probability(counts, e) / base)) < 1e-9 for e, effect in got.items())
    if counts is FEW:
        assert abs(base - 0.75) < 1e-12 and abs(got["a"] - (1 - 0.125 / 0.75)) < 1e-12


def test_engines_have_no_credit_without_orders(spark):
    rows = [("1.1.1.1", "1000000000", None, None, None, G + "ipod")]
    assert [tuple(r) for r in models.markov_engine_attribution(made_up_hits(spark, rows)).collect()] == [("google.com", 0.0, 0.0)]
    assert models.markov_engine_attribution(made_up_hits(spark, rows).limit(0)).count() == 0
