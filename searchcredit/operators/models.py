"""Models on top of attribution: conversion chance, revenue forecast, Markov credit.

Training data is built with Spark joins and aggregations; the conversion
model is Spark ML.  The forecast fits one small least-squares model per
search engine with ``applyInPandas`` (a group is one engine's days).  The
Markov credit multiplies tables of transition chances until no journey is
under way any more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.functions.times import hit_epoch_seconds, hit_day
from searchcredit.operators import attribution as attr
from searchcredit.operators.enrich import ORDER, SEARCH
from searchcredit.operators.staging import Workspace, stage_table

# --- chance that a search leads to a credited order ------------------------


def search_outcomes(enriched: DataFrame) -> DataFrame:
    """Every search hit with its features and whether an order was credited to it."""
    with_hour = enriched.withColumn("hour", F.floor(hit_epoch_seconds(F.col("hit_time_gmt")) % 86400 / 3600))
    funnel = attr.staged_funnel(with_hour, ["domain", "search_keyword", "geo_country", "hour"])
    searches = funnel.filter(F.col("event_type") == SEARCH).select(
        "ip", "hit_time_gmt", "domain", "search_keyword", "geo_country", "hour"
    )
    credited = attr.credited_searches(funnel, carry=[]).select(
        F.col("ip").alias("_ip"), F.col("hit_time_gmt").alias("_t"), "credited_orders"
    )
    joined = searches.join(
        credited, (searches["ip"] == credited["_ip"]) & (searches["hit_time_gmt"] == credited["_t"]), "left"
    )
    return joined.select(
        "ip",
        "hit_time_gmt",
        "domain",
        "search_keyword",
        F.coalesce("geo_country", F.lit("unknown")).alias("geo_country"),
        F.coalesce(F.col("hour").cast("string"), F.lit("unknown")).alias("hour"),
        (F.coalesce("credited_orders", F.lit(0)) > 0).cast("double").alias("converted"),
    )


def holdout_split(df: DataFrame, share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by visitor, so one visitor's searches stay together."""
    bucket = F.pmod(F.xxhash64(F.coalesce(F.col("ip"), F.lit(""))), F.lit(100))
    return df.filter(bucket >= int(share * 100)), df.filter(bucket < int(share * 100))


def conversion_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=["domain", "search_keyword", "geo_country", "hour"],
                outputCol="features",
                numFeatures=1 << 14,
                categoricalCols=["domain", "search_keyword", "geo_country", "hour"],
            ),
            LogisticRegression(featuresCol="features", labelCol="converted", maxIter=50, regParam=0.01),
        ]
    )


def keyword_conversion_model(enriched: DataFrame) -> DataFrame:
    """Fit on the training visitors and score every search with its conversion chance."""
    outcomes = stage_table(search_outcomes(enriched), "search-outcomes")
    train, _ = holdout_split(outcomes)
    model = conversion_pipeline().fit(train)
    return model.transform(outcomes).select(
        "ip",
        "hit_time_gmt",
        F.col("domain").alias("search_engine_domain"),
        "search_keyword",
        "geo_country",
        "hour",
        "converted",
        F.get(vector_to_array(F.col("probability")), 1).alias("conversion_chance"),
    )


# --- next week's credited revenue per engine -------------------------------

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("search_engine_domain", T.StringType()),
        T.StructField("forecast_day", T.DateType()),
        T.StructField("forecast_revenue", T.DoubleType()),
        T.StructField("history_days", T.LongType()),
    ]
)


#: Weight of the penalty that keeps weekday effects small on short histories.
WEEKDAY_PENALTY = 1.0

#: A longer time without any hit separates the log from hits with absurd times.
LONGEST_PAUSE_DAYS = 30


#: Stretches with a smaller share of all hits, or of a usual day's hits, come from wrong clocks.
LEAST_SHARE, LEAST_DAY_SHARE = 0.001, 0.5


def log_span(hits_per_day: pd.Series) -> tuple[pd.Period, pd.Period, pd.PeriodIndex]:
    """First and last day of the log, and the days of pauses between them.

    Stretches are parted by ``LONGEST_PAUSE_DAYS`` without a hit.  Those with
    hardly any hits are left out, so that a few hits with a wrong clock do not
    move the log's end.  The index holds daily periods.
    """
    days = hits_per_day.sort_index()
    number = pd.Series(days.index.astype("int64"), index=days.index)
    stretch = (number.diff() > LONGEST_PAUSE_DAYS).cumsum()
    hits = days.groupby(stretch).sum()
    usual = days[stretch == hits.idxmax()].mean()
    kept = hits.index[hits >= max(LEAST_SHARE * hits.sum(), LEAST_DAY_SHARE * usual)]
    spans = [days.index[stretch == k] for k in kept]
    pauses = [d for a, b in zip(spans, spans[1:]) for d in pd.period_range(a[-1] + 1, b[0] - 1, freq="D")]
    return spans[0][0], spans[-1][-1], pd.PeriodIndex(pauses, freq="D")


def _fit_engine(
    history: pd.DataFrame, first: pd.Period, last: pd.Period, horizon: int = 7, pauses: pd.PeriodIndex | None = None
) -> pd.DataFrame:
    """Linear trend plus penalised weekday effects; days without credit count 0, pauses of the log do not count."""
    days = pd.PeriodIndex(history["search_day"], freq="D")
    full = pd.period_range(first, last, freq="D")
    if pauses is not None:
        full = full[~full.isin(pauses)]
    future = pd.period_range(last + 1, periods=horizon, freq="D")
    y = pd.Series(history["revenue"].to_numpy(float), index=days).reindex(full, fill_value=0.0).to_numpy()

    def design(dates: pd.PeriodIndex) -> np.ndarray:
        t = dates.astype("int64").to_numpy() - first.ordinal
        return np.column_stack([np.ones(len(t)), t, *(dates.weekday == d for d in range(7))]).astype(float)

    penalty = np.hstack([np.zeros((7, 2)), np.sqrt(WEEKDAY_PENALTY) * np.eye(7)])
    coef, *_ = np.linalg.lstsq(np.vstack([design(full), penalty]), np.concatenate([y, np.zeros(7)]), rcond=None)
    return pd.DataFrame(
        {
            "search_engine_domain": history["search_engine_domain"].iloc[0],
            "forecast_day": [p.to_timestamp().date() for p in future],
            "forecast_revenue": np.clip(design(future) @ coef, 0, None),
            "history_days": len(full),
        }
    )


def daily_engine_revenue(enriched: DataFrame) -> DataFrame:
    """Credited revenue per engine per UTC day of the earning search."""
    daily = attr.keyword_revenue(enriched.withColumn("search_day", hit_day(F.col("hit_time_gmt"))), by=["search_day"])
    return (
        daily.filter(F.col("search_day").isNotNull())
        .groupBy("search_engine_domain", "search_day")
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )


def daily_revenue_forecast(enriched: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast of each engine's credited revenue for the ``horizon`` days after the log's last day."""
    per_day = enriched.groupBy(F.unix_date(hit_day(F.col("hit_time_gmt"))).alias("day")).agg(F.count(F.lit(1)).alias("hits"))
    # One row per calendar day that 13 digits of milliseconds can name: 115,741 at most.
    rows = per_day.filter(F.col("day").isNotNull()).collect()
    revenue = daily_engine_revenue(enriched)
    if not rows:
        return enriched.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    index = pd.PeriodIndex.from_ordinals([r["day"] for r in rows], freq="D")
    first, last, pauses = log_span(pd.Series([r["hits"] for r in rows], index=index))
    in_log = F.unix_date("search_day").between(first.ordinal, last.ordinal)
    return revenue.filter(in_log).groupBy("search_engine_domain").applyInPandas(
        lambda pdf: _fit_engine(pdf, first, last, horizon, pauses), schema=FORECAST_SCHEMA
    )


# --- Markov-chain removal effects -----------------------------------------

START, CONVERSION, NULL_STATE = "(start)", "(conversion)", "(null)"


def journey_transitions(funnel: DataFrame) -> DataFrame:
    """Counted transitions (src, dst, n) between journey states over all visitors.

    A visitor's funnel steps in time order form journeys: a step with an
    order is a conversion and ends the journey; any other step is a touch of
    its search engine.  A journey starts at the visitor's first step or after
    a conversion, and one not ended by a conversion ends in the null state.
    """
    steps = attr.time_steps(funnel, carry=["domain"])
    state = F.when(F.col("orders") > 0, F.lit(CONVERSION)).otherwise(F.col("domain"))
    prev_state = F.when(F.col("prev").isNull() | (F.col("prev.orders") > 0), F.lit(START)).otherwise(
        F.col("prev.domain")
    )
    moves = steps.select(prev_state.alias("src"), state.alias("dst"))
    ends = steps.filter(F.col("next").isNull() & (F.col("orders") == 0)).select(
        state.alias("src"), F.lit(NULL_STATE).alias("dst")
    )
    return moves.unionByName(ends).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def _chained(a: DataFrame, b: DataFrame) -> DataFrame:
    """The product of two sparse matrices (src, dst, p)."""
    then = b.select(F.col("src").alias("mid"), F.col("dst").alias("end"), F.col("p").alias("q"))
    pairs = a.join(then, F.col("dst") == F.col("mid"))
    return pairs.groupBy("src", F.col("end").alias("dst")).agg(F.sum(F.col("p") * F.col("q")).alias("p"))


def expected_visits(steps: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """(src, dst, p): how often a journey now in ``src`` is in ``dst``, the present included.

    ``steps`` holds the chances to move between states that do not end a
    journey.  Each round doubles the number of steps looked ahead, so journeys
    of a thousand touches take about fifteen rounds.  Rounds end when less than
    ``tolerance`` of any journey can still be under way.
    """
    space = Workspace(steps.sparkSession, "visits")
    ahead = space.stage(steps, "ahead-0")
    states = steps.select("src").union(steps.select("dst")).distinct()
    stay = states.select("src", F.col("src").alias("dst"), F.lit(1.0).alias("p"))
    visits = space.stage(stay.unionByName(ahead).groupBy("src", "dst").agg(F.sum("p").alias("p")), "visits-0")
    step = 0
    while (ahead.agg(F.max("p")).first()[0] or 0.0) > tolerance:
        step += 1
        ahead = space.stage(_chained(ahead, ahead), f"ahead-{step}")
        more = visits.unionByName(_chained(ahead, visits)).groupBy("src", "dst").agg(F.sum("p").alias("p"))
        visits = space.stage(more, f"visits-{step}")
        space.drop(f"ahead-{step - 1}", f"visits-{step - 1}")
    return visits


def removal_effects(moves: DataFrame) -> DataFrame:
    """(search_engine_domain, removal_effect) from counted transitions (src, dst, n).

    The effect is the share of conversions lost if every move to the engine
    ended the journey instead.  These are the journeys that touch the engine
    and convert afterwards: the chance to reach it at all, times the chance to
    convert from there.  Without any conversion all effects are 0.
    """
    totals = moves.groupBy("src").agg(F.sum("n").alias("total"))
    chances = stage_table(moves.join(totals, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("p")), "journey-chances")
    visits = expected_visits(chances.filter(~F.col("dst").isin(CONVERSION, NULL_STATE)))
    last = chances.filter(F.col("dst") == CONVERSION).select(F.col("src").alias("dst"), F.col("p").alias("converts"))
    converting = visits.join(last, "dst").groupBy("src").agg(F.sum(F.col("p") * F.col("converts")).alias("chance"))
    converting = stage_table(converting, "journey-conversions")
    base = converting.filter(F.col("src") == START).agg(F.max("chance")).first()[0]
    reached = visits.filter(F.col("src") == START).select(F.col("dst").alias("engine"), F.col("p").alias("touches"))
    again = visits.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("engine"), F.col("p").alias("returns"))
    chance = converting.withColumnRenamed("src", "engine")
    lost = F.col("touches") / F.col("returns") * F.coalesce("chance", F.lit(0.0))
    return reached.filter(F.col("engine") != START).join(again, "engine").join(chance, "engine", "left").select(
        F.col("engine").alias("search_engine_domain"), (lost / base if base else F.lit(0.0)).alias("removal_effect")
    )


def markov_engine_attribution(enriched: DataFrame) -> DataFrame:
    """Credit order revenue to engines in proportion to their removal effects."""
    funnel = attr.staged_funnel(enriched, ["domain"]).filter(F.col("ip").isNotNull())
    revenue = funnel.filter(F.col("event_type") == ORDER).agg(F.sum("revenue")).first()[0] or 0
    effects = stage_table(removal_effects(journey_transitions(funnel)), "removal-effects")
    total = effects.agg(F.sum("removal_effect")).first()[0] or 0.0
    share = F.col("removal_effect") / total if total > 0 else F.lit(0.0)
    return effects.select("search_engine_domain", "removal_effect", (share * float(revenue)).alias("attributed_revenue"))
