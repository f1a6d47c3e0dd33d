"""Visitor behaviour: automated-traffic flags and behavioural segments.

Per-visitor features are built with partial aggregation (per visitor and
minute first), so a proxy address holding a large share of the hits is
collapsed map-side before any shuffle by visitor.  Segmentation uses Spark
ML's distributed k-means.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.numbers import to_int
from searchcredit.functions.times import hit_epoch_seconds
from searchcredit.operators.enrich import ORDER, SEARCH
from searchcredit.operators.staging import stage_table

# User-agent words of crawlers, scripts and headless browsers.
AUTOMATED_AGENT = r"(?i)(bot|crawl|spider|slurp|scrapy|curl|wget|python-requests|httpclient|headless|phantomjs)"

# How many spreads above the median address a value is no person's any more.
FAR = 5.0

# Least spread of a logarithm, for logs in which most addresses are alike.
LEAST_SPREAD = 0.5


def visitor_features(enriched: DataFrame) -> DataFrame:
    """Per non-NULL address: traffic, agents, bursts, searches, orders, revenue."""
    hits = enriched.filter(F.col("ip").isNotNull()).withColumn(
        "minute", F.floor(hit_epoch_seconds(F.col("hit_time_gmt")) / 60)
    )
    per_agent = hits.groupBy("ip", "minute", "user_agent").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("event_type") == SEARCH, 1)).alias("s"),
        F.count(F.when(F.col("event_type") == ORDER, 1)).alias("o"),
        F.sum(F.when(F.col("event_type") == ORDER, F.coalesce(to_int(F.col("total_revenue")), F.lit(0)))).alias("r"),
        F.count(F.when(F.col("referrer").isNull(), 1)).alias("direct"),
    )
    # Written once: traffic and agents are both derived from it.
    per_agent = stage_table(per_agent, "visitor-minutes")
    per_minute = per_agent.groupBy("ip", "minute").agg(*[F.sum(c).alias(c) for c in ("n", "s", "o", "r", "direct")])
    traffic = per_minute.groupBy("ip").agg(
        F.sum("n").cast("long").alias("hits"),
        F.max(F.when(F.col("minute").isNotNull(), F.col("n"))).alias("peak_hits_per_minute"),
        F.count(F.when(F.col("minute").isNotNull(), 1)).alias("active_minutes"),
        F.sum("s").cast("long").alias("searches"),
        F.sum("o").cast("long").alias("orders"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("order_revenue"),
        F.sum("direct").cast("long").alias("direct_hits"),
    )
    agents = (
        per_agent.filter(F.col("user_agent").isNotNull())
        .select("ip", "user_agent")
        .distinct()
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("user_agents"),
            F.max(F.regexp_like(F.col("user_agent"), F.lit(AUTOMATED_AGENT))).alias("crawler_agent"),
        )
    )
    return traffic.join(agents, "ip", "left").fillna({"user_agents": 0, "crawler_agent": False, "peak_hits_per_minute": 0})


def upper_limits(features: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Per column, the value from which an address lies far above the others.

    Medians and median deviations of the logarithms are used, which a few
    very busy addresses do not move.  An empty table has no limits to exceed.
    """
    logs = features.select(*[F.log1p(F.col(c).cast("double")).alias(c) for c in columns])
    middle = logs.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in columns]).first()
    if middle[0] is None:
        return dict.fromkeys(columns, math.inf)
    spread = logs.agg(*[F.percentile_approx(F.abs(F.col(c) - middle[c]), 0.5).alias(c) for c in columns]).first()
    # 1.4826 turns a median deviation into a standard deviation of normal values.
    return {c: math.expm1(middle[c] + FAR * max(1.4826 * spread[c], LEAST_SPREAD)) for c in columns}


def bot_visitor_detection(enriched: DataFrame) -> DataFrame:
    """Addresses whose traffic looks automated, with the reasons.

    An agent may name itself a crawler.  Otherwise an address counts as
    automated if it lies far above the other addresses of the same log: in
    its hits within one minute (``burst``), or in both its hits and its
    number of agents without any order (``shared_address``).
    """
    f = stage_table(visitor_features(enriched), "visitor-features")
    limit = upper_limits(f, ["peak_hits_per_minute", "user_agents", "hits"])
    reasons = F.filter(
        F.array(
            F.when(F.col("crawler_agent"), F.lit("crawler_agent")),
            F.when(F.col("peak_hits_per_minute") >= limit["peak_hits_per_minute"], F.lit("burst")),
            F.when(
                (F.col("user_agents") >= limit["user_agents"]) & (F.col("hits") >= limit["hits"]) & (F.col("orders") == 0),
                F.lit("shared_address"),
            ),
        ),
        lambda r: r.isNotNull(),
    )
    return f.withColumn("reasons", reasons).select(
        "ip",
        "hits",
        "user_agents",
        "peak_hits_per_minute",
        "searches",
        "orders",
        "crawler_agent",
        (F.size("reasons") > 0).alias("is_bot"),
        "reasons",
    )


SEGMENT_FEATURES = ("hits", "searches", "orders", "order_revenue", "mean_session_seconds", "sessions")


def visitor_segments(enriched: DataFrame, sessions: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Visitors clustered by behaviour into ``k`` segments (k-means on scaled log features)."""
    per_session = sessions.select(
        "ip", (F.unix_seconds("session_end") - F.unix_seconds("session_start")).alias("length")
    )
    session_stats = per_session.groupBy("ip").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("length").alias("mean_session_seconds")
    )
    features = visitor_features(enriched).join(session_stats, "ip", "left").fillna(
        {"sessions": 0, "mean_session_seconds": 0.0}
    )
    # Fitting reads the features many times.
    logged = stage_table(features.select(
        "ip", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}") for c in SEGMENT_FEATURES],
        *SEGMENT_FEATURES,
    ), "segment-features")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"log_{c}" for c in SEGMENT_FEATURES], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(logged)
    return model.transform(logged).select("ip", F.col("segment").cast("int"), *SEGMENT_FEATURES)
