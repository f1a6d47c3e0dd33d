"""Approximate reports with bounded memory: distinct counts, quantiles, heavy hitters.

Distinct counts use Spark's mergeable theta sketches (``theta_sketch_agg``),
which aggregate partially on the map side and keep a bounded state per
group; up to that bound the sketch holds the hash of every value and the
estimate is the exact count.  Quantiles use
``percentile_approx`` and heavy hitters ``approx_top_k``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.times import hit_day
from searchcredit.operators.enrich import ORDER, SEARCH

# log2 of the hashes a theta sketch keeps: exact up to 2^14, then an error near 0.8%.
SKETCH_LG_K = 14

# Rank accuracy of percentile_approx: the rank error is below n / accuracy.
QUANTILE_ACCURACY = 10_000

# Accuracy of heavy hitters: estimates are wrong by less than N / (counters + 1).
HEAVY_HITTER_COUNTERS = 2_000

# Share of the rows above which a domain is reported, and more domains than can have it.
LEAST_DOMAIN_SHARE = 0.0075
REPORTED_DOMAINS = 200


def distinct_estimate(col: Column) -> Column:
    """Estimated distinct non-NULL values of ``col`` in a group."""
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(col, SKETCH_LG_K)), F.lit(0)).cast("double")


def pair_key(domain: Column, keyword: Column) -> Column:
    """A 64-bit key of an (engine, keyword) pair for distinct counting."""
    return F.xxhash64(domain, keyword)


def approx_visitors_per_keyword(enriched: DataFrame) -> DataFrame:
    """Estimated distinct visitors per engine and keyword pair."""
    searches = enriched.filter(F.col("event_type") == SEARCH)
    return searches.groupBy(F.col("domain").alias("search_engine_domain"), "search_keyword").agg(
        distinct_estimate(F.col("ip")).alias("visitors_estimate")
    )


def approx_daily_distinct_keywords(enriched: DataFrame) -> DataFrame:
    """Searches and estimated distinct engine and keyword pairs per day."""
    searches = enriched.filter(F.col("event_type") == SEARCH)
    return searches.groupBy(hit_day(F.col("hit_time_gmt")).alias("search_day")).agg(
        F.count(F.lit(1)).alias("searches"),
        distinct_estimate(pair_key(F.col("domain"), F.col("search_keyword"))).alias("pairs_estimate"),
    )


def approx_distinct_visitors_daily(enriched: DataFrame) -> DataFrame:
    """Hits, estimated visitors and estimated searching visitors per day."""
    return enriched.groupBy(hit_day(F.col("hit_time_gmt")).alias("day")).agg(
        F.count(F.lit(1)).alias("hits"),
        distinct_estimate(F.col("ip")).alias("visitors_estimate"),
        distinct_estimate(F.when(F.col("event_type") == SEARCH, F.col("ip"))).alias("searching_visitors_estimate"),
    )


def approx_order_revenue_quantiles(ranked: DataFrame) -> DataFrame:
    """Order revenue quantiles per credited engine, for uncredited orders, and overall."""
    orders = ranked.filter((F.col("event_type") == ORDER) & F.col("revenue").isNotNull())
    credited = F.col("ip").isNotNull() & (F.col("prev_rows") == 1) & (F.col("prev_searches") == 1)
    grouped = orders.select(
        F.when(credited, F.col("prev_domain")).otherwise(F.lit("uncredited")).alias("group_name"), "revenue"
    )
    both = grouped.unionByName(orders.select(F.lit("all").alias("group_name"), "revenue"))
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return both.groupBy("group_name").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "group_name",
        "orders",
        F.get(F.col("q"), 0).cast("int").alias("p50"),
        F.get(F.col("q"), 1).cast("int").alias("p90"),
        F.get(F.col("q"), 2).cast("int").alias("p99"),
    )


def approx_top_referrer_domains(enriched: DataFrame, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Referrer domains above 0.75% of the rows with a domain, with estimates.

    Each task keeps a sketch of its frequent domains, and the sketches are
    merged.  Estimates differ from the count by at most N / (counters + 1), so
    with the default counters every domain above 1% of N is kept, none below
    0.5% is, and each estimate is within 0.05% of N.
    """
    # A sketch that tracks m items is wrong by less than 3.5 N / m.
    found = enriched.agg(
        F.expr(f"approx_top_k(domain, {REPORTED_DOMAINS}, {4 * counters})").alias("top"), F.count("domain").alias("n")
    )
    return found.select("n", F.inline("top")).filter(F.col("item").isNotNull() & (F.col("count") > LEAST_DOMAIN_SHARE * F.col("n"))).select(
        F.col("item").alias("domain"), F.col("count").cast("double").alias("hits_estimate")
    )
