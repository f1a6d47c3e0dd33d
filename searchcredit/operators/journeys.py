"""Order revenue shared among all searches that led to it, under three models.

A journey is every search of a visitor between two neighbouring order times.
The next order time is found in (visitor, time prefix) buckets and carried
across their edges, so that a busy address is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.operators import attribution as attr
from searchcredit.operators.enrich import ORDER, SEARCH
from searchcredit.operators.staging import stage_table


def attribution_model_comparison(enriched: DataFrame) -> DataFrame:
    """Searches per engine and keyword, and their first-touch, last-touch and linear revenue."""
    pair = ["domain", "search_keyword"]
    funnel = attr.staged_funnel(enriched, pair)
    # A missing time sorts before every other time.
    time = F.coalesce(F.concat(F.lit("1"), F.col(attr.TIME)), F.lit("0"))
    known = funnel.filter(F.col("ip").isNotNull()).withColumn("t", time)
    is_order = F.col("event_type") == ORDER
    steps = known.groupBy("ip", "t", F.substring("t", 1, attr.BUCKET_PREFIX + 1).alias("bucket")).agg(
        F.count_if(~is_order).alias("searches"),
        F.count_if(is_order).alias("orders"),
        F.sum(F.when(is_order, F.coalesce("revenue", F.lit(0)))).cast("double").alias("revenue"),
    )
    steps = stage_table(steps, "journey-steps")
    order_time = F.when(F.col("orders") > 0, F.col("t"))
    later = Window.partitionBy("ip", "bucket").orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, -1)
    later_buckets = Window.partitionBy("ip").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    edges = steps.groupBy("ip", "bucket").agg(F.min(order_time).alias("first_order")).select(
        "ip", "bucket", F.min("first_order").over(later_buckets).alias("carried")
    )
    # Searches at the very time of an order are neither before nor after it.
    touches = (
        steps.withColumn("in_bucket", F.min(order_time).over(later))
        .filter("searches > 0 AND orders = 0")
        .join(edges, ["ip", "bucket"])
        .select("ip", "t", "searches", F.coalesce("in_bucket", "carried").alias("order_t"))
        .filter(F.col("order_t").isNotNull())
    )
    journeys = touches.groupBy("ip", "order_t").agg(
        F.sum("searches").alias("touches"),
        F.min("t").alias("first_t"),
        F.min_by("searches", "t").alias("first_touches"),
        F.max("t").alias("last_t"),
        F.max_by("searches", "t").alias("last_touches"),
    )
    orders = steps.filter("orders > 0").select("ip", F.col("t").alias("order_t"), "revenue")
    zero = F.lit(0.0)
    shares = (
        touches.join(journeys.join(orders, ["ip", "order_t"]), ["ip", "order_t"])
        .select(
            "ip",
            "t",
            F.when(F.col("t") == F.col("first_t"), F.col("revenue") / F.col("first_touches")).otherwise(zero).alias("first_touch"),
            F.when(F.col("t") == F.col("last_t"), F.col("revenue") / F.col("last_touches")).otherwise(zero).alias("last_touch"),
            (F.col("revenue") / F.col("touches")).alias("linear"),
        )
    )
    models = ["first_touch", "last_touch", "linear"]
    searches = known.filter(F.col("event_type") == SEARCH).groupBy("ip", "t", *pair).agg(F.count(F.lit(1)).alias("n"))
    earned = searches.join(shares, ["ip", "t"]).select(*pair, F.lit(0).alias("n"), *(F.col("n") * F.col(m) for m in models))
    counted = funnel.filter(F.col("event_type") == SEARCH).select(*pair, F.lit(1).alias("n"), *(zero for _ in models))
    return (
        counted.toDF(*pair, "n", *models)
        .unionByName(earned.toDF(*pair, "n", *models))
        .groupBy(F.col("domain").alias("search_engine_domain"), "search_keyword")
        .agg(F.sum("n").cast("long").alias("searches"), *(F.sum(m).alias(f"{m}_revenue") for m in models))
    )
