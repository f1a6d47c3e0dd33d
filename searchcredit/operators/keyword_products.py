"""Products that suit a search keyword, also where the two never met.

A product that a visitor views or orders speaks for the search before it in the
same session.  Factorising these counts gives keywords and products vectors in
one space, so that keywords which lead to the same products share the others too.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.operators.enrich import ORDER, SEARCH
from searchcredit.operators.hit_audits import session_steps
from searchcredit.operators.ordering import with_position
from searchcredit.operators.purchases import DAY_MS
from searchcredit.operators.staging import broadcast_if_small, stage_table

VIEWED = r"(^|,)0*2(,|\z)"
#: How much more an order says than a view.
ORDER_WEIGHT = 5


def keyword_product_interest(enriched: DataFrame) -> DataFrame:
    """(keyword, product, weight): views and orders after a search for the keyword."""
    names = F.transform(F.split("product_list", ","), lambda product: F.get(F.split(product, ";"), 1))
    ordered = F.coalesce(F.col("event_type") == ORDER, F.lit(False))
    counts = F.when(ordered, ORDER_WEIGHT).when(F.regexp_like("event_list", F.lit(VIEWED)), 1)
    seen = F.when(counts.isNotNull(), F.transform(F.filter(names, lambda n: n != ""), lambda n: F.struct(n.alias("product"), counts.alias("weight"))))
    measures = [F.min(F.when(F.col("event_type") == SEARCH, F.col("search_keyword"))).alias("keyword"), F.flatten(F.collect_list(seen)).alias("seen")]
    steps = session_steps(enriched, measures).select("ip", "t", "session", F.expr(f"t div {DAY_MS}").alias("day"), "keyword", "seen")
    search = F.when(F.col("keyword").isNotNull(), F.struct("t", "session", "keyword"))
    steps = stage_table(steps.withColumn("search", search), "interest-steps")
    # The latest search so far, in the same day or carried over from an earlier one.
    so_far = Window.partitionBy("ip", "day").orderBy("t")
    earlier_days = Window.partitionBy("ip").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.groupBy("ip", "day").agg(F.max("search").alias("last")).select("ip", "day", F.max("last").over(earlier_days).alias("carried"))
    led = steps.withColumn("latest", F.max("search").over(so_far)).filter("size(seen) > 0").join(carried, ["ip", "day"])
    led = led.withColumn("latest", F.coalesce("latest", "carried")).filter("latest.session = session")
    pairs = led.select("latest.keyword", F.inline("seen"))
    return pairs.groupBy("keyword", "product").agg(F.sum("weight").cast("double").alias("weight"))


def keyword_product_matches(enriched: DataFrame, best: int = 10, rank: int = 16, seed: int = 3) -> DataFrame:
    """The ``best`` products of every keyword that led to any product, with their score.

    ``weight`` tells how often the two met, 0 for pairs never seen together.
    """
    interest = stage_table(keyword_product_interest(enriched), "interest")
    if interest.isEmpty():
        return interest.select("keyword", F.lit(0).alias("position"), "product", F.lit(0.0).cast("float").alias("score"), "weight")
    # Both sides get numbers, as the factorisation takes no names.
    keywords, products = (with_position(interest.select(c).distinct(), [F.col(c)], f"{c}_id") for c in ("keyword", "product"))
    numbered = interest.join(broadcast_if_small(keywords), "keyword").join(broadcast_if_small(products), "product")
    # Weights follow the order of magnitude, so that one busy pair does not outweigh all others.
    numbered = numbered.select("keyword_id", "product_id", F.log2(1 + F.col("weight")).cast("float").alias("rating"))
    als = ALS(userCol="keyword_id", itemCol="product_id", ratingCol="rating", implicitPrefs=True, rank=rank, regParam=0.05, alpha=10.0, seed=seed)
    found = als.fit(numbered).recommendForAllUsers(best)
    each = found.select("keyword_id", F.posexplode("recommendations").alias("i", "r")).select("keyword_id", (F.col("i") + 1).alias("position"), "r.product_id", F.col("r.rating").alias("score"))
    named = each.join(broadcast_if_small(keywords), "keyword_id").join(broadcast_if_small(products), "product_id")
    known = named.join(interest, ["keyword", "product"], "left")
    return known.select("keyword", "position", "product", "score", F.coalesce("weight", F.lit(0.0)).alias("weight"))
