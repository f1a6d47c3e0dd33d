"""What leads to an order, and what is ordered together.

Hits are first reduced to one row per visitor and time.  The next order after a
time is found in buckets of neighbouring times and carried across their edges,
so that a busy address is spread over many tasks.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.functions.times import hit_epoch_millis
from searchcredit.operators.attribution import TIME
from searchcredit.operators.enrich import FUNNEL_TYPES, ORDER, SEARCH, enrich_hits
from searchcredit.operators.hit_audits import session_steps
from searchcredit.operators.staging import broadcast_if_small, stage_table
from searchcredit.sources.hit_log import LOG_COLUMNS

DAY_MS = 86_400_000
MIN_PURCHASES = 10
MIN_SHARE = 0.1
_LONGEST = 2**31 - 1


def with_next_order(steps: DataFrame) -> DataFrame:
    """Steps (ip, t, ordered) with ``next_order``, the visitor's next later order time.

    ``t`` is in milliseconds and unique within a visitor.  The steps are read
    twice.
    """
    steps = steps.withColumn("day", F.expr(f"t div {DAY_MS}"))
    order_time = F.when(F.col("ordered"), F.col("t"))
    later = Window.partitionBy("ip", "day").orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("ip").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    edges = steps.groupBy("ip", "day").agg(F.min(order_time).alias("first_order"))
    edges = edges.select("ip", "day", F.min("first_order").over(later_days).alias("carried"))
    found = steps.withColumn("in_day", F.min(order_time).over(later)).join(edges, ["ip", "day"])
    return found.withColumn("next_order", F.coalesce("in_day", "carried")).drop("day", "in_day", "carried")


def order_chance_after_search(hits: DataFrame) -> DataFrame:
    """Per engine, the chance that a visitor has ordered within some minutes of a search.

    This is a survival estimate: a search without a later order counts as open
    until the log ends, and only for the time it was observed.
    """
    ms = hit_epoch_millis(F.col(TIME))
    latest = hits.agg(F.max(ms)).first()[0] or 0
    funnel = enrich_hits(hits).filter(F.col("ip").isNotNull() & F.col("event_type").isin(*FUNNEL_TYPES))
    funnel = stage_table(funnel.select("ip", ms.alias("t"), "event_type", "domain").filter("t is not null"), "timed-funnel")
    times = stage_table(funnel.groupBy("ip", "t").agg(F.bool_or(F.col("event_type") == ORDER).alias("ordered")), "funnel-times")
    searches = funnel.filter(F.col("event_type") == SEARCH).groupBy("ip", "t", "domain").agg(F.count(F.lit(1)).alias("n"))
    followed = searches.join(with_next_order(times).select("ip", "t", "next_order"), ["ip", "t"])
    minutes = F.floor((F.coalesce("next_order", F.lit(latest)) - F.col("t")) / 60_000).alias("minutes")
    spans = followed.groupBy("domain", minutes).agg(
        F.sum("n").alias("all"), F.coalesce(F.sum(F.when(F.col("next_order").isNotNull(), F.col("n"))), F.lit(0)).alias("ordering")
    )
    # One row per engine and minute of the log's span, whatever the number of searches.
    longer = Window.partitionBy("domain").orderBy(F.desc("minutes"))
    until = Window.partitionBy("domain").orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0)
    rows = spans.withColumn("at_risk", F.sum("all").over(longer)).filter("ordering > 0")
    left = F.product(1 - F.col("ordering") / F.col("at_risk")).over(until)
    return rows.select(F.col("domain").alias("search_engine_domain"), "minutes", "at_risk", "ordering", (1 - left).alias("chance"))


def order_page_paths(enriched: DataFrame, min_purchases: int = MIN_PURCHASES, min_share: float = MIN_SHARE) -> DataFrame:
    """Sequences of pages that many visits go through before they order.

    A purchase's path are the named pages of its session since the purchase
    before.  Sequences may leave out pages; each page comes later than the one
    before it.  They are mined by prefix projection.
    """
    measures = [F.collect_set("pagename").alias("pages"), F.bool_or(F.col("event_type") == ORDER).alias("ordered")]
    steps = stage_table(session_steps(enriched, measures).select("ip", "t", "session", "pages", "ordered"), "page-steps")
    purchases = steps.filter("ordered").select("ip", "session", F.col("t").alias("next_order"))
    before = with_next_order(steps).filter("not ordered and size(pages) > 0").join(purchases, ["ip", "session", "next_order"])
    paths = before.groupBy("ip", "next_order").agg(F.array_sort(F.collect_list(F.struct("t", "pages"))).getField("pages").alias("sequence"))
    paths = stage_table(paths.select("sequence"), "page-paths")
    total, filled = purchases.count(), paths.count()
    # Half a purchase less keeps the share from being rounded up to one more.
    support = (max(min_purchases, -(-total * min_share // 1)) - 0.5) / max(filled, 1)
    if support > 1:
        return enriched.sparkSession.createDataFrame([], "pages array<string>, purchases long, share double")
    found = PrefixSpan(minSupport=support, maxPatternLength=_LONGEST).findFrequentSequentialPatterns(paths)
    single = found.filter("size(sequence) > 1").filter(F.forall("sequence", lambda pages: F.size(pages) == 1))
    return single.select(F.flatten("sequence").alias("pages"), F.col("freq").alias("purchases"), (F.col("freq") / total).alias("share"))


def products_bought_together(enriched: DataFrame) -> DataFrame:
    """Pairs of products in the same orders, and how much more often than chance.

    A log line counts once, however often it was sent.  Orders of the same
    products are counted before they are cut into pairs.
    """
    orders = enriched.filter(F.col("event_type") == ORDER).select(*LOG_COLUMNS).distinct()
    names = F.transform(F.split("product_list", ","), lambda product: F.get(F.split(product, ";"), 1))
    names = F.array_sort(F.array_distinct(F.filter(names, lambda name: name != "")))
    baskets = orders.select(names.alias("names")).filter("size(names) > 0").groupBy("names").agg(F.count(F.lit(1)).alias("n"))
    baskets = stage_table(baskets, "baskets")
    total = baskets.agg(F.sum("n")).first()[0] or 0
    single = stage_table(baskets.select(F.explode("names").alias("name"), "n").groupBy("name").agg(F.sum("n").alias("orders")), "products")
    small = broadcast_if_small(single)
    each = baskets.select("names", "n", F.explode("names").alias("product_a"))
    pairs = each.select("product_a", F.explode(F.filter("names", lambda name: name > F.col("product_a"))).alias("product_b"), "n")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.sum("n").alias("orders_together"))
    for side in ("a", "b"):
        pairs = pairs.join(small.select(F.col("name").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together") * F.lit(total).cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def search_visit_effect(enriched: DataFrame) -> DataFrame:
    """Per engine, how often its visits order, and how often similar visits without a search do.

    Visits are similar if country, browser and whether the visitor has
    ordered in an earlier visit are the same.
    """
    measures = [
        F.min(F.when(F.col("event_type") == SEARCH, F.col("domain"))).alias("engine"),
        F.min("geo_country").alias("country"), F.min("user_agent").alias("agent"),
        F.bool_or(F.col("event_type") == ORDER).alias("ordered"),
    ]
    entry = F.min_by(F.struct("engine", "country", "agent"), "t").alias("entry")
    visits = session_steps(enriched, measures).groupBy("ip", "session").agg(entry, F.bool_or("ordered").alias("ordered"))
    visits = stage_table(visits.select("ip", "session", "entry.*", "ordered"), "visits")
    first = visits.filter("ordered").groupBy("ip").agg(F.min("session").alias("first_order"))
    before = F.coalesce(F.col("first_order") < F.col("session"), F.lit(False)).alias("before")
    kinds = visits.join(first, "ip", "left").groupBy("engine", "country", "agent", before).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("ordered").alias("orders")
    )
    kinds = stage_table(kinds, "kinds-of-visits")
    plain = kinds.filter("engine is null").select(
        F.col("country").alias("c"), F.col("agent").alias("a"), F.col("before").alias("b"), (F.col("orders") / F.col("visits")).alias("share")
    )
    alike = F.col("country").eqNullSafe(F.col("c")) & F.col("agent").eqNullSafe(F.col("a")) & (F.col("before") == F.col("b"))
    known = F.col("share").isNotNull()
    sums = kinds.filter("engine is not null").join(plain, alike, "left").groupBy(F.col("engine").alias("search_engine_domain")).agg(
        F.sum("visits").alias("visits"),
        F.coalesce(F.sum(F.when(known, F.col("visits"))), F.lit(0)).alias("compared"),
        F.sum(F.when(known, F.col("orders"))).alias("orders"),
        F.sum(F.col("visits") * F.col("share")).alias("expected"),
    )
    return sums.select(
        "search_engine_domain", "visits", "compared",
        F.try_divide("orders", "compared").alias("order_share"), F.try_divide("expected", "compared").alias("expected_share"),
    )
