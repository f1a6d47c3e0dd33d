"""Report queries over a stored hit table.

Each ``*_query(spark, tables_dir)`` reads the tables it needs from a folder
of Parquet tables and returns the result DataFrame; the work itself lives in
``searchcredit.operators``.  The ``*_SQL`` constants restate each result in
plain SQL over the same tables, for the tests to compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.functions.numbers import to_int
from searchcredit.functions.urls import referrer_domain, search_keyword
from searchcredit.operators import attribution as attr
from searchcredit.operators import keyword_reports as kr
from searchcredit.operators.enrich import PRODUCT_FIELDS, enrich_hits, with_product_fields
from searchcredit.operators.journeys import attribution_model_comparison
from searchcredit.operators.ordering import with_position
from searchcredit.operators.staging import stage_table
from searchcredit.plans.sql_common import (
    DOMAIN_SQL,
    ENRICHED_HITS_CTE,
    KEYWORD_SQL,
    MATCHES_CTE,
    RANKED_FUNNEL_CTE,
    TO_INT_SQL,
)
from searchcredit.sources.hit_log import load_table


def hits_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "hits")


def enriched_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_hits(hits_table(spark, tables_dir))


# --- the report -----------------------------------------------------------


def keyword_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per search engine and keyword over all hits as one log."""
    return attr.keyword_revenue(enriched_table(spark, tables_dir))


KEYWORD_REVENUE_SQL = f"""WITH {MATCHES_CTE}
SELECT domain AS search_engine_domain, search_keyword,
  CAST(sum(coalesce(order_revenue, 0)) AS BIGINT) AS revenue
FROM matches GROUP BY 1, 2"""


def sorted_keyword_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report in published order with its position."""
    return with_position(keyword_revenue_query(spark, tables_dir), attr.report_order())


SORTED_KEYWORD_REPORT_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY revenue DESC, search_engine_domain, search_keyword) AS INTEGER) AS position,
  search_engine_domain, search_keyword, revenue
FROM ({KEYWORD_REVENUE_SQL}) r"""


# --- per-hit enrichment ---------------------------------------------------


def enriched_hits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit with product fields, domain, keyword and event type."""
    return enriched_table(spark, tables_dir)


ENRICHED_HITS_SQL = f"""WITH {ENRICHED_HITS_CTE}
SELECT * FROM typed"""


def referrer_domains_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host of every distinct referrer, as the report names search engines."""
    refs = hits_table(spark, tables_dir).select("referrer").distinct()
    return refs.withColumn("domain", referrer_domain(F.col("referrer")))


REFERRER_DOMAINS_SQL = f"""SELECT referrer, {DOMAIN_SQL.format(url="referrer")} AS domain
FROM (SELECT DISTINCT referrer FROM hits)"""


def search_keywords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised keyword of every distinct referrer."""
    refs = hits_table(spark, tables_dir).select("referrer").distinct()
    return refs.withColumn("search_keyword", search_keyword(F.col("referrer")))


SEARCH_KEYWORDS_SQL = f"""SELECT referrer, {KEYWORD_SQL.format(url="referrer")} AS search_keyword
FROM (SELECT DISTINCT referrer FROM hits)"""


def product_fields_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six product fields of every distinct product list."""
    lists = hits_table(spark, tables_dir).select("product_list").distinct()
    return with_product_fields(lists)


PRODUCT_FIELDS_SQL = "SELECT product_list, " + ", ".join(
    f"string_split(product_list, ';')[{i + 1}] AS {name}" for i, name in enumerate(PRODUCT_FIELDS)
) + " FROM (SELECT DISTINCT product_list FROM hits)"


def integer_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer revenue of every distinct revenue text in product lists."""
    texts = (
        with_product_fields(hits_table(spark, tables_dir).select("product_list"))
        .select("total_revenue")
        .filter(F.col("total_revenue").isNotNull())
        .distinct()
    )
    return texts.withColumn("revenue", to_int(F.col("total_revenue")))


INTEGER_REVENUE_SQL = f"""SELECT total_revenue, {TO_INT_SQL.format(x="total_revenue")} AS revenue
FROM (SELECT DISTINCT string_split(product_list, ';')[4] AS total_revenue FROM hits)
WHERE total_revenue IS NOT NULL"""


def event_type_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per event type as the report classifies them."""
    return enriched_table(spark, tables_dir).groupBy("event_type").agg(F.count(F.lit(1)).alias("hits"))


EVENT_TYPE_COUNTS_SQL = f"""WITH {ENRICHED_HITS_CTE}
SELECT event_type, count(*) AS hits FROM typed GROUP BY 1"""


# --- attribution steps ----------------------------------------------------

FUNNEL_COLUMNS = ("ip", "hit_time_gmt", "inbound_key", "event_type", "domain", "search_keyword", "revenue")


def funnel_events_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search and order hits with integer revenue."""
    return attr.funnel_events(enriched_table(spark, tables_dir)).select(*FUNNEL_COLUMNS)


FUNNEL_EVENTS_SQL = f"""WITH {RANKED_FUNNEL_CTE}
SELECT ip, hit_time_gmt, inbound_key, event_type, domain, search_keyword, revenue FROM funnel"""


def ranked_funnel_events_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel hits ranked by time within each visitor, gaps after ties."""
    funnel = attr.funnel_events(enriched_table(spark, tables_dir)).select(*FUNNEL_COLUMNS)
    return attr.rank_visitor_events(funnel).select(*FUNNEL_COLUMNS, "rank")


RANKED_FUNNEL_EVENTS_SQL = f"""WITH {RANKED_FUNNEL_CTE}
SELECT ip, hit_time_gmt, inbound_key, event_type, domain, search_keyword, revenue, rank FROM ranked"""


def ranked_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked funnel rows, written once because reports read them in several branches."""
    funnel = attr.funnel_events(enriched_table(spark, tables_dir)).select(*FUNNEL_COLUMNS)
    return stage_table(attr.rank_visitor_events(funnel), "ranked-funnel")


def search_order_matches_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search paired with its credited orders, or with nothing."""
    return attr.search_order_matches(ranked_funnel(spark, tables_dir)).select(
        "ip", "rank", "domain", "search_keyword", "order_rank", "order_time", "order_revenue"
    )


SEARCH_ORDER_MATCHES_SQL = f"""WITH {MATCHES_CTE}
SELECT ip, rank, domain, search_keyword, order_rank, order_time, order_revenue FROM matches"""


# --- reports built on attribution -----------------------------------------


def engine_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches, keywords and credited revenue per search engine."""
    return kr.engine_revenue(enriched_table(spark, tables_dir))


ENGINE_REVENUE_SQL = f"""WITH {MATCHES_CTE}, kr AS (
  SELECT domain, search_keyword, sum(coalesce(order_revenue, 0)) AS revenue FROM matches GROUP BY 1, 2
), s AS (SELECT domain, count(*) AS searches FROM funnel WHERE event_type = 'search' GROUP BY 1)
SELECT kr.domain AS search_engine_domain, s.searches, count(*) AS keywords, CAST(sum(kr.revenue) AS BIGINT) AS revenue
FROM kr JOIN s ON kr.domain = s.domain GROUP BY kr.domain, s.searches"""


DAY_SQL = ("CASE WHEN regexp_matches({t}, '^[0-9]{{10}}$') THEN CAST(to_timestamp(CAST({t} AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) "
           "WHEN regexp_matches({t}, '^[0-9]{{13}}$') THEN CAST(to_timestamp(CAST({t} AS BIGINT) // 1000) AT TIME ZONE 'UTC' AS DATE) END")


def daily_keyword_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword revenue by the UTC day of the earning search."""
    return kr.daily_keyword_revenue(enriched_table(spark, tables_dir)).select(
        "search_day", "search_engine_domain", "search_keyword", "revenue"
    )


DAILY_KEYWORD_REVENUE_SQL = f"""WITH {MATCHES_CTE}
SELECT {DAY_SQL.format(t="search_time")} AS search_day, domain AS search_engine_domain, search_keyword,
  CAST(sum(coalesce(order_revenue, 0)) AS BIGINT) AS revenue
FROM matches GROUP BY 1, 2, 3"""


def country_keyword_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword revenue and searches by the search hit's country."""
    return kr.country_keyword_revenue(enriched_table(spark, tables_dir))


COUNTRY_KEYWORD_REVENUE_SQL = f"""WITH {RANKED_FUNNEL_CTE}, s AS (
  SELECT * FROM ranked WHERE event_type = 'search'
), credit AS (
  SELECT s.ip, s.rank, coalesce(sum(coalesce(o.revenue, 0)), 0) AS revenue
  FROM s JOIN (SELECT * FROM ranked WHERE event_type = 'order complete') o ON s.ip = o.ip AND s.rank + 1 = o.rank
  GROUP BY 1, 2
)
SELECT s.geo_country, s.domain AS search_engine_domain, s.search_keyword, count(*) AS searches,
  CAST(sum(coalesce(credit.revenue, 0)) AS BIGINT) AS revenue
FROM s LEFT JOIN credit ON s.ip = credit.ip AND s.rank = credit.rank
GROUP BY 1, 2, 3"""


def keyword_funnel_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches, visitors, converting searches, credited orders, revenue."""
    return kr.keyword_funnel_stats(enriched_table(spark, tables_dir))


KEYWORD_FUNNEL_STATS_SQL = f"""WITH {RANKED_FUNNEL_CTE}, s AS (
  SELECT * FROM ranked WHERE event_type = 'search'
), credit AS (
  SELECT s.ip, s.rank, count(*) AS orders, sum(coalesce(o.revenue, 0)) AS revenue
  FROM s JOIN (SELECT * FROM ranked WHERE event_type = 'order complete') o ON s.ip = o.ip AND s.rank + 1 = o.rank
  GROUP BY 1, 2
), per_search AS (
  SELECT s.domain, s.search_keyword, s.ip, credit.orders, credit.revenue
  FROM s LEFT JOIN credit ON s.ip = credit.ip AND s.rank = credit.rank
)
SELECT domain AS search_engine_domain, search_keyword, count(*) AS searches, count(DISTINCT ip) AS visitors,
  count(orders) AS converting_searches, CAST(coalesce(sum(orders), 0) AS BIGINT) AS credited_orders,
  CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
FROM per_search GROUP BY 1, 2"""


def top_keywords_per_engine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-earning keywords of each search engine."""
    return kr.top_keywords_per_engine(enriched_table(spark, tables_dir))


TOP_KEYWORDS_PER_ENGINE_SQL = f"""SELECT search_engine_domain, position, search_keyword, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY search_engine_domain ORDER BY revenue DESC, search_keyword) AS INTEGER) AS position
  FROM ({KEYWORD_REVENUE_SQL}) r) WHERE position <= 10"""


def uncredited_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders no search is credited with, and the reason."""
    return kr.uncredited_orders(ranked_funnel(spark, tables_dir))


UNCREDITED_ORDERS_SQL = f"""WITH {RANKED_FUNNEL_CTE}, o AS (SELECT * FROM ranked WHERE event_type = 'order complete'),
prev AS (SELECT ip, rank, bool_or(event_type = 'search') AS has_search FROM ranked GROUP BY 1, 2)
SELECT o.ip, o.hit_time_gmt, o.inbound_key, o.revenue,
  CASE WHEN o.ip IS NULL THEN 'no_ip' WHEN o.rank = 1 THEN 'first'
       WHEN prev.rank IS NULL THEN 'tie_gap' ELSE 'after_order' END AS reason
FROM o LEFT JOIN prev ON o.ip = prev.ip AND prev.rank = o.rank - 1
WHERE o.ip IS NULL OR prev.has_search IS NOT TRUE"""


def purchase_search_collisions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases that count as searches and whose revenue is lost."""
    return kr.purchase_search_collisions(enriched_table(spark, tables_dir))


PURCHASE_SEARCH_COLLISIONS_SQL = f"""WITH {ENRICHED_HITS_CTE}
SELECT domain AS search_engine_domain, search_keyword, count(*) AS purchases,
  CAST(coalesce(sum(coalesce({TO_INT_SQL.format(x="total_revenue")}, 0)), 0) AS BIGINT) AS lost_revenue
FROM typed WHERE event_type = 'search' AND {TO_INT_SQL.format(x="event_list")} = 1 GROUP BY 1, 2"""


def product_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, units and revenue per product over every product of every order."""
    return kr.product_revenue(enriched_table(spark, tables_dir))


PRODUCT_REVENUE_SQL = f"""WITH {ENRICHED_HITS_CTE}, p AS (
  SELECT unnest(string_split(product_list, ',')) AS product FROM typed WHERE event_type = 'order complete'
), f AS (
  SELECT string_split(product, ';')[1] AS category, string_split(product, ';')[2] AS product_name,
    string_split(product, ';')[3] AS quantity, string_split(product, ';')[4] AS amount FROM p
)
SELECT category, product_name, count(*) AS items,
  CAST(coalesce(sum(CASE WHEN regexp_matches(quantity, '^[0-9]+$') THEN CAST(quantity AS HUGEINT) END), 0) AS BIGINT) AS units,
  CAST(coalesce(sum(CASE WHEN regexp_matches(amount, '^-?[0-9]+(\\.[0-9]{{1,2}})?$') THEN CAST(amount AS DECIMAL(20, 2)) END), 0) AS DECIMAL(20, 2)) AS revenue
FROM f GROUP BY 1, 2"""


def self_referred_searches_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited searches that came from the shop's own links."""
    return kr.self_referred_searches(enriched_table(spark, tables_dir))


SELF_REFERRED_SEARCHES_SQL = f"""WITH {RANKED_FUNNEL_CTE}, s AS (
  SELECT *, coalesce(domain = {DOMAIN_SQL.format(url="page_url")}, false) AS is_self
  FROM ranked WHERE event_type = 'search'
), credit AS (
  SELECT s.ip, s.rank, sum(coalesce(o.revenue, 0)) AS revenue
  FROM s JOIN (SELECT * FROM ranked WHERE event_type = 'order complete') o ON s.ip = o.ip AND s.rank + 1 = o.rank
  GROUP BY 1, 2
), per AS (
  SELECT s.domain, s.search_keyword, s.is_self, coalesce(credit.revenue, 0) AS rev
  FROM s LEFT JOIN credit ON s.ip = credit.ip AND s.rank = credit.rank
)
SELECT domain AS search_engine_domain, search_keyword,
  CAST(count(*) FILTER (WHERE is_self) AS BIGINT) AS self_searches,
  CAST(coalesce(sum(rev) FILTER (WHERE is_self), 0) AS BIGINT) AS self_revenue,
  CASE WHEN sum(rev) <> 0 THEN coalesce(sum(rev) FILTER (WHERE is_self), 0) / sum(rev) END AS share_of_keyword
FROM per GROUP BY 1, 2 HAVING count(*) FILTER (WHERE is_self) > 0"""


def search_to_order_delay_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between credited searches and their orders, per engine."""
    return kr.search_to_order_delay(attr.search_order_matches(ranked_funnel(spark, tables_dir)))


SECONDS_SQL = ("CASE WHEN regexp_matches({t}, '^[0-9]{{10}}$') THEN CAST({t} AS BIGINT) "
               "WHEN regexp_matches({t}, '^[0-9]{{13}}$') THEN CAST({t} AS BIGINT) // 1000 END")

SEARCH_TO_ORDER_DELAY_SQL = f"""WITH {MATCHES_CTE}, d AS (
  SELECT domain, ({SECONDS_SQL.format(t="order_time")}) - ({SECONDS_SQL.format(t="search_time")}) AS delay
  FROM matches WHERE order_rank IS NOT NULL
)
SELECT domain, count(*) AS pairs, count(delay) AS timed_pairs, min(delay) AS min_delay, max(delay) AS max_delay,
  avg(delay) AS mean_delay FROM d GROUP BY 1"""


def new_keywords_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First search day of each engine and keyword pair."""
    return kr.new_keywords_daily(enriched_table(spark, tables_dir))


NEW_KEYWORDS_DAILY_SQL = f"""WITH {ENRICHED_HITS_CTE}, d AS (
  SELECT domain, search_keyword, {DAY_SQL.format(t="hit_time_gmt")} AS day FROM typed WHERE event_type = 'search'
), f AS (SELECT domain, search_keyword, min(day) AS first_day FROM d WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT f.domain AS search_engine_domain, f.search_keyword, f.first_day, count(*) AS first_day_searches
FROM f JOIN d ON f.domain = d.domain AND f.search_keyword = d.search_keyword AND f.first_day = d.day
GROUP BY 1, 2, 3"""


def engine_search_share_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each engine's share of the day's searches."""
    return kr.engine_search_share_daily(enriched_table(spark, tables_dir))


ENGINE_SEARCH_SHARE_DAILY_SQL = f"""WITH {ENRICHED_HITS_CTE}, d AS (
  SELECT {DAY_SQL.format(t="hit_time_gmt")} AS search_day, domain FROM typed WHERE event_type = 'search'
)
SELECT search_day, domain AS search_engine_domain, count(*) AS searches,
  count(*) / sum(count(*)) OVER (PARTITION BY search_day) AS share
FROM d GROUP BY 1, 2"""


def engine_keyword_trends_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week searches and credited revenue per engine and keyword."""
    return kr.engine_keyword_trends(enriched_table(spark, tables_dir))


ENGINE_KEYWORD_TRENDS_SQL = f"""WITH {RANKED_FUNNEL_CTE}, s AS (
  SELECT * FROM ranked WHERE event_type = 'search'
), credit AS (
  SELECT s.ip, s.rank, coalesce(sum(coalesce(o.revenue, 0)), 0) AS revenue
  FROM s JOIN (SELECT * FROM ranked WHERE event_type = 'order complete') o ON s.ip = o.ip AND s.rank + 1 = o.rank
  GROUP BY 1, 2
), w AS (
  SELECT CAST(date_trunc('week', {DAY_SQL.format(t="s.hit_time_gmt")}) AS DATE) AS week_start,
    s.domain, s.search_keyword, count(*) AS searches, CAST(sum(coalesce(credit.revenue, 0)) AS BIGINT) AS revenue
  FROM s LEFT JOIN credit ON s.ip = credit.ip AND s.rank = credit.rank
  GROUP BY 1, 2, 3
)
SELECT week_start, domain AS search_engine_domain, search_keyword, CAST(sum(n) AS BIGINT) AS searches, CAST(sum(r) AS BIGINT) AS revenue,
  CAST(sum(pn) AS BIGINT) AS prev_searches, CAST(sum(pr) AS BIGINT) AS prev_revenue,
  CAST(sum(n - pn) AS BIGINT) AS search_change, CAST(sum(r - pr) AS BIGINT) AS revenue_change
FROM (SELECT week_start, domain, search_keyword, searches AS n, revenue AS r, 0 AS pn, 0 AS pr FROM w
  UNION ALL SELECT CAST(week_start + INTERVAL 7 DAY AS DATE), domain, search_keyword, 0, 0, searches, revenue FROM w
  WHERE CAST(week_start + INTERVAL 7 DAY AS DATE) IN (SELECT week_start FROM w)) x
GROUP BY 1, 2, 3"""


# --- the join form and the SQL-view form of the same report ---------------


def attribute_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report by the join form: each ranked search to its visitor's orders at rank + 1."""
    ranked = ranked_funnel(spark, tables_dir)
    return attr.sum_keyword_revenue(attr.attribute_orders(attr.search_events(ranked), attr.order_events(ranked)))


ATTRIBUTE_ORDERS_SQL = KEYWORD_REVENUE_SQL


def register_views_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report computed from the SQL view of the ranked funnel."""
    attr.register_views(ranked_funnel(spark, tables_dir))
    ranked = spark.table(attr.RANKED_VIEW).withColumn("total_revenue", F.col("revenue").cast("string")).drop("revenue")
    return attr.keyword_revenue(ranked)


REGISTER_VIEWS_SQL = KEYWORD_REVENUE_SQL


# --- other ways to share out an order's revenue ---------------------------


def attribution_model_comparison_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per engine and keyword under first-touch, last-touch and linear attribution."""
    return attribution_model_comparison(enriched_table(spark, tables_dir))


ATTRIBUTION_MODEL_COMPARISON_SQL = f"""WITH {RANKED_FUNNEL_CTE}, f AS (
  SELECT *, coalesce('1' || hit_time_gmt, '0') AS t FROM ranked
), o AS (
  SELECT ip, t, sum(coalesce(revenue, 0)) AS revenue FROM f WHERE event_type = 'order complete' AND ip IS NOT NULL GROUP BY 1, 2
), touch AS (
  SELECT s.ip, s.t, s.domain, s.search_keyword, o.t AS order_t, o.revenue
  FROM (SELECT * FROM f WHERE event_type = 'search' AND (ip, t) NOT IN (SELECT (ip, t) FROM o)) s
  ASOF JOIN o ON s.ip = o.ip AND s.t < o.t
), e AS (
  SELECT *, min(t) OVER j AS first_t, max(t) OVER j AS last_t, count(*) OVER j AS n, count(*) OVER (PARTITION BY ip, order_t, t) AS same
  FROM touch WINDOW j AS (PARTITION BY ip, order_t)
), parts AS (
  SELECT domain, search_keyword, 0 AS n, CASE WHEN t = first_t THEN revenue / same ELSE 0 END AS a,
    CASE WHEN t = last_t THEN revenue / same ELSE 0 END AS b, revenue / n AS c FROM e
  UNION ALL SELECT domain, search_keyword, 1, 0, 0, 0 FROM f WHERE event_type = 'search'
)
SELECT domain AS search_engine_domain, search_keyword, CAST(sum(n) AS BIGINT) AS searches,
  CAST(sum(a) AS DOUBLE) AS first_touch_revenue, CAST(sum(b) AS DOUBLE) AS last_touch_revenue, CAST(sum(c) AS DOUBLE) AS linear_revenue
FROM parts GROUP BY 1, 2"""
