"""Data-quality and volume queries over the stored hit and file tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchcredit.operators import attribution as attr
from searchcredit.operators import hit_audits as ha
from searchcredit.plans import jobs
from searchcredit.plans.hit_queries import DAY_SQL, enriched_table, hits_table
from searchcredit.plans.sql_common import DOMAIN_SQL, ENRICHED_HITS_CTE, TO_INT_SQL
from searchcredit.sources.hit_log import LOG_COLUMNS, load_table

_LOG_COLS_SQL = ", ".join(LOG_COLUMNS)


def hit_validation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits failing the log's format checks, with their reasons."""
    _, quarantined = jobs.run_hit_validation(hits_table(spark, tables_dir), jobs.work_folder(spark, "hit-validation"))
    return quarantined.select("hit_time_gmt", "ip", "inbound_key", "problems")


_IPV4_SQL = r"'^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}$'"

HIT_VALIDATION_SQL = f"""WITH c AS (
  SELECT hit_time_gmt, ip, inbound_key, list_sort(list_filter([
    CASE WHEN hit_time_gmt IS NULL OR NOT regexp_matches(hit_time_gmt, '^[0-9]{{10}}$') THEN 'hit_time' END,
    CASE WHEN date_time IS NULL THEN 'date_time' END,
    CASE WHEN ip IS NULL OR NOT (regexp_matches(ip, {_IPV4_SQL})
      OR regexp_matches(ip, '{ha.IPV6_PATTERN}')) THEN 'ip' END,
    CASE WHEN event_list IS NOT NULL AND len(list_filter(string_split(event_list, ','), lambda e: NOT regexp_matches(e, '^[0-9]+$'))) > 0 THEN 'event_list' END,
    CASE WHEN product_list IS NOT NULL AND len(list_filter(string_split(product_list, ','),
      lambda p: len(string_split(p, ';')) < 4 OR NOT (string_split(p, ';')[4] = '' OR regexp_matches(string_split(p, ';')[4], '^-?[0-9]+(\\.[0-9]+)?$')))) > 0 THEN 'product_list' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM hits
)
SELECT * FROM c WHERE len(problems) > 0"""


def duplicate_hits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines that occur two or more times, with their files."""
    return ha.duplicate_hits(hits_table(spark, tables_dir))


DUPLICATE_HITS_SQL = f"""SELECT {_LOG_COLS_SQL}, count(*) AS copies, count(DISTINCT inbound_key) AS files
FROM hits GROUP BY ALL HAVING count(*) >= 2"""


def repeated_file_content_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of files that share log lines."""
    return ha.repeated_file_content(hits_table(spark, tables_dir))


REPEATED_FILE_CONTENT_SQL = f"""WITH r AS (SELECT DISTINCT {_LOG_COLS_SQL}, inbound_key FROM hits),
sizes AS (SELECT inbound_key, count(*) AS n FROM r GROUP BY 1)
SELECT a.inbound_key AS file_a, b.inbound_key AS file_b, count(*) AS shared_rows,
  any_value(sa.n) AS rows_a, any_value(sb.n) AS rows_b
FROM r a JOIN r b ON a.inbound_key < b.inbound_key AND {' AND '.join(f'a.{c} IS NOT DISTINCT FROM b.{c}' for c in LOG_COLUMNS)}
JOIN sizes sa ON sa.inbound_key = a.inbound_key JOIN sizes sb ON sb.inbound_key = b.inbound_key
GROUP BY 1, 2"""


def late_hits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: hits over a day old when the file landed."""
    return ha.late_hits(hits_table(spark, tables_dir), load_table(spark, tables_dir, "inbound_files"))


_MS_SQL = ("CASE WHEN regexp_matches(h.hit_time_gmt, '^[0-9]{10}$') THEN CAST(h.hit_time_gmt AS BIGINT) * 1000 "
           "WHEN regexp_matches(h.hit_time_gmt, '^[0-9]{13}$') THEN CAST(h.hit_time_gmt AS BIGINT) END")

LATE_HITS_SQL = f"""WITH j AS (
  SELECT h.inbound_key, f.landed_at, epoch_ms(f.landed_at) - ({_MS_SQL}) AS delay_ms, ({_MS_SQL}) AS hit_ms
  FROM hits h LEFT JOIN inbound_files f ON h.inbound_key = f.inbound_key
)
SELECT inbound_key, any_value(landed_at) AS landed_at, count(*) AS hits, count(hit_ms) AS timed_hits,
  count(*) FILTER (WHERE delay_ms > 86400000) AS late_hits,
  CAST(max(CASE WHEN delay_ms >= 0 THEN delay_ms // 1000 ELSE -((-delay_ms) // 1000) END) AS BIGINT) AS max_delay_seconds
FROM j GROUP BY 1"""


def busy_visitors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest visitor addresses."""
    return ha.busy_visitors(spark, enriched_table(spark, tables_dir))


BUSY_VISITORS_SQL = f"""WITH {ENRICHED_HITS_CTE}, per AS (
  SELECT ip, count(*) AS hits, count(DISTINCT user_agent) AS user_agents,
    count(*) FILTER (WHERE event_type = 'search') AS searches
  FROM typed WHERE ip IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, ip) AS INTEGER) AS position, ip, hits,
  hits / (SELECT count(*) FROM hits) AS share, user_agents, searches
FROM per ORDER BY hits DESC, ip LIMIT 20"""


def hit_time_width_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: hit times by text width."""
    return ha.hit_time_width_audit(hits_table(spark, tables_dir))


HIT_TIME_WIDTH_AUDIT_SQL = """SELECT inbound_key, count(*) AS hits,
  count(*) FILTER (WHERE hit_time_gmt IS NULL) AS null_times,
  count(*) FILTER (WHERE regexp_matches(hit_time_gmt, '^[0-9]{10}$')) AS width_10,
  count(*) FILTER (WHERE hit_time_gmt IS NOT NULL AND NOT regexp_matches(hit_time_gmt, '^[0-9]{10}$')) AS other_width
FROM hits GROUP BY 1"""


def empty_inbound_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed hit files that hold no hit rows."""
    return ha.empty_inbound_files(load_table(spark, tables_dir, "inbound_files"), hits_table(spark, tables_dir))


EMPTY_INBOUND_FILES_SQL = """SELECT inbound_key, landed_at, size_bytes FROM inbound_files
WHERE starts_with(inbound_key, 'landing/hitdata/') AND inbound_key NOT IN (SELECT inbound_key FROM hits)"""


def page_domains_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host of every distinct page URL and its hits."""
    return ha.page_domains(hits_table(spark, tables_dir))


PAGE_DOMAINS_SQL = f"""SELECT page_url, {DOMAIN_SQL.format(url="page_url")} AS page_domain, count(*) AS hits
FROM hits GROUP BY 1"""


def page_views_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and distinct visitors per page name per day."""
    return ha.page_views_daily(hits_table(spark, tables_dir))


PAGE_VIEWS_DAILY_SQL = f"""SELECT {DAY_SQL.format(t="hit_time_gmt")} AS day, pagename, count(*) AS hits,
  count(DISTINCT ip) AS visitors FROM hits GROUP BY 1, 2"""


def file_keyword_report(enriched: DataFrame) -> DataFrame:
    """Keyword revenue of each landed file on its own rows."""
    return attr.keyword_revenue(enriched, keys=["inbound_key", "ip"], by=["inbound_key"])


def file_revenue_reconciliation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: order revenue present versus revenue credited by its report."""
    enriched = enriched_table(spark, tables_dir)
    return ha.file_revenue_reconciliation(enriched, file_keyword_report(enriched))


FILE_REVENUE_RECONCILIATION_SQL = f"""WITH {ENRICHED_HITS_CTE}, f AS (
  SELECT inbound_key, ip, hit_time_gmt, event_type, {TO_INT_SQL.format(x="total_revenue")} AS revenue
  FROM typed WHERE event_type IN ('search', 'order complete')
), r AS (
  SELECT *, rank() OVER (PARTITION BY inbound_key, ip ORDER BY hit_time_gmt NULLS FIRST) AS rk FROM f
), credited AS (
  SELECT s.inbound_key, sum(coalesce(o.revenue, 0)) AS credited
  FROM (SELECT * FROM r WHERE event_type = 'search') s
  JOIN (SELECT * FROM r WHERE event_type = 'order complete') o
    ON s.inbound_key = o.inbound_key AND s.ip = o.ip AND s.rk + 1 = o.rk
  GROUP BY 1
), present AS (
  SELECT inbound_key, count(*) FILTER (WHERE event_type = 'search') AS searches,
    count(*) FILTER (WHERE event_type = 'order complete') AS orders,
    coalesce(sum(coalesce({TO_INT_SQL.format(x="total_revenue")}, 0)) FILTER (WHERE event_type = 'order complete'), 0) AS order_revenue
  FROM typed GROUP BY 1
)
SELECT p.inbound_key, p.searches, p.orders, CAST(p.order_revenue AS BIGINT) AS order_revenue,
  CAST(coalesce(c.credited, 0) AS BIGINT) AS credited_revenue,
  CAST(p.order_revenue - coalesce(c.credited, 0) AS BIGINT) AS uncredited_revenue
FROM present p LEFT JOIN credited c ON p.inbound_key = c.inbound_key"""


def visitor_sessions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor sessions split by 30 minutes of inactivity."""
    return ha.visitor_sessions(enriched_table(spark, tables_dir))


VISITOR_SESSIONS_SQL = f"""WITH {ENRICHED_HITS_CTE}, t AS (
  SELECT ip, CASE WHEN regexp_matches(hit_time_gmt, '^[0-9]{{10}}$') THEN CAST(hit_time_gmt AS BIGINT) * 1000
    WHEN regexp_matches(hit_time_gmt, '^[0-9]{{13}}$') THEN CAST(hit_time_gmt AS BIGINT) END AS ms, event_type
  FROM typed WHERE ip IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(ms) OVER (PARTITION BY ip ORDER BY ms) IS NULL
    OR ms - lag(ms) OVER (PARTITION BY ip ORDER BY ms) >= 1800000 THEN 1 ELSE 0 END AS starts
  FROM t WHERE ms IS NOT NULL
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
)
SELECT ip, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp(max(ms) * 1000) AS session_end,
  count(*) AS hits, count(*) FILTER (WHERE event_type = 'search') AS searches,
  count(*) FILTER (WHERE event_type = 'order complete') AS orders
FROM s GROUP BY ip, sid"""


def hit_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lasting hit table built from all landed files."""
    hits, files = (load_table(spark, tables_dir, name) for name in ("hits", "inbound_files"))
    return jobs.add_to_history(hits, files, jobs.work_folder(spark, "hit-history"))


HIT_HISTORY_SQL = f"""SELECT {", ".join(f"h.{c}" for c in LOG_COLUMNS)},
  arg_min(h.inbound_key, (coalesce(f.landed_at, TIMESTAMP '9999-01-01'), h.inbound_key)) AS inbound_key,
  CAST(make_timestamp(any_value(CASE WHEN regexp_matches(h.hit_time_gmt, '^[0-9]{{10}}$') THEN CAST(h.hit_time_gmt AS BIGINT) * 1000000
    WHEN regexp_matches(h.hit_time_gmt, '^[0-9]{{13}}$') THEN CAST(h.hit_time_gmt AS BIGINT) * 1000 END)) AS DATE) AS hit_date
FROM hits h LEFT JOIN inbound_files f ON h.inbound_key = f.inbound_key
GROUP BY {", ".join(f"h.{c}" for c in LOG_COLUMNS)}"""


def checkout_funnel_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per entry domain that viewed, filled a cart, checked out and ordered."""
    return ha.checkout_funnel(enriched_table(spark, tables_dir))


CHECKOUT_FUNNEL_SQL = f"""WITH {ENRICHED_HITS_CTE}, t AS (
  SELECT ip, domain, string_split(event_list, ',') AS codes,
    CASE WHEN regexp_matches(hit_time_gmt, '^[0-9]{{10}}$') THEN CAST(hit_time_gmt AS BIGINT) * 1000
    WHEN regexp_matches(hit_time_gmt, '^[0-9]{{13}}$') THEN CAST(hit_time_gmt AS BIGINT) END AS ms
  FROM typed WHERE ip IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(ms) OVER (PARTITION BY ip ORDER BY ms) IS NULL
    OR ms - lag(ms) OVER (PARTITION BY ip ORDER BY ms) >= 1800000 THEN 1 ELSE 0 END AS starts
  FROM t WHERE ms IS NOT NULL
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
), f AS (
  SELECT *, min(ms) OVER (PARTITION BY ip, sid) AS first_ms,
    list_transform(list_filter(codes, lambda c: regexp_matches(c, '^[0-9]+$')), lambda c: ltrim(c, '0')) AS numbers FROM s
), v AS (
  SELECT ip, sid, min(domain) FILTER (WHERE ms = first_ms) AS entry_domain,
    coalesce(bool_or(list_contains(numbers, '2')), false) AS viewed, coalesce(bool_or(list_contains(numbers, '12')), false) AS carted,
    coalesce(bool_or(list_contains(numbers, '11')), false) AS checked_out, coalesce(bool_or(list_contains(numbers, '1')), false) AS ordered
  FROM f GROUP BY 1, 2
)
SELECT entry_domain, count(*) AS sessions, count(*) FILTER (WHERE viewed) AS viewed, count(*) FILTER (WHERE carted) AS carted,
  count(*) FILTER (WHERE checked_out) AS checked_out, count(*) FILTER (WHERE ordered) AS ordered,
  count(*) FILTER (WHERE carted AND NOT ordered) AS abandoned_carts
FROM v GROUP BY 1"""
