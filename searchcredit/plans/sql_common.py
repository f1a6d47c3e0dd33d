"""Shared SQL text for the plain-SQL restatements that the tests run in DuckDB.

These statements restate, in plain SQL over the stored tables, what the
Spark jobs compute, so the tests can check the jobs against an independent
formulation.  They are written for DuckDB.
"""

# Unicode whitespace that the keyword normaliser collapses (RE2 syntax).
UNICODE_SPACE = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

# Domain of a URL column.
DOMAIN_SQL = (
    "replace(lower(nullif(regexp_extract({url}, 'https?://([A-Za-z0-9_.-]+)', 1), '')), 'www.', '')"
)

# Raw keyword: first non-empty p, else q, from the query part.
RAW_KEYWORD_SQL = (
    "coalesce("
    "nullif(regexp_extract(regexp_extract({url}, '^[^?#]*\\?([^#]*)', 1), '(?:^|&)p=([^&]+)', 1), ''), "
    "nullif(regexp_extract(regexp_extract({url}, '^[^?#]*\\?([^#]*)', 1), '(?:^|&)q=([^&]+)', 1), ''))"
)

# Form decoding: '+' is a space, a stray '%' stays, bytes that are not
# UTF-8 become U+FFFD.
DECODE_SQL = (
    "coalesce(try(url_decode(regexp_replace(replace({raw}, '+', ' '), "
    "'%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)', '%25\\1', 'g'))), "
    "try(url_decode(regexp_replace(regexp_replace(replace({raw}, '+', ' '), "
    "'%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)', '%25\\1', 'g'), "
    "'%[89A-Fa-f][0-9A-Fa-f]', '%EF%BF%BD', 'g'))))"
)

KEYWORD_SQL = "lower(trim(regexp_replace(" + DECODE_SQL.format(raw=RAW_KEYWORD_SQL) + ", '" + UNICODE_SPACE.replace("{", "{{").replace("}", "}}") + "', ' ', 'g'), ' '))"

# Integer part of numeric text, NULL when unreadable.
TO_INT_SQL = (
    "(CASE WHEN regexp_matches({x}, '^[\\x{{00}}-\\x{{20}}\\x{{7F}}]*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)[\\x{{00}}-\\x{{20}}\\x{{7F}}]*$') "
    "THEN TRY_CAST(regexp_extract({x}, '^[\\x{{00}}-\\x{{20}}\\x{{7F}}]*([+-]?)', 1) || "
    "coalesce(nullif(regexp_extract({x}, '^[\\x{{00}}-\\x{{20}}\\x{{7F}}]*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END)"
)

# Every hit with its product fields, domain, keyword and event type.
ENRICHED_HITS_CTE = f"""enriched AS (
  SELECT h.*,
    string_split(h.product_list, ';')[1] AS category,
    string_split(h.product_list, ';')[2] AS product_name,
    string_split(h.product_list, ';')[3] AS no_of_items,
    string_split(h.product_list, ';')[4] AS total_revenue,
    string_split(h.product_list, ';')[5] AS custom_event,
    string_split(h.product_list, ';')[6] AS merchandizing_evar,
    {DOMAIN_SQL.format(url="h.referrer")} AS domain,
    {KEYWORD_SQL.format(url="h.referrer")} AS search_keyword
  FROM hits h
), typed AS (
  SELECT *,
    CASE WHEN domain IS NOT NULL AND search_keyword IS NOT NULL THEN 'search'
         WHEN {TO_INT_SQL.format(x="event_list")} = 1 THEN 'order complete'
         ELSE 'other' END AS event_type
  FROM enriched
)"""

# Funnel rows ranked within each visitor: rank() over the time text, NULL first.
RANKED_FUNNEL_CTE = f"""{ENRICHED_HITS_CTE}, funnel AS (
  SELECT ip, hit_time_gmt, inbound_key, event_type,
    domain, search_keyword, geo_country, page_url,
    {TO_INT_SQL.format(x="total_revenue")} AS revenue
  FROM typed WHERE event_type IN ('search', 'order complete')
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY ip ORDER BY hit_time_gmt NULLS FIRST) AS INTEGER) AS rank
  FROM funnel
)"""

# Join form of attribution: each search with the orders at its rank + 1.
MATCHES_CTE = f"""{RANKED_FUNNEL_CTE}, matches AS (
  SELECT s.ip, s.rank, s.domain, s.search_keyword, s.hit_time_gmt AS search_time,
    s.geo_country, s.page_url,
    o.rank AS order_rank, o.hit_time_gmt AS order_time, o.revenue AS order_revenue
  FROM (SELECT * FROM ranked WHERE event_type = 'search') s
  LEFT JOIN (SELECT * FROM ranked WHERE event_type = 'order complete') o
    ON s.ip = o.ip AND s.rank + 1 = o.rank
)"""
