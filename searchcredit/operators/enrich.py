"""Per-hit enrichment: product fields, referrer domain, keyword, event type.

Each operator is a stateless ``DataFrame -> DataFrame`` projection, so the
same code enriches a batch table or a stream, and a chain of them collapses
into one projection in the physical plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.numbers import to_int
from searchcredit.functions.urls import referrer_domain, search_keyword

# The six ';'-separated product fields, in order.
PRODUCT_FIELDS = (
    "category",
    "product_name",
    "no_of_items",
    "total_revenue",
    "custom_event",
    "merchandizing_evar",
)

SEARCH = "search"
ORDER = "order complete"
OTHER = "other"
FUNNEL_TYPES = (SEARCH, ORDER)


def with_product_fields(df: DataFrame, column: str = "product_list") -> DataFrame:
    """Split ``product_list`` once on ';' into the six product fields.

    A missing piece is NULL; products joined by ',' are not separated, so
    the revenue is the first product's.
    """
    pieces = F.split(F.col(column), ";")
    return df.withColumns({name: F.get(pieces, i) for i, name in enumerate(PRODUCT_FIELDS)})


def with_referrer_domain(df: DataFrame, url_col: str = "referrer", out: str = "domain") -> DataFrame:
    """Add the lower-cased host, without ``www.``, of every URL in a column."""
    return df.withColumn(out, referrer_domain(F.col(url_col)))


def with_search_keyword(df: DataFrame, url_col: str = "referrer", out: str = "search_keyword") -> DataFrame:
    """Add the decoded, normalised ``p`` or ``q`` keyword of every URL."""
    return df.withColumn(out, search_keyword(F.col(url_col)))


def event_type_expr(domain: str = "domain", keyword: str = "search_keyword", event_list: str = "event_list"):
    return (
        F.when(F.col(domain).isNotNull() & F.col(keyword).isNotNull(), F.lit(SEARCH))
        .when(to_int(F.col(event_list)) == 1, F.lit(ORDER))
        .otherwise(F.lit(OTHER))
    )


def classify_hits(df: DataFrame) -> DataFrame:
    """Add ``event_type``: search, order complete or other."""
    return df.withColumn("event_type", event_type_expr())


def with_referrer_fields(df: DataFrame, url_col: str = "referrer") -> DataFrame:
    """Add ``domain`` and ``search_keyword`` of a URL column, parsed once.

    The pair comes out of a one-element generator, so filters on the event
    type stay above it and the optimizer does not copy the URL parsing into
    the filter: each referrer is parsed exactly once per row.
    """
    url = F.col(url_col)
    parsed = F.struct(referrer_domain(url).alias("domain"), search_keyword(url).alias("search_keyword"))
    return df.select("*", F.inline(F.array(parsed)))


def enrich_hits(hits: DataFrame) -> DataFrame:
    """Product fields, domain, keyword and event type; one row per hit."""
    return hits.transform(with_product_fields).transform(with_referrer_fields).transform(classify_hits)


def with_integer_revenue(df: DataFrame, column: str = "total_revenue", out: str = "revenue") -> DataFrame:
    """Integer revenue of the revenue text, fraction cut; bad text is NULL."""
    return df.withColumn(out, to_int(F.col(column)))
