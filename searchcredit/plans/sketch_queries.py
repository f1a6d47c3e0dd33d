"""Approximate dashboard queries over the stored hit table.

Their results carry estimates, so they have no exact SQL restatement; the
tests check each estimate against the exact count within its error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchcredit.operators import sketches as sk
from searchcredit.plans.hit_queries import enriched_table, ranked_funnel


def approx_visitors_per_keyword_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per search engine and keyword."""
    return sk.approx_visitors_per_keyword(enriched_table(spark, tables_dir))


def approx_daily_distinct_keywords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct engine and keyword pairs searched per day."""
    return sk.approx_daily_distinct_keywords(enriched_table(spark, tables_dir))


def approx_distinct_visitors_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors and searching visitors per day."""
    return sk.approx_distinct_visitors_daily(enriched_table(spark, tables_dir))


def approx_order_revenue_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate order revenue quantiles per credited engine and overall."""
    return sk.approx_order_revenue_quantiles(ranked_funnel(spark, tables_dir))


def approx_top_referrer_domains_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heaviest referrer domains found with bounded memory."""
    return sk.approx_top_referrer_domains(enriched_table(spark, tables_dir))
