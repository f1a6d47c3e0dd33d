"""Behaviour and model queries over the stored hit table.

Their output is not one fixed answer (thresholds, clusters, fitted
models), so they have no SQL restatement; the tests check their rules on
made-up rows, held-out accuracy, and exact cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchcredit.operators import behaviour, models
from searchcredit.operators.hit_audits import visitor_sessions
from searchcredit.plans.hit_queries import enriched_table


def bot_visitor_detection_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses whose traffic looks automated."""
    return behaviour.bot_visitor_detection(enriched_table(spark, tables_dir))


def visitor_segments_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors clustered into behavioural segments."""
    enriched = enriched_table(spark, tables_dir)
    return behaviour.visitor_segments(enriched, visitor_sessions(enriched))


def keyword_conversion_model_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search scored with its chance of a credited order."""
    return models.keyword_conversion_model(enriched_table(spark, tables_dir))


def daily_revenue_forecast_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's credited revenue per search engine."""
    return models.daily_revenue_forecast(enriched_table(spark, tables_dir))


def markov_engine_attribution_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removal-effect revenue credit per search engine."""
    return models.markov_engine_attribution(enriched_table(spark, tables_dir))
