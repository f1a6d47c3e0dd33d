"""Audits of copied log lines shuffle little of the lines that have no copies.

Every hit here is made up for the test.
"""

from __future__ import annotations

from searchcredit.operators import hit_audits as ha
from searchcredit.sources.hit_log import LOG_COLUMNS
from test_models import made_up_hits


def some_hits(spark):
    """Two equal lines, and one that differs from them by an empty text."""
    row = ("1.1.1.1", "1772409600", None, None, None, "http://www.google.com/search?q=a")
    return made_up_hits(spark, [row, row, (*row[:3], "", *row[4:])]).select(*LOG_COLUMNS, "inbound_key")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_lines_that_may_have_copies_are_grouped(spark):
    repeated, single = ha._apart_by_copies(some_hits(spark))
    assert (repeated.count(), single.count()) == (2, 1)
    assert [(r.copies, r.files) for r in ha.duplicate_hits(some_hits(spark)).collect()] == [(2, 1)]


def test_file_overlaps_are_found_without_shuffling_lines(spark, monkeypatch):
    hits = some_hits(spark)
    assert hits.select(ha.line_digest(hits)).distinct().count() == 2
    monkeypatch.setattr(ha, "stage_table", lambda df, label: df)
    shuffles = [line for line in plan(ha.repeated_file_content(hits)).splitlines() if "Exchange" in line]
    assert shuffles and not any("user_agent" in line for line in shuffles)


def test_lines_without_copies_join_the_history_unshuffled(spark):
    hits = some_hits(spark)
    files = hits.selectExpr("inbound_key", "timestamp_ntz'2026-03-02 12:00:00' AS landed_at")
    once = ha.distinct_hits(hits, files)
    assert once.count() == 2 and "LeftAnti" in plan(once)
