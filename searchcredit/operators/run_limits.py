"""Job runs that broke the job service's limits: one run at a time, twenty minutes each.

Two runs overlap if each starts before the other ends.  So the runs that overlap
one are those that started before its end, less those that had ended by its
start.  Both are running counts over the times of a job, kept day by day and
carried from one day to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.operators.hit_audits import ntz_epoch_micros
from searchcredit.operators.staging import stage_table

LIMIT_MINUTES = 20
_MINUTE = 60_000_000
_DAY = 1440 * _MINUTE


def _counts_by_time(runs: DataFrame) -> DataFrame:
    """(job_name, at, started, ended): runs that started before a time, and that ended by it."""
    starts = runs.select("job_name", F.col("start").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    ends = runs.select("job_name", F.col("end").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    times = starts.union(ends).groupBy("job_name", F.expr(f"at div {_DAY}").alias("day"), "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    times = stage_table(times, "run-times")
    earlier_days = Window.partitionBy("job_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy("job_name", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    carried = days.select("job_name", "day", *(F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_carried") for c in ("starts", "ends")))
    so_far = Window.partitionBy("job_name", "day").orderBy("at")
    started = F.sum("starts").over(so_far) - F.col("starts")
    local = times.select("job_name", "day", "at", started.alias("started"), F.sum("ends").over(so_far).alias("ended"))
    joined = local.join(carried, ["job_name", "day"])
    return joined.select("job_name", "at", (F.col("started") + F.col("starts_carried")).alias("started"), (F.col("ended") + F.col("ends_carried")).alias("ended"))


def run_limit_breaches(run_requests: DataFrame, outcomes: DataFrame, limit_minutes: int = LIMIT_MINUTES) -> DataFrame:
    """Runs that were open while another run of their job was, or longer than the limit.

    A run without a known end counts as open until the limit.  One that ended
    by its start was never open.
    """
    start = ntz_epoch_micros(F.col("requested_at"))
    known = run_requests.select("job_run_id", "job_name", "requested_at", start.alias("start"))
    runs = known.join(outcomes.select("job_run_id", "ended_at"), "job_run_id", "left")
    limit = F.col("start") + limit_minutes * _MINUTE
    runs = stage_table(runs.withColumn("end", F.coalesce(F.unix_micros("ended_at"), limit)), "timed-runs")
    open_runs = runs.filter("end > start")
    counts = stage_table(_counts_by_time(open_runs), "run-counts")
    before_end = counts.select("job_name", F.col("at").alias("end"), "started")
    by_start = counts.select("job_name", F.col("at").alias("start"), "ended")
    counted = open_runs.join(before_end, ["job_name", "end"]).join(by_start, ["job_name", "start"])
    breaches = counted.withColumn("overlapping_runs", (F.col("started") - F.col("ended") - 1).cast("long")).withColumn("too_long", F.col("end") > limit)
    return breaches.filter("overlapping_runs > 0 or too_long").select("job_run_id", "job_name", "requested_at", "ended_at", "overlapping_runs", "too_long")
