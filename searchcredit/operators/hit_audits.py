"""Data-quality audits of the hit log: format checks, copies, lateness, volume.

Hot keys are expected (a shared proxy address, a resent file), so every
audit aggregates partially before its shuffle and never gathers one key's
raw rows in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.functions.numbers import PLAIN_DECIMAL, to_int
from searchcredit.functions.times import hit_day, hit_epoch_millis
from searchcredit.functions.urls import referrer_domain
from searchcredit.operators.enrich import ORDER, SEARCH
from searchcredit.operators.staging import stage_table
from searchcredit.sources.hit_log import LOG_COLUMNS

HIT_PREFIX = "landing/hitdata/"
REJECTED_PREFIX = "errors/"

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"
_H = r"[0-9A-Fa-f]{1,4}"
_V4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
IPV6_PATTERN = (
    r"^("
    rf"({_H}:){{7}}{_H}"
    rf"|({_H}:){{1,7}}:"
    rf"|({_H}:){{1,6}}:{_H}"
    rf"|({_H}:){{1,5}}(:{_H}){{1,2}}"
    rf"|({_H}:){{1,4}}(:{_H}){{1,3}}"
    rf"|({_H}:){{1,3}}(:{_H}){{1,4}}"
    rf"|({_H}:){{1,2}}(:{_H}){{1,5}}"
    rf"|{_H}:(:{_H}){{1,6}}"
    rf"|:((:{_H}){{1,7}}|:)"
    rf"|({_H}:){{6}}{_V4}"
    rf"|::({_H}:){{0,5}}{_V4}"
    + "".join(rf"|({_H}:){{{n}}}:({_H}:){{0,{5 - n}}}{_V4}" for n in range(1, 6))
    + r")\z"
)


def ntz_epoch_micros(ts: Column) -> Column:
    """Epoch microseconds of a timestamp without zone, read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def hit_problems(hits: DataFrame) -> Column:
    """Sorted array of the format checks a hit fails (empty when clean)."""
    ip = F.col("ip")
    products = F.split(F.col("product_list"), ",")

    def bad_product(p: Column) -> Column:
        pieces = F.split(p, ";")
        fourth = F.get(pieces, 3)
        return (F.size(pieces) < 4) | ~((fourth == "") | F.regexp_like(fourth, F.lit(PLAIN_DECIMAL)))

    checks = [
        F.when(~F.coalesce(F.regexp_like(F.col("hit_time_gmt"), F.lit(r"^[0-9]{10}\z")), F.lit(False)), F.lit("hit_time")),
        F.when(F.col("date_time").isNull(), F.lit("date_time")),
        F.when(
            ip.isNull() | ~(F.regexp_like(ip, F.lit(IPV4_PATTERN)) | F.regexp_like(ip, F.lit(IPV6_PATTERN))),
            F.lit("ip"),
        ),
        F.when(
            F.col("event_list").isNotNull()
            & F.exists(F.split(F.col("event_list"), ","), lambda e: ~F.regexp_like(e, F.lit(r"^[0-9]+\z"))),
            F.lit("event_list"),
        ),
        F.when(F.col("product_list").isNotNull() & F.exists(products, bad_product), F.lit("product_list")),
    ]
    return F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))


def validate_hits(hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split hits into (clean rows unchanged, failing rows with ``problems``)."""
    checked = hits.withColumn("problems", hit_problems(hits))
    clean = checked.filter(F.size("problems") == 0).drop("problems")
    quarantined = checked.filter(F.size("problems") > 0)
    return clean, quarantined


#: Line hashes that every executor can hold beside its work, about 50 bytes each.
BROADCAST_HASHES = 4_000_000


def _apart_by_copies(hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines that may have copies, lines that surely have none).

    Equal lines have equal hashes, so only the narrow hashes of all lines are
    shuffled to find those that occur more than once.  A few different lines may
    share a hash: whoever reads the first part compares whole lines.
    """
    line = F.xxhash64(*LOG_COLUMNS).alias("_line")
    counts = hits.select(line).groupBy("_line").agg(F.count(F.lit(1)).alias("n"))
    repeated = stage_table(counts.filter("n > 1").select("_line"), "repeated-lines")
    if repeated.count() <= BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    hashed = hits.select("*", line)
    return tuple(hashed.join(repeated, "_line", how).drop("_line") for how in ("left_semi", "left_anti"))


def duplicate_hits(hits: DataFrame) -> DataFrame:
    """Groups of identical log lines with two or more copies."""
    repeated, _ = _apart_by_copies(hits)
    per_file = repeated.groupBy(*LOG_COLUMNS, "inbound_key").agg(F.count(F.lit(1)).alias("n"))
    groups = per_file.groupBy(*LOG_COLUMNS).agg(
        F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("files")
    )
    return groups.filter(F.col("copies") >= 2)


def distinct_hits(hits: DataFrame, inbound_files: DataFrame) -> DataFrame:
    """Each distinct log line once, with the first file that brought it and its UTC day.

    Files that are not listed come last; ties go to the smallest key.  Lines
    without copies stay where they are; only the others are shuffled.
    """
    repeated, single = _apart_by_copies(hits.select(*LOG_COLUMNS, "inbound_key"))
    files = inbound_files.groupBy("inbound_key").agg(F.min("landed_at").alias("landed_at"))
    arrival = F.struct(F.col("landed_at").isNull(), "landed_at", "inbound_key")
    first = repeated.join(files, "inbound_key", "left").groupBy(*LOG_COLUMNS)
    once = first.agg(F.min(arrival).getField("inbound_key").alias("inbound_key")).unionByName(single)
    return once.withColumn("hit_date", hit_day(F.col("hit_time_gmt")))


def line_digest(hits: DataFrame) -> Column:
    """16 bytes that stand for the twelve fields of a log line, NULL differing from empty text."""

    def field(name: str) -> Column:
        # Micros, since the text of a local time can name two instants.
        value = F.unix_micros(name) if hits.schema[name].dataType == T.TimestampType() else F.col(name)
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.substring(F.unhex(F.sha2(F.concat(*map(field, LOG_COLUMNS)), 256)), 1, 16)


def repeated_file_content(hits: DataFrame) -> DataFrame:
    """Pairs of files whose distinct log lines overlap, with the overlap size.

    Digests stand for the lines, so that no line itself is shuffled.  They are
    reduced to the sorted set of files holding them; each distinct file set is
    counted once and expanded to its file pairs, so the work follows the number
    of overlapping file pairs, not line copies.
    """
    file_rows = hits.select(line_digest(hits).alias("line"), "inbound_key").distinct()
    holders = file_rows.groupBy("line").agg(F.array_sort(F.collect_list("inbound_key")).alias("files"))
    # One row per set of files.  Written once, it gives both the content sizes
    # and the overlaps from a single scan.
    file_sets = stage_table(holders.groupBy("files").agg(F.count(F.lit(1)).alias("shared")), "file-sets")
    sizes = file_sets.select("shared", F.explode("files").alias("inbound_key")).groupBy("inbound_key").agg(
        F.sum("shared").alias("rows")
    )
    set_id = F.sha2(F.to_json("files"), 256).alias("set_id")
    overlaps = file_sets.filter(F.size("files") >= 2)
    members = stage_table(overlaps.select(set_id, "shared", F.explode("files").alias("file")), "file-set-members")
    left, right = (members.select("set_id", "shared", F.col("file").alias(side)) for side in ("file_a", "file_b"))
    pairs = left.join(right.drop("shared"), "set_id").filter(F.col("file_a") < F.col("file_b"))
    shared = pairs.groupBy("file_a", "file_b").agg(F.sum("shared").cast("long").alias("shared_rows"))
    a = sizes.select(F.col("inbound_key").alias("file_a"), F.col("rows").alias("rows_a"))
    b = sizes.select(F.col("inbound_key").alias("file_b"), F.col("rows").alias("rows_b"))
    return shared.join(a, "file_a").join(b, "file_b").select("file_a", "file_b", "shared_rows", "rows_a", "rows_b")


def late_hits(hits: DataFrame, inbound_files: DataFrame) -> DataFrame:
    """Per file: hits, timed hits, hits over a day old on landing, worst delay."""
    per_time = hits.groupBy("inbound_key", hit_epoch_millis(F.col("hit_time_gmt")).alias("hit_ms")).agg(
        F.count(F.lit(1)).alias("n")
    )
    files = inbound_files.select("inbound_key", "landed_at", ntz_epoch_micros(F.col("landed_at")).alias("landed_us"))
    joined = per_time.join(files, "inbound_key", "left")
    delay_us = F.col("landed_us") - F.col("hit_ms") * 1000
    return joined.groupBy("inbound_key").agg(
        F.any_value("landed_at").alias("landed_at"),
        F.sum("n").cast("long").alias("hits"),
        F.coalesce(F.sum(F.when(F.col("hit_ms").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("timed_hits"),
        F.coalesce(F.sum(F.when(delay_us > 86_400_000_000, F.col("n"))), F.lit(0)).cast("long").alias("late_hits"),
        F.max(F.expr("(landed_us - hit_ms * 1000) div 1000000")).cast("long").alias("max_delay_seconds"),
    )


def busy_visitors(spark: SparkSession, enriched: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` addresses with most hits, their traffic share and agents."""
    per_agent = enriched.groupBy("ip", "user_agent").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(F.col("event_type") == SEARCH, 1)).alias("searches"),
    )
    # Written once: both the total and the top read it.
    per_ip = stage_table(
        per_agent.groupBy("ip").agg(
            F.sum("hits").alias("hits"), F.sum("searches").alias("searches"), F.count("user_agent").alias("user_agents")
        ),
        "visitor-hits",
    )
    total = per_ip.agg(F.sum("hits")).first()[0] or 0
    top = per_ip.filter(F.col("ip").isNotNull()).orderBy(F.desc("hits"), F.asc("ip")).limit(k)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(F.desc("hits"), F.asc("ip"))))
    return ranked.select(
        F.col("position").cast("int"),
        "ip",
        "hits",
        (F.col("hits") / F.lit(float(total))).alias("share"),
        F.coalesce("user_agents", F.lit(0)).cast("long").alias("user_agents"),
        "searches",
    )


def hit_time_width_audit(hits: DataFrame) -> DataFrame:
    """Per file: hit times that are NULL, 10 digits, or another width."""
    t = F.col("hit_time_gmt")
    ten = F.coalesce(F.regexp_like(t, F.lit(r"^[0-9]{10}\z")), F.lit(False))
    return hits.groupBy("inbound_key").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(t.isNull(), 1)).alias("null_times"),
        F.count(F.when(ten, 1)).alias("width_10"),
        F.count(F.when(t.isNotNull() & ~ten, 1)).alias("other_width"),
    )


def empty_inbound_files(inbound_files: DataFrame, hits: DataFrame) -> DataFrame:
    """Landed hit files with no hit rows."""
    keys = hits.select("inbound_key").distinct()
    return (
        inbound_files.filter(F.col("inbound_key").startswith(HIT_PREFIX))
        .join(keys, "inbound_key", "left_anti")
        .select("inbound_key", "landed_at", "size_bytes")
    )


def page_domains(hits: DataFrame) -> DataFrame:
    """Host of every distinct page URL and its hit count."""
    return (
        hits.groupBy("page_url")
        .agg(F.count(F.lit(1)).alias("hits"))
        .select("page_url", referrer_domain(F.col("page_url")).alias("page_domain"), "hits")
    )


def page_views_daily(hits: DataFrame) -> DataFrame:
    """Hits and distinct visitors per page name per UTC day."""
    dayed = hits.select(hit_day(F.col("hit_time_gmt")).alias("day"), "pagename", "ip")
    per_ip = dayed.groupBy("day", "pagename", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_ip.groupBy("day", "pagename").agg(
        F.sum("n").cast("long").alias("hits"), F.count("ip").alias("visitors")
    )


def file_revenue_reconciliation(enriched: DataFrame, file_report: DataFrame) -> DataFrame:
    """Per file: order revenue present versus revenue its report credits."""
    typed = enriched.select(
        "inbound_key",
        (F.col("event_type") == SEARCH).alias("is_search"),
        (F.col("event_type") == ORDER).alias("is_order"),
        to_int(F.col("total_revenue")).alias("revenue"),
    )
    present = typed.groupBy("inbound_key").agg(
        F.count(F.when(F.col("is_search"), 1)).alias("searches"),
        F.count(F.when(F.col("is_order"), 1)).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("is_order"), F.coalesce(F.col("revenue"), F.lit(0)).cast("long"))), F.lit(0))
        .cast("long")
        .alias("order_revenue"),
    )
    credited = file_report.groupBy("inbound_key").agg(F.sum("revenue").cast("long").alias("credited_revenue"))
    joined = present.join(credited, "inbound_key", "left").withColumn(
        "credited_revenue", F.coalesce("credited_revenue", F.lit(0)).cast("long")
    )
    return joined.select(
        "inbound_key",
        "searches",
        "orders",
        "order_revenue",
        "credited_revenue",
        (F.col("order_revenue") - F.col("credited_revenue")).alias("uncredited_revenue"),
    )


def session_steps(
    enriched: DataFrame, measures: Sequence[Column], gap_seconds: int = 1800, bucket_seconds: int = 86400
) -> DataFrame:
    """(ip, t, ``measures``, session): a visitor's distinct hit times and their session.

    ``measures`` aggregate the hits of one time; ``session`` is the time of
    the first hit after ``gap_seconds`` of inactivity.

    Hits are pre-aggregated per (visitor, millisecond); neighbouring times
    are found inside (visitor, day) buckets and stitched across bucket
    edges through small per-bucket summaries, so a busy address is spread
    over many tasks.
    """
    ms = hit_epoch_millis(F.col("hit_time_gmt"))
    steps = (
        enriched.filter(F.col("ip").isNotNull())
        .withColumn("t", ms)
        .filter(F.col("t").isNotNull())
        .groupBy("ip", "t")
        .agg(*measures)
        .withColumn("bucket", F.floor(F.col("t") / (bucket_seconds * 1000)))
    )
    # The steps feed the bucket windows and two bucket summaries; write them once.
    steps = stage_table(steps, "visit-steps")
    in_bucket = Window.partitionBy("ip", "bucket").orderBy("t")
    across = Window.partitionBy("ip").orderBy("bucket")
    local = steps.withColumn("prev_t", F.lag("t").over(in_bucket))
    bucket_last = (
        steps.groupBy("ip", "bucket")
        .agg(F.max("t").alias("last_t"))
        .select(
            F.col("ip").alias("ip_b"),
            F.col("bucket").alias("bucket_b"),
            F.lag("last_t").over(across).alias("prev_bucket_last"),
        )
    )
    gap_ms = gap_seconds * 1000
    starts = (
        local.join(bucket_last, (local["ip"] == bucket_last["ip_b"]) & (local["bucket"] == bucket_last["bucket_b"]))
        .withColumn("prev", F.coalesce("prev_t", "prev_bucket_last"))
        .withColumn("start", F.when(F.col("prev").isNull() | ((F.col("t") - F.col("prev")) >= gap_ms), F.col("t")))
        .withColumn("open_start", F.max("start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
        .drop("ip_b", "bucket_b")
    )
    bucket_start = (
        starts.groupBy("ip", "bucket")
        .agg(F.max("start").alias("last_start"))
        .select(
            F.col("ip").alias("ip_b"),
            F.col("bucket").alias("bucket_b"),
            F.max("last_start").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("carried_start"),
        )
    )
    return starts.join(
        bucket_start, (starts["ip"] == bucket_start["ip_b"]) & (starts["bucket"] == bucket_start["bucket_b"])
    ).withColumn("session", F.coalesce("open_start", "carried_start"))


def visitor_sessions(enriched: DataFrame) -> DataFrame:
    """Sessions per visitor split by half an hour of inactivity."""
    measures = [
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(F.col("event_type") == SEARCH, 1)).alias("searches"),
        F.count(F.when(F.col("event_type") == ORDER, 1)).alias("orders"),
    ]
    return session_steps(enriched, measures).groupBy("ip", "session").agg(
        F.timestamp_millis(F.col("session")).alias("session_start"),
        F.timestamp_millis(F.max("t")).alias("session_end"),
        F.sum("hits").cast("long").alias("hits"),
        F.sum("searches").cast("long").alias("searches"),
        F.sum("orders").cast("long").alias("orders"),
    ).select("ip", "session_start", "session_end", "hits", "searches", "orders")


#: Event codes of the steps towards an order.
CHECKOUT_CODES = {"viewed": 2, "carted": 12, "checked_out": 11, "ordered": 1}


def checkout_funnel(enriched: DataFrame) -> DataFrame:
    """Sessions per entry domain, and how many of them reached each step to an order."""
    carries = {
        step: F.coalesce(F.regexp_like("event_list", F.lit(rf"(^|,)0*{code}(,|\z)")), F.lit(False))
        for step, code in CHECKOUT_CODES.items()
    }
    steps = session_steps(enriched, [F.min("domain").alias("domain"), *(F.bool_or(c).alias(s) for s, c in carries.items())])
    sessions = steps.groupBy("ip", "session").agg(
        F.min_by("domain", "t").alias("entry_domain"), *(F.bool_or(s).alias(s) for s in carries)
    )
    return sessions.groupBy("entry_domain").agg(
        F.count(F.lit(1)).alias("sessions"),
        *(F.count_if(s).alias(s) for s in carries),
        F.count_if(F.col("carted") & ~F.col("ordered")).alias("abandoned_carts"),
    )
