"""Mixing overlapping sources to target weights as a min-cost flow.

A document may belong to several sources.  Documents with the same
memberships form a pattern; a pattern supplies its words once at cost 1, a
second time at cost 2 and so on, so repetition is spread thinly before any
text is used more often.  Sources demand their quota.  The cheapest flow says
how many words each pattern gives, and documents are then chosen in a seeded
order.  Only one row per pattern reaches the driver, never documents.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.operators.staging import Workspace, broadcast_if_small

MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
SHORT_SHARE = 3
_BITS = 8
_LEVELS = 7


def word_count(text: Column) -> Column:
    """Words split by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: dict, weights: dict, total: int, max_repeats: int = MAX_REPEATS) -> dict:
    """Targets by weight that share ``total`` words.

    A target stops at ``max_repeats`` times its source's size; what is left
    over is shared anew among the others until none is above its limit.
    """
    left, open_, out = float(total), set(sizes), {}
    while open_:
        share = left / sum(weights[s] for s in open_)
        above = {s for s in open_ if share * weights[s] > max_repeats * sizes[s]}
        if not above:
            return out | {s: share * weights[s] for s in open_}
        out |= {s: float(max_repeats * sizes[s]) for s in above}
        left -= sum(out[s] for s in above)
        open_ -= above
    return out


def cheapest_flow(patterns: dict[tuple, int], quotas: dict, max_repeats: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words each pattern gives so that the quotas are met at least cost.

    Successive cheapest augmenting paths from the patterns to the sources.
    """
    start, end = "start", "end"
    graph: dict = {start: [], end: []}
    arcs: list[list] = []  # to, capacity, cost; the arc at index ^ 1 is its reverse

    def arc(a, b, capacity: int, cost: int) -> None:
        for x, y, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            graph.setdefault(x, []).append(len(arcs))
            arcs.append([y, c, w])

    room = sum(quotas.values())
    for members, size in patterns.items():
        for repeat in range(max_repeats):
            arc(start, ("pattern", members), size, repeat + 1)
        for source in members:
            arc(("pattern", members), ("source", source), room, 0)
    for source, quota in quotas.items():
        arc(("source", source), end, quota, 0)
    while True:
        cost, by, queue, queued = {start: 0}, {}, deque([start]), {start}
        while queue:
            queued.discard(node := queue.popleft())
            for i in graph[node]:
                to, capacity, price = arcs[i]
                if capacity and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], by[to] = cost[node] + price, i
                    if to not in queued:
                        queue.append(to)
                        queued.add(to)
        if end not in by:
            break
        path, node = [], end
        while node != start:
            path.append(by[node])
            node = arcs[by[node] ^ 1][0]
        moved = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= moved
            arcs[i ^ 1][1] += moved
    given = dict.fromkeys(patterns, 0)
    for i in graph[start]:
        given[arcs[i][0][1]] += arcs[i ^ 1][1]
    return given


def _cut_points(narrow: DataFrame, needs: dict[str, int]) -> tuple[dict[str, int], dict[str, int]]:
    """Per pattern the order value below which documents fit into the need.

    Descends by digits of the order value: each level sums one digit of the
    documents that share the digits chosen so far.  Also returns the words
    still missing, fewer than the next document has.
    """
    cuts = {k: 0 for k in needs}
    open_, missing = dict(needs), dict(needs)
    for level in range(_LEVELS):
        if not open_:
            break
        shift = _BITS * (_LEVELS - 1 - level)
        at = narrow.sparkSession.createDataFrame([(k, cuts[k] >> (shift + _BITS)) for k in open_], "pattern string, prefix long")
        sums = (
            narrow.withColumn("prefix", F.shiftright("place", shift + _BITS))
            .join(broadcast_if_small(at, len(open_)), ["pattern", "prefix"])
            .groupBy("pattern", F.shiftright("place", shift).bitwiseAND((1 << _BITS) - 1).alias("digit"))
            .agg(F.sum("size").alias("size"))
        )
        by_pattern: dict[str, list] = {}
        for row in sums.collect():
            by_pattern.setdefault(row.pattern, []).append((row.digit, row["size"]))
        for pattern, digits in by_pattern.items():
            for digit, size in sorted(digits):
                if size > open_[pattern]:
                    cuts[pattern] += digit << shift
                    break
                open_[pattern] -= size
                missing[pattern] = open_[pattern]
            else:
                cuts[pattern] += 1 << (shift + _BITS)
                del open_[pattern]
    return cuts, missing


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: dict | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
    id_col: str = "doc_id",
) -> tuple[DataFrame, dict, dict]:
    """Rows of ``docs`` with ``times``, the number of uses of each document.

    ``sources`` is an array column of the sources a document belongs to.
    Without ``weights`` sources weigh 1, 2, 3, repeating, in code point
    order with null last.  Also returns the size and the target of each
    source.  Whole documents are taken, in seeded order up to the first that
    no longer fits, then short ones for most of what is missing.  Documents without words are never taken; rows
    that repeat an id are taken alike.  An empty table stays empty.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "source-mix")
    members = F.array_sort(F.array_distinct(sources))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[id_col]), 64 - _BITS * _LEVELS)
    marked = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.to_json(members).alias("pattern"), members.alias("members"), size.alias("size"), place.alias("place"))
    narrow = space.stage(marked.select("pattern", "members", "size", "place"), "sizes")
    found = narrow.groupBy("pattern").agg(F.any_value("members").alias("members"), F.sum("size").alias("size")).collect()
    patterns = {tuple(r.members): r["size"] for r in found}
    sizes: dict = {}
    for key, words in patterns.items():
        for source in key:
            sizes[source] = sizes.get(source, 0) + words
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weights or {s: i % 3 + 1 for i, s in enumerate(ordered)}
    total = sum(patterns.values())
    targets = capped_targets(sizes, weights, total, max_repeats)
    given = cheapest_flow(patterns, {s: round(t) for s, t in targets.items()}, max_repeats)
    full, needs = {}, {}
    for r in found:
        words = r["size"]
        full[r.pattern], needs[r.pattern] = divmod(given[tuple(r.members)], words) if words else (0, 0)
    cuts, missing = _cut_points(narrow, {k: v for k, v in needs.items() if v})
    short = {k: v // SHORT_SHARE for k, v in missing.items() if v >= SHORT_SHARE}

    def table(ends: dict[str, int]) -> DataFrame:
        rows = [(k, n, cuts.get(k, 0), short.get(k, 0), ends.get(k, 0)) for k, n in full.items()]
        return spark.createDataFrame(rows, "pattern string, full int, cut long, short long, short_cut long")

    is_short = (F.col("place") >= F.col("cut")) & (F.col("size") <= F.col("short"))
    rest = narrow.join(broadcast_if_small(table({}), len(full)), "pattern").filter(is_short).select("pattern", "size", "place")
    short_cuts, _ = _cut_points(rest, {k: missing[k] for k in short})
    extra = (F.col("place") < F.col("cut")) | (is_short & (F.col("place") < F.col("short_cut")))
    times = F.when(F.col("size") > 0, F.col("full") + extra.cast("int")).otherwise(0)
    out = marked.join(broadcast_if_small(table(short_cuts), len(full)), "pattern").withColumn("times", times)
    return out.select("row", "times", "size", "members"), sizes, targets


def source_mix_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed, sizes, targets = mix_sources(docs, F.array("source"), F.col("words"))
    facts = spark.createDataFrame(
        [(s is None, s or "", sizes[s], targets[s]) for s in sizes], "no_source boolean, name string, source_size long, target double"
    )
    source = F.col("row.source")
    return (
        mixed.withColumns({"no_source": source.isNull(), "name": F.coalesce(source, F.lit(""))})
        .join(broadcast_if_small(facts, len(sizes)), ["no_source", "name"])
        .select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).cast("long").alias("taken"))
    )
