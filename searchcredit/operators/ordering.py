"""Global positions and per-group top-k without single-task windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.operators.staging import Workspace

# Bits of monotonically_increasing_id() that count rows within a partition.
_ROW_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """Add ``position`` 1..n in the total order ``order`` (which must be a key).

    Tables of more than two billion rows need a ``kind`` of ``long``.

    The rows are range-partitioned and sorted by ``order``; each row's
    position is its index inside its sorted partition plus the row count of
    all earlier partitions.  Only the per-partition counts (one row per
    partition) are combined in a window, so no task sees all rows.
    """
    # A second sort could cut the partitions elsewhere, so the sorted rows are
    # written once and both the count and the numbering read what was written.
    sorted_rows = Workspace(df.sparkSession, "positions").stage(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row_id"),
        ),
        "sorted",
    )
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_part_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_part_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition: the broadcast side is bounded by the partition count.
    positioned = sorted_rows.join(F.broadcast(offsets), "_part")
    within = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return positioned.select(
        (F.col("_offset") + within + 1).cast(kind).alias(name),
        *[c for c in df.columns],
    )


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_by: str,
    name: str = "position",
    spread: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a key within the group).

    A group may be very large (one search engine holds most keywords), so
    candidates are first cut to ``k`` per (group, hash of ``spread_by``
    modulo ``spread``) and only those ``spread * k`` rows per group meet in
    the final window.  The result is exact.
    """
    group = list(group)
    salt = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(spread))
    first = Window.partitionBy(*group, salt).orderBy(*order)
    candidates = df.withColumn("_salt_rank", F.row_number().over(first)).filter(F.col("_salt_rank") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.withColumn(name, F.row_number().over(final))
        .filter(F.col(name) <= k)
        .drop("_salt_rank")
    )
