"""Exact deduplication by distributed radix partitioning.

Documents are split by successive digits from the front.  The first digit is
the length with the first bytes, each later one the next stretch of bytes,
many times longer than the last.  A document that is alone in its group is
done; a group whose texts have ended holds equal texts.  Equality is decided
by the bytes themselves, not by a digest.

Each round counts the groups with an aggregation, which combines copies
before the shuffle, and joins the counts back, which Spark can split where
one group holds a large share of all rows.  No group is ever gathered.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.operators.staging import Workspace

FIRST_DIGIT = 256
DIGIT_GROWTH = 64


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def mark_exact_copies(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", keep_text: bool = True
) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of equal texts the row with the largest id stays (null ids rank
    lowest); if that id is repeated, exactly one of its rows stays.  Input
    columns named like a result column are replaced by it.  An empty table
    gives an empty result.  ``keep_text=False`` leaves the text column out.
    """
    space = Workspace(docs.sparkSession, "exact-copies")
    dropped = {"keep_id", "group_size", "kept"} | (set() if keep_text else {text_col})
    carried = [docs[c] for c in docs.columns if c not in dropped]
    body = ascii_lower(docs[text_col]).cast("binary")
    rows = docs.select(
        F.struct(*carried).alias("row"), docs[id_col].alias("id"), F.octet_length(body).alias("size"), body.alias("body")
    )
    head = F.substring("body", 1, FIRST_DIGIT)
    groups = space.stage(
        rows.groupBy("size", head.alias("digit"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("size", "digit", F.monotonically_increasing_id().alias("label")),
        "groups-0",
    )
    placed = rows.withColumn("digit", head).join(groups, ["size", "digit"], "left")
    current = space.stage(
        placed.select(
            "row", "id", "size", "label", F.monotonically_increasing_id().alias("uid"),
            F.when(F.col("label").isNotNull(), F.col("body")).alias("body"),
        ),
        "rows-0",
    )
    alone = current.filter("label is null")
    done = [alone.select("row", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))]
    current = current.filter("label is not null")
    seen, width, step = FIRST_DIGIT, FIRST_DIGIT * DIGIT_GROWTH, 0
    while not current.isEmpty():
        step += 1
        # A text that ends early enough has an empty digit here: its group is
        # told by length and the bytes before.
        digit = F.substring(F.col("body"), seen + 1, width)
        groups = space.stage(
            current.groupBy("label", digit.alias("digit"))
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("id", "uid")).alias("top"))
            .select("label", "digit", "n", "top", F.monotonically_increasing_id().alias("next")),
            f"groups-{step}",
        )
        placed = current.withColumn("digit", digit).join(groups, ["label", "digit"])
        ended = (F.col("n") == 1) | (F.col("size") <= seen + width)
        placed = space.stage(
            placed.select(
                "row", "id", "size", "uid", "n", "top", ended.alias("ended"), F.col("next").alias("label"),
                F.when(~ended, F.col("body")).alias("body"),
            ),
            f"rows-{step}",
        )
        done.append(
            placed.filter("ended").select(
                "row", F.col("top.id").alias("keep_id"), F.col("n").alias("group_size"), (F.col("uid") == F.col("top.uid")).alias("kept")
            )
        )
        current = placed.filter("not ended").select("row", "id", "size", "label", "uid", "body")
        seen, width = seen + width, width * DIGIT_GROWTH
    return reduce(DataFrame.union, done).select("row.*", "keep_id", "group_size", "kept")


def exact_copies_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The surviving copy and the group size of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    marked = docs.select("doc_id", "text", F.sha2(ascii_lower(F.col("text")), 256).alias("text_sha256"))
    return mark_exact_copies(marked, keep_text=False).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
