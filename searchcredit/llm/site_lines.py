"""Removal of boilerplate lines that many sites share.

A HyperLogLog sketch per line estimates on how many distinct sites it stands;
sketches merge while rows are aggregated, so a line that stands everywhere is no
hot spot.  Lines near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.operators.staging import Workspace

MIN_SITES = 10
_SKETCH_BITS = 8
_BAND = 0.2
_WHITE_SPACE = " \t\r\f\v"


def _bare(line: Column) -> Column:
    """A line without the white space around it."""
    return F.trim(line, F.lit(_WHITE_SPACE))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines (line, site) that stand on ``min_sites`` sites or more."""
    estimates = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_SKETCH_BITS))).alias("sites"))
    likely = Workspace(lines.sparkSession, "site-lines").stage(estimates.filter(F.col("sites") >= (1 - _BAND) * min_sites), "likely")
    near = likely.filter(F.col("sites") <= (1 + _BAND) * min_sites).select("line")
    exact = lines.join(near, "line").select("line", "site").distinct().groupBy("line").agg(F.count("site").alias("sites"))
    sure = likely.filter(F.col("sites") > (1 + _BAND) * min_sites).select("line")
    return sure.union(exact.filter(F.col("sites") >= min_sites).select("line"))


def remove_shared_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without lines that stand on ``min_sites`` distinct sites or more.

    Adds ``n_lines`` and ``n_removed``, replacing columns of these names.
    Lines are compared without white space around them; empty lines stay, and a
    null site is no site.  A null text stays null and has no lines.
    """
    parts = F.split(F.col(text_col), "\\n")
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns if c not in ("n_lines", "n_removed")]).alias("row"), F.xxhash64(text_col).alias("key"), F.length(text_col).alias("chars"))
    lines = docs.select(F.col(site_col).cast("string").alias("site"), F.xxhash64(text_col).alias("key"), F.length(text_col).alias("chars"), F.explode(parts).alias("line"))
    lines = lines.withColumn("line", _bare(F.col("line"))).filter("line != ''").withColumn("line", F.xxhash64("line"))
    shared = Workspace(docs.sparkSession, "site-lines").stage(shared_lines(lines.select("line", "site"), min_sites), "shared")
    # Copies of a text lose the same lines, so they are listed once.
    found = lines.select("key", "chars", "line").join(shared, "line").groupBy("key", "chars").agg(F.collect_set("line").alias("found"))
    text = F.col(f"row.{text_col}")
    dropped = F.coalesce("found", F.array().cast("array<long>"))
    stays = F.filter(F.split(text, "\\n"), lambda x: ~F.array_contains(dropped, F.xxhash64(_bare(x))))
    out = keyed.join(found, ["key", "chars"], "left").select(
        F.col("row").withField(text_col, F.when(text.isNotNull(), F.array_join(stays, "\n"))).alias("row"),
        F.coalesce(F.size(F.split(text, "\\n")), F.lit(0)).alias("all"), F.coalesce(F.size(stays), F.lit(0)).alias("left"),
    )
    lines_in = F.greatest(F.col("all"), F.lit(0)).cast("long")
    return out.select("row.*", lines_in.alias("n_lines"), (lines_in - F.greatest(F.col("left"), F.lit(0))).alias("n_removed"))


def shared_lines_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its cross-site boilerplate lines."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return remove_shared_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
