"""Scanning hit logs: tab-delimited landed files and stored tables."""

from __future__ import annotations

import re
import urllib.parse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The twelve columns of a hit log line, in file order.
LOG_COLUMNS = (
    "hit_time_gmt",
    "date_time",
    "user_agent",
    "ip",
    "event_list",
    "geo_city",
    "geo_region",
    "geo_country",
    "pagename",
    "page_url",
    "product_list",
    "referrer",
)

# Fixed schema of a landed hit file; columns bind by position.
HIT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.TimestampType() if name == "date_time" else T.StringType(), True)
        for name in LOG_COLUMNS
    ]
)

# Timestamp layout of the date_time field.
DATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Options for reading the tab-delimited log: header skipped, fields bound
# by position, malformed fields read as NULL and every line kept.  A line is a
# row: no field holds a line break, so a stray quote cannot swallow the lines
# after it, and Spark can split a large log over many tasks.
TSV_READ_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "timestampFormat": DATE_TIME_FORMAT,
    "encoding": "UTF-8",
}


def read_hits(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read tab-delimited hit logs at ``path`` into the 12-column schema."""
    return spark.read.options(**TSV_READ_OPTIONS).schema(HIT_SCHEMA).csv(path)


def _uri_path(uri: Column) -> Column:
    """The path part of a URI column, without scheme and authority."""
    return F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def relative_key(file_path: Column, root_uri: str) -> Column:
    """Object key of a scanned file: its decoded path below ``root_uri``.

    Scanned paths are percent-encoded URIs; '+' is literal in a path, so it
    is protected before decoding.
    """
    decoded = F.try_url_decode(F.replace(_uri_path(file_path), F.lit("+"), F.lit("%2B")))
    prefix = urllib.parse.unquote(urllib.parse.urlparse(root_uri).path).rstrip("/") + "/"
    return F.when(decoded.startswith(prefix), F.substring(decoded, len(prefix) + 1, 1 << 30))


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` as the file scan reports it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hadoop_path).toUri().toString())


def with_inbound_key(df: DataFrame, root_uri: str) -> DataFrame:
    """Tag every scanned row with the object key of the file it came from."""
    return df.withColumn("inbound_key", relative_key(F.col("_metadata.file_path"), root_uri))


def without_patterns(path: str) -> str:
    """A path whose brackets, stars and question marks stand for themselves."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_landed_hits(spark: SparkSession, root: str) -> DataFrame:
    """Read every hit file below ``root``, tagging rows with their object key.

    Keys may hold '=' and spaces, so directory names are not read as
    partitions; the key is the file's decoded path below ``root``.
    """
    df = (
        spark.read.options(**TSV_READ_OPTIONS)
        .option("recursiveFileLookup", "true")
        .schema(HIT_SCHEMA)
        .csv(root)
    )
    return with_inbound_key(df, qualified_uri(spark, root)).select(*LOG_COLUMNS, "inbound_key")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table ``name`` of a tables folder (one Parquet dataset each)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
