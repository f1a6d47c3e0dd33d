"""Hit times: epoch text in seconds (10 digits) or milliseconds (13 digits).

All derived days and hours are computed arithmetically from the epoch, so
they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_TEXT = r"^[0-9]{10}\z"
MILLIS_TEXT = r"^[0-9]{13}\z"


def hit_epoch_millis(hit_time: Column) -> Column:
    """Epoch milliseconds of hit-time text, NULL for any other width."""
    return (
        F.when(F.regexp_like(hit_time, F.lit(SECONDS_TEXT)), hit_time.try_cast("long") * 1000)
        .when(F.regexp_like(hit_time, F.lit(MILLIS_TEXT)), hit_time.try_cast("long"))
    )


def hit_epoch_seconds(hit_time: Column) -> Column:
    """Whole epoch seconds of hit-time text (milliseconds truncated)."""
    return F.floor(hit_epoch_millis(hit_time) / 1000).cast("long")


def hit_timestamp(hit_time: Column) -> Column:
    """Hit time as a timestamp (an instant), NULL when not an epoch."""
    return F.timestamp_millis(hit_epoch_millis(hit_time))


def hit_day(hit_time: Column) -> Column:
    """UTC calendar day of the hit time."""
    return epoch_day(hit_epoch_seconds(hit_time))


def epoch_day(seconds: Column) -> Column:
    """UTC date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def hour_start(seconds: Column) -> Column:
    """Start of the UTC hour holding epoch ``seconds``, as a timestamp."""
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)


def is_ten_digits(hit_time: Column) -> Column:
    return F.regexp_like(hit_time, F.lit(SECONDS_TEXT))
