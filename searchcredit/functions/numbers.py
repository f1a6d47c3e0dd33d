"""Reading numbers out of log text the way the revenue report does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional surrounding blanks or control characters, an optional sign,
# digits with an optional fraction, at least one digit overall.
INTEGER_TEXT = r"^[\s\x00-\x1f\x7f]*([+-]?)([0-9]*)(?:\.([0-9]*))?[\s\x00-\x1f\x7f]*\z"

# The sign and whole digits at the start of numeric text.
LEADING_INTEGER = r"^[\s\x00-\x1f\x7f]*([+-]?[0-9]*)"

# A plain decimal number: optional '-', digits, optional '.' and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(?:\.[0-9]+)?\z"

# A money amount with at most two decimals.
MONEY_TEXT = r"^-?[0-9]+(?:\.[0-9]{1,2})?\z"

DIGITS = r"^[0-9]+\z"


def to_int(text: Column) -> Column:
    """Integer part of numeric text, cut toward zero; NULL when unreadable.

    '250.99' gives 250, '-19.99' gives -19, '.5' gives 0 and '5.' gives 5.
    Text such as '', '1e3' or '2,499' and values beyond 32 bits give NULL.
    """
    matches = F.regexp_like(text, F.lit(INTEGER_TEXT)) & F.regexp_like(text, F.lit("[0-9]"))
    lead = F.regexp_extract(text, LEADING_INTEGER, 1)
    digits = F.when(F.regexp_like(lead, F.lit("[0-9]$")), lead).otherwise(F.concat(lead, F.lit("0")))
    return F.when(matches, digits.try_cast("int"))


def is_plain_decimal(text: Column) -> Column:
    return F.regexp_like(text, F.lit(PLAIN_DECIMAL))


def is_digits(text: Column) -> Column:
    return F.regexp_like(text, F.lit(DIGITS))
