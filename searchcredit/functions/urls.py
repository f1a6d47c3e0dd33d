"""Column expressions that read search engines and keywords out of URLs.

Every function takes and returns a Spark ``Column`` built only from native
expressions, so the work stays inside whole-stage codegen and never crosses
into Python workers.  None of them raises on malformed input, whatever the
session's ANSI setting: a URL that cannot be read gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The host run that follows the first lower-case http:// or https:// anywhere
# in the text (a run of letters, digits, '_', '.' and '-').
HOST_PATTERN = r"https?://([A-Za-z0-9_.-]+)"

# Query text: after the first '?', up to the first '#'; nothing when a '#'
# comes before every '?'.
QUERY_PATTERN = r"^[^?#]*\?([^#]*)"

# A '%' that does not start a two-hex-digit escape; it is kept as it is.
STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"

# Unicode whitespace as the keyword normaliser sees it, including the
# information separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# Search keyword parameters, in order of preference.
KEYWORD_PARAMS = ("p", "q")


def referrer_domain(url: Column) -> Column:
    """Lower-cased host of ``url`` with every ``www.`` removed, or NULL."""
    host = F.regexp_extract(url, HOST_PATTERN, 1)
    return F.replace(F.lower(F.nullif(host, F.lit(""))), F.lit("www."), F.lit(""))


def query_string(url: Column) -> Column:
    """The query part of ``url``: text after the first '?' up to '#'."""
    return F.regexp_extract(url, QUERY_PATTERN, 1)


def query_param(query: Column, name: str) -> Column:
    """First non-empty raw value of parameter ``name`` in ``query``.

    Parameters are split on '&' only and names are compared literally.
    """
    pattern = r"(?:^|&)" + name + r"=([^&]+)"
    return F.nullif(F.regexp_extract(query, pattern, 1), F.lit(""))


def form_decode(text: Column) -> Column:
    """Decode form-encoded text once: '+' is a space, %XX escapes are UTF-8.

    Invalid byte sequences become U+FFFD and a stray '%' is kept.
    """
    return F.try_url_decode(F.regexp_replace(text, STRAY_PERCENT, "%25"))


def normalize_keyword(text: Column) -> Column:
    """Collapse whitespace runs to one space, trim, lower-case."""
    return F.lower(F.trim(F.regexp_replace(text, WHITESPACE_RUN, " ")))


def search_keyword(url: Column) -> Column:
    """Normalised keyword of ``url`` from its ``p`` parameter, else ``q``.

    URLs without any ``p=`` or ``q=`` text cannot hold either parameter and
    skip the parsing.
    """
    query = query_string(url)
    raw = F.coalesce(*[query_param(query, name) for name in KEYWORD_PARAMS])
    maybe = None
    for name in KEYWORD_PARAMS:
        has = url.contains(name + "=")
        maybe = has if maybe is None else maybe | has
    return F.when(maybe, normalize_keyword(form_decode(raw)))


def url_node(url: Column) -> Column:
    """A URL without its query and fragment, lower-cased: a page identity."""
    return F.lower(F.regexp_extract(url, r"^([^?#]*)", 1))
