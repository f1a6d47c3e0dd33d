"""Sanitising personal data by what terms disclose.

Patterns find e-mail addresses, network addresses, card and phone numbers, and
secrets such as access tokens.  Other words of the same texts can give these
away.  A name that stands again and again with one address, and hardly anywhere
else, discloses that address.  A word that stands with many different values of
one kind, and hardly anywhere else, discloses that such a value is there.
Co-occurrence over all documents estimates how many bits a term reveals, and
terms above the threshold are treated like the value itself wherever they stand.

Everything runs as Spark SQL expressions.  Texts are searched anew in each pass
rather than stored a second time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.operators.staging import Workspace, broadcast_if_small

KINDS = ("email", "ip", "card", "phone")
MIN_BITS = 8.0
MIN_TEXTS = 3
MIN_SHARE = 0.5
#: Bits about a kind of value, and the number of different values they must rest on.
MIN_KIND_BITS = 4.0
MIN_VALUES = 8
_MARK = "\x01"

# Separators that stand between two characters of their kind are marked first.
# Each pattern is then a chain of plain character classes, which Java matches
# without recursion however long the text is.
_EMAIL_LOCAL = rf"[A-Za-z0-9._%+{_MARK}-]"
_EMAIL = rf"(?:\G|(?<!{_EMAIL_LOCAL})){_EMAIL_LOCAL}+@[A-Za-z0-9-]+{_MARK}[A-Za-z0-9{_MARK}-]+"
_IP = r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"
_CARD = rf"[0-9][0-9{_MARK}]+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A long run of letters and digits mixed, as no word or number is.
_SECRET = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{32,}"
# Marks before the first and after the last letter of a word do not belong to it.
_WORD = r"[\p{L}][\p{L}'-]*(?<=\p{L})"
_LEADING = r"(?:\G|(?<![\p{L}'-]))['-]"


def _marked(text: Column, before: str, separator: str, after: str) -> Column:
    return F.regexp_replace(F.translate(text, _MARK, "\x02"), f"(?<={before}){separator}(?={after})", _MARK)


def _located(text: Column, pattern: str | Column) -> Column:
    """(start, end, found) of all matches, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, F.lit(pattern), -1), F.length)
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["found"])
        item = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["items"], F.array(item)).alias("items"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, f: F.struct(g.alias("gap"), f.alias("found")))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("items")), add, lambda s: s["items"])


def _passes_luhn(digits: Column) -> Column:
    n = F.length(digits)

    def value(i: Column) -> Column:
        digit = F.substring(digits, n - i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 1, digit * 2).otherwise(digit)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(F.sequence(F.lit(0), n - 1), value), F.lit(0), lambda a, b: a + b)
    return n.between(16, 19) & (total % 10 == 0)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match["found"], "[^0-9]", "")


def _is_address(match: Column) -> Column:
    def small(part: Column) -> Column:
        significant = F.regexp_replace(part, "^0+", "")
        return (F.length(significant) <= 3) & (F.coalesce(significant.try_cast("int"), F.lit(0)) <= 255)

    return F.forall(F.split(match["found"], r"\."), small)


def base_spans(text: Column) -> Column:
    """Spans (kind, start, end) of personal data by pattern, by kind and place.

    Matches are the leftmost ones of each kind that do not overlap.  Network
    addresses need parts up to 255, cards 16 to 19 digits that pass the Luhn
    test, phones 8 to 15 digits.
    """
    spaced = _marked(text, "[0-9]", r"[\x20-]", "[0-9]")
    dotted = _marked(text, "[A-Za-z0-9-]", r"\.", "[A-Za-z0-9-]")
    has_digit = text.rlike("[0-9]")
    found = {
        "email": F.when(F.contains(text, F.lit("@")), _located(dotted, _EMAIL)),
        "ip": F.when(has_digit, F.filter(_located(text, _IP), _is_address)),
        "card": F.when(has_digit, F.filter(_located(spaced, _CARD), lambda x: _passes_luhn(_digits(x)))),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(_located(text, _PHONE), lambda x: F.length(_digits(x)).between(8, 15))),
    }
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return F.concat(*(F.coalesce(F.transform(spans, _named(kind)), none) for kind, spans in found.items()))


def secret_spans(text: Column) -> Column:
    """Spans (kind, start, end) of access tokens and keys."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return F.when(text.rlike("[A-Za-z0-9_-]{32}"), F.transform(_located(text, _SECRET), _named("secret"))).otherwise(none)


def _named(kind: str) -> Callable[[Column], Column]:
    return lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda x: x["kind"] == kind


def _without(text: Column, spans: Column) -> Column:
    """The text with blanks in place of all spans and of marks before words."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def blank(state: Column, s: Column) -> Column:
        start = F.greatest(state["at"], s["start"])
        gap = F.substring(text, state["at"] + 1, start - state["at"])
        grown = F.concat(state["out"], gap, F.repeat(F.lit(" "), s["end"] - start))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), grown.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    blanked = F.aggregate(ordered, start, blank, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.regexp_replace(F.when(F.size(spans) > 0, blanked).otherwise(text), _LEADING, " ")


def _searched(rows: DataFrame) -> DataFrame:
    """``rows`` with spans, values and ``rest`` in place of the text; ``rest`` has blanks in place of the values."""
    kept = [c for c in rows.columns if c != "text"]
    rows = rows.withColumn("spans", F.concat(base_spans(F.col("text")), secret_spans(F.col("text"))))
    value = lambda s: F.struct(s["kind"].alias("kind"), F.lower(F.substring("text", s["start"] + 1, s["end"] - s["start"])).alias("value"))
    values = F.array_distinct(F.transform("spans", value)).alias("values")
    return rows.select(*kept, "spans", values, _without(F.col("text"), F.col("spans")).alias("rest"))


def _words() -> Column:
    return F.array_distinct(F.regexp_extract_all("rest", F.lit(_WORD), F.lit(0)))


def _candidates(searched: DataFrame) -> DataFrame:
    """Terms of which half of all texts or more hold a protected value."""
    terms = searched.select((F.size("values") > 0).alias("beside"), F.explode(F.array_distinct(F.transform(_words(), F.lower))).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.count_if("beside").alias("beside"))
    return counts.filter((F.col("beside") >= MIN_TEXTS) & (F.col("beside") >= MIN_SHARE * F.col("n"))).select("term")


def _disclosing(uses: DataFrame, held: DataFrame, texts: int) -> DataFrame:
    """Terms that give away a value, or that a value of some kind is there.

    ``uses`` has the texts (key) of each term and ``held`` the values of each
    text.  A term discloses a value if they stand together in ``MIN_TEXTS``
    different texts, and a kind if it stands with ``MIN_VALUES`` different
    values.  Both need ``MIN_SHARE`` of all texts with the term, and enough bits
    by which seeing the term makes the value more likely.
    """
    with_term = uses.select("key", "term").distinct()
    terms = with_term.groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    met = with_term.join(held, "key")
    found = []
    for what, bits, values in ((["kind", "value"], MIN_BITS, 1), (["kind"], MIN_KIND_BITS, MIN_VALUES)):
        with_value = held.groupBy(*what).agg(F.count_distinct("key").alias("with_value"))
        both = met.groupBy("term", *what).agg(F.count_distinct("key").alias("both"), F.count_distinct("value").alias("values"))
        both = both.filter((F.col("both") >= MIN_TEXTS) & (F.col("values") >= values)).join(terms, "term").join(with_value, what)
        gained = F.log2(F.col("both") * F.lit(float(texts)) / (F.col("with_term") * F.col("with_value")))
        found.append(both.filter((gained >= bits) & (F.col("both") >= MIN_SHARE * F.col("with_term"))).select("term"))
    return found[0].union(found[1]).distinct()


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``spans`` (kind, start, end).

    First come the spans by pattern, then those of disclosing terms, whose
    kind is ``term``.  Offsets count code points and ends are exclusive.  Null
    counts as empty and has no spans.  An input column ``spans`` is replaced.
    """
    space = Workspace(docs.sparkSession, "disclosure")
    text = F.coalesce(docs[text_col], F.lit(""))
    kept = [docs[c] for c in docs.columns if c not in (text_col, "spans")]
    texts = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), F.xxhash64(text).alias("key"), F.length(text).alias("chars"), text.alias("text"))
    found = space.stage(_searched(texts).drop("rest"), "found")
    searched = _searched(texts.select("key", "text"))
    candidates = space.stage(_candidates(searched), "candidates")
    used = searched.select("key", F.explode(_words()).alias("word")).withColumn("term", F.lower("word"))
    uses = space.stage(used.join(broadcast_if_small(candidates), "term").select("key", "term", "word").distinct(), "uses")
    values = space.stage(found.select("key", F.inline("values")).distinct(), "values")
    given_away = space.stage(_disclosing(uses, values, found.count()), "disclosing")
    marked = uses.join(broadcast_if_small(given_away), "term").groupBy("key").agg(F.collect_set("word").alias("words"))
    marked = space.stage(marked, "marked")
    marked = broadcast_if_small(marked, marked.agg(F.sum(F.size("words"))).first()[0] or 0)
    # Words hold letters, hyphens and apostrophes only, which stand for themselves in a pattern.
    pattern = F.concat(F.lit(r"(?<![\p{L}'-])(?:"), F.array_join("words", "|"), F.lit(r")(?!['-]*\p{L})"))
    places = F.transform(_located(F.col("rest"), pattern), _named("term"))
    # Only texts with such words are searched once more.  Copies have the same spans, so they are listed once.
    terms = _searched(texts.select("key", "chars", "text").join(marked, "key")).select("key", "chars", places.alias("terms"))
    terms = space.stage(terms.dropDuplicates(["key", "chars"]), "terms")
    terms = broadcast_if_small(terms, terms.agg(F.sum(F.size("terms"))).first()[0] or 0)
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    out = found.select("row", "key", "chars", "spans").join(terms, ["key", "chars"], "left")
    return out.select("row.*", F.concat("spans", F.coalesce("terms", none)).alias("spans")).drop("_")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with every span generalised to its kind, such as ``[email]``.

    Of overlapping spans the one that begins first is named.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def put(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        grown = F.concat(state["out"], gap, F.lit("["), s["kind"], F.lit("]"))
        fresh = s["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(fresh, grown).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(ordered, start, put, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def personal_data_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    counts = [F.size(F.filter("spans", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(docs).select("doc_id", *counts, F.sha2(places(by_pattern), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
