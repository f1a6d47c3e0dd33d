"""Licences that texts state, by a positional index of rare words.

Short phrases such as "mit license" name a licence.  Whole notices are found
with an index: of every known notice it holds the words that are rarest in the
corpus, with their places.  A text that has enough of a notice's words looks up
all of them, and every find says where in the text the notice would begin.  If
the finds that agree on one beginning carry most of the notice's weight, and the
notice's key phrase stands in the text, the text states that licence.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.operators.staging import Workspace

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 12
LIKENESS = 0.7
#: How sure a phrase alone makes that a text states a licence.
PHRASE_SCORE = 0.5

#: Phrases that name a licence, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


class Notice(NamedTuple):
    """A licence notice and the phrase that no version of it lacks."""

    label: str
    text: str
    phrase: str


_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"

#: Public licence notices, as their licences ask to state them.
NOTICES = (
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3", "gnu general public license version 3"),
    Notice("gpl-3.0-or-later", _GNU.format("General Public License", 3), "version 3 of the license"),
    Notice("gpl-2.0-or-later", _GNU.format("General Public License", 2), "version 2 of the license"),
    Notice("lgpl-3.0-or-later", _GNU.format("Lesser General Public License", 3), "gnu lesser general public license"),
    Notice("agpl-3.0-or-later", _GNU.format("Affero General Public License", 3), "gnu affero general public license"),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    Notice("cc-by-4.0", "licensed under CC BY 4.0", "cc by 4 0"),
    Notice("cc-by-nc-4.0", "licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    Notice("cc-by-sa-4.0", "licensed under CC BY-SA 4.0", "cc by sa 4 0"),
    Notice("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution 4 0"),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "permission is hereby granted free of charge",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "for any purpose with or without fee",
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license v 2 0"),
)


def licence_words(text: Column) -> Column:
    """Words of a text after lower-casing A-Z; all characters beyond ASCII belong to words."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _list(words: list[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _stands(phrase: str) -> Column:
    return F.contains("joined", F.lit(f" {phrase} "))


def _phrase_places(phrase: str, label: str) -> Column:
    """(label, place) of every place where the phrase's words stand one after the other."""
    parts = phrase.split(" ")
    here = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: reduce(and_, (F.get("words", i + j) == p for j, p in enumerate(parts))))
    found = F.transform(here, lambda i: F.struct(F.lit(label).alias("label"), i.alias("place")))
    return F.when(_stands(phrase), found).otherwise(F.array().cast("array<struct<label:string,place:int>>"))


class _Entry(NamedTuple):
    """The index entry of one notice: its rare words, their places and their weights."""

    number: int
    notice: Notice
    places: list[tuple[str, int]]
    weights: dict[str, float]

    @property
    def weight(self) -> float:
        return sum(self.weights[word] for word, _ in self.places)


def _index(words: DataFrame, notices: tuple[Notice, ...]) -> list[_Entry]:
    """The rarest words of every notice, by the share of all texts that have them.

    What reaches the driver is one number for each word of the notices.
    """
    parts = [re.findall(WORD, n.text.lower()) for n in notices]
    known = sorted({w for part in parts for w in part})
    if not known:
        return []
    held = words.select(F.explode(F.concat(F.array(F.lit("")), F.array_intersect(_list(known), "words"))).alias("word"))
    uses = Counter({r["word"]: r["count"] for r in held.groupBy("word").count().collect()})
    weight = {w: math.log((uses[""] + 2) / (uses[w] + 1)) for w in known}
    entries = []
    for number, (notice, part) in enumerate(zip(notices, parts, strict=True)):
        rare = sorted(set(part), key=lambda w: (-weight[w], w))[:RARE_WORDS]
        entries.append(_Entry(number, notice, [(w, i) for i, w in enumerate(part) if w in rare], {w: weight[w] for w in rare}))
    return entries


def _candidates(entries: list[_Entry]) -> Column:
    """Numbers of the notices of whose weight the text has enough words, wherever they stand."""

    def enough(entry: _Entry) -> Column:
        shares = Counter()
        for word, _ in entry.places:
            shares[word] += entry.weights[word] / entry.weight
        held = reduce(lambda a, b: a + b, (F.when(F.array_contains("present", w), share).otherwise(0.0) for w, share in shares.items()))
        return F.when((held >= LIKENESS - 1e-9) & _stands(entry.notice.phrase), F.lit(entry.number))

    return F.filter(F.array(*map(enough, entries)), lambda number: number.isNotNull())


def find_licences(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_words``, ``phrases`` and ``notices``.

    ``phrases`` lists (label, place) of every phrase that names a licence,
    ``notices`` (label, place, likeness) of every known notice, where it
    stands best.  Places count words from 0; a notice of which the text has
    only the end may begin before it.  Null counts as empty and has no words.
    Input columns named like a result column are replaced.
    """
    space = Workspace(docs.sparkSession, "licences")
    kept = [docs[c] for c in docs.columns if c not in (text_col, "n_words", "phrases", "notices")]
    words = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), licence_words(docs[text_col]).alias("words"))
    entries = [e for e in _index(words, notices) if e.weight > 0]
    rare = sorted({word for entry in entries for word, _ in entry.places})
    joined = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    rows = words.select("*", joined.alias("joined"), F.array_intersect(_list(rare), "words").alias("present"))
    rows = rows.select(
        "row", "words", "present", F.size("words").cast("long").alias("n_words"),
        F.concat(*(_phrase_places(*item) for item in PHRASES.items())).alias("phrases"),
        (_candidates(entries) if entries else F.array().cast("array<int>")).alias("candidates"),
    )
    # Only texts that may hold a notice look up where their words stand.
    placed = F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("at")))
    finds = F.when(F.size("candidates") > 0, F.filter(placed, lambda x: F.array_contains("present", x["word"])))
    rows = space.stage(rows.select("row", "n_words", "phrases", "candidates", finds.alias("finds"), F.monotonically_increasing_id().alias("uid")), "rows")

    postings = [(word, e.number, place, e.weights[word] / e.weight, e.notice.label) for e in entries for word, place in e.places]
    postings = docs.sparkSession.createDataFrame(postings, "word string, number int, place int, share double, label string")
    # As many rows as the known notices have rare words.
    met = rows.select("uid", "candidates", F.inline("finds")).join(F.broadcast(postings), "word").filter(F.array_contains("candidates", F.col("number")))
    begins = met.groupBy("uid", "number", "label", (F.col("at") - F.col("place")).alias("begin")).agg(F.sum("share").alias("likeness"))
    # A sum of all shares can differ from 1 in its last digit.
    agreed = begins.filter(F.col("likeness") >= LIKENESS - 1e-9).withColumn("likeness", F.least(F.round("likeness", 9), F.lit(1.0)))
    best = agreed.groupBy("uid", "label").agg(F.max(F.struct("likeness", (-F.col("begin")).alias("before"))).alias("best"))
    stated = best.select("uid", F.struct("label", (-F.col("best.before")).alias("place"), "best.likeness").alias("notice"))
    stated = stated.groupBy("uid").agg(F.array_sort(F.collect_list("notice")).alias("notices"))
    none = F.array().cast("array<struct<label:string,place:int,likeness:double>>")
    return rows.join(stated, "uid", "left").select("row.*", "n_words", "phrases", F.coalesce("notices", none).alias("notices")).drop("_")


def licences_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document states, by phrases and by whole notices."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    named = F.array_sort(F.array_distinct("phrases.label"))
    every = F.array_sort(F.array_union("phrases.label", "notices.label"))
    by_phrase = F.when(F.size("phrases") > 0, F.lit(PHRASE_SCORE)).otherwise(0.0)
    return find_licences(docs).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.place").cast("long").alias("first_word"), F.array_max("phrases.place").cast("long").alias("last_word"),
        F.array_join(named, ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        F.greatest(by_phrase, F.coalesce(F.array_max("notices.likeness"), F.lit(0.0))).alias("score"),
    )
