"""Held-out accuracy of the classifiers, and personal data against Python patterns."""

import random
import re

from pyspark.sql import functions as F

from searchcredit.llm.byte_quality import fit_byte_network, score_quality
from searchcredit.llm.disclosure import base_spans, find_personal_data, sanitised
from searchcredit.llm.toxic_spans import fit_span_tagger, score_toxicity


def text(rng, n=80):
    return " ".join(rng.choice("river stone cloud paper green walks under light seven".split()) + rng.choice("aeiou") for _ in range(n))


def test_toxic_words_are_learnt_and_located(spark):
    # The "toxic" words are made up for the test.
    rng = random.Random(1)
    rows = []
    for i in range(400):
        parts = text(rng).split()
        for _ in range(3 * (i % 4 == 0)):
            parts.insert(rng.randrange(len(parts)), rng.choice(["grumpf", "blargh"]))
        rows.append((" ".join(parts), int(i % 4 == 0)))
    tagger = fit_span_tagger(rows[:300])
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows[300:])] + [(None, None), (7, "")], "doc_id long, text string")
    out = score_toxicity(docs, tagger).collect()
    assert [int(r.toxicity >= 0.3) for r in out] == [y for _, y in rows[300:]] + [0, 0]
    assert {out[0].text[s.start : s.end] for s in out[0].toxic_spans} <= {"grumpf", "blargh", "grumpf blargh", "blargh grumpf"}
    assert fit_span_tagger([]).document_scores(*fit_span_tagger([]).tag(["a"]))[0] == 0.5


def test_quality_is_learnt_from_bytes(spark):
    rng = random.Random(2)
    bad = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | "), lambda t: (t.split()[0] + " ") * 60]
    rows = [(rng.choice(bad)(text(rng)), 0) if i % 3 == 0 else (text(rng), 1) for i in range(500)]
    net = fit_byte_network(rows[:400])
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows[400:])] + [(None, None)], "doc_id long, text string")
    scores = [r.quality for r in score_quality(docs, net).collect()]
    right = sum((s >= 0.7) == bool(y) for s, (_, y) in zip(scores, rows[400:], strict=False))
    assert right >= 97 and 0 <= scores[-1] <= 1


def test_personal_data(spark):
    # Addresses and numbers are made up for the test.
    texts = ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8 256.1.1.1", "+1 (626) 555-0199 and 4524132264652876", "a@" + "b." * 9000 + "c", "5" * 9000, "😀 ab@x.example", "", None]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in df.select("text", base_spans(F.coalesce("text", F.lit(""))).alias("spans")).collect():
        for kind, pattern in patterns.items():
            expected = [(m.start(), m.end()) for m in re.finditer(pattern, row.text or "")]
            assert [(s.start, s.end) for s in row.spans if s.kind == kind] == expected


def test_a_name_that_discloses_an_address_is_found(spark):
    rng = random.Random(3)
    rows = [(i, f"{text(rng)} Zorblat zo@post.example {text(rng)}") for i in range(4)] + [(i, text(rng)) for i in range(4, 2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_personal_data(docs).filter(F.size("spans") > 0).join(docs, "doc_id")
    clean = found.select(sanitised(F.col("text"), F.col("spans")).alias("text")).collect()
    assert len(clean) == 4 and all("[term] [email]" in r.text and "Zorblat" not in r.text for r in clean)


def test_a_disclosing_name_is_found_wherever_it_stands(spark):
    # The name and the address are made up for the test.
    rng = random.Random(5)
    rows = [f"-Zorblat {text(rng)} zo@post.example, {text(rng)} ZORBLAT" for _ in range(4)] + [f"{text(rng)} 'Zorblat' {text(rng)}"]
    docs = spark.createDataFrame(list(enumerate(rows + [text(rng) for _ in range(2000)])), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in find_personal_data(docs).filter(F.size("spans") > 0).collect()}
    for i, row in enumerate(rows):
        places = [(m.start(), m.end()) for m in re.finditer("zorblat", row, re.IGNORECASE)]
        assert [(s.start, s.end) for s in found.pop(i) if s.kind == "term"] == places
    assert not found


def test_secrets_and_the_word_that_announces_them(spark):
    # The tokens are made up for the test; one value stands in many copies of a text.
    rng = random.Random(9)
    tokens = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(12)]
    rows = [f'{text(rng)} zugang = "{t}" {text(rng)}' for t in tokens] + [f"{text(rng)} Kopie {'1a' * 20}" for _ in range(12)]
    rows += [text(rng) for _ in range(1500)] + ["b" * 50, "7" * 50, None, ""]
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    for i, t in enumerate(tokens):
        at, word = rows[i].index(t), rows[i].index("zugang")
        assert [tuple(s) for s in found[i]] == [("secret", at, at + 40), ("term", word, word + 6)]
    # One value says nothing about its kind, and in 12 of 1528 texts it is worth 7 bits only.
    assert all([s.kind for s in found[i]] == ["secret"] for i in range(12, 24))
    assert not any(found[i] for i in range(24, len(rows)))


def test_no_documents_no_personal_data(spark):
    schema = "doc_id long, text string, spans string, `values` string, key string"
    assert find_personal_data(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, None, "a", "b", "c"), (1, "x@y.example", "a", "b", "c")], schema)
    got = sorted((str(r.doc_id), len(r.spans), r["values"], r.key) for r in find_personal_data(docs).collect())
    assert got == [("1", 1, "b", "c"), ("None", 0, "b", "c")]
