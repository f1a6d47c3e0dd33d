"""Licence phrases against a plain scan, and whole notices among ordinary words."""

from __future__ import annotations

import random
import re

from searchcredit.llm.licences import NOTICES, PHRASES, find_licences

SCHEMA = "doc_id long, text string, notices string, word string"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def text(rng, n=80):
    common = "river stone the of and under a is license version public copy this software cloud any to use mit cc by".split()
    return " ".join(rng.choice(common[:-3]) for _ in range(n))


def test_phrases_equal_a_plain_scan(spark):
    rng = random.Random(4)
    parts = ["MIT", "License", "mit license", "CC", "BY", "-", "NC", "GNU General", "Public License,", "Apache", "é", "😀", "x", "K", "\n", "'"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    texts += ["", None, "mit license mit license", "MIT\x00License", "apache license" * 2, "cc by " * 20000]
    rows = [(i or None, t, "clash", "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in find_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i, t, _, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t or ""))
        expected = [(label, at) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        assert got[i].n_words == len(words) and [tuple(p) for p in got[i].phrases] == expected
        assert got[i].word == "clash"


def test_notices_are_found_where_they_stand(spark):
    rng = random.Random(5)
    rows = [(i, f"{text(rng, i)} {n.text.upper()}. {text(rng)}", None, None) for i, n in enumerate(NOTICES)]
    both = f"{text(rng, 10)} {NOTICES[10].text} {text(rng, 20)} {NOTICES[12].text}"
    mixed = NOTICES[12].text.split()
    rng.shuffle(mixed)
    # The same words in another order, a notice without its key phrase, and ordinary texts.
    others = [" ".join(mixed), NOTICES[10].text.replace("hereby", "herewith"), *(text(rng) for _ in range(800))]
    rows += [(100, both, None, None), (100, both, None, None)] + [(200 + i, t, None, None) for i, t in enumerate(others)]
    got = find_licences(spark.createDataFrame(rows, SCHEMA)).filter("size(notices) > 0").collect()
    found = {r.doc_id: {n.label: (n.place, n.likeness) for n in r.notices} for r in got}
    assert len(got) == len(NOTICES) + 2
    for i, notice in enumerate(NOTICES):
        assert found[i][notice.label] == (i, 1.0), notice
    assert found[100] == {"mit": (10, 1.0), "bsd": (10 + len(re.findall(r"[\w]+", NOTICES[10].text)) + 20, 1.0)}


def test_odd_tables(spark):
    assert find_licences(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(1, "licensed under cc by 4.0", None, None)], SCHEMA)
    assert [r.notices for r in find_licences(docs, notices=()).collect()] == [[]]
