"""Passages, near copies, shared lines and fingerprints against brute force."""

import random

import numpy as np
import pytest

from searchcredit.llm import shared_passages as sp
from searchcredit.llm.fingerprints import RADIUS, add_fingerprints, count_within, find_within
from searchcredit.llm.near_copies import near_copy_classes
from searchcredit.llm.shared_passages import remove_shared_passages
from searchcredit.llm.site_lines import remove_shared_lines
from searchcredit.llm.suffix_order import suffix_array

SCHEMA = "doc_id long, text string, source string"


def words(rng, n):
    return [rng.choice("ab cd é efg hi jkl mno".split()) + str(rng.randint(0, 400)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: copies, edited copies, shared parts, odd ones."""
    rng = random.Random(9)
    base = [words(rng, 200) for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base[:6]:
        for _ in range(4):
            edited = list(b)
            edited[rng.randrange(len(b))] = "changed"
            texts.append(" ".join(edited[: rng.choice([200, 190])]))
    texts += [" ".join(base[7][:90] + words(rng, 60)), " ".join(words(rng, 40) + base[7][20:120])]
    texts += [texts[0], texts[0], None, "", "one", "la " * 900, "x" * 401, "x" * 399, "ONE"]
    return [(i, t, f"s{i % 4}") for i, t in enumerate(texts)] + [(None, texts[3], None)]


def test_suffixes_are_sorted():
    rng = np.random.default_rng(2)
    for n in range(60):
        symbols = rng.integers(1, 4, n)
        text = symbols.tolist()
        assert suffix_array(symbols).tolist() == sorted(range(n), key=lambda i: text[i:])


@pytest.mark.parametrize("crowd", [4000, 1])
def test_repeated_passages_go(spark, rows, crowd, monkeypatch):
    monkeypatch.setattr(sp, "CROWD", crowd)
    texts = [(t or "").encode() for _, t, _ in rows]
    seen = {}
    for t in texts:
        for i in range(len(t) - 399):
            seen[t[i : i + 400]] = seen.get(t[i : i + 400], 0) + 1
    expected = []
    for t in texts:
        covered = [False] * len(t)
        for i in range(len(t) - 399):
            if seen[t[i : i + 400]] > 1:
                covered[i : i + 400] = [True] * 400
        expected.append(bytes(b for b, c in zip(t, covered, strict=True) if not c))
    got = {r.doc_id: bytes(r.kept) for r in sp.remove_shared_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {r[0]: e for r, e in zip(rows, expected, strict=True)}


def test_near_copies_are_linked(spark, rows):
    def shingles(text):
        parts = (text or "").lower().split()
        return {tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))} if parts else set()

    sets = [shingles(t) for _, t, _ in rows]
    got = {r.doc_id: r for r in near_copy_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i, a in enumerate(sets):
        linked = [j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)]
        assert got[rows[i][0]].links == len(linked)
        assert all(got[rows[j][0]].class_id == got[rows[i][0]].class_id for j in linked)
    assert near_copy_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_copies_are_linked_among_many_loosely_similar_texts(spark):
    def edited(text, n):
        places = set(rng.sample(range(len(text)), n))
        return [f"new{rng.randrange(10**9)}" if i in places else w for i, w in enumerate(text)]

    # Texts made up for the test, each with one near copy and many versions.
    rng = random.Random(4)
    base = [words(rng, 150) for _ in range(5)]
    texts = base + [edited(b, 3) for b in base] + [edited(b, 18) for b in base for _ in range(1000)]
    got = near_copy_classes(spark.createDataFrame([(i, " ".join(t), "s") for i, t in enumerate(texts)], SCHEMA))
    assert {(r.doc_id, r.class_id) for r in got.filter("links > 0").collect()} == {(i, i % 5) for i in range(10)}


def test_lines_on_many_sites_go(spark):
    rows = [(i, f"own {i}\nshared line \n\nrare", f"s{i}" if i < 9 else "s0") for i in range(12)] + [(99, None, None)]
    rows += [(50, "rare\nkept", "s1")]
    out = {r.doc_id: r for r in remove_shared_lines(spark.createDataFrame(rows, SCHEMA), min_sites=9).collect()}
    assert out[3].text == "own 3\n" and (out[3].n_lines, out[3].n_removed) == (4, 2)
    assert out[99].text is None and out[99].n_lines == 0
    kept = remove_shared_lines(spark.createDataFrame(rows, SCHEMA), min_sites=10).filter("n_removed > 0")
    assert kept.count() == 0


def test_white_space_around_lines_is_ignored(spark):
    ends = ["", " ", "\t", "\r", " \t\r"]
    rows = [(i, f"own {i}\n{ends[i % 5]}shared line{ends[i % 4]}", f"s{i}") for i in range(20)] + [(20, "\t\n \r\n", "s20")]
    out = {r.doc_id: r.text for r in remove_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {i: f"own {i}" for i in range(20)} | {20: rows[20][1]}


def test_search_finds_all_fingerprints_in_reach(spark, rows):
    prints = add_fingerprints(spark.createDataFrame(rows, SCHEMA), {"text": "fingerprint"})
    values = sorted({r.fingerprint for r in prints.collect()})
    near = {(a, b) for a in values for b in values if (int(a, 16) ^ int(b, 16)).bit_count() <= 12}
    found = {(r.query, r.match) for r in find_within(prints, prints, radius=12).collect()}
    assert found == near and len(near) > len(values)


def test_edited_copies_are_counted_within_the_radius(spark, rows):
    prints = add_fingerprints(spark.createDataFrame(rows, SCHEMA), {"text": "fingerprint"})
    by_id = {r.doc_id: r.fingerprint for r in prints.collect()}
    near = {a: sum(0 < (int(a, 16) ^ int(b, 16)).bit_count() <= RADIUS for b in set(by_id.values())) for a in by_id.values()}
    found = {r.fingerprint: r.found for r in count_within(prints, prints).collect()}
    assert found == near and all(found[by_id[i]] for i in range(6))


def test_passages_shared_with_a_row_that_repeats_very_often(spark):
    # Both texts are made up for the test.
    rng = random.Random(6)
    often, own = ("".join(rng.choice("abcdefgh") for _ in range(n)) for n in (1200, 600))
    docs = spark.createDataFrame([(1, often)] * 9000 + [(2, often[:600] + "-" + own)], "doc_id long, text string")
    got = {(r.doc_id, bytes(r.kept).decode()) for r in remove_shared_passages(docs).select("doc_id", "kept").distinct().collect()}
    assert got == {(1, ""), (2, "-" + own)}
