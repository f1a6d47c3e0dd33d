"""Exact deduplication against a plain grouping in Python."""

import random

from searchcredit.llm.exact_copies import mark_exact_copies

SCHEMA = "doc_id long, text string, kept string, source string"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_groups_equal_a_plain_grouping(spark):
    rng = random.Random(3)
    long = "".join(rng.choice("abc é") for _ in range(40_000))
    texts = ["", None, "A", "a", "É", "é", long, long.upper(), long[:-1] + "x", long[:300], long[:300] + "y", "b" * 256, "B" * 256, "b" * 257]
    texts += [rng.choice(["aa", "ab", "AB", long[:20_000]]) for _ in range(60)]
    rows = [(i, t, "clash", "s") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in mark_exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    groups = {}
    for i, text, _, _ in rows:
        groups.setdefault(lowered(text), []).append(i)
    assert len(got) == len(rows)
    for members in groups.values():
        for i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(members), len(members), i == max(members))
            assert got[i].text == rows[i][1] and got[i].source == "s"


def test_one_row_stays_of_a_repeated_id(spark):
    rows = [(7, "same", None, None), (7, "same", None, None), (None, "same", None, None), (None, "other", None, None)]
    got = mark_exact_copies(spark.createDataFrame(rows, SCHEMA), keep_text=False)
    assert "text" not in got.columns
    assert sorted((str(r.keep_id), r.group_size, r.kept) for r in got.collect()) == [
        ("7", 3, False), ("7", 3, False), ("7", 3, True), ("None", 1, True),
    ]


def test_empty_table(spark):
    assert mark_exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
