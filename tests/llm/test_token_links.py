"""Token alignment against a plain walk over the byte offsets."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from searchcredit.llm import token_links as tl

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
FIRST = Tokenizer.from_file(BYTE_LEVEL)
FIRST.encode_special_tokens = True
SECOND = sentencepiece.SentencePieceProcessor(model_file=PIECES)
SCHEMA = "doc_id long, text string, n_a string, pair string"


@pytest.fixture(scope="module")
def tokenizers():
    with open(BYTE_LEVEL, encoding="utf-8") as first, open(PIECES, "rb") as second:
        return tl.TokenizerPair(first.read(), second.read())


def plain_groups(text, pair):
    """Lists of ids between common ends; none if a tokenizer alters the text."""
    a, b = FIRST.encode(" " + text, add_special_tokens=False).ids, SECOND.encode(text)
    raw = (" " + text).encode()
    if not text or any(b"".join(t[i] for i in ids) != raw for t, ids in ((pair.first_bytes, a), (pair.second_bytes, b))):
        return []
    out, at = [], [0, 0]
    while a or b:
        group = [[], []]
        while not group[0] or at[0] != at[1]:
            side = 0 if at[0] <= at[1] else 1
            group[side].append((a, b)[side].pop(0))
            at[side] += len((pair.first_bytes, pair.second_bytes)[side][group[side][-1]])
        out.append(group)
    return out


def plain_rows(texts, pair):
    groups = [plain_groups(t or "", pair) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    documents = Counter(p for found in links for p in found)
    highest = Counter()
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    for g, found in zip(groups, links, strict=True):
        listed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in g)
        yield (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()),
            sum(n for p, n in found.items() if documents[p] == highest[p[0]]),
            sum(n * documents[p] for p, n in found.items()),
            hashlib.sha256(listed.encode()).hexdigest() if g else "",
        )


def test_rows_equal_a_plain_walk(spark, tokenizers, monkeypatch):
    rng = random.Random(8)
    words = "the cat's naïve 12345 don't Übergröße 漢字 emoji😀 <s> <|endoftext|> antidisestablishment x  y\n\n\tz ... ﬁ".split(" ")
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += ["", None, " ", "a▁b", "\x00", "ab" * 3000, "=" * 5000 + "-" * 77, "ᚠᛇᚻ" * 400, texts[0], texts[0]]
    rows = [(i if i else None, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = tl.with_regular_links(tl.align_tokens(docs, BYTE_LEVEL, PIECES)).collect()
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    got = {r.doc_id: tuple(r[c] for c in columns) for r in out}
    assert len(out) == len(texts) and {r["pair"] for r in out} == {"clash"}
    assert [got[r[0]] for r in rows] == list(plain_rows(texts, tokenizers))


def test_long_texts_are_cut_where_no_token_reaches_over(tokenizers, monkeypatch):
    text = "This is a long text, in parts.  It has  'quotes' and 12 numbers and many words " * 30
    monkeypatch.setattr(tl, "_STRETCH", 10**9)
    whole = {k: v.to_pylist() for k, v in tl.align([text, "x"], tokenizers).items()}
    monkeypatch.setattr(tl, "_STRETCH", 7)
    assert len(tl.stretches(text)) > 50
    assert {k: v.to_pylist() for k, v in tl.align([text, "x"], tokenizers).items()} == whole
    # No piece holds a blank behind another character.
    assert not any("▁" in SECOND.id_to_piece(i).lstrip("▁") for i in range(SECOND.get_piece_size()))


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, 200), min_size=1), st.lists(st.tuples(st.integers(0, 200), st.integers(0, 300)), min_size=1))
def test_galloping_finds_the_first_end(ends, searches):
    ends = np.array(sorted(ends))
    wanted = np.array([min(w, ends[-1]) for w, _ in searches])
    guess = np.array([min(g, len(ends) - 1) for _, g in searches])
    assert tl.gallop(wanted, ends, guess).tolist() == np.searchsorted(ends, wanted).tolist()


def test_empty_table(spark):
    assert tl.with_regular_links(tl.align_tokens(spark.createDataFrame([], SCHEMA), BYTE_LEVEL, PIECES)).count() == 0
