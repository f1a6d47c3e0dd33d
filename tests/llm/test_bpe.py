"""Byte-pair encoding against the public tokenizers library."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from searchcredit.llm.bpe import BytePairCodec, encode_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(VOCABULARY)
with open(VOCABULARY, encoding="utf-8") as file:
    CODEC = BytePairCodec(file.read())


def check(text):
    (ids,) = CODEC.encode([text])
    expected = LIBRARY.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == expected
    assert CODEC.decode(ids) == LIBRARY.decode(expected, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("aabcdeétionTHE 's!?Σσİß\n\x1c\x85 ́<|12３漢😀"), st.characters(max_codepoint=0x2FF))))
def test_any_text(text):
    check(text)


def test_special_tokens_and_long_words():
    for text in ["", "a<|endoftext|> b<|startoftext|>", "na" * 4000, "?!" * 3000, "it's WE'LL O’K"]:
        check(text)


def test_documents(spark):
    rows = [(1, "Hello there", "x"), (None, None, None), (1, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    out = encode_documents(docs, VOCABULARY).collect()
    assert [r.token_ids for r in out] == [LIBRARY.encode("Hello there", add_special_tokens=False).ids, [], []]
    assert out[0].decoded == "hello</w> there</w>"
    digests = encode_documents(docs, VOCABULARY, digests=True).collect()
    assert [r.n_tokens for r in digests] == [2, 0, 0]
    assert encode_documents(docs.limit(0), VOCABULARY).count() == 0
