"""What a Python worker keeps after a long text."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np

from searchcredit.llm.bpe import BytePairCodec
from searchcredit.llm.near_copies import shingle_sets
from searchcredit.llm.shingles import powers
from searchcredit.llm.toxic_spans import SpanTagger


def test_powers_wrap_around():
    assert powers(3, 0).tolist() == [] and powers(3, 60).tolist() == [pow(3, i, 2**64) for i in range(60)]
    assert powers(2**63 + 1, 3).dtype == np.uint64


def test_a_long_text_leaves_nothing_behind():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        codec = BytePairCodec(file.read())
    tagger, text = SpanTagger(), " ".join(f"word{i}" for i in range(250_000)).translate(str.maketrans("0123456789", "abcdefghij"))
    codec.encode([text[:1000]])
    assert codec.cache  # few words are remembered
    codec.encode([text])
    tagger.tag([text])
    assert not codec.cache and not tagger.cache
    shingle_sets(["warm up"])
    tracemalloc.start()
    shingle_sets([text])
    left, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert left < 100_000 < peak
