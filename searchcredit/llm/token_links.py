"""Alignment of the tokens that two tokenizers cut the same texts into.

Both tokenizers cover a text's bytes without gaps, so the places where tokens
of both end cut it into groups.  Per text the shorter list of ends drives a
galloping search into the longer one: from the place where an end should lie,
steps double until they have passed it, and a binary search does the rest.
Neighbouring common ends slice a group out of both token lists.

Tokens of one group are linked.  How many documents link two ids, corpus-wide,
tells regular correspondences from chance ones.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm.batches import pieces, texts_of
from searchcredit.llm.bpe import byte_symbols
from searchcredit.operators.staging import Workspace, broadcast_if_small

SHIFT = 1 << 20  # ids of both vocabularies are below this
PIECE_BYTES = 700_000
_STRETCH = 200_000
_LARGE_GROUP = 256
# How byte-level vocabularies without a pattern of their own cut a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Neither tokenizer has tokens that reach over a single blank between two letters.
_SEAM = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


def stretches(text: str) -> list[str]:
    """Long texts cut at blanks that no token reaches over; the blanks are left out."""
    out, start = [], 0
    while len(text) - start > _STRETCH and (seam := _SEAM.search(text, start + _STRETCH)):
        out.append(text[start : seam.start()])
        start = seam.end()
    return [*out, text[start:]]


class Tokens(NamedTuple):
    """Tokens of many texts one after the other."""

    ids: np.ndarray
    ends: np.ndarray  # where each token ends, in bytes of all texts joined
    counts: np.ndarray  # tokens of each text


def _digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of all ids below ``size``, left-aligned, and their number."""
    names = np.arange(size).astype("S7")
    return names.view(np.uint8).reshape(size, 7), np.char.str_len(names)


class TokenizerPair:
    """A byte-level tokenizer and a piece tokenizer with byte fallback."""

    def __init__(self, byte_level: str, piece_model: bytes):
        model = json.loads(byte_level)["model"]
        symbols = {c: b for b, c in enumerate(byte_symbols())}
        ranks = {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items() if symbols.keys() >= set(token)}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merged = [model["vocab"][a + b] for a, b in pairs]
        if merged != sorted(merged):
            raise ValueError("expected a vocabulary whose ids ascend in the order of its merges")
        ranks = {token: i for token, i in ranks.items() if len(token) == 1 or merged[0] <= i <= merged[-1]}
        self.first = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        pieces = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]
        self.lengths = [np.array([len(b) for b in table]) for table in (self.first_bytes, self.second_bytes)]
        self.digits = _digits(max(len(self.first_bytes), len(self.second_bytes)))

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Tokens of a blank and each text; none for texts that a tokenizer alters."""
        parts = [stretches(t) for t in texts]
        flat = list(chain.from_iterable(parts))
        both = (
            [self.first.encode_ordinary(" " + p) for p in flat],
            self.second.encode(flat, num_threads=1),
        )
        held: tuple[list, list] = ([], [])
        at = 0
        for text, own in zip(texts, parts, strict=True):
            ids = [list(chain.from_iterable(side[at : at + len(own)])) if len(own) > 1 else side[at] for side in both]
            at += len(own)
            raw = b" " + text.encode()
            same = text and all(b"".join(map(table.__getitem__, i)) == raw for table, i in zip((self.first_bytes, self.second_bytes), ids, strict=True))
            for side, i in zip(held, ids, strict=True):
                side.append(i if same else [])
        out = []
        for lengths, side in zip(self.lengths, held, strict=True):
            counts = np.array([len(i) for i in side], np.int64)
            ids = np.fromiter(chain.from_iterable(side), np.int64, int(counts.sum()))
            out.append(Tokens(ids, np.cumsum(lengths[ids]), counts))
        return out[0], out[1]


def gallop(wanted: np.ndarray, ends: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """Place of the first end that is not below each wanted one.

    All searches run together.  ``ends`` ascend and their last is not below any
    wanted end.  Steps from ``guess`` double until the end lies between two of
    them.
    """
    low, high = guess.copy(), guess.copy()
    step, open_ = 1, np.flatnonzero(ends[high] < wanted)
    while len(open_):
        low[open_] = high[open_] + 1
        high[open_] = np.minimum(high[open_] + step, len(ends) - 1)
        step, open_ = 2 * step, open_[ends[high[open_]] < wanted[open_]]
    step, open_ = 1, np.flatnonzero((low > 0) & (ends[np.maximum(low - 1, 0)] >= wanted))
    while len(open_):
        high[open_] = low[open_] - 1
        low[open_] = np.maximum(low[open_] - step, 0)
        step, open_ = 2 * step, open_[(low[open_] > 0) & (ends[np.maximum(low[open_] - 1, 0)] >= wanted[open_])]
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = ends[middle] < wanted[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
        open_ = open_[low[open_] < high[open_]]
    return low


def common_ends(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Places in both lists of the tokens that end together, in order."""
    starts = [np.cumsum(t.counts) - t.counts for t in (a, b)]
    shorter = a.counts <= b.counts
    places = []
    for few, many, i, own in ((a, b, 0, shorter), (b, a, 1, ~shorter)):
        text = np.repeat(np.arange(len(own)), few.counts)
        driver = np.flatnonzero(own[text])
        text = text[driver]
        # Ends lie about as far into one list as into the other.
        guess = starts[1 - i][text] + (driver - starts[i][text]) * many.counts[text] // np.maximum(few.counts[text], 1)
        found = gallop(few.ends[driver], many.ends, guess)
        meets = many.ends[found] == few.ends[driver] if len(driver) else np.zeros(0, bool)
        pair = driver[meets], found[meets]
        places.append(pair if i == 0 else pair[::-1])
    in_a, in_b = (np.concatenate(x) for x in zip(*places, strict=True))
    order = np.argsort(in_a, kind="stable")
    return in_a[order], in_b[order]


def _expand(sizes_a: np.ndarray, sizes_b: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of groups that begin at ``a`` and ``b``."""
    n = sizes_a * sizes_b
    group = np.repeat(np.arange(len(n)), n)
    left, right = np.divmod(np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n), sizes_b[group])
    return a[group] + left, b[group] + right


def linked_ids(a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, pair of ids, links) of all pairs of tokens that share a group.

    ``last_a`` and ``last_b`` are the last tokens of the groups and ``text``
    is the text of each group.
    """
    start_a, start_b = np.append(0, last_a[:-1] + 1), np.append(0, last_b[:-1] + 1)
    size_a, size_b = last_a - start_a + 1, last_b - start_b + 1
    small = size_a * size_b <= _LARGE_GROUP
    at_a, at_b = _expand(size_a[small], size_b[small], start_a[small], start_b[small])
    texts = [np.repeat(text[small], size_a[small] * size_b[small])]
    pairs, links = [a.ids[at_a] * SHIFT + b.ids[at_b]], [np.ones(len(at_a), np.int64)]
    for i in np.flatnonzero(~small):
        # A long group repeats few ids, so they are counted before they are paired.
        ids_a, n_a = np.unique(a.ids[start_a[i] : last_a[i] + 1], return_counts=True)
        ids_b, n_b = np.unique(b.ids[start_b[i] : last_b[i] + 1], return_counts=True)
        pairs.append((ids_a[:, None] * SHIFT + ids_b).ravel())
        links.append(np.outer(n_a, n_b).ravel())
        texts.append(np.full(len(pairs[-1]), text[i]))
    texts, pairs, links = map(np.concatenate, (texts, pairs, links))
    order = np.lexsort((pairs, texts))
    texts, pairs, links = texts[order], pairs[order], links[order]
    first = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (texts[1:] != texts[:-1]))[: len(pairs)])
    return texts[first], pairs[first], np.add.reduceat(links, first) if len(first) else links


def group_lists(a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray, digits: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all groups as text, such as ``1,2|3;4|5,6;``, and where each text's last group ends."""
    group_a = np.searchsorted(last_a, np.arange(len(a.ids)))
    group_b = np.searchsorted(last_b, np.arange(len(b.ids)))
    # The tokens of the second list stand behind those of the first, group by group.
    place_a = np.arange(len(a.ids)) + np.append(0, last_b[:-1] + 1)[group_a] if len(a.ids) else np.zeros(0, np.int64)
    place_b = np.arange(len(b.ids)) + last_a[group_b] + 1 if len(b.ids) else np.zeros(0, np.int64)
    ids = np.empty(len(a.ids) + len(b.ids), np.int64)
    marks = np.full(len(ids), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a.ids, b.ids
    marks[place_a[last_a]], marks[place_b[last_b]] = ord("|"), ord(";")
    chars, sizes = digits[0][ids], digits[1][ids]
    chars[np.arange(len(ids)), sizes] = marks
    closes = np.append(0, np.cumsum(sizes + 1))
    return chars[np.arange(7) <= sizes[:, None]], closes[np.cumsum(a.counts + b.counts)]


def align(texts: list[str], pair: TokenizerPair) -> dict[str, pa.Array]:
    """Counts, group digest and linked ids of each text."""
    a, b = pair.encode(texts)
    last_a, last_b = common_ends(a, b)
    n = len(texts)
    text = np.searchsorted(np.cumsum(a.counts), last_a, side="right")
    lists, closes = group_lists(a, b, last_a, last_b, pair.digits)
    raw, starts = lists.tobytes(), np.append(0, closes[:-1])
    shas = [hashlib.sha256(raw[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(starts.tolist(), closes.tolist(), strict=True)]
    owner, pairs, links = linked_ids(a, b, last_a, last_b, text)
    ends = pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=n))).astype(np.int32))
    linked = pa.StructArray.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"])
    total = np.zeros(n, np.int64)
    np.add.at(total, owner, links)
    return {
        "n_a": pa.array(a.counts),
        "n_b": pa.array(b.counts),
        "n_groups": pa.array(np.bincount(text, minlength=n)),
        "n_links": pa.array(total),
        "groups_sha256": pa.array(shas, pa.string()),
        "linked": pa.ListArray.from_arrays(ends, linked),
    }


_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, linked array<struct<pair:long,links:long>>"
_latest: list = [None, None]


def align_tokens(docs: DataFrame, byte_level: str, piece_model: str, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with the alignment of its tokens.

    ``byte_level`` and ``piece_model`` are paths of vocabulary files.  Added
    are the number of tokens (``n_a``, ``n_b``), of groups and of linked
    occurrences, a digest of the groups, and ``linked``: each linked pair of
    ids (first id times ``SHIFT`` plus second id) with its occurrences.  Texts
    that are null, empty or altered by a tokenizer have no tokens.  Input
    columns named like a result column are replaced.
    """
    with open(byte_level, encoding="utf-8") as first, open(piece_model, "rb") as second:
        files = first.read(), second.read()
    key = hashlib.sha256(files[0].encode() + files[1]).digest()
    shared = docs.sparkSession.sparkContext.broadcast(files)
    new = [field.split(" ")[0] for field in _ALIGNED.split(", ")]
    kept = [c for c in docs.columns if c not in {text_col, *new}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if _latest[0] != key:  # workers keep one pair only
            _latest[:] = key, TokenizerPair(*shared.value)
        for piece in pieces(batches, text_col, PIECE_BYTES):
            found = align(texts_of(piece, text_col), _latest[1])
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept), *(found[c] for c in new)], names=[*kept, *new])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*kept).schema.fields)
    return docs.select(*kept, F.col(text_col)).mapInArrow(run, schema + _ALIGNED)


def rate_links(aligned: DataFrame) -> DataFrame:
    """(pair, documents, best): how many documents link two ids.

    ``best`` tells whether no other id is linked to the first one in more.
    """
    counts = aligned.select(F.explode("linked.pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    counts = Workspace(aligned.sparkSession, "token-links").stage(counts, "counts")
    first = F.expr(f"pair div {SHIFT}")
    highest = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("highest"))
    rated = counts.withColumn("first", first).join(broadcast_if_small(highest), "first")
    return rated.select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def with_regular_links(aligned: DataFrame) -> DataFrame:
    """The alignment with ``n_best`` and ``count_sum`` in place of ``linked``.

    ``n_best`` counts the links whose pair of ids is linked in as many
    documents as any pair with the same first id, ``count_sum`` adds up these
    numbers of documents over all links.
    """
    space = Workspace(aligned.sparkSession, "aligned")
    kept = [c for c in aligned.columns if c not in ("linked", "n_best", "count_sum")]
    rows = aligned.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), "linked", F.monotonically_increasing_id().alias("uid"))
    rows = space.stage(rows, "rows")
    rated = space.stage(rate_links(rows), "rated")
    each = rows.select("uid", F.inline("linked")).join(broadcast_if_small(rated), "pair")
    sums = each.groupBy("uid").agg(F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return rows.join(sums, "uid", "left").select("row.*", *(F.coalesce(c, zero).alias(c) for c in ("n_best", "count_sum"))).drop("_")


def token_links_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary correspond in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return with_regular_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
