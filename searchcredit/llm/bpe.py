"""Byte-pair encoding and decoding with a public vocabulary file.

The words of a batch are encoded together.  Each word holds a segment tree
over the ranks of its adjacent pairs; the root names the leftmost pair of the
lowest rank.  Merging it changes at most three pairs, whose leaves are updated
in logarithmic time, until no pair can be merged.  Numpy performs the same step
on all words of a batch at once.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm.batches import forget_if_large, pieces, texts_of

WORD_END = "</w>"
_NONE = np.int64(2**62)
_CELLS = 1 << 21


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder of one vocabulary whose words end in ``</w>``.

    Text is split at special tokens, brought into composed form, lower-cased
    character by character and cut into words by the vocabulary's pattern;
    white space is dropped.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError("expected a byte-pair vocabulary with word ends")
        vocab = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {k: np.array([v], "<u4").tobytes() for k, v in special.items()}
        self.tokens = [""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in (vocab | special).items():
            self.tokens[i] = token
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"], regex.V0)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + WORD_END] for s in symbols], np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([vocab[a] << 20 | vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = np.append(keys[order], _NONE), np.append(order, 0)
        self.cache: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or a value above all ranks."""
        key = left << 20 | right
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], _NONE >> 32)

    def _encode_class(self, words: list[bytes], width: int) -> list[bytes]:
        """Encode words of at most ``width`` bytes, a power of two."""
        n, rows = len(words), np.arange(len(words))
        sizes = np.array([len(w) for w in words])
        flat = np.frombuffer(b"".join(words), np.uint8)
        filled = np.arange(width) < sizes[:, None]
        # Symbols, with a column at the end that stands for "no neighbour".
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width][filled] = self.inner[flat]
        ids[rows, sizes - 1] = self.last[[w[-1] for w in words]]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.append(np.arange(-1, width - 1), width), (n, 1))
        before[:, 0] = width
        # A leaf is rank * width + place, so the least one is leftmost among equals.
        tree = np.empty((n, 2 * width), np.int64)
        tree[:, width:] = self._rank(ids[:, :-1], ids[:, 1:]) * width + np.arange(width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        limit = (_NONE >> 32) * width
        busy = rows[tree[:, 1] < limit]
        while len(busy):
            rank, left = np.divmod(tree[busy, 1], width)
            right = after[busy, left]
            beyond, prior = after[busy, right], before[busy, left]
            ids[busy, left] = self.merged[rank]
            ids[busy, right] = -1
            after[busy, left] = beyond
            before[busy, beyond] = left
            ids[busy, width] = -1
            leaves = np.stack([prior, left, right], 1)
            firsts = np.stack([ids[busy, prior], ids[busy, left], np.full(len(busy), -1)], 1)
            seconds = np.stack([ids[busy, left], ids[busy, beyond], np.full(len(busy), -1)], 1)
            places = np.minimum(leaves, width - 1)
            value = self._rank(firsts, seconds) * width + places
            known = leaves < width
            at = np.where(known, leaves, left[:, None]) + width
            value = np.where(known, value, value[:, 1:2])
            row = busy[:, None]
            tree[row, at] = value
            while at[0, 0] > 1:
                at = at >> 1
                tree[row, at] = np.minimum(tree[row, 2 * at], tree[row, 2 * at + 1])
            busy = busy[tree[busy, 1] < limit]
        kept = ids[:, :width] >= 0
        out, ends = ids[:, :width][kept].astype("<u4").tobytes(), np.cumsum(kept.sum(1)) * 4
        return [out[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        raw = [w.encode() for w in words]
        classes: dict[int, list[int]] = {}
        for i, w in enumerate(raw):
            classes.setdefault(max(2, 1 << (len(w) - 1).bit_length()), []).append(i)
        out = [b""] * len(words)
        for width, members in classes.items():
            step = max(1, _CELLS // width)
            for at in range(0, len(members), step):
                part = members[at : at + step]
                for i, ids in zip(part, self._encode_class([raw[i] for i in part], width), strict=True):
                    out[i] = ids
        return out

    def _split(self, text: str) -> Iterator[tuple[bool, list[str]]]:
        for i, part in enumerate(self.specials.split(text) if self.specials and "<" in text else [text]):
            if i % 2:
                yield True, [part]
            else:
                # A capital sigma becomes the plain small one wherever it stands.
                composed = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                yield False, self.words.findall(composed.lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [list(self._split(t)) for t in texts]
        new = list({w for parts in split for special, words in parts if not special for w in words} - self.cache.keys())
        self.cache.update(zip(new, self.encode_words(new), strict=True))
        encoded = [
            b"".join(self.special[words[0]] if special else b"".join(map(self.cache.__getitem__, words)) for special, words in parts)
            for parts in split
        ]
        forget_if_large(self.cache)
        return encoded

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by spaces as this vocabulary prescribes."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_latest: list = [None, None]


def _codec(key: bytes, shared: Broadcast) -> BytePairCodec:
    """The codec of a vocabulary; a worker keeps the latest one only."""
    if _latest[0] != key:
        _latest[:] = key, BytePairCodec(shared.value)
    return _latest[1]


def encode_documents(docs: DataFrame, vocabulary: str, text_col: str = "text", digests: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded`` in place of the text.

    ``vocabulary`` is the path of a tokenizer file, which is sent to every
    executor.  Null and empty texts have no tokens.  With ``digests`` the ids
    and the decoded text are replaced by ``n_tokens``, ``ids_sha256`` and
    ``decoded_sha256``.  Input columns named like a result column are replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    key, shared = hashlib.sha256(definition.encode()).digest(), docs.sparkSession.sparkContext.broadcast(definition)
    added = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "token_ids array<int>, decoded string"
    new = [field.split(" ")[0] for field in added.split(", ")]
    kept = [c for c in docs.columns if c not in {text_col, *new}]
    rows = docs.select(*kept, F.col(text_col))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(key, shared)
        for piece in pieces(batches, text_col):
            encoded = codec.encode(texts_of(piece, text_col))
            if digests:
                values = [
                    pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
                    pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded]),
                    pa.array([hashlib.sha256(codec.decode(ids).encode()).hexdigest() for ids in encoded]),
                ]
            else:
                ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
                values = [pa.ListArray.from_arrays(pa.array(ends), flat), pa.array([codec.decode(ids) for ids in encoded], pa.string())]
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept), *values], names=[*kept, *new])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema.fields)
    return rows.mapInArrow(encode, f"{schema}, {added}" if kept else added)


def token_digests_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(docs, vocabulary, digests=True)
