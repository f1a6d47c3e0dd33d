"""Text quality by a byte-level convolutional network.

Every byte is a learned vector with a flag that says whether the text repeats
itself there.  Learned filters slide over overlapping chunks that cover the
whole document; the strongest response of each filter counts, and these are
combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm.batches import pieces, texts_of
from searchcredit.llm.labelled import held_out, labelled_sample

QUALITY_SAMPLE = {1: 2000, 0: 1000}
THRESHOLD = 0.7
BLOCK = 8
WIDTH = 7
FILTERS = 32
LONGEST_REPEAT = 40


def repeated_bytes(raw: np.ndarray) -> np.ndarray:
    """1 where a byte starts four that also stand up to 40 bytes before."""
    out = np.zeros(len(raw), np.float32)
    if len(raw) > 4:
        codes = np.lib.stride_tricks.sliding_window_view(raw, 4).copy().view("<u4").ravel()
        same = np.zeros(len(codes), bool)
        for lag in range(1, min(LONGEST_REPEAT, len(codes) - 1) + 1):
            same[lag:] |= codes[lag:] == codes[:-lag]
        out[: len(codes)] = same
    return out


def _layout(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Padded bytes of all texts, the first block of each, and the blocks that begin a chunk."""
    blocks = np.array([max(2, -(-len(t) // BLOCK) + 1) for t in texts])
    joined = b"".join(t.ljust(n * BLOCK, b"\0") for t, n in zip(texts, blocks.tolist(), strict=True))
    starts = np.cumsum(blocks) - blocks
    inside = np.ones(blocks.sum(), bool)
    inside[starts + blocks - 1] = False
    return np.frombuffer(joined, np.uint8), starts, inside


@dataclass
class ByteNetwork:
    """Byte vectors, filters over two adjacent blocks, and the output layer."""

    vectors: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    prior: float

    def _chunks(self, raw: np.ndarray) -> np.ndarray:
        values = np.empty((len(raw), WIDTH + 1), np.float32)
        values[:, :WIDTH] = self.vectors[raw]
        values[:, WIDTH] = repeated_bytes(raw)
        return values.reshape(-1, BLOCK * (WIDTH + 1))

    def _respond(self, blocks: np.ndarray, inside: np.ndarray) -> np.ndarray:
        half = blocks.shape[1]
        found = blocks @ self.filters[:half]
        found[:-1] += blocks[1:] @ self.filters[half:]
        found += self.offsets
        found[~inside] = 0
        return np.maximum(found, 0, out=found)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality of each text."""
        if not texts:
            return np.zeros(0)
        raw, starts, inside = _layout(texts)
        best = np.maximum.reduceat(self._respond(self._chunks(raw), inside), starts)
        return 1 / (1 + np.exp(-np.clip(best @ self.output + self.prior, -30, 30).astype(float)))


def fit_byte_network(sample: list[tuple[str, int]], epochs: int = 12, batch: int = 32, seed: int = 11) -> ByteNetwork:
    """Fit the network by stochastic gradient steps (Adam).

    Only the strongest chunk of each filter in each text receives a gradient.
    Without texts of both classes every text gets the share of good ones.
    """
    rng = np.random.default_rng(seed)
    inputs = 2 * BLOCK * (WIDTH + 1)
    net = ByteNetwork(
        rng.normal(0, 0.5, (256, WIDTH)).astype(np.float32),
        rng.normal(0, inputs**-0.5, (inputs, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32), rng.normal(0, 0.1, FILTERS).astype(np.float32), 0.0,
    )
    y = np.array([label for _, label in sample], float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    net.prior = float(np.log(share / (1 - share)))
    if len(set(y)) < 2:
        net.output[:] = 0
        return net
    texts = [text.encode() for text, _ in sample]
    weight = np.where(y == 1, 1.0, max(1.0, y.sum() / (len(y) - y.sum()) / 2))
    params = {"vectors": net.vectors, "filters": net.filters, "offsets": net.offsets, "output": net.output, "prior": np.array([net.prior])}
    first = {k: np.zeros_like(v) for k, v in params.items()}
    second = {k: np.zeros_like(v) for k, v in params.items()}
    step, half = 0, inputs // 2
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs)
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            part = order[at : at + batch]
            raw, starts, inside = _layout([texts[i] for i in part])
            blocks = net._chunks(raw)
            found = net._respond(blocks, inside)
            ends = np.append(starts[1:], len(found))
            top = np.stack([a + found[a:b].argmax(0) for a, b in zip(starts, ends, strict=True)])
            best = np.take_along_axis(found, top, 0)
            p = 1 / (1 + np.exp(-np.clip(best @ params["output"] + params["prior"][0], -30, 30)))
            miss = ((p - y[part]) * weight[part] / len(part)).astype(np.float32)
            slope = {"output": best.T @ miss, "prior": np.array([miss.sum()])}
            back = miss[:, None] * params["output"] * (best > 0)
            seen = np.concatenate([blocks[top], blocks[np.minimum(top + 1, len(blocks) - 1)]], 2)
            slope["filters"] = np.einsum("df,dfi->if", back, seen)
            slope["offsets"] = back.sum(0)
            to_bytes = (back[:, :, None] * params["filters"].T).reshape(-1, 2 * BLOCK, WIDTH + 1)[:, :, :WIDTH]
            places = np.minimum(top.reshape(-1, 1) * BLOCK + np.arange(2 * BLOCK), len(raw) - 1)
            slope["vectors"] = np.zeros_like(net.vectors)
            np.add.at(slope["vectors"], raw[places], to_bytes)
            step += 1
            for k, value in params.items():
                first[k] += 0.1 * (slope[k] - first[k])
                second[k] += 0.01 * (slope[k] ** 2 - second[k])
                value -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    # The weights of the classes shift the scale of the scores; set the level anew.
    net.prior = float(params["prior"][0])
    return net


def score_quality(docs: DataFrame, net: ByteNetwork, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``quality`` (0 to 1, higher is better).

    Null counts as empty; an empty text is scored like any other.  An input
    column named ``quality`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    kept = [c for c in docs.columns if c not in {text_col, "quality"}]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_col, 1_000_000):
            values = pa.array(shared.value.scores([t.encode() for t in texts_of(piece, text_col)]))
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept), values], names=[*kept, "quality"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*kept).schema.fields)
    return docs.select(*kept, text_col).mapInArrow(score, f"{schema}quality double")


def quality_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and decision of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    net = fit_byte_network(labelled_sample(docs, labels, "quality", QUALITY_SAMPLE))
    score = F.col("quality")
    return score_quality(docs, net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted")
    )
