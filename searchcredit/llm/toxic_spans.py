"""Toxic spans by a linear-chain conditional random field.

Tokens are labelled from labelled documents: a word, or the beginning that a
family of words shares, is toxic if it occurs in toxic documents far more
often than chance allows.  The field learns from these tokens how each word and
its neighbours speak for a toxic span.  Forward-backward marginals then tag
every token of a text and add up to the score of the document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm.batches import forget_if_large, pieces, texts_of
from searchcredit.llm.labelled import held_out, labelled_sample

TOKEN = re.compile(r"\w+")
TOXIC_SAMPLE = {1: 1200, 0: 2400}
THRESHOLD = 0.3
PREFERENCE = 8
_SEGMENT = 256
_FIT_CHAINS = 2048
_SPREAD = 30.0


def token_features(word: str) -> tuple[str, ...]:
    """The word and its first letters, which inflected forms share."""
    return (word, "4" + word[:4], "5" + word[:5]) if len(word) > 5 else (word,)


def _evidence(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of features that clearly prefer toxic documents, else 0.

    ``a`` and ``b`` count each feature in toxic and in other documents.
    """
    share = a.sum() / (a.sum() + b.sum())
    terms = [x * np.log(np.maximum(x, 1e-9) / np.maximum((a + b) * s, 1e-9)) for x, s in ((a, share), (b, 1 - share))]
    ratio = 2 * (terms[0] + terms[1])
    return np.where(a * b.sum() > PREFERENCE * b * a.sum(), ratio, 0)


def _marginals(odds: np.ndarray, sizes: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginal of the toxic state per token, and expected moves between states.

    ``odds`` holds the emission odds of all chains one after the other and
    ``sizes`` their lengths.  All chains advance together, one token a step.
    """
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    lengths = sizes[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    ahead, back = np.empty_like(odds), np.empty_like(odds)  # share of the toxic state
    share = np.zeros(len(sizes))
    for t, k in enumerate(active.tolist()):
        at = starts[:k] + t
        p = share[:k]
        clean = (1 - p) * step[0, 0] + p * step[1, 0]
        toxic = ((1 - p) * step[0, 1] + p * step[1, 1]) * odds[at]
        share = toxic / (clean + toxic)
        ahead[at] = share
    share = np.empty(0)
    for t in range(len(active) - 1, -1, -1):
        k = active[t]
        at = starts[:k] + t
        share = np.concatenate([share, np.full(k - len(share), 0.5)])
        back[at] = share
        clean, toxic = 1 - share, share * odds[at]
        up = step[1, 0] * clean + step[1, 1] * toxic
        share = up / (up + step[0, 0] * clean + step[0, 1] * toxic)
    toxic = ahead * back
    marginal = toxic / (toxic + (1 - ahead) * (1 - back))
    inner = np.ones(len(odds), bool)
    inner[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
    i = np.flatnonzero(inner)
    before, later, here = ahead[i - 1], back[i], odds[i]
    joint = np.stack(
        [(1 - before) * step[0, 0] * (1 - later), (1 - before) * step[0, 1] * here * later, before * step[1, 0] * (1 - later), before * step[1, 1] * here * later]
    )
    return marginal, (joint / joint.sum(0)).sum(1).reshape(2, 2)


@dataclass
class SpanTagger:
    """Weights of the field and of the document score."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -_SPREAD
    step: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    combine: np.ndarray = field(default_factory=lambda: np.zeros(3))
    cache: dict[str, float] = field(default_factory=dict)

    def _score(self, word: str) -> float:
        total = self.bias + sum(self.weights.get(f, 0.0) for f in token_features(word))
        return math.exp(max(-_SPREAD, min(_SPREAD, total)))

    def tag(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of all tokens and the number of tokens of each text."""
        tokens = [TOKEN.findall(t.lower()) for t in texts]
        for word in {w for ws in tokens for w in ws} - self.cache.keys():
            self.cache[word] = self._score(word)
        sizes = np.array([len(ws) for ws in tokens], np.int64)
        odds = np.fromiter((self.cache[w] for ws in tokens for w in ws), float, int(sizes.sum()))
        forget_if_large(self.cache)
        return _marginals(odds, sizes, self.step)[0], sizes

    def document_scores(self, marginals: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability that each document is toxic, from its tokens' marginals."""
        return 1 / (1 + np.exp(-np.clip(_summary(marginals, sizes) @ self.combine, -_SPREAD, _SPREAD)))

    def spans(self, text: str, marginals: np.ndarray) -> list[dict[str, int]]:
        """Code point offsets of runs of tokens that are more likely toxic than not."""
        lowered = text.lower()
        if len(lowered) != len(text):  # a few capitals become two characters
            lowered = "".join(c.lower()[0] for c in text)
        found: list[dict[str, int]] = []
        last = -2
        for i, m in enumerate(TOKEN.finditer(lowered)):
            if i < len(marginals) and marginals[i] >= 0.5:
                if last == i - 1:
                    found[-1]["end"] = m.end()
                else:
                    found.append({"start": m.start(), "end": m.end()})
                last = i
        return found


def _summary(marginals: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Constant, expected number of toxic tokens (damped) and the largest marginal."""
    out = np.zeros((len(sizes), 3))
    out[:, 0] = 1
    full = np.flatnonzero(sizes)
    if len(full):
        starts = (np.cumsum(sizes) - sizes)[full]
        out[full, 1] = np.log1p(np.add.reduceat(marginals, starts))
        out[full, 2] = np.maximum.reduceat(marginals, starts)
    return out


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, rounds: int = 30) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -_SPREAD, _SPREAD)))
        slope = x.T @ (p - y) + penalty * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w


def fit_span_tagger(sample: list[tuple[str, int]], rounds: int = 40, rate: float = 0.3) -> SpanTagger:
    """Fit the field on labelled documents.

    Without documents of both classes every text gets the same score: the
    share of toxic ones, or 0.5 without any label.
    """
    y = np.array([label for _, label in sample], float)
    tagger = SpanTagger()
    if len(set(y)) < 2:
        share = y.mean() if len(y) else 0.5
        tagger.combine[0] = math.log((share + 1e-3) / (1 - share + 1e-3))
        return tagger
    # Words become numbers text by text, as the words of all texts would fill the driver.
    numbers: dict[str, int] = {}
    parts = [np.array([numbers.setdefault(w, len(numbers)) for w in TOKEN.findall(text.lower())], np.int32) for text, _ in sample]
    uses = np.zeros(len(numbers), np.int64)
    for part in parts:
        uses[np.unique(part)] += 1
    seen: Counter[str] = Counter()
    for word, n in zip(numbers, uses.tolist(), strict=True):
        seen.update(dict.fromkeys(token_features(word), n))
    names = {f: i + 1 for i, f in enumerate(sorted(f for f, n in seen.items() if n > 2))}
    features = np.array([tuple(names.get(f, 0) for f in (*token_features(w), "", "")[:3]) for w in numbers], np.int32).reshape(-1, 3)
    del numbers, seen
    lengths = [len(part) for part in parts]
    flat = np.concatenate(parts).astype(np.int64)
    columns = features[flat]
    in_toxic = np.repeat(y == 1, lengths)
    # A word counts once for each pair of neighbours, so that copies of one text are no evidence.
    around = flat * 1_000_003 + np.roll(flat, 1) * 8_191_000_081 + np.roll(flat, -1) * 67_280_421_310_721
    once = np.unique(around, return_index=True)[1]
    del around, flat, parts
    counts = np.zeros((2, len(names) + 1))
    for j in range(3):
        for toxic in (0, 1):
            counts[toxic] += np.bincount(columns[once[in_toxic[once] == toxic], j], minlength=len(names) + 1)
    counts[:, 0] = 0
    # The more words are tried, the more evidence chance alone would give.
    marked = _evidence(counts[1], counts[0]) >= 2 * math.log(len(names) + 1) + 6
    tags = (in_toxic & marked[columns].any(1)).astype(float)
    # Long texts are learnt from in segments, which only cuts a few neighbours apart.
    sizes = np.array([min(_SEGMENT, n - at) for n in lengths for at in range(0, n, _SEGMENT)], np.int64)
    chain = np.repeat(np.arange(len(sizes)), sizes)
    same = np.flatnonzero(chain[1:] == chain[:-1])
    moves = np.zeros((2, 2))
    np.add.at(moves, (tags[same].astype(int), tags[same + 1].astype(int)), 1)
    del chain, same, once, in_toxic
    # Weights: one per feature, the bias and the moves between the states.
    w, scale = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    bias, step = math.log((tags.sum() + 1) / len(tags)), np.zeros((2, 2))
    # Some chains at a time, as the intermediate values of all tokens would fill the driver.
    ends = np.concatenate([[0], np.cumsum(sizes)])
    blocks = [(sizes[i : i + _FIT_CHAINS], slice(ends[i], ends[min(i + _FIT_CHAINS, len(sizes))])) for i in range(0, len(sizes), _FIT_CHAINS)]
    for _ in range(rounds):
        slope, expected, missed, spread = -w, np.zeros((2, 2)), 0.0, 1.0
        for part, span in blocks:
            own = columns[span]
            odds = np.exp(np.clip(bias + w[own].sum(1), -_SPREAD, _SPREAD))
            p, moved = _marginals(odds, part, np.exp(step))
            miss = tags[span] - p
            slope += sum(np.bincount(own[:, j], miss, len(w)) for j in range(3))
            expected += moved
            missed += miss.sum()
            spread += (p * (1 - p)).sum()
        slope[0] = 0
        scale += slope**2
        w += rate * slope / np.sqrt(scale + 1e-8)
        bias += 0.5 * missed / spread
        step += 0.5 * (moves - expected) / (moves + expected + 10)
    tagger.weights = {f: float(w[i]) for f, i in names.items() if abs(w[i]) > 0.01}
    tagger.bias, tagger.step = float(bias), np.exp(step)
    tagged = [_summary(*tagger.tag([text for text, _ in sample[at : at + 100]])) for at in range(0, len(sample), 100)]
    tagger.combine = _fit_logistic(np.concatenate(tagged), y)
    tagger.cache = {}
    return tagger


def score_toxicity(docs: DataFrame, tagger: SpanTagger, with_spans: bool = True, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans`` (start, end).

    Null and empty texts have no tokens and get the score of a text without
    toxic tokens.  Input columns named like a result column are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    new = ["toxicity", "toxic_spans"] if with_spans else ["toxicity"]
    kept = [c for c in docs.columns if c not in new]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for piece in pieces(batches, text_col):
            texts = texts_of(piece, text_col)
            marginals, sizes = model.tag(texts)
            values = [pa.array(model.document_scores(marginals, sizes))]
            if with_spans:
                parts = np.split(marginals, np.cumsum(sizes)[:-1])
                values.append(pa.array([model.spans(t, m) if (m >= 0.5).any() else [] for t, m in zip(texts, parts, strict=True)], kind))
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept), *values], names=[*kept, *new])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*kept).schema.fields)
    ends = ", toxic_spans array<struct<start:int,end:int>>" if with_spans else ""
    return docs.select(*kept).mapInArrow(score, f"{schema}toxicity double{ends}")


def toxicity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score, decision and offending offsets of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    tagger = fit_span_tagger(labelled_sample(docs, labels, "toxic", TOXIC_SAMPLE))
    score = F.col("toxicity")
    return score_toxicity(docs, tagger).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
        (score >= THRESHOLD).cast("int").alias("predicted"), "toxic_spans",
    )
