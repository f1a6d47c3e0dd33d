"""Removal of long passages that stand anywhere else in the corpus.

Sorting every suffix of a corpus would move many times its size.  Two equal
passages, however, also hold the same least hash of a short gram at the same
place.  So each text is cut into stretches around such anchors, and only
stretches whose anchor occurs again can hold a repeated passage.

Stretches that are equal as a whole are repeated throughout.  The others are
sorted: the stretches of an anchor meet in one task, where a difference cover
sorts sampled suffixes, recurses on their names and merges the rest, and
neighbours in this order with equal beginnings are repeated passages.  Anchors
shared by very many different stretches are compared passage by passage with an
aggregation instead, so that no task has to hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm.batches import pieces
from searchcredit.llm.shingles import text_sums, window_hashes
from searchcredit.llm.suffix_order import suffix_array
from searchcredit.operators.staging import Workspace, broadcast_if_small

PASSAGE = 400
GRAM = 40
CROWD = 4000
_SORT_BYTES = 100_000
_PLACE = np.uint64(32)
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _least_places(hashes: np.ndarray, width: int, count: int) -> np.ndarray:
    """Place of the least hash among ``width`` from each of ``count`` places on, leftmost first."""
    codes = np.full(-(-len(hashes) // width) * width + width, np.uint64(2**64 - 1))
    codes[: len(hashes)] = (hashes >> _PLACE << _PLACE) | np.arange(len(hashes), dtype=np.uint64)
    blocks = codes.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return (np.minimum(back[:count], ahead[width - 1 : width - 1 + count]) & np.uint64(2**32 - 1)).astype(np.int64)


def anchored_stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """All stretches: text, anchor hash, hash of the stretch, start, end, uses and reach.

    A stretch holds the neighbouring passages of ``length`` bytes that have
    the same anchor.  In text that repeats a few bytes over and over, equal
    stretches follow one another; they come as one with the number of its uses
    and the end of the last.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(sizes - length + 1, 0)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if not counts.any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, *[np.int64] * 4))
    sums, gram = text_sums(data), min(GRAM, length)
    hashes = window_hashes(sums, np.arange(len(data) - gram + 1), gram)
    least = _least_places(hashes, length - gram + 1, len(data) - length + 1)
    text = np.repeat(np.arange(len(texts)), counts)
    base = np.cumsum(sizes) - sizes
    place = np.arange(len(text)) + (base - np.cumsum(counts) + counts)[text]
    anchor = least[place]
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(first[1:], len(text)) - 1
    start, end, text = place[first], place[last] + length, text[first]
    whole = window_hashes(sums, start, end - start) + (anchor[first] - start).astype(np.uint64)
    grams = hashes[anchor[first]]
    new = np.flatnonzero(np.concatenate([[True], (grams[1:] != grams[:-1]) | (whole[1:] != whole[:-1]) | (text[1:] != text[:-1])]))
    uses = np.diff(np.append(new, len(text)))
    start, end, reach = (x - base[text] for x in (start, end, end))
    return text[new], grams[new], whole[new], start[new], end[new], uses, reach[new + uses - 1]


def repeated_passages(stretches: list[bytes], copied: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stretch, start, end) of bytes in repeated passages of stretches without copies."""
    sizes = np.array([len(s) for s in stretches])
    # Stretches end with a symbol of their own; bytes follow above it.
    data = np.frombuffer(b"\0".join(stretches) + b"\0", np.uint8)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    base = np.cumsum(sizes + 1) - sizes - 1
    symbols = data.astype(np.int64) + 2
    symbols[base + sizes] = 1
    begins = np.arange(len(data)) + length <= (base + sizes)[owner]
    order = suffix_array(symbols)
    order = order[begins[order]]
    prefix = window_hashes(text_sums(data), order, length)
    same = prefix[1:] == prefix[:-1]
    repeated = np.zeros(len(data), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    repeated &= ~copied[owner]
    place = np.flatnonzero(repeated)
    return _runs(owner[place], place - base[owner[place]], length)


def _runs(owner: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes covered by runs of neighbouring passages."""
    if not len(place):
        return owner, place, place
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1] + 1) | (owner[1:] != owner[:-1])]))
    last = np.append(first[1:], len(place)) - 1
    return owner[first], place[first], place[last] + length


def _anchors(rows: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            text, gram, whole, *numbers = anchored_stretches(piece.column("text").to_pylist(), length)
            yield pa.RecordBatch.from_arrays(
                [piece.column("key").take(pa.array(text)), pa.array(gram.view(np.int64)), pa.array(whole.view(np.int64)), *(pa.array(x.astype(np.int32)) for x in numbers)],
                names=["key", "gram", "whole", "start", "end", "uses", "reach"],
            )

    return rows.mapInArrow(find, "key long, gram long, whole long, start int, end int, uses int, reach int")


def _cut(rows: DataFrame, stretches: DataFrame) -> DataFrame:
    """The bytes of chosen stretches, each text being read once."""
    wanted = stretches.groupBy("key").agg(F.collect_list(F.struct("gram", "copied", "start", "end")).alias("wanted"))
    chosen = rows.join(wanted, "key").select("key", "text", F.explode("wanted").alias("w"))
    part = F.substring("text", F.col("w.start") + 1, F.col("w.end") - F.col("w.start"))
    return chosen.select("key", "w.gram", "w.copied", "w.start", part.alias("part"))


def _sorted_passages(cut: DataFrame, length: int) -> DataFrame:
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        volume = 0

        def finish() -> pa.RecordBatch:
            keys, _, copied, starts, parts = zip(*held, strict=True)
            owner, start, end = repeated_passages(list(parts), np.array(copied), length)
            shift = np.array(starts)[owner]
            return pa.RecordBatch.from_arrays([pa.array(np.array(keys)[owner]), pa.array((start + shift).astype(np.int32)), pa.array((end + shift).astype(np.int32))], names=["key", "start", "end"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "gram", "copied", "start", "part")), strict=True):
                # Repeated rows bring the same stretch of the same text again.
                if held and (row[0], row[1], row[3]) == (held[-1][0], held[-1][1], held[-1][3]):
                    continue
                if volume > _SORT_BYTES and row[1] != held[-1][1]:
                    yield finish()
                    held, volume = [], 0
                held.append(row)
                volume += len(row[4])
        if held:
            yield finish()

    return cut.repartition("gram").sortWithinPartitions("gram", "key", "start").mapInArrow(sort, "key long, start int, end int")


def _counted_passages(cut: DataFrame, length: int, space: Workspace) -> DataFrame:
    """Repeated passages of crowded anchors, by counting each passage."""

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, gram, copied, start, part in zip(*(batch.column(c).to_pylist() for c in ("key", "gram", "copied", "start", "part")), strict=True):
                places = np.arange(len(part) - length + 1)
                codes = window_hashes(text_sums(np.frombuffer(part, np.uint8)), places, length)
                n = len(places)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, key)), pa.array(np.full(n, gram)), pa.array(codes.view(np.int64)), pa.array((places + start).astype(np.int32)), pa.array(np.full(n, 1 + copied))],
                    names=["key", "gram", "code", "start", "uses"],
                )

    passages = space.stage(cut.mapInArrow(hash_all, "key long, gram long, code long, start int, uses long"), "passages")
    again = passages.groupBy("gram", "code").agg(F.sum("uses").alias("all")).filter("all > 1").drop("all")
    return passages.join(again, ["gram", "code"]).select("key", "start", (F.col("start") + length).alias("end"))


def _merged(found: DataFrame) -> DataFrame:
    """``found`` with overlapping and touching spans joined."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for spans in batch.column("spans").to_pylist():
                runs: list[dict[str, int]] = []
                for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
                    if runs and span["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(span)
                merged.append(runs)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(merged, _SPANS)], names=["key", "spans"])

    return found.mapInArrow(merge, "key long, spans array<struct<start:int,end:int>>")


def repeated_spans(rows: DataFrame, length: int = PASSAGE) -> DataFrame:
    """(key, spans) of all bytes in passages that also start anywhere else.

    ``rows`` has a key and the text as bytes.  Spans are (start, end), in
    order and apart from each other.
    """
    space = Workspace(rows.sparkSession, "shared-passages")
    anchors = space.stage(_anchors(rows, length), "anchors")
    grams = anchors.groupBy("gram").agg(F.sum("uses").alias("n")).filter("n > 1").select("gram")
    # Written first, so that the join can split an anchor that stands in a large share of all texts.
    grams = space.stage(grams, "grams")
    again = space.stage(anchors.join(grams, "gram"), "repeated")
    space.drop("anchors", "grams")
    # The columns of "first" come from one row, as none of them is ever null.
    kinds = again.groupBy("gram", "whole").agg(F.sum("uses").alias("n"), *(F.first(c).alias(c) for c in ("key", "start", "end")))
    kinds = space.stage(kinds.withColumn("copied", F.col("n") > 1), "kinds")
    copied = again.join(kinds.filter("copied").select("gram", "whole"), ["gram", "whole"]).select("key", "start", F.col("reach").alias("end"))
    found = space.stage(copied.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "copied").select("key", F.inline("spans"))
    space.drop("repeated")
    # Only stretches without a copy are still open; their anchors tell what they may share.
    counts = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("copied")).alias("open"))
    counts = space.stage(counts.filter("open > 0"), "open")
    crowds = counts.filter(F.col("n") > CROWD).select("gram")
    few = space.stage(kinds.join(counts.filter(F.col("n") <= CROWD).select("gram"), "gram"), "few")
    found = found.union(space.stage(_sorted_passages(_cut(rows, few), length), "sorted"))
    if not crowds.isEmpty():
        found = found.union(_counted_passages(_cut(rows, kinds.join(crowds, "gram")), length, space))
    spans = space.stage(_merged(found.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))), "spans")
    space.drop("kinds", "copied", "open", "few", "sorted")
    return spans


def remove_shared_passages(docs: DataFrame, length: int = PASSAGE, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``kept`` and ``removed`` in place of the text.

    ``kept`` holds the remaining bytes of the UTF-8 text and ``removed`` the
    (start, end) of each maximal run of bytes taken out.  Each byte goes that is
    part of a string of ``length`` bytes that also starts anywhere else, in the
    same text or another one; repeated rows count as others.  Null counts as
    empty.  Input columns named like a result column are replaced.
    """
    body = F.coalesce(docs[text_col], F.lit("")).cast("binary")
    key = F.xxhash64(docs[id_col], docs[text_col])
    spans = repeated_spans(docs.select(key.alias("key"), body.alias("text")), length)
    spans = broadcast_if_small(spans, spans.agg(F.sum(F.size("spans"))).first()[0] or 0)
    kept = [docs[c] for c in docs.columns if c not in (text_col, "kept", "removed")]
    joined = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), key.alias("key"), body.alias("text")).join(spans, "key", "left").drop("key")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            left, removed = [], []
            for text, found in zip(piece.column("text").to_pylist(), piece.column("spans").to_pylist(), strict=True):
                runs = found or []
                edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(text)]
                left.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(runs)
            yield pa.RecordBatch.from_arrays([piece.column("row"), pa.array(left, pa.binary()), pa.array(removed, _SPANS)], names=["row", "kept", "removed"])

    row = joined.schema["row"].dataType.simpleString()
    out = joined.mapInArrow(remove, f"row {row}, kept binary, removed array<struct<start:int,end:int>>")
    return out.select("row.*", "kept", "removed").drop("_")


def shared_passages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sizes and digest of every document without the passages it shares."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_shared_passages(docs).select(
        "doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
