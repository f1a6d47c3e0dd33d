"""SimHash fingerprints of documents and a search by Hamming distance.

Every five-word shingle votes on 128 signed bits, once for each time it
occurs.  Texts that share most shingles agree in most bits.

For a search within a few bits, the bits are cut into one block more than the
radius: fingerprints within the radius agree in one whole block at least, so one
table per block, sorted by that block, finds them all.  Edited copies differ in
more bits, and blocks would be too short to select anything.  They are counted
by comparing a stated set of queries with all fingerprints, part by part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.llm.batches import pieces, texts_of
from searchcredit.llm.shingles import mix, shingle_hashes, word_hashes

BITS = 128
SIMILARITY = 0.8
#: Bits in which texts differ whose shingle counts have a cosine of ``SIMILARITY``.
RADIUS = round(BITS * float(np.arccos(SIMILARITY)) / np.pi)
PART_PRINTS = 1 << 17
_TILE = 1 << 18
_LANE = 255


def fingerprints(texts: list[str]) -> np.ndarray:
    """Fingerprint of each text as a row of 16 bytes; texts without words get zeros."""
    terms, counts = shingle_hashes(*word_hashes(texts))
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    # One byte per bit, summed eight at a time; a byte holds 255 votes.
    votes = np.unpackbits(np.stack([terms, mix(terms ^ np.uint64(77))], 1).view(np.uint8), axis=1).view(np.uint64)
    starts = (np.cumsum(counts) - counts)[full]
    lanes = -(-counts[full] // _LANE)
    firsts = np.cumsum(lanes) - lanes
    within = np.arange(lanes.sum()) - np.repeat(firsts, lanes)
    sums = np.add.reduceat(votes, np.repeat(starts, lanes) + within * _LANE, axis=0).view(np.uint8)
    ones = np.add.reduceat(sums.astype(np.int64), firsts, axis=0)
    out[full] = np.packbits(2 * ones > counts[full][:, None], axis=1)
    return out


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprints of some text columns, in their place.

    ``columns`` maps text columns to result columns, which hold 32 hex
    digits.  Null counts as empty.  Columns named like a result are replaced.
    """
    kept = [c for c in docs.columns if c not in columns and c not in columns.values()]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, next(iter(columns)), 500_000):
            values = []
            for column in columns:
                raw = fingerprints(texts_of(piece, column)).tobytes().hex()
                values.append(pa.array([raw[i : i + BITS // 4] for i in range(0, len(raw), BITS // 4)], pa.string()))
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept), *values], names=[*kept, *columns.values()])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema.fields]
    return docs.select(*kept, *columns).mapInArrow(add, ", ".join([*schema, *(f"`{c}` string" for c in columns.values())]))


def bits_apart(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum(
        F.bit_count(F.conv(F.substring(a, at, 8), 16, 10).cast("long").bitwiseXOR(F.conv(F.substring(b, at, 8), 16, 10).cast("long")))
        for at in range(1, BITS // 4, 8)
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the shingle counts of two texts, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(bits_apart(a, b) * F.lit(np.pi / BITS)))


def find_within(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """(query, match, distance) for all fingerprints within ``radius`` bits.

    Both tables have a column ``fingerprint``; equal ones count once.  The
    queries are a stated set, so the work grows with their number and not
    with the square of the table.
    """
    digits = BITS // 4
    edges = [round(i * digits / (radius + 1)) for i in range(radius + 2)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        parts = [F.struct(F.lit(i).alias("table"), F.substring("fingerprint", a + 1, b - a).alias("block")) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
        return df.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.inline(F.array(*parts)))

    pairs = tables(queries, "query").join(tables(prints, "match"), ["table", "block"])
    near = pairs.withColumn("distance", bits_apart(F.col("query"), F.col("match"))).filter(F.col("distance") <= radius)
    return near.select("query", "match", "distance").distinct()


def count_within(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(fingerprint, found): how many other fingerprints are within ``radius`` bits of each query.

    Both tables have a column ``fingerprint``; equal ones count once.  Every
    part of the queries meets every part of the fingerprints in one task.
    """
    rows, columns = (max(1, -(-df.count() // PART_PRINTS)) for df in (queries, prints))
    bits = F.unhex("fingerprint").alias("bits")

    def own(parts: int) -> Column:
        return F.pmod(F.xxhash64("fingerprint"), F.lit(parts)).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    asked = queries.select("fingerprint").distinct().select(own(rows).alias("row"), each(columns).alias("column"), F.lit(0).alias("side"), bits)
    stored = prints.select("fingerprint").distinct().select(each(rows).alias("row"), own(columns).alias("column"), F.lit(1).alias("side"), bits)
    place = ["row", "column", "side"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, found = None, np.zeros((0, 2), np.uint64), np.zeros(0, np.int64)

        def finish() -> pa.RecordBatch:
            raw = held.tobytes().hex()
            names = [raw[i : i + BITS // 4] for i in range(0, len(raw), BITS // 4)]
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(found)], names=["fingerprint", "found"])

        for batch in batches:
            if not batch.num_rows:
                continue
            places = np.stack([batch.column(c).to_numpy() for c in place], 1)
            values = np.frombuffer(b"".join(batch.column("bits").to_pylist()), np.uint64).reshape(-1, 2)
            cuts = np.flatnonzero((places[1:] != places[:-1]).any(1)) + 1
            for (row, column, side), part in zip(places[np.append(0, cuts)], np.split(values, cuts), strict=True):
                if (row, column) != at:
                    yield finish()
                    at, held, found = (row, column), held[:0], found[:0]
                if side == 0:
                    held = np.concatenate([held, part])
                    found = np.zeros(len(held), np.int64)
                    continue
                step = max(1, _TILE // len(part))
                for i in range(0, len(held), step):
                    some = held[i : i + step, None]
                    apart = np.bitwise_count(some[..., 0] ^ part[:, 0]) + np.bitwise_count(some[..., 1] ^ part[:, 1])
                    found[i : i + step] += np.count_nonzero((apart > 0) & (apart <= radius), axis=1)
        yield finish()

    counted = asked.union(stored).repartition("row", "column").sortWithinPartitions(*place).mapInArrow(count, "fingerprint string, found long")
    return counted.groupBy("fingerprint").agg(F.sum("found").alias("found"))
