"""Join of near copies: Jaccard similarity of word shingles by bands of MinHash values.

Each text gets a MinHash signature, dealt over a number of trees.  Texts with the
same prefix in one tree are candidates.  Shorter prefixes find more, so one length
for all texts is chosen that reaches the wanted recall at the threshold.

Candidates under a prefix are first tied to one leader there, and ties whose
signatures are far apart are cut.  Where a text was cut from its leader, it may
still be close to another one, so the signatures of all texts under that prefix
are compared, in blocks.  That leaves small components of similar texts, and
only inside these, in blocks, all pairs are compared exactly.  Texts with the
same shingles stand for one another throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm.batches import pieces, release_memory, texts_of
from searchcredit.llm.shingles import mix, shingle_hashes, word_hashes
from searchcredit.operators.components import connected_components
from searchcredit.operators.staging import Workspace, broadcast_if_small

SIMILARITY = 0.8
RECALL = 0.99999
TREES = 24
DEPTH = 8
BLOCK_MEMBERS = 256
LEAF_BLOCK_MEMBERS = 1024
_COLUMNS = 4096


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix that finds pairs of the given similarity with the wanted recall."""
    length = depth
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in order, their number, and a key of each set."""
    hashes, counts = shingle_hashes(*word_hashes(texts))
    text = np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[first], text[first]
    counts = np.bincount(text, minlength=len(texts))
    keys = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        keys[full] = mix(np.add.reduceat(mix(hashes ^ np.uint64(99)), (np.cumsum(counts) - counts)[full]))
    return hashes, counts, keys.view(np.int64)


def signatures(hashes: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """MinHash values (row per non-empty text) for every tree and prefix place."""
    multipliers = mix(np.arange(1, TREES * length + 1, dtype=np.uint64)) | np.uint64(1)
    starts = (np.cumsum(counts) - counts)[counts > 0]
    return np.stack([np.minimum.reduceat((hashes * m) >> np.uint64(32), starts) for m in multipliers], 1).astype(np.uint32)


def _describe(docs: DataFrame, length: int) -> DataFrame:
    """Per document: key of its shingle set, prefix label in each tree, signature."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, counts, keys = shingle_sets(texts_of(piece))
            full = counts > 0
            labels, checks = np.zeros((len(counts), TREES), np.int64), np.zeros((len(counts), TREES * length), np.int16)
            if full.any():
                values = signatures(hashes, counts, length)
                total = np.zeros((len(values), TREES), np.uint64)
                for part in values.reshape(-1, TREES, length).transpose(2, 0, 1):
                    total = mix(total * np.uint64(31) + part)
                labels[full], checks[full] = total.view(np.int64), mix(values.astype(np.uint64)).astype(np.uint16).view(np.int16)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]) for x in (labels, checks)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(keys, mask=~full), *(x.cast(pa.list_(x.type.value_type)) for x in lists)],
                names=["doc_id", "set_key", "labels", "checks"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, set_key long, labels array<long>, checks array<short>")


def _candidate_ties(described: DataFrame, similarity: float, space: Workspace) -> DataFrame:
    """Ties (a, b) that connect all shingle sets under one prefix whose signatures are close."""
    described = described.filter("set_key is not null")
    leaves = described.select("set_key", F.posexplode("labels").alias("tree", "label"))
    leaders = leaves.groupBy("tree", "label").agg(F.min("set_key").alias("leader"), F.max("set_key").alias("last"))
    led = leaves.join(leaders.filter("leader < last").drop("last"), ["tree", "label"]).filter("set_key > leader")
    checks = described.groupBy("set_key").agg(F.any_value("checks").alias("checks"))
    both = led.select("set_key", "leader").distinct().join(checks, "set_key")
    both = both.join(checks.select(F.col("set_key").alias("leader"), F.col("checks").alias("of_leader")), "leader")
    agree = F.aggregate(F.zip_with("checks", "of_leader", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    # Two texts similar to a third are at most twice as far from each other.
    loose = max(0.0, 1 - 2 * (1 - similarity)) - 0.1
    ties = space.stage(both.select("set_key", "leader", (agree > loose * F.size("checks")).alias("close")), "ties")
    # A text that was cut from its leader may be a near copy of any other under the same prefix.
    open_leaves = led.join(ties.filter("not close"), ["set_key", "leader"]).select("tree", "label").distinct()
    members = leaves.join(open_leaves, ["tree", "label"]).select(F.xxhash64("tree", "label").alias("component"), "set_key").distinct()
    members = space.stage(members, "open-leaves")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n")).filter("n > 2")
    sizes = sizes.select("component", F.ceil(F.col("n") / LEAF_BLOCK_MEMBERS).alias("blocks"))
    members = members.join(sizes, "component").join(checks, "set_key").withColumn("copies", F.lit(1))
    found = _compare_in_blocks(members, "checks", lambda signed: close_signatures(signed, similarity))
    found = found.filter("set_key != tie").select("set_key", "tie").distinct()
    return ties.filter("close").select(F.col("set_key").alias("a"), F.col("leader").alias("b")).union(found)


def close_signatures(signed: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of signatures agree as often as those of similar texts do.

    The share in which they agree estimates the similarity; five standard
    errors below it still count.
    """
    values = np.stack(signed, 1)
    agree = np.zeros((len(signed), len(signed)), np.uint16)
    for place in values:
        agree += place[:, None] == place
    return agree >= len(values) * similarity - 5 * np.sqrt(len(values) * similarity * (1 - similarity))


def similar_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of shingle sets have at least the given Jaccard similarity."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    member = np.repeat(np.arange(n), sizes)
    _, inverse, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(uses > 1, np.cumsum(uses > 1) - 1, -1)[inverse]
    order = np.argsort(column, kind="stable")
    column, member = column[order], member[order]
    common = np.zeros((n, n), np.float32)
    for at in range(0, int(column[-1]) + 1, _COLUMNS):
        low, high = np.searchsorted(column, [at, at + _COLUMNS])
        part = np.zeros((n, _COLUMNS), np.float32)
        part[member[low:high], column[low:high] - at] = 1
        common += part @ part.T
    return common >= similarity * (sizes[:, None] + sizes - common) - 1e-3


def link_members(near: np.ndarray, sides: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Linked documents of every member of one block, and the first member tied to it.

    Where the block has two sides, only pairs across them count.
    """
    n = len(near)
    if sides.any() and not sides.all():
        near &= sides[:, None] != sides
    np.fill_diagonal(near, False)
    links, tie = near @ copies, np.arange(n)
    while True:
        least = np.minimum(tie, np.where(near, tie, n).min(1))
        if (least == tie).all():
            return links, tie
        tie = least


def _compare_in_blocks(members: DataFrame, column: str, compare_all: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
    """(set_key, links, tie) from all pairs inside each component, block by block.

    ``members`` has component, set_key, copies, the number of blocks and the
    array ``column``, from which ``compare_all`` tells the pairs that are near.
    A member meets every block of its component once, so no task holds more
    than two blocks of a component at a time.
    """
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
    dealt = dealt.select(
        "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).alias("side"), "set_key", "copies", column,
    )
    place = ["component", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        at = None

        def finish() -> pa.RecordBatch:
            keys = np.array([r[0] for r in held])
            links, tie = link_members(compare_all([r[3] for r in held]), np.array([r[1] for r in held]), np.array([r[2] for r in held]))
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(links.astype(np.int64)), pa.array(keys[tie])], names=["set_key", "links", "tie"])

        for batch in batches:
            lists = batch.column(column)
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            groups = zip(*(batch.column(c).to_pylist() for c in place), strict=True)
            rows = zip(*(batch.column(c).to_pylist() for c in ("set_key", "side", "copies")), strict=True)
            for i, (group, row) in enumerate(zip(groups, rows, strict=True)):
                if group != at:
                    if len(held) > 1:
                        yield finish()
                    held, at = [], group
                held.append((*row, values[ends[i] : ends[i + 1]].copy()))
        if len(held) > 1:
            yield finish()
        release_memory()

    return dealt.repartition(*place).sortWithinPartitions(*place).mapInArrow(compare, "set_key long, links long, tie long")


def _with_shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (set_key, doc_id and more) with the shingles of that document."""
    rest = [c for c in wanted.columns if c != "doc_id"]
    texts = docs.select(F.col("doc_id").alias("text_id"), "text")
    rows = texts.join(broadcast_if_small(wanted), F.col("doc_id").eqNullSafe(F.col("text_id"))).select(*rest, "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, counts, keys = shingle_sets(texts_of(piece))
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))
            # A repeated id brings other texts along.
            right = pa.array(keys == piece.column("set_key").to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in rest), lists], names=[*rest, "shingles"]).filter(right)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("text").schema.fields)
    return rows.mapInArrow(cut, f"{schema}, shingles array<long>").dropDuplicates(["set_key"])


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(doc_id, class_id, links) for every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles is at least ``similarity``; ``links`` counts the other
    documents linked to this one, copies included.  Linked documents share a
    class, named by its smallest id.  Null and empty texts have no links and
    are classes of their own.  An empty table gives an empty result.
    """
    space = Workspace(docs.sparkSession, "near-copies")
    described = space.stage(_describe(docs, prefix_length(similarity, recall)), "signatures")
    components = connected_components(_candidate_ties(described, similarity, space)).withColumnRenamed("vertex", "set_key")
    sets = described.groupBy("set_key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"))
    members = space.stage(components.join(sets, "set_key"), "members")
    blocks = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).alias("blocks"))
    members = space.stage(members.join(blocks, "component"), "sized-members")
    found = space.stage(_compare_in_blocks(_with_shingles(docs, members), "shingles", lambda sets: similar_sets(sets, similarity)), "links")
    classes = connected_components(found.filter("set_key != tie").select(F.col("set_key").alias("a"), F.col("tie").alias("b")))
    links = found.groupBy("set_key").agg(F.sum("links").alias("links"))
    facts = space.stage(
        sets.filter("set_key is not null")
        .join(classes.withColumnRenamed("vertex", "set_key"), "set_key", "left")
        .join(links, "set_key", "left")
        .select("set_key", "doc_id", F.coalesce("component", "set_key").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")),
        "sets",
    )
    names = facts.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    named = space.stage(facts.join(names, "class").select("set_key", "class_id", "links"), "classes")
    rows = described.select("doc_id", "set_key")
    return rows.join(named, "set_key", "left").select(
        "doc_id", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def near_copies_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_copy_classes(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
