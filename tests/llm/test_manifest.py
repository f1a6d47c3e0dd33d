"""Merkle proofs against a plain recursive construction."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from searchcredit.llm.manifest import check_rows, folded_root, row_digest, with_proofs

SCHEMA = "doc_id long, lang string, text string, root map<string,int>"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def build(nodes):
    """Top of a tree, and the siblings of each of its leaves, level by level."""
    ways, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    ways[leaf] += [nodes[j] for j in run if j != i]
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], ways


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[1], []).append(leaf_of(row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: build(groups[g]) for g in names}
    root, above = build([trees[g][0] for g in names])
    return sorted((leaf, trees[g][0], root, "".join(way + above[k])) for k, g in enumerate(names) for leaf, way in zip(groups[g], trees[g][1], strict=True))


def made_up(sizes):
    rng = random.Random(len(sizes))
    rows = [(i, g, rng.choice(["Text", "", None, "é" * 50]), {"a": 1}) for g, n in sizes.items() for i in rng.sample(range(10**6), n)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {None: 9}, {"en": 1, None: 1}, {"b": 65, "é": 1, "a": 600, None: 7, "": 3}, {f"l{i}": i % 4 + 1 for i in range(80)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = made_up(sizes)
    rows += rows[:2]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest(*map(F.col, ("doc_id", "lang", "text"))))
    joined = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    out = with_proofs(docs).withColumn("folded", folded_root(F.col("leaf"), F.col("path"))).withColumn("siblings", joined).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.siblings) for r in out) == expected(rows)
    assert all(r.folded == r.root for r in out)


def test_changed_rows_are_told(spark):
    rows = made_up({"en": 40, None: 5}) + [(None, None, None, None)]
    columns = ["doc_id", "lang", "text"]
    docs = spark.createDataFrame(rows, SCHEMA).drop("root")
    proofs = with_proofs(docs.withColumn("leaf", row_digest(*map(F.col, columns))))
    root = proofs.first()["root"]
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.concat(F.coalesce("text", F.lit("")), F.lit("!"))).otherwise(F.col("text")))
    added = spark.createDataFrame([(-1, "en", "new")], "doc_id long, lang string, text string")
    out = check_rows(changed.union(added), proofs.select("doc_id", "leaf", "path"), root, columns).collect()
    assert len(out) == len(rows) + 1
    assert all(r.verified == (r.doc_id is None or (r.doc_id % 2 == 1 and r.doc_id > 0)) for r in out)


def test_empty_table(spark):
    out = with_proofs(spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("")))
    assert out.count() == 0 and {"subroot", "root", "path"} <= set(out.columns)
