"""A Merkle manifest: one digest for a whole dataset, and a proof for every row.

Rows are the leaves of one tree per group, such as a language.  Every run of
eight neighbouring nodes becomes one node above, and the groups' top nodes are
the leaves of a last tree, whose root stands for the dataset.  Whoever holds
the root can check a single row with its proof: the siblings on its way up.

Proofs come from pointer jumping.  Every node holds the siblings on the way to
an ancestor.  Joining the nodes with themselves appends the ancestor's own way
and doubles the distance, so a tree of n levels takes about log n joins.  Rows
of one run share their way from the run upwards, so only runs take part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.operators.ordering import with_position
from searchcredit.operators.staging import Workspace, broadcast_if_small

RUN = 8
_TOP = 0  # the tree above all groups; groups count from 1


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each led by its length in bytes; null is told from empty."""

    def framed(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(path, leaf, lambda at, step: F.sha2(F.concat(step["before"], at, step["after"]), 256))


def _above(size: Column) -> Column:
    return F.ceil(size / RUN).cast("long")


def _node(tree: Column, level: Column, place: Column, size: Column) -> Column:
    """Name of a node.  The only node of its level is a leaf of the tree above."""
    top = (size == 1) & (tree != _TOP)
    parts = {"tree": F.when(top, _TOP).otherwise(tree), "level": F.when(top, 0).otherwise(level), "place": F.when(top, tree - 1).otherwise(place)}
    return F.struct(*(value.cast("long").alias(name) for name, value in parts.items()))


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _step(digests: Column, i: Column) -> Column:
    """The digests before and after the one at index ``i`` of its run."""
    return F.struct(_joined(F.slice(digests, 1, i)).alias("before"), _joined(F.slice(digests, i + 2, F.lit(RUN))).alias("after"))


def _grow(nodes: DataFrame, level: int, size: int, space: Workspace, name: str) -> tuple[list[DataFrame], list[DataFrame]]:
    """Runs of all levels above ``nodes``, and the top nodes of their trees.

    ``size`` is the number of nodes in the largest tree.
    """
    runs, tops = [], [nodes.filter("size = 1")]
    while size > 1:
        run = nodes.filter("size > 1").groupBy("tree", F.expr(f"place div {RUN}").alias("place"), "size")
        run = run.agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).getField("digest").alias("digests"))
        run = space.stage(run.withColumn("level", F.lit(level)), f"{name}-{level}")
        runs.append(run)
        nodes = run.select("tree", "place", _above(F.col("size")).alias("size"), F.sha2(_joined(F.col("digests")), 256).alias("digest"))
        tops.append(nodes.filter("size = 1"))
        level, size = level + 1, -(-size // RUN)
    return runs, tops


def _pointers(runs: list[DataFrame]) -> DataFrame:
    """(node, up, path): every node of the runs with its parent and its siblings."""
    size, at = F.col("size"), F.col("place") * RUN + F.col("i")
    each = reduce(DataFrame.unionByName, runs).select("*", F.posexplode("digests").alias("i", "digest"))
    return each.select(
        _node(F.col("tree"), F.col("level"), at, size).alias("node"),
        _node(F.col("tree"), F.col("level") + 1, F.col("place"), _above(size)).alias("up"),
        F.array(_step(F.col("digests"), F.col("i"))).alias("path"),
    )


def _ways_to_root(pointers: DataFrame, root: Column, levels: int, space: Workspace) -> DataFrame:
    """``pointers`` with the whole way to the root as ``path``."""
    distance = 1
    while distance < levels:
        # Only nodes this far above the lowest ones can be ancestors here.
        ancestors = pointers.filter(f"node.tree = {_TOP} or node.level > {distance}")
        ancestors = ancestors.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"))
        ancestors = broadcast_if_small(ancestors, ancestors.count() * distance * RUN)
        far = pointers.filter(F.col("up") != root).join(ancestors, "up")
        far = far.select("node", F.col("next").alias("up"), F.concat("path", "rest").alias("path"))
        pointers = space.stage(pointers.filter(F.col("up") == root).union(far), f"ways-{distance}")
        distance *= 2
    return pointers


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the siblings from leaf to root.

    ``leaf`` holds the digest of each row.  Leaves of a group ascend by
    ``order``, nulls first, and rows of the same order by their digest; groups
    ascend by name, null first.  ``path`` lists (before, after) level by level:
    the digests left and right of the row's own ancestor, joined.  A group of
    one row has that row's leaf as its subroot, and a single row in all is the
    root itself, with an empty path.  Input columns named like a result column
    are replaced.  An empty table gives an empty result.
    """
    space = Workspace(rows.sparkSession, "manifest")
    kept = [rows[c] for c in rows.columns if c not in ("subroot", "root", "path")]
    given = rows.select(F.struct(*kept).alias("row"), rows[group].alias("group"), rows[order].alias("order"), rows[leaf].alias("leaf"))
    # Rows of the same order and digest get a number, as one task would sort them all otherwise.
    given = space.stage(given.withColumn("uid", F.monotonically_increasing_id()), "leaves")
    placed = with_position(given, [F.asc_nulls_first("group"), F.asc_nulls_first("order"), F.asc("leaf"), F.asc("uid")], kind="long")
    groups = placed.groupBy("group").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("rows"))
    groups = space.stage(with_position(groups, [F.col("first")], "tree", "long"), "groups")
    largest, trees = groups.agg(F.max("rows"), F.count(F.lit(1))).first()
    if not trees:
        nothing = "subroot string, root string, path array<struct<before:string,after:string>>"
        return given.select("row.*", *(F.lit(None).cast(c.split(" ", 1)[1]).alias(c.split(" ", 1)[0]) for c in nothing.split(", ")))

    named = groups.withColumnRenamed("group", "name")
    leaves = placed.join(broadcast_if_small(named, trees), F.col("group").eqNullSafe(F.col("name")))
    run = F.expr(f"(position - first) div {RUN}").alias("place")
    runs = leaves.groupBy("tree", run, "rows").agg(F.collect_list(F.struct("position", "leaf", "row")).alias("members"))
    # Positions differ by less than a run; other columns may be of kinds that cannot be compared.
    members = F.array_sort("members", lambda a, b: (a["position"] - b["position"]).cast("int"))
    runs = runs.select("tree", "place", "rows", _above(F.col("rows")).alias("size"), members.alias("members"))
    own = F.col("members.leaf")
    digest = F.when(F.col("rows") == 1, own[0]).otherwise(F.sha2(_joined(own), 256))
    runs = space.stage(runs.withColumn("digest", digest), "runs")

    inner, tops = _grow(runs.select("tree", "place", "size", "digest"), 1, -(-largest // RUN), space, "level")
    subroots = space.stage(reduce(DataFrame.unionByName, tops).select("tree", F.col("digest").alias("subroot")), "subroots")
    tops = subroots.select(F.lit(_TOP).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(trees).alias("size"), F.col("subroot").alias("digest"))
    outer, last = _grow(tops, 0, trees, space, "top")
    root = reduce(DataFrame.unionByName, last).first()["digest"]

    node = _node(F.col("tree"), F.lit(1), F.col("place"), F.col("size"))
    runs = runs.withColumn("node", node)
    none = F.array().cast("array<struct<before:string,after:string>>")
    if inner or outer:
        top = _node(F.lit(_TOP), F.lit(len(outer)), F.lit(0), F.lit(1))
        ways = _ways_to_root(space.stage(_pointers(inner + outer), "pointers"), top, len(inner) + len(outer), space)
        runs = runs.join(ways.select("node", "path"), "node", "left")
    else:
        runs = runs.withColumn("path", none)
    runs = runs.join(broadcast_if_small(subroots, trees), "tree")
    each = runs.select("rows", "subroot", F.coalesce("path", none).alias("way"), own.alias("leaves"), F.posexplode("members").alias("i", "member"))
    path = F.when(F.col("rows") == 1, F.col("way")).otherwise(F.concat(F.array(_step(F.col("leaves"), F.col("i"))), F.col("way")))
    return each.select("member.row.*", "subroot", F.lit(root).alias("root"), path.alias("path"))


def check_rows(rows: DataFrame, proofs: DataFrame, root: str, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Every row of ``rows`` with ``verified``: whether its proof leads to ``root``.

    ``proofs`` holds ``key``, ``leaf`` and ``path`` as stored with the manifest.
    A row without a proof, or whose ``columns`` have changed, is not verified.
    """
    known = proofs.select(proofs[key].alias("proof_key"), F.col("leaf").alias("proof_leaf"), "path").dropDuplicates(["proof_key", "proof_leaf"])
    leaf = row_digest(*(rows[c] for c in columns))
    held = rows.select(F.struct(*(rows[c] for c in rows.columns if c != "verified")).alias("row"), rows[key].alias("key"), leaf.alias("leaf"))
    same = F.col("key").eqNullSafe(F.col("proof_key")) & (F.col("leaf") == F.col("proof_leaf"))
    verified = F.coalesce(folded_root(F.col("leaf"), F.col("path")) == root, F.lit(False))
    return held.join(known, same, "left").select("row.*", verified.alias("verified"))
