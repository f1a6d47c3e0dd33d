"""Connected components of a large sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.operators.staging import Workspace


def _min_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a vertex on the least vertex around it."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _min_neighbour(both).select("u", F.least("u", "low").alias("low"))
    return both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang every smaller neighbour of a vertex, and the vertex, on the least."""
    low = _min_neighbour(links)
    moved = links.join(low, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low.select("u", F.col("low").alias("v")))


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of ``links`` (a, b).

    The component is named by its smallest vertex.  Alternating large-star
    and small-star rounds turn each component into a star around it; long
    chains shrink geometrically, so a chain of n links takes about log n
    rounds.  Rounds go on until nothing changes.  Links with a null end are
    ignored; a vertex without links does not appear.
    """
    space = Workspace(links.sparkSession, "components")
    oriented = links.filter("a is not null and b is not null").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    )
    given = space.stage(oriented.distinct(), "given")
    loops = given.filter("u = v")
    current = space.stage(given.filter("u > v"), "links-0")
    before, step = _signature(current), 0
    while before[0]:
        step += 1
        half = space.stage(_large_star(current).distinct(), f"half-{step}")
        current = space.stage(_small_star(half).distinct(), f"links-{step}")
        space.drop(f"links-{step - 1}", f"half-{step}")
        after = _signature(current)
        if after == before:
            break
        before = after
    hubs = current.select(F.col("v").alias("u"), "v")
    return (
        current.union(hubs)
        .union(loops)
        .groupBy(F.col("u").alias("vertex"))
        .agg(F.min("v").alias("component"))
    )
