"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from: a quarter, told by the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: dict[int, int], max_chars: int = 100_000
) -> list[tuple[str, int]]:
    """(text, label) of at most ``per_class`` documents of each class.

    Documents are chosen by a hash of their id, so reruns agree.  Labels of
    held-out documents, null labels and null ids are left out; of a repeated
    id the larger label counts.  Texts above ``max_chars`` are not learnt
    from, which bounds what reaches the driver.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = None
    for value, most in per_class.items():
        part = known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select("doc_id", "text").filter(F.length("text") <= max_chars)
    rows = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "label").collect()
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: (r.doc_id, r.text))]
