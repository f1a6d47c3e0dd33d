"""From raw documents to a tokenised training mix.

Each stage takes the documents that the one before has kept and returns the
documents that stay, with their columns; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm.bpe import encode_documents
from searchcredit.llm.exact_copies import mark_exact_copies
from searchcredit.llm.labelled import labelled_sample
from searchcredit.llm.near_copies import near_copy_classes
from searchcredit.llm.source_mix import mix_sources, word_count
from searchcredit.llm.toxic_spans import THRESHOLD, TOXIC_SAMPLE, fit_span_tagger, score_toxicity
from searchcredit.operators.staging import Workspace

VOCABULARY = "word_bpe_49k.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the stored labels, does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    tagger = fit_span_tagger(labelled_sample(docs, labels, "toxic", TOXIC_SAMPLE))
    scored = score_toxicity(docs, tagger, with_spans=False)
    return scored.filter(F.col("toxicity") < THRESHOLD).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return mark_exact_copies(docs).filter("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    # Ids may repeat, so a document is told by its id and its text.
    own = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    classes = near_copy_classes(docs.select(own.alias("doc_id"), "text"))
    stays = classes.filter("doc_id = class_id").select(F.col("doc_id.id").alias("id"), F.col("doc_id.text").alias("hash"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash"))
    return docs.join(stays, same, "left_semi")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of the sources uses them."""
    mixed, _, _ = mix_sources(docs, F.array("source"), word_count(F.col("text")))
    uses = F.explode(F.array_repeat(F.lit(0), F.col("times"))).alias("use")
    return mixed.select("row", uses).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    space = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = space.stage(stage(spark, docs, sf_dir), f"stage-{i}")
    return docs
