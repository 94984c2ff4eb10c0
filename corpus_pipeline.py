"""Turns crawled documents into token ids for training, one written stage after the other.

Toxic documents go, one document of each near-duplicate group stays, documents
that hold benchmark items go, secrets are masked, and the rest is encoded.
Documents are told apart by ``doc_id``; rows that repeat an id are one document
and stay or go together, and rows without an id are never near-duplicates or
leaks. Extra columns are carried along up to the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import byte_bpe, decontamination, secrets, simhash, toxicity
from tillstar.llm.tables import read_table, stored

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that the toxicity model, trained on the labelled ones, rejects."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(docs, labels)
    return docs.filter(toxicity.scores(spark, F.col("text"), model) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate component."""
    groups = simhash.near_duplicates(docs)
    return docs.join(stored(groups.filter("doc_id != component_id").select("doc_id")), "doc_id", "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that contain an item of the benchmark."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(stored(leaks.select("doc_id").distinct()), "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts and updates the character counts."""
    masked = docs.withColumn("text", secrets.redacted(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text.

    The vocabulary is byte_bpe_50k.json in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    bpe = byte_bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return byte_bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), bpe, decoded="decoded").select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes_exactly"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a corpus folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
