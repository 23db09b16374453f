"""Prepares the documents of a corpus for training: five stages, each over what the one before it kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deanery.llm.packing import packed
from deanery.llm.passages import without_passages
from deanery.llm.rule_outliers import kept_by_rules
from deanery.llm.secret_scan import without_secrets
from deanery.llm.simhash import first_of_groups
from deanery.session import shared_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the fixed rules or whose rule statistics are anomalous."""
    return kept_by_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group of near copies."""
    return first_of_groups(docs)


def repeated_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes from every text the long passages that also occur elsewhere; texts without one stay as they are.

    A document of which nothing is left stays, with an empty text.
    """
    found = without_passages(docs)
    text = F.when(F.col("left.n_removed") > 0, F.col("left.text")).otherwise(F.col("doc.text"))
    return found.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets in every text."""
    return without_secrets(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts every text into token ids and places them in fixed-length training sequences."""
    return packed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("substring dedup", repeated_substrings),
    ("secret scans", secrets),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to ``documents``; each stage's output is a table of its own in the shared folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
