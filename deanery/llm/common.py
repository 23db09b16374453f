"""What the corpus jobs share: reading the tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deanery.session import shared_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The id and whole text of every document; a missing text is an empty one."""
    return spark.read.parquet(f"{folder}/documents.parquet").selectExpr("doc_id", "coalesce(text, '') AS text")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so later readers do not repeat the work."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
