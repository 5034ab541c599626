"""Read the corpus tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``: documents, pages, benchmark, labels or conversations."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
