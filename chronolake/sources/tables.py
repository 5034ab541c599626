"""Read the change logs and control tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronolake.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the declared schema of ``name``.

    Column pruning and filter pushdown reach the Parquet scan, so a job that
    uses two columns reads two columns.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_logs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three change logs: purchase, product_item and purchase_extra_info."""
    return (
        read_table(spark, root, "purchase"),
        read_table(spark, root, "product_item"),
        read_table(spark, root, "purchase_extra_info"),
    )
