"""Erase buyers from tables that name them, leaving every other value as it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.functions.fingerprint import row_hash


def erase_buyers(table: DataFrame, buyers: DataFrame) -> DataFrame:
    """``table`` with ``buyer_id`` NULL where it is one of ``buyers`` (column ``buyer_id``).

    A history's fingerprints of these rows are computed anew, so that they no
    longer depend on the erased id. No row is added, removed or merged.
    """
    listed = buyers.select(F.col("buyer_id").cast("long").alias("_erased")).where("_erased is not null").distinct()
    marked = table.join(listed, table.buyer_id == listed._erased, "left").withColumn(
        "buyer_id", F.when(F.col("_erased").isNull(), F.col("buyer_id"))
    )
    if "row_hash" in table.columns:
        marked = marked.withColumn("row_hash", F.when(F.col("_erased").isNull(), F.col("row_hash")).otherwise(row_hash()))
    return marked.select(*table.columns)
