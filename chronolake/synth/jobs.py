"""Fake-data jobs sized like the logs of a data folder.

Each job takes ``(spark, root)`` and generates a twin of the folder's logs:
as many items, producers and purchases as the real tables hold, with the
generator's own value domains. Sizes and the seed can be given explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.session import fresh_dir
from chronolake.sources import log_files
from chronolake.sources.tables import read_table
from chronolake.synth import generate

SEED = 20210101


def _distinct(spark: SparkSession, root: str, table: str, column: str) -> int:
    return read_table(spark, root, table).agg(F.count_distinct(column)).first()[0]


def synth_product_items(spark: SparkSession, root: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """Fake items, one event each; by default as many as the item log has item ids."""
    n = n or _distinct(spark, root, "product_item", "prod_item_id")
    return generate.product_items(spark, n, seed)


def synth_producer_catalogues(
    spark: SparkSession, root: str, n: int | None = None, producers: int | None = None, seed: int = SEED
) -> DataFrame:
    """Catalogues of 3 to 5 products per fake producer; by default sized like the logs."""
    producers = producers or _distinct(spark, root, "purchase", "producer_id")
    items = synth_product_items(spark, root, n, seed)
    return generate.producer_catalogues(items, producers, seed).select(
        "producer_id", "product_id", "prod_item_id", "prod_item_partition"
    )


def _purchases(spark: SparkSession, root: str, n: int | None, items: int | None, producers: int | None, seed: int):
    n = n or _distinct(spark, root, "purchase", "purchase_id")
    producers = producers or _distinct(spark, root, "purchase", "producer_id")
    item_rows = synth_product_items(spark, root, items, seed)
    catalogues = generate.producer_catalogues(item_rows, producers, seed)
    return item_rows, generate.purchases(spark, n, catalogues, producers, seed)


def synth_purchases(
    spark: SparkSession,
    root: str,
    n: int | None = None,
    items: int | None = None,
    producers: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Fake purchases with final status and release date; by default as many as the purchase log has."""
    return _purchases(spark, root, n, items, producers, seed)[1]


def synth_status_events(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The lifecycle events of the fake purchases."""
    return generate.status_events(synth_purchases(spark, root, seed=seed), seed)


def synth_extra_info(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """One subsidiary event per fake purchase."""
    return generate.extra_info(synth_purchases(spark, root, seed=seed), seed)


def synth_purchase_logs(
    spark: SparkSession,
    root: str,
    n: int | None = None,
    items: int | None = None,
    producers: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Generate items and purchase events, write both logs as CSV, and read the events back."""
    item_rows, purchase_rows = _purchases(spark, root, n, items, producers, seed)
    events = generate.status_events(purchase_rows, seed)
    out = fresh_dir(spark, "synth-logs")
    log_files.write_log_csv(item_rows, f"{out}/product_item")
    log_files.write_log_csv(events, f"{out}/purchase")
    return log_files.read_log_csv(spark, f"{out}/purchase", "purchase")
