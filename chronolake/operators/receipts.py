"""When each purchase event became known to the daily load, from the times of receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A load starts at 06:00 on the day after its date, so many hours after that date began.
LOAD_START_HOURS = 30


def with_known_date(purchase: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add ``known_date``, the first date whose load sees the row.

    A load sees rows with a load date up to its own that were received before it
    started. A row without a receipt time counts as received in time.
    """
    received = receipts.groupBy(
        F.col("purchase_id").alias("_r_id"), F.col("transaction_datetime").alias("_r_time")
    ).agg(F.min("received_at").alias("_received"))
    joined = purchase.join(
        received,
        (purchase.purchase_id == received._r_id) & (purchase.transaction_datetime == received._r_time),
        "left",
    )
    # The first midnight later than the receipt less those hours.
    waited = F.to_date(F.col("_received") - F.make_dt_interval(hours=F.lit(LOAD_START_HOURS)))
    return joined.select(*purchase.columns, F.greatest("transaction_date", F.date_add(waited, 1)).alias("known_date"))
