"""Declared schemas of the change logs, the history and the control tables.

Every table is read with one of these schemas and never inferred, so an empty
folder, a CSV file or a partitioned Parquet table all come back with the same
column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(28, 2)
DIFF_MONEY = T.DecimalType(29, 2)

PURCHASE = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("purchase_partition", T.LongType()),
        T.StructField("buyer_id", T.LongType()),
        T.StructField("prod_item_id", T.LongType()),
        T.StructField("prod_item_partition", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("producer_id", T.LongType()),
        T.StructField("purchase_total_value", MONEY),
        T.StructField("purchase_status", T.StringType()),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("transaction_date", T.DateType()),
    ]
)

PRODUCT_ITEM = T.StructType(
    [
        T.StructField("prod_item_id", T.LongType()),
        T.StructField("prod_item_partition", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("item_quantity", T.LongType()),
        T.StructField("purchase_value", MONEY),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("transaction_date", T.DateType()),
    ]
)

PURCHASE_EXTRA_INFO = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("purchase_partition", T.LongType()),
        T.StructField("subsidiary", T.StringType()),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("transaction_date", T.DateType()),
    ]
)

PURCHASE_RECEIPT = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

LANDED_CSV_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RUN_CALENDAR = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("ref_date", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)

QUALITY_RULE = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("min_value", T.StringType()),
        T.StructField("max_value", T.StringType()),
        T.StructField("value_set", T.ArrayType(T.StringType())),
        T.StructField("mostly", T.DecimalType(3, 2)),
    ]
)

# The ten columns whose change opens a new version of a purchase.
TRACKED_COLUMNS = [
    "buyer_id",
    "producer_id",
    "product_id",
    "subsidiary",
    "purchase_status",
    "order_date",
    "release_date",
    "purchase_total_value",
    "item_quantity",
    "purchase_value",
]

PURCHASE_STATE = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("purchase_partition", T.LongType()),
        T.StructField("buyer_id", T.LongType()),
        T.StructField("producer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("subsidiary", T.StringType()),
        T.StructField("purchase_status", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("purchase_total_value", MONEY),
        T.StructField("item_quantity", T.LongType()),
        T.StructField("purchase_value", MONEY),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
    ]
)

GMV_HIST = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("purchase_partition", T.LongType()),
        T.StructField("buyer_id", T.LongType()),
        T.StructField("producer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("subsidiary", T.StringType()),
        T.StructField("purchase_status", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("purchase_total_value", MONEY),
        T.StructField("item_quantity", T.LongType()),
        T.StructField("purchase_value", MONEY),
        T.StructField("row_hash", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
    ]
)

HISTORY_COLUMNS = GMV_HIST.fieldNames()

RULE_RESULT = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("missing_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("mostly", T.DecimalType(3, 2)),
        T.StructField("success", T.BooleanType()),
    ]
)

LOG_SCHEMAS = {
    "purchase": PURCHASE,
    "product_item": PRODUCT_ITEM,
    "purchase_extra_info": PURCHASE_EXTRA_INFO,
}

# Entity key of each change log.
LOG_KEYS = {
    "purchase": ["purchase_id"],
    "product_item": ["prod_item_id", "prod_item_partition"],
    "purchase_extra_info": ["purchase_id", "purchase_partition"],
}

TABLE_SCHEMAS = {
    **LOG_SCHEMAS,
    "purchase_receipt": PURCHASE_RECEIPT,
    "landed_csv_line": LANDED_CSV_LINE,
    "run_calendar": RUN_CALENDAR,
    "quality_rule": QUALITY_RULE,
    "gmv_hist": GMV_HIST,
}
