"""Plain-SQL statements of what the history operators compute, for cross-checking.

They are written for DuckDB over views named after the tables (purchase,
product_item, purchase_extra_info, run_calendar) and follow the definitions
directly: a snapshot per applied date, joined and compared date by date. That
is quadratic in the number of dates, which is fine for checking small data and
is exactly what the Spark operators avoid.
"""

from __future__ import annotations

# Tie-break order of a snapshot, per log: event time, load date, then the
# remaining columns in table order, NULL lowest.
PURCHASE_ORDER = (
    "transaction_datetime DESC, transaction_date DESC, purchase_partition DESC NULLS LAST, "
    "buyer_id DESC NULLS LAST, prod_item_id DESC NULLS LAST, prod_item_partition DESC NULLS LAST, "
    "order_date DESC NULLS LAST, release_date DESC NULLS LAST, producer_id DESC NULLS LAST, "
    "purchase_total_value DESC NULLS LAST, purchase_status DESC NULLS LAST"
)
ITEM_ORDER = (
    "transaction_datetime DESC, transaction_date DESC, product_id DESC NULLS LAST, "
    "item_quantity DESC NULLS LAST, purchase_value DESC NULLS LAST"
)
EXTRA_ORDER = "transaction_datetime DESC, transaction_date DESC, subsidiary DESC NULLS LAST"

APPLIED_DATES_SQL = """
SELECT ref_date FROM (
  SELECT ref_date, max(ref_date) OVER (ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM run_calendar
) WHERE prev_max IS NULL OR ref_date > prev_max
"""


def purchase_snapshot_sql(ref_date: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY {PURCHASE_ORDER}) AS rn
  FROM purchase WHERE transaction_date <= DATE '{ref_date}'
) WHERE rn = 1
"""


def product_item_snapshot_sql(ref_date: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY prod_item_id, prod_item_partition ORDER BY {ITEM_ORDER}) AS rn
  FROM product_item WHERE transaction_date <= DATE '{ref_date}'
) WHERE rn = 1
"""


def extra_info_snapshot_sql(ref_date: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY purchase_id, purchase_partition ORDER BY {EXTRA_ORDER}) AS rn
  FROM purchase_extra_info WHERE transaction_date <= DATE '{ref_date}'
) WHERE rn = 1
"""


def purchase_state_sql(ref_date: str) -> str:
    return f"""
SELECT p.purchase_id, p.purchase_partition, p.buyer_id, p.producer_id, i.product_id, x.subsidiary,
       p.purchase_status, p.order_date, p.release_date, p.purchase_total_value, i.item_quantity,
       i.purchase_value, p.transaction_date, p.transaction_datetime
FROM ({purchase_snapshot_sql(ref_date)}) p
LEFT JOIN ({product_item_snapshot_sql(ref_date)}) i
  ON p.prod_item_id = i.prod_item_id AND p.prod_item_partition = i.prod_item_partition
LEFT JOIN ({extra_info_snapshot_sql(ref_date)}) x
  ON p.purchase_id = x.purchase_id AND p.purchase_partition = x.purchase_partition
"""


RECEIVED_PURCHASES_SQL = """
(SELECT e.*, r.received_at FROM purchase e LEFT JOIN (SELECT DISTINCT * FROM purchase_receipt) r
 ON e.purchase_id = r.purchase_id AND e.transaction_datetime = r.transaction_datetime)
"""
RECEIVED_IN_TIME = "(t.received_at IS NULL OR t.received_at < d.ref_date + INTERVAL 30 HOUR)"


def _ranked(table: str, keys: str, order: str, dates: str, seen: str = "true") -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT d.ref_date AS d, t.*, row_number() OVER (PARTITION BY d.ref_date, {keys} ORDER BY {order}) AS rn
  FROM ({dates}) d JOIN {table} t ON t.transaction_date <= d.ref_date AND {seen}
) WHERE rn = 1
"""


def history_by_date_sql(before: str | None = None, as_received: bool = False) -> str:
    """The history over the applied dates (only those before ``before`` if given), date by date.

    The state of each purchase on each applied date; rows equal to the
    previous date's dropped; each interval closed by the next version's start.
    With ``as_received`` a date sees only purchase events received in time.
    """
    dates = APPLIED_DATES_SQL if before is None else f"SELECT * FROM ({APPLIED_DATES_SQL}) WHERE ref_date < DATE '{before}'"
    source, seen = (RECEIVED_PURCHASES_SQL, RECEIVED_IN_TIME) if as_received else ("purchase", "true")
    return f"""
WITH p AS ({_ranked(source, "purchase_id", PURCHASE_ORDER, dates, seen)}),
i AS ({_ranked("product_item", "prod_item_id, prod_item_partition", ITEM_ORDER, dates)}),
x AS ({_ranked("purchase_extra_info", "purchase_id, purchase_partition", EXTRA_ORDER, dates)}),
s AS (
  SELECT p.d, p.purchase_id, p.purchase_partition, p.buyer_id, p.producer_id, i.product_id, x.subsidiary,
         p.purchase_status, p.order_date, p.release_date, p.purchase_total_value, i.item_quantity,
         i.purchase_value, p.transaction_date, p.transaction_datetime
  FROM p
  LEFT JOIN i ON i.d = p.d AND p.prod_item_id = i.prod_item_id AND p.prod_item_partition = i.prod_item_partition
  LEFT JOIN x ON x.d = p.d AND p.purchase_id = x.purchase_id AND p.purchase_partition = x.purchase_partition
),
l AS (
  SELECT *, lag(struct_pack(buyer_id, producer_id, product_id, subsidiary, purchase_status, order_date,
                            release_date, purchase_total_value, item_quantity, purchase_value))
              OVER (PARTITION BY purchase_id ORDER BY d) AS prev_t,
            row_number() OVER (PARTITION BY purchase_id ORDER BY d) AS k
  FROM s
),
v AS (
  SELECT * FROM l
  WHERE k = 1 OR prev_t IS DISTINCT FROM struct_pack(buyer_id, producer_id, product_id, subsidiary,
        purchase_status, order_date, release_date, purchase_total_value, item_quantity, purchase_value)
)
SELECT purchase_id, purchase_partition, buyer_id, producer_id, product_id, subsidiary, purchase_status,
       order_date, release_date, purchase_total_value, item_quantity, purchase_value,
       d AS valid_from, lead(d) OVER (PARTITION BY purchase_id ORDER BY d) AS valid_to,
       lead(d) OVER (PARTITION BY purchase_id ORDER BY d) IS NULL AS is_current,
       transaction_date, transaction_datetime
FROM v
"""


HISTORY_BY_DATE_SQL = history_by_date_sql()
