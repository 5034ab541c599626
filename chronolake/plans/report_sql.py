"""DuckDB statements of what the jobs in :mod:`chronolake.plans.jobs` return, for cross-checking.

Each constant is plain SQL over views named after the tables, with the jobs'
default parameters, written from the definitions rather than from the Spark
plans: histories are rebuilt date by date, snapshots with ``row_number``.
Outputs that carry ``row_hash`` are absent, because the fingerprint is
Spark's own hash function.
"""

from __future__ import annotations

from chronolake.operators.history_sql import (
    APPLIED_DATES_SQL,
    ITEM_ORDER,
    extra_info_snapshot_sql,
    history_by_date_sql,
    product_item_snapshot_sql,
    purchase_snapshot_sql,
    purchase_state_sql,
)
from chronolake.plans.jobs import AS_OF_DATE, AUDITED_PURCHASE, MERGE_DATE, SNAPSHOT_DATE

_D = SNAPSHOT_DATE.isoformat()
_M = MERGE_DATE.isoformat()
_X = AS_OF_DATE.isoformat()
_LAST_RUN = "(SELECT max(ref_date) FROM run_calendar)"

TRACKED = (
    "buyer_id, producer_id, product_id, subsidiary, purchase_status, order_date, release_date, "
    "purchase_total_value, item_quantity, purchase_value"
)

PURCHASE_SNAPSHOT_SQL = purchase_snapshot_sql(_D)
PRODUCT_ITEM_SNAPSHOT_SQL = product_item_snapshot_sql(_D)
EXTRA_INFO_SNAPSHOT_SQL = extra_info_snapshot_sql(_D)
PURCHASE_STATE_SQL = purchase_state_sql(_D)


def _snapshot_on_last_run(sql_for_date) -> str:
    # The snapshot builders take an ISO date literal; rebuild with a subquery bound instead.
    return sql_for_date("9999-12-31").replace("DATE '9999-12-31'", _LAST_RUN)


ITEMS_PER_PRODUCT_SQL = f"""
SELECT product_id, list_sort(list(DISTINCT prod_item_id)) AS prod_item_ids, count(*)::BIGINT AS item_count
FROM ({_snapshot_on_last_run(product_item_snapshot_sql)}) GROUP BY product_id
"""

ORPHAN_REFERENCES_SQL = f"""
WITH p AS ({_snapshot_on_last_run(purchase_snapshot_sql)}),
i AS ({_snapshot_on_last_run(product_item_snapshot_sql)}),
x AS ({_snapshot_on_last_run(extra_info_snapshot_sql)})
SELECT 'missing_item' AS reason, purchase_id, purchase_partition, prod_item_id, prod_item_partition FROM p
WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.prod_item_id = p.prod_item_id AND i.prod_item_partition = p.prod_item_partition)
UNION ALL
SELECT 'missing_extra_info', purchase_id, purchase_partition, prod_item_id, prod_item_partition FROM p
WHERE NOT EXISTS (SELECT 1 FROM x WHERE x.purchase_id = p.purchase_id AND x.purchase_partition = p.purchase_partition)
UNION ALL
SELECT 'orphan_extra_info', purchase_id, purchase_partition, NULL::BIGINT, NULL::BIGINT FROM x
WHERE NOT EXISTS (SELECT 1 FROM p WHERE x.purchase_id = p.purchase_id AND x.purchase_partition = p.purchase_partition)
"""

LATE_ARRIVAL_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS log, transaction_date, count(*)::BIGINT AS late_rows,
       max(transaction_date - CAST(transaction_datetime AS DATE))::INTEGER AS max_lag_days
FROM {t} WHERE transaction_date > CAST(transaction_datetime AS DATE) GROUP BY transaction_date"""
    for t in ("purchase", "product_item", "purchase_extra_info")
)

_PAYLOAD = {
    "purchase": "purchase_id, purchase_partition, buyer_id, prod_item_id, prod_item_partition, order_date, "
    "release_date, producer_id, purchase_total_value, purchase_status",
    "product_item": "prod_item_id, prod_item_partition, product_id, item_quantity, purchase_value",
    "purchase_extra_info": "purchase_id, purchase_partition, subsidiary",
}

DUPLICATE_EVENT_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS log, (SELECT count(*) FROM {t})::BIGINT AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS repeated_rows,
       (SELECT coalesce(sum(k - 1), 0) FROM (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM {t})
          GROUP BY {_PAYLOAD[t]}))::BIGINT AS resent_rows"""
    for t in ("purchase", "product_item", "purchase_extra_info")
)

DISTINCT_PRODUCTS_SQL = "SELECT count(DISTINCT product_id)::BIGINT AS distinct_products FROM product_item"

_H = history_by_date_sql()
_H_BEFORE_M = history_by_date_sql(_M)

CLASSIFY_CHANGES_SQL = f"""
WITH s AS ({purchase_state_sql(_M)}),
h AS (SELECT * FROM ({_H_BEFORE_M}) WHERE valid_from <= DATE '{_M}' AND (valid_to > DATE '{_M}' OR valid_to IS NULL))
SELECT s.purchase_id,
       CASE WHEN h.purchase_id IS NULL THEN 'NEW'
            WHEN struct_pack({", ".join(f"s.{c.strip()}" for c in TRACKED.split(","))})
                 IS DISTINCT FROM struct_pack({", ".join(f"h.{c.strip()}" for c in TRACKED.split(","))}) THEN 'CHANGED'
            ELSE 'UNCHANGED' END AS change_type
FROM s LEFT JOIN h ON s.purchase_id = h.purchase_id
"""

MERGE_ACTIONS_SQL = f"""
WITH c AS ({CLASSIFY_CHANGES_SQL})
SELECT purchase_id, change_type, 'CLOSE' AS merge_action FROM c WHERE change_type = 'CHANGED'
UNION ALL
SELECT purchase_id, change_type, 'OPEN' FROM c WHERE change_type IN ('NEW', 'CHANGED')
"""

ENTITY_HISTORY_SQL = f"""
SELECT purchase_id, valid_from, valid_to, is_current, buyer_id, release_date, purchase_total_value
FROM ({_H}) WHERE purchase_id = {AUDITED_PURCHASE} ORDER BY valid_from
"""

DAILY_CHANGES_SQL = f"""
WITH h AS (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY purchase_id) AS is_first FROM ({_H})),
e AS (
  SELECT valid_from AS d, 1 AS o, CASE WHEN is_first THEN 1 ELSE 0 END AS f, 0 AS c FROM h
  UNION ALL SELECT valid_to, 0, 0, 1 FROM h WHERE valid_to IS NOT NULL
)
SELECT d AS change_date, sum(o)::BIGINT AS opened, sum(f)::BIGINT AS first_versions, sum(c)::BIGINT AS closed
FROM e GROUP BY d
"""

RUN_CHANGE_SUMMARY_SQL = f"""
WITH h AS ({_H}),
d AS ({APPLIED_DATES_SQL}),
firsts AS (SELECT purchase_id, min(valid_from) AS first_from FROM h GROUP BY purchase_id)
SELECT d.ref_date,
       (SELECT count(*) FROM firsts WHERE first_from = d.ref_date)::BIGINT AS new_count,
       (SELECT count(*) FROM h WHERE valid_to = d.ref_date)::BIGINT AS changed_count,
       ((SELECT count(*) FROM firsts WHERE first_from < d.ref_date)
        - (SELECT count(*) FROM h WHERE valid_to = d.ref_date))::BIGINT AS unchanged_count
FROM d
"""

LATE_SUBSIDIARY_VERSIONS_SQL = f"""
WITH h AS ({_H}),
f AS (SELECT purchase_id, min(valid_from) AS first_from FROM h GROUP BY purchase_id),
firstnull AS (SELECT f.* FROM f JOIN h ON h.purchase_id = f.purchase_id AND h.valid_from = f.first_from WHERE h.subsidiary IS NULL),
filled AS (SELECT purchase_id, min(valid_from) AS filled_from FROM h WHERE subsidiary IS NOT NULL GROUP BY purchase_id)
SELECT n.purchase_id, n.first_from AS first_valid_from, l.filled_from, h.subsidiary,
       (l.filled_from - n.first_from)::INTEGER AS delay_days
FROM firstnull n JOIN filled l ON l.purchase_id = n.purchase_id
JOIN h ON h.purchase_id = n.purchase_id AND h.valid_from = l.filled_from
"""

_VIEW_COLUMNS = (
    "purchase_id, buyer_id, producer_id, product_id, subsidiary, purchase_status, order_date, release_date, "
    "purchase_total_value, item_quantity, purchase_value"
)

CURRENT_GMV_VIEW_SQL = f"""
SELECT {_VIEW_COLUMNS}, valid_from AS effective_since FROM ({_H}) WHERE is_current AND release_date IS NOT NULL
"""

DAILY_GMV_BY_SUBSIDIARY_SQL = f"""
SELECT release_date AS gmv_date, subsidiary, CAST(sum(purchase_total_value) AS DECIMAL(28,2)) AS gmv,
       count(DISTINCT purchase_id)::BIGINT AS qty_purchases
FROM ({CURRENT_GMV_VIEW_SQL}) GROUP BY release_date, subsidiary
ORDER BY gmv_date DESC, subsidiary ASC NULLS FIRST
"""

DAILY_GMV_AS_OF_SQL = f"""
SELECT release_date AS gmv_date, subsidiary, CAST(sum(purchase_total_value) AS DECIMAL(28,2)) AS gmv,
       count(DISTINCT purchase_id)::BIGINT AS qty_purchases
FROM ({_H}) WHERE valid_from <= DATE '{_X}' AND (valid_to > DATE '{_X}' OR valid_to IS NULL) AND release_date IS NOT NULL
GROUP BY release_date, subsidiary ORDER BY gmv_date DESC, subsidiary ASC NULLS FIRST
"""

GMV_AS_OF_REPORT_SQL = f"""
WITH h AS (SELECT * FROM ({_H}) WHERE order_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31' AND release_date IS NOT NULL)
SELECT 'em 31/03/2021' AS momento, CAST(sum(purchase_total_value) AS DECIMAL(28,2)) AS gmv FROM h
WHERE valid_from <= DATE '2021-03-31' AND (valid_to > DATE '2021-03-31' OR valid_to IS NULL)
UNION ALL
SELECT 'hoje', CAST(sum(purchase_total_value) AS DECIMAL(28,2)) FROM h WHERE is_current
"""

GMV_RESTATEMENT_BY_ORDER_DATE_SQL = f"""
WITH h AS (SELECT * FROM ({_H}) WHERE release_date IS NOT NULL),
sides AS (
  SELECT order_date, purchase_total_value AS a, NULL::DECIMAL(18,2) AS n FROM h
  WHERE valid_from <= DATE '{_D}' AND (valid_to > DATE '{_D}' OR valid_to IS NULL)
  UNION ALL
  SELECT order_date, NULL, purchase_total_value FROM h WHERE is_current
)
SELECT order_date, CAST(sum(a) AS DECIMAL(28,2)) AS gmv_as_of, CAST(sum(n) AS DECIMAL(28,2)) AS gmv_now,
       CAST(coalesce(sum(n), 0) - coalesce(sum(a), 0) AS DECIMAL(29,2)) AS restated
FROM sides GROUP BY order_date
"""


def _top_producers(source: str) -> str:
    return f"""
SELECT producer_id, CAST(sum(purchase_total_value) AS DECIMAL(28,2)) AS total_value FROM ({source})
WHERE order_date >= DATE '2021-01-01' AND order_date < DATE '2022-01-01' AND release_date IS NOT NULL
GROUP BY producer_id ORDER BY total_value DESC NULLS LAST, producer_id ASC NULLS LAST LIMIT 50
"""


TOP_PRODUCERS_2021_SQL = _top_producers("SELECT * FROM purchase")
TOP_PRODUCERS_SNAPSHOT_SQL = _top_producers(_snapshot_on_last_run(purchase_snapshot_sql))


def _top_products(pairs: str) -> str:
    return f"""
SELECT producer_id, product_id, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY producer_id ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST) AS rn
  FROM (SELECT producer_id, product_id, CAST(sum(purchase_total_value) AS DECIMAL(28,2)) AS total_revenue
        FROM ({pairs}) GROUP BY producer_id, product_id)
) WHERE rn <= 2 ORDER BY producer_id ASC NULLS LAST, total_revenue DESC NULLS LAST, product_id ASC NULLS LAST
"""


TOP_PRODUCTS_PER_PRODUCER_SQL = _top_products(
    """SELECT p.producer_id, i.product_id, p.purchase_total_value FROM purchase p
       JOIN product_item i ON p.prod_item_id = i.prod_item_id AND p.prod_item_partition = i.prod_item_partition
       WHERE p.release_date IS NOT NULL"""
)

TOP_PRODUCTS_PER_PRODUCER_SNAPSHOT_SQL = _top_products(
    f"""SELECT p.producer_id, i.product_id, p.purchase_total_value
        FROM ({_snapshot_on_last_run(purchase_snapshot_sql)}) p
        JOIN ({_snapshot_on_last_run(product_item_snapshot_sql)}) i
          ON p.prod_item_id = i.prod_item_id AND p.prod_item_partition = i.prod_item_partition
        WHERE p.release_date IS NOT NULL"""
)

_PAID_2021 = "order_date >= DATE '2021-01-01' AND order_date < DATE '2022-01-01' AND release_date IS NOT NULL"

REVENUE_LOG_VS_SNAPSHOT_SQL = f"""
WITH l AS (SELECT producer_id, sum(purchase_total_value) AS t FROM purchase WHERE {_PAID_2021} GROUP BY producer_id),
s AS (SELECT producer_id, sum(purchase_total_value) AS t FROM ({_snapshot_on_last_run(purchase_snapshot_sql)})
      WHERE {_PAID_2021} GROUP BY producer_id)
SELECT coalesce(l.producer_id, s.producer_id) AS producer_id, CAST(l.t AS DECIMAL(28,2)) AS log_total,
       CAST(s.t AS DECIMAL(28,2)) AS snapshot_total,
       CAST(coalesce(l.t, 0) - coalesce(s.t, 0) AS DECIMAL(29,2)) AS excess
FROM l FULL JOIN s ON l.producer_id IS NOT DISTINCT FROM s.producer_id
"""


PRODUCER_GMV_RESTATEMENT_SQL = f"""
WITH h AS (SELECT * FROM ({_H}) WHERE release_date IS NOT NULL),
sides AS (
  SELECT producer_id, purchase_total_value AS a, NULL::DECIMAL(18,2) AS n FROM h
  WHERE valid_from <= DATE '{_D}' AND (valid_to > DATE '{_D}' OR valid_to IS NULL)
  UNION ALL
  SELECT producer_id, NULL, purchase_total_value FROM h WHERE is_current
)
SELECT producer_id, CAST(sum(a) AS DECIMAL(28,2)) AS gmv_as_of, CAST(sum(n) AS DECIMAL(28,2)) AS gmv_now,
       CAST(coalesce(sum(n), 0) - coalesce(sum(a), 0) AS DECIMAL(29,2)) AS restated
FROM sides GROUP BY producer_id
"""

_TRACKED_NAMES = [c.strip() for c in TRACKED.split(",")]

FIELD_CHANGE_TRAIL_SQL = f"""
WITH l AS (
  SELECT *, row_number() OVER w AS k, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in _TRACKED_NAMES)}
  FROM ({_H}) WINDOW w AS (PARTITION BY purchase_id ORDER BY valid_from)
)
""" + " UNION ALL ".join(
    f"""SELECT purchase_id, valid_from AS change_date, '{c}' AS column_name, CAST(old_{c} AS VARCHAR) AS old_value,
       CAST({c} AS VARCHAR) AS new_value FROM l WHERE k > 1 AND {c} IS DISTINCT FROM old_{c}"""
    for c in _TRACKED_NAMES
)

GMV_ADJUSTMENT_LEDGER_SQL = f"""
WITH h AS (SELECT *, coalesce(purchase_total_value, 0) AS v FROM ({_H}) WHERE release_date IS NOT NULL),
e AS (
  SELECT release_date, subsidiary, valid_from AS d, v, 1 AS n FROM h
  UNION ALL SELECT release_date, subsidiary, valid_to, -v, -1 FROM h WHERE valid_to IS NOT NULL
)
SELECT CAST(date_trunc('month', release_date) AS DATE) AS gmv_month, subsidiary,
       CAST(date_trunc('month', d) AS DATE) AS booked_month, CAST(sum(v) AS DECIMAL(28,2)) AS booked, sum(n)::BIGINT AS purchases
FROM e GROUP BY 1, 2, 3
"""

HISTORY_AS_RECEIVED_SQL = history_by_date_sql(as_received=True)

REBUILD_DRIFT_BY_DATE_SQL = f"""
WITH d AS ({APPLIED_DATES_SQL}),
r AS (SELECT d.ref_date, h.*, struct_pack({TRACKED}) AS t FROM d JOIN ({HISTORY_AS_RECEIVED_SQL}) h
      ON h.valid_from <= d.ref_date AND (h.valid_to > d.ref_date OR h.valid_to IS NULL)),
b AS (SELECT d.ref_date, h.*, struct_pack({TRACKED}) AS t FROM d JOIN ({_H}) h
      ON h.valid_from <= d.ref_date AND (h.valid_to > d.ref_date OR h.valid_to IS NULL)),
rs AS (SELECT ref_date, sum(purchase_total_value) AS g FROM r WHERE release_date IS NOT NULL GROUP BY ref_date),
bs AS (SELECT ref_date, sum(purchase_total_value) AS g FROM b WHERE release_date IS NOT NULL GROUP BY ref_date),
c AS (SELECT coalesce(r.ref_date, b.ref_date) AS ref_date, count(*) AS n
      FROM r FULL JOIN b ON r.ref_date = b.ref_date AND r.purchase_id = b.purchase_id
      WHERE r.purchase_id IS NULL OR b.purchase_id IS NULL OR r.t IS DISTINCT FROM b.t GROUP BY 1)
SELECT d.ref_date, CAST(rs.g AS DECIMAL(28,2)) AS gmv_received, CAST(bs.g AS DECIMAL(28,2)) AS gmv_rebuilt,
       CAST(coalesce(bs.g, 0) - coalesce(rs.g, 0) AS DECIMAL(29,2)) AS drift, coalesce(c.n, 0)::BIGINT AS changed_purchases
FROM d LEFT JOIN rs ON d.ref_date = rs.ref_date LEFT JOIN bs ON d.ref_date = bs.ref_date LEFT JOIN c ON d.ref_date = c.ref_date
"""

PURCHASE_VALUE_RECONCILIATION_SQL = f"""
WITH p AS (SELECT purchase_id, prod_item_id AS pi, prod_item_partition AS pp, purchase_total_value
           FROM ({purchase_snapshot_sql("9999-12-31")})),
o AS (SELECT purchase_id, min(transaction_datetime) AS ordered_at FROM purchase GROUP BY purchase_id),
j AS (
  SELECT p.*, o.ordered_at, CAST(i.purchase_value * i.item_quantity AS DECIMAL(38,2)) AS expected_value,
         row_number() OVER (PARTITION BY p.purchase_id ORDER BY {ITEM_ORDER}) AS rn
  FROM p JOIN o ON p.purchase_id = o.purchase_id
  LEFT JOIN product_item i ON i.prod_item_id = p.pi AND i.prod_item_partition = p.pp AND i.transaction_datetime <= o.ordered_at
)
SELECT purchase_id, pi AS prod_item_id, pp AS prod_item_partition, ordered_at, purchase_total_value, expected_value,
       CAST(purchase_total_value - expected_value AS DECIMAL(38,2)) AS difference
FROM j WHERE rn = 1 AND purchase_total_value IS DISTINCT FROM expected_value
"""

SUBSIDIARY_DELAY_DISTRIBUTION_SQL = f"""
SELECT delay_days, count(*)::BIGINT AS purchases FROM ({LATE_SUBSIDIARY_VERSIONS_SQL}) GROUP BY delay_days
"""
