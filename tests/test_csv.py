"""Landed CSV parsing, quarantine reasons, and CSV export round trips."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from chronolake.schemas import LANDED_CSV_LINE, LOG_SCHEMAS, PURCHASE
from chronolake.sources import landed_csv, log_files
from chronolake.sources.tables import read_table

ITEM = "landing/product_item/transaction_date=2021-01-01/batch-1.csv"
HEADER = landed_csv.header("product_item")


def _lines(spark, lines):
    return spark.createDataFrame([(ITEM, n + 1, line) for n, line in enumerate(lines)], LANDED_CSV_LINE)


def test_parses_quotes_blanks_bom_and_carriage_returns(spark):
    lines = [
        "﻿" + HEADER + "\r",
        '"5","1","2","3","4.50","2020-01-01T10:00:00","2020-01-01"\r',
        "6,  2 ,2,3,4.5,2020-01-01 10:00:00.123456,2020-01-01",
        "",
        HEADER,
        "7,1,,3,4,2020-01-02T00:00:00,2020-01-02",
    ]
    rows = landed_csv.typed_rows(_lines(spark, lines), "product_item").orderBy("line_number").collect()
    assert [(r.prod_item_id, r.prod_item_partition, r.product_id, r.purchase_value) for r in rows] == [
        (5, 1, 2, Decimal("4.50")),
        (6, 2, 2, Decimal("4.50")),
        (7, 1, None, Decimal("4.00")),
    ]
    assert rows[1].transaction_datetime == dt.datetime(2020, 1, 1, 10, 0, 0, 123456)
    assert landed_csv.quarantine(_lines(spark, lines), "product_item").count() == 0


def test_quarantine_reasons(spark):
    lines = [
        HEADER,
        "1,1,2,3,4.5",  # too few fields
        "1,1,2,3,4.5,2020-01-01T10:00:00,2020-01-01,extra",  # too many fields
        "１２３,1,2,3,4.5,2020-01-01T10:00:00,2020-01-01",  # full-width digits, made up for the test
        "1,1,2,3,4.555,2020-01-01T10:00:00,2020-01-01",  # three fraction digits
        "1,1,2,3,4.5,2020-02-30T10:00:00,2020-02-30",  # impossible date
        "1,1,2,3,4.5,2020-01-01T24:00:00,2020-01-01",  # impossible time
        "NaN,1,2,3,4.5,2020-01-01T10:00:00,2020-01-01",
    ]
    got = sorted((r.line_number, r.reason) for r in landed_csv.quarantine(_lines(spark, lines), "product_item").collect())
    assert got == [(2, "field_count"), (3, "field_count"), (4, "bad_value"), (5, "bad_value"), (6, "bad_value"), (7, "bad_value"), (8, "bad_value")]


def test_every_content_line_is_parsed_or_quarantined(spark, small):
    lines = read_table(spark, small, "landed_csv_line")
    parsed = sum(landed_csv.typed_rows(lines, log).count() for log in landed_csv.CSV_LOGS)
    bad = landed_csv.quarantine(lines).count()
    content = lines.rdd.filter(
        lambda r: r.line.rstrip("\r").lstrip("﻿").strip(" \t") != ""
        and r.line.rstrip("\r").lstrip("﻿") not in (landed_csv.header("purchase"), landed_csv.header("product_item"))
    ).count()
    assert parsed + bad == content


def test_csv_export_round_trip_keeps_text(spark):
    # Made-up rows with awkward text for the test.
    rows = [
        (1, 1, 1, 1, 1, dt.date(2021, 1, 1), None, 1, Decimal("1.50"), ' APROVADA\t', dt.datetime(2021, 1, 1, 1, 2, 3, 4), dt.date(2021, 1, 1)),
        (2, None, None, None, None, None, None, None, None, 'a,"b"', dt.datetime(2021, 1, 1), dt.date(2021, 1, 1)),
        (3, 0, 0, 0, 0, dt.date(2021, 1, 1), dt.date(2021, 1, 2), 0, Decimal("0.00"), "", dt.datetime(2021, 1, 1), dt.date(2021, 1, 1)),
        (4, 0, 0, 0, 0, dt.date(2021, 1, 1), None, 0, Decimal("12.00"), "no break", dt.datetime(2021, 1, 1), dt.date(2021, 1, 1)),
    ]
    df = spark.createDataFrame(rows, PURCHASE)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/purchase"
    log_files.write_log_csv(df, path)
    back = log_files.read_log_csv(spark, path, "purchase")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(rows, key=lambda r: r[0])


def test_partitioned_log_round_trip(spark, small):
    log = read_table(spark, small, "purchase_extra_info")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/extra"
    log_files.write_partitioned_log(log, path)
    back = log_files.read_partitioned_log(spark, path, "purchase_extra_info")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, log.collect()), key=str)


def test_exported_fields_with_blanks_at_their_ends_are_quoted(spark, tmp_path):
    values = [" a", "a\t", "a b", "", None, 'say "x"', "1,2", "\u00a0n"]
    rows = [(k, 1, value, None, None) for k, value in enumerate(values)]
    path = str(tmp_path / "extra")
    log_files.write_log_csv(spark.createDataFrame(rows, LOG_SCHEMAS["purchase_extra_info"]).coalesce(1), path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines[0] == "purchase_id,purchase_partition,subsidiary,transaction_datetime,transaction_date"
    fields = ['" a"', '"a\t"', "a b", '""', "", '"say ""x"""', '"1,2"', '"\u00a0n"']
    assert sorted(lines[1:]) == sorted(f"{k},1,{field},," for k, field in enumerate(fields))
    back = log_files.read_log_csv(spark, path, "purchase_extra_info").orderBy("purchase_id").collect()
    assert [r.subsidiary for r in back] == values


def test_lines_written_by_a_standard_csv_writer_parse_back(spark):
    import csv
    import io
    import random

    from chronolake.schemas import PURCHASE

    rng = random.Random(7)
    alphabet = 'ab ,"x\t'
    rows, lines = [], [landed_csv.header("purchase")]
    for n in range(200):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 8))).strip(" \t") or "s"
        row = (
            3000000000 + n, rng.choice([None, 3]), rng.randint(-5, 999999), 5000000001, 4,
            dt.date(2021, 1, 1) + dt.timedelta(days=rng.randint(0, 400)), rng.choice([None, dt.date(2021, 2, 3)]),
            rng.randint(1, 99), Decimal(rng.randint(0, 10**6)) / 100, text,
            dt.datetime(2021, 1, 1, rng.randint(0, 23), rng.randint(0, 59), rng.randint(0, 59), rng.choice([0, 5, 123456])),
            dt.date(2021, 1, 1),
        )
        rows.append(row)
        buf = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        fields = ["" if v is None else (v.isoformat(sep=rng.choice(["T", " "])) if isinstance(v, dt.datetime) else str(v)) for v in row]
        csv.writer(buf, quoting=quoting, lineterminator="").writerow(fields)
        line = buf.getvalue()
        if quoting == csv.QUOTE_ALL:
            # A NULL is an empty, unquoted field.
            line = ",".join('' if f == '""' else f for f in _split_quoted(line))
        lines.append(line + rng.choice(["", "\r"]))
    df = spark.createDataFrame(
        [("landing/purchase/transaction_date=2021-01-01/batch-9.csv", k + 1, l) for k, l in enumerate(lines)], LANDED_CSV_LINE
    )
    assert landed_csv.quarantine(df, "purchase").count() == 0
    parsed = landed_csv.typed_rows(df, "purchase").orderBy("line_number").select(*PURCHASE.fieldNames()).collect()
    assert [tuple(r) for r in parsed] == rows


def _split_quoted(line: str) -> list[str]:
    """Split a line whose fields are all quoted back into its quoted fields."""
    out, cur, inside = [], "", False
    for ch in line:
        if ch == '"':
            inside = not inside
        if ch == "," and not inside:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out


def test_long_quoted_fields_empty_first_fields_and_carriage_returns(spark):
    from chronolake.sources.landed_csv import parse_lines

    item = "1,2,3,4,5.00,2021-01-01 00:00:00,2021-01-01"
    purchase = '1,2,3,4,5,2021-01-01,,6,7.00,"{}",2021-01-01 00:00:00,2021-01-01'
    lines = [
        ("product_item", 2, item + "\r", None),
        ("product_item", 3, item + "\r\r", "bad_value"),
        ("product_item", 4, item + "\u0085", "bad_value"),
        ("product_item", 5, item[1:], None),
        ("product_item", 6, item + ",", "field_count"),
        ("purchase", 2, purchase.format("a, " * 350_000), None),
        ("purchase", 3, purchase.format('say ""x"", twice'), None),
    ]
    frame = spark.createDataFrame(
        [(f"landing/{log}/transaction_date=2021-01-01/batch-1.csv", n, line) for log, n, line, _ in lines],
        "file_name string, line_number long, line string",
    )
    for log in ("product_item", "purchase"):
        found = {r["line_number"]: r for r in parse_lines(frame, log).collect()}
        assert {n: r["reason"] for n, r in found.items()} == {n: reason for name, n, _, reason in lines if name == log}
    assert len(found[2]["purchase_status"]) == 1_050_000
    assert found[3]["purchase_status"] == 'say "x", twice'
