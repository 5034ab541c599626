"""Parse landed CSV lines into typed change-log rows, setting bad lines aside.

Landed files arrive as raw lines (``file_name``, ``line_number``, ``line``), the
log named by the path segment after ``landing/``. Parsing is per line and
stateless, so the same column expressions serve a batch read and a stream:

* one trailing carriage return is dropped, and on line 1 a byte-order mark;
* blank lines and lines equal to the log's header are skipped;
* a line splits at commas with double-quote quoting (``""`` is a quote inside
  a quoted field); blanks around a field are ignored; an empty field is NULL;
* integers are ASCII digits with an optional minus; dates are real ISO dates;
  timestamps are a date, ``T`` or a blank, ``hh:mm:ss`` and up to six fraction
  digits; money has at most two fraction digits and fits ``decimal(18,2)``.

A line with the wrong number of fields is quarantined with reason
``field_count``; one with any unparsable field with reason ``bad_value``.
Everything is built from Spark column functions (regular expressions and
``try_cast``), so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.schemas import LOG_SCHEMAS

LANDING_PREFIX = "landing/"
CSV_LOGS = ("purchase", "product_item")

# A quoted or unquoted field with its comma. A line gets a comma in front first, so
# that every field has one. The possessive loops neither back up nor, for runs
# without quotes, go deeper with the length of the field.
_FIELD = r',[ \t]*+("[^"]*+(?:""[^"]*+)*+"(?=[ \t]*+(?:,|\z))|[^,]*+)'
_INTEGER = r"^-?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
_MONEY = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

QUARANTINE_COLUMNS = ["file_name", "line_number", "log", "line", "reason"]


def header(log: str) -> str:
    """The header line of a landed file of ``log``: its columns in table order."""
    return ",".join(LOG_SCHEMAS[log].fieldNames())


def typed_schema(log: str) -> T.StructType:
    """Schema of parsed rows: the file and line, then the log's columns."""
    return T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType()), *LOG_SCHEMAS[log].fields]
    )


def log_of(file_name: Column) -> Column:
    """The log a landed file belongs to: the path segment after ``landing/``."""
    return F.regexp_extract(file_name, r"^landing/([^/]+)/", 1)


def _clean_line() -> Column:
    no_cr = F.regexp_replace(F.col("line"), r"\r\z", "")
    return F.when(F.col("line_number") == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def _unquote(raw: Column) -> Column:
    """Strip enclosing quotes and undouble inner quotes; an empty field is NULL."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.replace(F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(raw), F.lit(""))


def _typed(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(value, ok) for one field: the typed value and whether the text is valid."""
    if isinstance(data_type, T.LongType):
        value = F.when(text.rlike(_INTEGER), text.try_cast(T.LongType()))
    elif isinstance(data_type, T.DateType):
        value = F.when(text.rlike(_DATE), text.try_cast(T.DateType()))
    elif isinstance(data_type, T.TimestampNTZType):
        value = F.when(text.rlike(_TIMESTAMP), text.try_cast(T.TimestampNTZType()))
    elif isinstance(data_type, T.DecimalType):
        value = F.when(text.rlike(_MONEY), text.try_cast(data_type))
    else:
        return text, F.lit(True)
    return value, text.isNull() | value.isNotNull()


def parse_lines(lines: DataFrame, log: str) -> DataFrame:
    """Parse the lines of ``log``'s landed files.

    Returns every non-blank, non-header line with ``_ok`` (parsed), ``reason``
    (NULL when parsed), the cleaned and raw line, and the typed columns.
    """
    schema = LOG_SCHEMAS[log]
    mine = lines.where(F.col("file_name").startswith(f"{LANDING_PREFIX}{log}/"))
    cleaned = mine.withColumn("_clean", _clean_line())
    content = cleaned.where(
        (F.trim(F.col("_clean"), F.lit(" \t")) != "") & (F.col("_clean") != F.lit(header(log)))
    ).withColumn("_fields", F.regexp_extract_all(F.concat(F.lit(","), F.col("_clean")), F.lit(_FIELD), 1))
    n = len(schema.fields)
    names = schema.fieldNames()
    # Staged projections: each field's text is computed once and then typed,
    # which keeps the generated code of every stage small.
    texts = content.select(
        "file_name",
        "line_number",
        "line",
        (F.size("_fields") == n).alias("_count_ok"),
        *[_unquote(F.trim(F.get(F.col("_fields"), i), F.lit(" \t"))).alias(f"_t{i}") for i in range(n)],
    )
    typed, oks = [], []
    for i, field in enumerate(schema.fields):
        value, ok = _typed(F.col(f"_t{i}"), field.dataType)
        typed.append(value.cast(field.dataType).alias(field.name))
        oks.append(ok.alias(f"_ok{i}"))
    values = texts.select("file_name", "line_number", "line", "_count_ok", *typed, *oks)
    all_ok = F.col("_ok0")
    for i in range(1, n):
        all_ok = all_ok & F.col(f"_ok{i}")
    parsed = values.select(
        "file_name",
        "line_number",
        "line",
        *[F.when(F.col("_count_ok"), F.col(c)).alias(c) for c in names],
        F.when(~F.col("_count_ok"), F.lit("field_count")).when(~all_ok, F.lit("bad_value")).alias("reason"),
    )
    return parsed.withColumn("_ok", F.col("reason").isNull())


def typed_rows(lines: DataFrame, log: str) -> DataFrame:
    """Good lines of ``log`` as ``file_name``, ``line_number`` and the log's columns."""
    parsed = parse_lines(lines, log)
    return parsed.where("_ok").select("file_name", "line_number", *LOG_SCHEMAS[log].fieldNames())


def quarantine(lines: DataFrame, log: str | None = None) -> DataFrame:
    """Lines that are neither blank nor a header and fail parsing, with the reason."""
    logs = (log,) if log else CSV_LOGS
    parts = [
        parse_lines(lines, name).where(~F.col("_ok")).select(
            "file_name", "line_number", F.lit(name).alias("log"), "line", "reason"
        )
        for name in logs
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
