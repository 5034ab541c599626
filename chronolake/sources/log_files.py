"""Write change logs as load-date partitioned Parquet tables and as CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.schemas import LOG_SCHEMAS

# ISO formats of exported CSV files: dates, and timestamps with six fraction digits.
CSV_DATE_FORMAT = "yyyy-MM-dd"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# What a text must hold for its field to be quoted: white space at an end, or a comma, a
# quote or a line end anywhere. An empty text is quoted too, to tell it from NULL.
CSV_QUOTED = r'(?U)^\s|\s\z|[,"\r\n]|^\z'

CSV_READ_OPTIONS = {
    "header": "true",
    "dateFormat": CSV_DATE_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    # An unquoted empty field is NULL and a quoted one the empty string: the
    # parser hands unquoted empties over as the null marker and quoted ones as
    # the empty value, so the marker must differ from the empty string.
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_partitioned_log(log: DataFrame, path: str) -> None:
    """Store ``log`` unchanged as Parquet partitioned by ``transaction_date``.

    Rows are clustered by the partition column first, so each task writes few
    partition folders and each folder gets few files. A load date with many
    rows is split over several tasks.
    """
    log.hint("rebalance", "transaction_date").write.partitionBy("transaction_date").parquet(path)


def read_partitioned_log(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a partitioned log back with its declared schema and column order."""
    schema = LOG_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class VersionedLog:
    """A log partitioned by load date whose rows can be replaced: each version is a folder of its own."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.root, self.name = spark, root.rstrip("/"), name
        self._Path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        # Versions that this object wrote; it removes no others.
        self._own: list[str] = []

    def versions(self) -> list[str]:
        """Complete versions, oldest first. Spark marks a folder as complete when all its files are there."""
        found = self._fs.globStatus(self._Path(f"{self.root}/version=*/_SUCCESS")) or []
        return sorted(status.getPath().getParent().toString() for status in found)

    def replace(self, log: DataFrame) -> None:
        """Write ``log`` as the next version. Readers see it once it is complete."""
        known = self.versions()
        number = int(known[-1].rpartition("=")[2]) + 1 if known else 1
        path = f"{self.root}/version={number:010d}"
        write_partitioned_log(log, path)
        self._own.append(path)

    def read(self) -> DataFrame:
        return read_partitioned_log(self.spark, self.versions()[-1], self.name)

    def remove_older(self) -> None:
        """Remove the versions before the newest that this object wrote."""
        while len(self._own) > 1:
            self._fs.delete(self._Path(self._own.pop(0)), True)


def partition_counts(log: DataFrame, name: str) -> DataFrame:
    """Rows stored per load-date partition of a log."""
    return log.groupBy("transaction_date").agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(name).alias("log"), "transaction_date", "row_count"
    )


def _csv_field(name: str, data_type: T.DataType) -> Column:
    """A column as the text of a CSV field; NULL is an empty field."""
    value = F.col(name)
    if isinstance(data_type, T.TimestampNTZType):
        value = F.date_format(value, CSV_TIMESTAMP_FORMAT)
    elif isinstance(data_type, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        value = F.when(value.rlike(CSV_QUOTED), quoted).otherwise(value)
    return F.coalesce(value.cast("string"), F.lit(""))


def write_log_csv(log: DataFrame, path: str) -> None:
    """Write ``log`` as CSV files with a header, ISO dates and timestamps and two-decimal money.

    Lines are built from column expressions: Spark's own CSV writer doesn't
    quote fields for blanks at their ends, which other readers then drop. Each
    task writes one file, headed by the column names; a log without rows has no
    lines at all.
    """
    line = F.concat_ws(",", *[_csv_field(f.name, f.dataType) for f in log.schema.fields])
    # The lower 33 bits count the rows of a task.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)) == 0
    log.select(F.when(first, F.concat(F.lit(",".join(log.columns) + "\n"), line)).otherwise(line).alias("value")).write.text(path)


def read_log_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files of a log with its declared schema; malformed files fail the read."""
    reader = spark.read.schema(LOG_SCHEMAS[name])
    for key, value in CSV_READ_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(path)
