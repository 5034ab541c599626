"""Run a plain Python function over the rows of a DataFrame in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows of a narrow table that may be sent to every task.
BROADCAST_ROWS = 1_000_000
# Rows handed to Python objects at a time: long texts must not pile up in a worker.
SLICE_ROWS = 256


def sent_if_small(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A written, narrow table, marked to be sent to every task if it has at most ``most`` rows.

    The other side of a join then stays where it is. A larger table is joined by
    shuffling, with the same result.
    """
    return F.broadcast(table) if table.count() <= most else table


def map_rows(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's rows, given and returned as tuples.

    The function sees the columns of ``df`` in order and yields rows of
    ``schema``. Rows stream through: neither side of the call holds a partition.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                yield from zip(*(column.to_pylist() for column in part.columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in function(rows(batches)):
            held.append(row)
            if len(held) >= 8 * SLICE_ROWS:
                yield to_batch(held)
                held = []
        if held:
            yield to_batch(held)

    def to_batch(held: list[tuple]) -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        arrays = [pa.array(values, field.type) for values, field in zip(columns, arrow_schema, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(run, spark_schema)


def keep_rows(df: DataFrame, columns: list[str], start: Callable[[], Callable[..., bool]]) -> DataFrame:
    """The rows of ``df`` whose values in ``columns`` pass a test; all columns stay as they are.

    ``start`` is called once in each task and returns the test.
    """
    places = [df.columns.index(column) for column in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = start()
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                values = zip(*(part.column(at).to_pylist() for at in places), strict=True)
                yield part.filter(pa.array([passes(*row) for row in values], pa.bool_()))

    return df.mapInArrow(run, df.schema)
