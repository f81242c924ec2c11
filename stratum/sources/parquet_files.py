"""Whole Parquet files as rows of a DataFrame, for tables with very many rows.

Spark's own Parquet writer takes values one at a time. Where a task forms its rows as Arrow
batches, :func:`parquet_files` encodes them column by column, and a table that is copied
unchanged needs no decoding at all. :func:`write_files` stores such files through Spark, so
that they go to any file system it can write, and retried tasks leave no second copy.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ROWS = 1_000_000
# A file is closed beyond either size.
FILE_BYTES = 64 << 20
FILE_ROWS = 16_000_000
# The four bytes that every Parquet file ends with.
MAGIC = "PAR1"


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += len(batch)
        if rows >= GROUP_ROWS:
            yield pa.Table.from_batches(waiting)
            waiting, rows = [], 0
    if rows:
        yield pa.Table.from_batches(waiting)


def parquet_files(batches: Iterable[pa.RecordBatch], ascending: str) -> Iterator[pa.RecordBatch]:
    """Encode rows as Parquet files; the long column ``ascending`` is stored by its differences."""
    out = writer = None
    rows = 0

    def closed() -> pa.RecordBatch:
        writer.close()
        return pa.RecordBatch.from_pydict({"content": pa.array([out.getvalue()], pa.binary())})

    for group in _groups(batches):
        if writer is None:
            out, rows = io.BytesIO(), 0
            writer = pq.ParquetWriter(
                out,
                group.schema,
                use_dictionary=[name for name in group.schema.names if name != ascending],
                column_encoding={ascending: "DELTA_BINARY_PACKED"},
                store_decimal_as_integer=True,
                store_schema=False,
            )
        writer.write_table(group, row_group_size=len(group))
        rows += len(group)
        if out.tell() >= FILE_BYTES or rows >= FILE_ROWS:
            yield closed()
            writer = None
    if writer is not None:
        yield closed()


def write_files(files: DataFrame, path: str) -> None:
    """Store each ``content`` of ``files``, a whole Parquet file, as a file in the new folder ``path``.

    Spark writes text as the bytes it is given and a separator after each row: here, the
    bytes that end the file.
    """
    body = F.expr(f"substring(content, 1, octet_length(content) - {len(MAGIC)})").cast("string")
    options = {"lineSep": MAGIC, "maxRecordsPerFile": 1, "compression": "none"}
    files.select(body.alias("value")).write.options(**options).text(path)
