"""Columns computed from a text column in Arrow batches, beside the columns already there."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType


def append_columns(frame: DataFrame, column: str, fields: str, start: Callable[[], Callable],
                   keep_input: bool = True, rows: int | None = None) -> DataFrame:
    """``frame`` with the columns that ``fields`` declares, computed from ``column``.

    ``start`` runs once per task and returns a function from an Arrow array of
    values to one list (or Arrow array) per declared field.  Columns of
    ``frame`` that carry a declared name are replaced; all others pass through,
    but for ``column`` itself without ``keep_input``.  ``rows`` bounds how many
    values are worked on, and returned, at a time.
    """
    added = StructType.fromDDL(fields)
    names = {name.lower() for name in added.fieldNames()}
    if not keep_input:
        names.add(column.lower())
    kept = [field for field in frame.schema.fields if field.name.lower() not in names]
    source = frame.select(*[F.col(f"`{field.name}`") for field in kept], F.col(f"`{column}`").alias("__input"))
    schema = StructType(kept + added.fields)
    arrow_types = [_arrow_type(field.dataType) for field in added.fields]
    out_names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in (whole.slice(at, rows) for whole in batches for at in range(0, whole.num_rows, rows or whole.num_rows)):
            made = work(batch.column(batch.num_columns - 1))
            made = [value if isinstance(value, pa.Array) else pa.array(value, kind)
                    for value, kind in zip(made, arrow_types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], out_names)

    return source.mapInArrow(run, schema)


def _arrow_type(data_type) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(data_type)


def as_bytes(values: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text counts as empty."""
    return [value or b"" for value in values.cast(pa.binary()).to_pylist()]
