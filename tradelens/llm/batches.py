"""Feeding texts to Python functions in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 2_000_000
# Longer texts are cut between words into parts of about this many characters.
PART_CHARS = 500_000


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about `max_bytes` of `column`, and one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(
    frame: DataFrame,
    text_column: str,
    new: dict[str, DataType],
    make: Callable[[], Callable[[list[str | None]], list]],
) -> DataFrame:
    """Append columns computed from a text column, keeping every row and other column.

    `make` runs once in each task and returns the function that maps a list of
    texts to one sequence of values for each new column. Columns of `frame`
    that bear a new column's name, in any case, are replaced.
    """
    taken = {name.lower() for name in new}
    frame = frame.drop(*[c for c in frame.columns if c.lower() in taken])
    schema = StructType(frame.schema.fields + [StructField(n, t) for n, t in new.items()])
    n_old = len(frame.columns)
    position = frame.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = make()
        types = [to_arrow_type(t) for t in new.values()]
        for batch in batches:
            names = [*batch.schema.names[:n_old], *new]
            for part in slices(batch, batch.schema.names[position]):
                columns = compute(part.column(position).to_pylist())
                made = [c if isinstance(c, pa.Array) else pa.array(c, type=t)
                        for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=names)

    return frame.mapInArrow(run, schema)


def word_parts(text: str, size: int = PART_CHARS) -> list[str]:
    """Cut a long text before single blanks between words, where every tokenizer begins a token."""
    parts, start = [], 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while 0 < cut < len(text) - 1 and (text[cut - 1].isspace() or text[cut + 1].isspace()):
            cut = text.find(" ", cut + 1)
        if cut < 0 or cut >= len(text) - 1:
            break
        parts.append(text[start:cut])
        start = cut
    return [*parts, text[start:]]
