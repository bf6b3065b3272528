"""Helpers for running numpy code over texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Most text bytes that one step works on; a longer single text is worked on alone.
CHUNK_BYTES = 2_000_000


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds at most ``limit`` bytes each."""
    start = size = 0
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    for row, length in enumerate(lengths):
        if size + length > limit and row > start:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if batch.num_rows > start:
        yield batch.slice(start)


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    text_column: str = "text",
) -> DataFrame:
    """Apply ``work`` to the rows in chunks of bounded text size; ``work`` returns a whole batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, text_column):
                yield work(chunk)

    return rows.mapInArrow(run, schema)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts' UTF-8 bytes; a null text has none."""
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()
