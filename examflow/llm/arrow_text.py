"""Text columns inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Texts copied out of a column at a time.
AT_ONCE = 256
#: Rows of a batch that a task works on, and returns, at a time.
PART_ROWS = 1000


def in_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that memory does not follow the length of ten thousand texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(start, PART_ROWS)


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The column's texts as UTF-8 bytes, a few in memory at a time; a null is an empty text."""
    texts = column.cast(pa.binary())
    for start in range(0, len(texts), AT_ONCE):
        for value in texts.slice(start, AT_ONCE).to_pylist():
            yield b"" if value is None else value
