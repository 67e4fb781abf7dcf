"""Arrow batches cut into parts, so that a task holds the results of few texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS_AT_ONCE = 1000


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `ROWS_AT_ONCE`, without copying them."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)
