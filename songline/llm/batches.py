"""Arrow batches cut by the bytes of their texts, so that memory doesn't follow the row count."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20


def by_bytes(batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut each batch into runs of rows with about ``limit`` bytes of text in ``column``.

    A row longer than the limit forms a run of its own. Nulls count as no bytes. Every row comes
    out exactly once and in order.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)
