"""Fixed-size Arrow batching, to keep a task's memory use independent of its row count."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in batches of exactly ``batch_size``; the last may be shorter, and none is empty."""
    buffer, remaining = [], batch_size
    for batch in batches:
        while len(batch):
            buffer.append(batch[:remaining])
            batch = batch[remaining:]
            remaining = remaining - len(buffer[-1])
            if not remaining:
                full_batch = _concat_batches(buffer)
                buffer = []
                remaining = batch_size
                yield full_batch
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    columns = zip(*(batch.columns for batch in batches))
    return pa.record_batch(
        list(map(pa.concat_arrays, columns)), schema=batches[0].schema
    )
