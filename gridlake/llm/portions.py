"""Batch a task's rows by byte size so that memory use is independent of Spark's batch size."""

from collections.abc import Callable, Iterable, Iterator

MAX_BATCH_BYTES = 2 * 2**20
# Fixed overhead per item, so that batches of empty items are also bounded.
_ITEM_OVERHEAD_BYTES = 64


def batch_by_size(
    items: Iterable[tuple], size_fn: Callable[[tuple], int]
) -> Iterator[list[tuple]]:
    """Yield batches of consecutive items, each exceeding `MAX_BATCH_BYTES` by at most one item."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item) + _ITEM_OVERHEAD_BYTES
        if batch_bytes >= MAX_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
