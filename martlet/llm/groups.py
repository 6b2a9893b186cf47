"""Reading a sorted partition group by group, without one Python call for each group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...], size: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of about `size` bytes that hold whole groups, and where each group starts, and the end.

    Rows must come sorted by the integer columns `keys`. Only a single larger
    group makes a larger table.
    """
    held: list[pa.RecordBatch] = []
    total = 0
    for large in batches:
        step = max(1, int(size * large.num_rows / max(1, large.nbytes)))
        for at in range(0, large.num_rows, step):
            batch = large.slice(at, step)
            if total >= size:
                last = [held[-1].column(k)[-1].as_py() for k in keys]
                new = np.flatnonzero(np.any([np.asarray(batch.column(k)) != v for k, v in zip(keys, last)], axis=0))
                if len(new):
                    yield _bounded([*held, batch.slice(0, new[0])], keys)
                    held, total, batch = [], 0, batch.slice(new[0])
            held.append(batch)
            total += batch.nbytes
    if held:
        yield _bounded(held, keys)


def _bounded(batches: list[pa.RecordBatch], keys: tuple[str, ...]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    changed = np.any([np.diff(np.asarray(table.column(k))) != 0 for k in keys], axis=0)
    return table, np.r_[0, np.flatnonzero(changed) + 1, table.num_rows]
