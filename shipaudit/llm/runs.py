"""Groups of consecutive rows in a stream of Arrow batches.

After ``repartition(keys).sortWithinPartitions(keys)`` the rows of a group
arrive one after the other, so a task can work group by group while it holds
only one group and the current batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def _changes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Rows at which another group begins, the first row not counted."""
    new = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
    for key in keys:
        values = table[key].combine_chunks().to_numpy(zero_copy_only=False)
        new |= values[1:] != values[:-1]
    return np.flatnonzero(new) + 1


def groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each run of rows with equal ``keys``, which hold no nulls."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held and any(held[-1][k][held[-1].num_rows - 1] != table[k][0] for k in keys):
            yield pa.concat_tables(held).combine_chunks()
            held = []
        cuts = [0, *_changes(table, keys).tolist(), table.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a:
                yield pa.concat_tables(held).combine_chunks()
                held = []
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held).combine_chunks()
