"""Sorted rows in whole groups, for vectorised work on many small groups at once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join and cut ``batches``, sorted by their first column, so that no group is divided.

    Only the last group of a batch waits for the next one.
    """
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        last = batch.column(0)[-1]
        if waiting and last == waiting[0].column(0)[0]:
            waiting.append(table)
            continue
        at, low = batch.num_rows - 1, 0
        while low < at:  # first row of the last group
            middle = (low + at) // 2
            low, at = (low, middle) if batch.column(0)[middle] == last else (middle + 1, at)
        if waiting or at:
            yield pa.concat_tables([*waiting, table.slice(0, at)])
        waiting = [table.slice(at)]
    if waiting:
        yield pa.concat_tables(waiting)
