"""Hand rows to a function group by group, in tasks whose rows are sorted."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def by_group(column: str, handle: Callable[[pa.Table], Iterator[pa.RecordBatch]]):
    """Function for mapInArrow that hands on whole groups of rows sorted by ``column``, many at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            keys = rest.column(column).to_numpy()
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield from handle(rest.slice(0, whole).combine_chunks())
                rest = rest.slice(whole)
        if rest is not None and rest.num_rows:
            yield from handle(rest.combine_chunks())

    return run
