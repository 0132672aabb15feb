"""For each row of an ordered group, the nearest rows before and after it that had arrived.

"The nearest earlier row with a batch no later than mine" needs a memory of the rows
passed, which window functions don't have. Each row keeps a link to the nearest row
before it that arrived no later than itself; a search follows these links and so skips
whole stretches of later arrivals. All rows of an Arrow batch follow theirs at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Executors need not have this package: the functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEVER, ALWAYS = np.iinfo(np.int64).max, np.iinfo(np.int64).min


def nearest_before(arrived: np.ndarray, limit: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each row, the nearest row before it in its group with ``arrived`` at most its ``limit``, or -1.

    ``first`` marks the first row of each group.
    """
    # The value behind the last one stands for row -1 and ends every search.
    arrived = np.append(arrived, ALWAYS)
    start = np.where(first, -1, np.arange(len(first)) - 1)
    links = np.append(start, -1)
    while (later := arrived[links] > arrived).any():
        links = np.where(later, links[links], links)
    found = start
    while (later := arrived[found] > limit).any():
        found = np.where(later, links[found], found)
    return found


def add_neighbours(gap_ms: int):
    """A ``mapInArrow`` function that adds ``prev_ts`` and ``next_ts`` to rows sorted by group and time.

    The last columns of its input are ``_first`` (starts a group), ``_serves`` (may be a
    neighbour) and ``_own`` (is returned); a group that goes on in the next batch waits
    for its end.
    """

    def neighbours(rows: pa.Table) -> pa.Table:
        time, batch = (rows[c].to_numpy() for c in ("ts_ms", "first_batch"))
        first = rows["_first"].to_numpy()
        arrived = np.where(rows["_serves"].to_numpy(), batch, NEVER)
        last = np.append(first[1:], True)
        before = nearest_before(arrived, batch, first)
        # Later times count only if an earlier batch had brought them.
        after = len(time) - 1 - nearest_before(arrived[::-1], batch[::-1] - 1, last[::-1])[::-1]
        out = rows.select(rows.column_names[:-3])
        for name, place, found in (("prev_ts", before, before >= 0), ("next_ts", after, after < len(time))):
            near = time[np.where(found, place, 0)]
            out = out.append_column(name, pa.array(near, mask=~found | (np.abs(near - time) > gap_ms)))
        return out.filter(rows["_own"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            ends = int(np.flatnonzero(rows["_first"].to_numpy())[-1])
            waiting = rows.slice(ends)
            if ends:
                yield from neighbours(rows.slice(0, ends)).to_batches()
        if waiting is not None:
            yield from neighbours(waiting).to_batches()

    return run
