"""Per-key rules of the dwell streams, and the pass that applies them.

A rule takes a key's state and the sighting times that one arrival batch brought, and
gives the state after it. :func:`fold_keys` applies a rule to all keys of a partition
in one pass over sorted rows, each key's stored state first. No call is made per key,
so many small keys cost no more than their rows.

Rows of one micro-batch are taken in order of their arrival batch (``batch_id``); each
batch's sightings are judged against the mark left by the batches before it, so grouping
several arrival batches into one micro-batch gives the same result as one micro-batch each.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from linger.settings import GAP_MS, RETENTION_MS

# Python workers receive this module's code with the job, so the package need
# not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UPDATE_SCHEMA = (
    "batch_id bigint, shop_id string, mac string, dwell_ms bigint, max_ts bigint, too_late bigint"
)
COMPAT_SCHEMA = "batch_id bigint, shop_id string, mac string, dwell_ms bigint, max_ts bigint, entries bigint"
# The figures of a change feed, which lead every rule's state.
_FIGURES = 3


def add_time(starts: list[int], ends: list[int], t: int, gap_ms: int) -> int:
    """Add a sighting to a key's visits, two ascending lists; returns by how much their total length grows."""
    i = bisect_right(starts, t)
    before = i > 0 and t - ends[i - 1] <= gap_ms
    after = i < len(starts) and starts[i] - t <= gap_ms
    if before and t <= ends[i - 1]:
        return 0
    if before and after:
        gained = starts[i] - ends[i - 1]
        ends[i - 1] = ends[i]
        del starts[i], ends[i]
    elif before:
        gained = t - ends[i - 1]
        ends[i - 1] = t
    elif after:
        gained = starts[i] - t
        starts[i] = t
    else:
        gained = 0
        starts.insert(i, t)
        ends.insert(i, t)
    return gained


class DwellRule:
    """A corrected dwell total per key, from sightings that were never taken in before.

    The state holds the total, the key's mark ``max_ts``, the ``too_late`` count and the
    visits that can still change. A visit whose end lies more than retention + gap behind
    the mark can't grow again (a sighting that far back is too late) and is dropped, so the
    state stays bounded by the retention window. ``retention_ms=None`` accepts sightings
    however late they arrive.
    """

    state = "dwell_ms bigint, max_ts bigint, too_late bigint, starts array<bigint>, ends array<bigint>"
    updates = UPDATE_SCHEMA

    def __init__(self, gap_ms: int = GAP_MS, retention_ms: int | None = RETENTION_MS) -> None:
        self.gap_ms = gap_ms
        self.retention_ms = retention_ms

    def empty(self) -> tuple:
        return 0, 0, 0, [], []

    def step(self, state: tuple, times: list[int]) -> tuple:
        """The state after one arrival batch with these times, ascending."""
        dwell, mark, too_late, starts, ends = state
        if self.retention_ms is not None and mark > 0:
            late = bisect_left(times, mark - self.retention_ms)
            too_late += late
            times = times[late:]
        for t in times:
            dwell += add_time(starts, ends, t, self.gap_ms)
        if times and times[-1] > mark:
            mark = times[-1]
        if self.retention_ms is not None and ends and ends[0] < mark - self.retention_ms - self.gap_ms:
            done = bisect_left(ends, mark - self.retention_ms - self.gap_ms)
            del starts[:done], ends[:done]
        return dwell, mark, too_late, starts, ends


# New on-time sightings after which a key's expired history is swept.
SWEEP_EVERY = 10


def late_credit(late: list[int], history: list[int], gap_ms: int) -> int:
    """What late sightings, ascending and new to the history, add to the total.

    A late sighting's neighbours are the next later time of the history and the
    nearest earlier time, be it of the history or late itself. It adds the gaps to
    both that are below the limit, unless they lie closer together than the limit:
    that time was counted already.
    """
    credit, last = 0, None
    for t in late:
        at = bisect_left(history, t)
        after = history[at]
        before = max((x for x in (history[at - 1] if at else None, last) if x is not None), default=None)
        if before is None or after - before >= gap_ms:
            credit += sum(gap for gap in (after - t, gap_ms if before is None else t - before) if gap < gap_ms)
        last = t
    return credit


class CompatRule:
    """Per-key totals under the compatibility semantics: a strict limit on late paths, double counting of a split
    gap of exactly the limit, sweep-dependent expiry and late epoch rows."""

    state = "dwell_ms bigint, max_ts bigint, entries bigint, inserts bigint, history array<bigint>"
    updates = COMPAT_SCHEMA

    def __init__(self, gap_ms: int = GAP_MS, retention_ms: int = RETENTION_MS) -> None:
        self.gap_ms = gap_ms
        self.retention_ms = retention_ms

    def empty(self) -> tuple:
        return 0, 0, 0, 0, []

    def step(self, state: tuple, times: list[int]) -> tuple:
        """The state after one arrival batch with these times, ascending."""
        dwell, mark, _, inserts, history = state
        # The mark is the history's newest time.
        new = times[bisect_right(times, max(mark, 0)) :]
        chain = [mark, *new] if mark > 0 else new
        dwell += sum(gap for gap in (b - a for a, b in zip(chain, chain[1:])) if gap <= self.gap_ms)
        if mark > 0 and times[0] < mark:
            late = []
            for t in times[: bisect_left(times, mark)]:
                if history[bisect_left(history, t)] != t:
                    late.append(t)
            dwell += late_credit(late, history, self.gap_ms)
            for t in late:
                history.insert(bisect_left(history, t), t)
        history += new
        # A sweep drops what is expired at its own newest sighting; the last one decides.
        swept = (inserts + len(new)) // SWEEP_EVERY * SWEEP_EVERY - inserts
        if swept > 0:
            del history[: bisect_left(history, new[swept - 1] - self.retention_ms)]
        return dwell, max([mark, *new[-1:]]), len(history), (inserts + len(new)) % SWEEP_EVERY, history


def _begins(rows: pa.RecordBatch, columns: int) -> np.ndarray:
    """Where a row differs from the one before it in its first so many columns; a null differs from all."""
    begins = np.ones(rows.num_rows, bool)
    begins[1:] = False
    for column in rows.columns[:columns]:
        begins[1:] |= pc.not_equal(column[1:], column[:-1]).fill_null(True).to_numpy(zero_copy_only=False)
    return begins


def fold_keys(rule: DwellRule | CompatRule, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass over rows ``(shop_id, mac, batch_id, ts_ms, *state)`` sorted by key, batch and time.

    A key's stored state comes first, as a row without a time. Gives the key's figures after
    each arrival batch, in the columns of ``schema``: key, batch and state. Only the key's last
    row holds the rest of the state.
    """

    def fold(rows: pa.RecordBatch, starts: list[int], new_key: list[bool], state: tuple) -> tuple[pa.RecordBatch, tuple]:
        """Apply the rule to the arrival batches between ``starts``; ``new_key`` tells those that begin a key."""
        stored = rows.column(3).is_null().to_pylist()
        times = rows.column(3).fill_null(0).to_pylist()
        places, figures, others = [], [], []
        nothing = (None,) * (len(schema) - 3 - _FIGURES)
        for low, high, is_new, is_last in zip(starts, starts[1:], new_key, new_key[1:]):
            if is_new:
                state = rule.empty()
            if stored[low]:
                state = tuple(column[low].as_py() for column in rows.columns[4:])
                continue
            state = rule.step(state, times[low:high])
            places.append(low)
            figures.append(state[:_FIGURES])
            others.append(state[_FIGURES:] if is_last else nothing)
        given = [column.take(pa.array(places, pa.int64())) for column in rows.columns[:3]]
        made = [*(zip(*figures) if figures else [()] * _FIGURES), *(zip(*others) if others else [()] * len(nothing))]
        made = [pa.array(values, field.type) for values, field in zip(made, list(schema)[3:])]
        return pa.RecordBatch.from_arrays([*given, *made], schema=schema), state

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # More rows of the last arrival batch may follow, so it waits for the next rows.
        rest, begins_key, state = None, True, rule.empty()
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if rest is None else pa.concat_batches([rest, batch])
            starts = np.flatnonzero(_begins(rows, 3))
            new_key = _begins(rows, 2)[starts]
            new_key[0] = begins_key
            done, state = fold(rows, starts.tolist(), new_key.tolist(), state)
            yield done
            rest, begins_key = rows.slice(starts[-1]), bool(new_key[-1])
        if rest is not None:
            yield fold(rest, [0, rest.num_rows], [begins_key, True], state)[0]

    return run
