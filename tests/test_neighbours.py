"""The linked neighbour search against a plain scan, on groups that arrive in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from linger.operators.neighbours import add_neighbours

GAP = 40
RNG = np.random.default_rng(5)


def plain(times, batches, serves):
    """For each sighting of one group, its nearest known neighbours within the gap."""
    known = [(t, b) for t, b, s in zip(times, batches, serves) if s]
    for t, b in zip(times, batches):
        before = [u for u, c in known if t - GAP <= u < t and c <= b]
        after = [u for u, c in known if t < u <= t + GAP and c < b]
        yield max(before, default=None), min(after, default=None)


@pytest.mark.parametrize("order", ["random", "ascending", "descending", "equal"])
@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_same_neighbours_as_a_plain_scan(order, batch_rows):
    rows, want = [], []
    for size in (1, 90, 2, 40, 1):
        times = np.sort(RNG.choice(300, size, replace=False)).tolist()
        batches = {
            "random": RNG.integers(0, 9, size).tolist(), "ascending": list(range(size)),
            "descending": list(range(size))[::-1], "equal": [3] * size,
        }[order]
        serves, own = (RNG.random(size) < 0.8).tolist(), (RNG.random(size) < 0.8).tolist()
        rows += [(t, b, i == 0, s, o) for i, (t, b, s, o) in enumerate(zip(times, batches, serves, own))]
        want += [(t, *found) for t, found, o in zip(times, plain(times, batches, serves), own) if o]
    columns = dict(zip(("ts_ms", "first_batch", "_first", "_serves", "_own"), map(list, zip(*rows))))
    sent = pa.table(columns).to_batches(max_chunksize=batch_rows)
    got = [tuple(r[c] for c in ("ts_ms", "prev_ts", "next_ts")) for b in add_neighbours(GAP)(iter(sent)) for r in b.to_pylist()]
    assert got == want


def test_no_rows():
    assert list(add_neighbours(GAP)(iter([]))) == []
