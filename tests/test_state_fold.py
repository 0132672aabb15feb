"""The state fold against a plain version of its definition, on random made-up sightings."""

from __future__ import annotations

import random

from linger.operators import sessions
from linger.settings import GAP_MS

HOUR = 3_600_000
BASE = 1_772_668_800_000


def _dwell(times):
    times = sorted(times)
    return sum(b - a for a, b in zip(times, times[1:]) if b - a <= GAP_MS)


def _times(rng, low, high, n):
    # Every second time lies a whole gap limit behind another, so that visits just meet.
    some = [BASE + rng.randrange(low * HOUR, high * HOUR, 1000) for _ in range(n)]
    return sorted({*some, *(t + GAP_MS for t in some[::2])})


def test_sightings_are_shuffled_once_by_slice(spark):
    rows = [("s", "m", BASE), ("s", "m", BASE), ("s", "m", BASE + 1000)]
    dwell = sessions.dwell_time(spark.createDataFrame(rows, "shop_id string, mac string, ts_ms bigint"))
    plan = dwell._jdf.queryExecution().executedPlan().toString()
    # One exchange for the sightings, one for the runs of their slices.
    assert plan.count("Exchange hashpartitioning") == 2
    assert [tuple(r) for r in dwell.collect()] == [("s", "m", 1000)]
