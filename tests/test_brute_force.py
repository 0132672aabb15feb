"""Sliced window jobs against a literal, row-by-row implementation of the
definitions, on random sightings with repeats, late and too-late arrivals.

The time slices are made as narrow as the gap limit so that most visits and
neighbour searches cross a slice border.
"""

from __future__ import annotations

import random

import pytest

from linger.operators import lateness, sessions
from linger.settings import GAP_MS, RETENTION_MS

SLICE = GAP_MS
BASE = 1_772_668_800_000


def _random_sightings(seed: int, n: int = 1500):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        key = (rng.choice(["s1", "s2", "a-b", "a"]), rng.choice(["m1", "m2", "b-m1", "M1 "]))
        ts = BASE + rng.choice([rng.randrange(0, 6 * 3_600_000, 1000), rng.randrange(0, 3_600_000, 60_000)])
        batch = (ts - BASE) // 5000 + rng.choice([0, 0, 0, 1, 2, 60, 3000, 5000])
        rows.append((*key, ts, batch))
        if rng.random() < 0.1:
            rows.append((*key, ts, batch + rng.choice([0, 1, 100])))
    return rows


def _f(g):
    return g if g is not None and g <= GAP_MS else 0


def _brute(rows, retention):
    """Per key: first batch of every distinct time, then sequential insertion."""
    first = {}
    for shop, mac, ts, b in rows:
        k = (shop, mac, ts)
        first[k] = min(first.get(k, b), b)
    per_key = {}
    for (shop, mac, ts), b in first.items():
        per_key.setdefault((shop, mac), []).append((b, ts))
    out = {}
    for key, items in per_key.items():
        items.sort()
        taken, mark, too_late = [], 0, 0
        neighbours = {}
        i = 0
        while i < len(items):
            b = items[i][0]
            batch = [t for bb, t in items if bb == b]
            while i < len(items) and items[i][0] == b:
                i += 1
            accepted = []
            for t in batch:
                if retention is not None and t < mark - retention:
                    too_late += 1
                else:
                    accepted.append(t)
            known_before = list(taken)
            for t in sorted(accepted):
                below = [x for x in taken if x < t]
                above = [x for x in known_before if x > t]
                neighbours[t] = (max(below) if below else None, min(above) if above else None)
                taken.append(t)
            mark = max([mark] + batch)
        pts = sorted(taken)
        dwell = sum(_f(b - a) for a, b in zip(pts, pts[1:]))
        out[key] = (dwell, too_late, neighbours)
    return out


def _distinct(spark, rows):
    df = spark.createDataFrame(rows, "shop_id string, mac string, ts_ms bigint, batch_id bigint")
    return sessions.distinct_sightings(df)


@pytest.mark.parametrize("seed", [1, 2])
def test_dwell_and_visits(spark, seed):
    rows = _random_sightings(seed)
    want = _brute(rows, None)
    d = _distinct(spark, rows)
    got = {(r["shop_id"], r["mac"]): r["dwell_ms"] for r in sessions.dwell_time(d, slice_ms=SLICE).collect()}
    assert got == {k: v[0] for k, v in want.items()}
    per_visit = {}
    for r in sessions.visits(d, slice_ms=SLICE).collect():
        per_visit[(r["shop_id"], r["mac"])] = per_visit.get((r["shop_id"], r["mac"]), 0) + r["duration_ms"]
    assert per_visit == got
    gaps = {}
    for r in sessions.sighting_gaps(d, slice_ms=SLICE).collect():
        gaps[(r["shop_id"], r["mac"])] = gaps.get((r["shop_id"], r["mac"]), 0) + r["credit_ms"]
    assert gaps == got


@pytest.mark.parametrize("seed", [3])
def test_neighbours_and_running_totals(spark, seed):
    rows = _random_sightings(seed)
    d = _distinct(spark, rows)
    want = _brute(rows, None)
    got = {
        (r["shop_id"], r["mac"], r["ts_ms"]): (r["prev_ts"], r["next_ts"])
        for r in lateness.find_neighbours(d, slice_ms=SLICE).collect()
    }
    for key, (_, _, nb) in want.items():
        for t, (p, x) in nb.items():
            p = p if p is not None and t - p <= GAP_MS else None
            x = x if x is not None and x - t <= GAP_MS else None
            assert got[(*key, t)] == (p, x)
    for retention in (None, RETENTION_MS):
        want = _brute(rows, retention)
        last = {}
        for r in sorted(
            lateness.running_totals(d, retention_ms=retention, slice_ms=SLICE).collect(), key=lambda r: r["batch_id"]
        ):
            key = (r["shop_id"], r["mac"])
            assert r["dwell_ms"] >= last.get(key, (0, 0))[0]
            last[key] = (r["dwell_ms"], r["too_late"])
        assert last == {k: (v[0], v[1]) for k, v in want.items()}
