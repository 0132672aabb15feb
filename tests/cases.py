"""Hand-traced single-key cases and a builder for small message logs.

Each case is a list of arrival batches of sighting times, in seconds after a
base time; the expected totals are in seconds. The sighting messages below are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

BASE = 1_772_668_800  # 2026-03-05 00:00:00 UTC, in seconds
S = [20000 + i for i in range(8)]

# name: (batches, total with 4 h retention, total without retention)
CASES = {
    "c1": ([[0]], 0, 0),
    "c2": ([[0, 60, 120]], 120, 120),
    "c3": ([[120, 0, 60]], 120, 120),
    "c4": ([[0, 60, 400, 460]], 120, 120),
    "c5": ([[0, 300, 601]], 300, 300),
    "c6": ([[0, 60], [120]], 120, 120),
    "c7": ([[0, 60, 60], [0, 60]], 60, 60),
    "c8": ([[100, 160], [40]], 120, 120),
    "c9": ([[400], [0]], 0, 0),
    "c10": ([[0, 200], [100]], 200, 200),
    "c11": ([[0, 480], [240]], 480, 480),
    "c12": ([[0, 1000], [100]], 100, 100),
    "c13": ([[0, 1000], [500]], 0, 0),
    "c14": ([[0, 1000], [750, 250, 500]], 1000, 1000),
    "c15": ([[100], [40, 160]], 120, 120),
    "d1": ([[300], [0]], 300, 300),
    "d2": ([[0, 300], [100]], 300, 300),
    "d3": ([[0, 60], S, [0, 60]], 67, 67),
    "d4": ([[0, 60], S, [120]], 67, 127),
    "d5": ([[0, 20000], [60]], 0, 60),
}


def fmt(seconds: int) -> str:
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).strftime("%Y/%m/%d %H:%M:%S")


def message(shop: str, mac: str, seconds: int, sensor: str = "ap0") -> str:
    return json.dumps({"mmac": sensor, "id": shop, "time": fmt(seconds), "mac": mac})


def case_log_rows():
    """One log row per sighting of every case; the case name is the shop."""
    sightings = []
    for name, (batches, _, _) in CASES.items():
        for b, times in enumerate(batches):
            for t in times:
                sightings.append((b, name, t))
    # Offsets rise with arrival, as in a real partition.
    sightings.sort(key=lambda s: s[0])
    rows = []
    for offset, (b, name, t) in enumerate(sightings):
        log_ts = dt.datetime.fromtimestamp(BASE + 30000 + b, dt.timezone.utc)
        rows.append(("wifi-probe", 0, offset, None, message(name, "aa:bb:cc:dd:ee:ff", BASE + t), log_ts, b))
    # Unset sensor clock: the epoch itself is dropped, the second after it is kept.
    rows.append(("wifi-probe", 1, 0, None, message("d6", "aa:bb:cc:dd:ee:ff", 1), log_ts, 0))
    rows.append(("wifi-probe", 1, 1, None, message("d6", "aa:bb:cc:dd:ee:ff", 0), log_ts, 1))
    return rows

