"""Streaming sessionization under the stream's event-time watermark, or one per key.

Per (shop, device) the state keeps the open visits (start, end and distinct
sightings) and, per UTC hour, the sighting times already counted. A row behind
the watermark of its micro-batch is dropped. A visit can still grow while a
sighting within the gap of its end may arrive, that is while the watermark is
at or below ``end + gap``; an event-time timer fires once the watermark passes
that point and the visit is appended, exactly once, and leaves the state with
the hours no open visit can touch any more.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from linger.settings import GAP_MS, RETENTION_MS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VISIT_SCHEMA = (
    "shop_id string, mac string, start_ts bigint, end_ts bigint, duration_ms bigint, sightings bigint"
)
_OPEN_SCHEMA = "starts array<bigint>, ends array<bigint>, counts array<bigint>"
_HOUR_MS = 3_600_000


def merged_visits(stored: tuple | None, ts: np.ndarray, gap_ms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and sighting counts of the stored visits with new sightings added."""
    s, e, c = (np.asarray(x, dtype=np.int64) for x in stored or ([], [], []))
    s = np.concatenate([s, ts])
    e = np.concatenate([e, ts])
    c = np.concatenate([c, np.ones(len(ts), dtype=np.int64)])
    order = np.argsort(s, kind="stable")
    s, e, c = s[order], e[order], c[order]
    reach = np.maximum.accumulate(e)
    new = np.empty(len(s), dtype=bool)
    new[:1] = True
    new[1:] = s[1:] - reach[:-1] > gap_ms
    firsts = np.flatnonzero(new)
    return s[firsts], np.maximum.reduceat(e, firsts), np.add.reduceat(c, firsts)


def visit_rows(key: tuple, s: np.ndarray, e: np.ndarray, c: np.ndarray) -> pd.DataFrame:
    """Visits of one key as rows of ``VISIT_SCHEMA``."""
    shop, mac = (np.full(len(s), part, dtype=object) for part in key)
    return pd.DataFrame({"shop_id": shop, "mac": mac, "start_ts": s, "end_ts": e, "duration_ms": e - s, "sightings": c})


class VisitProcessor(StatefulProcessor):
    """Appends each visit of a key once the watermark shows it can no longer grow."""

    def __init__(self, gap_ms: int = GAP_MS) -> None:
        self.gap_ms = gap_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", _OPEN_SCHEMA)
        self.seen = handle.getMapState("seen", "hour bigint", "times array<bigint>")

    def _fresh(self, ts: np.ndarray) -> np.ndarray:
        """Times of ``ts`` (sorted, distinct) not counted before; records them."""
        hours = ts // _HOUR_MS
        keep = np.ones(len(ts), dtype=bool)
        cuts = np.flatnonzero(np.diff(hours)) + 1
        starts = np.concatenate([[0], cuts])
        for lo, hr, part in zip(starts.tolist(), hours[starts].tolist(), np.split(ts, cuts)):
            old = self.seen.getValue((hr,))
            merged = part
            if old is not None:
                prior = np.asarray(old[0], dtype=np.int64)
                keep[lo : lo + len(part)] = ~np.isin(part, prior)
                merged = np.union1d(prior, part)
            self.seen.updateValue((hr,), (merged.tolist(),))
        return ts[keep]

    def _forget_before(self, ts: int) -> None:
        """Drop the counted times of all hours before the one holding ``ts``."""
        for (hr,) in list(self.seen.keys()):
            if hr < ts // _HOUR_MS:
                self.seen.removeKey((hr,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        ts = np.unique(np.concatenate([p["ts_ms"].to_numpy(dtype=np.int64) for p in rows]))
        mark = timerValues.getCurrentWatermarkInMs()
        if mark > 0:
            ts = ts[ts >= mark]
        ts = self._fresh(ts) if len(ts) else ts
        if len(ts) == 0:
            return
        s, e, c = merged_visits(self.open.get(), ts, self.gap_ms)
        self.open.update((s.tolist(), e.tolist(), c.tolist()))
        for t in self.handle.listTimers():
            self.handle.deleteTimer(t)
        self.handle.registerTimer(int(e.min()) + self.gap_ms + 1)
        return
        yield

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        stored = self.open.get()
        if stored is None:
            return
        s, e, c = (np.asarray(x, dtype=np.int64) for x in stored)
        mark = timerValues.getCurrentWatermarkInMs()
        done = e + self.gap_ms < mark
        if done.any():
            yield visit_rows(key, s[done], e[done], c[done])
        s, e, c = s[~done], e[~done], c[~done]
        self._forget_before(int(s.min()) if len(s) else mark)
        if len(s):
            self.open.update((s.tolist(), e.tolist(), c.tolist()))
            self.handle.registerTimer(int(e.min()) + self.gap_ms + 1)
        else:
            self.open.clear()

    def close(self) -> None:
        pass


class KeyVisitProcessor(VisitProcessor):
    """Appends each visit of a key once the key's own watermark passes it.

    The watermark is the key's newest sighting minus the retention; each sighting is
    judged by it as of the arrival batches before its own. Other keys play no part.
    """

    def __init__(self, gap_ms: int = GAP_MS, retention_ms: int = RETENTION_MS) -> None:
        super().__init__(gap_ms)
        self.retention_ms = retention_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.mark = handle.getValueState("mark", "max_ts bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first = pd.concat(list(rows), ignore_index=True).groupby("ts_ms")["batch_id"].min()
        ts, batch = first.index.to_numpy(np.int64), first.to_numpy(np.int64)
        stored = self.mark.get()
        # The newest sighting of all batches before each one; a first sighting is never late.
        batches, at = np.unique(batch, return_inverse=True)
        newest = np.full(len(batches) + 1, stored[0] if stored else 0)
        np.maximum.at(newest, at + 1, ts)
        newest = np.maximum.accumulate(newest)
        ts = ts[ts >= newest[at] - self.retention_ms]
        ts = self._fresh(ts) if len(ts) else ts
        if len(ts) == 0:
            return
        mark = int(newest[-1])
        self.mark.update((mark,))
        s, e, c = merged_visits(self.open.get(), ts, self.gap_ms)
        done = e + self.gap_ms < mark - self.retention_ms
        self.open.update((s[~done].tolist(), e[~done].tolist(), c[~done].tolist()))
        if done.any():
            # The newest sighting's visit is always open.
            self._forget_before(int(s[~done].min()))
            yield visit_rows(key, s[done], e[done], c[done])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return iter(())
