"""Arrival order: lateness marks, neighbour search and late corrections.

A key's high-water mark at a batch is the largest sighting time among the
key's distinct sightings that first arrived in earlier batches (0 if none). A
sighting is on time when it is at or above the mark, late when below it, and
too late when more than the retention behind it. The mark is kept per key;
one busy device never makes another device's rows late.

Inserting sightings into the known history in arrival order (late rows of a
batch ascending, then its on-time rows) and crediting each insert with the
change it makes to the key's dwell gives per-row credits that add up to the
order-free dwell total. This module computes those credits in bulk with
windows and joins, so the streaming job's results can be derived, audited and
backfilled from the archived log.

Skew: marks are aggregated per (key, batch) before any per-key window, and
neighbour search runs per (key, time slice) with copies of the rows near a
slice border, so no task holds all of a hot key's sightings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linger.functions.credit import credit
from linger.operators.neighbours import add_neighbours
from linger.operators.sessions import time_slice
from linger.settings import GAP_MS, KEYS, RETENTION_MS, SLICE_MS

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def batch_marks(
    distinct: DataFrame, keys: Sequence[str] = KEYS, initial: DataFrame | None = None
) -> DataFrame:
    """The key's mark in force for each batch in which it received new sightings.

    ``initial`` optionally holds a starting mark per key (column ``max_ts``),
    e.g. from stored state; the mark is then never below it.
    """
    keys = list(keys)
    per_batch = distinct.groupBy(*keys, "first_batch").agg(F.max("ts_ms").alias("_bmax"))
    earlier = (
        Window.partitionBy(*keys)
        .orderBy("first_batch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marks = per_batch.withColumn("mark_ms", F.max("_bmax").over(earlier))
    if initial is not None:
        start = initial.select(*keys, F.col("max_ts").alias("_m0"))
        marks = marks.join(start, keys, "left").withColumn(
            "mark_ms", F.greatest("mark_ms", "_m0")
        )
    return marks.select(*keys, "first_batch", F.coalesce("mark_ms", F.lit(0)).cast("long").alias("mark_ms"))


def arrival_class(ts: Column | str, mark: Column | str, retention_ms: int | None) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    m = F.col(mark) if isinstance(mark, str) else mark
    cls = F.when(t >= m, F.lit(ON_TIME))
    if retention_ms is not None:
        cls = cls.when(t < m - F.lit(retention_ms), F.lit(TOO_LATE))
    return cls.otherwise(F.lit(LATE))


def classify_arrivals(
    distinct: DataFrame,
    keys: Sequence[str] = KEYS,
    retention_ms: int | None = RETENTION_MS,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Label every distinct sighting on time, late or too late against its key's mark.

    Adds ``mark_ms`` and ``arrival``. ``retention_ms=None`` never labels a row
    too late.
    """
    keys = list(keys)
    marks = batch_marks(distinct, keys, initial)
    return distinct.join(marks, [*keys, "first_batch"]).withColumn(
        "arrival", arrival_class("ts_ms", "mark_ms", retention_ms)
    )


def _with_border_copies(rows: DataFrame, gap_ms: int, slice_ms: int) -> DataFrame:
    """Rows tagged with their time slice, each also copied (``_own`` false) into
    the adjacent slice when it lies within the gap of that border, in one pass."""
    if slice_ms < gap_ms:
        raise ValueError("slice width must be at least the gap limit")
    sl = time_slice("ts_ms", slice_ms)
    offset = F.col("ts_ms") - sl * F.lit(slice_ms)
    places = F.array(
        F.struct(sl.alias("_slice"), F.lit(True).alias("_own")),
        F.when(offset <= gap_ms, F.struct((sl - 1).alias("_slice"), F.lit(False).alias("_own"))),
        F.when(F.lit(slice_ms) - offset <= gap_ms, F.struct((sl + 1).alias("_slice"), F.lit(False).alias("_own"))),
    )
    return rows.select("*", F.inline(F.array_compact(places)))


def find_neighbours(
    distinct: DataFrame,
    keys: Sequence[str] = KEYS,
    gap_ms: int = GAP_MS,
    slice_ms: int = SLICE_MS,
    candidate: Column | None = None,
) -> DataFrame:
    """For each distinct sighting, its nearest known neighbours when it arrived.

    ``prev_ts``: the largest earlier time of the key that had arrived by the same
    batch; ``next_ts``: the smallest later time that had arrived in an earlier
    batch. Either is null when none lies within the gap limit, since a farther
    neighbour earns nothing. ``candidate`` optionally limits which rows may serve
    as neighbours (all rows still get theirs). Adds both columns to the input's.
    """
    order = Window.partitionBy(*keys, "_slice").orderBy("ts_ms")
    serves = F.lit(True) if candidate is None else F.coalesce(candidate, F.lit(False))
    # The window sorts the rows by slice and time, and they are passed on in this order.
    rows = _with_border_copies(distinct, gap_ms, slice_ms).select(
        *distinct.columns, (F.row_number().over(order) == 1).alias("_first"), serves.alias("_serves"), "_own"
    )
    found = StructType([*distinct.schema, StructField("prev_ts", LongType()), StructField("next_ts", LongType())])
    return rows.mapInArrow(add_neighbours(gap_ms), found)


def insert_credit(ts: Column, prev: Column, nxt: Column, gap_ms: int = GAP_MS) -> Column:
    """The exact change in dwell when ``ts`` is slotted between its neighbours:
    ``f(t - prev) + f(next - t) - f(next - prev)``, a missing side counting 0.

    For an on-time sighting there is no later known neighbour and this is the
    credit of the gap to its predecessor.
    """
    c = credit(ts - prev, gap_ms) + credit(nxt - ts, gap_ms) - credit(nxt - prev, gap_ms)
    return c.cast("long")


def late_compensation(
    classified: DataFrame,
    keys: Sequence[str] = KEYS,
    gap_ms: int = GAP_MS,
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """The correction each late or too-late sighting makes to its key's total.

    ``credit_ms = f(t - prev) + f(next - t) - f(next - prev)`` with the
    neighbours of :func:`find_neighbours`; a missing side contributes 0. Each
    credit is the exact change in dwell when the row is slotted in, never
    negative.
    """
    keys = list(keys)
    n = find_neighbours(classified, keys, gap_ms, slice_ms)
    c = insert_credit(F.col("ts_ms"), F.col("prev_ts"), F.col("next_ts"), gap_ms)
    return n.where(F.col("arrival") != ON_TIME).select(
        *keys,
        "ts_ms",
        F.col("first_batch").alias("batch_id"),
        "arrival",
        c.alias("credit_ms"),
    )


def on_time_credits(classified: DataFrame, keys: Sequence[str] = KEYS, gap_ms: int = GAP_MS) -> DataFrame:
    """Each on-time sighting with its credit: the gap to the previous on-time
    sighting of its batch, or to the mark for the batch's first one."""
    keys = list(keys)
    in_batch = Window.partitionBy(*keys, "first_batch").orderBy("ts_ms")
    mark = F.when(F.col("mark_ms") > 0, F.col("mark_ms"))
    prev = F.coalesce(F.lag("ts_ms").over(in_batch), mark)
    return (
        classified.where(F.col("arrival") == ON_TIME)
        .withColumn("credit_ms", credit(F.col("ts_ms") - prev, gap_ms))
    )


def on_time_dwell(classified: DataFrame, keys: Sequence[str] = KEYS, gap_ms: int = GAP_MS) -> DataFrame:
    """Time credited per key and batch by that batch's on-time sightings,
    chained to the previous mark so a visit spans batches."""
    keys = list(keys)
    return (
        on_time_credits(classified, keys, gap_ms)
        .groupBy(*keys, F.col("first_batch").alias("batch_id"))
        .agg(F.sum("credit_ms").alias("on_time_ms"))
    )


def running_totals(
    distinct: DataFrame,
    keys: Sequence[str] = KEYS,
    gap_ms: int = GAP_MS,
    retention_ms: int | None = None,
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """Each key's total after every batch in which it received new sightings.

    Every sighting is credited with the change it makes when slotted in, in
    arrival order; too-late sightings (with ``retention_ms`` set) are counted in
    ``too_late`` (cumulative), earn nothing and are no one's neighbour. Totals
    never decrease; the last row of a key equals its order-free dwell over the
    sightings taken in.
    """
    keys = list(keys)
    classified = classify_arrivals(distinct, keys, retention_ms)
    taken = F.col("arrival") != TOO_LATE
    with_nb = find_neighbours(classified, keys, gap_ms, slice_ms, candidate=taken)
    gained = F.when(taken, insert_credit(F.col("ts_ms"), F.col("prev_ts"), F.col("next_ts"), gap_ms))
    per_batch = with_nb.groupBy(*keys, F.col("first_batch").alias("batch_id")).agg(
        F.sum(gained).alias("_added"), F.count(F.when(~taken, 1)).alias("_tl")
    )
    upto = Window.partitionBy(*keys).orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_batch.select(
        *keys,
        "batch_id",
        F.coalesce(F.sum("_added").over(upto), F.lit(0)).cast("long").alias("dwell_ms"),
        F.sum("_tl").over(upto).cast("long").alias("too_late"),
    )


def expire_history(
    distinct: DataFrame, keys: Sequence[str] = KEYS, retention_ms: int = RETENTION_MS, slice_ms: int = SLICE_MS
) -> DataFrame:
    """Distinct sightings at most the retention behind their key's newest one.

    A key's newest time is joined to the time slices that can still hold kept
    sightings, so one key's sightings never meet in one task.
    """
    keys = list(keys)
    newest = distinct.groupBy(*keys).agg(F.max("ts_ms").alias("_newest"))
    first, last = time_slice(F.col("_newest") - retention_ms, slice_ms), time_slice("_newest", slice_ms)
    newest = newest.select(*keys, "_newest", F.explode(F.sequence(first, last)).alias("_slice"))
    return (
        distinct.withColumn("_slice", time_slice("ts_ms", slice_ms)).join(newest, [*keys, "_slice"])
        .where(F.col("_newest") - F.col("ts_ms") <= retention_ms)
        .select(*keys, "ts_ms")
    )


def compat_credit(ts: Column, prev: Column, nxt: Column, gap_ms: int = GAP_MS) -> Column:
    """A late sighting's correction under the compatibility semantics.

    Differences from the exact correction: a gap counts on a late path only when
    strictly below the limit, and a late row that splits a gap of exactly the
    limit is credited both sides although that gap was already counted.
    Neighbours are those of :func:`find_neighbours` (null when missing or beyond
    the limit); a row before the key's history earns the gap to its successor.
    """

    def strict(g: Column) -> Column:
        return F.when(g < F.lit(gap_ms), g).otherwise(F.lit(0).cast("long"))

    split = prev.isNull() | nxt.isNull() | (nxt - prev >= F.lit(gap_ms))
    gained = F.coalesce(strict(ts - prev), F.lit(0)) + F.coalesce(strict(nxt - ts), F.lit(0))
    return F.when(split, gained).otherwise(F.lit(0).cast("long"))


def late_compensation_compat(
    classified: DataFrame,
    keys: Sequence[str] = KEYS,
    gap_ms: int = GAP_MS,
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """Late-row corrections under the compatibility semantics (see :func:`compat_credit`)."""
    keys = list(keys)
    n = find_neighbours(classified, keys, gap_ms, slice_ms)
    c = compat_credit(F.col("ts_ms"), F.col("prev_ts"), F.col("next_ts"), gap_ms)
    return n.where(F.col("arrival") != ON_TIME).select(
        *keys,
        "ts_ms",
        F.col("first_batch").alias("batch_id"),
        "arrival",
        c.cast("long").alias("credit_ms"),
    )
