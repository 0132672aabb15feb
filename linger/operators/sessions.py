"""Gaps, visits and dwell totals over a key's distinct sightings.

Dwell is the sum of the gaps between a key's consecutive distinct sighting
times, where a gap over the limit earns nothing. Equivalently it is the sum of
the lengths of the key's visits: maximal runs of sightings with no gap over the
limit. Arrival order, batching and repeated rows do not change it.

Skew: one device may be seen all day, so no operator here puts all of a key's
sightings into one task. Repeats collapse in a map-side partial aggregate, and a
key's distinct times are split into time slices of ``SLICE_MS``, which are worked
on independently. Only one small row per run or per slice crosses slices, in a
window per key whose size is bounded by the key's time span, not by its number
of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linger.functions.credit import credit, visit_array
from linger.settings import GAP_MS, KEYS, SLICE_MS


def time_slice(ts: Column | str, slice_ms: int = SLICE_MS) -> Column:
    """Index of the ``slice_ms``-wide time slice holding ``ts`` (floor division)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return ((t - F.pmod(t, F.lit(slice_ms))) / F.lit(slice_ms)).cast("long")


def distinct_sightings(valid: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per distinct ``(key, ts_ms)`` with its first arrival batch and copy count.

    Repeats, replays and second-sensor copies collapse here. The aggregate is
    partial on the map side, so a sighting with many copies never reaches one
    task as many rows.
    """
    return valid.groupBy(*keys, "ts_ms").agg(
        F.min("batch_id").alias("first_batch"),
        F.count(F.lit(1)).alias("copies"),
    )


def sighting_gaps(
    distinct: DataFrame,
    keys: Sequence[str] = KEYS,
    gap_ms: int = GAP_MS,
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """For every distinct sighting, the gap to the key's previous one and its credit.

    ``gap_ms`` is null for a key's first sighting; ``credit_ms`` is the gap when
    it is at most the limit, else 0. Per key, credits sum to the dwell total.
    """
    keys = list(keys)
    rows = distinct.select(*keys, "ts_ms", time_slice("ts_ms", slice_ms).alias("_slice"))
    in_slice = Window.partitionBy(*keys, "_slice").orderBy("ts_ms")
    rows = rows.withColumn("_prev", F.lag("ts_ms").over(in_slice))
    # The newest sighting of each slice is the predecessor of the next
    # non-empty slice's first sighting.
    edges = rows.groupBy(*keys, "_slice").agg(F.max("ts_ms").alias("_last"))
    edges = edges.select(
        *keys,
        "_slice",
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_edge"),
    )
    gap = F.col("ts_ms") - F.coalesce("_prev", "_edge")
    return (
        rows.join(edges, [*keys, "_slice"], "left")
        .select(*keys, "ts_ms", gap.alias("gap_ms"))
        .withColumn("credit_ms", credit("gap_ms", gap_ms))
    )


def slice_times(sightings: DataFrame, keys: Sequence[str] = KEYS, slice_ms: int = SLICE_MS) -> DataFrame:
    """Per key and time slice (``_slice``) its distinct sighting times, ascending, as the array ``_times``.

    Repeats collapse on the map side, so an array holds each second of its slice at
    most once however often it was reported.
    """
    return sightings.groupBy(*keys, time_slice("ts_ms", slice_ms).alias("_slice")).agg(
        F.sort_array(F.collect_set("ts_ms")).alias("_times")
    )


def visits(
    sightings: DataFrame,
    keys: Sequence[str] = KEYS,
    gap_ms: int = GAP_MS,
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """Each key's visits: maximal runs of distinct sightings with no gap over the limit.

    Columns: keys, ``start_ts``, ``end_ts``, ``duration_ms`` (``end - start``, 0
    for a single sighting) and ``sightings`` (distinct times in the visit).
    Durations per key sum to the dwell total. Repeated sightings count once, so
    raw sightings may be given; they are shuffled once, by key and time slice.
    """
    return join_runs(runs(sightings, keys, gap_ms, slice_ms), keys, gap_ms)


def runs(sightings: DataFrame, keys: Sequence[str] = KEYS, gap_ms: int = GAP_MS, slice_ms: int = SLICE_MS) -> DataFrame:
    """The parts of each key's visits inside one time slice: ``_start``, ``_end`` and distinct times ``_n``."""
    return slice_times(sightings, keys, slice_ms).select(
        *keys, F.inline(visit_array("_times", gap_ms)).alias("_start", "_end", "_n")
    )


def join_runs(runs: DataFrame, keys: Sequence[str] = KEYS, gap_ms: int = GAP_MS) -> DataFrame:
    """Visits from runs that may overlap, share no sighting, and join where no gap over the limit parts them."""
    keys = list(keys)
    # One row per run.
    per_key = Window.partitionBy(*keys).orderBy("_start")
    before = F.max("_end").over(per_key.rowsBetween(Window.unboundedPreceding, -1))
    joins = F.when(before.isNull() | (F.col("_start") - before > gap_ms), 1).otherwise(0)
    return (
        runs.withColumn("_new", joins)
        .withColumn(
            "_visit",
            F.sum("_new").over(per_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .groupBy(*keys, "_visit")
        .agg(
            F.min("_start").alias("start_ts"),
            F.max("_end").alias("end_ts"),
            F.sum("_n").alias("sightings"),
        )
        .select(
            *keys,
            "start_ts",
            "end_ts",
            (F.col("end_ts") - F.col("start_ts")).alias("duration_ms"),
            "sightings",
        )
    )


def dwell_time(
    sightings: DataFrame,
    keys: Sequence[str] = KEYS,
    gap_ms: int = GAP_MS,
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """Total dwell per key: the sum of its visit lengths (0 for a single sighting)."""
    keys = list(keys)
    return (
        visits(sightings, keys, gap_ms, slice_ms)
        .groupBy(*keys)
        .agg(F.sum("duration_ms").alias("dwell_ms"))
    )


def dwell_summary(
    sightings: DataFrame,
    keys: Sequence[str] = KEYS,
    gap_ms: int = GAP_MS,
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """Per key: first and newest sighting, distinct sightings, visits and dwell."""
    keys = list(keys)
    return (
        visits(sightings, keys, gap_ms, slice_ms)
        .groupBy(*keys)
        .agg(
            F.min("start_ts").alias("first_ts"),
            F.max("end_ts").alias("max_ts"),
            F.sum("sightings").alias("sightings"),
            F.count(F.lit(1)).alias("visits"),
            F.sum("duration_ms").alias("dwell_ms"),
        )
    )


def collect_timeline(
    sightings: DataFrame, keys: Sequence[str] = KEYS, slice_ms: int = SLICE_MS
) -> DataFrame:
    """Each key's distinct sighting times as one ascending array, complete.

    Sorting happens per time slice in parallel; the final step only joins the
    sorted slice arrays of a key in slice order.
    """
    keys = list(keys)
    ordered = F.array_sort(F.collect_list(F.struct("_slice", "_times")))
    return slice_times(sightings, keys, slice_ms).groupBy(*keys).agg(
        F.flatten(F.transform(ordered, lambda s: s["_times"])).alias("timeline")
    )


def dwell_between(
    valid: DataFrame,
    from_ms: int,
    to_ms: int,
    keys: Sequence[str] = KEYS,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Dwell per key from the sightings in ``[from_ms, to_ms)`` only.

    Sightings outside the range are ignored, so a gap across a border is not
    counted: a daily report or a partial backfill.
    """
    window = valid.where((F.col("ts_ms") >= from_ms) & (F.col("ts_ms") < to_ms))
    return dwell_time(window, keys, gap_ms)
