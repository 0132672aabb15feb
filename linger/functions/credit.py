"""Gap credit and UTC calendar helpers, all as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linger.settings import GAP_MS, MS_PER_DAY


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def credit(gap: Column | str, gap_ms: int = GAP_MS) -> Column:
    """Time earned by a gap: the gap itself up to the limit, 0 beyond it or when null.

    A gap over the limit earns 0; it is not clipped to the limit.
    """
    g = _c(gap)
    return F.when(g <= F.lit(gap_ms), g).otherwise(F.lit(0).cast("long"))


def history_dwell(history: Column | str, gap_ms: int = GAP_MS) -> Column:
    """Sum of credited gaps between consecutive elements of an ascending array."""
    h = _c(history)
    gaps = F.zip_with(F.slice(h, 2, F.greatest(F.size(h) - 1, F.lit(0))), h, lambda b, a: b - a)
    return F.aggregate(
        gaps,
        F.lit(0).cast("long"),
        lambda acc, g: acc + F.when(g <= F.lit(gap_ms), g).otherwise(F.lit(0).cast("long")),
    )


def visit_array(times: Column | str, gap_ms: int = GAP_MS) -> Column:
    """The visits in an ascending array of distinct times, as structs of start, end and number of times."""
    t = _c(times)
    places = F.transform(t, lambda _, i: i)

    def far(low: Column, high: Column) -> Column:
        return F.coalesce(F.get(t, high) - F.get(t, low) > F.lit(gap_ms), F.lit(True))

    firsts = F.filter(places, lambda i: far(i - 1, i))
    lasts = F.filter(places, lambda i: far(i, i + 1))
    return F.zip_with(
        firsts,
        lasts,
        lambda a, b: F.struct(
            F.get(t, a).alias("start"), F.get(t, b).alias("end"), (b - a + 1).cast("long").alias("times")
        ),
    )


def covered_ms(visits: Column | str, gap_ms: int = GAP_MS) -> Column:
    """Total length of an array of visits after joining those that overlap or lie within the gap limit.

    It equals the dwell over all times that the visits were made of.
    """

    def state(end: Column, ms: Column) -> Column:
        return F.struct(end.alias("end"), ms.alias("ms"))

    def add(done: Column, v: Column) -> Column:
        longer = F.greatest(v["end"], done["end"])
        return F.when(
            v["start"] - done["end"] <= F.lit(gap_ms), state(longer, done["ms"] + longer - done["end"])
        ).otherwise(state(v["end"], done["ms"] + v["end"] - v["start"]))

    nothing = state(F.lit(None).cast("long"), F.lit(0).cast("long"))
    return F.aggregate(F.sort_array(_c(visits)), nothing, add, lambda done: done["ms"])


def utc_date(ts_ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_c(ts_ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour(ts_ms: Column | str) -> Column:
    """Start of the UTC clock hour holding epoch milliseconds, as a timestamp."""
    t = _c(ts_ms)
    return F.timestamp_millis(t - F.pmod(t, F.lit(3_600_000)))
