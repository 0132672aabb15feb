"""What total dwell, visits and discarded sightings would be under other limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linger.operators.sessions import time_slice
from linger.settings import KEYS

GAP_LIMITS_MS = (60_000, 120_000, 300_000, 600_000, 1_800_000)
RETENTIONS_MS = (3_600_000, 14_400_000, 43_200_000, 86_400_000, None)


def tune_limits(
    marked: DataFrame,
    gaps: Sequence[int] = GAP_LIMITS_MS,
    retentions: Sequence[int | None] = RETENTIONS_MS,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """One row per gap limit and retention: sightings that are too late, visits and dwell.

    ``marked`` holds distinct sightings with ``mark_ms``. All pairs come from one pass:
    a window per key and time slice finds each sighting's predecessor under every
    retention, and only one row per slice goes on to join the slices of a key.
    """
    keys = list(keys)
    in_slice = Window.partitionBy(*keys, "_slice").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    ids = range(len(retentions))
    behind = F.col("mark_ms") - F.col("ts_ms")
    taken = {f"_t{r}": F.when(F.lit(True) if ms is None else behind <= ms, F.col("ts_ms")) for r, ms in enumerate(retentions)}

    def counted(step: str) -> dict[tuple[int, str], Column]:
        """For each gap limit, the dwell of such steps and how many of them start a new visit."""
        out = {}
        for g, limit in enumerate(gaps):
            out[g, "dwell"] = F.sum(F.when(F.col(step) <= limit, F.col(step)))
            out[g, "visits"] = F.count_if(F.col(step) > limit)
        return out

    rows = marked.select(*keys, "mark_ms", "ts_ms", time_slice("ts_ms").alias("_slice")).withColumns(taken)
    rows = rows.withColumns({f"_s{r}": F.col(f"_t{r}") - F.last(f"_t{r}", ignorenulls=True).over(in_slice) for r in ids})
    slices = rows.groupBy(*keys, "_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        *(F.count(f"_t{r}").alias(f"_n{r}") for r in ids),
        *(f(f"_t{r}").alias(f"_{name}{r}") for r in ids for name, f in (("first", F.min), ("last", F.max))),
        *(c.alias(f"_{name}{r}_{g}") for r in ids for (g, name), c in counted(f"_s{r}").items()),
    )
    slices = slices.withColumns({f"_before{r}": F.last(f"_last{r}", ignorenulls=True).over(across) for r in ids})
    slices = slices.withColumns({f"_e{r}": F.col(f"_first{r}") - F.col(f"_before{r}") for r in ids})
    zero = F.lit(0).cast("long")
    totals = slices.agg(
        *(F.coalesce(F.sum(F.col("_n") - F.col(f"_n{r}")), zero).alias(f"_late{r}") for r in ids),
        # A key's first sighting starts a visit under any limit.
        *(F.count_if(F.col(f"_first{r}").isNotNull() & F.col(f"_before{r}").isNull()).alias(f"_keys{r}") for r in ids),
        *(
            (F.coalesce(F.sum(f"_{name}{r}_{g}"), zero) + F.coalesce(c, zero)).alias(f"_{name}{r}_{g}")
            for r in ids
            for (g, name), c in counted(f"_e{r}").items()
        ),
    )
    pairs = [
        F.struct(
            F.lit(limit).cast("long").alias("gap_ms"),
            F.lit(retention).cast("long").alias("retention_ms"),
            F.col(f"_late{r}").alias("too_late"),
            (F.col(f"_keys{r}") + F.col(f"_visits{r}_{g}")).alias("visits"),
            F.col(f"_dwell{r}_{g}").alias("dwell_ms"),
        )
        for g, limit in enumerate(gaps)
        for r, retention in enumerate(retentions)
    ]
    return totals.select(F.inline(F.array(*pairs)))
