"""Approximate aggregates: sketches that merge map-side and never hold a group's rows.

``percentile_approx`` and ``approx_count_distinct`` keep a bounded sketch per
group and merge partial sketches across tasks, so a hot partition or shop costs
no more memory than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linger.functions.credit import utc_date


def arrival_delay_profile(delays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per partition: exact row count and maximum, approximate p50/p95/p99 delay.

    ``accuracy`` bounds the rank error at ``1 / accuracy`` of the rows.
    """
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    return delays.groupBy("partition").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q"), F.max("delay_ms").alias("max_ms")
    ).select(
        "partition",
        "rows",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
        "max_ms",
    )


def approx_daily_visitors(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per shop and UTC day: estimated distinct devices and exact sighting rows."""
    return valid.groupBy("shop_id", utc_date("ts_ms").alias("day")).agg(
        F.approx_count_distinct("mac", rsd).alias("devices"),
        F.count(F.lit(1)).alias("sightings"),
    )


def heavy_devices(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """Devices with at least ``share`` of all valid sighting rows, with their row count.

    Counts are exact (a partial aggregate per device); the overall total is a scalar
    subquery over the per-device counts.
    """
    per_device = valid.groupBy("mac").agg(F.count(F.lit(1)).alias("est_rows"))
    total = per_device.agg(F.sum("est_rows")).scalar()
    return per_device.where(F.col("est_rows") >= total * F.lit(share)).select("mac", "est_rows")
