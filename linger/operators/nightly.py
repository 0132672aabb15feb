"""Daily dwell per shop, brought up to date once a night.

A night's run takes in the sightings that arrived on one date, keeps them for later
runs, and publishes new figures for just the shop days they belong to. What arrives
days late thus corrects an old day without a recomputation of the whole log.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linger.functions.credit import credit, utc_date
from linger.settings import GAP_MS

SIGHTING = ["shop_id", "mac", "ts_ms"]
KEPT_SCHEMA = "shop_id string, mac string, ts_ms bigint, run_day date, day date"
RESULT_SCHEMA = (
    "shop_id string, day date, new_sightings bigint, visitors bigint, dwell_ms bigint, previous_ms bigint, run_day date"
)


def shop_day_dwell(sightings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Visitors and dwell per shop and day from distinct sightings; no gap counts across midnight.

    Times are whole seconds, so a device has at most 86,400 sightings a day in a shop,
    which bounds the windows.
    """
    in_day = Window.partitionBy("shop_id", "mac", "day").orderBy("ts_ms")
    return (
        sightings.withColumn("_credit", credit(F.col("ts_ms") - F.lag("ts_ms").over(in_day), gap_ms))
        .groupBy("shop_id", "mac", "day")
        .agg(F.sum("_credit").alias("_ms"))
        .groupBy("shop_id", "day")
        .agg(F.count(F.lit(1)).alias("visitors"), F.sum("_ms").alias("dwell_ms"))
    )


class NightlyDwell:
    """The nightly job and its two tables below ``root``.

    ``sightings`` holds what each run took in, by run and day of the sighting, and
    ``results`` the rows that each run published. A run overwrites only its own
    folders and reads only those of earlier runs, so running a date again, after a
    failure or by mistake, leaves the same tables.
    """

    def __init__(self, spark: SparkSession, root: str, gap_ms: int = GAP_MS) -> None:
        self.spark, self.root, self.gap_ms = spark, root, gap_ms
        for name, schema in (("sightings", KEPT_SCHEMA), ("results", RESULT_SCHEMA)):
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{root}/{name}")

    def sightings(self) -> DataFrame:
        return self.spark.read.schema(KEPT_SCHEMA).parquet(f"{self.root}/sightings")

    def results(self) -> DataFrame:
        """Every published row: one per run and shop day that the run touched."""
        return self.spark.read.schema(RESULT_SCHEMA).parquet(f"{self.root}/results")

    def run(self, run_day: date, arrived: DataFrame) -> None:
        """Take in the valid sightings that ``arrived`` on ``run_day``; earlier dates must have run."""
        arrived = arrived.select(*SIGHTING).distinct().withColumn("day", utc_date("ts_ms"))
        # The calendar days of one night's sightings: a short list that prunes folders.
        days = [row.day for row in arrived.select("day").distinct().collect()]
        if not days:
            return
        earlier = self.sightings().where(F.col("day").isin(days) & (F.col("run_day") < run_day))
        taken = f"{self.root}/sightings/run_day={run_day}"
        arrived.join(earlier, SIGHTING, "left_anti").write.mode("overwrite").partitionBy("day").parquet(taken)

        new = self.spark.read.schema("shop_id string, mac string, ts_ms bigint, day date").parquet(taken)
        touched = new.groupBy("shop_id", "day").agg(F.count(F.lit(1)).alias("new_sightings"))
        known = earlier.select(*SIGHTING, "day").unionByName(new).join(touched, ["shop_id", "day"], "left_semi")
        previous = (
            self.results()
            .where(F.col("run_day") < run_day)
            .groupBy("shop_id", "day")
            .agg(F.max_by("dwell_ms", "run_day").alias("previous_ms"))
        )
        (
            touched.join(shop_day_dwell(known, self.gap_ms), ["shop_id", "day"])
            .join(previous, ["shop_id", "day"], "left")
            .write.mode("overwrite")
            .parquet(f"{self.root}/results/run_day={run_day}")
        )
