"""Jobs over the stored tables of one folder.

Every function takes a SparkSession and the folder holding the tables and
returns the job's result as a DataFrame; nothing is collected to the driver.
The log is read with its declared schema; Catalyst prunes the columns a job
does not use before the scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.functions.keys import norm_mac, trimmed
from linger.operators import approx, ingest, lateness, limits, reports, sessions
from linger.settings import KEYS, MS_PER_DAY, RETENTION_MS, work_dir
from linger.sources.tables import read_log, read_table


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_sightings(read_log(spark, data_dir))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.valid_sightings(_parsed(spark, data_dir))


def _distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.distinct_sightings(_valid(spark, data_dir))


def pinned(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Materialise a frame that several branches of one job read.

    Branches of one plan are pruned differently, so Spark cannot share their
    scans; without this every branch would read and decode the whole log again.
    The frame is written once to the session's checkpoint dir (shared storage
    on a cluster) and read back by each branch.
    """
    work_dir(spark, "pinned")
    return frame.checkpoint(eager=True)


def _pinned_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return pinned(spark, _distinct(spark, data_dir))


def distinct_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid sightings of a folder's log with first arrival batch and copies."""
    return _distinct(spark, data_dir)


# ---------------------------------------------------------------- decoding


def parse_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row decoded into shop, device, sensor and event time, or a reject reason."""
    return _parsed(spark, data_dir).select(
        "partition", "offset", "batch_id", "shop_id", "mac", "mmac", "ts_ms", "reject_reason"
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct event-time text in the messages, with its epoch ms or null."""
    return ingest.parse_event_time(read_log(spark, data_dir))


def valid_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sightings after the epoch, repeats kept."""
    return _valid(spark, data_dir).select(
        "partition", "offset", "batch_id", "shop_id", "mac", "ts_ms"
    )


def key_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sightings with the published text key."""
    return ingest.key_sightings(_valid(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected and dropped messages per partition and reason."""
    return ingest.reject_summary(_parsed(spark, data_dir))


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: volume, rejects, last contact and delivery delay."""
    return ingest.sensor_health(_parsed(spark, data_dir))


def mac_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices reported under more than one spelling of their address."""
    return ingest.mac_spellings(_valid(spark, data_dir))


# ---------------------------------------------------------------- dwell


def dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total time each device spent in each shop."""
    return sessions.dwell_time(_valid(spark, data_dir))


def dedupe_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (shop, device, time) with the batch of first arrival and copy count."""
    return _distinct(spark, data_dir)


def sighting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct sighting with the gap to the key's previous one and its credit."""
    return sessions.sighting_gaps(_pinned_distinct(spark, data_dir))


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's visits to each shop."""
    return sessions.visits(_valid(spark, data_dir))


def collect_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's sighting times as one ascending list."""
    return sessions.collect_timeline(_valid(spark, data_dir))


def dwell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's first and newest sighting, counts and total."""
    return sessions.dwell_summary(_valid(spark, data_dir))


def dwell_for_day(
    spark: SparkSession,
    data_dir: str,
    day: str = "2026-03-09",
) -> DataFrame:
    """Dwell per key from one UTC calendar day's sightings only."""
    from_ms = (date.fromisoformat(day) - date(1970, 1, 1)).days * MS_PER_DAY
    return sessions.dwell_between(_valid(spark, data_dir), from_ms, from_ms + MS_PER_DAY)


def _one_spelling(sightings: DataFrame) -> DataFrame:
    """Sightings with all spellings of a shop or a device address merged."""
    return sightings.withColumns({"shop_id": trimmed("shop_id"), "mac": norm_mac("mac")})


def _normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_spelling(_valid(spark, data_dir).select(*KEYS, "ts_ms", "batch_id"))


def dwell_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwell per shop and device after merging spellings of one device address."""
    return sessions.dwell_time(_normalized(spark, data_dir))


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.visits(_valid(spark, data_dir))


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.dwell_time(_valid(spark, data_dir))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.classify_arrivals(_pinned_distinct(spark, data_dir))


def stream_totals(distinct: DataFrame, retention_ms: int | None = RETENTION_MS) -> DataFrame:
    """Final per-key totals of the dwell stream, derived in one batch.

    Sightings too far behind their key's mark at arrival are left out and
    counted; the rest give an order-free total.
    """
    classified = lateness.classify_arrivals(distinct, KEYS, retention_ms)
    taken = classified.where(F.col("arrival") != lateness.TOO_LATE)
    dwell = sessions.dwell_summary(taken).select(*KEYS, "dwell_ms", "max_ts")
    late = classified.groupBy(*KEYS).agg(
        F.count(F.when(F.col("arrival") == lateness.TOO_LATE, 1)).alias("too_late")
    )
    zero = F.lit(0).cast("long")
    return late.join(dwell, list(KEYS), "left").select(
        *KEYS,
        F.coalesce("dwell_ms", zero).alias("dwell_ms"),
        "max_ts",
        "too_late",
    )


# ---------------------------------------------------------------- arrival order


def classify_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct sighting labelled on time, late or too late against its key's mark."""
    return _classified(spark, data_dir).select(
        *KEYS, "ts_ms", "first_batch", "mark_ms", "arrival"
    )


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest earlier and later sightings of the key known when each one arrived."""
    return lateness.find_neighbours(_distinct(spark, data_dir)).select(
        *KEYS, "ts_ms", "prev_ts", "next_ts"
    )


def late_compensation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correction each late sighting makes to its key's total."""
    return lateness.late_compensation(_classified(spark, data_dir))


def late_compensation_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-row corrections under the compatibility semantics at the gap limit."""
    return lateness.late_compensation_compat(_classified(spark, data_dir))


def on_time_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time credited per key and batch by that batch's on-time sightings."""
    return lateness.on_time_dwell(_classified(spark, data_dir))


def running_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's cumulative total after every batch that brought it new sightings."""
    return lateness.running_totals(_pinned_distinct(spark, data_dir), retention_ms=None).select(
        *KEYS, "batch_id", "dwell_ms"
    )


def too_late_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings that arrived more than the retention behind their key's mark."""
    return (
        _classified(spark, data_dir)
        .where(F.col("arrival") == lateness.TOO_LATE)
        .select(
            *KEYS,
            "ts_ms",
            "first_batch",
            "mark_ms",
            (F.col("mark_ms") - F.col("ts_ms")).alias("lateness_ms"),
        )
    )


def expire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sightings at most four hours behind their key's newest one."""
    return lateness.expire_history(_pinned_distinct(spark, data_dir))


def late_rate_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: how many sightings arrive late or beyond retention."""
    return reports.late_rate_by_shop(_classified(spark, data_dir))


def batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch health: messages, rejects, new, late and too-late sightings, keys."""
    parsed = pinned(spark, _parsed(spark, data_dir).select("batch_id", *KEYS, "ts_ms", "reject_reason"))
    distinct = sessions.distinct_sightings(ingest.valid_sightings(parsed))
    return reports.batch_stats(parsed, lateness.classify_arrivals(distinct))


# ---------------------------------------------------------------- stored state


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dwell_state")


# ---------------------------------------------------------------- positions


# ---------------------------------------------------------------- stored totals


def _kv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dwell_kv")


def _requested(distinct: DataFrame, requests: DataFrame) -> DataFrame:
    """Sightings of the keys that someone asks for."""
    return distinct.join(requests.select(*KEYS), list(KEYS), "left_semi")


# ---------------------------------------------------------------- reports


def shop_dwell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: visitors, visits, total and average dwell, all from the visits."""
    return reports.shop_totals(_visits(spark, data_dir))


def top_shops_by_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten shops with the largest total dwell."""
    shop_dwell = _totals(spark, data_dir).groupBy("shop_id").agg(F.sum("dwell_ms").alias("dwell_ms"))
    return reports.top_shops(shop_dwell, 10)


def top_visitors_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every shop, the three devices that stayed longest."""
    return reports.top_visitors(_totals(spark, data_dir), 3)


def city_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop dwell rolled up to cities."""
    return reports.city_dwell(_totals(spark, data_dir), read_table(spark, data_dir, "shops"))


def daily_shop_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop and day: visits, visitors and dwell of visits starting that day."""
    return reports.daily_shop_dwell(_visits(spark, data_dir))


def hourly_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices and sightings per shop and clock hour."""
    return reports.hourly_footfall(_distinct(spark, data_dir))


def stationary_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices staying in one shop at least eight hours of a day."""
    return reports.stationary_devices(_visits(spark, data_dir), 8)


def shop_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices inside each shop in each minute."""
    return reports.shop_occupancy(_visits(spark, data_dir))


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shop's busiest minute per day."""
    return reports.peak_occupancy(reports.shop_occupancy(_visits(spark, data_dir)))


def visit_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit lengths per shop in fixed buckets."""
    return reports.visit_length_histogram(_visits(spark, data_dir))


def visit_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of visit length per shop."""
    return reports.visit_length_quantiles(_visits(spark, data_dir))


def repeat_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, how many devices came back on another day."""
    return reports.repeat_visitors(_visits(spark, data_dir))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop and day, first-time devices versus returning ones."""
    return reports.new_vs_returning(_visits(spark, data_dir))


def device_shop_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: shops, days, visits and total dwell, all from the visits."""
    return reports.device_shop_breadth(_visits(spark, data_dir))


def shop_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How devices move from one shop to the next."""
    return reports.shop_transitions(_visits(spark, data_dir))


def shop_co_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of shops visited by one device on one day."""
    return reports.shop_co_visits(_distinct(spark, data_dir))


def visitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visitors, visits and dwell per shop, per city and overall, without fixtures."""
    merged = sessions.visits(_normalized(spark, data_dir))
    return reports.visitor_report(merged, read_table(spark, data_dir, "shops"))


def sensor_directory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that are silent, unlisted or reporting for another shop than listed."""
    accepted = _parsed(spark, data_dir).where("reject_reason IS NULL")
    return reports.sensor_directory_check(accepted, read_table(spark, data_dir, "shops"))


def day_close_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each shop's dwell for a day still grew after the day had ended."""
    return reports.day_close_growth(_valid(spark, data_dir))


def double_counted_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of shops whose sensors overhear each other, with the dwell counted in both."""
    return reports.double_counted_dwell(sessions.visits(_normalized(spark, data_dir)))


def tune_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwell, visits and discarded sightings under a range of gap limits and retentions."""
    return limits.tune_limits(_classified(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delivery delay quantiles per partition."""
    return approx.arrival_delay_profile(ingest.arrival_delays(_valid(spark, data_dir)))


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices per shop and day."""
    return approx.approx_daily_visitors(_valid(spark, data_dir))


def approx_top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices with at least one percent of all sighting messages."""
    return approx.heavy_devices(_valid(spark, data_dir), 0.01)


def spelling_dwell_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop and normalised device address seen under more than one spelling:
    the merged dwell beside the sum of the raw spellings' totals.

    Spellings of one device split its visits, so the raw totals undercount;
    ``gap_ms`` is what merging recovers.
    """
    valid = pinned(spark, _valid(spark, data_dir).select(*KEYS, "ts_ms"))
    raw = sessions.dwell_time(valid).select(
        trimmed("shop_id").alias("shop_id"), norm_mac("mac").alias("mac"), "dwell_ms"
    )
    split = raw.groupBy("shop_id", "mac").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("dwell_ms").alias("split_ms")
    ).where(F.col("spellings") > 1)
    merged = sessions.dwell_time(_one_spelling(valid)).withColumnRenamed("dwell_ms", "merged_ms")
    return split.join(merged, ["shop_id", "mac"]).select(
        "shop_id",
        "mac",
        "spellings",
        "split_ms",
        "merged_ms",
        (F.col("merged_ms") - F.col("split_ms")).alias("gap_ms"),
    )
